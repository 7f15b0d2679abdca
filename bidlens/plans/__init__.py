"""Jobs over a folder of Parquet tables: each function takes ``(spark, data_dir)``.

The folder holds ``train_impressions``, ``train_json_lines``,
``score_impressions``, ``export_rows`` and ``scoring_weights``, each stored as
``<name>.parquet``.  Every function returns a lazy DataFrame; the jobs that
write files are in ``bidlens.jobs``.
"""
