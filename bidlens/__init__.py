"""bidlens: click-prediction analytics for ad-impression logs on Apache Spark.

The package cleans bid-request impressions (period of day, top-level interest
codes, ad sizes, floor prices), builds frequency-ordered category dictionaries,
one-hot feature slots and chi-squared feature selection, fits a class-weighted
logistic regression, and scores, reports and exports the results.  Every step
is a DataFrame transformation, so Catalyst plans it and the work is spread over
the cluster.

Layout:

- ``bidlens.functions``  column expressions (hour, period, interests, sizes, text parsing)
- ``bidlens.sources``    readers and writers (JSON lines, CSV, declared schemas)
- ``bidlens.operators``  DataFrame -> DataFrame operators (cleaning, indexing, selection, model, reports)
- ``bidlens.plans``      jobs over a folder of tables, one function per report or job
- ``bidlens.streaming``  Structured Streaming versions of the cleaning, scoring and counting jobs
"""

__version__ = "0.1.0"
