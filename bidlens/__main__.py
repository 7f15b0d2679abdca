"""Command line: ``python -m bidlens train-and-predict TRAIN SCORE OUT`` or ``python -m bidlens export-indexed IN OUT``.

Submit it with ``spark-submit`` (or run it with a local PySpark); the session
comes from the launcher, and ``spark.checkpoint.dir`` should name a folder
that every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bidlens.jobs import run_export_indexed, run_train_and_predict
from bidlens.session import temporary_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidlens")
    sub = parser.add_subparsers(dest="command", required=True)
    tp = sub.add_parser("train-and-predict", help="fit the click model, report holdout metrics, write predictions")
    tp.add_argument("train", help="labelled impressions, .json lines or .csv with a header")
    tp.add_argument("score", help="impressions to predict, .json lines or .csv with a header")
    tp.add_argument("out", help="new folder for the prediction CSV")
    tp.add_argument("--seed", type=int, default=None, help="seed of the 90/10 split (random when omitted)")
    ex = sub.add_parser("export-indexed", help="replace the category columns of a CSV extract by frequency indices")
    ex.add_argument("input", help="CSV extract with a header")
    ex.add_argument("out", help="new folder for the indexed CSV")
    ex.add_argument("--joint", action="store_true", help="fit every dictionary on all rows instead of one after another")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("bidlens").getOrCreate()
    with temporary_tables(spark):
        if args.command == "train-and-predict":
            run_train_and_predict(spark, args.train, args.score, args.out, args.seed)
        else:
            run_export_indexed(spark, args.input, args.out, sequential=not args.joint)


if __name__ == "__main__":
    main()
