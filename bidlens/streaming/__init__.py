"""Structured Streaming versions of the cleaning, parsing, scoring and counting jobs.

Every job reads its input table as a file stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

- appending jobs write through the file sink, whose commit log makes each
  micro-batch land exactly once;
- running totals are written in update mode to an upsert log, one folder per
  micro-batch (overwritten if the batch is replayed); a reader takes the
  newest row of each key.
"""
