"""wordmill: batch and streaming text analytics on Spark DataFrames.

The library counts words, builds inverted indexes, cuts corpora into nested size
tiers, and turns job-run and cluster telemetry tables into duration and cost
reports.  Every operator is a DataFrame transformation built from Spark's own
functions, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
