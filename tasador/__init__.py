"""Spark-native analytics for property listings.

The package turns a listing feed (search pages of nested JSON), 2018 sale
records, points of interest, district polygons and official statistics into
bronze, silver and gold tables, and trains and applies price models on them.

Everything is expressed with the public DataFrame, SQL, Structured Streaming
and MLlib APIs so that Catalyst plans the work and the cluster runs it:

* ``functions``  - Column expressions (capture times, periods, distances, text).
* ``operators``  - DataFrame-to-DataFrame building blocks (reshaping, joins,
  profiling, set operations).
* ``sources``    - table and file readers and writers.
* ``plans``      - the end-to-end jobs a user runs, each taking a source folder.
* ``streaming``  - incremental landing and scoring with Structured Streaming.
* ``ml``         - feature assembly, splits, model fitting and evaluation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
