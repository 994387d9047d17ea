"""The listings that each day's new pages changed, for copies kept elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.operators.changelog import publish_changes
from tasador.plans.listings_sql import LISTING_COLUMNS_SQL, USABLE_CTE
from tasador.plans.upsert import kept_path
from tasador.sources.tables import read_source


def run_publish_listing_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Takes in these sources' newly landed pages and returns the log of changes. The log and
    the state it needs stay in the warehouse for the next run."""
    return publish_changes(read_source(spark, source_dir, "listing_pages"), kept_path(spark, source_dir, "listing_changes", root))


_TEXTS_AND_NUMBERS = [c.strip() for c in LISTING_COLUMNS_SQL.split(",") if c.strip() not in ("property_code", "distance")]
_FLAGS = ["exterior", "isparkingspaceincludedinprice", "newdevelopment", "topplus"]
_DEFAULTS = {"status": "'original'", "exterior": "false", "isparkingspaceincludedinprice": "false"}
_LATEST = ",\n    ".join(
    f"coalesce(arg_max(t.{c}, (t.readable_date, t.file_name, t.position)) FILTER (t.{c} IS NOT NULL), {_DEFAULTS.get(c, 'NULL')}) AS {c}"
    for c in [*_TEXTS_AND_NUMBERS, *_FLAGS])

#: The snapshot after each day, from all pages so far, compared with that of the day before.
PUBLISH_LISTING_CHANGES_SQL = "WITH " + USABLE_CTE + f""",
arrived AS (
  SELECT t.*, CAST(p.file_modified AS DATE) AS day FROM typed t JOIN listing_pages p USING (file_name)
  WHERE property_code IS NOT NULL
),
days AS (SELECT DISTINCT property_code, day FROM arrived),
snapshots AS (
  SELECT d.day AS run_day, d.property_code, {_LATEST}
  FROM days d JOIN arrived t ON t.property_code = d.property_code AND t.day <= d.day
  GROUP BY ALL
),
compared AS (
  SELECT s AS now, lag(s) OVER (PARTITION BY property_code ORDER BY run_day) AS before FROM snapshots s WHERE floor IS NOT NULL
)
SELECT now.run_day AS run_day, CASE WHEN before IS NULL THEN 'added' ELSE 'changed' END AS change, now.property_code AS property_code,
  {", ".join(f"now.{c} AS {c}" for c in [*_TEXTS_AND_NUMBERS, *_FLAGS])}
FROM compared
WHERE before IS NULL OR ({" OR ".join(f"now.{c} IS DISTINCT FROM before.{c}" for c in [*_TEXTS_AND_NUMBERS, *_FLAGS])})
"""
