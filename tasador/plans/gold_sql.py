"""Result SQL (DuckDB dialect) for the gold-table queries."""

from tasador.plans.listings_sql import HISTORY_CTE

GOLD_CTE = HISTORY_CTE + """,
gold AS (
  SELECT property_code AS listing_id, bathrooms,
         CAST(isparkingspaceincludedinprice AS INTEGER) AS isparkingspaceincludedinprice,
         latitude, longitude, price, rooms, size, period, '2024' AS vintage
  FROM history WHERE operation = 'sale' AND province = 'Madrid'
  UNION ALL
  SELECT ASSETID, CAST(BATHNUMBER AS INTEGER),
         CASE ISPARKINGSPACEINCLUDEDINPRICE WHEN 1 THEN 1 WHEN 0 THEN 0 END,
         LATITUDE, LONGITUDE, PRICE, CAST(ROOMNUMBER AS INTEGER), CAST(CONSTRUCTEDAREA AS DOUBLE),
         CAST(PERIOD AS VARCHAR), '2018'
  FROM asset_sales WHERE region = 'Madrid'
)"""

GOLD_PRICE_FEATURES_SQL = "WITH " + GOLD_CTE + "\nSELECT * EXCLUDE (vintage) FROM gold"

GOLD_PERIODS_SQL = "WITH " + GOLD_CTE + '\nSELECT period, count(*) AS "rows" FROM gold GROUP BY period'

RECONCILE_GOLD_COUNTS_SQL = "WITH " + GOLD_CTE + """
SELECT '2018' AS source, count(*) FILTER (WHERE vintage = '2018') AS "rows" FROM gold
UNION ALL SELECT '2024', count(*) FILTER (WHERE vintage = '2024') FROM gold
UNION ALL SELECT 'combined', count(*) FROM gold"""

QUARTERLY_PRICE_PER_SQM_SQL = "WITH " + GOLD_CTE + """
SELECT period, count(*) AS "rows",
  avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL AND NOT isnan(size)
           AND size > 0 THEN price / size END) AS avg_price_per_sqm
FROM gold GROUP BY period"""

_FEATURES = ["bathrooms", "isparkingspaceincludedinprice", "latitude", "longitude", "price", "rooms", "size"]


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"


def _pair(a: str, b: str) -> str:
    both = f"{_ok(a)} AND {_ok(b)}"
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS pairs,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2
        AND stddev_samp({a}::DOUBLE) FILTER (WHERE {both}) > 0
        AND stddev_samp({b}::DOUBLE) FILTER (WHERE {both}) > 0
       THEN corr({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) END AS correlation
FROM gold"""


FEATURE_CORRELATIONS_SQL = "WITH " + GOLD_CTE + "\n" + "\nUNION ALL\n".join(
    _pair(a, b) for i, a in enumerate(_FEATURES) for b in _FEATURES[i + 1:])

VINTAGE_FEATURE_PROFILE_SQL = "WITH " + GOLD_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT vintage, '{c}' AS feature, count(*) FILTER (WHERE {_ok(c)}) AS n,
  avg({c}::DOUBLE) FILTER (WHERE {_ok(c)}) AS mean, min({c}::DOUBLE) FILTER (WHERE {_ok(c)}) AS min,
  max({c}::DOUBLE) FILTER (WHERE {_ok(c)}) AS max
FROM gold GROUP BY vintage""" for c in _FEATURES)

PRICE_SPLIT_ASSIGNMENT_SQL = "WITH " + GOLD_CTE + """,
ids AS (SELECT DISTINCT listing_id FROM gold),
b AS (
  SELECT listing_id,
         CAST(('0x' || substr(md5('42:' || listing_id), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket
  FROM ids
)
SELECT listing_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM b"""

LIKE_FOR_LIKE_PRICE_CHANGE_SQL = "WITH " + GOLD_CTE + """,
prices AS (
  SELECT listing_id, period, avg(price) AS price FROM gold
  WHERE listing_id IS NOT NULL AND period IS NOT NULL AND price > 0 AND NOT isnan(price) GROUP BY ALL
),
periods AS (
  SELECT p.period, (SELECT max(q.period) FROM prices q WHERE q.period < p.period) AS previous_period
  FROM (SELECT DISTINCT period FROM prices) p
)
SELECT t.period, t.previous_period, count(b.price) AS matched_listings,
       100 * (exp(avg(ln(a.price / b.price))) - 1) AS change_pct
FROM periods t JOIN prices a ON a.period = t.period
LEFT JOIN prices b ON b.period = t.previous_period AND b.listing_id = a.listing_id
GROUP BY ALL"""

REFRESH_LISTING_TABLES_SQL = GOLD_PRICE_FEATURES_SQL
