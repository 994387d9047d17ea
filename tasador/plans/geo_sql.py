"""Result SQL (DuckDB dialect) for the spatial queries, written as the
brute-force products the jobs avoid."""

from tasador.plans.listings_sql import PAGES_CTE, SNAPSHOT_CTE, USABLE_CTE

_POIS = """
pois AS (
  SELECT DISTINCT City_Center, Metro, Castellana FROM poi_sets WHERE Region = 'Madrid'
),
points AS (
  SELECT 'City_Center' AS category, (i - 1)::INTEGER AS poi_index, p.Lat AS lat, p.Lon AS lon
  FROM pois, unnest(City_Center) WITH ORDINALITY AS u(p, i)
  UNION ALL
  SELECT 'Metro', (i - 1)::INTEGER, p.Lat, p.Lon FROM pois, unnest(Metro) WITH ORDINALITY AS u(p, i)
  UNION ALL
  SELECT 'Castellana', (i - 1)::INTEGER, p.Lat, p.Lon FROM pois, unnest(Castellana) WITH ORDINALITY AS u(p, i)
)"""

PAIRWISE_POI_DISTANCES_SQL = "WITH " + _POIS + """,
sales AS (
  SELECT DISTINCT * FROM asset_sales
  WHERE region = 'Madrid' AND LATITUDE IS NOT NULL AND NOT isnan(LATITUDE)
    AND LONGITUDE IS NOT NULL AND NOT isnan(LONGITUDE)
)
SELECT ASSETID, PERIOD, category, poi_index,
       111320 * sqrt(pow(LATITUDE - lat, 2) + pow(LONGITUDE - lon, 2)) AS distance_m
FROM sales CROSS JOIN points"""

_NEAREST = """
  min(111320 * sqrt(pow({lat} - p.lat, 2) + pow({lon} - p.lon, 2))) FILTER (WHERE p.category = '{cat}')
    AS min_distance_to_{cat}"""

LISTING_POI_PROXIMITY_SQL = "WITH " + USABLE_CTE + """,
latest AS (
  SELECT property_code,
    arg_max(floor, struct_pack(t := readable_date, f := file_name, p := position)) FILTER (WHERE floor IS NOT NULL) AS floor,
    arg_max(latitude, struct_pack(t := readable_date, f := file_name, p := position)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
    arg_max(longitude, struct_pack(t := readable_date, f := file_name, p := position)) FILTER (WHERE longitude IS NOT NULL) AS longitude
  FROM typed GROUP BY property_code
),
""" + _POIS.strip() + """
SELECT l.property_code,""" + ",".join(_NEAREST.format(lat="l.latitude", lon="l.longitude", cat=c)
                                      for c in ["Castellana", "City_Center", "Metro"]) + """
FROM latest l LEFT JOIN points p ON true
WHERE l.floor IS NOT NULL AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
GROUP BY l.property_code"""

COLLECT_SEARCH_GRID_SQL = """
WITH g AS (
  SELECT origin_id, latitude AS lat0, longitude AS lon0, r::INTEGER AS grid_row, c::INTEGER AS grid_col
  FROM search_origins, range(9) AS rr(r), range(5) AS cc(c)
),
east AS (
  SELECT *, sqrt(2) * grid_col / 6371.0 AS d1,
    asin(sin(radians(lat0)) * cos(sqrt(2) * grid_col / 6371.0)
         + cos(radians(lat0)) * sin(sqrt(2) * grid_col / 6371.0) * cos(radians(90))) AS p1
  FROM g
),
east2 AS (
  SELECT *, radians(lon0) + atan2(sin(radians(90)) * sin(d1) * cos(radians(lat0)),
                                  cos(d1) - sin(radians(lat0)) * sin(p1)) AS l1
  FROM east
),
north AS (
  SELECT *, sqrt(2) * grid_row / 6371.0 AS d2,
    asin(sin(p1) * cos(sqrt(2) * grid_row / 6371.0) + cos(p1) * sin(sqrt(2) * grid_row / 6371.0) * cos(0))
      AS p2
  FROM east2
)
SELECT origin_id, grid_row, grid_col, degrees(p2) AS latitude,
       degrees(l1 + atan2(sin(0) * sin(d2) * cos(p1), cos(d2) - sin(p1) * sin(p2))) AS longitude
FROM north"""

RADIUS_LISTING_SEARCH_SQL = "WITH " + USABLE_CTE + """,
positions AS (
  SELECT property_code,
    arg_max(struct_pack(lat := latitude, lon := longitude, op := operation),
            struct_pack(t := readable_date, f := file_name, p := position))
      FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS pos
  FROM typed GROUP BY property_code
),
grid AS (""" + COLLECT_SEARCH_GRID_SQL.replace("WITH g AS", "WITH gg AS").replace("FROM g\n", "FROM gg\n") \
    + """),
centres AS (
  SELECT g.*, o.operation, o.distance FROM grid g JOIN search_origins o USING (origin_id)
),
pairs AS (
  SELECT c.origin_id, c.grid_row, c.grid_col, p.property_code, c.distance, c.operation,
    p.pos.op AS listing_operation,
    2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(p.pos.lat - c.latitude) / 2), 2)
      + cos(radians(c.latitude)) * cos(radians(p.pos.lat)) * pow(sin(radians(p.pos.lon - c.longitude) / 2), 2))))
      AS distance_m
  FROM centres c CROSS JOIN positions p WHERE p.pos IS NOT NULL
)
SELECT origin_id, grid_row, grid_col, property_code, distance_m FROM pairs
WHERE distance_m <= distance AND listing_operation = operation"""

_DROPPED = ["CONSTRUCTIONYEAR", "FLATLOCATIONID", "FLOORCLEAN", "AMENITYID", "BUILTTYPEID_1",
            "BUILTTYPEID_2", "BUILTTYPEID_3", "CADASTRALQUALITYID", "CADCONSTRUCTIONYEAR",
            "CADDWELLINGCOUNT", "CADMAXBUILDINGFLOOR"]


def _complete_rows_sql() -> str:
    from tasador.schemas import SALES_COLUMNS

    kept = [(n, t) for n, t in SALES_COLUMNS if n not in _DROPPED]
    cond = " AND ".join(f'"{n}" IS NOT NULL' + (f' AND NOT isnan("{n}")' if t == "double" else "")
                        for n, t in kept)
    cols = ", ".join(f'"{n}"' for n, _ in kept)
    return f"""SELECT * FROM (SELECT {cols} FROM (SELECT DISTINCT * FROM asset_sales WHERE region = 'Madrid'))
WHERE {cond}"""


SALES_PROXIMITY_FEATURES_SQL = "WITH " + _POIS + """,
sale_rows AS (""" + _complete_rows_sql() + """),
nearest AS (
  SELECT r.ASSETID,""" + ",".join(_NEAREST.format(lat="r.LATITUDE", lon="r.LONGITUDE", cat=c)
                                  for c in ["Castellana", "City_Center", "Metro"]) + """
  FROM sale_rows r LEFT JOIN points p ON true GROUP BY r.ASSETID
)
SELECT sale_rows.*, nearest.min_distance_to_Castellana, nearest.min_distance_to_City_Center,
       nearest.min_distance_to_Metro
FROM sale_rows LEFT JOIN nearest USING (ASSETID)"""


GRID_CENTRE_COVERAGE_SQL = "WITH " + PAGES_CTE + r""",
grid AS (""" + COLLECT_SEARCH_GRID_SQL.replace("WITH g AS", "WITH gg AS").replace("FROM g\n", "FROM gg\n") + r"""),
centres AS (
  SELECT g.*, o.distance, o.property_type, o.operation FROM grid g JOIN search_origins o USING (origin_id)
),
named AS (
  SELECT readable_date, elementList, regexp_extract(file_name,
    '^properties_([^_]+)_([^_]+)_(\d+)_(.+)_([^_]+)_\d{14}\.json$', ['lat', 'lon', 'distance', 'kind', 'operation']) AS n
  FROM pages WHERE readable_date IS NOT NULL
),
hits AS (
  SELECT c.origin_id, c.grid_row, c.grid_col, p.readable_date AS t, p.elementList IS NULL AS failed
  FROM centres c JOIN named p ON abs(try_cast(p.n.lat AS DOUBLE) - c.latitude) < 0.00001
    AND abs(try_cast(p.n.lon AS DOUBLE) - c.longitude) < 0.00001 AND try_cast(p.n.distance AS BIGINT) = c.distance
    AND p.n.kind = c.property_type AND p.n.operation = c.operation
),
gaps AS (
  SELECT *, CASE WHEN NOT failed THEN epoch(t) - epoch(lag(t) OVER (
    PARTITION BY origin_id, grid_row, grid_col, failed ORDER BY t)) END AS gap FROM hits
)
SELECT c.origin_id, c.grid_row, c.grid_col, count(g.t) AS pages, count(*) FILTER (WHERE g.failed) AS failed_pages,
       max(g.t) FILTER (WHERE NOT g.failed) AS last_success, max(g.gap) / 86400.0 AS longest_gap_days
FROM centres c LEFT JOIN gaps g USING (origin_id, grid_row, grid_col) GROUP BY ALL"""

NEAREST_COMPARABLES_SQL = "WITH " + SNAPSHOT_CTE + """,
sale AS (
  SELECT property_code, rooms, latitude, longitude, price / size AS price_per_sqm FROM snapshot
  WHERE operation = 'sale' AND latitude IS NOT NULL AND longitude IS NOT NULL AND rooms IS NOT NULL
    AND price IS NOT NULL AND size > 0 AND property_code IS NOT NULL
),
pairs AS (
  SELECT a.property_code, b.property_code AS comparable_code, b.price_per_sqm,
    2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
      AS distance_m
  FROM sale a JOIN sale b ON a.rooms = b.rooms AND a.property_code <> b.property_code
)
SELECT property_code,
       (row_number() OVER (PARTITION BY property_code ORDER BY distance_m, comparable_code))::INTEGER AS rank,
       comparable_code, distance_m, price_per_sqm
FROM pairs QUALIFY rank <= 5"""
