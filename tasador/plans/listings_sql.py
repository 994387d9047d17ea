"""Result SQL (DuckDB dialect) for the listing-chain queries.

Each constant states, in plain SQL over the source tables registered as views
under their names, what the matching job returns. The tests compare the jobs
with them. The shared pieces are common table expressions.
"""

# Pages with their capture digits and capture time.
PAGES_CTE = r"""
pages AS (
  SELECT p.*,
         regexp_extract(file_name, '(\d{14})\.json$', 1) AS extracted_date,
         try_strptime(nullif(regexp_extract(file_name, '(\d{14})\.json$', 1), ''), '%Y%m%d%H%M%S')
           AS readable_date
  FROM listing_pages p
)"""

# Usable pages: timestamped name and a list that is a JSON array of objects.
USABLE_CTE = PAGES_CTE + r""",
usable AS (
  SELECT * FROM pages
  WHERE regexp_matches(file_name, '_\d{14}\.json$') AND readable_date IS NOT NULL
    AND elementList IS NOT NULL AND json_valid(elementList) AND json_type(elementList) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(elementList, '$[*]'),
                                              lambda x: json_type(x) = 'OBJECT')), true)
),
sightings AS (
  SELECT file_name, extracted_date, readable_date, pos::INTEGER AS position,
         json_extract(elementList, '$[' || pos || ']') AS e
  FROM usable, unnest(range(json_array_length(elementList)::BIGINT)) AS r(pos)
),
typed AS (
  SELECT file_name, extracted_date, readable_date, position,
    json_extract_string(e, '$.propertyCode') AS property_code,
    json_extract_string(e, '$.address') AS address,
    json_extract_string(e, '$.detailedType.typology') AS detailedtype,
    json_extract_string(e, '$.district') AS district,
    json_extract_string(e, '$.floor') AS floor,
    json_extract_string(e, '$.municipality') AS municipality,
    json_extract_string(e, '$.operation') AS operation,
    json_extract_string(e, '$.propertyType') AS propertytype,
    json_extract_string(e, '$.province') AS province,
    json_extract_string(e, '$.status') AS status,
    TRY_CAST(json_extract_string(e, '$.bathrooms') AS INTEGER) AS bathrooms,
    TRY_CAST(json_extract_string(e, '$.rooms') AS INTEGER) AS rooms,
    TRY_CAST(json_extract_string(e, '$.distance') AS DOUBLE) AS distance,
    TRY_CAST(json_extract_string(e, '$.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(e, '$.longitude') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(e, '$.priceByArea') AS DOUBLE) AS pricebyarea,
    TRY_CAST(json_extract_string(e, '$.size') AS DOUBLE) AS size,
    TRY_CAST(json_extract_string(e, '$.exterior') AS BOOLEAN) AS exterior,
    TRY_CAST(json_extract_string(e, '$.parkingSpace.isParkingSpaceIncludedInPrice') AS BOOLEAN)
      AS isparkingspaceincludedinprice,
    TRY_CAST(json_extract_string(e, '$.newDevelopment') AS BOOLEAN) AS newdevelopment,
    TRY_CAST(json_extract_string(e, '$.topPlus') AS BOOLEAN) AS topplus
  FROM sightings
)"""

LISTING_COLUMNS_SQL = """property_code, address, detailedtype, district, floor, municipality, operation,
  propertytype, province, status, bathrooms, rooms, distance, latitude, longitude, price, pricebyarea,
  size"""

HISTORY_CTE = USABLE_CTE + """,
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY property_code, extracted_date
                                 ORDER BY file_name, position) AS rn
    FROM typed) WHERE rn = 1
),
history AS (
  SELECT """ + LISTING_COLUMNS_SQL + """,
    coalesce(exterior, false) AS exterior,
    coalesce(isparkingspaceincludedinprice, false) AS isparkingspaceincludedinprice,
    newdevelopment, topplus, extracted_date, readable_date,
    CAST(year(readable_date) * 100 + quarter(readable_date) * 3 AS VARCHAR) AS period
  FROM picked
)"""

LISTING_HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history"


def _latest(col: str) -> str:
    return (f"arg_max({col}, struct_pack(t := readable_date, f := file_name, p := position)) "
            f"FILTER (WHERE {col} IS NOT NULL) AS {col}")


_SNAPSHOT_COLS = [c.strip() for c in LISTING_COLUMNS_SQL.split(",")][1:] + [
    "exterior", "isparkingspaceincludedinprice", "newdevelopment", "topplus"]

SNAPSHOT_CTE = USABLE_CTE + """,
latest AS (
  SELECT property_code, """ + ",\n    ".join(_latest(c) for c in _SNAPSHOT_COLS) + """,
    max(readable_date) AS last_capture
  FROM typed GROUP BY property_code
),
snapshot AS (
  SELECT property_code, address, detailedtype, district, floor, municipality, operation,
    propertytype, province, coalesce(status, 'original') AS status, bathrooms, rooms, distance,
    latitude, longitude, price, pricebyarea, size, coalesce(exterior, false) AS exterior,
    coalesce(isparkingspaceincludedinprice, false) AS isparkingspaceincludedinprice,
    newdevelopment, topplus, last_capture
  FROM latest WHERE floor IS NOT NULL
)"""

LISTING_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + "\nSELECT * EXCLUDE (last_capture) FROM snapshot"

EXPLODE_PAGE_LISTINGS_SQL = "WITH " + PAGES_CTE + r""",
arrays AS (
  SELECT * FROM pages
  WHERE elementList IS NOT NULL AND json_valid(elementList) AND json_type(elementList) = 'ARRAY'
)
SELECT file_name, extracted_date, readable_date, pos::INTEGER AS position,
       json_extract_string(elementList, '$[' || pos || '].propertyCode') AS property_code,
       json_extract(elementList, '$[' || pos || ']')::VARCHAR AS listing
FROM arrays, unnest(range(json_array_length(elementList)::BIGINT)) AS r(pos)"""

LISTING_PRICE_DROPS_SQL = "WITH " + HISTORY_CTE + """,
priced AS (
  SELECT property_code, readable_date, price,
         lag(price) OVER (PARTITION BY property_code ORDER BY readable_date) AS previous_price
  FROM history WHERE price IS NOT NULL
)
SELECT property_code, readable_date, previous_price, price,
       100.0 * (previous_price - price) / previous_price AS drop_pct
FROM priced WHERE price < previous_price"""

NEW_LISTINGS_PER_PERIOD_SQL = "WITH " + HISTORY_CTE + """,
firsts AS (
  SELECT property_code, arg_min(struct_pack(period := period, operation := operation), readable_date) AS f
  FROM history GROUP BY property_code
)
SELECT f.period AS period, f.operation AS operation, count(*) AS new_listings
FROM firsts GROUP BY ALL"""

DISTRICT_PRICE_SUMMARY_SQL = "WITH " + HISTORY_CTE + """
SELECT municipality, district, period, count(DISTINCT property_code) AS listings,
       count(*) AS captures,
       avg(CASE WHEN price IS NOT NULL AND size > 0 THEN price / size END) AS avg_price_per_sqm
FROM history WHERE operation = 'sale' GROUP BY ALL"""

LATE_ARRIVING_PAGES_SQL = "WITH " + PAGES_CTE + r"""
SELECT file_name, readable_date AS captured_at, file_modified,
       (epoch_us(file_modified) - epoch_us(readable_date)) / 3600e6 AS delay_hours
FROM pages
WHERE regexp_matches(file_name, '_\d{14}\.json$') AND readable_date IS NOT NULL
  AND (epoch_us(file_modified) - epoch_us(readable_date)) / 3600e6 > 24"""

EXPLODE_SUMMARY_TERMS_SQL = """
SELECT file_name, alertName, (i - 1)::INTEGER AS piece_index, piece
FROM (SELECT file_name, alertName, string_split(summary, ',') AS parts FROM listing_pages
      WHERE summary IS NOT NULL),
     unnest(parts) WITH ORDINALITY AS u(piece, i)"""

SPLIT_PAGE_ENVELOPE_SQL = "WITH " + PAGES_CTE + """
SELECT file_name, extracted_date, readable_date, total, totalPages, upperRangePosition, paginable,
       summary, alertName
FROM pages"""

SPLIT_PAGES_BY_ALERT_SQL = """
SELECT file_name, alertName, count(*) OVER (PARTITION BY alertName) AS group_rows
FROM listing_pages"""

POPULATED_COLUMNS_BY_ALERT_SQL = """
SELECT alertName, count(*) AS pages,
  (CAST(count(elementList) > 0 AS INTEGER) + CAST(count(total) > 0 AS INTEGER)
   + CAST(count(totalPages) > 0 AS INTEGER) + CAST(count(upperRangePosition) > 0 AS INTEGER)
   + CAST(count(paginable) > 0 AS INTEGER) + CAST(count(summary) > 0 AS INTEGER)
   + CAST(count(actualPage) > 0 AS INTEGER) + CAST(count(hiddenResults) > 0 AS INTEGER))::INTEGER
    AS populated_columns
FROM listing_pages GROUP BY alertName"""

CAPTURE_RUN_COVERAGE_SQL = "WITH " + USABLE_CTE + r""",
stamped AS (
  SELECT p.file_name, lower(trim(p.alertName)) AS alert_key, CAST(p.readable_date AS DATE) AS capture_day,
         u.file_name IS NOT NULL AS ok, json_array_length(u.elementList) AS n
  FROM pages p LEFT JOIN usable u ON p.file_name = u.file_name
  WHERE regexp_matches(p.file_name, '_\d{14}\.json$') AND p.readable_date IS NOT NULL
),
codes AS (
  SELECT lower(trim(u.alertName)) AS alert_key, CAST(t.readable_date AS DATE) AS capture_day,
         count(DISTINCT t.property_code) AS distinct_listings
  FROM typed t JOIN usable u ON t.file_name = u.file_name GROUP BY ALL
)
SELECT s.alert_key, s.capture_day, count(*) AS pages, count(*) FILTER (WHERE NOT ok) AS unusable,
       coalesce(sum(n) FILTER (WHERE ok), 0)::BIGINT AS sightings,
       coalesce(any_value(c.distinct_listings), 0)::BIGINT AS distinct_listings
FROM stamped s LEFT JOIN codes c
  ON s.alert_key IS NOT DISTINCT FROM c.alert_key AND s.capture_day = c.capture_day
GROUP BY s.alert_key, s.capture_day"""

OVERLAPPING_CAPTURE_COUNTS_SQL = "WITH " + PAGES_CTE + r""",
arrays AS (
  SELECT * FROM pages
  WHERE regexp_matches(file_name, '_\d{14}\.json$') AND readable_date IS NOT NULL
    AND elementList IS NOT NULL AND json_valid(elementList) AND json_type(elementList) = 'ARRAY'
),
seen AS (
  SELECT file_name, CAST(readable_date AS DATE) AS capture_day,
         regexp_extract(file_name, '^properties_([^_]+)_([^_]+)_', 1) || ',' ||
         regexp_extract(file_name, '^properties_([^_]+)_([^_]+)_', 2) AS centre,
         json_extract_string(elementList, '$[' || pos || '].propertyCode') AS property_code
  FROM arrays, unnest(range(json_array_length(elementList)::BIGINT)) AS r(pos)
)
SELECT property_code, capture_day, count(DISTINCT file_name) AS files, count(DISTINCT centre) AS centres
FROM seen WHERE property_code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT file_name) >= 2"""

ATTRIBUTE_KEY_FREQUENCIES_SQL = """
WITH arrays AS (
  SELECT file_name, elementList FROM listing_pages
  WHERE elementList IS NOT NULL AND json_valid(elementList) AND json_type(elementList) = 'ARRAY'
),
elements AS (
  SELECT file_name, pos, json_extract(elementList, '$[' || pos || ']') AS e
  FROM arrays, unnest(range(json_array_length(elementList)::BIGINT)) AS r(pos)
),
keys AS (
  SELECT DISTINCT file_name, pos, lower(k) AS attribute
  FROM (SELECT file_name, pos, unnest(json_keys(e)) AS k FROM elements WHERE json_type(e) = 'OBJECT')
)
SELECT attribute, count(*) AS occurrences FROM keys GROUP BY attribute
ORDER BY occurrences DESC, attribute"""

# Landing: a page file is valid JSON exactly when its list is (or it has none).
LAND_LISTING_PAGES_SQL = "WITH " + PAGES_CTE + """
SELECT file_name, extracted_date, readable_date, elementList, total, totalPages, upperRangePosition,
       paginable, summary, alertName
FROM pages WHERE elementList IS NULL OR json_valid(elementList)"""

LAND_EVOLVING_PAGES_SQL = "WITH " + PAGES_CTE + """
SELECT file_name, extracted_date, readable_date, elementList, total, totalPages, upperRangePosition,
       paginable, summary, alertName, actualPage, hiddenResults
FROM pages WHERE elementList IS NULL OR json_valid(elementList)"""

RESCUE_UNKNOWN_PAGE_FIELDS_SQL = """
SELECT file_name,
  CASE WHEN actualPage IS NOT NULL AND hiddenResults IS NOT NULL
         THEN json_object('actualPage', actualPage, 'hiddenResults', hiddenResults)
       WHEN actualPage IS NOT NULL THEN json_object('actualPage', actualPage)
       WHEN hiddenResults IS NOT NULL THEN json_object('hiddenResults', hiddenResults)
  END::VARCHAR AS _rescued_data
FROM listing_pages WHERE elementList IS NULL OR json_valid(elementList)"""

PROMOTE_RESCUED_PAGE_FIELD_SQL = """
SELECT file_name, actualPage,
  CASE WHEN hiddenResults IS NOT NULL THEN json_object('hiddenResults', hiddenResults) END::VARCHAR AS _rescued_data
FROM listing_pages WHERE elementList IS NULL OR json_valid(elementList)"""

STREAM_LISTING_SIGHTINGS_SQL = EXPLODE_PAGE_LISTINGS_SQL

# Alerts in arrival order: pages by file_modified, then file name; elements by position.
STREAM_PRICE_DROP_ALERTS_SQL = "WITH " + USABLE_CTE + """,
arrival AS (
  SELECT t.property_code, t.file_name, t.position, t.price, u.file_modified
  FROM typed t JOIN usable u USING (file_name)
  WHERE t.price IS NOT NULL AND t.property_code IS NOT NULL
),
ordered AS (
  SELECT *, lag(price) OVER (PARTITION BY property_code ORDER BY file_modified, file_name, position)
    AS previous_price
  FROM arrival
)
SELECT property_code, file_name, position, previous_price, price FROM ordered
WHERE price < previous_price"""

UPSERT_LISTING_SNAPSHOT_SQL = "WITH " + USABLE_CTE + """
SELECT property_code, min(readable_date) AS first_seen, max(readable_date) AS last_seen,
       count(DISTINCT extracted_date) AS times_seen,
       arg_max(price, struct_pack(t := readable_date, f := file_name, p := position)) AS price,
       arg_max(status, struct_pack(t := readable_date, f := file_name, p := position)) AS status
FROM typed GROUP BY property_code"""

LISTING_TIME_ON_MARKET_SQL = "WITH " + HISTORY_CTE + """,
per_listing AS (
  SELECT property_code,
         arg_min(struct_pack(municipality := municipality, district := district, operation := operation,
                             period := period), readable_date) AS f,
         (epoch(max(readable_date)) - epoch(min(readable_date))) / 86400.0 AS days,
         count(*) AS captures
  FROM history GROUP BY property_code
)
SELECT f.municipality AS municipality, f.district AS district, f.operation AS operation,
       f.period AS first_period, count(*) AS listings, avg(days) AS avg_days_on_market,
       max(days) AS max_days_on_market, avg(captures) AS avg_captures
FROM per_listing GROUP BY ALL"""

PRICE_CUT_SHARE_BY_DISTRICT_SQL = "WITH " + HISTORY_CTE + """,
sale AS (SELECT * FROM history WHERE operation = 'sale'),
priced AS (
  SELECT property_code, readable_date, price,
         lag(price) OVER (PARTITION BY property_code ORDER BY readable_date) AS previous_price
  FROM sale WHERE price IS NOT NULL
),
cuts AS (SELECT property_code, readable_date FROM priced WHERE price < previous_price)
SELECT s.municipality, s.district, s.period, count(DISTINCT s.property_code) AS listings,
       count(DISTINCT CASE WHEN c.property_code IS NOT NULL THEN s.property_code END) AS listings_with_cut,
       count(DISTINCT CASE WHEN c.property_code IS NOT NULL THEN s.property_code END)::DOUBLE
         / count(DISTINCT s.property_code) AS cut_share
FROM sale s LEFT JOIN cuts c ON s.property_code = c.property_code AND s.readable_date = c.readable_date
GROUP BY ALL"""

SEARCH_PAGE_SATURATION_SQL = "WITH " + PAGES_CTE + r"""
SELECT lower(trim(alertName)) AS alert_key, CAST(readable_date AS DATE) AS capture_day, count(*) AS pages,
       count(*) FILTER (WHERE totalPages > 1) AS saturated_pages,
       sum(CASE WHEN elementList IS NOT NULL AND json_valid(elementList) AND json_type(elementList) = 'ARRAY'
                THEN json_array_length(elementList) END)::BIGINT AS listings_shown,
       sum(total)::BIGINT AS matches_reported
FROM pages WHERE regexp_matches(file_name, '_\d{14}\.json$') AND readable_date IS NOT NULL
GROUP BY ALL"""

LISTING_VERSIONS_SQL = "WITH " + HISTORY_CTE + """,
marked AS (
  SELECT property_code, readable_date, price, status,
         (row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
          OR status IS DISTINCT FROM lag(status) OVER w)::INTEGER AS changed
  FROM history WHERE property_code IS NOT NULL AND readable_date IS NOT NULL
  WINDOW w AS (PARTITION BY property_code ORDER BY readable_date)
),
numbered AS (
  SELECT *, (sum(changed) OVER (PARTITION BY property_code ORDER BY readable_date))::INTEGER AS version FROM marked
),
versions AS (
  SELECT property_code, version, any_value(price) AS price, any_value(status) AS status,
         min(readable_date) AS valid_from, count(*) AS captures
  FROM numbered GROUP BY property_code, version
)
SELECT property_code, version, price, status, valid_from,
       lead(valid_from) OVER (PARTITION BY property_code ORDER BY version) AS valid_to, captures
FROM versions"""
