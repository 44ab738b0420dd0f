"""Reference SQL (DuckDB dialect) for the feed ingestion jobs.

Each constant is a complete query over tables registered under their own
names (``listing_lines``, ``category_codes``, ...).  Tests run them in an
in-process DuckDB and compare with the Spark jobs.  They restate the
rules independently: a regular expression split, ``TRY_CAST`` number
parsing and vocabulary lookups by correlated subquery.
"""

# Feed lines split into fields, with the eight listing fields typed and the
# first failing check of each line.  Lists are 1-based in DuckDB.
FEED_TRIAGE_CTE = r"""
WITH codes AS (SELECT DISTINCT field, value, code FROM category_codes),
split AS (
  SELECT line_id, feed, received_at, line,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                     THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                          || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
                     ELSE f END) AS fields
  FROM listing_lines),
raw AS (
  SELECT line_id, feed, received_at, line, len(fields) AS n_fields,
         CASE WHEN len(fields) >= 15 THEN fields[6] END AS s_price,
         CASE WHEN len(fields) >= 15 THEN fields[7] END AS s_year,
         CASE WHEN len(fields) >= 15 THEN fields[10] END AS s_condition,
         CASE WHEN len(fields) >= 15 THEN fields[11] END AS s_cylinders,
         CASE WHEN len(fields) >= 15 THEN fields[12] END AS s_fuel,
         CASE WHEN len(fields) >= 15 THEN fields[13] END AS s_odometer,
         CASE WHEN len(fields) >= 15 THEN fields[14] END AS s_title_status,
         CASE WHEN len(fields) >= 15 THEN fields[15] END AS s_transmission
  FROM split),
typed AS (
  SELECT line_id, feed, received_at, line, n_fields,
    CASE WHEN regexp_full_match(trim(s_price), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(s_price) AS DOUBLE)) THEN TRY_CAST(trim(s_price) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(s_year), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(s_year) AS DOUBLE)) THEN TRY_CAST(trim(s_year) AS DOUBLE) END AS year,
    (SELECT code FROM codes WHERE field = 'condition' AND value = s_condition) AS condition,
    (SELECT code FROM codes WHERE field = 'cylinders' AND value = s_cylinders) AS cylinders,
    (SELECT code FROM codes WHERE field = 'fuel' AND value = s_fuel) AS fuel,
    CASE WHEN regexp_full_match(trim(s_odometer), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(s_odometer) AS DOUBLE)) THEN TRY_CAST(trim(s_odometer) AS DOUBLE) END AS odometer,
    (SELECT code FROM codes WHERE field = 'title_status' AND value = s_title_status) AS title_status,
    (SELECT code FROM codes WHERE field = 'transmission' AND value = s_transmission) AS transmission
  FROM raw),
triage AS (
  SELECT *, CASE
      WHEN n_fields < 15 THEN 'short'
      WHEN price IS NULL THEN 'price'
      WHEN year IS NULL THEN 'year'
      WHEN odometer IS NULL THEN 'odometer'
      WHEN condition IS NULL THEN 'condition'
      WHEN cylinders IS NULL THEN 'cylinders'
      WHEN fuel IS NULL THEN 'fuel'
      WHEN title_status IS NULL THEN 'title_status'
      WHEN transmission IS NULL THEN 'transmission'
      WHEN NOT (price > 1000 AND price < 200000) THEN 'price_range'
    END AS reason
  FROM typed),
clean AS (
  SELECT line_id AS id, feed, received_at, price, year, condition, cylinders, fuel, odometer,
         title_status AS title, transmission
  FROM triage WHERE reason IS NULL)
"""

SCAN_DELIMITED_SQL = FEED_TRIAGE_CTE + """
SELECT line_id, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM split
"""

PROJECT_POSITIONS_SQL = FEED_TRIAGE_CTE + """
SELECT line_id, s_price AS price, s_year AS year, s_condition AS condition, s_cylinders AS cylinders,
       s_fuel AS fuel, s_odometer AS odometer, s_title_status AS title_status,
       s_transmission AS transmission
FROM raw WHERE n_fields >= 15
"""

PARSE_NUMERIC_SQL = FEED_TRIAGE_CTE + """
SELECT line_id, price, year, odometer FROM typed WHERE n_fields >= 15
"""

ENCODE_ORDINAL_SQL = FEED_TRIAGE_CTE + """
SELECT line_id, condition, cylinders, fuel, title_status, transmission FROM typed WHERE n_fields >= 15
"""

DROP_INVALID_SQL = FEED_TRIAGE_CTE + """
SELECT line_id, price, year, condition, cylinders, fuel, odometer, title_status, transmission
FROM typed
WHERE n_fields >= 15 AND price IS NOT NULL AND year IS NOT NULL AND odometer IS NOT NULL
  AND condition IS NOT NULL AND cylinders IS NOT NULL AND fuel IS NOT NULL
  AND title_status IS NOT NULL AND transmission IS NOT NULL
"""

CLEAN_LISTINGS_SQL = FEED_TRIAGE_CTE + """
SELECT id, price, year, condition, cylinders, fuel, odometer, title, transmission FROM clean
"""

REJECT_REASONS_SQL = FEED_TRIAGE_CTE + """
SELECT feed, reason, count(*) AS lines FROM triage WHERE reason IS NOT NULL GROUP BY feed, reason
"""

LISTING_INGEST_SQL = FEED_TRIAGE_CTE + """
SELECT id, feed, received_at, price, year, condition, cylinders, fuel, odometer, title, transmission
FROM clean
"""

COLUMN_MEAN_SQL = FEED_TRIAGE_CTE + """
SELECT feed, count(*) AS listings, avg(price) AS mean_price FROM clean GROUP BY feed
"""

# Plain split: every comma separates fields, quotes are ordinary characters.
CLEAN_LISTINGS_PLAIN_SQL = r"""
WITH codes AS (SELECT DISTINCT field, value, code FROM category_codes),
raw AS (
  SELECT line_id, string_split(line, ',') AS fields FROM listing_lines),
typed AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(trim(fields[6]), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(fields[6]) AS DOUBLE)) THEN TRY_CAST(trim(fields[6]) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(fields[7]), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(fields[7]) AS DOUBLE)) THEN TRY_CAST(trim(fields[7]) AS DOUBLE) END AS year,
    (SELECT code FROM codes WHERE field = 'condition' AND value = fields[10]) AS condition,
    (SELECT code FROM codes WHERE field = 'cylinders' AND value = fields[11]) AS cylinders,
    (SELECT code FROM codes WHERE field = 'fuel' AND value = fields[12]) AS fuel,
    CASE WHEN regexp_full_match(trim(fields[13]), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim(fields[13]) AS DOUBLE)) THEN TRY_CAST(trim(fields[13]) AS DOUBLE) END AS odometer,
    (SELECT code FROM codes WHERE field = 'title_status' AND value = fields[14]) AS title,
    (SELECT code FROM codes WHERE field = 'transmission' AND value = fields[15]) AS transmission
  FROM raw WHERE len(fields) >= 15)
SELECT line_id AS id, price, year, condition, cylinders, fuel, odometer, title, transmission
FROM typed
WHERE price IS NOT NULL AND year IS NOT NULL AND odometer IS NOT NULL AND condition IS NOT NULL
  AND cylinders IS NOT NULL AND fuel IS NOT NULL AND title IS NOT NULL AND transmission IS NOT NULL
  AND price > 1000 AND price < 200000
"""
