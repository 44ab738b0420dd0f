"""Reference SQL (DuckDB dialect) for the feed health jobs."""

from nearfield.plans.ingest_sql import FEED_TRIAGE_CTE

# Lines and rejected lines per feed and UTC arrival day.
FEED_QUALITY_DAILY_SQL = FEED_TRIAGE_CTE + """
SELECT feed, CAST(received_at AS DATE) AS day, count(*) AS lines,
       sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS rejected,
       sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) / count(*) AS rejected_share
FROM triage GROUP BY feed, CAST(received_at AS DATE)
"""

# Clean copies per all-digit listing ref (field 0), first and last by arrival.
REF_PRICES_CTE = FEED_TRIAGE_CTE + """
, refs AS (
  SELECT t.line_id, t.received_at, t.price, s.fields[1] AS listing_ref
  FROM triage t JOIN split s USING (line_id)
  WHERE t.reason IS NULL AND length(s.fields[1]) > 0
    AND regexp_replace(s.fields[1], '[0-9]', '', 'g') = ''),
per_ref AS (
  SELECT listing_ref, count(*) AS copies,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         first(price ORDER BY received_at, line_id) AS first_price,
         last(price ORDER BY received_at, line_id) AS last_price,
         min(price) AS lowest_price
  FROM refs GROUP BY listing_ref)
"""

REPOST_PRICE_DROPS_SQL = REF_PRICES_CTE + """
SELECT *, first_price - last_price AS price_drop, (first_price - last_price) / first_price AS drop_share
FROM per_ref WHERE copies >= 2
"""

# Each export beside the summary of its ref's clean feed copies.
EXPORT_LISTING_MATCHES_SQL = REF_PRICES_CTE + """
, ex AS (
  SELECT export_id, dealer_code, listing_ref,
         CASE WHEN CAST(price AS DOUBLE) > 1000 AND CAST(price AS DOUBLE) < 200000
              THEN CAST(price AS DOUBLE) END AS export_price
  FROM listing_exports)
SELECT e.export_id, e.dealer_code, e.listing_ref, e.export_price,
       coalesce(p.copies, 0) AS feed_copies, p.last_received_at AS feed_last_received_at,
       p.first_price AS feed_first_price, p.last_price AS feed_last_price, p.lowest_price AS feed_lowest_price,
       e.export_price - p.last_price AS price_gap
FROM ex e LEFT JOIN per_ref p ON e.listing_ref = p.listing_ref
"""

# Hours from posted time (field 4, strict shape) to arrival, per feed and UTC day.
FEED_ARRIVAL_LAG_SQL = FEED_TRIAGE_CTE + """
, timed AS (
  SELECT feed, received_at, try_strptime(fields[5], '%Y-%m-%dT%H:%M:%S%z') AS posted
  FROM split
  WHERE len(fields) >= 15 AND length(fields[5]) = 24
    AND regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')),
lagged AS (
  SELECT feed, CAST(received_at AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(posted)) / 3600000000.0 AS lag
  FROM timed WHERE posted IS NOT NULL)
SELECT feed, day, count(*) AS lines, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
       sum(CASE WHEN lag > 24 THEN 1 ELSE 0 END) AS late,
       sum(CASE WHEN lag > 24 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM lagged GROUP BY feed, day
"""
