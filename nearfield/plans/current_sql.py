"""Reference SQL (DuckDB dialect) for the jobs over current listings."""

from nearfield.plans.regression_sql import SCALED_CTE, distance_sql

# The latest clean copy of each listing ref; a line with an empty ref stands alone.
CURRENT_CTE = SCALED_CTE + """,
named AS (
  SELECT c.*, s.fields[1] AS listing_ref, lower(trim(s.fields[8])) AS make,
         CASE WHEN s.fields[1] = '' THEN c.id END AS own
  FROM clean c JOIN split s ON s.line_id = c.id),
current_listings AS (
  SELECT *, count(*) OVER (PARTITION BY listing_ref, own) AS copies FROM named
  QUALIFY row_number() OVER (PARTITION BY listing_ref, own ORDER BY received_at DESC, id DESC) = 1)
"""

CURRENT_LISTINGS_SQL = CURRENT_CTE + """
SELECT id, listing_ref, feed, received_at, price, year, condition, cylinders, fuel, odometer, title, transmission, copies
FROM current_listings
"""

PRICE_GUIDE_SQL = CURRENT_CTE + """
SELECT make, year, count(*) AS listings, quantile_cont(price, 0.25) AS price_low,
       quantile_cont(price, 0.5) AS price_median, quantile_cont(price, 0.75) AS price_high
FROM current_listings WHERE make <> '' GROUP BY make, year
"""

BARGAIN_LISTINGS_SQL = CURRENT_CTE + f""",
points AS (SELECT s.* FROM scaled s JOIN current_listings USING (id)),
ranked AS (
  SELECT q.id AS query_id, c.price,
         row_number() OVER (PARTITION BY q.id ORDER BY {distance_sql()}, c.id) AS place
  FROM points q, points c WHERE q.id <> c.id),
appraised AS (
  SELECT query_id AS id, sum((106 - place) * price) / sum(106 - place) AS appraisal
  FROM ranked WHERE place <= 105 GROUP BY query_id),
discounted AS (
  SELECT l.id, l.feed, l.listing_ref, l.price, a.appraisal, (a.appraisal - l.price) / a.appraisal AS discount
  FROM current_listings l JOIN appraised a USING (id)),
best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feed ORDER BY discount DESC, id) AS INTEGER) AS rank
  FROM discounted WHERE discount > 0)
SELECT id, feed, rank, listing_ref, price, appraisal, discount FROM best WHERE rank <= 50
"""
