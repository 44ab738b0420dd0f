"""Reference SQL (DuckDB dialect) for request and export pricing."""

from nearfield.plans.regression_sql import FEATURE_NAMES, SCALED_CTE, SETTING_SCORES_SQL, distance_sql

_NUM = r"""CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\.[0-9]+)?')
          AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)) THEN TRY_CAST(trim({x}) AS DOUBLE) END"""

# Valid requests scaled with the clean listings' bounds.
REQUESTS_CTE = SCALED_CTE + """,
rsplit AS (
  SELECT request_id,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                     THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                          || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
                     ELSE f END) AS fields
  FROM price_requests),
rtyped AS (
  SELECT request_id, len(fields) AS n_fields,
    """ + _NUM.format(x="fields[6]") + """ AS price,
    """ + _NUM.format(x="fields[7]") + """ AS year,
    (SELECT code FROM codes WHERE field = 'condition' AND value = fields[10]) AS condition,
    (SELECT code FROM codes WHERE field = 'cylinders' AND value = fields[11]) AS cylinders,
    (SELECT code FROM codes WHERE field = 'fuel' AND value = fields[12]) AS fuel,
    """ + _NUM.format(x="fields[13]") + """ AS odometer,
    (SELECT code FROM codes WHERE field = 'title_status' AND value = fields[14]) AS title,
    (SELECT code FROM codes WHERE field = 'transmission' AND value = fields[15]) AS transmission
  FROM rsplit),
rvalid AS (
  SELECT * FROM rtyped
  WHERE n_fields >= 15 AND year IS NOT NULL AND odometer IS NOT NULL AND condition IS NOT NULL
    AND cylinders IS NOT NULL AND fuel IS NOT NULL AND title IS NOT NULL AND transmission IS NOT NULL),
rscaled AS (
  SELECT request_id AS id, price AS ask,
    CASE WHEN yhi = ylo THEN 0.0 ELSE (year - ylo) / (yhi - ylo) END AS year,
    CAST(condition AS DOUBLE) / mc AS condition,
    CAST(cylinders AS DOUBLE) / my AS cylinders,
    CAST(fuel AS DOUBLE) / mf AS fuel,
    CASE WHEN ohi = olo THEN 0.0 ELSE (odometer - olo) / (ohi - olo) END AS odometer,
    CAST(title AS DOUBLE) / mt AS title,
    CAST(transmission AS DOUBLE) / mr AS transmission
  FROM rvalid, bounds, maxcode)
"""


def _ranked(queries: str, k: int) -> str:
    return f""",
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.price, {distance_sql()} AS d2
  FROM {queries} q, scaled c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank FROM pairs),
kept AS (SELECT * FROM ranked WHERE rank <= {k}),
pred AS (
  SELECT query_id, sum(({k} + 1 - rank) * price) / sum({k} + 1 - rank) AS predicted
  FROM kept GROUP BY query_id)
"""


REQUEST_PRICE_ESTIMATES_SQL = REQUESTS_CTE + _ranked("rscaled", 105) + """
SELECT query_id AS request_id, predicted FROM pred
"""

ALIGN_PREDICTIONS_SQL = REQUESTS_CTE + _ranked("rscaled", 105) + """
SELECT r.id AS request_id, r.ask AS actual, p.predicted
FROM rscaled r JOIN pred p ON p.query_id = r.id
WHERE r.ask > 1000 AND r.ask < 200000
"""

REQUEST_NEIGHBORS_SQL = REQUESTS_CTE + _ranked("rscaled", 105) + """
SELECT query_id AS request_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sqrt(d2) AS distance, price FROM kept
"""

REQUEST_PRICE_BANDS_SQL = REQUESTS_CTE + _ranked("rscaled", 50) + """,
votes AS (
  SELECT query_id, CAST(floor((price - 1000.0) / 19900.0) AS INTEGER) AS band, count(*) AS n
  FROM kept GROUP BY 1, 2)
SELECT query_id AS request_id, CAST(arg_min(band, (-n, band)) AS INTEGER) AS band FROM votes GROUP BY query_id
"""

EXPORTS_CTE = SCALED_CTE + """,
exp AS (
  SELECT export_id AS id, price, CAST(year AS DOUBLE) AS year,
    (SELECT code FROM codes WHERE field = 'condition' AND value = e.condition) AS condition,
    (SELECT code FROM codes WHERE field = 'cylinders' AND value = e.cylinders) AS cylinders,
    (SELECT code FROM codes WHERE field = 'fuel' AND value = e.fuel) AS fuel,
    CAST(odometer AS DOUBLE) AS odometer,
    (SELECT code FROM codes WHERE field = 'title_status' AND value = e.title_status) AS title,
    (SELECT code FROM codes WHERE field = 'transmission' AND value = e.transmission) AS transmission
  FROM listing_exports e),
eclean AS (
  SELECT * FROM exp
  WHERE price IS NOT NULL AND isfinite(price) AND price > 1000 AND price < 200000
    AND year IS NOT NULL AND odometer IS NOT NULL AND condition IS NOT NULL AND cylinders IS NOT NULL
    AND fuel IS NOT NULL AND title IS NOT NULL AND transmission IS NOT NULL),
escaled AS (
  SELECT id, price AS ask,
    CASE WHEN yhi = ylo THEN 0.0 ELSE (year - ylo) / (yhi - ylo) END AS year,
    CAST(condition AS DOUBLE) / mc AS condition,
    CAST(cylinders AS DOUBLE) / my AS cylinders,
    CAST(fuel AS DOUBLE) / mf AS fuel,
    CASE WHEN ohi = olo THEN 0.0 ELSE (odometer - olo) / (ohi - olo) END AS odometer,
    CAST(title AS DOUBLE) / mt AS title,
    CAST(transmission AS DOUBLE) / mr AS transmission
  FROM eclean, bounds, maxcode)
"""

FILTER_OUTLIERS_SQL = """
SELECT export_id, price FROM listing_exports WHERE price > 1000 AND price < 200000 AND NOT isnan(price)
"""

EXPORT_INGEST_SQL = EXPORTS_CTE + """
SELECT id, price, year, condition, cylinders, fuel, odometer, title, transmission FROM eclean
"""

COMBINED_LISTINGS_SQL = EXPORTS_CTE + """
SELECT 'feed' AS source, id, price, year, condition, cylinders, fuel, odometer, title, transmission FROM clean
UNION ALL
SELECT 'export', id, price, year, condition, cylinders, fuel, odometer, title, transmission FROM eclean
"""

EXPORT_PRICE_ESTIMATES_SQL = EXPORTS_CTE + _ranked("escaled", 105) + """
SELECT e.id AS export_id, e.ask AS actual, p.predicted FROM escaled e JOIN pred p ON p.query_id = e.id
"""

# Plain and |correlation|-weighted rank means over 105 neighbours; the
# correlations are taken over all clean listings.
# Clean listings ranked for every request by plain and by correlation-weighted distance.
_RANKED_TWICE_CTE = REQUESTS_CTE + """,
corr AS (
  SELECT """ + ",\n         ".join(
    f"CASE WHEN stddev_pop({f}) * stddev_pop(price) > 0 "
    f"THEN covar_pop({f}, price) / (stddev_pop({f}) * stddev_pop(price)) END AS {f}" for f in FEATURE_NAMES) + """
  FROM scaled),
w AS (SELECT """ + ", ".join(f"coalesce(abs({f}), 0.0) AS {f}" for f in FEATURE_NAMES) + """ FROM corr),
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.price, """ + distance_sql() + """ AS d2,
         """ + distance_sql([f"w.{f}" for f in FEATURE_NAMES]) + """ AS wd2
  FROM rscaled q, scaled c, w),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank,
            row_number() OVER (PARTITION BY query_id ORDER BY wd2, neighbor_id) AS wrank
  FROM pairs)
"""

REQUEST_PRICE_ESTIMATES_WEIGHTED_SQL = _RANKED_TWICE_CTE + """,
plain AS (
  SELECT query_id, sum((106 - rank) * price) / sum(106 - rank) AS predicted
  FROM ranked WHERE rank <= 105 GROUP BY query_id),
weighted AS (
  SELECT query_id, sum((106 - wrank) * price) / sum(106 - wrank) AS predicted_weighted
  FROM ranked WHERE wrank <= 105 GROUP BY query_id)
SELECT p.query_id AS request_id, p.predicted, w.predicted_weighted
FROM plain p JOIN weighted w USING (query_id)
"""

# Requests priced with the neighbour count and weighting of lowest hold-out error.
TUNED_PRICE_ESTIMATES_SQL = f"""
WITH best AS (SELECT * FROM ({SETTING_SCORES_SQL}) ORDER BY mae, k, position LIMIT 1)
SELECT * FROM ({_RANKED_TWICE_CTE},
placed AS (
  SELECT query_id, price, variant, k, position, CASE WHEN position >= 2 THEN wrank ELSE rank END AS place
  FROM ranked, best)
SELECT query_id AS request_id, variant, k,
       CASE WHEN position % 2 = 1 THEN sum((k + 1 - place) * price) / sum(k + 1 - place) ELSE avg(price) END AS predicted
FROM placed WHERE place <= k GROUP BY query_id, variant, k, position)
"""
