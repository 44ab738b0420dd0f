"""Reference SQL (DuckDB dialect) for the classification jobs."""

from nearfield.plans.regression_sql import SCALED_CTE, distance_sql

# Band bounds widened by every parsed price of lines with at least 15 fields.
OBSERVED_BOUNDS_CTE = """,
obs AS (
  SELECT least(1000.0, coalesce(min(price), 1000.0)) AS lo, greatest(200000.0, coalesce(max(price), 200000.0)) AS hi
  FROM typed WHERE n_fields >= 15)
"""


def band_classification_sql(observed: bool = False, seed: int = 42, n_test: int = 100, k: int = 50) -> str:
    band = ("CAST(floor((price - obs.lo) / ((obs.hi - obs.lo) / 10)) AS INTEGER)" if observed
            else "CAST(floor((price - 1000.0) / 19900.0) AS INTEGER)")
    source = "scaled, obs" if observed else "scaled"
    return SCALED_CTE + (OBSERVED_BOUNDS_CTE if observed else "") + f""",
points AS (SELECT id, {band} AS band, year, condition, cylinders, fuel, odometer, title, transmission
           FROM {source}),
flagged AS (
  SELECT p.*, CAST(CAST('0x' || substr(md5('{seed}:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) AS HUGEINT)
              * (SELECT n FROM bounds) < CAST({n_test} AS HUGEINT) * 4294967296 AS held_out
  FROM points p),
training AS (SELECT * FROM flagged WHERE NOT held_out),
test AS (
  SELECT h.* FROM flagged h
  WHERE h.held_out AND NOT EXISTS (
    SELECT 1 FROM training t
    WHERE t.band = h.band AND t.year = h.year AND t.condition = h.condition
      AND t.cylinders = h.cylinders AND t.fuel = h.fuel AND t.odometer = h.odometer
      AND t.title = h.title AND t.transmission = h.transmission)),
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.band, {distance_sql()} AS d2
  FROM test q, training c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank FROM pairs),
votes AS (
  SELECT query_id, band, count(*) AS n FROM ranked WHERE rank <= {k} GROUP BY query_id, band),
pred AS (
  SELECT query_id, arg_min(band, (-n, band)) AS predicted FROM votes GROUP BY query_id)
SELECT t.id, CAST(t.band AS INTEGER) AS actual, CAST(p.predicted AS INTEGER) AS predicted
FROM test t JOIN pred p ON p.query_id = t.id
"""


PRICE_CLASSIFICATION_SQL = band_classification_sql()
PRICE_CLASSIFICATION_OBSERVED_SQL = band_classification_sql(observed=True)


def scores_sql(predictions_sql: str) -> str:
    """Pooled precision, macro recall, F1 and legacy forms over ``(actual, predicted)`` rows."""
    return f"""
WITH p AS ({predictions_sql}),
classes AS (SELECT actual AS cls FROM p UNION SELECT predicted FROM p),
t AS (
  SELECT c.cls,
         (SELECT count(*) FROM p WHERE p.actual = c.cls) AS actual_rows,
         (SELECT count(*) FROM p WHERE p.predicted = c.cls) AS predicted_rows,
         (SELECT count(*) FROM p WHERE p.actual = c.cls AND p.predicted = c.cls) AS correct_rows
  FROM classes c),
w AS (
  SELECT sum(actual_rows) AS n, sum(correct_rows) AS correct,
         avg(CASE WHEN actual_rows > 0 THEN correct_rows / actual_rows END) AS recall,
         count(*) FILTER (WHERE correct_rows > 0) AS m,
         avg(CASE WHEN actual_rows > 0 THEN CAST(predicted_rows >= actual_rows AS DOUBLE) END) AS recall_legacy
  FROM t),
w2 AS (
  SELECT w.*, (SELECT sum(predicted_rows) FROM t WHERE t.cls >= 0 AND t.cls < w.m) AS first_m FROM w),
s AS (
  SELECT CASE WHEN n > 0 THEN correct / n END AS precision, recall,
         CASE WHEN m > 0 AND first_m > 0 THEN correct / first_m END AS precision_legacy, recall_legacy
  FROM w2)
SELECT precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision > 0 AND recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       precision_legacy, recall_legacy,
       CASE WHEN precision_legacy IS NULL OR recall_legacy IS NULL THEN NULL
            WHEN precision_legacy > 0 AND recall_legacy > 0
            THEN 2 * precision_legacy * recall_legacy / (precision_legacy + recall_legacy) ELSE 0.0 END AS f1_legacy
FROM s
"""


PRICE_CLASSIFICATION_SCORES_SQL = scores_sql(PRICE_CLASSIFICATION_SQL)

CLASS_TALLIES_SQL = f"""
WITH p AS ({PRICE_CLASSIFICATION_SQL}),
classes AS (SELECT actual AS band FROM p UNION SELECT predicted FROM p)
SELECT c.band,
       (SELECT count(*) FROM p WHERE p.actual = c.band) AS actual_rows,
       (SELECT count(*) FROM p WHERE p.predicted = c.band) AS predicted_rows,
       (SELECT count(*) FROM p WHERE p.actual = c.band AND p.predicted = c.band) AS correct_rows
FROM classes c
"""

CLASS_PRECISION_SQL = f"""
WITH t AS ({CLASS_TALLIES_SQL})
SELECT band, correct_rows / predicted_rows AS precision FROM t WHERE predicted_rows > 0
"""

CLASS_RECALL_SQL = f"""
WITH t AS ({CLASS_TALLIES_SQL})
SELECT band, correct_rows / actual_rows AS recall FROM t WHERE actual_rows > 0
"""

CLASS_F1_SQL = f"""
WITH t AS ({CLASS_TALLIES_SQL}),
pr AS (SELECT band,
              CASE WHEN predicted_rows > 0 THEN correct_rows / predicted_rows END AS precision,
              CASE WHEN actual_rows > 0 THEN correct_rows / actual_rows END AS recall FROM t)
SELECT band, precision, recall,
       CASE WHEN coalesce(precision, 0) > 0 AND coalesce(recall, 0) > 0
            THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM pr
"""

BAND_CONFUSION_SQL = f"""
WITH p AS ({PRICE_CLASSIFICATION_SQL})
SELECT actual, predicted, count(*) AS rows FROM p GROUP BY actual, predicted
"""


def vector_classification_sql(seed: int = 42, n_test: int = 100, k: int = 50) -> str:
    """Held-out labelled vectors classified by vote of their ``k`` nearest."""
    return f"""
WITH pts AS (
  SELECT vec_id AS id, label, list_transform(embedding, lambda x: CAST(x AS DOUBLE)) AS v
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))),
flagged AS (
  SELECT p.*, CAST(CAST('0x' || substr(md5('{seed}:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) AS HUGEINT)
              * (SELECT count(*) FROM pts) < CAST({n_test} AS HUGEINT) * 4294967296 AS held_out
  FROM pts p),
training AS (SELECT * FROM flagged WHERE NOT held_out),
test AS (
  SELECT h.* FROM flagged h
  WHERE h.held_out AND NOT EXISTS (SELECT 1 FROM training t WHERE t.label = h.label AND t.v = h.v)),
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.label,
         list_reduce(list_transform(list_zip(q.v, c.v), lambda z: (z[1] - z[2]) * (z[1] - z[2])),
                     lambda a, b: a + b) AS d2
  FROM test q, training c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank FROM pairs),
votes AS (SELECT query_id, label, count(*) AS n FROM ranked WHERE rank <= {k} GROUP BY query_id, label),
pred AS (SELECT query_id, arg_min(label, (-n, label)) AS predicted FROM votes GROUP BY query_id)
SELECT t.id AS vec_id, CAST(t.label AS INTEGER) AS actual, CAST(p.predicted AS INTEGER) AS predicted
FROM test t JOIN pred p ON p.query_id = t.id
"""


KNN_CLASSIFY_SQL = vector_classification_sql()
EMBEDDING_CLASS_SCORES_SQL = scores_sql(KNN_CLASSIFY_SQL)
