"""Reference SQL (DuckDB dialect) for scaling, splitting and price regression.

The hold-out hash is ``md5('<seed>:<id>')``; its first eight hex digits are
read as an integer with a ``0x`` cast.  Distances sum squared differences
in feature order, as the Spark jobs do, so tie order agrees exactly.
"""

from nearfield.plans.ingest_sql import FEED_TRIAGE_CTE

# Scaled clean listings: bounds over all clean listings, categories divided
# by the largest code of their vocabulary.
SCALED_CTE = FEED_TRIAGE_CTE + """,
bounds AS (
  SELECT count(*) AS n, min(year) AS ylo, max(year) AS yhi, min(odometer) AS olo, max(odometer) AS ohi
  FROM clean),
maxcode AS (
  SELECT max(code) FILTER (WHERE field = 'condition') AS mc,
         max(code) FILTER (WHERE field = 'cylinders') AS my,
         max(code) FILTER (WHERE field = 'fuel') AS mf,
         max(code) FILTER (WHERE field = 'title_status') AS mt,
         max(code) FILTER (WHERE field = 'transmission') AS mr
  FROM codes),
scaled AS (
  SELECT id, feed, price,
    CASE WHEN yhi = ylo THEN 0.0 ELSE (year - ylo) / (yhi - ylo) END AS year,
    CAST(condition AS DOUBLE) / mc AS condition,
    CAST(cylinders AS DOUBLE) / my AS cylinders,
    CAST(fuel AS DOUBLE) / mf AS fuel,
    CASE WHEN ohi = olo THEN 0.0 ELSE (odometer - olo) / (ohi - olo) END AS odometer,
    CAST(title AS DOUBLE) / mt AS title,
    CAST(transmission AS DOUBLE) / mr AS transmission
  FROM clean, bounds, maxcode)
"""

MINMAX_SCALE_SQL = SCALED_CTE + """
SELECT id, price, year, condition, cylinders, fuel, odometer, title, transmission FROM scaled
"""

COLUMN_BOUNDS_SQL = FEED_TRIAGE_CTE + """
SELECT count(*) AS rows, min(year) AS year_min, max(year) AS year_max, min(odometer) AS odometer_min,
       max(odometer) AS odometer_max, min(price) AS price_min, max(price) AS price_max
FROM clean
"""


def split_cte(seed: int, n_test: int) -> str:
    """Hold-out flags, training rows and test rows of the scaled listings."""
    return SCALED_CTE + f""",
flagged AS (
  SELECT s.*, CAST(CAST('0x' || substr(md5('{seed}:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) AS HUGEINT)
              * (SELECT n FROM bounds) < CAST({n_test} AS HUGEINT) * 4294967296 AS held_out
  FROM scaled s),
training AS (SELECT * FROM flagged WHERE NOT held_out),
test AS (
  SELECT h.* FROM flagged h
  WHERE h.held_out AND NOT EXISTS (
    SELECT 1 FROM training t
    WHERE t.price = h.price AND t.year = h.year AND t.condition = h.condition
      AND t.cylinders = h.cylinders AND t.fuel = h.fuel AND t.odometer = h.odometer
      AND t.title = h.title AND t.transmission = h.transmission))
"""


DEFAULT_SPLIT_CTE = split_cte(42, 1000)

HOLDOUT_SAMPLE_SQL = DEFAULT_SPLIT_CTE + "SELECT id, held_out FROM flagged"
HOLDOUT_SUBTRACT_SQL = DEFAULT_SPLIT_CTE + "SELECT id, price FROM test"
HOLDOUT_COMPLEMENT_SQL = DEFAULT_SPLIT_CTE + "SELECT id, price FROM flagged WHERE held_out"
ROW_COUNT_SQL = DEFAULT_SPLIT_CTE + """
SELECT (SELECT count(*) FROM flagged) AS clean_rows, (SELECT count(*) FROM training) AS training_rows,
       (SELECT count(*) FROM flagged WHERE held_out) AS held_out_rows, (SELECT count(*) FROM test) AS test_rows
"""
DEFAULT_K_SQL = DEFAULT_SPLIT_CTE + """
SELECT count(*) AS training_rows, CAST(floor(sqrt(count(*)) + 0.5) AS INTEGER) AS k FROM training
"""

VALUE_TWINS_SQL = SCALED_CTE + """
SELECT price, year, condition, cylinders, fuel, odometer, title, transmission,
       count(*) AS copies, min(id) AS min_id
FROM scaled
GROUP BY price, year, condition, cylinders, fuel, odometer, title, transmission
HAVING count(*) >= 2
"""


FEATURE_NAMES = ["year", "condition", "cylinders", "fuel", "odometer", "title", "transmission"]


def distance_sql(weights: list[str] | None = None) -> str:
    """Sum of (weighted) squared feature differences between ``q`` and ``c``.

    ``weights`` are SQL expressions, one per feature, such as ``w.year``.
    """
    terms = []
    for i, f in enumerate(FEATURE_NAMES):
        sq = f"((q.{f} - c.{f}) * (q.{f} - c.{f}))"
        terms.append(sq if weights is None else f"({weights[i]} * {sq})")
    return " + ".join(terms)


# Training correlation of each scaled feature with price, and its weight.
CORRELATION_CTE = """,
corr AS (
  SELECT """ + ",\n         ".join(
    f"CASE WHEN stddev_pop({f}) * stddev_pop(price) > 0 "
    f"THEN covar_pop({f}, price) / (stddev_pop({f}) * stddev_pop(price)) END AS {f}" for f in FEATURE_NAMES) + """
  FROM training),
w AS (SELECT """ + ", ".join(f"coalesce(abs({f}), 0.0) AS {f}" for f in FEATURE_NAMES) + """ FROM corr),
ws AS (SELECT """ + ", ".join(f"coalesce({f}, 0.0) AS {f}" for f in FEATURE_NAMES) + """ FROM corr)
"""


def knn_regression_sql(seed: int, n_test: int, k: int | None, ranked: bool = True, weights: str | None = None,
                       extra: str = "") -> str:
    """Predictions of the regression job with ``k`` neighbours (default k when None).

    ``weights`` names a one-row CTE of per-feature weights: ``w`` (absolute
    correlations) or ``ws`` (signed); a negative weighted sum is NaN.
    """
    kk = "(SELECT CAST(floor(sqrt(count(*)) + 0.5) AS BIGINT) FROM training)" if k is None else str(k)
    weight = f"({kk} + 1 - rank)" if ranked else "1"
    dist = distance_sql(None if weights is None else [f"{weights}.{f}" for f in FEATURE_NAMES])
    src = "test q, training c" if weights is None else f"test q, training c, {weights}"
    d2 = f"CASE WHEN ({dist}) < 0 THEN CAST('nan' AS DOUBLE) ELSE ({dist}) END" if weights == "ws" else dist
    return split_cte(seed, n_test) + (CORRELATION_CTE if weights else "") + f""",
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.price, {d2} AS d2
  FROM {src}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank FROM pairs),
pred AS (
  SELECT query_id, sum({weight} * price) / sum({weight}) AS predicted
  FROM ranked WHERE rank <= {kk} GROUP BY query_id)
SELECT t.id, t.price AS actual, p.predicted{extra} FROM test t JOIN pred p ON p.query_id = t.id
"""


PRICE_REGRESSION_SQL = knn_regression_sql(42, 1000, 105)


KNN_JOIN_SQL = DEFAULT_SPLIT_CTE + f""",
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.price, {distance_sql()} AS d2
  FROM test q, training c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank FROM pairs)
SELECT query_id, neighbor_id, CAST(rank AS INTEGER) AS rank, sqrt(d2) AS distance, price
FROM ranked WHERE rank <= 105
"""

PAIR_DISTANCE_SQL = DEFAULT_SPLIT_CTE + f"""
SELECT q.id AS query_id, c.id AS neighbor_id, sqrt({distance_sql()}) AS distance
FROM test q, training c
"""

LEAVE_ONE_OUT_SQL = SCALED_CTE + f""",
pairs AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.price, {distance_sql()} AS d2
  FROM scaled q, scaled c WHERE q.id <> c.id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY d2, neighbor_id) AS rank FROM pairs),
pred AS (
  SELECT query_id, sum((105 + 1 - rank) * price) / sum(105 + 1 - rank) AS predicted
  FROM ranked WHERE rank <= 105 GROUP BY query_id)
SELECT s.id, s.price AS actual, p.predicted FROM scaled s JOIN pred p ON p.query_id = s.id
"""

KNN_REGRESS_MEAN_SQL = knn_regression_sql(42, 1000, None, ranked=False)
KNN_REGRESS_RANK_SQL = knn_regression_sql(42, 1000, None, ranked=True)
KNN_REGRESS_CORR_SQL = knn_regression_sql(42, 1000, None, ranked=False, weights="w")
KNN_REGRESS_CORR_RANK_SQL = knn_regression_sql(42, 1000, None, ranked=True, weights="w")
KNN_REGRESS_CORR_SIGNED_SQL = knn_regression_sql(42, 1000, None, ranked=False, weights="ws")

PAIR_DISTANCE_WEIGHTED_SQL = DEFAULT_SPLIT_CTE + CORRELATION_CTE + f"""
SELECT q.id AS query_id, c.id AS neighbor_id, sqrt({distance_sql([f"w.{f}" for f in FEATURE_NAMES])}) AS distance
FROM test q, training c, w
"""

FEATURE_CORRELATIONS_SQL = DEFAULT_SPLIT_CTE + CORRELATION_CTE + """
SELECT feature, CAST(position AS INTEGER) AS position, correlation FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{f}' AS feature, {i + 1} AS position, {f} AS correlation FROM corr"
    for i, f in enumerate(FEATURE_NAMES)) + """
)
"""

CORRELATION_WEIGHTS_SQL = DEFAULT_SPLIT_CTE + CORRELATION_CTE + """
SELECT feature, CAST(position AS INTEGER) AS position, weight FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{f}' AS feature, {i + 1} AS position, {f} AS weight FROM w"
    for i, f in enumerate(FEATURE_NAMES)) + """
)
"""

PRICE_REGRESSION_SCORES_SQL = f"""
WITH r AS ({PRICE_REGRESSION_SQL}),
tr AS ({DEFAULT_SPLIT_CTE} SELECT count(*) AS n FROM training)
SELECT (SELECT n FROM tr) AS training_rows, count(*) AS test_rows, CAST(105 AS INTEGER) AS k,
       avg(abs(actual - predicted)) AS mae,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / actual END) AS mape
FROM r
"""

_BY_FEED = knn_regression_sql(42, 1000, 105, extra=", t.feed")

MEAN_ABS_ERROR_SQL = f"""
WITH r AS ({_BY_FEED})
SELECT feed, count(*) AS test_rows, avg(abs(actual - predicted)) AS mae FROM r GROUP BY feed
"""

MEAN_ABS_PCT_ERROR_SQL = f"""
WITH r AS ({_BY_FEED})
SELECT feed, count(*) AS test_rows,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / actual END) AS mape
FROM r GROUP BY feed
"""

WRITE_RESULTS_CSV_SQL = PRICE_REGRESSION_SQL


def _scores_of(sql: str) -> str:
    return f"""(SELECT count(*) AS test_rows, avg(abs(actual - predicted)) AS mae,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / actual END) AS mape
FROM ({sql}))"""


HOLDOUT_TRIAL_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({t} AS INTEGER) AS trial, test_rows, mae, mape FROM {_scores_of(knn_regression_sql(42 + t, 1000, 105))}"
    for t in range(3))

K_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS k, CAST(0 AS INTEGER) AS trial, mae, mape "
    f"FROM {_scores_of(knn_regression_sql(42, 1000, k))}"
    for k in range(50, 601, 55))


def _summary(sql: str, key: str) -> str:
    return f"""
WITH r AS ({sql})
SELECT {key}, count(*) AS trials, avg(mae) AS mae_mean, median(mae) AS mae_median,
       avg(mape) AS mape_mean, median(mape) AS mape_median
FROM r GROUP BY {key}
"""


K_SWEEP_SUMMARY_SQL = _summary(K_SWEEP_SQL, "k")

K_SELECTION_SQL = f"""
WITH s AS ({K_SWEEP_SUMMARY_SQL})
SELECT k, mae_mean, mape_mean FROM s WHERE mae_mean IS NOT NULL ORDER BY mae_mean, k LIMIT 1
"""

_VARIANTS = [("No Weights", False, None), ("Positional Weight", True, None),
             ("Correlation Weight", False, "w"), ("Correlation & Positional Weight", True, "w")]

WEIGHTING_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS variant, CAST({t} AS INTEGER) AS trial, mae, mape "
    f"FROM {_scores_of(knn_regression_sql(42 + t, 1000, None, ranked=ranked, weights=wt))}"
    for t in range(3) for name, ranked, wt in _VARIANTS)

WEIGHTING_SUMMARY_SQL = _summary(WEIGHTING_COMPARISON_SQL, "variant")

# (variant, ranked, weights, k or None for the default, trial) of each run; run r splits with seed 42 + r.
_SPLIT_RUNS = [("Positional Weight", True, None, k, 0) for k in range(50, 601, 55)] + [
    (name, ranked, wt, None, t) for t in range(3) for name, ranked, wt in _VARIANTS]


def _default_k_of(seed: int) -> str:
    return f"({split_cte(seed, 1000)} SELECT floor(sqrt(count(*)) + 0.5) FROM training)"


INDEPENDENT_SPLIT_TESTS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS INTEGER) AS run, '{name}' AS variant, CAST({k or _default_k_of(42 + r)} AS INTEGER) AS k, "
    f"CAST({t} AS INTEGER) AS trial, test_rows, mae, mape "
    f"FROM {_scores_of(knn_regression_sql(42 + r, 1000, k, ranked=ranked, weights=wt))}"
    for r, (name, ranked, wt, k, t) in enumerate(_SPLIT_RUNS))

# Hold-out error of every neighbour count with every weighting.
SETTING_SCORES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({k} AS INTEGER) AS k, '{name}' AS variant, {position} AS position, mae "
    f"FROM {_scores_of(knn_regression_sql(42, 1000, k, ranked=ranked, weights=wt))}"
    for k in range(50, 601, 55) for position, (name, ranked, wt) in enumerate(_VARIANTS))
