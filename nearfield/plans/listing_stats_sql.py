"""Reference SQL (DuckDB dialect) for bands and statistics of clean listings."""

from nearfield.plans.classification_sql import OBSERVED_BOUNDS_CTE
from nearfield.plans.ingest_sql import FEED_TRIAGE_CTE
from nearfield.plans.regression_sql import FEATURE_NAMES, SCALED_CTE

_BAND = "CAST(floor((price - 1000.0) / 19900.0) AS INTEGER)"

BUCKET_LABEL_SQL = FEED_TRIAGE_CTE + f"SELECT id, price, {_BAND} AS band FROM clean"

BUCKET_LABEL_OBSERVED_SQL = FEED_TRIAGE_CTE + OBSERVED_BOUNDS_CTE + """
SELECT id, price, CAST(floor((price - obs.lo) / ((obs.hi - obs.lo) / 10)) AS INTEGER) AS band FROM clean, obs
"""

PREPARE_CLASSES_SQL = SCALED_CTE + f"""
SELECT id, {_BAND} AS band, year, condition, cylinders, fuel, odometer, title, transmission FROM scaled
"""

ASSEMBLE_FEATURES_SQL = SCALED_CTE + """
SELECT id, price AS label, [year, condition, cylinders, fuel, odometer, title, transmission] AS features
FROM scaled
"""

PEARSON_CORR_SQL = FEED_TRIAGE_CTE + """,
m AS (SELECT avg(year) AS mx, avg(price) AS my FROM clean),
s AS (SELECT count(*) AS rows, sum((year - mx) * (price - my)) AS sxy,
             sum((year - mx) * (year - mx)) AS sxx, sum((price - my) * (price - my)) AS syy
      FROM clean, m)
SELECT rows, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation FROM s
"""

GROUP_MODE_SQL = FEED_TRIAGE_CTE + f""",
c AS (SELECT feed, {_BAND} AS band, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT feed, CAST(arg_min(band, (-n, band)) AS INTEGER) AS band, max(n) AS listings FROM c GROUP BY feed
"""

CLASS_COUNTS_SQL = FEED_TRIAGE_CTE + f"""
SELECT {_BAND} AS band, count(*) AS listings FROM clean GROUP BY 1
"""

# Correlations within each feed, about the means of all feeds.
FEED_CORRELATIONS_SQL = FEED_TRIAGE_CTE + ",\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT feed, '{f}' AS feature, CAST({f} AS DOUBLE) AS x, price AS y FROM clean" for f in FEATURE_NAMES) + """),
m AS (SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mx, avg(y) AS my FROM long GROUP BY feature),
s AS (SELECT feed, feature, count(*) AS listings, sum((x - mx) * (y - my)) AS sxy,
             sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
      FROM long JOIN m USING (feature) GROUP BY feed, feature)
SELECT feed, feature, listings, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation FROM s
"""
