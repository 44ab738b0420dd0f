"""Reference SQL (DuckDB dialect) for partial records, price ranges and overlooked details."""

from nearfield.plans.current_sql import CURRENT_CTE
from nearfield.plans.regression_sql import DEFAULT_SPLIT_CTE, FEATURE_NAMES, SCALED_CTE, distance_sql
from nearfield.plans.requests_sql import REQUESTS_CTE

_POSITION = {"year": 7, "condition": 10, "cylinders": 11, "fuel": 12, "odometer": 13, "title": 14, "transmission": 15}


def _partial(typed: str, fields: str, id_col: str, where: str) -> str:
    """Records of ``typed`` with some features missing and no invalid one, and the scaled form of their features."""
    typed_name = {f: "title_status" if f == "title" and typed == "typed" else f for f in FEATURE_NAMES}
    empty = {f: f"trim(s.fields[{_POSITION[f]}]) = ''" for f in FEATURE_NAMES}
    count = " + ".join(f"CAST({e} AS INTEGER)" for e in empty.values())
    valid = " AND ".join(f"({empty[f]} OR t.{typed_name[f]} IS NOT NULL)" for f in FEATURE_NAMES)
    names = ", ".join(f"CASE WHEN {empty[f]} THEN '{f}' END" for f in FEATURE_NAMES)
    return f""",
partial AS (
  SELECT t.{id_col} AS id, t.price, {", ".join(f"t.{typed_name[f]} AS {f}" for f in FEATURE_NAMES)},
         list_filter([{names}], lambda x: x IS NOT NULL) AS missing
  FROM {typed} t JOIN {fields} s USING ({id_col})
  WHERE len(s.fields) >= 15 AND ({count}) BETWEEN 1 AND 6 AND {valid} AND {where}),
points AS (
  SELECT id, CASE WHEN yhi = ylo THEN year * 0 ELSE (year - ylo) / (yhi - ylo) END AS year,
         CAST(condition AS DOUBLE) / mc AS condition, CAST(cylinders AS DOUBLE) / my AS cylinders,
         CAST(fuel AS DOUBLE) / mf AS fuel, CASE WHEN ohi = olo THEN odometer * 0 ELSE (odometer - olo) / (ohi - olo) END AS odometer,
         CAST(title AS DOUBLE) / mt AS title, CAST(transmission AS DOUBLE) / mr AS transmission
  FROM partial, bounds, maxcode),
near AS (
  SELECT q.id AS query_id, c.id AS neighbor_id, c.price,
         row_number() OVER (PARTITION BY q.id ORDER BY round(sqrt({
        " + ".join(f"coalesce((q.{f} - c.{f}) * (q.{f} - c.{f}), 0)" for f in FEATURE_NAMES)}), 12), c.id) AS place
  FROM points q, scaled c)
"""


FILLED_LISTINGS_SQL = SCALED_CTE + _partial("typed", "split", "line_id", "t.price > 1000 AND t.price < 200000") + """,
own AS (SELECT n.query_id, c.* FROM near n JOIN clean c ON c.id = n.neighbor_id WHERE place <= 50),
""" + ",\n".join(
    f"usual_{f} AS (SELECT query_id AS id, median({f}) AS v FROM own GROUP BY 1)" if f in ("year", "odometer") else
    f"usual_{f} AS (SELECT query_id AS id, arg_min({f}, (-n, {f})) AS v FROM "
    f"(SELECT query_id, {f}, count(*) AS n FROM own GROUP BY 1, 2) GROUP BY 1)" for f in FEATURE_NAMES) + """
SELECT p.id, p.price, """ + ", ".join(f"coalesce(p.{f}, usual_{f}.v) AS {f}" for f in FEATURE_NAMES) + """, missing AS filled
FROM partial p """ + " ".join(f"JOIN usual_{f} ON usual_{f}.id = p.id" for f in FEATURE_NAMES)

PARTIAL_REQUEST_ESTIMATES_SQL = REQUESTS_CTE + _partial("rtyped", "rsplit", "request_id", "true") + """
SELECT p.id AS request_id, CAST(len(missing) AS INTEGER) AS missing, sum((106 - place) * n.price) / sum(106 - place) AS predicted
FROM partial p JOIN near n ON n.query_id = p.id WHERE place <= 105 GROUP BY p.id, len(missing)
"""

REQUEST_PRICE_RANGES_SQL = REQUESTS_CTE + DEFAULT_SPLIT_CTE[len(SCALED_CTE):] + f""",
tested AS (
  SELECT q.id, q.price AS own, c.price, row_number() OVER (PARTITION BY q.id ORDER BY {distance_sql()}, c.id) AS place
  FROM test q, training c),
inside AS (
  SELECT id, least(count(*) FILTER (WHERE price <= own), count(*) FILTER (WHERE price >= own)) AS widest, count(*) AS n
  FROM tested WHERE place <= 105 GROUP BY id),
cuts AS (
  SELECT c, (SELECT count(*) FROM inside WHERE widest >= c) >= 0.9 * (SELECT count(*) FROM inside) AS enough
  FROM range(1, 54) t(c) WHERE c <= (SELECT ceil(max(n) / 2.0) FROM inside)),
chosen AS (SELECT coalesce(max(c) FILTER (WHERE enough), 1) AS cut FROM cuts),
found AS (
  SELECT q.id, c.price, row_number() OVER (PARTITION BY q.id ORDER BY {distance_sql()}, c.id) AS place
  FROM rscaled q, scaled c),
sorted AS (SELECT id, list_sort(list(price)) AS prices FROM found WHERE place <= 105 GROUP BY id)
SELECT id AS request_id, prices[cut] AS price_low, prices[len(prices) + 1 - cut] AS price_high FROM sorted, chosen
"""

OVERLOOKED_DETAILS_SQL = CURRENT_CTE + f""",
points AS (SELECT s.* FROM scaled s JOIN current_listings USING (id)),
ranked AS (
  SELECT q.id, c.price, row_number() OVER (PARTITION BY q.id ORDER BY {distance_sql()}, c.id) AS place
  FROM points q, points c WHERE q.id <> c.id),
appraised AS (SELECT id, sum((106 - place) * price) / sum(106 - place) AS appraisal FROM ranked WHERE place <= 105 GROUP BY id),
said AS (
  SELECT l.price, a.appraisal, list_transform(s.fields, lambda f: lower(f)) AS f
  FROM current_listings l JOIN appraised a USING (id) JOIN split s ON s.line_id = l.id),
details AS (
""" + "  UNION ALL\n".join(f"  SELECT '{name}' AS detail, trim(f[{at}]) AS value, price, appraisal FROM said\n"
                          for name, at in (("region", 3), ("make", 8), ("model", 9), ("drive", 17), ("color", 18))) + r"""
  UNION ALL
  SELECT 'word', unnest(list_distinct(regexp_extract_all(f[19], '[\p{L}\p{M}\p{N}]+'))), price, appraisal FROM said)
SELECT detail, value, count(*) AS listings, sum(price) / sum(appraisal) AS price_ratio
FROM details WHERE value <> '' GROUP BY detail, value
"""
