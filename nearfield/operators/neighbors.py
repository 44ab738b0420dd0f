"""Exact k-nearest-neighbour joins.

``knn_join(queries, candidates, space, k)`` returns, for every query row,
its ``k`` nearest candidate rows by (optionally weighted) squared Euclidean
distance, ties broken by the smaller candidate id.  Three strategies give
the same rows:

``broadcast``
    Every candidate is paired with every query: the query side is broadcast
    after a size check, the candidate side is scanned where it lies, and a
    ``row_number`` window keeps the first ``k`` pairs per query.  Spark plans
    the window limit partially before the shuffle, so at most ``k`` rows per
    query leave each candidate partition.  Cost is ``|Q| * |C|`` distance
    evaluations; used for tiny inputs and as the baseline the other
    strategies are tested against.

``blocks``
    The same exact result without materialising pairs: the size-checked
    query matrix is shipped to every task, which keeps a running top ``k``
    per query over its candidate partition in NumPy; a window merges the
    partitions.  The default for spaces without discrete features (such as
    embedding vectors).

``cells``
    For spaces with discrete features (vocabulary codes), such as listings.
    The space is cut into cells of a small multiple of ``k`` candidates, laid
    out on a bounded sample.  Queries of the same cell are planned together:
    the boxes of the cells alone bound their k-th distance, and with it the
    cells that can hold a neighbour.  Queries of adjoining cells then meet
    all those candidates in one task, which finds and ranks their
    neighbours; no neighbour is shuffled.  The work per query stays about
    level as the table grows.
    The cells can be kept (``cell_index``) and searched again with other
    queries, weights or parts of the table.

Distances sum squared differences in feature order, ``w * (d * d)`` when
weighted, so every engine that follows that order gets identical doubles
and therefore identical tie order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.operators.cells import NOT_A_NUMBER, SpaceTree, box_bounds, nearest_rows, smallest, split_space
from nearfield.session import broadcast_if_small, materialize, small_enough

# Largest query side that is broadcast by the brute-force strategy.
MAX_BROADCAST_QUERIES = 200_000
# A cell holds about this many times k candidates, and at least MIN_CELL_ROWS.
CELL_NEIGHBORS = 4
MIN_CELL_ROWS = 512
# Cells that a space is cut into at most; in larger tables each cell is cut further by the task that searches it.
MAX_CELLS = 16_384
# Sampled candidates per cell when the cells are laid out.
SAMPLE_PER_CELL = 16
# By how much approximate neighbours may be further than exact ones.
APPROX_STRETCH = 0.5
# Bounds between queries' cells and all cells that are computed at once.
PLAN_VALUES = 500_000
# Neighbour rows that a task returns for one group of queries, about, and candidates that it holds.
MAX_TASK_NEIGHBORS = 250_000
MAX_TASK_CANDIDATES = 150_000
# A cell with this many times the usual rows is looked through for copies of one point.
CROWDED = 8
# Queries in a cell with this many times the usual extent are planned in parts.
WIDE = 4
# Most parts of one cell's queries.
CELL_PARTS = 64
# Rows of a search's plan that may be broadcast.
MAX_PLAN_ROWS = 500_000
# Spark limits ranked rows before the shuffle up to this rank by default.
WINDOW_LIMIT = 1000
# Parts that a key's rows are ranked in beyond that.
KEY_PARTS = 64


@dataclass(frozen=True)
class FeatureSpace:
    """Feature columns of a metric space, in distance order.

    ``discrete`` names the features that take few exact values (vocabulary
    codes); a space that has some is searched by cells.  ``weights`` (one per
    feature, default 1) multiply the squared differences.  Distances rounded
    to ``digits`` decimals tie when they differ by less.
    """

    features: tuple[str, ...]
    discrete: tuple[str, ...] = ()
    weights: tuple[float, ...] | None = None
    digits: int | None = None

    def weight(self, f: str) -> float:
        if self.weights is None:
            return 1.0
        return float(self.weights[self.features.index(f)])

    def weight_array(self) -> np.ndarray:
        return np.array([self.weight(f) for f in self.features])

    def with_weights(self, weights) -> "FeatureSpace":
        return replace(self, weights=tuple(float(w) for w in weights))

    @property
    def signed(self) -> bool:
        return self.weights is not None and any(w < 0 for w in self.weights)


def squared_distance(space: FeatureSpace, left: str = "q_", right: str = "c_") -> Column:
    """Sum over features of ``w * (l - r)^2``, in feature order."""
    total = None
    for f in space.features:
        d = F.col(f"{left}{f}") - F.col(f"{right}{f}")
        term = d * d if space.weights is None else F.lit(space.weight(f)) * (d * d)
        total = term if total is None else total + term
    if space.signed:
        total = F.when(total < 0, F.lit(float("nan"))).otherwise(total)
    return total


def pair_frame(queries: DataFrame, candidates: DataFrame, space: FeatureSpace,
               query_id: str = "id", candidate_id: str = "id",
               payload: tuple[str, ...] = (), max_queries: int = MAX_BROADCAST_QUERIES) -> DataFrame:
    """Every (query, candidate) pair with ``d2``.

    The query side is broadcast after checking that it has at most
    ``max_queries`` rows; the candidate side is never shuffled.
    """
    ok, n = small_enough(queries, max_queries)
    if not ok:
        raise ValueError(f"query side has {n} rows, more than the {max_queries} that may be broadcast")
    q = queries.select(F.col(query_id).alias("query_id"), *[F.col(f).alias(f"q_{f}") for f in space.features])
    c = candidates.select(F.col(candidate_id).alias("neighbor_id"), *payload,
                          *[F.col(f).alias(f"c_{f}") for f in space.features])
    return c.join(F.broadcast(q), how="inner").withColumn("d2", squared_distance(space))


def pair_distance(queries: DataFrame, candidates: DataFrame, space: FeatureSpace,
                  query_id: str = "id", candidate_id: str = "id") -> DataFrame:
    """``query_id, neighbor_id, distance`` for every pair."""
    pairs = pair_frame(queries, candidates, space, query_id, candidate_id)
    return pairs.select("query_id", "neighbor_id", F.sqrt("d2").alias("distance"))


def _first_rows(rows: DataFrame, keys: list[str], order: list[str], k: int, rank: str = "rn") -> DataFrame:
    """The first ``k`` rows of each key, with their ``rank``.

    Up to ``WINDOW_LIMIT`` Spark itself keeps only ``k`` rows of a key in each
    task before the shuffle.  Beyond it, rows are first ranked within salted
    parts of their key, so that no task sorts all rows of a hot key.
    """
    if k > WINDOW_LIMIT:
        salted = Window.partitionBy(*keys, "salt").orderBy(*order)
        rows = (rows.withColumn("salt", F.pmod(F.xxhash64("neighbor_id"), F.lit(KEY_PARTS)))
                .withColumn(rank, F.row_number().over(salted)).filter(F.col(rank) <= k).drop("salt", rank))
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col(rank) <= k)


def _top_k(pairs: DataFrame, k: int, payload: tuple[str, ...]) -> DataFrame:
    ranked = _first_rows(pairs, ["query_id"], ["d2", "neighbor_id"], k, "rank")
    return ranked.select("query_id", "neighbor_id", F.col("rank").cast("int").alias("rank"),
                         "d2", F.sqrt("d2").alias("distance"), *payload)


def knn_broadcast(queries: DataFrame, candidates: DataFrame, space: FeatureSpace, k: int,
                  query_id: str = "id", candidate_id: str = "id", payload: tuple[str, ...] = (),
                  exclude_self: bool = False) -> DataFrame:
    """Brute-force exact kNN: all pairs, then the first ``k`` per query."""
    pairs = pair_frame(queries, candidates, space, query_id, candidate_id, payload)
    if exclude_self:
        pairs = pairs.filter(F.col("neighbor_id") != F.col("query_id"))
    return _top_k(pairs, k, payload)


def _bounded(n: int, most: int) -> int:
    """How many parts hold ``n`` rows at about ``most`` each."""
    return max(math.ceil(n / most), 1)


def _meet(queries: DataFrame, cands: DataFrame, tasks: int, space: FeatureSpace, k: int, payload: tuple[str, ...],
          carry: tuple[str, ...], exclude_self: bool) -> DataFrame:
    """Each query's ``k`` nearest candidates of its group, ranked."""
    keys = ["lacks", "home", "q_part", "c_part"]
    weights = space.weight_array()
    names, feats = [f"q_{f}" for f in space.features], [f"c_{f}" for f in space.features]

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(c) == 0:
            return pd.DataFrame({name: [] for name in schema.names})
        ids = q["query_id"].to_numpy()
        q_row, c_row, d2 = nearest_rows(ids, q[names].to_numpy(np.float64), c["neighbor_id"].to_numpy(),
                                        c[feats].to_numpy(np.float64), k, weights, exclude_self, space.digits)
        new = np.flatnonzero(np.r_[True, q_row[1:] != q_row[:-1]])
        rank = np.arange(len(q_row)) - np.repeat(new, np.diff(np.r_[new, len(q_row)])) + 1
        out = c[["neighbor_id", *payload]].iloc[c_row].reset_index(drop=True)
        return out.assign(query_id=ids[q_row], rank=rank, d2=d2, **{name: q[name].to_numpy()[q_row] for name in carry})[schema.names]

    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("neighbor_id", T.LongType()),
                           T.StructField("rank", T.IntegerType()), T.StructField("d2", T.DoubleType()),
                           *[cands.schema[c] for c in payload], *[queries.schema[c] for c in carry]])
    return (queries.repartition(tasks, *keys).groupBy(*keys)
            .cogroup(cands.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(search, schema))


@dataclass(frozen=True)
class CellIndex:
    """Candidates stored with their cells, and the box of each cell.

    One index serves any weights of its features, any queries and any part of
    its rows: the boxes bound them all.
    """

    table: DataFrame  # neighbor_id, payload columns, c_<feature> columns, cell
    payload: tuple[str, ...]
    boxes: pd.DataFrame  # cell, n, then the lowest and highest values of each feature
    tree: SpaceTree

    def sizes(self, keep: Callable[[Column], Column] | None) -> pd.DataFrame:
        """``boxes`` with the cells and row counts that are left when only some ids may be neighbours."""
        if keep is None:
            return self.boxes
        left = self.table.filter(keep(F.col("neighbor_id"))).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).toPandas()
        return left.merge(self.boxes.drop(columns="n"), on="cell").sort_values("cell")


def cell_index(candidates: DataFrame, space: FeatureSpace, k: int, candidate_id: str = "id",
               payload: tuple[str, ...] = (), rows: int | None = None) -> CellIndex:
    """Lay out cells for searches of about ``k`` neighbours and store the candidates with them.

    Every row needs a value in every feature; ids are integers.  ``rows`` is
    the number of candidates where it is known.
    """
    points = [F.col(f"c_{f}") for f in space.features]
    cands = candidates.select(F.col(candidate_id).cast("long").alias("neighbor_id"), *payload,
                              *[F.col(f).cast("double").alias(f"c_{f}") for f in space.features])
    n = cands.count() if rows is None else rows
    cells = min(_bounded(n, max(CELL_NEIGHBORS * k, MIN_CELL_ROWS)), MAX_CELLS)
    share = min(1.0, SAMPLE_PER_CELL * cells / max(n, 1))
    sample = cands.select(*points).sample(share, seed=0).toPandas().to_numpy(np.float64)
    tree = split_space(sample, space.weight_array(), len(sample) / cells)

    @F.pandas_udf("long")
    def cell_of(*values: pd.Series) -> pd.Series:
        return pd.Series(tree.cells_of(np.column_stack([v.to_numpy(np.float64) for v in values])))

    table = materialize(cands.withColumn("cell", cell_of(*points)))
    boxes = table.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *[F.min(p).alias(f"low{i}") for i, p in enumerate(points)],
                                      *[F.max(p).alias(f"high{i}") for i, p in enumerate(points)]).orderBy("cell").toPandas()
    return CellIndex(table, payload, boxes, tree)


def _cell_parts(points: np.ndarray, cells: np.ndarray, boxes: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """The part of its cell that each point is planned with, from 0 to ``CELL_PARTS - 1``.

    Cells at the edge of the data are far wider than others, and most of their
    points lie near one side.  Parts halve towards both sides of the cell's
    widest feature, so that few far points don't widen the search of the rest.
    """
    part = np.zeros(len(points), dtype=np.int64)
    if len(boxes) == 0:
        return part
    low, high = np.split(boxes.iloc[:, 2:].to_numpy(np.float64), 2, axis=1)
    extent = np.sqrt(np.abs(weights)) * (high - low)
    widest = extent.argmax(axis=1)
    number, most = boxes["cell"].to_numpy(), extent.max(axis=1)
    at = np.minimum(np.searchsorted(number, cells), len(number) - 1)
    rows = np.flatnonzero((most[at] > WIDE * np.median(most)) & (number[at] == cells))
    at = at[rows]
    f = widest[at]
    share = (points[rows, f] - low[at, f]) / (high[at, f] - low[at, f])
    known = ~np.isnan(share)
    rows, share = rows[known], np.clip(share[known], 0.0, 1.0)
    side = np.maximum(np.minimum(share, 1.0 - share), 2.0 ** -(CELL_PARTS // 2 - 1))
    part[rows] = np.floor(-np.log2(side)).astype(np.int64) + np.where(share > 0.5, CELL_PARTS // 2, 0)
    return part


def _plan_groups(queries: DataFrame, boxes: pd.DataFrame, space: FeatureSpace, k: int, want: int, stretch: float) -> DataFrame:
    """``lacks, leaf, n, home, cells``: the group of every cell of queries, and the cells that it has to meet.

    Groups hold neighbouring cells, so that candidates near them are sent once.
    """
    weights = space.weight_array()
    number, size = boxes["cell"].to_numpy(), boxes["n"].to_numpy()
    low, high = np.split(boxes.iloc[:, 2:].to_numpy(np.float64), 2, axis=1)
    # With negative weights any cell may hold neighbours, so only the queries are dealt out.
    stretches = np.zeros(len(size), dtype=np.int64) if space.signed else np.cumsum(size) // MAX_TASK_CANDIDATES
    per_group = max(MAX_TASK_NEIGHBORS // k, 1)
    names = [f"q_{f}" for f in space.features]

    def plan(batches):
        for batch in batches:
            step = max(PLAN_VALUES // max(len(number), 1), 1)
            for start in range(0, len(batch) if len(number) else 0, step):
                pdf = batch.iloc[start:start + step]
                least, most = box_bounds(pdf[[f"low_{n}" for n in names]].to_numpy(np.float64),
                                         pdf[[f"high_{n}" for n in names]].to_numpy(np.float64), low, high, weights, space.digits)
                cells = []
                for gap, far in zip(least, most):
                    order = np.argsort(far, kind="stable")
                    enough = np.searchsorted(np.cumsum(size[order]), want)
                    reach = far[order[enough]] if enough < len(order) else np.inf
                    meet = gap <= reach / (1 + stretch) ** 2
                    meet[order[:enough + 1]] = True
                    cells.append(number[meet])
                at = np.minimum(np.searchsorted(number, pdf["leaf"].to_numpy() // CELL_PARTS), len(number) - 1)
                home = (pdf["before"].to_numpy() // per_group) * (stretches[-1] + 1) + stretches[at]
                yield pdf[["lacks", "leaf", "n"]].assign(home=home, cells=cells)

    spread = [f(name).alias(f"{side}_{name}") for side, f in (("low", F.min), ("high", F.max)) for name in names]
    groups = queries.groupBy("lacks", "leaf").agg(F.count(F.lit(1)).alias("n"), *spread)
    before = F.sum("n").over(Window.partitionBy("lacks").orderBy("leaf")) - F.col("n")
    # Few rows, but each is compared with all cells.
    groups = groups.withColumn("before", before).repartition(queries.sparkSession.sparkContext.defaultParallelism, "lacks", "leaf")
    return materialize(groups.mapInPandas(plan, "lacks long, leaf long, n long, home long, cells array<long>"))


def search_cells(index: CellIndex, queries: DataFrame, space: FeatureSpace, k: int, query_id: str = "id",
                 exclude_self: bool = False, stretch: float = 0.0,
                 keep: Callable[[Column], Column] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """kNN over the stored cells (see module notes), as ``knn_join`` returns it.

    Exact with ``stretch`` 0.  Otherwise cells further than the bound over
    ``1 + stretch`` are left out, and a query's k-th distance is at most
    ``1 + stretch`` times the exact one.  ``keep`` says by id which candidates
    may be neighbours.  A feature that a query lacks (null) is left out of its
    distances.  The ``carry`` columns of a query come along with its neighbours.
    """
    spark = index.table.sparkSession
    want = k + exclude_self
    boxes = index.sizes(keep)
    cands = index.table if keep is None else index.table.filter(keep(F.col("neighbor_id")))
    tree = index.tree
    names, feats = [f"q_{f}" for f in space.features], [f"c_{f}" for f in space.features]

    @F.pandas_udf("long")
    def leaf_of(*values: pd.Series) -> pd.Series:
        points = np.column_stack([v.to_numpy(np.float64) for v in values])
        cells = tree.cells_of(points)
        return pd.Series(cells * CELL_PARTS + _cell_parts(points, cells, boxes, weights))

    weights = space.weight_array()
    q = queries.select(F.col(query_id).cast("long").alias("query_id"), *carry,
                       *[F.col(f).cast("double").alias(f"q_{f}") for f in space.features])
    lacks = sum((F.when(F.isnull(name) | F.isnan(name), 2 ** i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    q = materialize(q.withColumns({"lacks": lacks.cast("long"), "leaf": leaf_of(*names)}))
    plan = _plan_groups(q, boxes, space, k, want, stretch)
    meet = plan.select("lacks", "home", F.explode("cells").alias("cell")).distinct()
    sizes = F.broadcast(spark.createDataFrame(list(zip(boxes["cell"].tolist(), boxes["n"].tolist())), "cell long, rows long"))
    homes = (plan.groupBy("lacks", "home").agg(F.sum("n").alias("n"))
             .join(meet.join(sizes, "cell").groupBy("lacks", "home").agg(F.sum("rows").alias("rows")), ["lacks", "home"]).collect())
    # A group is dealt out when it has far more queries or candidates than a task should hold.
    parts = [(r["lacks"], r["home"], _bounded(r["n"] * k, 2 * MAX_TASK_NEIGHBORS), _bounded(r["rows"], 2 * MAX_TASK_CANDIDATES))
             for r in homes]

    # Copies of one point beyond its lowest ids are nobody's neighbours; without
    # them a point that a third of the rows share costs no more than any other.
    crowded = boxes["cell"][boxes["n"] > CROWDED * max(boxes["n"].median(), want)].tolist() if len(boxes) else []
    if crowded:
        full = F.col("cell").isin(crowded)
        cands = cands.filter(~full).unionByName(_first_rows(cands.filter(full), ["cell", *feats], ["neighbor_id"], want).drop("rn"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def found(some: list[tuple]) -> DataFrame:
        dealt = F.broadcast(spark.createDataFrame(some, "lacks long, home long, q_parts long, c_parts long"))
        visits = broadcast_if_small(plan.select("lacks", "leaf", "home").join(dealt, ["lacks", "home"]), MAX_PLAN_ROWS)
        left = (q.join(visits, ["lacks", "leaf"]).withColumn("q_part", F.pmod(F.xxhash64("query_id"), "q_parts"))
                .withColumn("c_part", every("c_parts")).drop("q_parts", "c_parts", "leaf"))
        right = (cands.join(broadcast_if_small(meet.join(dealt, ["lacks", "home"]), MAX_PLAN_ROWS), "cell")
                 .withColumn("c_part", F.pmod(F.xxhash64("neighbor_id"), "c_parts"))
                 .withColumn("q_part", every("q_parts")).drop("q_parts", "c_parts", "cell"))
        tasks = max(sum(p[2] * p[3] for p in some), spark.sparkContext.defaultParallelism)
        # New names for the side that shares the plan's columns, so that the two can be grouped together.
        return _meet(left, right.toDF(*right.columns), tasks, space, k, index.payload, carry, exclude_self)

    extra = (*index.payload, *carry)
    whole, split = [p for p in parts if p[3] == 1], [p for p in parts if p[3] > 1]
    out = None
    if whole or not split:
        out = found(whole).select("query_id", "neighbor_id", "rank", "d2", F.sqrt("d2").alias("distance"), *extra)
    if split:
        merged = _top_k(found(split).drop("rank"), k, extra)
        out = merged if out is None else out.unionByName(merged)
    if not space.signed:
        return out
    return out.withColumn("d2", F.when(F.col("d2") < NOT_A_NUMBER, F.col("d2")).otherwise(F.lit(float("nan")))).withColumn(
        "distance", F.sqrt("d2"))


def knn_cells(queries: DataFrame, candidates: DataFrame, space: FeatureSpace, k: int,
              query_id: str = "id", candidate_id: str = "id", payload: tuple[str, ...] = (),
              exclude_self: bool = False, stretch: float = 0.0) -> DataFrame:
    """One search over cells made for it."""
    index = cell_index(candidates, space, k + exclude_self, candidate_id, payload)
    return search_cells(index, queries, space, k, query_id, exclude_self, stretch)


# Largest query matrix (rows x features, 8 bytes each) shipped to every task
# by the block kernel in one pass; larger query sides run in hash slices.
MAX_BLOCK_QUERY_VALUES = 4_000_000
# Largest running top-k state (queries x k) a block task holds; it costs
# about 32 bytes per entry.  Larger query sides run in hash slices.
MAX_BLOCK_TOP_ENTRIES = 4_000_000
# Largest distance block (queries x candidates) a task computes at once.
_BLOCK_CELLS = 4_000_000
# Distance evaluations one block task is given before the candidates are
# spread over more tasks.
BLOCK_PAIRS_PER_TASK = 20_000_000


def knn_blocks(queries: DataFrame, candidates: DataFrame, space: FeatureSpace, k: int,
               query_id: str = "id", candidate_id: str = "id", payload: tuple[str, ...] = (),
               exclude_self: bool = False, max_query_values: int = MAX_BLOCK_QUERY_VALUES) -> DataFrame:
    """Exact kNN by a vectorised top-k over each candidate partition.

    The query side is size-checked and shipped to every task as one
    matrix.  Each task streams its candidates in Arrow batches, computes
    distances block by block in NumPy (squared differences summed in
    feature order, as in SQL) and keeps a running top ``k`` per query; only
    those rows leave the task, and a window merges the partitions.  No
    (query, candidate) pair is ever materialised as a row.

    Every task emits up to ``k`` rows per query, so candidates run in at
    most one task per core: more partitions are coalesced (no shuffle), and
    fewer are spread round-robin when a task would otherwise carry more than
    ``BLOCK_PAIRS_PER_TASK`` distance evaluations.  A query side over
    ``max_query_values`` matrix entries or ``MAX_BLOCK_TOP_ENTRIES`` top-k
    entries runs in hash slices, one pass over the candidates each.
    Payload columns must be numeric.
    """
    feats = list(space.features)
    n_q = queries.count()
    n_c = candidates.count()
    slices = max(math.ceil(n_q * max(len(feats), 1) / max_query_values),
                 math.ceil(n_q * k / MAX_BLOCK_TOP_ENTRIES), 1)
    if slices == 1:
        return _blocks_pass(queries, candidates, space, k, query_id, candidate_id, payload, exclude_self,
                            n_q * n_c)
    # Every query falls in exactly one hash slice, and the union of the
    # slices is the whole result.
    slot = F.pmod(F.xxhash64(F.col(query_id)), F.lit(slices))
    out = None
    for i in range(slices):
        part = _blocks_pass(queries.filter(slot == i), candidates, space, k, query_id, candidate_id, payload,
                            exclude_self, math.ceil(n_q / slices) * n_c)
        out = part if out is None else out.unionByName(part)
    return out


def _blocks_pass(queries: DataFrame, candidates: DataFrame, space: FeatureSpace, k: int, query_id: str,
                 candidate_id: str, payload: tuple[str, ...], exclude_self: bool, pairs: int) -> DataFrame:
    """One pass of the block kernel with the whole of ``queries`` shipped."""
    feats = list(space.features)
    qpdf = queries.select(F.col(query_id).cast("long").alias("query_id"),
                          *[F.col(f).cast("double").alias(f) for f in feats]).toPandas()
    spark = candidates.sparkSession
    shipped = spark.sparkContext.broadcast((qpdf["query_id"].to_numpy(np.int64),
                                            qpdf[feats].to_numpy(np.float64)))
    weights = None if space.weights is None else np.asarray(space.weights, dtype=np.float64)
    signed = space.signed
    cands = candidates.select(F.col(candidate_id).cast("long").alias("neighbor_id"), *payload,
                              *[F.col(f).cast("double").alias(f"c_{f}") for f in feats])
    cores = spark.sparkContext.defaultParallelism
    tasks = max(1, min(math.ceil(pairs / BLOCK_PAIRS_PER_TASK), cores))
    have = cands.rdd.getNumPartitions()
    if have < tasks:
        cands = cands.repartition(tasks)
    elif have > cores:
        cands = cands.coalesce(cores)
    pay_fields = [cands.schema[c] for c in payload]
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("neighbor_id", T.LongType()),
                           T.StructField("d2", T.DoubleType()), *pay_fields])

    def kernel(batches):
        qids, qmat = shipped.value
        nq = len(qids)
        best_key = np.empty((nq, 0))
        best_d2 = np.empty((nq, 0))
        best_nid = np.empty((nq, 0), dtype=np.int64)
        best_pay = None
        step = max(1, _BLOCK_CELLS // max(nq, 1))
        for pdf in batches:
            cmat = pdf[[f"c_{f}" for f in feats]].to_numpy(np.float64)
            cnid = pdf["neighbor_id"].to_numpy(np.int64)
            cpay = [pdf[c].to_numpy() for c in payload]
            if best_pay is None:
                best_pay = [np.empty((nq, 0), dtype=cp.dtype) for cp in cpay]
            for lo in range(0, len(pdf), step):
                hi = min(lo + step, len(pdf))
                d2 = np.zeros((nq, hi - lo))
                for j in range(len(feats)):
                    diff = qmat[:, j:j + 1] - cmat[None, lo:hi, j]
                    d2 = d2 + (diff * diff if weights is None else weights[j] * (diff * diff))
                if signed:
                    d2[d2 < 0] = np.nan
                key = np.where(np.isnan(d2), NOT_A_NUMBER, d2)
                nid = np.broadcast_to(cnid[lo:hi], (nq, hi - lo))
                if exclude_self:
                    key = np.where(qids[:, None] == nid, np.inf, key)
                if best_key.shape[1] == k:
                    # Only queries with a new pair at or below their current
                    # k-th key can change; the rest keep their top k as is.
                    rows = np.nonzero((key <= best_key.max(axis=1)[:, None]).any(axis=1))[0]
                    if len(rows) == 0:
                        continue
                else:
                    rows = slice(None)
                all_key = np.concatenate([best_key[rows], key[rows]], axis=1)
                all_nid = np.concatenate([best_nid[rows], nid[rows]], axis=1)
                keep = smallest(all_key, all_nid, k)
                merged_d2 = np.take_along_axis(np.concatenate([best_d2[rows], d2[rows]], axis=1), keep, axis=1)
                merged_pay = [np.take_along_axis(np.concatenate(
                    [bp[rows], np.broadcast_to(cp[lo:hi], (nq, hi - lo))[rows]], axis=1), keep, axis=1)
                    for bp, cp in zip(best_pay, cpay)]
                if isinstance(rows, slice):
                    best_key = np.take_along_axis(all_key, keep, axis=1)
                    best_nid = np.take_along_axis(all_nid, keep, axis=1)
                    best_d2 = merged_d2
                    best_pay = merged_pay
                else:
                    best_key[rows] = np.take_along_axis(all_key, keep, axis=1)
                    best_nid[rows] = np.take_along_axis(all_nid, keep, axis=1)
                    best_d2[rows] = merged_d2
                    for bp, mp in zip(best_pay, merged_pay):
                        bp[rows] = mp
        if best_pay is None or best_key.shape[1] == 0:
            return
        ok = best_key != np.inf
        rows = np.nonzero(ok)
        out = pd.DataFrame({"query_id": qids[rows[0]], "neighbor_id": best_nid[ok], "d2": best_d2[ok]})
        for c, bp in zip(payload, best_pay):
            out[c] = bp[ok]
        yield out

    # Arrow turns NaN distances into nulls on the way back; the kernel never
    # yields a real null, so every null is a NaN distance that ranks last.
    partial = cands.mapInPandas(kernel, schema).withColumn(
        "d2", F.coalesce(F.col("d2"), F.lit(float("nan"))))
    return _top_k(partial, k, payload)


def knn_join(queries: DataFrame, candidates: DataFrame, space: FeatureSpace, k: int,
             query_id: str = "id", candidate_id: str = "id", payload: tuple[str, ...] = (),
             exclude_self: bool = False, strategy: str = "auto") -> DataFrame:
    """Exact ``k`` nearest candidates of every query.

    Returns ``query_id, neighbor_id, rank, d2, distance`` and the candidate
    ``payload`` columns; ``rank`` runs 1..k by ascending distance, ties by
    the smaller ``neighbor_id``.  ``exclude_self`` drops pairs whose ids are
    equal (leave-one-out).  ``strategy`` is ``broadcast``, ``blocks``,
    ``cells`` or ``auto``, which goes by the kind of space alone: cells where
    some features are discrete, blocks otherwise.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if strategy == "auto":
        strategy = "cells" if space.discrete else "blocks"
    if strategy == "cells":
        return knn_cells(queries, candidates, space, k, query_id, candidate_id, payload, exclude_self)
    if strategy == "blocks":
        return knn_blocks(queries, candidates, space, k, query_id, candidate_id, payload, exclude_self)
    if strategy == "broadcast":
        return knn_broadcast(queries, candidates, space, k, query_id, candidate_id, payload, exclude_self)
    raise ValueError(f"unknown strategy {strategy!r}")


def knn_approx(queries: DataFrame, candidates: DataFrame, space: FeatureSpace, k: int,
               query_id: str = "id", candidate_id: str = "id", payload: tuple[str, ...] = (),
               stretch: float = APPROX_STRETCH) -> DataFrame:
    """Approximate kNN: as the exact search by cells, but without cells near the edge of a query's reach.

    Every query gets ``min(k, |candidates|)`` distinct neighbours, the last
    of them at most ``1 + stretch`` times as far as the exact k-th.
    """
    return knn_cells(queries, candidates, space, k, query_id, candidate_id, payload, stretch=stretch)


def default_k(training_rows: int) -> int:
    """``round(sqrt(n))`` with halves rounded up."""
    return int(math.floor(math.sqrt(training_rows) + 0.5))
