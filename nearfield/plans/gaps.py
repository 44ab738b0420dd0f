"""Listings and requests with missing details: filled in or priced from listings alike in the details given.

A record is partial when some but not all of its seven features are missing,
and the others are valid.  Its neighbours are the nearest clean listings over
the features that it has; all partial records are searched at once, whatever
they lack.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.functions.text import parse_finite_double
from nearfield.operators import predict
from nearfield.operators.cleaning import CATEGORY_FIELDS, FIELD_POSITIONS, MIN_FIELDS, Vocabulary, price_in_range
from nearfield.operators.features import CATEGORY_FEATURES, FEATURES, MEASURED_FEATURES, minmax_scale
from nearfield.operators.neighbors import cell_index, search_cells
from nearfield.plans.common import LISTING_SPACE, REGRESSION_K, feed_lines, prepare_listings
from nearfield.plans.requests import scale_like
from nearfield.session import materialize
from nearfield.sources.feed import scan_delimited
from nearfield.sources.tables import PRICE_REQUESTS, read_table

FILL_K = 50
# Distances over different features are compared at this many decimals.
DIGITS = 12
PARTIAL_SPACE = replace(LISTING_SPACE, digits=DIGITS)


def partial_records(lines: DataFrame, vocab: Vocabulary, id_col: str) -> DataFrame:
    """Partial records with ``price``, the features (null where missing) and ``missing``, the names of those."""
    split = scan_delimited(lines, keep=(id_col,)).filter(F.col("n_fields") >= MIN_FIELDS)
    raw = {name: F.get("fields", at) for name, at in FIELD_POSITIONS.items()}
    field_of = {f: CATEGORY_FEATURES.get(f, f) for f in FEATURES}
    empty = {f: F.trim(raw[field_of[f]]) == "" for f in FEATURES}
    value = {f: raw[field_of[f]] if field_of[f] in CATEGORY_FIELDS else parse_finite_double(raw[field_of[f]]) for f in FEATURES}
    typed = vocab.encode(split.select(
        F.col(id_col).alias("id"), parse_finite_double(raw["price"]).alias("price"),
        *[F.when(~empty[f], value[f]).alias(f) for f in FEATURES],
        F.array_compact(F.array(*[F.when(empty[f], F.lit(f)) for f in FEATURES])).alias("missing")),
        {f: c for f, c in field_of.items() if c in CATEGORY_FIELDS})
    known = sum((F.col(f).isNotNull().cast("int") for f in FEATURES), F.lit(0))
    return typed.filter((known + F.size("missing") == len(FEATURES)) & F.size("missing").between(1, len(FEATURES) - 1))


def filled_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that lack only details, with each gap filled from the 50 most similar clean listings.

    A missing category becomes their most common one, a missing year or odometer their median.
    """
    prepared = prepare_listings(spark, data_dir)
    partial = materialize(partial_records(feed_lines(spark, data_dir), prepared.vocab, "line_id").filter(price_in_range(F.col("price"))))
    own = [f"own_{f}" for f in FEATURES]
    listings = minmax_scale(prepared.clean.withColumns({name: F.col(f) for name, f in zip(own, FEATURES)}),
                            prepared.bounds, prepared.vocab, keep=("id", *own))
    index = cell_index(listings, LISTING_SPACE, FILL_K, payload=tuple(own), rows=prepared.rows)
    nb = search_cells(index, scale_like(prepared, partial, "id", keep=("missing",)), PARTIAL_SPACE, FILL_K, carry=("missing",))
    # Only the values of missing features are gathered.
    asked = {f: F.when(F.array_contains("missing", f), F.col(f"own_{f}")) for f in FEATURES}
    usual = nb.groupBy(F.col("query_id").alias("id")).agg(
        *[(F.median(asked[f]) if f in MEASURED_FEATURES else F.mode(asked[f], deterministic=True)).alias(f"own_{f}")
          for f in FEATURES])
    return partial.join(usual, "id").select(
        "id", "price", *[F.coalesce(f, f"own_{f}").alias(f) for f in FEATURES], F.col("missing").alias("filled"))


def partial_request_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted price of each partial request from the 105 clean listings nearest in the details given."""
    prepared = prepare_listings(spark, data_dir)
    partial = materialize(partial_records(read_table(spark, data_dir, PRICE_REQUESTS), prepared.vocab, "request_id"))
    nb = search_cells(prepared.index, scale_like(prepared, partial, "id"), PARTIAL_SPACE, REGRESSION_K)
    priced = predict.regress_rank(nb, REGRESSION_K).withColumnRenamed("query_id", "id")
    return partial.join(priced, "id").select(F.col("id").alias("request_id"), F.size("missing").alias("missing"), "predicted")
