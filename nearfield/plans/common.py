"""Shared preparation for the listing jobs.

``prepare_listings`` runs the part every pricing job starts with: read the
feed, clean it, store the clean table once and compute the scaling bounds
over it.  ``split_listings`` adds a reproducible hold-out split on top.
Scaled and split rows are projections of the stored table, so the raw feed
is parsed once per job rather than once per branch.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators.cleaning import Vocabulary, clean_listings, load_vocabulary
from nearfield.operators.features import (CATEGORY_FEATURES, FEATURES, Bounds, bounds_frame,
                                          minmax_scale)
from nearfield.operators.neighbors import CellIndex, FeatureSpace, cell_index
from nearfield.operators.split import check_split_size, held_out_expr, rows_like, without_training_twins
from nearfield.session import materialize, run_together
from nearfield.sources.tables import CATEGORY_CODES, LISTING_LINES, read_table

# Feature space of scaled listings: vocabulary codes are exact grid keys,
# year and odometer are measured.
LISTING_SPACE = FeatureSpace(features=FEATURES, discrete=tuple(CATEGORY_FEATURES))
VALUE_COLUMNS = ["price", *FEATURES]

DEFAULT_SEED = 42
REGRESSION_TEST_ROWS = 1000
CLASSIFICATION_TEST_ROWS = 100
REGRESSION_K = 105
CLASSIFICATION_K = 50


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return load_vocabulary(read_table(spark, data_dir, CATEGORY_CODES))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_LINES)


def clean_feed(spark: SparkSession, data_dir: str, vocab: Vocabulary | None = None,
               keep: tuple[str, ...] = (), quoted: bool = True) -> DataFrame:
    """Clean listing records of the feed (lazy)."""
    vocab = vocab or vocabulary(spark, data_dir)
    return clean_listings(feed_lines(spark, data_dir), vocab, quoted=quoted, keep=keep)


@dataclass
class PreparedListings:
    """Clean listings, stored once, and their scaled rows with bounds over all of them."""

    vocab: Vocabulary
    bounds: Bounds
    clean: DataFrame   # id, price, year, ..., transmission, plus carried columns
    scaled: DataFrame  # id, price and the seven scaled features, plus carried columns

    @property
    def rows(self) -> int:
        return self.bounds.rows

    @cached_property
    def index(self) -> CellIndex:
        """Cells over all scaled rows, laid out once and searched by every split, trial and weighting."""
        return cell_index(self.scaled, LISTING_SPACE, REGRESSION_K, payload=("price",), rows=self.rows)


def prepare_listings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> PreparedListings:
    vocab = vocabulary(spark, data_dir)
    clean = materialize(clean_feed(spark, data_dir, vocab, keep=keep))
    return prepare_from_clean(clean, vocab, keep)


def prepare_from_clean(clean: DataFrame, vocab: Vocabulary, keep: tuple[str, ...] = ()) -> PreparedListings:
    """Scale already-clean listing records (``id, price`` and the raw features)."""
    bounds = Bounds(**bounds_frame(clean).first().asDict())
    scaled = minmax_scale(clean, bounds, vocab, keep=("id", "price", *keep))
    return PreparedListings(vocab, bounds, clean, scaled)


@dataclass
class Split:
    """A hold-out split of prepared listings."""

    seed: int
    n_test: int
    rows: int
    table: DataFrame   # scaled rows with ``held_out``
    training: DataFrame
    test: DataFrame    # held-out rows with no training twin
    n_training: int | None = None  # number of training rows where it is known

    def training_rows(self) -> int:
        return self.training.count() if self.n_training is None else self.n_training

    def in_training(self, id_col: Column) -> Column:
        return ~held_out_expr(id_col, self.seed, self.n_test, self.rows)


def split_listings(prepared: PreparedListings, seed: int = DEFAULT_SEED,
                   n_test: int = REGRESSION_TEST_ROWS, value_cols: list[str] | None = None,
                   table: DataFrame | None = None, among: DataFrame | None = None) -> Split:
    """Hold out about ``n_test`` rows; test rows are those without a training twin.

    ``among`` can name fewer rows to look for them in: all that are held out, and their twins.
    """
    base = prepared.scaled if table is None else table
    check_split_size(prepared.rows, n_test)
    held_out = held_out_expr(F.col("id"), seed, n_test, prepared.rows)
    flagged = base.withColumn("held_out", held_out)
    training = flagged.filter(~F.col("held_out")).drop("held_out")
    searched = flagged if among is None else among.withColumn("held_out", held_out)
    test = materialize(without_training_twins(searched, value_cols or VALUE_COLUMNS).drop("held_out"))
    return Split(seed, n_test, prepared.rows, flagged, training, test)


def split_repeatedly(prepared: PreparedListings, seeds: list[int], n_test: int = REGRESSION_TEST_ROWS) -> list[Split]:
    """What ``split_listings`` gives for each seed, without passes over all listings for each of them."""
    check_split_size(prepared.rows, n_test)
    held_out = [held_out_expr(F.col("id"), seed, n_test, prepared.rows) for seed in seeds]
    among = materialize(rows_like(prepared.scaled, reduce(or_, held_out), VALUE_COLUMNS))
    held = among.agg(*[F.count_if(h).alias(f"held_{i}") for i, h in enumerate(held_out)]).first()
    # Rows without an id are on neither side of a split.
    split_rows = prepared.scaled.filter(F.col("id").isNotNull()).count()

    def split(seed: int, n: int) -> list[Split]:
        return [replace(split_listings(prepared, seed, n_test, among=among), n_training=split_rows - n)]

    return run_together([partial(split, seed, n) for seed, n in zip(seeds, held)])
