"""Feature transforms: scaling bounds, min-max scaling and price bands.

Scaling bounds are one aggregate over the clean listings; the handful of
numbers it returns become literals in the scaling projection, so scaling is
a narrow, code-generated stage with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.operators.cleaning import PRICE_CEILING, PRICE_FLOOR, Vocabulary

# The seven listing features, in distance order.
FEATURES = ("year", "condition", "cylinders", "fuel", "odometer", "title", "transmission")
# Features with a vocabulary (scaled by the vocabulary's code range) and the
# vocabulary field each one reads.
CATEGORY_FEATURES = {
    "condition": "condition",
    "cylinders": "cylinders",
    "fuel": "fuel",
    "title": "title_status",
    "transmission": "transmission",
}
# Features scaled by their observed bounds.
MEASURED_FEATURES = ("year", "odometer")

N_BANDS = 10


@dataclass(frozen=True)
class Bounds:
    """Row count and exact minimum and maximum of the measured columns."""

    rows: int
    year_min: float | None
    year_max: float | None
    odometer_min: float | None
    odometer_max: float | None
    price_min: float | None
    price_max: float | None


def bounds_frame(listings: DataFrame) -> DataFrame:
    """One-row frame: rows and min/max of year, odometer and price."""
    return listings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
        F.min("odometer").alias("odometer_min"), F.max("odometer").alias("odometer_max"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
    )


def column_bounds(listings: DataFrame) -> Bounds:
    """Exact bounds of ``listings``, computed in one partial-and-final aggregate."""
    row = bounds_frame(listings).first()
    return Bounds(**row.asDict())


def _minmax(col: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (col - F.lit(lo)) / (F.lit(hi) - F.lit(lo))


def scaled_feature_columns(bounds: Bounds, vocab: Vocabulary) -> dict[str, Column]:
    """Scaled expression of each feature, in ``FEATURES`` order.

    Measured features use ``(x - min) / (max - min)`` (0.0 when the range is
    empty); category codes are divided by their vocabulary's largest code.
    No clamping, so values outside the bounds scale outside [0, 1].
    """
    out: dict[str, Column] = {}
    for f in FEATURES:
        if f == "year":
            out[f] = _minmax(F.col(f).cast("double"), bounds.year_min, bounds.year_max)
        elif f == "odometer":
            out[f] = _minmax(F.col(f).cast("double"), bounds.odometer_min, bounds.odometer_max)
        else:
            top = vocab.max_code(CATEGORY_FEATURES[f])
            out[f] = F.col(f).cast("double") / F.lit(float(top)) if top else F.lit(0.0)
    return out


def minmax_scale(listings: DataFrame, bounds: Bounds, vocab: Vocabulary,
                 keep: tuple[str, ...] = ("id", "price")) -> DataFrame:
    """``keep`` columns plus the seven scaled features."""
    cols = scaled_feature_columns(bounds, vocab)
    return listings.select(*keep, *[c.alias(f) for f, c in cols.items()])


def band_expr(price: Column, lo: float = PRICE_FLOOR, hi: float = PRICE_CEILING,
              n_bands: int = N_BANDS) -> Column:
    """Equal-width band index ``floor((price - lo) / ((hi - lo) / n))``, zero-based."""
    width = (hi - lo) / n_bands
    return F.floor((price - F.lit(lo)) / F.lit(width)).cast("int")


def bucket_label(listings: DataFrame, lo: float = PRICE_FLOOR, hi: float = PRICE_CEILING,
                 n_bands: int = N_BANDS) -> DataFrame:
    """``id, price, band`` for every listing."""
    return listings.select("id", "price", band_expr(F.col("price"), lo, hi, n_bands).alias("band"))


def observed_band_bounds(parsed_prices: DataFrame, lo: float = PRICE_FLOOR,
                         hi: float = PRICE_CEILING) -> tuple[float, float]:
    """Band bounds widened by every parsed price: ``(min(lo, least), max(hi, greatest))``."""
    row = parsed_prices.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    least = lo if row["lo"] is None else min(lo, row["lo"])
    greatest = hi if row["hi"] is None else max(hi, row["hi"])
    return least, greatest


def assemble_features(scaled: DataFrame, label: str = "price",
                      features: tuple[str, ...] = FEATURES) -> DataFrame:
    """``id, label, features`` with the features packed into ``array<double>``."""
    return scaled.select("id", F.col(label).alias("label"),
                         F.array(*[F.col(f).cast("double") for f in features]).alias("features"))
