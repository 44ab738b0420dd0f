"""Jobs over current listings: the price guide and the best deals of each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import predict
from nearfield.operators.current import best_discounts, detail_ratios, fold_copies, identified_listings, price_guide
from nearfield.operators.features import minmax_scale
from nearfield.operators.neighbors import knn_join
from nearfield.plans.common import LISTING_SPACE, REGRESSION_K, feed_lines, prepare_from_clean, vocabulary
from nearfield.session import materialize

BARGAINS_PER_FEED = 50


def price_guide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual range of asking prices of each make and model year; reposts count once."""
    listings = identified_listings(feed_lines(spark, data_dir), vocabulary(spark, data_dir), with_make=True)
    return price_guide(fold_copies(listings))


def appraised_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings with their ``appraisal``, the rank-weighted price of the 105 most similar other ones."""
    vocab = vocabulary(spark, data_dir)
    prepared = prepare_from_clean(materialize(identified_listings(feed_lines(spark, data_dir), vocab)), vocab)
    current = materialize(fold_copies(prepared.clean))
    scaled = minmax_scale(current, prepared.bounds, vocab)
    nb = knn_join(scaled, scaled, LISTING_SPACE, REGRESSION_K, payload=("price",), exclude_self=True)
    appraisals = predict.regress_rank(nb, REGRESSION_K).select(F.col("query_id").alias("id"),
                                                               F.col("predicted").alias("appraisal"))
    return current.join(appraisals, "id")


def bargain_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's 50 current listings that ask furthest below what the 105 most similar ones suggest."""
    best = best_discounts(appraised_listings(spark, data_dir), BARGAINS_PER_FEED)
    return best.select("id", "feed", "rank", "listing_ref", "price", "appraisal", "discount")


def overlooked_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far listings with each detail that appraisals ignore ask above or below them."""
    appraised = appraised_listings(spark, data_dir).select(F.col("id").alias("line_id"), "price", "appraisal")
    return detail_ratios(feed_lines(spark, data_dir).join(appraised, "line_id"))
