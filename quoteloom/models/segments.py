"""K-means segmentation of assets by market cap, turnover and price range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import all_positive
from quoteloom.models.kmeans import fit_centres, nearest_centre
from quoteloom.schemas import AMOUNT_FIELDS
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

SEGMENT_FEATURES = ("mean_cap", "turnover", "price_range")
MIN_QUOTES = 5


def compute_asset_features(history: DataFrame) -> DataFrame:
    """Compute mean cap, mean volume/cap ratio and max/min price ratio per asset with enough complete quotes."""
    complete_quotes = history.where(all_positive(*AMOUNT_FIELDS))
    return (
        complete_quotes.select("quote_id", "id", *AMOUNT_FIELDS)
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("quotes"),
            F.avg("market_cap").alias("mean_cap"),
            F.avg(F.col("total_volume") / F.col("market_cap")).alias("turnover"),
            (F.max("current_price") / F.min("current_price")).alias("price_range"),
        )
        .where(F.col("quotes") >= MIN_QUOTES)
        .drop("quotes")
    )


def segment_assets(history: DataFrame, target: str, num_segments: int = 5) -> DataFrame:
    """Return each asset's features and `cluster_no`. Writes the log features' `scaling` and the `centres`."""
    features = materialize(compute_asset_features(history))
    scaling = save_table(_compute_scaling_stats(features), f"{target}/scaling").first()
    point = F.array(
        *[
            _standardize(name, scaling[f"{name}_mean"], scaling[f"{name}_deviation"])
            for name in SEGMENT_FEATURES
        ]
    )
    points = features.withColumn("point", point)
    centres = fit_centres(points, num_segments)
    indexed_centres = F.posexplode(F.lit(centres).cast("array<array<double>>")).alias(
        "cluster_no", "centre"
    )
    save_table(
        history.sparkSession.range(1, numPartitions=1).select(indexed_centres),
        f"{target}/centres",
    )
    return points.withColumn("cluster_no", nearest_centre(centres)).drop("point")


def _compute_scaling_stats(features: DataFrame) -> DataFrame:
    means = [F.avg(F.log(name)).alias(f"{name}_mean") for name in SEGMENT_FEATURES]
    stddevs = [
        F.stddev_pop(F.log(name)).alias(f"{name}_deviation")
        for name in SEGMENT_FEATURES
    ]
    return features.agg(F.count("*").alias("assets"), *means, *stddevs)


def _standardize(feature_col: str, mean: float | None, stddev: float | None) -> Column:
    # A standard deviation of 1e-12 or less is just floating-point noise from averaging equal values.
    return (
        (F.log(feature_col) - mean) / stddev
        if stddev and stddev > 1e-12
        else F.lit(0.0)
    )


def cluster_assets_by_behaviour(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster assets into five segments, numbered in ascending order of market cap."""
    return segment_assets(
        read_table(spark, data_dir, "quote_history"),
        target or new_work_dir(spark, "segments"),
    )
