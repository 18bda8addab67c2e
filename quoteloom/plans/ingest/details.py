"""The asset catalog, built from detail documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.parsing import detail_documents
from quoteloom.schemas import MESSAGE_ORDER
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table


def asset_catalog(messages: DataFrame) -> DataFrame:
    """Return each asset's latest detail document, flattened, with its document count in `documents`."""
    entry = F.struct(
        "symbol",
        "name",
        F.col("description.en").alias("description"),
        "genesis_date",
        F.col("market_data.current_price.usd").alias("price_usd"),
        F.col("market_data.current_price.eur").alias("price_eur"),
        F.col("market_data.market_cap.usd").alias("market_cap_usd"),
        F.col("market_data.total_volume.usd").alias("volume_usd"),
        "msg_ts",
    )
    return (
        detail_documents(messages)
        .groupBy("id")
        .agg(
            F.max_by(entry, F.struct(*MESSAGE_ORDER)).alias("newest"),
            F.count("*").alias("documents"),
        )
        .select("id", "newest.*", "documents")
    )


def load_asset_details(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save one flat row per asset with attributes that quotes lack, such as description and launch date."""
    catalog = asset_catalog(read_table(spark, data_dir, "topic_messages"))
    return save_table(catalog, target or new_work_dir(spark, "asset-catalog"))
