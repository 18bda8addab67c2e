"""Asset baskets: user watchlists and the categories listed in detail documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_positive
from quoteloom.functions.text import split_ids
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.keyed import latest_by_key
from quoteloom.operators.parsing import detail_documents
from quoteloom.operators.ranking import id_with_largest_cap
from quoteloom.schemas import MESSAGE_ORDER, QUOTE_FIELDS
from quoteloom.session import materialize
from quoteloom.sources.datasets import read_table


def filter_watched(quotes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Filter quotes to assets that appear in at least one watchlist."""
    watched_ids = materialize(
        watchlists.select(F.explode(split_ids("asset_ids")).alias("id")).distinct()
    )
    return lookup_join(quotes, watched_ids, ["id"], "semi").select(*quotes.columns)


def summarize_watchlists(watchlists: DataFrame, state: DataFrame) -> DataFrame:
    """Return `listed` and `known` id counts, market cap and oldest update per watchlist, including empty ones."""
    entries = watchlists.select(
        "watchlist_id", "title", F.explode_outer(split_ids("asset_ids")).alias("id")
    )
    known_assets = state.select(
        "id", _usable_cap(), "processed_at", F.lit(True).alias("is_known")
    )
    return (
        lookup_join(entries, known_assets, ["id"])
        .groupBy("watchlist_id", "title")
        .agg(
            F.count("id").alias("listed"),
            F.count("is_known").alias("known"),
            *_basket_aggregates(),
            F.min("processed_at").alias("oldest_update"),
        )
    )


def summarize_categories(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Aggregate asset counts and market cap by category, using the categories in each asset's latest document."""
    documents = detail_documents(messages).select("id", "categories", *MESSAGE_ORDER)
    assets = latest_by_key(documents, order=MESSAGE_ORDER).join(
        state.select("id", _usable_cap()), "id", "left"
    )
    return (
        assets.select(
            "id",
            "market_cap",
            F.explode(F.array_distinct("categories")).alias("category"),
        )
        .where(F.col("category") != "")
        .groupBy("category")
        .agg(
            F.count("*").alias("assets"),
            F.count("market_cap").alias("valued_assets"),
            *_basket_aggregates(),
        )
    )


def _usable_cap() -> Column:
    return F.when(is_positive("market_cap"), F.col("market_cap")).alias("market_cap")


def _basket_aggregates() -> list[Column]:
    return [
        F.sum("market_cap").alias("total_market_cap"),
        id_with_largest_cap().alias("top_id"),
    ]


def watched_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct quotes of all watched assets."""
    quotes = read_table(spark, data_dir, "quote_history").select(
        "quote_id", "quoted_at", *QUOTE_FIELDS
    )
    return filter_watched(quotes, read_table(spark, data_dir, "watchlists")).distinct()


def watchlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved watchlist with its known asset count, total market cap and largest asset."""
    return summarize_watchlists(
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "market_state"),
    )


def category_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market size by category. An asset counts fully in each of its categories."""
    messages = read_table(spark, data_dir, "topic_messages")
    return summarize_categories(messages, read_table(spark, data_dir, "market_state"))
