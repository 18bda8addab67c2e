"""Direct ingestion of quotes from landed API responses, bypassing the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.replies import MARKETS_ENDPOINT, request_failure_reason
from quoteloom.operators.parsing import explode_quotes, parse_quote_array
from quoteloom.schemas import QUOTE_FIELDS
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table
from quoteloom.sources.responses import land_responses, read_landed_responses


def load_market_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the quotes from valid market responses, and the rejected market responses with a `reason`."""
    failure_reason = request_failure_reason()
    classified = (
        responses.where(F.col("endpoint") == MARKETS_ENDPOINT)
        .select("response_id", "fetched_at", "status", "body")
        .withColumn(
            "elements",
            F.when(failure_reason.isNull(), parse_quote_array(F.col("body"))),
        )
        .withColumn(
            "reason",
            F.coalesce(failure_reason, F.when(F.isnull("elements"), "malformed_body")),
        )
        # Parse before deduplicating, so that raw bodies are shuffled only for rejected responses.
        .withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    )
    deduplicated = materialize(classified.dropDuplicates(["response_id"]))
    quotes = explode_quotes(
        deduplicated, F.col("elements"), ["response_id", "fetched_at"]
    )
    rejected = deduplicated.where(F.isnotnull("reason")).drop("elements")
    return quotes.select("response_id", "pos", "fetched_at", *QUOTE_FIELDS), rejected


def scan_landed_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land API responses as JSON Lines, load their quotes and save the rejected responses."""
    target = target or new_work_dir(spark, "landed-responses")
    land_responses(read_table(spark, data_dir, "api_responses"), f"{target}/landed")
    quotes, rejected = load_market_responses(
        read_landed_responses(spark, f"{target}/landed")
    )
    save_table(rejected, f"{target}/rejected")
    return quotes
