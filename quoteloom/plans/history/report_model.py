"""A star schema for BI tools: asset and calendar dimensions, and one fact row per asset and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_finite, is_positive
from quoteloom.functions.times import day_start, utc_day, week_start
from quoteloom.operators.keyed import join_old_and_new
from quoteloom.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    QUOTE,
    QUOTE_FIELDS,
    QUOTE_ORDER,
    STRING,
    struct_schema,
)
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import PublishedTable, cluster_for_write, distinct_values
from quoteloom.sources.datasets import read_table

ASSET = struct_schema(QUOTE, in_current_state=BOOLEAN, first_day=DATE, last_day=DATE)
CALENDAR_DAY = struct_schema(
    report_day=DATE,
    week_start=DATE,
    month_start=DATE,
    weekday=INT,
    source_rows=BIGINT,
    source_checksum=STRING,
)
DAILY_FACT = struct_schema(
    id=STRING,
    report_day=DATE,
    quotes=BIGINT,
    open_price=DOUBLE,
    low_price=DOUBLE,
    high_price=DOUBLE,
    close_price=DOUBLE,
    close_market_cap=DOUBLE,
    close_volume=DOUBLE,
    quoted_symbol=STRING,
    quoted_name=STRING,
)


class ReportModel:
    """The three tables under one directory. Facts join to assets on `id` and to the calendar on `report_day`."""

    def __init__(self, spark: SparkSession, path: str):
        self.assets = PublishedTable(spark, f"{path}/assets", ASSET)
        self.calendar = PublishedTable(spark, f"{path}/calendar", CALENDAR_DAY)
        self.facts = PublishedTable(
            spark, f"{path}/daily_facts", DAILY_FACT, "report_day"
        )

    def refresh(self, history: DataFrame, current_state: DataFrame) -> list[date]:
        """Refresh the model incrementally and return the days whose fact partitions were rebuilt.

        The calendar stores a checksum of each day's quote ids, which detects late-arriving quotes of
        any age. It is written last, so the next refresh completes an interrupted one.
        """
        self.calendar.recover()
        self.facts.recover()
        calendar = materialize(_build_calendar(history))
        changed_days = _find_changed_days(calendar, self.calendar.read())
        if changed_days:
            pruned_history = history.where(
                F.col("quoted_at") >= day_start(F.lit(changed_days[0]))
            )
            facts = _build_daily_facts(
                pruned_history.where(utc_day("quoted_at").isin(changed_days))
            )
            self.facts.replace(
                cluster_for_write(facts, "report_day", "id"), partitions=changed_days
            )
        self.assets.replace(_build_asset_dimension(self.facts.read(), current_state))
        self.calendar.replace(calendar)
        return changed_days

    def joined(self) -> DataFrame:
        """Join the facts to the asset and calendar dimensions, as a BI tool would."""
        calendar = self.calendar.read().drop("source_rows", "source_checksum")
        assets = self.assets.read().select("id", "symbol", "name", "in_current_state")
        facts = self.facts.read().drop("quoted_symbol", "quoted_name")
        return facts.join(F.broadcast(calendar), "report_day").join(
            assets, "id"
        )  # The calendar has one row per day.


def _build_calendar(history: DataFrame) -> DataFrame:
    """Build one row per day from the first quote to the last; days without quotes have a null checksum."""
    daily_stats = history.groupBy(utc_day("quoted_at").alias("report_day")).agg(
        F.count("*").alias("source_rows"),
        F.sum(F.xxhash64("quote_id").cast("decimal(38,0)"))
        .cast("string")
        .alias("source_checksum"),
    )
    daily_stats = materialize(daily_stats)
    date_range = daily_stats.agg(
        F.sequence(F.min("report_day"), F.max("report_day")).alias("days")
    )
    return (
        date_range.select(F.explode("days").alias("report_day"))
        .withColumn("week_start", week_start("report_day"))
        .withColumn("month_start", F.trunc("report_day", "month"))
        .withColumn("weekday", F.weekday("report_day") + 1)
        .join(daily_stats, "report_day", "left")
    )


def _find_changed_days(calendar: DataFrame, stored_calendar: DataFrame) -> list[date]:
    stored_checksums = stored_calendar.select(
        "report_day", F.col("source_checksum").alias("stored_checksum")
    )
    joined = calendar.join(stored_checksums, "report_day", "full")
    return distinct_values(
        joined.where(~F.equal_null("source_checksum", "stored_checksum")), "report_day"
    )


def _build_daily_facts(history: DataFrame) -> DataFrame:
    sort_key = F.struct(*QUOTE_ORDER)
    has_valid_price = is_positive("current_price")
    price = F.when(has_valid_price, F.col("current_price"))
    quotes = history.select(*QUOTE_ORDER, *QUOTE_FIELDS).distinct()
    return quotes.groupBy("id", utc_day("quoted_at").alias("report_day")).agg(
        F.count("*").alias("quotes"),
        F.min_by(price, F.when(has_valid_price, sort_key)).alias("open_price"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        F.max_by(price, F.when(has_valid_price, sort_key)).alias("close_price"),
        F.max_by("market_cap", F.when(is_positive("market_cap"), sort_key)).alias(
            "close_market_cap"
        ),
        # Volume is a trailing 24-hour figure, so take the day's last value rather than a sum.
        F.max_by("total_volume", F.when(is_finite("total_volume"), sort_key)).alias(
            "close_volume"
        ),
        F.max_by("symbol", F.when(F.isnotnull("symbol"), sort_key)).alias(
            "quoted_symbol"
        ),
        F.max_by("name", F.when(F.isnotnull("name"), sort_key)).alias("quoted_name"),
    )


def _build_asset_dimension(facts: DataFrame, current_state: DataFrame) -> DataFrame:
    """Build one row per id in either table, preferring the current symbol and name over the last quoted ones."""
    quoted_assets = facts.groupBy("id").agg(
        F.max_by(
            "quoted_symbol", F.when(F.isnotnull("quoted_symbol"), F.col("report_day"))
        ).alias("symbol"),
        F.max_by(
            "quoted_name", F.when(F.isnotnull("quoted_name"), F.col("report_day"))
        ).alias("name"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
    )
    return join_old_and_new(quoted_assets, current_state).select(
        "id",
        F.coalesce("new.symbol", "old.symbol").alias("symbol"),
        F.coalesce("new.name", "old.name").alias("name"),
        "new.current_price",
        "new.market_cap",
        "new.total_volume",
        F.isnotnull("new").alias("in_current_state"),
        "old.first_day",
        "old.last_day",
    )


def export_report_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the BI model, or refresh only the changed days of the one at `target`, and return the joined view."""
    model = ReportModel(spark, target or new_work_dir(spark, "report-model"))
    model.refresh(
        read_table(spark, data_dir, "quote_history"),
        read_table(spark, data_dir, "market_state"),
    )
    return model.joined()
