"""Entity resolution for ids that may refer to the same asset across renames and relistings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.text import fold_ascii
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import lookup_join
from quoteloom.session import materialize
from quoteloom.sources.datasets import read_table

_LABEL_COLUMNS = ["symbol", "name"]


def relisting_groups(history: DataFrame) -> DataFrame:
    """Group ids that have ever shared a symbol and name, directly or transitively.

    Matching ignores leading and trailing spaces and ASCII case. An empty or null symbol or name never matches.
    """
    labels = history.select("id", *_LABEL_COLUMNS).distinct()
    normalized = materialize(
        labels.withColumns({column: fold_ascii(column) for column in _LABEL_COLUMNS})
    )
    valid_labels = normalized.where((F.col("symbol") != "") & (F.col("name") != ""))
    # Linking each id to its label's minimum id gives the same components as linking all pairs.
    label_stats = valid_labels.groupBy(*_LABEL_COLUMNS).agg(
        F.min("id").alias("id_b"), F.count("*").alias("holders")
    )
    shared_labels = materialize(label_stats.where(F.col("holders") > 1))
    edges = lookup_join(valid_labels, shared_labels, _LABEL_COLUMNS, "inner").select(
        F.col("id").alias("id_a"), "id_b"
    )
    return connected_components(normalized.select("id").distinct(), edges)


def relisted_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids by shared symbol and name, so an asset's trend can be tracked across relistings."""
    return relisting_groups(read_table(spark, data_dir, "quote_history"))
