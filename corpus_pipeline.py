"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage is written as Parquet to shared storage and read back by the next, so losing an executor
only reruns tasks of the current stage, and every stage's output can be inspected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.bpe import Tokenizer
from quoteloom.llm.contamination.leaks import drop_contaminated, read_benchmark
from quoteloom.llm.credentials import redact_secrets
from quoteloom.llm.duplicates.components import drop_near_duplicates
from quoteloom.llm.quality.classifier import score_quality
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.workers import utf8_bytes
from quoteloom.session import new_work_dir

# Every stage reads these nullable columns and ignores any others. Empty input produces empty output.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including null and blank texts."""
    return score_quality(docs.select(*COLUMNS)).where("kept").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item of the benchmark in `data_dir`. Rows with null text are kept."""
    return drop_contaminated(docs.select(*COLUMNS), read_benchmark(spark, data_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` for redacted rows. No rows are dropped."""
    redacted = redact_secrets(docs.select(*COLUMNS))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode back to the original text."""
    tokenized = Tokenizer(spark).round_trip(docs.select(*COLUMNS))
    round_trip = (F.col("decoded") == utf8_bytes("text")).alias("round_trip")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return tokenized.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", round_trip
    )


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the output of the final stage.

    Stage outputs must not already exist in `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
