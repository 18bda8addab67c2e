"""Read corpus tables from a data directory and generate collision-free temporary column names."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources.datasets import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
