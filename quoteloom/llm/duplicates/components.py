"""Cluster near-duplicate documents into connected components.

1. Sketch each text once and keep one representative per distinct shingle set.
2. Treat sets that share an LSH band as candidates and split them into neighbourhoods using b-bit
   similarity estimates. This step shuffles a few dozen bytes per member and no text.
3. Re-read only the documents in a neighbourhood and verify links on their full shingle sets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.duplicates.candidates import build_candidate_groups
from quoteloom.llm.duplicates.minhash import SKETCH_TYPE, MinHash
from quoteloom.llm.duplicates.spanning import find_spanning_links
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.workers import map_text, utf8_bytes
from quoteloom.operators.components import least_connected
from quoteloom.operators.joins import lookup_join
from quoteloom.session import materialize


def near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` for each row of `docs`.

    `minhash` defines which documents are linked; the default is 80% Jaccard similarity on five-word
    shingles. Null or empty texts are never linked. Rows with a null `doc_id` are not linked either; they
    are kept and have no component. Rows that share a `doc_id` are treated as one document with the
    links of all its texts. Other columns are ignored.
    """
    minhash = minhash or MinHash()
    texts_df = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketch = map_text(docs.sparkSession, minhash.sketch, "text", SKETCH_TYPE)
    sketches_df = materialize(
        texts_df.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    distinct_df, exact_links_df = _deduplicate_sketches(
        sketches_df.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    )

    neighbours_df = materialize(_build_neighbourhoods(distinct_df, texts_df, minhash))
    candidates_df = lookup_join(texts_df, neighbours_df, ["id"], "inner").select(
        "group", "id", utf8_bytes("text").alias("text")
    )
    members_df = candidates_df.distinct().withColumn("signature", sketch["signature"])
    parents_df = least_connected(
        find_spanning_links(members_df, minhash).unionByName(exact_links_df)
    )

    components_df = lookup_join(
        sketches_df.select("id", "n_shingles"), parents_df, ["id"]
    )
    return components_df.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("parent", "id").alias("component_id"),
        F.col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep the document with the minimum id in each `near_duplicates` component, preserving all columns.

    If multiple rows share that id, keep the one whose text sorts first.
    """
    status_df = (
        near_duplicates(docs, minhash)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates_df = materialize(status_df.where(~F.col("kept") | (F.col("count") > 1)))
    deduplicated_df = lookup_join(
        docs, duplicates_df.select("doc_id"), ["doc_id"], "anti"
    )
    if not (repeated_ids_df := duplicates_df.where("kept").select("doc_id")).isEmpty():
        repeated_rows_df = lookup_join(docs, repeated_ids_df, ["doc_id"], "semi")
        first_rows_df = repeated_rows_df.groupBy("doc_id").agg(
            F.min_by(F.struct("*"), utf8_bytes("text")).alias("row")
        )
        deduplicated_df = deduplicated_df.unionByName(first_rows_df.select("row.*"))
    return deduplicated_df.to(docs.schema.toNullable())


def _deduplicate_sketches(sketches_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its minimum id, and links from duplicates to that id."""
    sketch_cols = (F.first(name).alias(name) for name in ("bands", "signature"))
    agg_exprs = [F.min("id").alias("id"), F.count("*").alias("copies"), *sketch_cols]
    distinct_df = materialize(sketches_df.groupBy("digest").agg(*agg_exprs))
    duplicated_df = distinct_df.where(F.col("copies") > 1).select(
        "digest", F.col("id").alias("id_b")
    )
    links_df = lookup_join(
        sketches_df.select("digest", F.col("id").alias("id_a")),
        duplicated_df,
        ["digest"],
        "inner",
    )
    return distinct_df, links_df.drop("digest")


def _build_neighbourhoods(
    sketches_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign each candidate `id` to a `group` that contains all of its potential near duplicates."""
    candidates_df = build_candidate_groups(sketches_df, texts_df, minhash).join(
        sketches_df.select("id", "signature"), "id"
    )
    parents_df = least_connected(find_spanning_links(candidates_df, minhash))
    return parents_df.select(
        F.col("parent").alias("group"), F.explode(F.array("id", "parent")).alias("id")
    ).distinct()


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component at 80% Jaccard similarity on four-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
