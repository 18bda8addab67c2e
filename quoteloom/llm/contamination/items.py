"""Compute BM25 weights for benchmark items in Spark and collect them in shards of bounded size."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quoteloom.llm.words import plain_words
from quoteloom.llm.workers import map_text
from quoteloom.session import materialize

# Longer items are split into multiple index entries so that each entry fits in a passage.
ENTRY_WORDS = 64

# A question or answer below this fraction of an entry scores too low to retrieve it, so it gets its own entry.
_MINOR_PART_RATIO = 0.45

_K1, _B = 1.2, 0.75
_ANSWER_START = r"(?i)\s(?=answer\s*:)|\n(?=a\s*:)|(?<=\?)\s(?=[^?]*+\z)"


def split_questions_and_answers(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's `text` and return `item_id`, `question` and `answer`.

    The answer starts at `Answer:` or after the last question mark. An item with neither is treated as
    a completion task: the first half is the question and the second half is the answer.
    """
    marker_parts = F.split("text", _ANSWER_START, 2)
    words = F.split("text", " ")
    half = F.ceil(F.size(words) / 2).cast("int")
    halves = F.array(
        F.array_join(F.slice(words, 1, half), " "),
        F.array_join(F.slice(words, half + 1, half), " "),
    )
    parts = F.when(F.size(marker_parts) == 2, marker_parts).otherwise(halves)
    return benchmark_df.select(
        "item_id", parts[0].alias("question"), parts[1].alias("answer")
    )


def iter_weighted_shards(
    items_df: DataFrame, shard_words: int, min_words: int = 10
) -> Iterator[list[Row]]:
    """Yield deduplicated items in shards of about `shard_words` words.

    Rows contain `item_id`, `question`, `answer` and `entries`. The question and answer are lists of
    words. Each entry maps its terms to BM25 weights normalized by the entry's self-score. Term
    statistics are computed over all items, so sharding does not affect scores. A question or answer
    shorter than `min_words` is indexed only as part of the full item.
    """
    spark = items_df.sparkSession
    token_cols = (
        map_text(spark, plain_words, name, "array<binary>").alias(name)
        for name in ("question", "answer")
    )
    distinct_df = items_df.select(F.col("item_id").cast("long"), *token_cols).distinct()
    keyed_df = materialize(
        distinct_df.withColumn("item", F.monotonically_increasing_id())
    )
    segments_df = _build_segments(keyed_df, min_words)
    total_words, total_entries = segments_df.agg(
        F.sum(F.size("words")), F.sum("pieces")
    ).first()
    if not total_words:
        return
    weighted_df = materialize(
        keyed_df.join(
            _build_index_entries(segments_df, total_words, total_entries), "item"
        )
    )
    num_shards = math.ceil(total_words / shard_words)
    for shard_id in range(num_shards):
        shard_df = weighted_df.where(
            F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
        )
        yield shard_df.select("item_id", "question", "answer", "entries").collect()


def _build_segments(items_df: DataFrame, min_words: int) -> DataFrame:
    """Return the `words` of each full item and of its minor parts, with the number of index entries in `pieces`."""
    all_words = F.concat("question", "answer")
    max_words = _MINOR_PART_RATIO * F.least(F.size(all_words), F.lit(ENTRY_WORDS))
    minor_parts = F.filter(
        F.array("question", "answer"),
        lambda part: F.size(part).between(min_words, max_words),
    )
    segments_df = items_df.select(
        "item",
        F.posexplode(F.concat(F.array(all_words), minor_parts)).alias(
            "stretch", "words"
        ),
    )
    return segments_df.where(F.size("words") > 0).withColumn(
        "pieces", F.ceil(F.size("words") / ENTRY_WORDS)
    )


def _build_index_entries(
    segments_df: DataFrame, total_words: int, total_entries: int
) -> DataFrame:
    entry_length = (F.size("words") / F.col("pieces")).alias("length")
    terms_df = segments_df.select("item", "stretch", entry_length, "words")
    terms_df = terms_df.select(
        "item", "stretch", "length", F.posexplode("words").alias("place", "term")
    )
    entry_key = F.struct(
        "stretch", F.floor(F.col("place") / F.col("length")).alias("number")
    ).alias("piece")
    postings_df = terms_df.groupBy("item", entry_key, "length", "term").agg(
        F.count("*").alias("uses")
    )
    doc_freq_df = postings_df.groupBy("term").agg(F.count("*").alias("holders"))

    idf = F.log1p((total_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    norm = _K1 * (1 - _B + _B * F.col("length") * total_entries / total_words)
    scored_df = postings_df.join(doc_freq_df, "term").withColumn(
        "bm25", idf * F.col("uses") / (F.col("uses") + norm)
    )
    impacts_df = scored_df.withColumn(
        "impact",
        F.col("bm25") / F.sum("bm25").over(Window.partitionBy("item", "piece")),
    )
    impacts = F.map_from_entries(
        F.collect_list(F.struct(F.col("term").cast("string"), "impact"))
    ).alias("impacts")
    return (
        impacts_df.groupBy("item", "piece")
        .agg(impacts)
        .groupBy("item")
        .agg(F.collect_list("impacts").alias("entries"))
    )
