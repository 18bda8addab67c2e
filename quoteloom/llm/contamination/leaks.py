"""Benchmark decontamination using BM25 retrieval followed by n-gram verification.

Each document passage is queried against an index of benchmark items. BM25 ignores word order and
tolerates edits, so it is used to find candidates. A candidate counts as a leak only if n-grams of its
question or answer appear in the matching passages. The index is broadcast in shards of bounded size,
with one corpus scan per shard, and no text is shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier
from quoteloom.llm.contamination.items import (
    ENTRY_WORDS,
    split_questions_and_answers,
    iter_weighted_shards,
)
from quoteloom.llm.contamination.wand import ImpactIndex
from quoteloom.llm.tables import read_corpus_table, unique_column_name
from quoteloom.llm.words import plain_words
from quoteloom.llm.workers import map_text
from quoteloom.operators.joins import lookup_join
from quoteloom.session import materialize

LEAKS_TYPE = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a benchmark item as leaked.

    A passage must score at least `least_score`, as a fraction of the item's BM25 self-score. An item
    word is shared if it is part of an n-gram of length `run_words` that also occurs in such a passage.
    A leak requires either `ample_words` shared words, or `fewest_words` shared words in total plus
    `least_overlap` of the question or answer. Items shorter than `fewest_words` must match in full.
    Items shorter than `run_words` are too generic and are never flagged.
    """

    least_score: float = 0.4
    least_overlap: float = 0.5
    run_words: int = 4
    fewest_words: int = 10
    ample_words: int = 30


class _LeakFinder:
    """Callable that checks a text for leaks from one shard of benchmark items."""

    def __init__(self, items: list[Row], rule: LeakRule):
        self.rule = rule
        self.items = [
            (
                item.item_id,
                list(map(bytes, item.question)),
                list(map(bytes, item.answer)),
            )
            for item in items
        ]
        self.owners = [
            item_idx for item_idx, item in enumerate(items) for _ in item.entries
        ]
        entries = (entry for item in items for entry in item.entries)
        self.index = ImpactIndex(
            [
                {term.encode(): impact for term, impact in entry.items()}
                for entry in entries
            ]
        )

    def __call__(self, text: str) -> list[tuple]:
        words, hits = plain_words(text), defaultdict(dict)
        # Passages overlap by 50%, so any copy of an entry is fully contained in at least one passage.
        for start in range(0, max(1, len(words) - ENTRY_WORDS), ENTRY_WORDS):
            for entry_id, score in self.index.search(
                words[start : start + 2 * ENTRY_WORDS], self.rule.least_score
            ):
                scores = hits[self.owners[entry_id]]
                scores[start] = max(score, scores.get(start, 0))
        return [
            leak
            for item_idx, scores in hits.items()
            for leak in self._verified(item_idx, words, scores)
        ]

    def _verified(
        self, item_idx: int, words: list[bytes], scores: dict[int, float]
    ) -> Iterator[tuple]:
        rule, (item_id, *parts) = self.rule, self.items[item_idx]
        passages = [words[start : start + 2 * ENTRY_WORDS] for start in scores]
        shared_counts = [
            _count_shared_words(part, passages, min(rule.run_words, len(part)))
            for part in parts
        ]
        overlaps = [
            count / max(1, len(part)) for count, part in zip(shared_counts, parts)
        ]
        min_shared = max(rule.run_words, min(rule.fewest_words, sum(map(len, parts))))
        if sum(shared_counts) >= rule.ample_words or (
            sum(shared_counts) >= min_shared and max(overlaps) >= rule.least_overlap
        ):
            yield item_id, round(max(scores.values()), 6), *overlaps


def _count_shared_words(part: list[bytes], passages: list[list[bytes]], n: int) -> int:
    def iter_ngrams(words: list[bytes]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(n)))

    passage_ngrams = set().union(*map(iter_ngrams, passages))
    return len(
        {
            i + offset
            for i, ngram in enumerate(iter_ngrams(part))
            if ngram in passage_ngrams
            for offset in range(n)
        }
    )


def find_leaks(
    docs: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = 200_000,
) -> DataFrame:
    """Scan the full `text` of each row in `docs` and return one row per input row and leaked item.

    `items_df` must have `item_id`, `question` and `answer`. The result has `doc_id`, `text_md5`, `item_id`,
    the best passage `score`, and `question_overlap` and `answer_overlap` as fractions of words matched.
    Matching ignores case and punctuation. A null text, question or answer is treated as empty and has
    zero overlap. Items are deduplicated, null ids pass through, and other columns are ignored. If
    `items_df` is empty, so is the result.
    """
    spark = docs.sparkSession
    finders = (
        _LeakFinder(shard, rule)
        for shard in iter_weighted_shards(items_df, shard_words, rule.fewest_words)
    )
    leak_cols = [map_text(spark, finder, "text", LEAKS_TYPE) for finder in finders] or [
        F.array().cast(LEAKS_TYPE)
    ]
    scan_dfs = (
        docs.select("doc_id", "text", pushdown_barrier(leak_col).alias("leaks"))
        for leak_col in leak_cols
    )
    contaminated_df = reduce(DataFrame.unionByName, scan_dfs).where(F.size("leaks") > 0)
    return contaminated_df.withColumn("text_md5", F.md5("text")).select(
        "doc_id", "text_md5", F.inline("leaks")
    )


def drop_contaminated(
    docs: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows flagged by `find_leaks`, preserving all columns. Rows are matched by text hash, not by id."""
    join_key = unique_column_name(docs, "text_md5")
    contaminated_df = materialize(
        find_leaks(docs, items_df, rule)
        .select(F.col("text_md5").alias(join_key))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(join_key, F.md5("text")), contaminated_df, [join_key], "anti"
    ).drop(join_key)


def summarize_leaks(
    docs: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the strongest leak for each row of `docs`.

    Leaks are ranked by total overlap, then score, with ties broken by lowest `item_id`. Each row is evaluated
    on its own text, even if its id is null or duplicated. Clean rows have a null `item_id` and metrics of 0.
    """
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    rank_key = F.struct(
        F.col("question_overlap") + F.col("answer_overlap"),
        "score",
        F.bitwise_not("item_id"),
    )
    top_leak = F.max_by(F.struct("item_id", *metric_cols), rank_key).alias("clearest")
    # Wrap the id in a struct so that null ids are counted too.
    n_items = F.count_distinct(F.struct("item_id")).alias("n_items")
    per_text_df = materialize(
        find_leaks(docs, items_df, rule).groupBy("text_md5").agg(n_items, top_leak)
    )
    joined_df = lookup_join(
        docs.select("doc_id", F.md5("text").alias("text_md5")),
        per_text_df,
        ["text_md5"],
    )
    report_df = joined_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "clearest.*",
    )
    return report_df.fillna(0, ["n_items", *metric_cols])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table and split each item into a question and an answer."""
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def flag_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of leaked benchmark items and the strongest leak for each document."""
    return summarize_leaks(
        read_corpus_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )
