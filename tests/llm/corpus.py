"""Small synthetic corpora for testing the text transforms."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.tables import SCHEMAS

SYLLABLES = "ba do fi gu ha jo ke lu mi no pa qui ro su ta vo wi xa yo zu".split()
FUNCTION_WORDS = "the of and to in is that with for on".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate synthetic words, about 30% of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def prose(num_words: int, seed: int) -> str:
    """Generate a text of `num_words` synthetic words, grouped into sentences and lines."""
    words = generate_words(num_words, seed)
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, "test", None if text is None else len(text))
        for doc_id, text in zip(ids, texts)
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2)


def column(df: DataFrame, name: str, sort_key: str = "doc_id") -> list:
    """Collect the values of one column, ordered by `sort_key` with nulls last."""
    return [
        row[1]
        for row in sorted(
            df.select(sort_key, name).collect(),
            key=lambda row: (row[0] is None, row[0]),
        )
    ]
