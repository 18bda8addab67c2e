"""Licence detection by the Dice coefficient over word bigrams.

A notice is a small part of a document, so templates are compared with passages, not whole texts.
Two sets with a Dice coefficient of at least d differ in size by at most a factor of (2 - d) / d. This
bound prunes templates that share too few bigrams with a document, and limits the passage length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier
from quoteloom.llm.licences.templates import Template, built_in_templates
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.words import plain_words, word_spans
from quoteloom.llm.workers import map_text

MATCHES_TYPE = "array<struct<licence string, start int, end int, dice double>>"

# Cap the total size because templates are broadcast. The full SPDX list is about a third of this limit.
MAX_TEMPLATE_CHARS = 16 * 2**20

Bigram = tuple[bytes, bytes]


class Passage(NamedTuple):
    """A candidate match covering the bigram positions `first` to `last`, inclusive.

    `size`, `wanted` and `shared` count the distinct bigrams in the passage, in the template and in both.
    """

    licence: str
    first: int
    last: int
    size: int
    shared: int
    wanted: int

    @property
    def dice(self) -> float:
        return 2 * self.shared / (self.size + self.wanted)

    @property
    def evidence(self) -> int:
        """The number of shared bigrams minus differing ones, so a full header outranks the title it contains."""
        return 3 * self.shared - self.size - self.wanted


class TemplateMatcher:
    """Finds the passages of a text whose Dice coefficient with a template is at least `threshold`."""

    def __init__(self, templates: Iterable[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.threshold = threshold
        self.size_ratio = (2 - threshold) / threshold
        self.templates = [
            (licence, frozenset(_bigrams(text or ""))) for licence, text in templates
        ]
        self.fewest_shared = [
            math.ceil(len(bigrams) / self.size_ratio - 1e-9)
            for _, bigrams in self.templates
        ]
        self.holders: dict[Bigram, list[int]] = defaultdict(list)
        for idx, (_, bigrams) in enumerate(self.templates):
            for bigram in bigrams:
                self.holders[bigram].append(idx)
        self.known = frozenset(self.holders)

    def __call__(self, text: str) -> list[tuple[str, int, int, float]]:
        shared_counts = Counter(
            chain.from_iterable(
                map(self.holders.get, self.known.intersection(_bigrams(text)))
            )
        )
        candidates = [
            self.templates[idx]
            for idx, count in shared_counts.items()
            if count >= self.fewest_shared[idx]
        ]
        if not candidates:
            return []
        bigrams = list(_bigrams(text))
        previous = _previous_occurrences(bigrams)
        passages = [
            passage
            for template in candidates
            for passage in self._passages(bigrams, previous, *template)
        ]
        spans = word_spans(text) if passages else []
        return [
            (
                passage.licence,
                spans[passage.first][0],
                spans[passage.last + 1][1],
                passage.dice,
            )
            for passage in _remove_overlaps(passages, len(bigrams))
        ]

    def _passages(
        self,
        bigrams: list[Bigram],
        previous: np.ndarray,
        licence: str,
        template_bigrams: frozenset,
    ) -> Iterator[Passage]:
        """Yield the best passage from the start of each run of template bigrams, if it meets the threshold.

        No other start position can score higher.
        """
        hits = np.fromiter(
            map(template_bigrams.__contains__, bigrams), bool, len(bigrams)
        )
        max_size = len(template_bigrams) * self.size_ratio
        for first in np.flatnonzero(hits & ~np.r_[False, hits[:-1]]).tolist():
            # Legal text is repetitive, so allow a passage length of up to twice the distinct bigram limit.
            window = slice(first, first + math.ceil(2 * max_size))
            is_new = previous[window] < first
            sizes = is_new.cumsum()
            shared = (is_new & hits[window]).cumsum()
            similarity = hits[window] * shared / (sizes + len(template_bigrams))
            best = int(np.flatnonzero(similarity == similarity.max())[-1])
            passage = Passage(
                licence,
                first,
                first + best,
                int(sizes[best]),
                int(shared[best]),
                len(template_bigrams),
            )
            if passage.dice >= self.threshold:
                yield passage


def _bigrams(text: str) -> Iterator[Bigram]:
    return pairwise(
        plain_words(text.replace("icenc", "icens").replace("ICENC", "ICENS"))
    )


def _previous_occurrences(bigrams: list[Bigram]) -> np.ndarray:
    last_seen, previous = {}, []
    for position, bigram in enumerate(bigrams):
        previous.append(last_seen.get(bigram, -1))
        last_seen[bigram] = position
    return np.array(previous)


def _remove_overlaps(passages: list[Passage], num_bigrams: int) -> list[Passage]:
    covered = np.zeros(num_bigrams, bool)
    selected = []
    for passage in sorted(
        passages,
        key=lambda passage: (-passage.evidence, passage.licence, passage.first),
    ):
        if not covered[passage.first : passage.last + 1].any():
            covered[passage.first : passage.last + 1] = True
            selected.append(passage)
    return sorted(selected, key=lambda passage: passage.first)


def find_licences(
    docs: DataFrame,
    templates: Iterable[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add a `licence_matches` column with each passage of the full `text` that matches a template, in text order.

    A match has `licence`, `start` and `end` (code points, end exclusive) and `dice`. Matching ignores case,
    punctuation, comment markers, line breaks and the spelling of "licence". When passages overlap, the one
    with the highest `evidence` is kept, with ties broken by licence name. Null or empty text has no matches.
    Other columns and duplicate rows are preserved; an existing `licence_matches` column is replaced.
    No shuffle is required.
    """
    templates = built_in_templates() if templates is None else list(templates)
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_CHARS} characters; scan with a part at a time"
        )
    matches = map_text(
        docs.sparkSession, TemplateMatcher(templates, threshold), "text", MATCHES_TYPE
    )
    return docs.withColumn("licence_matches", pushdown_barrier(matches))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best match (licence, Dice coefficient and span; null if none) and all licences found."""
    scanned_df = find_licences(read_corpus_table(spark, data_dir, "documents"))
    matches = F.col("licence_matches")
    best_match = F.get(
        matches,
        F.array_position(matches["dice"], F.array_max(matches["dice"])).cast("int") - 1,
    )
    return scanned_df.select(
        "doc_id",
        *(
            best_match[field].alias(field)
            for field in ("licence", "dice", "start", "end")
        ),
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct(matches["licence"])), ",").alias(
            "licences"
        ),
    )
