"""Retrieve all entries that meet a score threshold using block-max WAND (Ding and Suel, 2011).

Blocks are entry id ranges shared by all posting lists (Dimopoulos et al., 2013). This allows the block
maxima of the query terms to be summed in one vectorized operation, so cursors scan only blocks whose
upper bound meets the threshold. For almost all uncontaminated passages, every block is pruned.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np

BLOCK_ENTRIES = 4

_BLOCK_MAXIMUM = np.dtype([("block", np.intp), ("impact", np.float64)])

# Upper bounds and scores are summed in different orders, so rounding can leave a bound just below the score.
_SCORE_TOLERANCE = 1e-9

Postings = list[tuple[int, float]]


class ImpactIndex:
    """Inverted index over entries given as term-to-impact mappings. Scores are sums of matching term impacts."""

    def __init__(self, entries: Sequence[Mapping[bytes, float]]):
        self._blocks: list[dict[bytes, tuple[Postings, float]]] = []
        maxima = defaultdict(list)
        for block_start in range(0, len(entries), BLOCK_ENTRIES):
            term_postings = defaultdict(list)
            for entry_id, impacts in enumerate(
                entries[block_start : block_start + BLOCK_ENTRIES], block_start
            ):
                for term, impact in impacts.items():
                    term_postings[term].append((entry_id, impact))
            block = {
                term: (postings, max(impact for _, impact in postings))
                for term, postings in term_postings.items()
            }
            for term, (_, max_impact) in block.items():
                maxima[term].append((len(self._blocks), max_impact))
            self._blocks.append(block)
        self._maxima = {
            term: np.array(values, _BLOCK_MAXIMUM).tobytes()
            for term, values in maxima.items()
        }
        self._terms = frozenset(maxima)

    def search(
        self, query: Iterable[bytes], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield `(entry_id, score)` for each entry scoring at least `threshold` on the distinct query terms."""
        terms = self._terms.intersection(query)
        maxima = np.frombuffer(
            b"".join(map(self._maxima.__getitem__, terms)), _BLOCK_MAXIMUM
        )
        for block_id in (
            np.bincount(maxima["block"], maxima["impact"])
            >= threshold - _SCORE_TOLERANCE
        ).nonzero()[0]:
            block = self._blocks[block_id]
            yield from _wand_search_block(
                [block[term] for term in terms if term in block], threshold
            )


def _wand_search_block(
    cursors: list[tuple[Postings, float]], threshold: float
) -> Iterator[tuple[int, float]]:
    """Run WAND on one block. Each cursor holds a term's remaining postings and its maximum impact in the block."""
    while True:
        cursors.sort()
        bounds = accumulate(max_impact for _, max_impact in cursors)
        pivot = next(
            (
                postings[0][0]
                for (postings, _), bound in zip(cursors, bounds)
                if bound >= threshold - _SCORE_TOLERANCE
            ),
            None,
        )
        if pivot is None:
            return
        if cursors[0][0][0][0] == pivot:
            if (
                score := sum(
                    postings[0][1] for postings, _ in cursors if postings[0][0] == pivot
                )
            ) >= threshold:
                yield pivot, score
            pivot += 1
        advanced = (
            ([p for p in postings if p[0] >= pivot], max_impact)
            for postings, max_impact in cursors
        )
        cursors = [cursor for cursor in advanced if cursor[0]]
