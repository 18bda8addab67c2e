"""Word shingles and their b-bit MinHash sketches (Li and König, 2010)."""

import math
from itertools import accumulate

import numpy as np
import xxhash

SKETCH_TYPE = (
    "struct<n_shingles long, digest binary, bands array<long>, signature binary>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


class MinHash:
    """Shingling, b-bit MinHash sketching and LSH banding for a given Jaccard similarity threshold.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains the 64-bit hashes of
    its distinct n-grams of length `shingle_words`; a shorter text forms a single shingle. Two sets are
    linked if their Jaccard similarity is at least `percent` / 100. The banding and the estimate cutoff
    are chosen so that each misses a pair exactly at the threshold with probability below `miss_rate`.
    The false negative rate is much lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        hashes: int = 192,
        bits: int = 2,
        miss_rate: float = 1e-6,
    ):
        if (
            shingle_words < 1
            or not 0 < percent <= 100
            or hashes % 64
            or not 1 <= bits <= 8
        ):
            raise ValueError(
                "need shingle_words >= 1, percent in 1..100, a multiple of 64 hashes and 1 to 8 bits"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.hashes = hashes
        self.bits = bits
        similarity = percent / 100
        band_sizes = [
            rows
            for rows in range(1, hashes + 1)
            if (1 - similarity**rows) ** (hashes // rows) <= miss_rate
        ]
        if not band_sizes:
            raise ValueError(
                f"{hashes} hashes are too few to find pairs of {percent}% reliably"
            )
        self.band_rows = band_sizes[-1]
        self.bands = hashes // band_sizes[-1]
        self.least_estimate = self._corrected(
            self._fewest_agreeing(similarity, miss_rate)
        )
        self._factors, self._offsets = (
            np.random.default_rng(0).integers(2**32, size=(2, hashes), dtype=np.uint32)
            | 1
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingle hashes in a deterministic order."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes.view(np.int64)
        count = max(1, len(words) - self.shingle_words + 1)
        sorted_hashes = np.sort(
            _combine_hashes(
                word_hashes[i : i + count] for i in range(len(words) - count + 1)
            )
        )
        return sorted_hashes[
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        ].view(np.int64)

    def sketch(self, text: str) -> tuple:
        """Compute a `SKETCH_TYPE` value. The signature packs the low `bits` of each min-hash, ordered by bit plane."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        min_hashes = self._minima((shingles >> 32).astype(np.uint32))
        band_rows = min_hashes[: self.bands * self.band_rows].reshape(
            self.band_rows, self.bands
        )
        bands = _combine_hashes(
            [np.arange(self.bands, dtype=np.uint64), *band_rows.astype(np.uint64)]
        )
        bit_planes = (min_hashes >> np.arange(self.bits, dtype=np.uint32)[:, None]) & 1
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            bands.view(np.int64),
            np.packbits(bit_planes).tobytes(),
        )

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into an array indexed by text, bit plane and 64-bit word."""
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between an unpacked signature and each candidate using a popcount."""
        num_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ candidates, axis=1)
        ).sum(axis=1)
        return self._corrected(self.hashes - num_mismatches)

    def _corrected(self, num_matches: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        collision_prob = 2.0**-self.bits
        return (num_matches / self.hashes - collision_prob) / (1 - collision_prob)

    def _fewest_agreeing(self, similarity: float, miss_rate: float) -> int:
        match_prob = similarity + (1 - similarity) * 2.0**-self.bits
        trials = self.hashes
        pmf = (
            math.comb(trials, k) * match_prob**k * (1 - match_prob) ** (trials - k)
            for k in range(trials + 1)
        )
        return sum(tail_prob <= miss_rate for tail_prob in accumulate(pmf))

    def _minima(self, values: np.ndarray) -> np.ndarray:
        min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] ^ self._offsets
            permuted *= self._factors
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # The low bits of a product depend on only a few bits of the shingle, so mix in the higher bits.
        return min_hashes ^ (min_hashes >> 11)


def _combine_hashes(columns) -> np.ndarray:
    """Combine equal-length arrays element-wise into one order-sensitive hash per position."""
    state = np.uint64(1)
    for values in columns:
        state = (state ^ values) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


class ShingleSets:
    """Full shingle sets for a bounded number of texts, used to verify links by exact Jaccard similarity."""

    def __init__(self, minhash: MinHash, texts: list[str]):
        shingle_sets = [minhash.shingles(text) for text in texts]
        self._percent = minhash.percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._shareable = [
            ids[doc_freqs[ids] > 1]
            for ids in np.split(shingle_ids, self._sizes.cumsum()[:-1])
        ]
        self._most_shared = np.array([len(ids) for ids in self._shareable])
        self._marks = np.zeros(len(doc_freqs), bool)

    def linked(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in `candidates` whose similarity to the text at `idx` meets the threshold."""
        candidates = candidates[
            self._reach(
                np.minimum(self._most_shared[idx], self._most_shared[candidates]),
                idx,
                candidates,
            )
        ]
        if not len(candidates):
            return candidates
        self._marks[self._shareable[idx]] = True
        hits = self._marks[
            np.concatenate([self._shareable[candidate] for candidate in candidates])
        ]
        self._marks[self._shareable[idx]] = False
        lengths = self._most_shared[candidates]
        return candidates[
            self._reach(
                np.add.reduceat(hits, lengths.cumsum() - lengths, dtype=np.int64),
                idx,
                candidates,
            )
        ]

    def _reach(
        self, intersection_sizes: np.ndarray, idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self._percent * (
            self._sizes[idx] + self._sizes[candidates] - intersection_sizes
        )
