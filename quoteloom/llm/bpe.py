"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence matches the result of rank-based merging if and only if every adjacent pair, re-encoded
in isolation, yields the same two tokens. The encoder therefore takes the longest token that an Aho-Corasick
automaton finds at each position, and falls back to shorter ones while adjacent tokens are incompatible.
Bytes are stored as Latin-1 characters because the automaton operates on strings.
"""

import base64
import os
import re
import struct
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier
from quoteloom.llm.tables import read_corpus_table, unique_column_name
from quoteloom.llm.workers import BoundedCache, iter_texts, prepare_workers, utf8_bytes

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern: contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. `regex` recognizes them, but tiktoken splits them as symbols.
_NEWER_CHARACTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
# The leading range lets a search skip Latin, Greek and Cyrillic without checking the full character list.
_NEWER_CHARACTER = re.compile(rf"[\u0558-\U0003fc3f](?<=[{_NEWER_CHARACTERS}])")

_NO_RANK = 2**32
# Maximum entries in each of a worker's piece and token-pair caches, about 80 MB in total.
_CACHE_SIZE = 340_000


class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.splitter = regex.compile(split_pattern)
        # A token that merging cannot produce is only used when it matches an entire piece.
        self.reachable = [
            token for token in self.ranks if self._merged(token) == [token]
        ]

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, self._pieces(text))), "<i4"
        )

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to bytes."""
        try:
            return b"".join(map(self._bytes_by_id.__getitem__, ids))
        except KeyError as error:
            raise ValueError(f"{error} is no token id of this vocabulary") from None

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_CHARACTER.search(text):
            return self.splitter.findall(text, concurrent=False)
        masked_text = _NEWER_CHARACTER.sub("\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self.splitter.finditer(masked_text)
        ]

    def _pack(self, piece: str) -> bytes:
        byte_chars = piece.encode().decode("latin-1")
        tokens = (
            [byte_chars] if byte_chars in self.ranks else self._backtrack(byte_chars)
        )
        return struct.pack(f"<{len(tokens)}i", *map(self.ranks.__getitem__, tokens))

    def _backtrack(self, byte_chars: str) -> list[str]:
        """Tokenize by backtracking. Each prefix has only one valid encoding, so failed positions are never retried."""
        longest_matches: list[str | None] = [None] * (len(byte_chars) + 1)
        for end, token in self._automaton.iter(byte_chars):
            longest_matches[end + 1 - len(token)] = token
        longest_prefixes = self._longest_prefixes
        is_compatible = self._fits
        tokens, failed_positions = [], set()
        position, token = 0, longest_matches[0]
        while position < len(byte_chars):
            if token is None:
                failed_positions.add(position)
                position -= len(tokens[-1])
                token = longest_prefixes[tokens.pop()]
            elif position + len(token) not in failed_positions and (
                not tokens or is_compatible[tokens[-1], token]
            ):
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
            else:
                token = longest_prefixes[token]
        return tokens

    def _merged(self, byte_chars: str) -> list[str]:
        """Apply standard rank-based BPE merges. This is quadratic, but the input is at most two tokens long."""
        parts = list(byte_chars)
        while len(parts) > 1:
            ranks = [
                self.ranks.get(left + right, _NO_RANK)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_RANK:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.reachable:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _longest_prefixes(self) -> dict[str, str | None]:
        reachable = set(self.reachable)
        return {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in reachable
                ),
                None,
            )
            for token in reachable
        }

    @cached_property
    def _fits(self) -> BoundedCache:
        return BoundedCache(self._stay_apart, _CACHE_SIZE)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return self._merged("".join(pair)) == list(pair)

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        return BoundedCache(self._pack, _CACHE_SIZE)

    @cached_property
    def _bytes_by_id(self) -> dict[int, bytes]:
        return {rank: token.encode("latin-1") for token, rank in self.ranks.items()}


@lru_cache(maxsize=2)
def load_vocabulary(path: str, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, _, rank in lines}, split_pattern
    )


class Tokenizer:
    """Encodes and decodes DataFrame rows within their partitions, without a shuffle.

    The vocabulary defaults to `DEFAULT_RANKS_FILE` in the folder given by the `TOKENIZER_DIR` environment
    variable. It is broadcast, and its size depends only on the rank file, not on the corpus.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary | None = None):
        prepare_workers(spark)
        vocabulary = vocabulary or load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids` for the full `text`, without special tokens. Null or empty text yields an empty array.

        Other columns and duplicate rows pass through. Runtime is linear even for a single very long word.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(vocabulary.value.encode, iter_texts(texts)), pa.list_(pa.int32())
            )

        return docs.withColumn(
            "token_ids", pushdown_barrier(encode_texts(utf8_bytes("text")))
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `token_ids` into a binary `decoded` column, empty for a null array. Unknown ids raise an error."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                (
                    vocabulary.value.decode(_token_ids_to_numpy(ids).tolist())
                    for ids in id_lists
                ),
                pa.binary(),
            )

        return encoded.withColumn("decoded", decode_ids("token_ids"))

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Encode and decode in one worker process, using half the memory of separate `encode` and `decode` calls.

        If `packed` is set, `token_ids` uses the binary format trainers read: little-endian unsigned 32-bit integers.
        """
        vocabulary = self._vocabulary
        ids_type = pa.binary() if packed else pa.list_(pa.int32())

        @F.arrow_udf(
            f"struct<token_ids {'binary' if packed else 'array<int>'}, decoded binary>"
        )
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = list(map(vocabulary.value.encode, iter_texts(texts)))
            decoded = pa.array(
                (vocabulary.value.decode(ids.tolist()) for ids in encoded), pa.binary()
            )
            token_ids = pa.array(map(bytes, encoded) if packed else encoded, ids_type)
            return pa.StructArray.from_arrays(
                [token_ids, decoded], ["token_ids", "decoded"]
            )

        temp_col = unique_column_name(docs, "coded")
        tokenized = docs.withColumn(
            temp_col, pushdown_barrier(encode_and_decode(utf8_bytes("text")))
        )
        return tokenized.withColumns(
            {name: F.col(temp_col)[name] for name in ("token_ids", "decoded")}
        ).drop(temp_col)


def _token_ids_to_numpy(ids: pa.ListScalar) -> np.ndarray:
    return (
        ids.values.to_numpy(zero_copy_only=False)
        if ids.is_valid
        else np.empty(0, np.int32)
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and SHA-256 digests of its ids and decoded bytes."""
    tokenized = Tokenizer(spark).round_trip(
        read_corpus_table(spark, data_dir, "documents"), packed=True
    )
    return tokenized.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
