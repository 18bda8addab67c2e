"""Text feature extraction: ratio metrics for the heuristics and hashed features for the scorer."""

import math
import re
import sys
import unicodedata
import zlib
from collections import Counter
from functools import cache
from operator import eq

import numpy as np

from quoteloom.llm.workers import BoundedCache

NUM_FEATURES = 2**12

# Common stop words in English, French, German and Spanish.
_FUNCTION_WORDS = (
    """a and are as be by for from in is it of on that the this to was with
    au dans de des du en est et la le les pour que qui sur un une
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    con del el es las los no para por se una y""".split()
)
_FUNCTION_FORMS = {
    form
    for word in _FUNCTION_WORDS
    for form in (word, word.capitalize(), f"{word},", f"{word}.")
}

# Word-shape character for each Unicode category. ASCII punctuation and symbols map to themselves.
_CHAR_CLASSES = {
    "Lu": "X",
    "L": "x",
    "M": "x",
    "N": "9",
    "Pd": "-",
    "Pi": "'",
    "Pf": "'",
    "P": "'",
    "S": "#",
    "C": "#",
}
_PLAIN_SHAPE = re.compile(
    rb"""[("']*\w+(?:['.,-]\w+)*[)"']?(?:[,;:!?]|\.{1,3})?[)"']?"""
)

# Predicates on word shapes. The profile reports the fraction of words that match each one.
_SHAPE_PREDICATES = {
    "irregular": lambda shape: not _PLAIN_SHAPE.fullmatch(shape),
    "symbols": re.compile(rb"[#$%&*+<=>@\\^`{|}~]").search,
    "sign_runs": re.compile(rb"([^\w.])\1").search,
    "letterless": re.compile(rb"[^xX]*").fullmatch,
    "digits": re.compile(rb"9").search,
    "capitals": lambda shape: b"XX" in shape and b"x" not in shape,
}
_LEXICAL_METRICS = ("function_words", "stutter", "top_word", "monotony")
PROFILE_TYPE = f"struct<words int, {', '.join(f'{name} double' for name in (*_SHAPE_PREDICATES, *_LEXICAL_METRICS))}>"
FEATURES_TYPE = "struct<positions array<smallint>, amounts array<float>>"


def profile(text: str) -> tuple:
    """Return the word count, word-shape ratios and lexical metrics as a `PROFILE_TYPE` value."""
    flags = np.frombuffer(
        bytes(map(_shape_flags_cache.__getitem__, _word_shapes(text))), np.uint8
    )
    ratios = (
        np.bincount(flags, minlength=len(_BIT_TABLE)) @ _BIT_TABLE / max(1, len(flags))
    )
    return len(flags), *ratios.tolist(), *_compute_lexical_metrics(text.split())


def extract_hashed_features(text: str) -> np.ndarray:
    """Return hashed word-shape, length and symbol frequencies plus lexical metrics; all zeros for a blank text.

    The words themselves are excluded so that the score reflects form rather than topic.
    """
    words = text.split()
    indices = np.frombuffer(
        b"".join(map(_shape_indices_cache.__getitem__, _word_shapes(text))), np.uint16
    )
    features = np.bincount(indices, minlength=NUM_FEATURES) / max(1, len(words))
    if words:
        features[BIAS_INDEX] += 1
        # Down-weight lexical metrics for short texts, where a single repeat is not significant.
        for name, value in zip(_LEXICAL_METRICS, _compute_lexical_metrics(words)):
            features[_feature_index(name.encode())] += (
                value * len(words) / (len(words) + 8)
            )
    return features


def sparse_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of `extract_hashed_features` as a sparse `FEATURES_TYPE` value."""
    features = extract_hashed_features(text)
    indices = np.flatnonzero(features)
    return indices.astype(np.int16), features[indices].astype(np.float32)


def _compute_lexical_metrics(words: list[str]) -> tuple[float, ...]:
    """Return the function-word, consecutive-repeat and most-frequent-word ratios, and one minus Herdan's C."""
    if len(words) < 2:
        return (0.0,) * len(_LEXICAL_METRICS)
    counts = Counter(words)
    num_function_words = sum(map(counts.__getitem__, counts.keys() & _FUNCTION_FORMS))
    ratios = (
        count / len(words)
        for count in (
            num_function_words,
            sum(map(eq, words, words[1:])),
            max(counts.values()),
        )
    )
    return *ratios, 1 - math.log(len(counts), len(words))


def _word_shapes(text: str) -> list[bytes]:
    """Map words to shapes, e.g. `Née 2024!` to `Xxx` and `9999!`. Shapes have low cardinality, so they cache well."""
    return (
        _build_char_class_table()
        .take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        .tobytes()
        .split()
    )


@cache
def _build_char_class_table() -> np.ndarray:
    def classify_char(character: str) -> str:
        if character.isspace():
            return " "
        category = unicodedata.category(character)
        if character.isascii() and category[0] in "PS":
            return character
        return _CHAR_CLASSES.get(category) or _CHAR_CLASSES[category[0]]

    return np.frombuffer(
        "".join(map(classify_char, map(chr, range(sys.maxunicode + 1)))).encode(),
        np.uint8,
    )


def _feature_index(feature: bytes) -> int:
    return zlib.crc32(feature) % NUM_FEATURES


def _compute_shape_indices(shape: bytes) -> bytes:
    symbols = (b"sign %c" % symbol for symbol in set(shape) - set(b"Xx"))
    features = (
        b"shape " + re.sub(rb"(.)\1+", rb"\1\1", shape),
        b"length %d" % len(shape).bit_length(),
        *symbols,
    )
    return np.array(list(map(_feature_index, features)), np.uint16).tobytes()


BIAS_INDEX = _feature_index(b"any text")
_BIT_TABLE = (
    np.arange(2 ** len(_SHAPE_PREDICATES))[:, None] >> np.arange(len(_SHAPE_PREDICATES))
) & 1
_shape_flags_cache = BoundedCache(
    lambda shape: sum(
        bool(predicate(shape)) << bit
        for bit, predicate in enumerate(_SHAPE_PREDICATES.values())
    )
)
_shape_indices_cache = BoundedCache(_compute_shape_indices)
