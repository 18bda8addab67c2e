"""Secret scanning with support for multi-part credentials.

Some strings are recognizable as secrets on their own. Others, such as a 40-character Base64 string or
a username, are sensitive only in combination. Each text is therefore split into scopes, and identifiers,
secrets and endpoints are interval-joined within each scope. A weak candidate is reported only if a
complementary span is nearby. Scopes never cross documents, so the join needs no shuffle.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier
from quoteloom.llm.spans import redact, span_report_columns
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.workers import map_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A blank line or a section heading such as `[production]` starts a new scope.
_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*+(?:\[[^\[\]\n]++\][ \t\r]*+)?(?=\n)")
_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_URL_USER = r"://[^\s:/@]*+"
_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_PLACEHOLDER = re.compile(r"[$%<{\[].*|[x*.]+|none|null|true|false", _IGNORE_CASE_FLAGS)


def _has_high_entropy(match: re.Match) -> bool:
    value = match[0]
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= 3.5 and all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _is_not_placeholder(match: re.Match) -> bool:
    return not _PLACEHOLDER.fullmatch(match["part"])


class DetectionRule(NamedTuple):
    """Regex rule for one kind of credential span: the `part` capture group if defined, otherwise the full match.

    `signs` is a substring prefilter. Every match contains one of them, so texts with none are skipped.
    """

    kind: str
    role: str
    pattern: re.Pattern
    signs: tuple[str, ...] = ("",)
    accepts: Callable[[re.Match], bool] = bool


# Matches are always reported, regardless of context.
BASE_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        re.compile(
            rf"(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
            _IGNORE_CASE_FLAGS,
        ),
        (":", "="),
        lambda match: len(match[2]) >= 8,
    ),
    DetectionRule("access", IDENTIFIER, re.compile(r"AKIA[A-Z0-9]{12,}"), ("AKIA",)),
    DetectionRule("hex", SECRET, re.compile(r"[0-9a-f][0-9a-f]{31,}")),
)

# Matches are reported only when a complementary span is nearby.
WEAK_RULES = (
    DetectionRule(
        "password",
        SECRET,
        re.compile(
            rf"(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}(?P<part>[^\s\"',;]{{4,}})",
            _IGNORE_CASE_FLAGS,
        ),
        (":", "="),
        _is_not_placeholder,
    ),
    DetectionRule(
        "password",
        SECRET,
        re.compile(rf"{_URL_USER}:(?P<part>[^\s/@]++)@"),
        ("://",),
        _is_not_placeholder,
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        re.compile(
            rf"(?<![a-z])(?:user(?:_?name)?|login|uid|(?:user|client|account|app|key)[_ -]?s?id){_ASSIGNMENT_PATTERN}"
            r"(?P<part>[\w.@-]{2,})",
            _IGNORE_CASE_FLAGS,
        ),
        (":", "="),
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        re.compile(r"://(?P<part>[^\s:/@]++):[^\s/@]++@"),
        ("://",),
    ),
    DetectionRule("account", IDENTIFIER, re.compile(r"ASIA[A-Z0-9]{16}\b"), ("ASIA",)),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        re.compile(r"://(?:[^\s/@]++@)?(?P<part>[\w-]++(?:\.[\w-]++)*+(?::\d+)?)"),
        ("://",),
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        re.compile(
            rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?P<part>[\w.-]++(?::\d+)?)(?!://)",
            _IGNORE_CASE_FLAGS,
        ),
        (":", "="),
    ),
    DetectionRule(
        "key",
        SECRET,
        re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}"),
        tuple("0123456789"),
        _has_high_entropy,
    ),
)

_KIND_ORDER = list(dict.fromkeys(rule.kind for rule in BASE_RULES + WEAK_RULES))


class CredentialSpan(NamedTuple):
    """A text span that may be part of a credential."""

    kind: str
    start: int
    end: int
    role: str
    base: bool
    linked: bool = False


SECRETS_TYPE = "array<struct<kind string, start int, end int, role string, base boolean, linked boolean>>"


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Add a `secrets` column with the credential spans found in the full `text`, sorted by start and then kind.

    Each span has `kind`, `start`, `end`, `role`, `base` (matched by one of `BASE_RULES`) and `linked` (a
    complementary span is within `reach` code points in the same scope). Secrets complement identifiers
    and endpoints, and vice versa. Null or empty text yields no spans. Other columns and duplicate rows
    are preserved; an existing `secrets` column is overwritten.
    """
    secrets_col = map_text(
        docs.sparkSession,
        partial(_find_credential_spans, reach=reach),
        "text",
        SECRETS_TYPE,
    )
    return docs.withColumn("secrets", pushdown_barrier(secrets_col))


def redact_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Run `find_secrets` and replace each span in `text` with a marker such as `[ASSIGN]`. Null text stays null."""
    return find_secrets(docs, reach).withColumn(
        "text", redact(F.col("text"), F.col("secrets"))
    )


def _find_credential_spans(text: str, reach: int) -> list[CredentialSpan]:
    spans = _find_candidates(text)
    if len(spans) < 2:
        return [span for span in spans if span.base]
    scope_starts = [
        0,
        *(match.end() for match in _SCOPE_BOUNDARY.finditer(text)),
        len(text),
    ]
    secrets = [span for span in spans if span.role == SECRET]
    non_secrets = [span for span in spans if span.role != SECRET]
    joined = [
        *_interval_join(secrets, non_secrets, scope_starts, reach),
        *_interval_join(non_secrets, secrets, scope_starts, reach),
    ]
    findings = (span for span in joined if span.base or span.linked)
    return sorted(findings, key=lambda span: (span.start, _KIND_ORDER.index(span.kind)))


def _find_candidates(text: str) -> list[CredentialSpan]:
    """Return all base rule matches, plus weak rule matches not fully covered by earlier matches."""
    spans = list(_match_rules(text, BASE_RULES, base=True))
    if weak_spans := list(_match_rules(text, WEAK_RULES, base=False)):
        coverage_mask = bytearray(len(text))
        for span in [*spans, *weak_spans]:
            if not span.base and coverage_mask.find(0, span.start, span.end) >= 0:
                spans.append(span)
            coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _match_rules(
    text: str, rules: tuple[DetectionRule, ...], base: bool
) -> Iterator[CredentialSpan]:
    for rule in rules:
        if any(map(text.__contains__, rule.signs)):
            group = rule.pattern.groupindex.get("part", 0)
            for match in filter(rule.accepts, rule.pattern.finditer(text)):
                yield CredentialSpan(rule.kind, *match.span(group), rule.role, base)


def _interval_join(
    spans: list[CredentialSpan],
    other_spans: list[CredentialSpan],
    scope_starts: list[int],
    reach: int,
) -> Iterator[CredentialSpan]:
    """Yield each span with `linked` set if any of `other_spans` is within `reach` in the same scope.

    Uses a semi-join over sorted start offsets and a running maximum of end offsets, which avoids
    enumerating pairs in large credential dumps.
    """
    other_spans = sorted(other_spans, key=lambda other: other.start)
    starts = [other.start for other in other_spans]
    running_max_ends = list(accumulate((other.end for other in other_spans), max))
    for span in spans:
        scope_idx = bisect_right(scope_starts, span.start)
        window_start = max(span.start - reach, scope_starts[scope_idx - 1] + 1)
        window_end = min(span.end + reach, scope_starts[scope_idx] - 1)
        num_candidates = bisect_right(starts, window_end)
        yield span._replace(
            linked=num_candidates > 0
            and running_max_ends[num_candidates - 1] >= window_start
        )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base secret counts by kind, a digest of those secrets, and all reported spans."""
    scanned_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        *span_report_columns(F.col("secrets"), [rule.kind for rule in BASE_RULES]),
    )
