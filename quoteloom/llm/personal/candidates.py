"""Candidate span generation, and extraction of each candidate's format and context features.

The patterns use possessive quantifiers and match only from the start of a run of their characters,
which avoids deep recursion and quadratic time on very long words and numbers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.planning import let
from quoteloom.llm.spans import running_sums

KINDS = ("email", "ip", "card", "phone", "ssn")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 12

# Keywords that precede each kind of PII, keywords that precede non-PII numbers, and units that follow amounts.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|send",
    "ip": "ip|ipv6|address|host|client|from|server",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "(tele)?phone|tel|call|mobile|cell|fax|dial|reach|contact|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|ref(erence)?|version|build|ticket|tracking|sku|part|total|timestamp|id"
_UNITS = "km|kg|bytes|ms|usd|eur|dollars|euros|people|views|units|items"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: acc + term - 9 * (term > 9).cast("int"),
        )
        % 10
        == 0
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.size(digits).between(13, 19) & _passes_luhn(digits),
    )


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of `pattern` that pass the optional `check`.

    Every match contains one of the substrings in `signs`, or a digit if `signs` is empty; other texts are skipped.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...] = ()
    check: Callable[[Column], Column] | None = None

    def propose(self, text: Column, has_digit: Column) -> Column:
        """Return an array of structs with `kind`, `start`, `end`, `value`, and the context `before` and `after` it."""

        def locate_matches(values: Column, gaps: Column) -> Column:
            def build_candidate(end: Column, i: Column) -> Column:
                return F.struct(
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    F.right(gaps[i], F.lit(_CONTEXT_BEFORE)).alias("before"),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_AFTER)).alias("after"),
                )

            segment_lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(running_sums(segment_lengths), build_candidate)

        def build_valid_candidates(values: Column) -> Column:
            matches = let(
                F.split(text, self.pattern), lambda gaps: locate_matches(values, gaps)
            )
            valid_matches = (
                F.filter(matches, lambda match: self.check(match["value"]))
                if self.check
                else matches
            )
            return F.when(F.size(values) > 0, valid_matches)

        may_match = (
            F.array_max(F.array(*map(text.contains, self.signs)))
            if self.signs
            else has_digit
        )
        candidates = F.when(
            may_match,
            let(
                F.regexp_extract_all(text, F.lit(self.pattern), 0),
                build_valid_candidates,
            ),
        )
        return F.coalesce(candidates, F.array())


# Strict formats that count as PII regardless of context.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ("+",),
        lambda value: F.size(_extract_digits(value)).between(9, 15),
    ),
)

_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_with_number_boundaries = r"(?<![\w.+-])(?:{})(?!\w|[.-]\d)".format

# Formats prone to false positives. They overlap the base formats and each other; the model classifies their matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
        ("dot", "at]", "at)"),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card",
        _with_number_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{6}\1\d{5}|\d{4}\1\d{4}\1\d{4})"
        ),
    ),
    CandidateGenerator(
        "phone",
        _with_number_boundaries(
            r"(?:\+\d{1,3} )?(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)?\d{3,4}[ .-]?\d{4}"
        ),
    ),
    CandidateGenerator("phone", _with_number_boundaries(r"0\d(?:[ .]\d\d){4}")),
    CandidateGenerator("ssn", _with_number_boundaries(r"\d{3}([ -]?)\d\d\1\d{4}")),
)


def propose(
    text: Column, has_digit: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Concatenate the candidates from all `generators`. `has_digit` is the precomputed `contains_digit(text)`."""
    return F.concat(*(generator.propose(text, has_digit) for generator in generators))


def contains_digit(text: Column) -> Column:
    """Check whether the text contains a digit, as a prefilter for the numeric generators."""
    return text.rlike("[0-9]")


def extract_features(candidate: Column) -> Column:
    """Return a candidate's features for the boosted trees, as an array of small integers."""
    kind, value, before, after = (
        candidate[field] for field in ("kind", "value", "before", "after")
    )
    has_keyword = F.coalesce(
        *(
            F.when(kind == name, before.rlike(rf"(?iU)\b({keywords})\b"))
            for name, keywords in _CONTEXT_KEYWORDS.items()
        )
    )
    context_features = [
        has_keyword,
        before.rlike(
            rf"(?i)(\b({_NON_PII_KEYWORDS})\b( no| number| is| of)*\W*|[$€£#] ?)\z"
        ),
        after.rlike(rf"(?i)\A ?([%€]|({_UNITS})\b)"),
        before.rlike(r"\d[ ,]{1,2}\z") | after.rlike(r"\A[ ,]{1,2}\d"),
    ]
    symbol_features = [
        value.contains(symbol)
        for symbol in ("(", "[", "-", ".", " ", "+", "::", " dot ")
    ]
    format_features = [
        F.length(value),
        F.regexp_count(value, F.lit(r"\w+")),
        F.length(F.regexp_extract(value, r"\w+", 0)),
        value.rlike(r"\b(com|org|net|edu|gov|io|de|fr|es|uk)\z"),
        value.rlike(r"\w{3}"),
    ]

    def assemble_features(digits: Column) -> Column:
        digit_features = [
            F.size(digits),
            F.size(F.array_distinct(digits)),
            F.get(digits, 0),
            _passes_luhn(digits),
        ]
        features = [
            *(kind == name for name in KINDS),
            *context_features,
            *symbol_features,
            *format_features,
            *digit_features,
        ]
        return F.array(
            *(F.coalesce(feature.cast("int"), F.lit(0)) for feature in features)
        )

    return let(_extract_digits(value), assemble_features)
