"""Spans of a text as arrays of structs with `kind`, `start` and `end`, in built-in functions only.

Offsets count code points from 0, and the end is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.planning import let

_UTF32_BOM = bytes.fromhex("0000feff")


def span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Columns for an audit: a count per kind and a digest of the spans marked `base`, and a list of all."""
    base = F.filter(spans, lambda span: span["base"])

    def count_of(kind: str) -> Column:
        return (
            F.size(F.filter(base, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_of, base_kinds),
        F.sha2(_format_spans(base), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def running_sums(values: Column) -> Column:
    """The sum of each prefix of an array of integers."""
    return _prefix_scan(
        values, lambda value, earlier: value + F.coalesce(earlier, F.lit(0))
    )


def running_maxima(values: Column) -> Column:
    """The maximum of each prefix of an array of integers."""
    return _prefix_scan(values, F.greatest)


def _prefix_scan(values: Column, combine) -> Column:
    """Combine over doubling distances, in n log n steps; appending to an array would take n squared."""

    def step(partial: Column, level: Column) -> Column:
        distance = F.pow(2, level).cast("int")
        return F.transform(
            partial, lambda value, at: combine(value, F.get(partial, at - distance))
        )

    def scanned(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")), array, step
        )

    return let(values.cast("array<int>"), scanned)


def redact(text: Column, spans: Column) -> Column:
    """The text with `[KIND]` in place of each span. Spans that overlap leave one marker, that of the first."""
    ordered = F.array_sort(
        F.transform(
            spans,
            lambda span: F.struct(
                *(span[field].alias(field) for field in ("start", "end", "kind"))
            ),
        )
    )

    def rewrite(wide: Column, ordered: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), piece), "UTF-32")

        def up_to_marker(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(covered, at - 1), F.lit(0))
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= done, F.concat(between(done, span["start"]), marker)
            )

        rest = between(F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, up_to_marker), ""), rest)

    def with_spans(ordered: Column) -> Column:
        # At four bytes a code point, a piece is cut out without counting from the start of the text.
        return let(
            F.encode(text, "UTF-32"),
            lambda wide: let(
                running_maxima(ordered["end"]),
                lambda covered: rewrite(wide, ordered, covered),
            ),
        )

    return F.when(F.size(spans) > 0, let(ordered, with_spans)).otherwise(text)
