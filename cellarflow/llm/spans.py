"""Find, summarize and redact text spans using built-in Spark functions.

Offsets are 0-based code point positions with exclusive ends. All operations are row-local and run in
time linear in the text length and O(n log n) in the number of matches.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True, kw_only=True)
class SpanDetector:
    """A regex-based detector for one kind of span.

    ``pattern`` is a Java regular expression that must not match the empty string. Its leftmost,
    non-overlapping matches are the candidates, and those that fail ``confirm`` are dropped without a
    retry. ``clue`` is a cheap prefilter pattern that occurs in every valid match; texts without it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] = F.isnotnull
    clue: str = ""

    def details(self, match: Column) -> list[Column]:
        """Return additional named span fields for one match from ``find_matches``."""
        return []


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in the body uses it repeatedly."""
    return F.transform(F.array(value), body)[0]


def accumulate(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan of an array (cumulative sum by default), doubling the stride each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(value, acc[i - stride])
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, and the unmatched text ``before`` and ``after`` it."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        ends = accumulate(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(
            F.split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def find_spans(text: Column, detectors: Sequence[SpanDetector]) -> Column:
    """Return all valid spans as (kind, start, end, details...), sorted by start and then by detector order.

    A null text yields an empty array.
    """

    def detect_spans(rank: int, detector: SpanDetector) -> Column:
        def to_ranked_span(match: Column) -> Column:
            start = match["start"].alias("start")
            end = match["end"].alias("end")
            span = F.struct(
                F.lit(detector.kind).alias("kind"), start, end, *detector.details(match)
            )
            return F.struct(start, F.lit(rank).alias("rank"), span.alias("span"))

        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.confirm(match["value"]),
        )
        return F.transform(valid_matches, to_ranked_span)

    def detect_with_prefilter(prefilter: str) -> Column:
        spans = [
            detect_spans(rank, detector)
            for rank, detector in enumerate(detectors)
            if detector.clue == prefilter
        ]
        return F.when(text.rlike(prefilter), F.concat(*spans)).otherwise(F.array())

    prefilters = dict.fromkeys(detector.clue for detector in detectors)
    return F.sort_array(F.concat(*map(detect_with_prefilter, prefilters)))["span"]


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, sorted by start, with labels like ``[EMAIL]``. Overlapping spans share the first one's label."""

    # A UTF-32 substring is O(length), whereas UTF-8 requires a scan from the start of the text.
    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        encoded = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), encoded), "UTF-32")

    def replace_spans(matches: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_utf32(utf32, max_ends[i], span["start"]), label),
            )

        tail = slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(matches, build_segment), tail)

    def redact_if_matched(matches: Column) -> Column:
        max_ends = accumulate(F.array_prepend(matches["end"], 0), F.greatest)
        redacted = let(
            F.encode(text, "UTF-32"),
            lambda utf32: let(
                max_ends, lambda ends: replace_spans(matches, utf32, ends)
            ),
        )
        return F.when(F.size(matches) > 0, redacted).otherwise(text)

    return let(spans, redact_if_matched)


def summarize_spans(spans: Column, counted_kinds: Sequence[str]) -> list[Column]:
    """Return columns for comparing scans: ``n_<kind>`` and a SHA-256 for ``counted_kinds``, and all spans as text."""

    def serialize(selected: Column) -> Column:
        return F.array_join(
            F.transform(
                selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in counted_kinds
    ]
    return [
        *counts,
        F.sha2(serialize(filter_by_kind(*counted_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
