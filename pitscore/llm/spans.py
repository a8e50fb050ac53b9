"""Column expressions for locating and redacting regex matches.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pitscore.llm.frames import bind_once

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20


def array_cumsum(numbers: Column) -> Column:
    """Return the cumulative sums of an int array, using an O(n log n) Hillis-Steele scan."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        return transform(
            totals, lambda n, i: n + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        powers = expr(f"array({', '.join(str(2**power) for power in range(31))})")
        return aggregate(
            F.filter(powers, lambda p: p < size(values)), values, add_shifted
        )

    return bind_once(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    Each match has a ``start``, ``end``, ``value`` and ``context`` (the surrounding text). The
    pattern must not match the empty string.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(_CONTEXT_BEFORE))
            after = left(gaps[i + 1], lit(_CONTEXT_AFTER))
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                concat_ws(" ", before, after).alias("context"),
            )

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(array_cumsum(end_deltas), build_match)

    def locate_if_any(values: Column) -> Column:
        matches = bind_once(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_if_any)


def redact(text: Column, spans: Column) -> Column:
    """Remove all characters covered by spans and insert ``[KIND]`` at the start of each span."""

    def make_event(offset: Column, depth_delta: int, placeholder: Column) -> Column:
        return struct(
            offset.alias("at"),
            lit(depth_delta).alias("change"),
            placeholder.alias("mark"),
        )

    def rebuild_text(events: Column, depths: Column, characters: Column) -> Column:
        def render_fragment(event: Column, i: Column) -> Column:
            next_offset = coalesce(get(events, i + 1)["at"], size(characters))
            fragment = array_join(
                F.slice(characters, event["at"] + 1, next_offset - event["at"]), ""
            )
            return concat_ws("", event["mark"], when(depths[i] == 0, fragment))

        return array_join(transform(events, render_fragment), "")

    def sweep(events: Column) -> Column:
        return bind_once(
            array_cumsum(events["change"]),
            lambda depths: bind_once(
                split(text, ""), lambda chars: rebuild_text(events, depths, chars)
            ),
        )

    start_events = transform(
        spans,
        lambda span: make_event(span["start"], 1, format_string("[%S]", span["kind"])),
    )
    end_events = transform(spans, lambda span: make_event(span["end"], -1, lit("")))
    all_events = concat(array(make_event(lit(0), 0, lit(""))), start_events, end_events)
    return when(size(spans) > 0, bind_once(sort_array(all_events), sweep)).otherwise(
        text
    )
