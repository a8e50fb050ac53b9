"""Corpus-wide deduplication of repeated runs of lines, detected by winnowing line hashes.

Winnowing is described by Schleimer, Wilkerson and Aiken (SIGMOD 2003).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitscore.llm.frames import (
    bind_once,
    temp_column_name,
    checkpoint_and_free_shuffles,
    with_group_aggregates,
)
from pitscore.operators.skew import LookupTable


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove runs of lines that also occur earlier from ``text``, and add ``removed_lines``.

    A run qualifies once it has ``min_lines`` lines or ``min_chars`` characters, so common phrases
    are kept and copied paragraphs are removed. "Earlier" means at a smaller ``doc_id``, or at a
    smaller line number in the same text. Lines are trimmed and compared by 64-bit hash. Blank lines
    neither count towards a run nor interrupt it, and are removed only from inside one.

    Each window (a qualifying run of at most ``min_lines`` lines) selects its minimum line hash as
    a fingerprint, so identical runs are guaranteed to share one. Positions with the same
    fingerprint are extended to the neighbouring lines on both sides and grouped by content hash.
    Overlapping windows cover the whole run, so no pairwise comparison is needed.

    All rows are returned. Rows with a null or empty text or a null id are left unchanged. Duplicate
    rows are treated as one document and get the same result; different texts with the same id are
    ordered by hash. Long texts are not truncated. An existing ``removed_lines`` column is
    overwritten, other columns pass through, and empty input produces empty output.
    """
    if min_lines <= 1:
        # The same runs qualify, but two-line windows are needed to cover blank lines inside them.
        min_lines, min_chars = 2, 1
    key_col = temp_column_name()
    duplicate_lines_col = temp_column_name()
    doc_key = struct("doc_id", xxhash64("text").alias("version"))
    keyed_df = docs.withColumn(key_col, when(col("doc_id").isNotNull(), doc_key))
    hashed_df = keyed_df.select(
        col(key_col).alias("doc"), _hash_lines(col("text")).alias("lines")
    )
    positions_df = _explode_lines_with_context(
        checkpoint_and_free_shuffles(hashed_df.filter("doc IS NOT NULL")), min_lines - 1
    )

    windows = [
        _LineWindow(before, after, min_lines, min_chars)
        for before in range(min_lines)
        for after in range(min_lines - before)
    ]
    is_selected = array_contains(
        array(*(window.selects_centre() for window in windows)), True
    )
    matches_df = with_group_aggregates(
        positions_df.filter(is_selected),
        ["fingerprint"],
        "doc",
        "places > 1",
        places=count("*"),
    )
    candidate_runs = array(*(when(w.selects_centre(), w.run()) for w in windows))
    runs_df = checkpoint_and_free_shuffles(
        matches_df.select("doc", inline(candidate_runs)).filter("content IS NOT NULL")
    )

    run_position = struct("doc", "first")
    duplicate_runs_df = with_group_aggregates(
        runs_df,
        ["content"],
        "doc",
        "places > 1",
        places=count("*"),
        earliest=F.min(run_position),
    )
    deletions_df = (
        duplicate_runs_df.filter(run_position > col("earliest"))
        .select(
            col("doc").alias(key_col),
            explode(sequence("first", "last")).alias("number"),
        )
        .groupBy(key_col)
        .agg(collect_set("number").alias(duplicate_lines_col))
    )
    output_columns = {
        "text": _remove_lines(col("text"), col(duplicate_lines_col)),
        "removed_lines": coalesce(array_size(duplicate_lines_col), lit(0)),
    }
    return (
        LookupTable(deletions_df, key_col)
        .attach(keyed_df, "left")
        .withColumns(output_columns)
        .drop(key_col, duplicate_lines_col)
    )


@dataclass(frozen=True)
class _LineWindow:
    """A window extending ``before`` and ``after`` lines from the centre of the ``nearby`` array."""

    before: int
    after: int
    min_lines: int
    min_chars: int

    def _lines(self) -> list[Column]:
        centre = self.min_lines - 1
        return [
            col("nearby")[i]
            for i in range(centre - self.before, centre + self.after + 1)
        ]

    def selects_centre(self) -> Column:
        """Return whether the window qualifies and its centre is the rightmost minimum hash."""
        lines = self._lines()
        centre_hash = col("fingerprint")
        total_chars = sum(line["chars"] for line in lines)
        is_selected = total_chars >= (
            1 if len(lines) == self.min_lines else self.min_chars
        )
        for line in lines[: self.before]:
            is_selected &= line["hash"] >= centre_hash
        for line in lines[self.before + 1 :]:
            is_selected &= line["hash"] > centre_hash
        return is_selected

    def run(self) -> Column:
        lines = self._lines()
        return struct(
            xxhash64(*(line["hash"] for line in lines)).alias("content"),
            lines[0]["number"].alias("first"),
            lines[-1]["number"].alias("last"),
        )


def _hash_lines(text: Column) -> Column:
    """Return the line number, hash and length of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return F.filter(transform(trimmed, to_line_struct), lambda line: line["chars"] > 0)


def _explode_lines_with_context(hashed_df: DataFrame, radius: int) -> DataFrame:
    """Return one row per line with ``radius`` lines of context on each side, padded with nulls."""
    lines = col("lines")
    contexts = transform(
        lines,
        lambda _, i: array(
            *(get(lines, i + offset) for offset in range(-radius, radius + 1))
        ),
    )
    positions_df = hashed_df.select("doc", explode(contexts).alias("nearby"))
    return positions_df.withColumn("fingerprint", col("nearby")[radius]["hash"])


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
