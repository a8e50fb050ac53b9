"""Format conversations as training text and parse them back, using only Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from pitscore.llm.spans import array_cumsum
from pitscore.operators import running
from pitscore.operators.skew import LookupTable
from pitscore.runtime import get_shuffle_partitions

_MESSAGE_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``<s>user[TEXT]one[/TEXT][TEXT]two[/TEXT]</s>``.

    If a role or text contains a marker, or one of the ``reserved`` control tokens of other
    templates, it is escaped with a backslash after the opening bracket. A token that already has
    backslashes there gets one more, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    text_start: str = "[TEXT]"
    text_end: str = "[/TEXT]"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        all_bracketed = all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token) for token in self._controls
        )
        if not all_bracketed or len(set(self._controls[:4])) < 4:
            raise ValueError("Markers must differ, and each be one name in <> or []")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.turn_end,
            self.text_start,
            self.text_end,
            *self.reserved,
        )

    @property
    def _after_bracket(self) -> str:
        return "|".join(re.escape(token[1:]) for token in self._controls)

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            text, rf"([<\[])(?=\\*+(?:{self._after_bracket}))", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, rf"([<\[])\\(?=\\*+(?:{self._after_bracket}))", "$1"
        )

    def read_messages(self, formatted: Column) -> Column:
        """Parse formatted text back into the original ``role`` and ``text`` of each message."""

        def parse_turn(parts: Column) -> Column:
            role = self.unescape(replace(parts[0], lit(self.turn_start))).alias("role")
            texts = transform(
                F.slice(parts, 2, size(parts)),
                lambda part: self.unescape(replace(part, lit(self.text_end))),
            )
            return transform(texts, lambda text: struct(role, text.alias("text")))

        turns = split(formatted, re.escape(self.turn_end))
        turn_parts = transform(
            turns, lambda turn: split(turn, re.escape(self.text_start))
        )
        return flatten(transform(turn_parts, parse_turn))

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all spans, concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return array_join(transform(spans, extract_span), "")


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_messages: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``part``, ``n_parts``, ``formatted`` and ``loss_spans``, which holds the
    ``start`` and ``end`` offsets, in code points, of each text sent by one of the ``loss_roles``.
    Consecutive messages with the same role are merged into one turn. A conversation with more than
    ``part_messages`` messages is split into parts of that size, regardless of turn numbering, to
    distribute it across tasks. Each part closes its last turn and can be parsed independently.

    A null role or text becomes an empty string, null turns sort last, and texts are never
    truncated. Ties on turn number are broken by role, then text, and duplicate rows are kept. Rows
    with a null ``conv_id`` are dropped, other columns are ignored, and empty input returns no rows.
    """
    if part_messages < 1:
        raise ValueError("A part must hold at least one message")
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    cleaned_df = messages.filter("conv_id IS NOT NULL").select(
        "conv_id", turn, role, text
    )
    rendered_df = _group_messages_into_parts(cleaned_df, part_messages).withColumn(
        "pieces", _render_turns(_merge_turns(col("rows")), template, loss_roles)
    )

    def build_loss_span(piece: Column, end: Column) -> Column:
        span = struct((end - length(piece["text"])).alias("start"), end.alias("end"))
        return when(piece["in_loss"], span)

    end_offsets = array_cumsum(transform("pieces", lambda piece: length(piece["text"])))
    return rendered_df.select(
        "conv_id",
        "part",
        "n_parts",
        array_join("pieces.text", "").alias("formatted"),
        array_compact(zip_with("pieces", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _group_messages_into_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_parts`` and ``rows`` (up to ``part_size`` sorted messages)."""
    oversized = LookupTable(
        messages.groupBy("conv_id").count().filter(col("count") > part_size), "conv_id"
    )
    single_part_df = (
        oversized.attach(messages, "left")
        .filter(col("count").isNull())
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct(*_MESSAGE_COLUMNS))).alias("rows"))
        .selectExpr("conv_id", "0L AS part", "1L AS n_parts", "rows")
    )
    return (
        single_part_df.unionByName(_cut(oversized.attach(messages), part_size))
        if oversized.count
        else single_part_df
    )


def _cut(messages: DataFrame, part_size: int) -> DataFrame:
    """Split conversations into parts by exact message position.

    Duplicate messages are collapsed to a count and only expanded once assigned to a part.
    """
    counts_df = messages.groupBy("conv_id", *_MESSAGE_COLUMNS).agg(
        count("*").alias("copies")
    )
    cumulative_df = running.with_running_totals(
        counts_df, ["conv_id"], _MESSAGE_COLUMNS, {"copies": F.sum}
    )
    start = "(copies_so_far - copies)"
    end = "copies_so_far"
    copies_in_part = f"int(least({end}, (part + 1) * {part_size}) - greatest({start}, part * {part_size}))"
    distinct_messages = sort_array(
        collect_list(struct(*_MESSAGE_COLUMNS, expr(copies_in_part).alias("copies")))
    )
    expanded_messages = transform(
        distinct_messages, lambda m: array_repeat(m.dropFields("copies"), m["copies"])
    )
    part_ids = expr(f"sequence({start} div {part_size}, ({end} - 1) div {part_size})")
    return (
        cumulative_df.withColumn("part", explode(part_ids))
        .repartition(get_shuffle_partitions(messages.sparkSession), "conv_id", "part")
        .groupBy(
            "conv_id",
            "part",
            expr(f"(copies_overall - 1) div {part_size} + 1 AS n_parts"),
        )
        .agg(flatten(expanded_messages).alias("rows"))
    )


def _merge_turns(messages: Column) -> Column:
    """Merge consecutive sorted messages with the same role into turns of ``role`` and ``texts``."""

    def append_message(turns: Column, message: Column) -> Column:
        last_turn = try_element_at(turns, lit(-1))
        extended_turn = last_turn.withField(
            "texts", array_append(last_turn["texts"], message["text"])
        )
        merged_turns = concat(F.slice(turns, 1, size(turns) - 1), array(extended_turn))
        new_turn = struct(
            message["role"].alias("role"), array(message["text"]).alias("texts")
        )
        is_same_role = last_turn["role"] == message["role"]
        return when(is_same_role, merged_turns).otherwise(
            concat(turns, array(new_turn))
        )

    return aggregate(
        messages,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_message,
    )


def _render_turns(
    turns: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Render turns as an ordered array of markers, roles and escaped texts with loss mask flags."""

    def make_piece(text: Column | str, in_loss: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(in_loss).alias("in_loss"))

    def render_turn(turn: Column) -> Column:
        def render_message(text: Column) -> Column:
            body = make_piece(template.escape(text), turn["role"].isin(*loss_roles))
            return array(
                make_piece(template.text_start), body, make_piece(template.text_end)
            )

        return concat(
            array(
                make_piece(template.turn_start),
                make_piece(template.escape(turn["role"])),
            ),
            flatten(transform(turn["texts"], render_message)),
            array(make_piece(template.turn_end)),
        )

    return flatten(transform(turns, render_turn))
