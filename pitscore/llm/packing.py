"""Sequence packing for multiple context lengths, with load-balanced training steps.

Based on hierarchical balance packing (Yao et al., 2025).
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from pitscore.llm.frames import with_small_arrow_batches
from pitscore.llm.tokens import BatchEncoder
from pitscore.llm.words import split_batches_by_bytes

_TOKENIZE_BATCH_BYTES = 2**20
_PIECE_BATCH_SIZE = 512
_WINDOW_SCHEMA = "doc_id long, start long, doc_tokens long, checksum long, repeat long, width long, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "length", "tier", "step_id", "replica")
_PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, {}, ids binary".format(
    ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
)


@dataclass(frozen=True)
class PackingPlan:
    """Configuration of the context lengths (tiers) and the training step layout.

    In each step, each of the ``replicas`` gets enough sequences of one tier to fill the longest
    context. Packing runs in independent groups of up to roughly ``group_pieces`` pieces.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    replicas: int = 8
    group_pieces: int = 8192

    def __post_init__(self) -> None:
        if (
            list(self.tiers) != sorted(set(self.tiers))
            or min(self.tiers, default=0) < 1
        ):
            raise ValueError("The tiers must be positive and ascending")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, plan: PackingPlan = PackingPlan()
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per document piece: ``doc_id``, ``doc_tokens``, its ``start`` in the document
    and ``length``, its token ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and
    ``offset``, and the sequence's ``tier``, ``step_id`` and ``replica``.

    Documents are split at the longest context length, and the parts are hash-partitioned into
    bounded groups; this is the only shuffle. Within a group, each part is assigned to the smallest
    tier that fits it. Tiers are packed longest first, filling gaps from shorter tiers, and a part
    is split again only if none fits. Every sequence except a group's last therefore has exactly
    its tier's length. Sequences with similar attention cost are then batched into steps; a group's
    last step in each tier may be incomplete.

    A null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows
    with a null id, and long texts span multiple sequences. The result does not depend on the order
    of distinct rows. Other columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    texts = with_small_arrow_batches(docs).select(col("doc_id").cast("long"), "text")
    # The byte length is an approximate upper bound on the token count.
    estimated_parts = F.sum(1 + coalesce(octet_length("text"), lit(0)) / plan.tiers[-1])
    num_groups = (
        int((texts.agg(estimated_parts).first()[0] or 0) // plan.group_pieces) + 1
    )
    part_hash = xxhash64("doc_id", "start", "checksum", "repeat")

    def pack_group(
        key: tuple[pa.Scalar, ...], windows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_group(key[0].as_py(), pa.Table.from_batches(windows), plan)

    return (
        texts.mapInArrow(
            partial(
                _tokenize_into_windows, broadcast_definition, end_id, plan.tiers[-1]
            ),
            _WINDOW_SCHEMA,
        )
        .withColumn("group", pmod(part_hash, lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, _PIECE_SCHEMA)
    )


class TokenSlice(NamedTuple):
    """A slice of ``length`` tokens, starting at offset ``skip`` in the part with index ``part``."""

    length: int
    part: int
    skip: int


class _PendingParts:
    """Unassigned parts, bucketed by length. Each tier corresponds to a range of buckets."""

    def __init__(self, max_length: int):
        self._cuts: list[list[TokenSlice]] = [[] for _ in range(max_length + 1)]
        self._counts = np.zeros(max_length + 1, dtype=int)

    def add(self, token_slice: TokenSlice) -> None:
        self._cuts[token_slice.length].append(token_slice)
        self._counts[token_slice.length] += 1

    def take_longest(self, min_exclusive: int, max_inclusive: int) -> TokenSlice | None:
        lengths = np.flatnonzero(self._counts[min_exclusive + 1 : max_inclusive + 1])
        if not len(lengths):
            return None
        length = min_exclusive + 1 + lengths[-1]
        self._counts[length] -= 1
        return self._cuts[length].pop()

    def take_for(self, gap: int) -> TokenSlice | None:
        """Pop an exact fit for the gap, else one of an exact pair, else the longest part that fits.

        If all parts are too long, split the shortest and return its first ``gap`` tokens.
        """
        available = self._counts[: gap + 1] > 0
        available[0] = True
        pair_lengths = np.flatnonzero(available & available[::-1])
        if best_fit := self.take_longest(
            0, pair_lengths[-1] if len(pair_lengths) else gap
        ):
            return best_fit
        if oversized := self.take_longest(gap, np.argmax(self._counts > 0)):
            self.add(
                TokenSlice(oversized.length - gap, oversized.part, oversized.skip + gap)
            )
            return oversized._replace(length=gap)
        return None


def pack_into_tiers(
    lengths: Iterable[int], tiers: tuple[int, ...]
) -> dict[int, list[list[TokenSlice]]]:
    """Pack parts of the given lengths into sequences, grouped by tier.

    A part belongs to the smallest tier that fits it. Tiers are packed longest first. Each sequence
    starts with the tier's longest remaining part and is filled from the same or shorter tiers.
    """
    pending = _PendingParts(tiers[-1])
    for part, length in enumerate(lengths):
        pending.add(TokenSlice(length, part, 0))
    sequences: dict[int, list[list[TokenSlice]]] = {tier: [] for tier in tiers}
    for lower_tier, tier in reversed(list(pairwise((0, *tiers)))):
        while first_slice := pending.take_longest(lower_tier, tier):
            sequence = [first_slice]
            gap = tier - first_slice.length
            while gap and (next_slice := pending.take_for(gap)):
                sequence.append(next_slice)
                gap -= next_slice.length
            sequences[tier].append(sequence)
    return sequences


def balance_steps(
    sequences: dict[int, list[list[TokenSlice]]], plan: PackingPlan
) -> Iterator[tuple[list[TokenSlice], int, int, int]]:
    """Yield each sequence with its tier, step and replica.

    Attention cost within a document is quadratic in its length. Sequences are sorted by that cost,
    batched into steps, and assigned to replicas in snake order so all finish at about the same time.
    """
    step = -1
    for tier, tier_sequences in sequences.items():
        per_step = plan.replicas * (plan.tiers[-1] // tier)
        by_cost = sorted(
            tier_sequences, key=lambda slices: -sum(s.length**2 for s in slices)
        )
        for index, slices in enumerate(by_cost):
            step += index % per_step == 0
            round_index, slot = divmod(index % per_step, plan.replicas)
            yield slices, tier, step, (
                plan.replicas - 1 - slot if round_index % 2 else slot
            )


def _tokenize_into_windows(
    definition: Broadcast, end_id: int, size: int, texts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into parts of at most ``size`` tokens; ``repeat`` numbers duplicate parts.

    To reduce shuffle size, token ids use the smallest byte ``width`` that fits their document.
    """
    encoder = BatchEncoder(definition.value)
    occurrences = Counter()
    for batch in split_batches_by_bytes(texts, chunk_bytes=_TOKENIZE_BATCH_BYTES):
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            tokens = np.append(ids, end_id)
            tokens = tokens.astype(np.min_scalar_type(tokens.max()))
            for start in range(0, len(tokens), size):
                packed = tokens[start : start + size].tobytes()
                part_key = doc_id, start, len(tokens), zlib.crc32(packed)
                occurrences[part_key] += 1
                rows.append((*part_key, occurrences[part_key], tokens.itemsize, packed))
        *int_columns, parts = zip(*rows)
        columns = [
            *(pa.array(column, pa.int64()) for column in int_columns),
            pa.array(parts),
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _WINDOW_SCHEMA.split(",")]
        )


def _pack_group(
    group_id: int, windows: pa.Table, plan: PackingPlan
) -> Iterator[pa.RecordBatch]:
    sort_keys = ("checksum", "doc_id", "start", "doc_tokens")
    order = pc.sort_indices(
        windows, [(name, "ascending") for name in sort_keys]
    ).to_pylist()
    part_metadata = windows.select(["doc_id", "doc_tokens", "start"]).take(order)
    widths = windows["width"].to_pylist()
    parts = [
        np.frombuffer(windows["ids"][row].as_buffer(), f"u{widths[row]}")
        for row in order
    ]
    assignments = balance_steps(pack_into_tiers(map(len, parts), plan.tiers), plan)

    pieces, base_id = [], group_id << 32
    for index, (sequence, tier, step, replica) in enumerate(assignments):
        offset = 0
        for token_slice in sequence:
            pieces.append(
                (
                    token_slice,
                    (
                        base_id + index,
                        offset,
                        token_slice.length,
                        tier,
                        base_id + step,
                        replica,
                    ),
                )
            )
            offset += token_slice.length

    for batch_start in range(0, len(pieces), _PIECE_BATCH_SIZE):
        slices, placements = zip(*pieces[batch_start : batch_start + _PIECE_BATCH_SIZE])
        batch_metadata = part_metadata.take(
            [token_slice.part for token_slice in slices]
        )
        ids = [
            parts[part][skip:][:length].astype("<u4").tobytes()
            for length, part, skip in slices
        ]
        columns = {
            "doc_id": batch_metadata["doc_id"],
            "doc_tokens": batch_metadata["doc_tokens"],
            "start": batch_metadata["start"].to_numpy()
            + [token_slice.skip for token_slice in slices],
            **dict(zip(_PLACEMENT_COLUMNS, np.array(placements).T)),
            "ids": ids,
        }
        yield from pa.table(columns).to_batches()
