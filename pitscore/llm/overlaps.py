"""Exact set intersections between two bounded document blocks, using binary matrix products."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pitscore.llm.segments import SegmentPartitioner, ShingleSets
from pitscore.llm.words import sizes_to_run_ids

_COLUMN_BATCH_SIZE = 4096


def verify_tiles(
    partition: SegmentPartitioner, tiles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting similar components for each pair of ``left`` and ``right`` blocks.

    A block lists the ``component`` and ``shingles`` of its documents. Only a spanning forest is
    returned, so a tile never produces more edges than it has documents.
    """
    for batch in tiles:
        for left, right in zip(batch["left"], batch["right"]):
            left_sets = ShingleSets.from_arrow(left.values.field("shingles"))
            right_sets = ShingleSets.from_arrow(right.values.field("shingles"))
            overlaps = _intersection_sizes(left_sets, right_sets)
            rows, columns = np.nonzero(
                partition.similar(overlaps, left_sets.sizes[:, None], right_sets.sizes)
            )
            yield _link_to_component_roots(
                left.values.field("component").to_numpy()[rows],
                right.values.field("component").to_numpy()[columns],
            )


def _intersection_sizes(left_sets: ShingleSets, right_sets: ShingleSets) -> np.ndarray:
    """Return the number of shared shingles for every pair of a left and a right set."""
    sizes = np.concatenate([left_sets.sizes, right_sets.sizes])
    num_left = len(left_sets.sizes)
    encoded = pa.array(
        np.concatenate([left_sets.shingles, right_sets.shingles])
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = sizes_to_run_ids(sizes)
    present_by_side = np.zeros((2, len(encoded.dictionary)), dtype=bool)
    present_by_side[(rows >= num_left).astype(int), codes] = True
    is_shared = present_by_side.all(axis=0)
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((num_left, len(right_sets.sizes)), dtype=np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, is_shared.sum() - start)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sizes), width), dtype=np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
    return overlaps


def _link_to_component_roots(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
