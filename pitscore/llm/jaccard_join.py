"""Exact Jaccard self-join of word shingle sets, using pigeonhole partitioning of the universe."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from pitscore.llm.components import connected_components, find_roots, relabel_with_roots
from pitscore.llm.frames import (
    with_small_arrow_batches,
    select_texts_with_id,
    checkpoint_and_free_shuffles,
    with_group_aggregates,
)
from pitscore.llm.overlaps import verify_tiles
from pitscore.llm.segments import SegmentPartitioner
from pitscore.operators.skew import LookupTable
from pitscore.runtime import run_concurrently

# Minimum document weight, in shingles, when sizing blocks. This also bounds documents per block.
_MIN_WEIGHT = 200


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, with no false negatives.

    Each document is represented by its set of distinct ``width``-word shingles, after splitting on
    ASCII whitespace and lowercasing A-Z; a shorter text is a single shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least ``threshold``. Shingles are compared
    by 64-bit hash. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the
    cluster.

    1. Deduplicate documents with identical shingle sets.
    2. Partition sets into segments by size band (see ``segments``). A set whose unique segments
       cover its whole allowance cannot have a match and is pruned. This removes most sets.
    3. Index the remaining sets by their segments and one-deletion neighbourhoods. Each set
       allocates its allowance to the segments with the shortest posting lists and probes those.
    4. Verify each set against the most central set it probes, which resolves a large cluster of
       near-duplicates in linear time. Candidates still in different components are verified in
       blocks of about ``block_shingles`` shingles, so document pairs are never materialized as
       rows.

    A text that is null or has no words has an empty set and forms a singleton cluster. Rows with a
    null id are dropped. Rows with the same id are deduplicated; if their texts differ, the one
    with the smallest hash is kept. Long texts are not truncated, and ``threshold`` is inclusive.
    Other columns are ignored, and empty input returns no rows.
    """
    partitioner = SegmentPartitioner(width, threshold)
    texts = with_small_arrow_batches(select_texts_with_id(docs))
    summaries = texts.mapInArrow(partitioner.summaries, SegmentPartitioner.SUMMARY)
    summary_cols = [name for name in summaries.columns if name != "doc_id"]
    deduplicated = summaries.groupBy("doc_id").agg(
        F.min(struct(*summary_cols)).alias("traits")
    )
    summaries = checkpoint_and_free_shuffles(deduplicated.select("doc_id", "traits.*"))
    dedup_keys = ["fingerprint", "checksum"]
    members = checkpoint_and_free_shuffles(
        with_group_aggregates(summaries, dedup_keys, "doc_id", original=F.min("doc_id"))
    )

    candidates = LookupTable(
        checkpoint_and_free_shuffles(_find_candidate_sets(texts, members, partitioner)),
        "doc_id",
    ).attach(texts)
    shingle_sets = checkpoint_and_free_shuffles(
        candidates.mapInArrow(partitioner.sets, SegmentPartitioner.SET).dropDuplicates(
            ["doc_id"]
        )
    )
    postings = checkpoint_and_free_shuffles(
        _build_postings(
            shingle_sets.mapInArrow(partitioner.entries, SegmentPartitioner.ENTRY)
        )
    )
    probes = checkpoint_and_free_shuffles(_allocate_probes(postings))

    block_assignments = checkpoint_and_free_shuffles(
        _assign_blocks(
            _resolve_leader_roots(probes, shingle_sets, partitioner), block_shingles
        )
    )
    edges = _verify_block_pairs(
        _build_block_pairs(probes, postings, block_assignments),
        block_assignments,
        shingle_sets,
        partitioner,
    )
    merged_components = checkpoint_and_free_shuffles(
        relabel_with_roots(
            block_assignments.select("doc_id", "component"),
            "component",
            connected_components(edges),
        )
    )
    component_roots = with_group_aggregates(
        merged_components, ["component"], "doc_id", root=F.min("doc_id")
    )

    exact_clusters = members.selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, original) AS component_id"
    )
    clusters = relabel_with_roots(
        exact_clusters,
        "component_id",
        component_roots.selectExpr("doc_id AS node", "root"),
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, partitioner: SegmentPartitioner
) -> DataFrame:
    """Return one document per distinct set that has too few unique segments to be pruned.

    A set with fewer unique segments is more central among its near-duplicates and gets a lower
    ``rank``.
    """
    unique_segment_counts = (
        texts.select("text")
        .mapInArrow(partitioner.signatures, SegmentPartitioner.SIGNATURE)
        .groupBy("key")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("other"))
        .filter("holder = other")
        .groupBy(expr("holder & ~1L").alias("fingerprint"))
        .agg(
            expr("count_if(holder & 1 = 0) AS own"),
            expr("count_if(holder & 1 = 1) AS guest"),
        )
    )
    return (
        members.filter("doc_id = original")
        .join(unique_segment_counts, "fingerprint", "left")
        .fillna(0, ["own", "guest"])
        .filter("own < allowance OR guest < guest_allowance")
        .selectExpr(
            "doc_id", "fingerprint", "shiftleft(own, 32) + hash(doc_id) AS rank"
        )
    )


def _build_postings(entries: DataFrame) -> DataFrame:
    """Keep index entries that match another set's, adding posting list lengths and the leader."""
    rank_if_whole = when(col("whole"), col("rank"))
    return with_group_aggregates(
        entries,
        ["key"],
        "doc_id",
        "wholes > 0 AND wholes + shortened > 1",
        wholes=count_if("whole"),
        shortened=count_if(~col("whole")),
        leader=min_by("doc_id", rank_if_whole),
        leader_rank=F.min(rank_if_whole),
    )


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists (``key``, ``whole``) that each set probes at minimum cost.

    A segment's first unit of allowance probes sets with an identical segment. The second requires
    the first, and probes sets whose segment has one shingle more or fewer. A unit's cost is the
    total length of its posting lists, and each set skips its ``spare`` most expensive units.
    """
    segment_window = Window.partitionBy("doc_id", "guest", "segment")
    exact_cost = F.sum(expr("if(whole, wholes - 1, 0)")).over(segment_window)
    adjacent_cost = F.sum(expr("if(whole, shortened, wholes)")).over(segment_window)
    units = (
        postings.repartition("doc_id", "guest")
        .withColumns({"equal": exact_cost, "adjacent": adjacent_cost})
        .withColumn(
            "unit", explode(expr("if(whole AND wholes > 1, array(1, 2), array(2))"))
        )
        .withColumn("cost", expr("if(unit = 1, equal, greatest(equal, adjacent))"))
    )
    cost_order = desc("cost"), "segment", desc("unit")
    cost_window = Window.partitionBy("doc_id", "guest").orderBy(*cost_order)
    return (
        units.withColumn("place", dense_rank().over(cost_window))
        .withColumn("whole", expr("unit = 1 OR NOT whole"))
        .filter("place > spare AND (whole OR shortened > 0)")
        .select("doc_id", "key", "whole", "rank", "leader", "leader_rank")
    )


def _resolve_leader_roots(
    probes: DataFrame, shingle_sets: DataFrame, partitioner: SegmentPartitioner
) -> DataFrame:
    """Return each probing set's ``size`` and the roots of its leader chain.

    ``component`` is the root over verified edges only, and ``family`` is the root over all edges.
    """
    has_better_leader = F.min("leader_rank") < F.min("rank")
    leader = when(has_better_leader, min_by("leader", "leader_rank")).otherwise(
        col("doc_id")
    )
    leaders = probes.groupBy("doc_id").agg(leader.alias("leader"))
    size, leader_size = (F.size(name).cast("long") for name in ("shingles", "theirs"))
    intersection_size = F.size(array_intersect("shingles", "theirs")).cast("long")
    is_similar = partitioner.similar(intersection_size, size, leader_size)
    leader_edges = checkpoint_and_free_shuffles(
        leaders.join(shingle_sets, "doc_id")
        .join(
            shingle_sets.selectExpr("doc_id AS leader", "shingles AS theirs"), "leader"
        )
        .select("doc_id", "leader", size.alias("size"), is_similar.alias("linked"))
    )
    followers = leader_edges.filter("doc_id != leader")
    family_roots, component_roots = run_concurrently(
        probes.sparkSession,
        lambda: find_roots(followers.select("doc_id", "leader")),
        lambda: find_roots(followers.filter("linked").select("doc_id", "leader")),
    )
    return (
        leader_edges.join(family_roots.toDF("doc_id", "family"), "doc_id", "left")
        .join(component_roots.toDF("doc_id", "component"), "doc_id", "left")
        .withColumns(
            {
                root_col: coalesce(root_col, "doc_id")
                for root_col in ("family", "component")
            }
        )
        .select("doc_id", "size", "family", "component")
    )


def _assign_blocks(set_roots: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to a group (``crowd``) and hash it to a ``block`` out of the group's ``blocks``.

    A component large enough to fill a block forms its own group; the rest of its ``family`` forms
    another. A group is ``mixed`` if it contains multiple components, and only mixed groups need
    to be verified against themselves.
    """
    total_weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    flagged_sets = with_group_aggregates(
        set_roots, ["component"], "doc_id", large=total_weight >= block_shingles
    )
    group_key = expr(
        "named_struct('root', if(large, component, family), 'large', large)"
    )
    grouped_sets = with_group_aggregates(
        checkpoint_and_free_shuffles(
            flagged_sets.select("doc_id", "size", "component", group_key.alias("crowd"))
        ),
        ["crowd"],
        "doc_id",
        blocks=ceil(total_weight / block_shingles),
        mixed=F.min("component") != F.max("component"),
    )
    return grouped_sets.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))


def _build_block_pairs(
    probes: DataFrame, postings: DataFrame, block_assignments: DataFrame
) -> DataFrame:
    """Return the block pairs to verify.

    Similar sets always probe each other, so only groups that match in both directions are paired.
    """

    def get_posting_keys_by_group(df: DataFrame, side: str) -> DataFrame:
        group = struct("crowd", "blocks", "mixed").alias(side)
        return (
            df.join(block_assignments, "doc_id")
            .select("key", "whole", group)
            .distinct()
        )

    mutual_pairs = (
        get_posting_keys_by_group(probes, "asker")
        .join(get_posting_keys_by_group(postings, "holder"), ["key", "whole"])
        .filter("asker != holder OR asker.mixed")
        .groupBy(
            least("asker", "holder").alias("a"), greatest("asker", "holder").alias("b")
        )
        .agg(
            expr("bool_or(asker <= holder) AND bool_or(asker >= holder)").alias(
                "both_ways"
            )
        )
        .filter("both_ways")
    )
    return (
        mutual_pairs.withColumn("a_block", expr("explode(sequence(0, a.blocks - 1))"))
        .repartition("a", "a_block")
        .withColumn(
            "b_block", expr("explode(sequence(if(a = b, a_block, 0), b.blocks - 1))")
        )
        .selectExpr("a.crowd AS a_crowd", "a_block", "b.crowd AS b_crowd", "b_block")
    )


def _verify_block_pairs(
    block_pairs: DataFrame,
    block_assignments: DataFrame,
    shingle_sets: DataFrame,
    partitioner: SegmentPartitioner,
) -> DataFrame:
    """Compare the sets in each block pair and return the edges between matching components."""
    block_pairs = checkpoint_and_free_shuffles(block_pairs)
    required_blocks = block_pairs.selectExpr(
        "stack(2, a_crowd, a_block, b_crowd, b_block) AS (crowd, block)"
    )
    blocks = checkpoint_and_free_shuffles(
        block_assignments.join(required_blocks.distinct(), ["crowd", "block"])
        .join(shingle_sets, "doc_id")
        .groupBy("crowd", "block")
        .agg(collect_list(struct("component", "shingles")))
    )
    return (
        block_pairs.join(
            blocks.toDF("a_crowd", "a_block", "left"), ["a_crowd", "a_block"]
        )
        .join(blocks.toDF("b_crowd", "b_block", "right"), ["b_crowd", "b_block"])
        .select("left", "right")
        .mapInArrow(partial(verify_tiles, partitioner), "node long, root long")
    )
