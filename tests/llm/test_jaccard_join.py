"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import count

from pitscore.llm.components import connected_components
from pitscore.llm.frames import with_group_aggregates
from pitscore.llm.jaccard_join import cluster_near_duplicates
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    shingles,
    make_df,
    words,
)
from tests.support import session_settings
from tests.test_skew import largest_task_share


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_groups(texts, width, threshold):
    shingle_sets = [set(shingles(text, width)) for text in texts]
    min_similarity = Fraction(str(threshold))
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]
    roots = smallest_reachable(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def generate_edge_case_corpus(rng, width, threshold) -> list[str]:
    """Generate near-threshold pairs of many sizes, chained near-duplicates and boilerplate-heavy texts."""
    texts = []
    for size in [*range(1, 120), *rng.choices(range(120, 900), k=30)]:
        original = words(rng, size + width - 1)
        extended = original + words(
            rng, int(size / threshold) - size + rng.randint(0, 1)
        )
        unedited = words(rng, size)
        num_edits = round(
            size * (1 - threshold) / (1 + threshold) / width * rng.uniform(0.9, 1.6)
        )
        texts += [
            original,
            extended,
            unedited,
            apply_random_edits(rng, unedited, num_edits),
        ]
    variants = [words(rng, 90)]
    for _ in range(300):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(0, 5))
        )
    boilerplate = words(rng, 60)
    texts += variants + [
        boilerplate + words(rng, rng.randrange(25)) for _ in range(120)
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(4, 0.85, 100_000), (5, 0.8, 3000), (2, 0.55, 8000)],
)
def test_clusters_match_brute_force(
    spark, cluster_like, width, threshold, block_shingles
):
    texts = generate_edge_case_corpus(random.Random(width), width, threshold)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), width, threshold, block_shingles
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_groups(
        texts, width, threshold
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (-5, "A\tb"),
        (2**62, "a b"),
        (3, None),
        (4, None),
        (5, " \n"),
        (6, ""),
        (None, "a b"),
    ]
    rows += [
        (7, "É"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
        (11, "x"),
        (11, "y"),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "0 AS component_id", "0 AS rank"
    )
    assert sorted(cluster_near_duplicates(docs_df).collect()) == [
        (-5, 1, -5),
        *((n, 0, n) for n in range(3, 7)),
        (7, 1, 7),
        (8, 1, 8),
        (9, 149_996, 9),
        (10, 149_997, 9),
        (11, 1, 11),
        (2**62, 1, -5),
    ]
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], node) for node in nodes[200:300]),
    ]
    roots = dict(
        connected_components(make_df(spark, edges, "one long, other long")).collect()
    )
    assert {node: roots.get(node, node) for node in nodes} == smallest_reachable(
        nodes, edges
    )


def test_group_aggregates_keep_skewed_key_distributed(spark, cluster_like):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 1000) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        counted_df = with_group_aggregates(skewed_df, ["key"], "id", size=count("*"))
        assert counted_df.filter("size = if(key = -1, 15000, 30)").count() == 30_000
        assert largest_task_share(counted_df) < 0.1
