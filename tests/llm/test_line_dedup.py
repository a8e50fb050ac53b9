"""Tests for deduplicating runs of lines against a brute-force search of every run."""

import random
from collections import Counter

import pytest

from pitscore.llm.line_dedup import remove_repeated_runs
from tests.llm.support import make_documents_df


def brute_force_line_dedup(texts, min_lines, min_chars):
    seen_runs, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed_indices = set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen_runs and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(
                        range(non_blank[first][0], non_blank[last][0] + 1)
                    )
                seen_runs.add(run)
        results.append(
            (
                "\n".join(x for n, x in enumerate(lines) if n not in removed_indices),
                len(removed_indices),
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (3, 20), (4, 12)])
def test_removes_only_later_occurrences_of_repeated_runs(
    spark, cluster_like, min_lines, min_chars
):
    rng = random.Random(min_lines)
    candidate_lines = ["", " ", "menu", " menu\r", "é" * 11, "x" * 25, *"abcdefgh"]
    texts = [
        "\n".join(rng.choices(candidate_lines, k=rng.randrange(18))) for _ in range(150)
    ]
    texts += [texts[5]] * 80
    deduplicated_df = remove_repeated_runs(
        make_documents_df(spark, texts), min_lines, min_chars
    )
    expected = brute_force_line_dedup(texts, min_lines, min_chars)
    assert [row[1:] for row in sorted(deduplicated_df.collect())] == expected


def test_removes_duplicate_paragraph_but_keeps_short_repeated_line(spark):
    paragraph = "word " * 51
    texts = [
        f"Home\n{paragraph}\nEnd\nfirst",
        f"second\n{paragraph}\nEnd\nmore",
        "Home\nthird",
    ]
    deduplicated_rows = sorted(
        remove_repeated_runs(make_documents_df(spark, texts)).collect()
    )
    assert [row.text for row in deduplicated_rows] == [
        texts[0],
        "second\nmore",
        texts[2],
    ]


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, run),
        (1, run),
        (2, run),
        (2, run),
        (2, "other"),
        (None, run),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (5, long_text), (6, f"new\n{long_text}")]
    )
    deduplicated_df = remove_repeated_runs(
        docs_df.selectExpr("*", "'x' AS removed_lines", "7 AS lines")
    )
    expected = [
        (1, run, 0),
        (1, run, 0),
        (2, "", 3),
        (2, "", 3),
        *((*row, 0) for row in rows[4:]),
    ]
    expected += [(5, long_text, 0), (6, "new", 50_000)]
    assert Counter(deduplicated_df.collect()) == Counter((*row, 7) for row in expected)
    assert remove_repeated_runs(make_documents_df(spark, [])).collect() == []
