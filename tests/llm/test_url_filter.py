"""Test URL verdicts against a brute-force reference implementation. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from pitscore.llm.url_filter import apply_url_rules
from tests.llm.support import get_physical_plan, make_df
from tests.support import CLUSTER_LIKE_CONF, session_settings

RULE_SCHEMA = "host string, path string, verdict string"


def brute_force_url_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(
    ("settings", "prefix_bytes"), [({}, 4), ({}, 1), (CLUSTER_LIKE_CONF, 4)]
)
def test_applies_longest_matching_rule_despite_prefix_collisions(
    spark, settings, prefix_bytes
):
    rng = random.Random(3)

    def join_random_parts(parts, separator, min_parts):
        return separator.join(rng.choices(parts, k=rng.randint(min_parts, 4)))

    rules = [
        (
            join_random_parts(["a", "b", "ab", "é"], ".", 2),
            join_random_parts("/xy", "", 0),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    host_labels = ["a", "B", "ab", "É", ""]
    urls = [
        f"http://{join_random_parts(host_labels, '.', 0)}{join_random_parts('//xy?#', '', 0)}"
        for _ in range(900)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://a.b?y://b.a/x",
        "x://a.b:80/",
        *[urls[0]] * 500,
    ]
    with session_settings(spark, settings):
        pages_df = make_df(spark, zip(urls), "url string")
        actual = apply_url_rules(
            pages_df, make_df(spark, rules, RULE_SCHEMA), prefix_bytes=prefix_bytes
        ).collect()
    assert Counter(actual) == Counter(
        brute_force_url_verdict(url, rules) for url in urls
    )
    assert {row.verdict for row in actual if row.rule} == {"allow", "block"}


def test_handles_edge_case_rows_and_rules(spark):
    long_url = "https://" + "a." * 20_000 + "net" + "/b" * 50_000
    pages_df = make_df(
        spark, [(long_url, 1, 2), ("x://org", 3, 4)], "url string, rule int, digest int"
    )
    rules = [
        ("NET", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "", None),
    ]
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULE_SCHEMA), default="review"
    )
    actual = sorted(result_df.select("digest", "rule", "verdict").collect())
    assert actual == [(2, "net", "block"), (4, None, "review")]
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert {
        row.verdict
        for row in apply_url_rules(pages_df, make_df(spark, [], RULE_SCHEMA)).collect()
    } == {"allow"}
    assert (
        apply_url_rules(pages_df.limit(0), make_df(spark, rules, RULE_SCHEMA)).collect()
        == []
    )
