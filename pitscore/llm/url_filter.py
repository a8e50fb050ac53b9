"""URL filtering by host and path rules, using hash lookups and native Spark expressions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from pitscore.llm.frames import temp_column_name, checkpoint_and_free_shuffles
from pitscore.operators.skew import LookupTable


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Match each ``url`` against the rules and add ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues to the next ``?`` or ``#``. A rule (``host``, ``path``, ``verdict``) matches
    its host and all subdomains when its path is a prefix of the URL's. The longest matching rule
    wins, with ties broken by the longer host and then by ``block`` over ``allow``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    Each URL is exploded into the host suffixes and path prefixes whose lengths occur in the rules.
    These keys are prefiltered on the first ``prefix_bytes`` (at most 7) of the rules' SHA-256
    digests, which can be broadcast even when the rules are far too large. Only the remaining
    candidates are joined on the full digest.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved,
    and existing columns with the output names are overwritten. Rules without a host or verdict are
    ignored, and a null rule path matches every path. The number of lookup keys is bounded
    regardless of URL length. With no rules every row gets the default verdict, and empty ``pages``
    gives empty output.
    """
    rule_lookup = LookupTable(_deduplicate_rules(rules), "digest")
    digest_prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast(
        "long"
    )
    prefix_lookup = LookupTable(
        rule_lookup.rows.select(digest_prefix.alias("prefix")).distinct(), "prefix"
    )
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest rule.
    rule_lengths = rule_lookup.rows.agg(
        collect_set("labels"), collect_set("path_chars")
    ).first()

    url = coalesce("url", lit(""))
    join_key = temp_column_name()
    best_match_col = temp_column_name()
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)),
            "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        }
    ).withColumn(join_key, concat("host", "path"))

    lookup_keys_df = _explode_lookup_keys(
        parsed_df.select(join_key, "host", "path"), *rule_lengths
    )
    candidates_df = prefix_lookup.narrow(
        lookup_keys_df.select(join_key, "digest", digest_prefix.alias("prefix"))
    )
    precedence = struct(length("rule"), "labels", "verdict", "rule")
    best_matches_df = (
        rule_lookup.attach(candidates_df)
        .groupBy(join_key)
        .agg(F.max(precedence).alias(best_match_col))
    )
    output_cols = {
        "rule": col(best_match_col)["rule"],
        "verdict": coalesce(col(best_match_col)["verdict"], lit(default)),
    }
    # Checkpointed matches are shuffled directly into the join, so AQE can split skewed URLs.
    return (
        parsed_df.join(checkpoint_and_free_shuffles(best_matches_df), join_key, "left")
        .withColumns(output_cols)
        .drop(join_key, best_match_col)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_host_path(host_col: str, path_col: str) -> Column:
    # Hosts and paths never contain "?", so distinct pairs always produce distinct hash inputs.
    return unhex(sha2(concat_ws("?", host_col, path_col), 256))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one normalized rule per distinct host and path."""
    valid_rules_df = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    return (
        valid_rules_df.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _hash_host_path("host", "path").alias("digest"),
            concat("host", "path").alias("rule"),
            "verdict",
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_chars"),
        )
    )


def _explode_lookup_keys(
    urls_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return a row with a ``digest`` per host suffix and path prefix pair of the given lengths."""
    suffix_lengths, prefix_lengths = (
        lit(sorted(s)).cast("array<int>") for s in (label_counts, path_lengths)
    )
    host_suffixes = transform(
        suffix_lengths,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    path_prefixes = transform(prefix_lengths, lambda n: left("path", n))
    return (
        urls_df.withColumn("host_suffix", explode(array_distinct(host_suffixes)))
        .withColumn("path_prefix", explode(array_distinct(path_prefixes)))
        .withColumn("digest", _hash_host_path("host_suffix", "path_prefix"))
    )
