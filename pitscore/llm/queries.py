"""Queries that run each corpus operator on a full Parquet table with production settings."""

import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    format_string,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from pitscore.llm.chat import ChatTemplate, format_conversations
from pitscore.llm.decontamination import find_leaks
from pitscore.llm.jaccard_join import cluster_near_duplicates
from pitscore.llm.line_dedup import remove_repeated_runs
from pitscore.llm.packing import pack_documents
from pitscore.llm.personal_data import find_personal_data
from pitscore.llm.pivot_search import PivotIndex, quantize
from pitscore.llm.quality import QualityModel
from pitscore.llm.secret_scan import find_secrets
from pitscore.llm.url_filter import apply_url_rules

EOS_TOKEN_ID = 1
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_DIGEST_SCHEMA = (
    StructType()
    .add("conv_id", "long")
    .add("n_turns", "long")
    .add("turns_sha256", "string")
    .add("loss_chars", "long")
    .add("loss_sha256", "string")
    .add("formatted_chars", "long")
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the word BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    deduplicated_df = remove_repeated_runs(read_table(spark, folder, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_lines")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts_df = apply_url_rules(read_table(spark, folder, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def compute_transcript_digests(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the messages and loss text parsed back from the output.

    Single-part conversations are hashed without a further shuffle. SHA-256 needs ordered input, so
    a multi-part conversation is streamed through one task, without buffering all of its parts.
    """
    formatted = col("formatted")
    parts_df = format_conversations(messages, template).withColumns(
        {
            "read": template.read_messages(formatted),
            "loss": template.read_spans(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "read", lambda row: format_string("%s\n%s\n", row["role"], row["text"])
    )
    turns = array_join(lines, "").alias("turns")
    n_turns = size("read")
    loss_chars = length("loss")
    formatted_chars = length(formatted)
    single_part_df = parts_df.filter("n_parts = 1").select(
        "conv_id",
        n_turns,
        sha2(turns, 256),
        loss_chars,
        sha2("loss", 256),
        formatted_chars,
    )
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .select(
            "conv_id",
            "part",
            turns,
            "loss",
            array(n_turns, loss_chars, formatted_chars),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_parts, _DIGEST_SCHEMA)
    )
    return multi_part_df.union(single_part_df)


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_conversation(conv_id: int, parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(3, dtype=np.int64)
        for _, _, turn_text, loss_text, sizes in parts:
            turns_hash.update(turn_text.encode())
            loss_hash.update(loss_text.encode())
            totals += sizes
        return (
            conv_id,
            totals[0],
            turns_hash.hexdigest(),
            totals[1],
            loss_hash.hexdigest(),
            totals[2],
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = starmap(digest_conversation, groupby(rows, key=lambda row: row[0]))
    while chunk := list(islice(digests, 1000)):
        yield pa.record_batch([*zip(*chunk)], _DIGEST_SCHEMA.names)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum overlap."""
    docs = read_table(spark, folder, "documents")
    leaks_df = find_leaks(docs, read_table(spark, folder, "benchmark"))
    leak_stats_df = leaks_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("overlap").alias("overlap")
    )
    report_df = (
        docs.select("doc_id")
        .join(leak_stats_df, "doc_id", "left")
        .fillna(0, ["n_items", "overlap"])
    )
    return report_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "overlap"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of at least 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product of every 50th embedding, quantized to 1/256."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return PivotIndex(vectors_df).search(vectors_df.filter("vec_id % 50 = 0"), k=5)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    pieces_df = pack_documents(
        read_table(spark, folder, "documents"), default_tokenizer_path(), EOS_TOKEN_ID
    )
    placement_cols = "sequence_id", "offset", "tier", "step_id", "replica"
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    scanned_df = find_personal_data(read_table(spark, folder, "documents"))
    return _build_span_report(
        scanned_df, col("personal_spans"), ("email", "ip", "card", "phone")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag."""
    docs = read_table(spark, folder, "documents")
    return (
        QualityModel.fit(docs).classify(docs).select("doc_id", "quality_score", "keep")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secret spans in each document."""
    scanned_df = find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(
        scanned_df, col("secret_spans"), ("assign", "access", "hex")
    )


def _build_span_report(
    scanned_df: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, plus all spans as one string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        span_strings = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )
