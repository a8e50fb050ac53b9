"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of column names or null values.
Every stage processes the full text without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from pitscore.llm.decontamination import find_leaks
from pitscore.llm.frames import checkpoint_and_free_shuffles
from pitscore.llm.jaccard_join import cluster_near_duplicates
from pitscore.llm.line_dedup import remove_repeated_runs
from pitscore.llm.packing import pack_documents
from pitscore.llm.quality import QualityModel
from pitscore.llm.queries import EOS_TOKEN_ID, default_tokenizer_path, read_table
from pitscore.operators.skew import LookupTable
from pitscore.runtime import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Only the text is classified, so null IDs are allowed and duplicate rows get the same result.
    """
    classified_df = QualityModel.fit(docs).classify(_wrap_rows(docs))
    return classified_df.filter("keep").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and drop documents that become blank as a result.

    Each run is kept in the document with the smallest ID. Rows with a null ID or with null or
    empty text pass through unchanged, and duplicate rows receive identical edits.
    """
    cleaned_df = remove_repeated_runs(_wrap_rows(docs))
    is_unchanged = col("removed_lines") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn(
        "row", when(is_unchanged, col("row")).otherwise(updated_row)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each cluster of near-duplicate texts.

    Each row is compared on its own text, even if its ID is null or not unique. Ties are broken by
    hash. Rows with the same ID and text are deduplicated; otherwise, rows whose text is null or
    has no words are always kept.
    """
    hashed_df = _wrap_with_content_hash(docs)
    agg_exprs = F.min("row.doc_id").alias("given_id"), count("*").alias("copies")
    distinct_df = checkpoint_and_free_shuffles(
        hashed_df.groupBy("doc_id").agg(*agg_exprs)
    )
    sort_key = struct(isnull("given_id"), "given_id", "doc_id", "copies")
    canonical_df = checkpoint_and_free_shuffles(
        cluster_near_duplicates(hashed_df)
        .join(distinct_df, "doc_id")
        .groupBy("component_id")
        .agg(F.min(sort_key).alias("keeper"))
        .select("keeper.doc_id", "keeper.copies")
    )
    unique_df = _exclude_docs(
        hashed_df,
        distinct_df.join(canonical_df.filter("copies = 1"), "doc_id", "left_anti"),
    )
    duplicates_df = LookupTable(canonical_df.filter("copies > 1"), "doc_id").attach(
        hashed_df
    )
    canonical_row = min_by("row", col("row").cast("string")).alias("row")
    return unique_df.union(
        duplicates_df.groupBy("doc_id", "text").agg(canonical_row).select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its own text, even if its ID is null or not unique. Null and empty texts
    are kept, and duplicate rows get the same result.
    """
    hashed_df = _wrap_with_content_hash(docs)
    return _exclude_docs(
        hashed_df, find_leaks(hashed_df, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and pack the token chunks into training sequences.

    Duplicate rows and rows with a null ID are included. Null or empty text yields only EOS.
    """
    return pack_documents(docs, default_tokenizer_path(), EOS_TOKEN_ID)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's result is written as Parquet under ``output_path`` and read back by the next
    stage. The default is a new subdirectory of the cluster's shared directory.
    """
    output_dir = resolve_output_dir(spark, output_path)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID, the text and a ``row`` struct, so operators cannot overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _wrap_with_content_hash(docs: DataFrame) -> DataFrame:
    """Apply ``_wrap_rows`` and key by a hash of ID and text, as IDs may be null or not unique."""
    return _wrap_rows(docs).withColumn("doc_id", xxhash64("doc_id", "text"))


def _exclude_docs(wrapped_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``excluded_df`` and unwrap the rest."""
    excluded_ids = excluded_df.select("doc_id", lit(True).alias("unwanted")).distinct()
    return (
        LookupTable(excluded_ids, "doc_id")
        .attach(wrapped_df, "left")
        .filter("unwanted IS NULL")
        .select("row.*")
    )
