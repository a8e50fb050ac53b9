"""Connected components by hooking and pointer jumping, in a logarithmic number of joins."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from pitscore.runtime import resolve_output_dir


def relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``roots`` with its ``root``.

    Both sides are shuffled directly into the join, so adaptive execution can split skewed keys.
    """
    mapping_df = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each non-root ``node``, given a forest as (child, parent) pairs."""
    pointers, num_updated = _materialize_with_metric(
        parents.toDF("node", "root"), count("*")
    )
    while num_updated:
        next_pointers = relabel_with_roots(
            pointers.withColumn("before", col("root")), "root", pointers
        )
        next_pointers, num_updated = _materialize_with_metric(
            next_pointers, expr("count_if(root != before)")
        )
        pointers = next_pointers.select("node", "root")
    return pointers


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    The root nodes themselves are omitted from the result.
    """
    edges = edge_list.toDF("high", "low")
    parents = edges.limit(0)
    while True:
        canonical_edges = edges.filter("high != low").selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
        edges, num_edges = _materialize_with_metric(
            canonical_edges.distinct(), count("*")
        )
        if not num_edges:
            return find_roots(parents)
        roots = find_roots(edges.groupBy("high").agg(F.min("low")))
        parents = parents.union(roots)
        edges = relabel_with_roots(
            relabel_with_roots(edges, "high", roots), "low", roots
        )


def _materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Write ``df`` to shared storage and read it back, observing ``metric`` during the write.

    A checkpoint would propagate the plan's size estimate. Each self-join squares that estimate,
    until the number itself exhausts memory.
    """
    spark = df.sparkSession
    observation = Observation()
    output_dir = resolve_output_dir(spark)
    df.observe(observation, metric.alias("value")).write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir), observation.get["value"]
