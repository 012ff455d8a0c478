"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from riskframe.runtime import make_scratch_path
from riskframe.sources import files

BROADCAST_BYTES = 16 * 2**20


def doc_join_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or reused for different texts."""
    return struct(col("doc_id"), xxhash64("text").alias("version")).alias("doc")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = make_scratch_path(spark, "corpus")
    df.write.parquet(path, compression="zstd")
    return files.read_parquet(spark, [path], df.schema)


def materialize_for_join(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint if its estimated size is small enough."""
    df = materialize(df)
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return broadcast(df) if (total_bytes or 0) <= BROADCAST_BYTES else df


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to the documents on ``doc``, nesting the original columns in a ``row`` struct."""
    return docs.select(struct("*").alias("row"), doc_join_key()).join(
        results, "doc", how
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
