"""Reading documents and giving each row a lasting number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.session import scratch_path

#: A word is a run of anything but the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(docs: DataFrame) -> DataFrame:
    """(row long, doc struct of all columns of ``docs``), for a single pass whose result is staged.

    The number keeps repeated rows and null ids apart. The struct keeps any column names of the
    input clear of those that an operator adds. Two passes may number the rows differently: where
    results of several are joined by row, take :func:`numbered`.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The rows of :func:`with_row`, staged, so that a task that runs again cannot change a number."""
    return staged(with_row(docs), name)


def hash_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` (all, if there are fewer), chosen by a hash of ``key``."""
    share = most / max(df.count(), most)
    return df if share == 1 else df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def text_of(column: str = "doc.text"):
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
