"""Panel sinks and readers: CSV with a header in key order, and Parquet staging tables.

Writers range-partition on the key and sort within partitions, so part files hold contiguous,
ordered key ranges and no task has to hold a whole dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from marketpanel.session import scratch_path
from marketpanel.sources.runfiles import file_headers


def _formatted(df: DataFrame) -> DataFrame:
    """Dates as ISO text; doubles keep Spark's shortest round-tripping text form."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_panel(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    fmt: str = "csv",
    mode: str = "overwrite",
) -> None:
    """Write ``df`` with a header (CSV) in ``keys`` order, one folder per ``partition_by`` value."""
    order = [*partition_by, *keys]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = (_formatted(ordered) if fmt == "csv" else ordered).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def read_panel(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_columns: Sequence[StructField] = (),
) -> DataFrame:
    """Read panel CSV files by column name with a declared schema.

    Files may order their columns differently, lack some (read as null) or have others, such as an
    unnamed index column, which are left out."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in file_headers(spark, path, "*.csv").items():
        groups.setdefault(tuple(header), []).append(file)
    types = {f.name: f.dataType for f in schema.fields}
    wanted = [*schema.fields, *partition_columns]
    out = spark.createDataFrame([], StructType(wanted))
    for header, files in sorted(groups.items()):
        fields = [StructField(c if c in types else f"__other_{i}", types.get(c, StringType())) for i, c in enumerate(header)]
        reader = spark.read.option("header", True).schema(StructType([*fields, *partition_columns]))
        rows = (reader.option("basePath", path) if partition_columns else reader).csv(files)
        out = out.unionByName(rows.select(*(
            F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in wanted
        )))
    return out


def stage(df: DataFrame, spark: SparkSession, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back: cuts lineage
    and survives the loss of executors, unlike a cache or a local checkpoint."""
    path = scratch_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
