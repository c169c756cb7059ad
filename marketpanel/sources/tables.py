"""Scans of the landed tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from marketpanel.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one landed table with its declared schema; NaN doubles become null."""
    schema = schema or TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return nan_to_null(df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, as missing values are SQL nulls here."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})
