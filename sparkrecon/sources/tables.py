"""Load the inputs from Parquet with their declared schemas.

Each input is read as ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files) and conformed to its declared schema by name. Casting to the type
it already has is removed by the optimizer, so column pruning and filter
pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.schemas import ALL_TABLES, INPUTS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, conformed to its declared schema."""
    schema = ALL_TABLES[name]
    return conform(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), schema)


def read_inputs(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """The end-of-day inputs (or the named ones) as a dict of lazy DataFrames."""
    return {name: read_input(spark, tables_dir, name) for name in (names or INPUTS)}
