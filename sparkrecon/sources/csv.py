"""CSV inputs: with declared schemas, or with types inferred from content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.schemas import ALL_TABLES

CORRUPT = "_corrupt_record"
FILE = "_file"


def read_csv_table(spark: SparkSession, name: str, path: str, keep_bad_rows: bool = True) -> DataFrame:
    """Load headed CSV files into a declared schema, columns by position.

    Empty fields are NULL; text is kept as written. With ``keep_bad_rows`` a
    row that does not fit the schema is kept with NULL columns and its raw text
    in ``_corrupt_record``, so nothing is dropped silently.
    """
    schema = ALL_TABLES[name]
    reader = spark.read.option("header", True).option("enforceSchema", True)
    if keep_bad_rows:
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        return (reader.schema(with_corrupt)
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT)
                .csv(path))
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def load_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Headed CSV files in their declared schema, with each row's file and, where it does not fit, its text.

    Quoted values may hold line breaks, and a quote inside them is doubled. Empty text is NULL; all other
    text stays as written. Read all columns (to store them, say) before filtering on ``_corrupt_record``:
    Spark checks only the fields it is asked for.
    """
    schema = T.StructType([*ALL_TABLES[name].fields, T.StructField(CORRUPT, T.StringType())])
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    return rows.withColumn(FILE, F.input_file_name())


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Load headed CSV files with column types inferred from their content.

    An empty field is NULL; dates and timestamps are recognised; a column that
    is blank throughout is read as text. A leading byte-order mark on the
    header is dropped from the first column name. A line that does not fit, for
    instance with a field too many, is kept and its text stands in ``_corrupt_record``,
    which is NULL for the others.
    """
    reader = (spark.read
              .option("header", True)
              .option("preferDate", True)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    inferred = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path).schema
    df = (reader.option("inferSchema", False)
          .schema(T.StructType(inferred.fields + [T.StructField(CORRUPT, T.StringType())]))
          .option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df
