"""Table readers.

Every read passes a declared schema (codes keep their leading zeros and are
never inferred). Column and province selections are plain ``select`` and
``where`` so that Catalyst prunes columns and pushes the province filter into
the Parquet scan (or prunes partitions when the table is partitioned).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popsift.schema import TABLES

BOM = "\ufeff"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one named table from ``base_dir`` with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def scan_partitions(df: DataFrame, columns: Sequence[str] | None = None,
                    provinces: Iterable[str] | None = None,
                    province_column: str = "ProvCode") -> DataFrame:
    """Chosen columns of chosen provinces (all provinces when ``provinces`` is None)."""
    if provinces is not None:
        df = df.where(F.col(province_column).isin(list(provinces)))
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_shards(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, shard_column: str,
                pattern: str = r"([0-9]+)[^/0-9]*/[^/]+$") -> DataFrame:
    """Read tables split one per code (for example one per province) as one frame, in one scan.

    ``paths`` names the tables, or a pattern that matches them. The tables may differ in their columns: a column of
    ``schema`` that a table lacks is null in its rows. ``shard_column`` is taken from the file's path, by default
    from the last number in its folder's name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    stored = T.StructType([f for f in schema.fields if f.name != shard_column])
    code = F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)
    kind = schema[shard_column].dataType if shard_column in schema.names else T.StringType()
    # Each table is a folder of its own, so that nothing is read from the folders' names.
    rows = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(*paths)
    return rows.withColumn(shard_column, code.cast(kind)).select(
        *schema.names, *([] if shard_column in schema.names else [shard_column]))


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str], wrapped: Sequence[str] = (),
                  faulty: str | None = None) -> DataFrame:
    """Read UTF-8 CSV files with a header, with or without a byte-order mark, as text.

    Columns are found by their names in the header; their order and further columns do not matter. Values come back as they
    were written, with quotes, commas, line breaks, outer spaces and words like ``NA``; empty fields are ``''``.
    Columns of ``wrapped`` lose the ``="..."`` that keeps spreadsheets from changing them.
    With ``faulty``, a column of that name holds the line of each record whose number of fields
    differs from the header's, and null for all others.
    """
    reader = (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True).option("lineSep", "\n")
              .option("escape", '"').option("emptyValue", "").option("nullValue", None))
    found = [name.lstrip(BOM) for name in reader.csv(path).columns]
    missing = sorted(set(columns) - set(found))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*found, *([faulty] if faulty else [])]])
    if faulty:
        reader = reader.option("columnNameOfCorruptRecord", faulty)
    rows = reader.schema(schema).csv(path).fillna("", subset=found)
    values = {c: F.when(F.col(c).rlike('(?s)^="(.*)"$'), F.replace(F.regexp_extract(c, '(?s)^="(.*)"$', 1), F.lit('""'), F.lit('"')))
              .otherwise(F.col(c)) for c in wrapped}
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in columns], *([faulty] if faulty else []))
