"""Sinks: province-guarded appends, plain appends, keyed updates and spreadsheet CSV.

Targets are Parquet folders partitioned by province. A guarded append writes
only provinces the target does not hold yet, through dynamic partition
overwrite: Spark stages the files and moves each province folder into place
when the job commits, so a province is present whole or not at all, and a
restart after a failed write simply writes it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popsift.session import cut_lineage
from popsift.sources.tables import BOM


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_target(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The current content of a target folder, or an empty frame if it does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def provinces_present(target: DataFrame, partition: str = "ProvCode") -> DataFrame:
    """Distinct partition values already in a target."""
    return target.select(partition).distinct()


def rows_for_new_provinces(df: DataFrame, target: DataFrame, partition: str = "ProvCode") -> DataFrame:
    """Candidate rows whose province has no row in the target; present provinces give nothing."""
    return df.join(provinces_present(target, partition), [partition], "left_anti")


def append_if_absent(df: DataFrame, path: str, partition: str = "ProvCode") -> DataFrame:
    """Append the rows of provinces the target lacks; returns the rows selected for writing.

    Rerunning with the same input writes nothing. The written provinces
    replace any leftover partial folder of the same province.
    """
    # The target is read for the guard and then written, so only its list of provinces is kept.
    present = cut_lineage(provinces_present(read_target(df.sparkSession, path, df.schema), partition))
    new_rows = rows_for_new_provinces(df, present, partition)
    overwrite_partitions(new_rows, path, partition)
    return new_rows


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df``, replacing the partitions it has rows for and no others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def publish_to_targets(df: DataFrame, paths: Sequence[str], partition: str = "ProvCode") -> dict[str, DataFrame]:
    """Write one result to several targets, each with its own province guard.

    The result is computed once (checkpointed) and every target receives the
    provinces it lacks; there is no atomicity across targets, but each target
    is restartable on its own.
    """
    once = cut_lineage(df)
    return {path: append_if_absent(once, path, partition) for path in paths}


def append_rows(df: DataFrame, path: str, partition: str | None = "ProvCode") -> None:
    """Unguarded append, for jobs that choose only new rows themselves."""
    writer = df.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def update_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """The target with chosen columns overwritten from matching change rows; never inserts.

    Rows without a matching change keep their values. ``changes`` must hold
    one row per key. The result is a new snapshot to be written to a new path.
    """
    renamed = changes.select(*keys, *[F.col(c).alias("_new_" + c) for c in columns]).withColumn("_hit", F.lit(True))
    joined = target.join(renamed, list(keys), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = {c: F.when(hit, F.col("_new_" + c)).otherwise(F.col(c)) if c in target.columns
               else F.col("_new_" + c) for c in columns}
    out = joined.withColumns(updated)
    order = list(target.columns) + [c for c in columns if c not in target.columns]
    return out.select(*order)


def spreadsheet_text(c: str) -> F.Column:
    """Wrap a value as ="..." so spreadsheets keep it as text (leading zeros, 12/3)."""
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(
        F.concat(F.lit('="'), F.regexp_replace(F.col(c), '"', '""'), F.lit('"')))


def export_csv(df: DataFrame, path: str, text_columns: Sequence[str] = (),
               partition: str | None = "ProvCode", bom: bool = True) -> None:
    """Write UTF-8 CSV with a header, one folder per partition value.

    ``text_columns`` are wrapped with :func:`spreadsheet_text`. With ``bom``
    the first header name carries a byte-order mark, so every file starts with
    one and spreadsheets read it as UTF-8. Text keeps its outer spaces and line breaks.
    """
    out = df.withColumns({c: spreadsheet_text(c) for c in text_columns})
    columns = [c for c in out.columns if c != partition]
    first = columns[0]
    out = out.select(*([partition] if partition else []),
                     F.col(first).alias((BOM if bom else "") + first), *columns[1:])
    writer = out.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8") \
        .option("quoteAll", False).option("escape", '"').option("lineSep", "\n") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition:
        writer = writer.partitionBy(partition)
    writer.csv(path)


def read_exported_csv(spark: SparkSession, path: str, columns: Sequence[str],
                      text_columns: Sequence[str] = (), partition: str | None = "ProvCode") -> DataFrame:
    """Read back :func:`export_csv` output as text, removing the ="..." wrappers."""
    names = [c for c in columns if c != partition]
    fields = [T.StructField(c, T.StringType(), True) for c in names]
    if partition:
        fields.append(T.StructField(partition, T.StringType(), True))
    raw = (spark.read.schema(T.StructType(fields)).option("header", True)
           .option("encoding", "UTF-8").option("escape", '"').csv(path))
    # Inside the ="..." wrapper a quote is doubled, as in a spreadsheet formula.
    unwrapped = raw.withColumns({c: F.when(F.col(c).rlike(r'^="(.*)"$'),
                                           F.replace(F.regexp_extract(F.col(c), r'^="(.*)"$', 1),
                                                     F.lit('""'), F.lit('"')))
                                 .otherwise(F.col(c)) for c in text_columns})
    return unwrapped.select(*columns)

