"""Continuous master build: field person rows arrive as a stream.

Buildings, households, area control and province labels are static. They are
joined, filtered to approved areas and repaired once into *unit* rows (one per
household, or per building without households) and written as a table. Every
micro-batch of person rows is filtered to active rows and joined to the units
by (building, household); only the columns the master needs are read.

Identifiers are the area code plus eight scrambled digits, as in the batch
build. Numbers are handed out per area from a counter table that each batch
snapshots (``counters/batch_id=n`` holds the counts after batch ``n``), so a
replayed batch draws from the same range of numbers and, since it replaces
its whole folder, never leaves an id twice. Units still without persons
appear in the master view as placeholder rows numbered after all person rows
of their area; a unit stops being a placeholder when its first person
arrives, whichever batch or province that person comes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from popsift.functions.text import is_empty
from popsift.operators import field as fo
from popsift.operators.ids import group_numbers, scramble
from popsift.plans.master import repaired_rows
from popsift.schema import MASTER_RECORD, TABLES
from popsift.streaming import batches as bt

ID_DIGITS = 8
COUNTER_SCHEMA = T.StructType([T.StructField("_prefix", T.StringType()), T.StructField("used", T.LongType())])


def _paths(store: str) -> dict[str, str]:
    store = store.rstrip("/")
    return {"units": f"{store}/units", "rows": f"{store}/rows", "counters": f"{store}/counters"}


def unit_rows(building: DataFrame, household: DataFrame, control: DataFrame, labels: DataFrame) -> DataFrame:
    """Active building-household units in approved areas, repaired as in the master build."""
    units = fo.join_households(fo.filter_active(building, require_assignment=True), fo.filter_active(household))
    return repaired_rows(units, control, labels)


def prepare_units(spark: SparkSession, static: dict[str, DataFrame], store: str) -> list[str]:
    """Write the unit rows once (reused on restart); returns the unit columns persons are named against."""
    raw = fo.join_households(static["census_building"], static["census_household"])
    path = _paths(store)["units"]
    if not bt.path_exists(spark, path + "/_SUCCESS"):
        units = unit_rows(static["census_building"], static["census_household"],
                          static["ea_control"], static["prov_labels"])
        units.write.mode("overwrite").parquet(path)
    return raw.columns


def _numbered(rows: DataFrame, used: DataFrame) -> DataFrame:
    """IDEN = area code + scrambled (numbers already used in the area + a number unique in the area)."""
    keyed = rows.withColumn("_prefix", F.coalesce(F.col("EA_Code_15"), F.lit("")))
    ranked = group_numbers(keyed, ["_prefix"], name="_k")
    n = F.coalesce(F.col("used"), F.lit(0)) + F.col("_k")
    guarded = F.when(n < 10 ** ID_DIGITS, n).otherwise(
        F.raise_error(F.concat(F.lit("identifier space exhausted for prefix "), F.col("_prefix"))))
    return (ranked.join(used, ["_prefix"], "left")
            .withColumn("IDEN", F.concat(F.col("_prefix"), scramble(guarded, ID_DIGITS))))


def _counters(spark: SparkSession, store: str, before: int | None) -> DataFrame:
    table = _paths(store)["counters"]
    latest = bt.latest_batch_before(spark, table, before if before is not None else 1 << 62)
    if latest is None:
        return spark.createDataFrame([], COUNTER_SCHEMA)
    return bt.read_batch(spark, table, latest, COUNTER_SCHEMA)


def process_batch(persons: DataFrame, batch_id: int, store: str, parent_columns: list[str]) -> None:
    """Master rows of one micro-batch of person rows, and the area counters after it."""
    spark = persons.sparkSession
    paths = _paths(store)
    units = spark.read.parquet(paths["units"])
    rows = fo.join_persons(units, fo.filter_active(persons), "inner", parent_columns=parent_columns)
    rows = rows.persist()
    try:
        used = _counters(spark, store, batch_id)
        out = fo.in_master_layout(_numbered(rows, used))
        bt.write_batch(out, paths["rows"], batch_id)
        added = (rows.groupBy(F.coalesce(F.col("EA_Code_15"), F.lit("")).alias("_prefix"))
                 .agg(F.count(F.lit(1)).alias("used")))
        after = (used.unionByName(added).groupBy("_prefix").agg(F.sum("used").cast("long").alias("used")))
        bt.write_batch(after, paths["counters"], batch_id)
    finally:
        rows.unpersist()


def start(spark: SparkSession, person_source: str, static: dict[str, DataFrame], store: str,
          checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of person rows from ``person_source`` (a Parquet file or folder).

    ``store`` holds the units, the per-batch master rows and the counters;
    ``checkpoint`` holds the stream's progress. Restarting with the same two
    folders resumes where the stream stopped.
    """
    parent_columns = prepare_units(spark, static, store)
    reader = spark.readStream.schema(TABLES["census_person"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(bt.stream_source_path(spark, person_source))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, store, parent_columns)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def master_view(spark: SparkSession, store: str) -> DataFrame:
    """The master as of the last completed batch: person rows plus placeholder units."""
    paths = _paths(store)
    rows = bt.read_batches(spark, paths["rows"], MASTER_RECORD)
    units = spark.read.parquet(paths["units"])
    seen = rows.where(~is_empty("Household_No")).select("Building_No", "Household_No").distinct()
    empty_units = units.join(seen, ["Building_No", "Household_No"], "left_anti")
    placeholders = fo.in_master_layout(_numbered(empty_units, _counters(spark, store, None)))
    return rows.unionByName(placeholders)
