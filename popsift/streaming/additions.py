"""Streaming forms of the online-additions table and the register top-up.

Both keep their output as per-batch folders (see :mod:`popsift.streaming.batches`),
so a replayed batch rewrites its own folder and a restart neither loses nor
repeats rows.

Online additions: each batch of online responses is anti-joined with the
master's distinct person keys, which are written once, partitioned by
province, so every batch reads only the key partitions of its provinces.

Register top-up: the master's addresses and identifiers are written once into
tables split by area (see :mod:`popsift.streaming.keyed`), and every batch adds its
own. A batch reads only the parts that hold its areas, so its work does not
grow with the master. A dwelling (``HOUSE_ID``) is applied at most once, even when
copies of it arrive again later. Identifiers take the smallest free numbers
of their area, so they stay unique across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from popsift.plans.online import master_person_keys, person_key
from popsift.plans.register import (
    ADDRESS,
    dwelling_persons,
    master_address_keys,
    new_dwellings,
    register_address_key,
    to_master_layout,
    with_register_ids,
)
from popsift.presets import ONLINE_PERSON_KEY
from popsift.schema import MASTER_RECORD, TABLES
from popsift.session import cut_lineage
from popsift.streaming import batches as bt
from popsift.streaming.keyed import KeyedTable


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def _source(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bt.stream_source_path(spark, path))


# --- online additions ----------------------------------------------------------

def prepare_master_keys(spark: SparkSession, master: DataFrame, store: str) -> str:
    """Distinct master person keys, written once per store and partitioned by province."""
    path = f"{store.rstrip('/')}/master_keys"
    if not bt.path_exists(spark, path + "/_SUCCESS"):
        master_person_keys(master).write.mode("overwrite").partitionBy("ProvCode").parquet(path)
    return path


def online_batch(online: DataFrame, batch_id: int, store: str, keys_path: str) -> None:
    """Online rows of one batch whose person key matches no master key."""
    spark = online.sparkSession
    keys = spark.read.parquet(keys_path)
    keyed = online.withColumns({f"_k_{c}": col for c, col in zip(ONLINE_PERSON_KEY, person_key())})
    renamed = keys.select(*[F.coalesce(F.col(c), F.lit("")).alias(f"_k_{c}") for c in ONLINE_PERSON_KEY])
    new = keyed.join(renamed, [f"_k_{c}" for c in ONLINE_PERSON_KEY], "left_anti").drop(
        *[f"_k_{c}" for c in ONLINE_PERSON_KEY])
    bt.write_batch(new, f"{store.rstrip('/')}/rows", batch_id)


def start_online_additions(spark: SparkSession, online_source: str, master: DataFrame, store: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream online responses from ``online_source`` into the additions table under ``store``."""
    keys_path = prepare_master_keys(spark, master, store)
    stream = _source(spark, "online_response", online_source, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: online_batch(df, batch_id, store, keys_path)))
    return _trigger(writer, available_now, processing_time).start()


def online_additions(spark: SparkSession, store: str) -> DataFrame:
    """The additions table as of the last completed batch."""
    return bt.read_batches(spark, f"{store.rstrip('/')}/rows", TABLES["online_response"])


# --- register top-up -------------------------------------------------------------

BUCKETS = 256
AREA = ["ProvCode", "DistCode", "SubDistCode"]


def register_tables(spark: SparkSession, store: str, buckets: int = BUCKETS) -> dict[str, KeyedTable]:
    """Known addresses by area, identifiers by the area code in them, and the dwellings applied so far."""
    def table(name: str, columns: Sequence[str], key: Sequence[str], kind: T.DataType = T.StringType()) -> KeyedTable:
        schema = T.StructType([T.StructField(c, kind) for c in columns])
        return KeyedTable(spark, f"{store.rstrip('/')}/{name}", schema, key, buckets)

    return {"addresses": table("addresses", ADDRESS, AREA), "ids": table("ids", ["area", "IDEN"], ["area"]),
            "applied": table("applied", ["HOUSE_ID"], ["HOUSE_ID"], T.LongType())}


def _ids_by_area(rows: DataFrame) -> DataFrame:
    return rows.select(F.expr("left(IDEN, length(IDEN) - 8)").alias("area"), "IDEN").where(F.length("IDEN") >= 8)


def prepare_register_tables(spark: SparkSession, master: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    """Write the master's addresses and identifiers once per store, as the batch before the first."""
    tables = register_tables(spark, store, buckets)
    for name, rows in (("addresses", master_address_keys(master)), ("ids", _ids_by_area(master))):
        if not bt.path_exists(spark, f"{tables[name].path}/latest/{bt.BATCH_COLUMN}=-1/_SUCCESS"):
            tables[name].replace(rows, set(range(buckets)), -1)


def register_batch(register: DataFrame, batch_id: int, store: str, buckets: int = BUCKETS) -> None:
    """Master rows for the dwellings of one batch that were not applied before and whose address is not known."""
    tables = register_tables(register.sparkSession, store, buckets)
    # Copies of a dwelling are identical rows, so one copy stands for all of them.
    arrived = cut_lineage(register.dropDuplicates(["HOUSE_ID"]))
    touched = {"applied": tables["applied"].buckets_of(arrived), "addresses": tables["addresses"].buckets_of(register_address_key(arrived))}
    applied, known = (tables[name].read(touched[name], before=batch_id) for name in ("applied", "addresses"))
    fresh = arrived.join(applied, ["HOUSE_ID"], "left_anti")
    persons = cut_lineage(dwelling_persons(new_dwellings(fresh, known)))
    touched["ids"] = tables["ids"].buckets_of(persons.select(F.coalesce("EA_Code_15", F.lit("")).alias("area")))
    ids = tables["ids"].read(touched["ids"], before=batch_id)
    added = cut_lineage(to_master_layout(with_register_ids(persons, ids)))
    bt.write_batch(added, f"{store.rstrip('/')}/rows", batch_id)
    tables["ids"].replace(ids.unionByName(_ids_by_area(added)), touched["ids"], batch_id)
    tables["addresses"].replace(known.unionByName(persons.select(*ADDRESS)).distinct(), touched["addresses"], batch_id)
    tables["applied"].replace(applied.unionByName(fresh.select("HOUSE_ID")), touched["applied"], batch_id)


def start_register_top_up(spark: SparkSession, register_source: str, master: DataFrame, store: str,
                          checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Stream register rows from ``register_source`` and add missing dwellings' persons under ``store``.

    ``buckets`` is fixed for the life of a store.
    """
    prepare_register_tables(spark, master, store, buckets)
    stream = _source(spark, "house_register", register_source, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: register_batch(df, batch_id, store, buckets)))
    return _trigger(writer, available_now, processing_time).start()


def register_additions(spark: SparkSession, store: str) -> DataFrame:
    """Master rows added from the register as of the last completed batch."""
    return bt.read_batches(spark, f"{store.rstrip('/')}/rows", MASTER_RECORD)
