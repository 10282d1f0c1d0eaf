"""Streaming loads: several micro-batches, a stop and restart, and a replayed batch
give the same table as the batch job over the whole input."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from popsift.operators.field import join_households
from popsift.plans import master as master_jobs
from popsift.plans import online as online_jobs
from popsift.plans import register as register_jobs
from popsift.sources.tables import read_table
from popsift.streaming import additions

FIXED = ["EA_Code_15", "Building_No", "Household_No", "Population_No", "ProvCode", "ProvName", "RegName",
         "AreaCode", "VilCode", "VilName", "FirstName", "LastName", "DataSources"]


def _split(spark, base_dir: str, table: str, parts: int) -> list[str]:
    """Write a table as ``parts`` Parquet files and return them (the stream's input files)."""
    out = tempfile.mkdtemp(prefix=f"popsift-split-{table}-")
    read_table(spark, base_dir, table).repartition(parts).write.mode("overwrite").parquet(out + "/all")
    return sorted(glob.glob(out + "/all/*.parquet"))


def _feed(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def _forget_last_commit(checkpoint: str) -> None:
    """Make the stream replay its last batch, as after a stop between writing and committing."""
    commits = sorted(glob.glob(checkpoint + "/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _same_rows(left, right, columns) -> None:
    a, b = left.select(*columns), right.select(*columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="popsift-stream-test-")


def test_online_additions_stream_equals_batch_reconcile(spark, odd_dir, scratch):
    files = _split(spark, odd_dir, "online_response", 3)
    master = read_table(spark, odd_dir, "master_record")
    source, store, checkpoint = scratch + "/in", scratch + "/store", scratch + "/progress"
    _feed(files[:1], source)
    additions.start_online_additions(spark, source, master, store, checkpoint).awaitTermination()
    _forget_last_commit(checkpoint)
    _feed(files[1:], source)
    additions.start_online_additions(spark, source, master, store, checkpoint,
                                     max_files_per_trigger=1).awaitTermination()
    streamed = additions.online_additions(spark, store)
    expected = online_jobs.reconcile_online(spark, odd_dir)
    _same_rows(streamed, expected, ["IDEN", "ProvCode", "FirstName", "LastName"])


def test_register_stream_in_one_batch_equals_top_up_of_distinct_dwellings(spark, odd_dir, scratch):
    master = read_table(spark, odd_dir, "master_record")
    register = read_table(spark, odd_dir, "house_register")
    store, checkpoint = scratch + "/store", scratch + "/progress"
    files = _split(spark, odd_dir, "house_register", 1)
    _feed(files, scratch + "/in")
    additions.start_register_top_up(spark, scratch + "/in", master, store, checkpoint).awaitTermination()
    streamed = additions.register_additions(spark, store)
    expected = register_jobs.register_top_up_rows(register.dropDuplicates(["HOUSE_ID"]), master)
    _same_rows(streamed, expected, ["IDEN", "ProvCode", "DistCode", "SubDistCode", "VilCode", "HouseNumber",
                                    "Sex", "NationalityNumeric", "Residing", "BuildingType", "DataSources"])


def test_register_stream_never_adds_a_dwelling_or_id_twice(spark, odd_dir, scratch):
    master = read_table(spark, odd_dir, "master_record")
    files = _split(spark, odd_dir, "house_register", 3)
    # The last file arrives twice (a resent delivery), so every dwelling in it repeats.
    source, store, checkpoint = scratch + "/in", scratch + "/store", scratch + "/progress"
    _feed(files, source)
    shutil.copy(files[-1], source + "/resent-" + os.path.basename(files[-1]))
    additions.start_register_top_up(spark, source, master, store, checkpoint,
                                    max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(checkpoint)
    additions.start_register_top_up(spark, source, master, store, checkpoint,
                                    max_files_per_trigger=1).awaitTermination()
    added = additions.register_additions(spark, store)
    assert added.select("IDEN").distinct().count() == added.count()
    assert added.join(master.select("IDEN"), ["IDEN"], "left_semi").count() == 0
    applied = additions.register_tables(spark, store)["applied"].read()
    assert applied.select("HOUSE_ID").distinct().count() == applied.count()
    dwellings = read_table(spark, odd_dir, "house_register").select("HOUSE_ID").distinct().count()
    assert applied.count() == dwellings

    # One more dwelling, made up for the test, touches one part of each table.
    one = read_table(spark, odd_dir, "house_register").where("HTYPE_NAME is null and TOTAL_MEMBERS > 0").limit(1)
    one = spark.createDataFrame(one.withColumns({"HOUSE_ID": F.lit(-1).cast("long"), "HNO": F.lit("new house")}).collect(), one.schema)
    before = added.count()
    additions.register_batch(one, 99, store)
    assert additions.register_additions(spark, store).count() > before
    for table in additions.register_tables(spark, store).values():
        assert list(table.latest().values()).count(99) == 1


def test_master_ids_are_unique_and_well_formed(spark, odd_dir):
    built = master_jobs.build_master_record(spark, odd_dir).select("IDEN", "EA_Code_15").cache()
    assert built.select("IDEN").distinct().count() == built.count()
    suffix_ok = built.IDEN.substr(16, 9).rlike("^[0-9]{8}$")
    bad = built.where(~built.IDEN.startswith(built.EA_Code_15) | ~suffix_ok)
    assert bad.count() == 0


def test_assigned_master_ids_are_stable_across_runs(spark, odd_dir):
    first = master_jobs.assign_master_ids(spark, odd_dir)
    again = master_jobs.assign_master_ids(spark, odd_dir)
    assert first.select("IDEN").distinct().count() == first.count()
    assert first.exceptAll(again).count() == 0
