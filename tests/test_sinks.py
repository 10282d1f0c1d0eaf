"""Sources and sinks: guarded appends and reruns, two-target publishing, CSV round
trips with a byte-order mark, keyed updates and sharded reads."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popsift.plans import dedup, master, online, register
from popsift.schema import MASTER_RECORD
from popsift.sources import sinks
from popsift.sources.tables import read_table, read_text_csv, scan_shards, table_path


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="popsift-sink-test-")


def test_guarded_append_writes_each_province_once(spark):
    rows = spark.createDataFrame([("10", "a"), ("10", "b"), ("20", "c")], "ProvCode string, v string")
    target = _scratch() + "/t"
    first = sinks.append_if_absent(rows, target)
    assert first.count() == 3
    more = spark.createDataFrame([("10", "late"), ("30", "d")], "ProvCode string, v string")
    second = sinks.append_if_absent(more, target)
    assert [r.ProvCode for r in second.collect()] == ["30"]
    written = sinks.read_target(spark, target, rows.schema)
    assert sorted((r.ProvCode, r.v) for r in written.collect()) == [
        ("10", "a"), ("10", "b"), ("20", "c"), ("30", "d")]
    assert sinks.append_if_absent(rows, target).count() == 0


def test_publish_guards_each_target_on_its_own(spark):
    rows = spark.createDataFrame([("10", "a"), ("20", "b")], "ProvCode string, v string")
    base = _scratch()
    sinks.append_if_absent(rows.where("ProvCode = '10'"), base + "/second")
    out = sinks.publish_to_targets(rows, [base + "/first", base + "/second"])
    assert out[base + "/first"].count() == 2
    assert [r.ProvCode for r in out[base + "/second"].collect()] == ["20"]
    assert spark.read.parquet(base + "/second").count() == 2


def test_spreadsheet_csv_round_trip_keeps_text_and_starts_with_bom(spark):
    rows = spark.createDataFrame(
        [("10", "0012", "12/3", 5), ("20", "007", 'say "hi"', 0), ("20", None, "", 1)],
        "ProvCode string, code string, note string, n int")
    path = _scratch() + "/csv"
    sinks.export_csv(rows, path, text_columns=["code", "note"])
    files = glob.glob(path + "/ProvCode=*/*.csv")
    assert files
    for f in files:
        with open(f, "rb") as handle:
            assert handle.read(3) == b"\xef\xbb\xbf"
    back = sinks.read_exported_csv(spark, path, ["ProvCode", "code", "note", "n"], text_columns=["code", "note"])
    got = sorted(((r.ProvCode, r.code, r.note, r.n) for r in back.collect()), key=lambda t: (t[0], t[1] or ""))
    assert got[0] == ("10", "0012", "12/3", "5")
    assert got[1][0] == "20" and got[1][1] is None
    assert got[2] == ("20", "007", 'say "hi"', "0")


def test_csv_reads_the_same_with_and_without_bom(spark):
    base = _scratch()
    text = "ProvCode,RegCode,Name\n01,0,NA\n10,,x\n"
    with open(base + "/plain.csv", "w", encoding="utf-8") as handle:
        handle.write(text)
    with open(base + "/bom.csv", "w", encoding="utf-8") as handle:
        handle.write("\ufeff" + text)
    plain = sorted(tuple(r) for r in read_text_csv(spark, base + "/plain.csv", ["Name", "ProvCode", "RegCode"]).collect())
    bom = sorted(tuple(r) for r in read_text_csv(spark, base + "/bom.csv", ["Name", "ProvCode", "RegCode"]).collect())
    assert plain == bom == [("NA", "01", "0"), ("x", "10", "")]
    with pytest.raises(ValueError, match="Sex"):
        read_text_csv(spark, base + "/bom.csv", ["Name", "Sex"])


def test_any_text_survives_export_and_reading(spark):
    # Values made up to trouble a CSV reader.
    values = ["", " outer ", "a,b", 'say "hi"', '"', '""', "line\nbreak", "carriage\r\nreturn\r", "NA", "null", "12/3", '="x"', "\\", "\\\"", "\t", "เขต", "#"]
    rows = [(str(k), v, v) for k, v in enumerate(values)]
    path = _scratch() + "/out"
    sinks.export_csv(spark.createDataFrame(rows, "id string, a string, b string").repartition(2), path, ["b"], partition=None)
    got = read_text_csv(spark, path, ["id", "a", "b"], wrapped=["b"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_keyed_update_never_inserts(spark):
    target = spark.createDataFrame([("a", "10", "x"), ("b", "10", "y")], "IDEN string, ProvCode string, v string")
    changes = spark.createDataFrame([("a", "10", "X"), ("zzz", "10", "new")],
                                    "IDEN string, ProvCode string, v string")
    out = sinks.update_by_key(target, changes, ["IDEN", "ProvCode"], ["v"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", "10", "X"), ("b", "10", "y")]


def test_tables_of_provinces_read_as_one_frame(spark):
    base = _scratch()
    spark.createDataFrame([("a", 1)], "name string, size int").write.parquet(f"{base}/register_07")
    spark.createDataFrame([(2,), (3,)], "size int").write.parquet(f"{base}/register_10.parquet")
    schema = T.StructType().add("name", "string").add("CC_CODE", "long").add("size", "integer")
    shards = scan_shards(spark, f"{base}/register_*", schema, "CC_CODE")
    assert shards.columns == schema.names
    assert sorted((r.CC_CODE, r.size, r.name) for r in shards.collect()) == [(7, 1, "a"), (10, 2, None), (10, 3, None)]
    assert [r.size for r in shards.where("CC_CODE = 7").collect()] == [1]


def test_master_build_rerun_adds_nothing_and_keeps_a_ledger(spark, small_dir):
    base = _scratch()
    ledger_first = master.run_build_master(spark, small_dir, base + "/master", base + "/ledger")
    written = spark.read.parquet(base + "/master").count()
    assert written == master.build_master_record(spark, small_dir).count()
    master.run_build_master(spark, small_dir, base + "/master", base + "/ledger")
    assert spark.read.parquet(base + "/master").count() == written
    stages = {r.stage for r in ledger_first.collect()}
    assert {"buildings", "households", "persons", "flattened", "approved", "written"} <= stages
    ledger = spark.read.parquet(base + "/ledger")
    assert ledger.groupBy("ProvCode", "stage").count().where("count > 1").count() == 0


def test_register_top_up_rerun_adds_nothing(spark, odd_dir):
    target = _scratch() + "/master_copy"
    first = register.run_top_up_from_register(spark, odd_dir, target).count()
    assert first > 0
    register.run_top_up_from_register(spark, odd_dir, target)
    added = spark.read.schema(MASTER_RECORD).parquet(target)
    assert added.count() == first
    assert added.select("IDEN").distinct().count() == first


def test_online_additions_and_survivors_reruns_add_nothing(spark, small_dir):
    base = _scratch()
    first = online.run_reconcile_online(spark, small_dir, base + "/online_additions").count()
    assert online.run_reconcile_online(spark, small_dir, base + "/online_additions").count() == 0
    assert spark.read.parquet(base + "/online_additions").count() == first
    out = dedup.run_publish_survivors(spark, small_dir, base + "/survivors", base + "/working")
    assert all(df.count() > 0 for df in out.values())
    again = dedup.run_publish_survivors(spark, small_dir, base + "/survivors", base + "/working")
    assert all(df.count() == 0 for df in again.values())


def test_table_paths_follow_table_names():
    assert table_path("/data/x/", "census_person") == "/data/x/census_person.parquet"
    assert os.path.basename(table_path("/d", "master_record")) == "master_record.parquet"


def test_exported_area_audit_reads_back_as_the_audit(spark, odd_dir):
    exported = dedup.export_area_audit_csv(spark, odd_dir, _scratch() + "/audit_csv")
    audit = dedup.dedup_area_audit(spark, odd_dir).select(*exported.columns)
    assert exported.exceptAll(audit).count() == 0
    assert audit.exceptAll(exported).count() == 0


def test_quarantine_split_keeps_every_loadable_row_once(spark, odd_dir):
    base = _scratch()
    master.split_quarantine(spark, odd_dir, base + "/clean", base + "/quarantine")
    person = read_table(spark, odd_dir, "census_person")
    clean = spark.read.schema(person.schema).parquet(base + "/clean")
    quarantined = spark.read.parquet(base + "/quarantine")
    failing = quarantined.where("reason <> 'repeat'").select("Population_No").distinct()
    assert clean.join(failing, ["Population_No"], "left_semi").count() == 0
    assert clean.count() == clean.distinct().count()
    loadable = person.join(failing, ["Population_No"], "left_anti").distinct()
    assert clean.count() == loadable.count()
