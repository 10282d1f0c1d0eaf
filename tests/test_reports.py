"""Approximate reports against exact answers, and the stage ledger against direct counts."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from popsift.operators import field as fo
from popsift.plans import master, reports
from popsift.sources.tables import read_table


def test_approximate_distinct_persons_within_five_percent(spark, medium_dir):
    person = read_table(spark, medium_dir, "census_person")
    identity = F.to_json(F.struct("FirstName", "LastName", "YearOfBirth"), {"ignoreNullFields": "false"})
    exact = {r.ProvCode: (r.rows, r.persons) for r in person.groupBy("ProvCode").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(identity).alias("persons")).collect()}
    approx = {r.ProvCode: r.persons for r in master.approx_distinct_persons(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for prov, (rows, persons) in exact.items():
        assert approx[prov] >= 0
        if rows >= 1000:
            assert abs(approx[prov] - persons) <= 0.05 * persons


def test_approximate_quartiles_within_one_percent_of_rank(spark, medium_dir):
    person = read_table(spark, medium_dir, "census_person")
    minutes = master.interview_minutes(person).where(F.col("minutes").isNotNull())
    values: dict = {}
    for r in minutes.select("ProvCode", "minutes").collect():
        values.setdefault(r.ProvCode, []).append(r.minutes)
    got = {r.ProvCode: r for r in master.approx_interview_minutes(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for prov, xs in values.items():
        xs.sort()
        n = len(xs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = getattr(got[prov], name)
            low, high = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            target = p * n
            # Some rank held by the value lies within 1% of n of the exact rank.
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_stage_ledger_counts_each_stage(spark, small_dir):
    ledger = {(r.ProvCode, r.stage): r.rows for r in master.stage_ledger(spark, small_dir).collect()}
    building = fo.filter_active(read_table(spark, small_dir, "census_building"), require_assignment=True)
    expected = {(r.ProvCode, "buildings"): r["count"] for r in building.groupBy("ProvCode").count().collect()}
    for key, rows in expected.items():
        assert ledger[key] == rows
    written = {r.ProvCode: r["count"] for r in master.build_master_record(spark, small_dir)
               .groupBy("ProvCode").count().collect()}
    assert {p: n for (p, s), n in ledger.items() if s == "written"} == written
    elapsed = {r.elapsed_seconds for r in master.stage_ledger(spark, small_dir).collect()}
    assert len(elapsed) == 1


def test_a_long_chain_of_households_is_one_cluster(spark):
    # Invented households: each shares one key with the next.
    households = spark.createDataFrame([("10", f"{k:04d}") for k in range(1000)], "ProvCode string, Household_No string")
    links = spark.createDataFrame([("10", f"{k:04d}", f"n{k + step}") for k in range(1000) for step in (0, 1)],
                                  "ProvCode string, Household_No string, node string")
    rows = reports.connected_households(households, links).collect()
    assert len(rows) == 1000 and {r.label for r in rows} == {"0000"}
