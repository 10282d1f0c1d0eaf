"""Flattening buildings, households and persons, with one parent that holds half of all children."""

from __future__ import annotations

from collections import Counter

import pytest

from popsift.operators.field import crowded_parents, flatten_hierarchy

BUILDINGS = [("b0",), ("b1",), ("b2",), ("",), (None,), ("b3",)]
HOUSEHOLDS = ([("b0", f"h{k}") for k in range(60)] + [("b1", "h0"), ("b1", "x"), ("b3", ""), ("b3", None)]
              + [(f"gone{k}", f"g{k}") for k in range(50)] + [("", "y"), (None, "z")])
PERSONS = ([("b1", "x", f"p{k}") for k in range(80)] + [("b0", f"h{k}", f"q{k}") for k in range(0, 60, 2)]
           + [("b2", "h1", "lost"), ("b3", "", "lost"), (None, "h1", "lost"), ("b1", "h0", "r"), ("b1", "h0", "r")])


def _expected() -> Counter:
    rows: Counter = Counter()
    for (building,) in BUILDINGS:
        households = [h for b, h in HOUSEHOLDS if b and b == building] or [None]
        for household in households:
            persons = [p for b, h, p in PERSONS if b and h and (b, h) == (building, household)] or [None]
            rows.update((building, household, person) for person in persons)
    return rows


@pytest.mark.parametrize("least", [5, 100_000])
def test_one_parent_with_half_of_all_children(spark, least):
    building = spark.createDataFrame(BUILDINGS, "Building_No string")
    household = spark.createDataFrame(HOUSEHOLDS, "Building_No string, Household_No string")
    person = spark.createDataFrame(PERSONS, "Building_No string, Household_No string, Population_No string")
    flat = flatten_hierarchy(building, household, person, least=least)
    assert Counter((r.Building_No, r.Household_No, r.Population_No) for r in flat.collect()) == _expected()


def test_only_the_crowded_parent_is_split(spark):
    household = spark.createDataFrame(HOUSEHOLDS, "Building_No string, Household_No string").where("Building_No <> ''")
    assert crowded_parents(household, ["Building_No"], 5) == {"b0": 3}
    assert crowded_parents(household, ["Building_No"], 100) == {}
    assert crowded_parents(household.limit(0), ["Building_No"], 5) == {}


def test_each_table_is_scanned_once(spark, tmp_path):
    frames = []
    for name, rows, schema in (("building", BUILDINGS, "Building_No string"),
                               ("household", HOUSEHOLDS, "Building_No string, Household_No string"),
                               ("person", PERSONS, "Building_No string, Household_No string, Population_No string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        frames.append(spark.read.parquet(f"{tmp_path}/{name}"))
    plan = flatten_hierarchy(*frames, least=5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 3
