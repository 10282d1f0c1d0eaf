"""Whole jobs on a census of a few households, with all expected rows written out. All persons are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.plans import dedup, online
from popsift.schema import TABLES

AREA, OTHER_AREA = "100101200010001", "100101200010002"
PLACE = {"RegCode": "0", "ProvCode": "10", "DistCode": "01", "SubDistCode": "01", "VilCode": "01", "AreaCode": "2"}
COUNTED = {"IsActive": 1, "ApproveStatusSupCode": "W"}


def _write(spark: SparkSession, folder, tables: dict[str, list[dict]]) -> str:
    """Write tables of a few rows; columns that a row does not name are null."""
    for name, rows in tables.items():
        schema = TABLES[name]
        assert all(set(row) <= set(schema.names) for row in rows)
        values = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _building(number: str, house: str, **others) -> dict:
    return {"Building_No": number, "EA_Code_15": AREA, "HouseNumber": house, "BuildingType": "1", "Residing": "1",
            "AssignDetailId": "", **PLACE, **COUNTED, **others}


def _person(number: str, building: str, household: str, member: str, name: str, **others) -> dict:
    return {"Population_No": number, "Building_No": building, "Household_No": household, "ProvCode": "10",
            "HouseholdMemberNumber": member, "FirstName": name, "LastName": "Doe", **COUNTED, **others}


@pytest.fixture(scope="module")
def census(spark, tmp_path_factory) -> str:
    household = {"ProvCode": "10", **COUNTED}
    return _write(spark, tmp_path_factory.mktemp("census"), {
        "prov_labels": [{"ProvCode": "10", "ProvName": "Capital", "RegCode": "0", "RegName": "Centre"}],
        "ea_control": [{"EA_CODE_15": AREA, "ProvCode": "10", "EA_No": "1", "ApproveStatusProv": "Y"},
                       {"EA_CODE_15": OTHER_AREA, "ProvCode": "10", "EA_No": "2", "ApproveStatusProv": "N"}],
        "census_building": [
            _building("b1", "1"), _building("b2", "1"),  # the same house, counted twice
            _building("b3", "3"), _building("b4", "4", EA_Code_15=OTHER_AREA), _building("b5", "5", IsActive=0)],
        "census_household": [{"Household_No": f"h{k}", "Building_No": f"b{k}", **household} for k in (1, 2, 4, 5)],
        "census_person": [
            _person("p1", "b1", "h1", "1", "Ann", Sex="2", Relationship="01", Age_01="40"), _person("p2", "b1", "h1", "2", "Bob"),
            _person("p3", "b2", "h2", "1", "Ann", Sex="2"),  # fewer answers
            _person("p4", "b4", "h4", "1", "Cid"), _person("p5", "b5", "h5", "1", "Dan"), _person("p6", "b9", "h9", "1", "Eve")],
        "supp_survey": [
            {"Population_No": "s1", "Household_No": "n1", "HouseNumber": "7", "FirstName": "Fay", **{k: v for k, v in PLACE.items() if k != "AreaCode"}},
            {"Population_No": "s2", "Household_No": "n1", "HouseNumber": "8", "FirstName": "Gus", **{k: v for k, v in PLACE.items() if k != "AreaCode"}},
            {"Population_No": "s3", "Household_No": "n2", "HouseNumber": "1", "FirstName": "Hal", **{k: v for k, v in PLACE.items() if k != "AreaCode"}}],
        "house_register": [
            {"HOUSE_ID": k, "CC_CODE": 10, "AA_CODE": 1001, "TT_CODE": 100101, "MM": 10010101, "HNO": house, "TOTAL_MEMBERS": 2,
             "TOTAL_THAI_M": 1, "TOTAL_THAI_FM": 1, "EA_Code_15": AREA} for k, house in ((1, " 1"), (2, "7"), (3, "9"))],
    })


# Lineage, household, person and house number of every row of the final master.
FINAL = Counter([("1", "h1", "p1", "1"), ("1", "h1", "p2", "1"), ("1", None, None, "3"), ("4", "n1", "s1", "7"), ("4", "n1", "s2", "8"),
                 ("5", None, None, "9"), ("5", None, None, "9")])


def _rows(df: DataFrame) -> Counter:
    return Counter((r.DataSources, r.Household_No, r.Population_No, r.HouseNumber) for r in df.collect())


@pytest.fixture(scope="module")
def responses(spark, tmp_path_factory) -> str:
    """Online responses with sealed, plain, broken and missing names."""
    key, iv = online.name_key_material(spark)
    names = spark.createDataFrame([("Ann",), ("Bob",), ("Cid",)], "name string")
    sealed = F.substring(F.aes_encrypt("name", F.lit(key), F.lit("CBC"), F.lit("PKCS"), F.lit(iv)), 17, 1 << 20)
    hidden = {r.name: r.stored for r in names.select("name", F.base64(F.base64(sealed).cast("binary")).alias("stored")).collect()}
    row = {"EA_Code_15": AREA, "BuildingType": "01", "Residing": "1", "HouseholdMemberNumber": "1", "DataSources": "3", **PLACE}
    start = {"Population_CrtdDateStart": "2025-08-01 10:00:00", "Population_CrtdDateEnd": "2025-08-01 11:00:00"}
    master = {k: v for k, v in row.items() if k != "DataSources"} | {"DataSources": "1"}
    return _write(spark, tmp_path_factory.mktemp("responses"), {
        "online_response": [
            {"IDEN": "o1", "Household_No": "a", "HouseNumber": "1", "FirstName": hidden["Ann"], **row},  # in the master
            {"IDEN": "o2", "Household_No": "b", "HouseNumber": "2", "FirstName": hidden["Bob"], "Sex": "1", **row, **start},
            {"IDEN": "o3", "Household_No": "c", "HouseNumber": "2", "FirstName": "Bob", "Sex": "1", **row},  # answered again
            {"IDEN": "o4", "Household_No": "d", "HouseNumber": "4", "FirstName": "!!bad", **row},
            {"IDEN": "o5", "Household_No": "e", "HouseNumber": "5", "FirstName": "", **row, "ProvCode": "20"},
            {"IDEN": "o6", "Household_No": "f", "HouseNumber": "6", "FirstName": "Eve", **row}],  # in the master by her plain name
        "master_record": [
            {"IDEN": "m1", "HouseNumber": "1", "FirstName": "Ann", "Household_No": "", **master},
            {"IDEN": "m2", "HouseNumber": "6", "FirstName": "Eve", "Household_No": "x", "Population_No": "p", **master}]})


def test_online_names_per_province(spark, responses):
    coverage = {r.ProvCode: tuple(r)[1:] for r in online.decrypt_coverage(spark, responses).collect()}
    assert coverage == {"10": (5, 0, 2, 3), "20": (1, 1, 0, 0)}
    overlap = {r.ProvCode: tuple(r)[1:] for r in online.online_field_overlap(spark, responses).collect()}
    assert overlap == {"10": (5, 1, 2), "20": (1, 0, 0)}


def test_decrypted_names_change_nothing_else(spark, responses, tmp_path):
    online.apply_decrypted_names(spark, responses, f"{tmp_path}/names")
    stored = spark.read.schema(TABLES["online_response"]).parquet(f"{tmp_path}/names")
    assert {r.IDEN: r.FirstName_D for r in stored.collect()} == {"o1": "Ann", "o2": "Bob", "o3": "", "o4": "", "o5": "", "o6": ""}
    before = spark.read.parquet(f"{responses}/online_response.parquet").drop("FirstName_D", "LastName_D")
    assert before.exceptAll(stored.select(*before.columns)).count() == 0


def test_blank_ids_get_surrogates_of_their_own(spark, responses):
    rows = {r.IDEN: (r.Household_No_filled, r.Population_No_filled) for r in dedup.fill_surrogate_ids(spark, responses).collect()}
    assert rows == {"m1": ("~~m1", "~~m1"), "m2": ("x", "p")}
