"""Exchange with survey teams as CSV files, on files made up for the tests."""

from __future__ import annotations

import csv
import glob

from popsift.plans.survey_files import MASTER_COLUMNS, SURVEY_COLUMNS, combine_survey_files
from popsift.sources.tables import read_text_csv

ADDRESS = ("RegCode", "ProvCode", "DistCode", "SubDistCode", "VilCode", "HouseNumber")


def _write(path, columns: list[str], rows: list[dict], more: str = "") -> str:
    with open(path, "w", encoding="utf-8-sig", newline="") as handle:
        writer = csv.DictWriter(handle, columns, restval="", lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
        handle.write(more)
    return str(path)


def _row(person: str, household: str, address: tuple, **others: str) -> dict:
    return {"Population_No": person, "Household_No": household, **dict(zip(ADDRESS, address)), **others}


def test_only_households_at_new_addresses_are_added(spark, tmp_path):
    known, new = ("1", "10", "01", "02", "03", "12/3"), ("1", "10", "01", "02", "03", "12/4")
    master = [_row("m1", "h", ("1", "10.0", " 1", "2", "3.9", " 12/3 "), IDEN="1", FirstName=' "A, b"\nc ', DataSources="1"),
              _row("m2", "h", ("1", "junk", "", " ", "123", ""), IDEN="2", LastName="NA", Note="x")]
    for row in master:
        row.pop("Note", None)
    survey = [
        _row("s1", "same", known), _row("s2", "same", new),  # its lowest address is the known one
        _row("s3", "new", ("1", "10", "1", "2", "3", "=\"12/4\"")), _row("s4", "new", ("2", "10", "1", "2", "3", "5"), FirstName="null"),
        _row("s5", "", new), _row("s6", "", ("", "", "", "", "", "")),  # rows without a household form one
        _row("s7", "bad", ("1", "ten", "1", "x", "3", "1")), _row("s8", "bad", ("1", "11", "1", "1", "3", "1")),
    ]
    broken = "s9,too,short\n"
    combined = combine_survey_files(
        spark, _write(tmp_path / "master.csv", MASTER_COLUMNS[::-1], master), _write(tmp_path / "survey.csv", SURVEY_COLUMNS, survey, broken),
        f"{tmp_path}/combined", f"{tmp_path}/set_aside")
    rows = {r.Population_No: r for r in combined.collect()}
    assert combined.columns == MASTER_COLUMNS
    assert sorted(rows) == ["m1", "m2", "s3", "s4", "s5", "s6", "s8"]
    assert tuple(rows["m1"][c] for c in ADDRESS) == known
    assert tuple(rows["m2"][c] for c in ADDRESS) == ("1", "junk", "", "", "123", "")
    assert (rows["m1"].FirstName, rows["m2"].LastName, rows["s4"].FirstName) == (' "A, b"\nc ', "NA", "null")
    assert tuple(rows["s3"][c] for c in ADDRESS) == new
    assert {(rows[k].DataSources, rows[k].IDEN) for k in ("s3", "s4", "s5", "s6", "s8")} == {("4", "")}

    aside = read_text_csv(spark, f"{tmp_path}/set_aside", ["Population_No", "ProvCode", "reason", "record"]).collect()
    assert sorted(tuple(r) for r in aside) == [("s7", "ten", "not a number: ProvCode, SubDistCode", ""),
                                               ("s9", "", "wrong number of fields", broken.strip())]

    for path in glob.glob(f"{tmp_path}/combined/part-*"):
        with open(path, "rb") as handle:
            assert handle.read(3) == b"\xef\xbb\xbf"
