"""Column expressions against plain Python statements of the same rules."""

from __future__ import annotations

from popsift.functions.text import blank_to_null, is_blank, normalize_code, parse_integer
from popsift.presets import BLANK_TOKENS

ODD_TEXT = [None, "", " ", "\t", "nan", " nan ", "\tNaN\n", "None", " None ", "none", "NAN",
            "nan nan", "x", " x ", "0", "00", "5", " 10", "10.0", "-3.7", "1e2", "abc", "٣", "nanx"]


def _python_blank(v):
    return v is None or v.strip() in BLANK_TOKENS


def test_blank_tokens_follow_python_strip(spark):
    df = spark.createDataFrame([(v,) for v in ODD_TEXT], "v string")
    got = df.select("v", is_blank("v").alias("blank"), blank_to_null("v").alias("kept")).collect()
    for row in got:
        assert row.blank == _python_blank(row.v), row.v
        assert row.kept == (None if _python_blank(row.v) else row.v)


def test_codes_parse_truncate_and_pad(spark):
    df = spark.createDataFrame([(v,) for v in ODD_TEXT], "v string")
    rows = df.select("v", parse_integer("v").alias("n"), normalize_code("v", 2).alias("keep"),
                     normalize_code("v", 2, on_invalid="zero").alias("zero")).collect()
    by_value = {r.v: r for r in rows}
    assert by_value["5"].keep == "05" and by_value[" 10"].keep == "10" and by_value["10.0"].keep == "10"
    assert by_value["-3.7"].n == -3 and by_value["1e2"].n == 100
    assert by_value["abc"].keep == "abc" and by_value["abc"].zero == "00"
    assert by_value[None].keep is None and by_value[None].zero == "00"
    assert by_value["nan"].n is None
