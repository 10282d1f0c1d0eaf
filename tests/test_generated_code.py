"""Steps over wide master rows: the JVM never compiles methods over 8,000 bytes, so long generated code runs many times slower."""

from __future__ import annotations

import re

from popsift.functions.text import pad_integer
from popsift.operators.dedup import prepare_rows
from popsift.schema import MASTER_RECORD


def test_generated_code_can_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([], MASTER_RECORD).write.parquet(f"{tmp_path}/master")
    prepare_rows(spark.read.schema(MASTER_RECORD).parquet(f"{tmp_path}/master")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_padded_integers(spark):
    numbers = [0, 7, 12, 123, -5, -12, -2 ** 63, 2 ** 63 - 1, None]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert [r[0] for r in df.select(pad_integer(df.n, 3)).collect()] == [
        "000", "007", "012", "123", "-05", "-12", "-9223372036854775808", "9223372036854775807", None]
    assert [r[0] for r in df.select(pad_integer(df.n, 2)).collect()][4] == "-5"
