"""Reading text tables and splitting their rows into stable folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """All rows of a text table under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS + "+"), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of words of a text; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most_rows`` rows, else for a merge join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df.hint("merge")
