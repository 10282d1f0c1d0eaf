"""Exchange with survey teams as CSV files: households the master lacks, added to one combined file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.functions.text import is_bad_code, normalize_code, strip_ws
from popsift.presets import SOURCE_SURVEY, SURVEY_CODE_WIDTHS, SURVEY_KEY
from popsift.schema import MASTER_RECORD, TABLES
from popsift.session import cut_lineage
from popsift.sources.sinks import export_csv
from popsift.sources.tables import read_text_csv

MASTER_COLUMNS = MASTER_RECORD.names
SURVEY_COLUMNS = TABLES["supp_survey"].names
AS_TEXT = ["HouseNumber"]  # spreadsheets would turn 12/3 into a date


def clean_address(df: DataFrame) -> DataFrame:
    """Geography codes padded to their width where they are numbers, blank ones as ``''``; house numbers trimmed."""
    codes = {c: normalize_code(c, w, on_invalid="blank") for c, w in SURVEY_CODE_WIDTHS.items()}
    return df.withColumns({**codes, "HouseNumber": strip_ws("HouseNumber")})


def with_reason(survey: DataFrame, faulty: str) -> DataFrame:
    """Adds ``reason``: why a survey row cannot be used (fields missing or too many, or the codes that are no numbers), else null."""
    bad = F.concat_ws(", ", *[F.when(is_bad_code(c), F.lit(c)) for c in SURVEY_CODE_WIDTHS])
    return survey.withColumn("reason", F.when(F.col(faulty).isNotNull(), F.lit("wrong number of fields"))
                             .when(bad != "", F.concat(F.lit("not a number: "), bad)))


def households_to_add(survey: DataFrame, master: DataFrame) -> DataFrame:
    """Survey rows of households whose address no master row has.

    A household is the rows that share ``Household_No`` (``''`` is one household); its address is the lowest of its rows' addresses.
    """
    address = [F.col(f"_address.{c}").alias(c) for c in SURVEY_KEY]
    households = survey.groupBy("Household_No").agg(F.min(F.struct(*SURVEY_KEY)).alias("_address"))
    new = households.select("Household_No", *address).join(master.select(*SURVEY_KEY).distinct(), list(SURVEY_KEY), "left_anti")
    return survey.join(new.select("Household_No"), ["Household_No"], "left_semi")


def combine_survey_files(spark: SparkSession, master_csv: str, survey_csv: str, combined_csv: str, set_aside_csv: str) -> DataFrame:
    """Add the survey households that the master file lacks, and write all rows as one CSV table.

    The combined table has all 54 master columns, UTF-8 with a byte-order mark and a header in every file, and house numbers
    wrapped so that spreadsheets keep them as text. Added rows have lineage code 4 and no ``IDEN`` yet. Survey rows that
    cannot be used go to ``set_aside_csv`` as they came, with the reason and, for broken records, the record.
    Both targets must be new. Returns the combined table as read back from its files.
    """
    master = clean_address(read_text_csv(spark, master_csv, MASTER_COLUMNS, wrapped=AS_TEXT))
    survey = cut_lineage(with_reason(read_text_csv(spark, survey_csv, SURVEY_COLUMNS, wrapped=AS_TEXT, faulty="record"), "record"))
    export_csv(survey.where(F.col("reason").isNotNull()), set_aside_csv, AS_TEXT, partition=None)
    added = households_to_add(clean_address(survey.where(F.col("reason").isNull())), master)
    added = added.withColumns({"DataSources": F.lit(SOURCE_SURVEY), "IDEN": F.lit("")})
    added = added.select(*[F.col(c) if c in added.columns else F.lit("").alias(c) for c in MASTER_COLUMNS])
    export_csv(master.unionByName(added), combined_csv, AS_TEXT, partition=None)
    return read_text_csv(spark, combined_csv, MASTER_COLUMNS, wrapped=AS_TEXT)
