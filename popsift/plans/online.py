"""Online self-response: matching against the field master and name decryption."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.functions.cipher import decrypt_or_blank, decrypt_text, derive_key_material, with_key_material
from popsift.functions.text import is_empty, normalize_code
from popsift.plans.dedup import ONLINE_RULES, kept_rows, with_parsed_times
from popsift.presets import ONLINE_PERSON_KEY
from popsift.session import cut_lineage
from popsift.sources import sinks
from popsift.sources.ledger import record_run
from popsift.sources.tables import read_table

# Secrets of the bundled sample tables. Production runs name their own in the
# Spark settings below, so no real secret lives in code.
NAME_SECRET_SETTING = "spark.popsift.nameSecret"
NAME_IV_SECRET_SETTING = "spark.popsift.nameIvSecret"
SAMPLE_NAME_SECRET = "note-key"
SAMPLE_NAME_IV_SECRET = "note-iv"


def name_key_material(spark: SparkSession) -> tuple[bytes, bytes]:
    """AES key and IV for the name columns, derived on the driver."""
    secret = spark.conf.get(NAME_SECRET_SETTING, None) or SAMPLE_NAME_SECRET
    iv_secret = spark.conf.get(NAME_IV_SECRET_SETTING, None) or SAMPLE_NAME_IV_SECRET
    return derive_key_material(secret, iv_secret)


def online_with_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online responses with the name key in columns, see :func:`with_key_material`."""
    return with_key_material(read_table(spark, base_dir, "online_response"), *name_key_material(spark))


def person_key(columns=ONLINE_PERSON_KEY, names: dict[str, Column] | None = None) -> list[Column]:
    """The person key with null read as ''; ``names`` replaces some columns by expressions."""
    names = names or {}
    return [F.coalesce(names.get(c, F.col(c)), F.lit("")).alias(c) for c in columns]


def master_person_keys(master: DataFrame) -> DataFrame:
    """Distinct person keys of the master (deduplicated before any join, so a
    key shared by many master rows is one row)."""
    return master.select(*person_key()).distinct()


def new_persons(online: DataFrame, master: DataFrame) -> DataFrame:
    """Online rows whose person key matches no master row; repeats stay."""
    keyed = online.withColumns({f"_k_{c}": col for c, col in zip(ONLINE_PERSON_KEY, person_key())})
    keys = master_person_keys(master).select(*[F.col(c).alias(f"_k_{c}") for c in ONLINE_PERSON_KEY])
    return keyed.join(keys, [f"_k_{c}" for c in ONLINE_PERSON_KEY], "left_anti").drop(
        *[f"_k_{c}" for c in ONLINE_PERSON_KEY])


def reconcile_online(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online persons absent from the field master, to be added as a separate table."""
    online = read_table(spark, base_dir, "online_response")
    master = read_table(spark, base_dir, "master_record")
    return new_persons(online, master).select("IDEN", "ProvCode", "FirstName", "LastName")


def run_reconcile_online(spark: SparkSession, base_dir: str, target: str, ledger: str | None = None) -> DataFrame:
    """Append online additions for provinces the additions table lacks."""
    started = time.monotonic()
    online = read_table(spark, base_dir, "online_response")
    master = read_table(spark, base_dir, "master_record")
    written = sinks.append_if_absent(new_persons(online, master), target)
    if ledger:
        record_run(spark, ledger, "reconcile_online", {"read": online, "reference": master, "written": written}, started)
    return written


def decrypted_names(online: DataFrame) -> DataFrame:
    """Fills the plain-text companions of the names; ``online`` has the key columns, which go."""
    key, iv = F.col("_key"), F.col("_iv")
    return online.withColumns({"FirstName_D": decrypt_or_blank("FirstName", key, iv),
                               "LastName_D": decrypt_or_blank("LastName", key, iv)}).drop("_key", "_iv")


def decrypt_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online first and last names decrypted into their plain-text companions."""
    return decrypted_names(online_with_key(spark, base_dir)).select("IDEN", "FirstName_D", "LastName_D")


def apply_decrypted_names(spark: SparkSession, base_dir: str, target: str, ledger: str | None = None) -> DataFrame:
    """Write a new snapshot of the online table with only the two name companions updated."""
    started = time.monotonic()
    online = read_table(spark, base_dir, "online_response")
    updated = decrypted_names(online_with_key(spark, base_dir)).select(*online.columns)
    updated.write.mode("errorifexists").partitionBy("ProvCode").parquet(target)
    if ledger:
        record_run(spark, ledger, "decrypt_names", {"read": online, "written": updated}, started)
    return updated


def _processed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Online rows left by deduplication on plain names, and those of persons the master lacks."""
    key, iv = F.col("_key"), F.col("_iv")
    rows = with_parsed_times(online_with_key(spark, base_dir))
    names = {c: F.coalesce(F.nullif(decrypt_text(c, key, iv), F.lit("")), F.col(c)) for c in ("FirstName", "LastName")}
    plain = rows.withColumns(names).drop("_key", "_iv")
    online = read_table(spark, base_dir, "online_response")
    kept = cut_lineage(kept_rows(plain, ONLINE_RULES).select(*online.columns))
    master = read_table(spark, base_dir, "master_record")
    return kept, new_persons(kept, master.withColumn("BuildingType", normalize_code("BuildingType", 2)))


def process_online_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additional persons from raw online responses: names decrypted, repeated households removed,
    persons of the master left out. Names that do not decrypt stay as stored."""
    return _processed(spark, base_dir)[1].select(
        "IDEN", "EA_Code_15", "ProvCode", "Household_No", "Population_No", "BuildingType", "Residing", "FirstName", "LastName")


def run_process_online_survey(spark: SparkSession, base_dir: str, target: str, ledger: str) -> DataFrame:
    """Append those persons to the additions table for provinces it lacks."""
    started = time.monotonic()
    kept, new = _processed(spark, base_dir)
    written = sinks.append_if_absent(new, target)
    record_run(spark, ledger, "process_online_survey",
               {"read": read_table(spark, base_dir, "online_response"), "kept": kept, "new": written}, started)
    return written


def decrypt_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: online first names that are blank, decrypt, or fail to decrypt."""
    key, iv = F.col("_key"), F.col("_iv")
    online = online_with_key(spark, base_dir)
    blank = is_empty("FirstName")
    plain = decrypt_text("FirstName", key, iv)
    return online.groupBy("ProvCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & plain.isNotNull()).alias("decrypted"),
        F.count_if(~blank & plain.isNull()).alias("failed"))


def online_field_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: online persons matching the master by stored and by decrypted names."""
    key, iv = F.col("_key"), F.col("_iv")
    online = online_with_key(spark, base_dir)
    master = read_table(spark, base_dir, "master_record")
    keys = master_person_keys(master)
    plain = {c: F.coalesce(decrypt_text(c, key, iv), F.col(c)) for c in ("FirstName", "LastName")}
    stored = [F.col(c).alias("s_" + c) for c in ONLINE_PERSON_KEY]
    keyed = online.select("ProvCode",
                          *[col.alias("s_" + c) for c, col in zip(ONLINE_PERSON_KEY, person_key())],
                          *[col.alias("d_" + c) for c, col in zip(ONLINE_PERSON_KEY, person_key(names=plain))])
    # Master keys are distinct, so each left join matches at most one row.
    by_stored = keys.select(*stored, F.lit(True).alias("_stored"))
    by_plain = keys.select(*[F.col(c).alias("d_" + c) for c in ONLINE_PERSON_KEY], F.lit(True).alias("_plain"))
    flagged = (keyed.join(by_stored, ["s_" + c for c in ONLINE_PERSON_KEY], "left")
               .join(by_plain, ["d_" + c for c in ONLINE_PERSON_KEY], "left"))
    return flagged.groupBy("ProvCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_stored").isNotNull()).alias("matched_stored"),
        F.count_if(F.col("_plain").isNotNull()).alias("matched_decrypted"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

def _reconcile_sql() -> str:
    match = " AND ".join(f"coalesce(m.{c}, '') = coalesce(o.{c}, '')" for c in ONLINE_PERSON_KEY)
    return f"""
SELECT o.IDEN, o.ProvCode, o.FirstName, o.LastName FROM online_response o
WHERE NOT EXISTS (SELECT 1 FROM master_record m WHERE {match})"""


RECONCILE_ONLINE_SQL = _reconcile_sql()
