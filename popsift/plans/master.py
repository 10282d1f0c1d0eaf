"""Building the master table from field enumeration, and its audits.

Each public job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame; ``run_build_master`` also writes
the master and its run ledger.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popsift.functions.text import is_empty
from popsift.functions.times import minutes_between
from popsift.operators import field as fo
from popsift.operators.ids import assign_scrambled_ids, positions
from popsift.presets import OUTPUT_ORDER, WINDOW_END
from popsift.schema import MASTER_RECORD
from popsift.session import cut_lineage
from popsift.sources import sinks
from popsift.sources.ledger import read_ledger, record_run
from popsift.sources.tables import read_table

MASTER_COLUMNS = [f.name for f in MASTER_RECORD.fields]
ID_ORDER = ["Building_No", "Household_No", "HouseholdMemberNumber", "Population_No"]


def _field_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name)
            for name in ("census_building", "census_household", "census_person", "ea_control", "prov_labels")}


def active_field(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (fo.filter_active(t["census_building"], require_assignment=True),
            fo.filter_active(t["census_household"]),
            fo.filter_active(t["census_person"]))


def flatten_active(t: dict[str, DataFrame]) -> DataFrame:
    return fo.flatten_hierarchy(*active_field(t))


def repaired_rows(flat: DataFrame, control: DataFrame, labels: DataFrame) -> DataFrame:
    """Approved-area rows with repaired labels and geography and their lineage code.

    Every step reads building, household or area columns only, so it gives the
    same result on building-household units as on their flattened person rows.
    """
    areas = fo.approved_areas(control)
    rows = fo.attach_areas(flat, areas, how="inner")
    rows = fo.repair_labels(rows, labels, keys=["ProvCode"])
    rows = fo.force_municipal_village(rows)
    rows = fo.backfill_from_areas(rows)
    rows = fo.clean_master_text(rows)
    return rows.withColumn("DataSources", fo.tag_source("Household_CrtdByName"))


def master_rows(flat: DataFrame, control: DataFrame, labels: DataFrame, id_order: list | None = None) -> DataFrame:
    """Approved-area rows with repaired geography, lineage and ids, in master layout.

    Ids only need to be unique within their area, so by default rows are
    numbered without a global sort; ``id_order`` (for example ``ID_ORDER``)
    numbers them in that order instead, so reruns give the same ids.
    """
    rows = repaired_rows(flat, control, labels).select(*[c for c in MASTER_COLUMNS if c != "IDEN"])
    return assign_scrambled_ids(rows, "EA_Code_15", id_order).select(*MASTER_COLUMNS)


def by_approval(t: dict[str, DataFrame], approved: bool) -> DataFrame:
    """Field buildings in areas that their province approved, or all others."""
    areas = fo.approved_areas(t["ea_control"], columns=["ApproveStatusProv"]).select(F.col("EA_CODE_15").alias("EA_Code_15"))
    return t["census_building"].join(areas, ["EA_Code_15"], "left_semi" if approved else "left_anti").select(
        *t["census_building"].columns)


def build_master_frame(t: dict[str, DataFrame]) -> DataFrame:
    # Other buildings go first, so that their households and persons are never joined.
    flat = flatten_active(t | {"census_building": by_approval(t, True)})
    return master_rows(flat, t["ea_control"], t["prov_labels"])


# --- jobs -------------------------------------------------------------------

def active_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field buildings that are active, supervisor-accepted and assigned."""
    b = read_table(spark, base_dir, "census_building")
    return fo.filter_active(b, require_assignment=True).select(
        "Building_No", "EA_Code_15", "ProvCode", "ApproveStatusSupCode", "AssignDetailId")


def flatten_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active buildings, households and persons as one row per person or empty unit."""
    return flatten_active(_field_tables(spark, base_dir)).select(
        "Building_No", "Household_No", "Population_No", "ProvCode", "HouseholdMemberNumber", "FirstName")


def approved_area_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings with their area's attributes, kept only in areas the province approved."""
    b = read_table(spark, base_dir, "census_building")
    control = read_table(spark, base_dir, "ea_control")
    areas = fo.approved_areas(control, columns=["EA_No", "MunTaoCode", "ApproveDateProv", "ApproveStatusProv"])
    return fo.attach_areas(b, areas, how="inner").select(
        "Building_No", "EA_Code_15", "EA_No", "MunTaoCode", "ApproveDateProv")


def province_label_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building province and region labels that disagree with the label table."""
    b = read_table(spark, base_dir, "census_building")
    labels = read_table(spark, base_dir, "prov_labels")
    out = fo.label_mismatches(b, labels)
    return out.select("ProvCode", "RegCode", F.col("ProvName").alias("found_prov_name"),
                      F.col("RegName").alias("found_reg_name"),
                      F.col("expected_ProvName").alias("expected_prov_name"),
                      F.col("expected_RegName").alias("expected_reg_name"), "rows")


def repair_province_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building labels overwritten from the label table where the code pair is known."""
    b = read_table(spark, base_dir, "census_building")
    labels = read_table(spark, base_dir, "prov_labels")
    return fo.repair_labels(b, labels).select("Building_No", "RegCode", "ProvCode", "ProvName", "RegName")


def backfill_area_village(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank area codes and short village codes filled from area control."""
    b = read_table(spark, base_dir, "census_building")
    control = read_table(spark, base_dir, "ea_control")
    areas = fo.unique_areas(control, columns=["AreaCode", "VillCode", "VillName"])
    rows = fo.attach_areas(fo.force_municipal_village(b), areas, how="left")
    return fo.backfill_from_areas(rows).select("Building_No", "AreaCode", "VilCode", "VilName")


def clean_location_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed location text, capital district names without their prefix."""
    b = read_table(spark, base_dir, "census_building")
    return fo.clean_location_text(b).select("Building_No", *fo.LOCATION_TEXT)


def assign_master_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened field rows with unique area-code-plus-scrambled-digit identifiers."""
    flat = flatten_active(_field_tables(spark, base_dir))
    return assign_scrambled_ids(flat.select("EA_Code_15", *ID_ORDER), "EA_Code_15", ID_ORDER).select(
        "IDEN", "EA_Code_15", "Building_No", "Household_No", "Population_No")


def build_master_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide master: approved field rows with repaired geography, lineage and ids."""
    return build_master_frame(_field_tables(spark, base_dir))


def build_stages(t: dict[str, DataFrame], written: DataFrame) -> dict[str, DataFrame]:
    """The rows at each stage of a master build that wrote ``written``, with their ``ProvCode``.

    Approved rows are all written, so only what lies outside the approved areas is flattened for the counts.
    """
    b, h, p = active_field(t)
    others = fo.filter_active(by_approval(t, False), require_assignment=True)
    left_out = fo.flatten_hierarchy(others.select("Building_No", "ProvCode"), h.select("Building_No", "Household_No"),
                                    p.select("Building_No", "Household_No", "Population_No"))
    flattened = written.select("ProvCode").unionByName(left_out.select("ProvCode"))
    return {"buildings": b, "households": h, "persons": p, "flattened": flattened, "approved": written, "written": written}


def run_build_master(spark: SparkSession, base_dir: str, target: str, ledger: str) -> DataFrame:
    """Build the master, append provinces the target lacks, and record the run ledger.

    Only provinces that the target lacks are built at all. Returns the ledger rows of this run;
    the counts of provinces loaded earlier stay on record.
    """
    started = time.monotonic()
    loaded = cut_lineage(sinks.provinces_present(sinks.read_target(spark, target, MASTER_RECORD)))
    t = _field_tables(spark, base_dir)
    t["census_building"] = sinks.rows_for_new_provinces(t["census_building"], loaded)
    if fo.filter_active(t["census_building"], require_assignment=True).isEmpty():
        return read_ledger(spark, ledger).limit(0)
    sinks.append_if_absent(build_master_frame(t), target)
    # Counted from the files, where the province is a folder name.
    stages = build_stages(t, sinks.read_target(spark, target, MASTER_RECORD))
    stages = {stage: sinks.rows_for_new_provinces(rows, loaded) for stage, rows in stages.items()}
    return record_run(spark, ledger, "build_master", stages, started)


def stage_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ledger of one master build into a fresh target: rows per province and stage."""
    from popsift.session import fresh_path
    return run_build_master(spark, base_dir, fresh_path(spark, "master"), fresh_path(spark, "ledger")).select(
        "ProvCode", "stage", "rows", "elapsed_seconds")


def append_new_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Built master rows of the provinces the existing master does not hold yet."""
    t = _field_tables(spark, base_dir)
    master = read_table(spark, base_dir, "master_record")
    t["census_building"] = sinks.rows_for_new_provinces(t["census_building"], master)
    return build_master_frame(t).select(
        "ProvCode", "Building_No", "Household_No", "Population_No")


def id_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifier lengths in the master and how many rows share an identifier."""
    master = read_table(spark, base_dir, "master_record")
    per_id = master.groupBy("IDEN").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy(F.length("IDEN").cast("int").alias("id_length"))
            .agg(F.sum("n").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated")))


def missing_timestamp_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing interview timestamps per master column."""
    master = read_table(spark, base_dir, "master_record")
    cols = ["Population_CrtdDateStart", "Population_CrtdDateEnd"]
    agg = master.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"), F.col(c).alias("missing"))
        for c in cols])).alias("x")).select("x.*")


def master_output_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each master row's 1-based position in the canonical publishing order."""
    master = read_table(spark, base_dir, "master_record")
    order = [F.col(c).asc_nulls_last() for c in (*OUTPUT_ORDER, "IDEN")]
    ranked = positions(master.select("IDEN", *OUTPUT_ORDER), [], order)
    return ranked.select("IDEN", "position")


def enumeration_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area: field buildings, households and persons counted, and approval state."""
    b = read_table(spark, base_dir, "census_building").where(F.col("EA_Code_15").isNotNull())
    h = read_table(spark, base_dir, "census_household")
    p = read_table(spark, base_dir, "census_person")
    control = read_table(spark, base_dir, "ea_control")
    persons = p.groupBy("Building_No", "Household_No").agg(F.count(F.lit(1)).alias("persons"))
    households = (h.select("Building_No", "Household_No")
                  .join(persons, ["Building_No", "Household_No"], "left")
                  .groupBy("Building_No")
                  .agg(F.count(F.lit(1)).alias("households"), F.sum("persons").alias("persons")))
    per_area = (b.select("Building_No", "EA_Code_15")
                .join(households, ["Building_No"], "left")
                .groupBy("EA_Code_15")
                .agg(F.count(F.lit(1)).alias("buildings"),
                     F.coalesce(F.sum("households"), F.lit(0)).alias("households"),
                     F.coalesce(F.sum("persons"), F.lit(0)).alias("persons")))
    approved = fo.approved_areas(control, columns=["ApproveStatusProv"]).select(
        F.col("EA_CODE_15").alias("EA_Code_15"), F.lit(True).alias("_approved"))
    return (per_area.join(approved, ["EA_Code_15"], "left")
            .select("EA_Code_15", "buildings", "households", "persons",
                    F.coalesce(F.col("_approved"), F.lit(False)).alias("approved")))


def quarantine_reasons(person: DataFrame, household: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per (person row, failed check): orphan, bad_province, late, repeat."""
    keys = household.select("Household_No", "Building_No").where(~is_empty("Household_No")).distinct()
    known = keys.withColumn("_known", F.lit(True))
    provinces = F.broadcast(labels.select("ProvCode").distinct().withColumn("_prov_ok", F.lit(True)))
    checked = (person.join(known, ["Household_No", "Building_No"], "left")
               .join(provinces, ["ProvCode"], "left"))
    late = F.coalesce(F.col("CrtdDateStart") >= F.lit(WINDOW_END).cast("timestamp_ntz"), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(is_empty("Household_No") | F.col("_known").isNull(), F.lit("orphan")),
        F.when(F.col("_prov_ok").isNull(), F.lit("bad_province")),
        F.when(late, F.lit("late"))))
    flagged = checked.select("Population_No", "ProvCode", F.explode(reasons).alias("reason"))
    copies = person.groupBy(*person.columns).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    repeats = copies.select("Population_No", "ProvCode",
                            F.explode(F.array_repeat(F.lit("repeat"), (F.col("_copies") - 1).cast("int")))
                            .alias("reason"))
    return flagged.unionByName(repeats)


def field_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field person rows that cannot be loaded, once per reason."""
    p = read_table(spark, base_dir, "census_person")
    h = read_table(spark, base_dir, "census_household")
    labels = read_table(spark, base_dir, "prov_labels")
    return quarantine_reasons(p, h, labels)


def split_quarantine(spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write loadable person rows and quarantined ones (with reasons) side by side."""
    p = read_table(spark, base_dir, "census_person")
    h = read_table(spark, base_dir, "census_household")
    labels = read_table(spark, base_dir, "prov_labels")
    bad = quarantine_reasons(p, h, labels)
    bad.write.mode("errorifexists").partitionBy("reason").parquet(quarantine_path)
    failing = bad.where(F.col("reason") != "repeat").select("Population_No").distinct()
    clean = p.join(failing, ["Population_No"], "left_anti").dropDuplicates()
    clean.write.mode("errorifexists").partitionBy("ProvCode").parquet(clean_path)


def interview_minutes(person: DataFrame) -> DataFrame:
    return person.withColumn("minutes", minutes_between("CrtdDateStart", "CrtdDateEnd"))


def interviewer_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per interviewer: rows recorded, timed rows and the lower median interview length."""
    p = interview_minutes(read_table(spark, base_dir, "census_person").where(F.col("CrtdByCode").isNotNull()))
    totals = p.groupBy("CrtdByCode").agg(F.count(F.lit(1)).alias("persons"),
                                         F.count("minutes").alias("timed"))
    lengths = (p.where(F.col("minutes").isNotNull()).groupBy("CrtdByCode", "minutes")
               .agg(F.count(F.lit(1)).alias("n")))
    up_to = F.sum("n").over(Window.partitionBy("CrtdByCode").orderBy("minutes"))
    median = (lengths.withColumn("_up_to", up_to).join(totals.select("CrtdByCode", "timed"), ["CrtdByCode"], "inner")
              .where(F.col("_up_to") >= F.ceil(F.col("timed") / 2))
              .groupBy("CrtdByCode").agg(F.min("minutes").alias("median_minutes")))
    return totals.join(median, ["CrtdByCode"], "left").select("CrtdByCode", "persons", "timed", "median_minutes")


def approx_distinct_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct (first name, last name, birth year) per province (HyperLogLog++)."""
    p = read_table(spark, base_dir, "census_person")
    identity = F.struct("FirstName", "LastName", "YearOfBirth")
    return p.groupBy("ProvCode").agg(F.approx_count_distinct(identity, 0.01).alias("persons"))


def approx_interview_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of interview minutes per province (mergeable quantile sketch)."""
    p = interview_minutes(read_table(spark, base_dir, "census_person")).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.25, 0.5, 0.75], 10000)
    return (p.groupBy("ProvCode").agg(q.alias("q"))
            .select("ProvCode", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))



# --- reference SQL (DuckDB, over views named like the tables) ------------------

_ACTIVE = "IsActive = 1 AND ApproveStatusSupCode IN ('W', '')"
_UNIQUE_AREAS = ("SELECT EA_CODE_15, any_value(EA_No) AS EA_No, any_value(MunTaoCode) AS MunTaoCode, "
                 "any_value(ApproveDateProv) AS ApproveDateProv, any_value(ApproveStatusProv) AS ApproveStatusProv, "
                 "any_value(AreaCode) AS AreaCode, any_value(VillCode) AS VillCode, any_value(VillName) AS VillName "
                 "FROM ea_control GROUP BY EA_CODE_15 HAVING count(*) = 1")

ACTIVE_BUILDINGS_SQL = f"""
SELECT Building_No, EA_Code_15, ProvCode, ApproveStatusSupCode, AssignDetailId
FROM census_building WHERE {_ACTIVE} AND AssignDetailId IS NOT NULL
"""

FLATTEN_CENSUS_SQL = f"""
WITH b AS (SELECT * FROM census_building WHERE {_ACTIVE} AND AssignDetailId IS NOT NULL),
h AS (SELECT * FROM census_household WHERE {_ACTIVE} AND Building_No <> ''),
p AS (SELECT * FROM census_person WHERE {_ACTIVE} AND Building_No <> '' AND Household_No <> '')
SELECT b.Building_No, h.Household_No, p.Population_No, b.ProvCode, p.HouseholdMemberNumber, p.FirstName
FROM b LEFT JOIN h ON b.Building_No = h.Building_No
LEFT JOIN p ON h.Building_No = p.Building_No AND h.Household_No = p.Household_No
"""

APPROVED_AREA_RECORDS_SQL = f"""
WITH a AS ({_UNIQUE_AREAS})
SELECT b.Building_No, b.EA_Code_15, a.EA_No, a.MunTaoCode, a.ApproveDateProv
FROM census_building b JOIN a ON b.EA_Code_15 = a.EA_CODE_15 WHERE a.ApproveStatusProv = 'Y'
"""

PROVINCE_LABEL_MISMATCHES_SQL = """
SELECT b.ProvCode, b.RegCode, b.ProvName AS found_prov_name, b.RegName AS found_reg_name,
       l.ProvName AS expected_prov_name, l.RegName AS expected_reg_name, count(*) AS rows
FROM census_building b JOIN prov_labels l ON b.ProvCode = l.ProvCode AND b.RegCode = l.RegCode
WHERE b.ProvName IS DISTINCT FROM l.ProvName OR b.RegName IS DISTINCT FROM l.RegName
GROUP BY ALL
"""

REPAIR_PROVINCE_LABELS_SQL = """
SELECT b.Building_No, b.RegCode, b.ProvCode,
       CASE WHEN l.ProvCode IS NOT NULL THEN l.ProvName ELSE b.ProvName END AS ProvName,
       CASE WHEN l.ProvCode IS NOT NULL THEN l.RegName ELSE b.RegName END AS RegName
FROM census_building b LEFT JOIN prov_labels l ON b.RegCode = l.RegCode AND b.ProvCode = l.ProvCode
"""

BACKFILL_AREA_VILLAGE_SQL = f"""
WITH a AS ({_UNIQUE_AREAS}),
s AS (SELECT *, CASE WHEN AreaCode = '1' THEN '00' ELSE VilCode END AS v1 FROM census_building)
SELECT s.Building_No,
       CASE WHEN s.AreaCode IS NULL OR s.AreaCode = '' THEN a.AreaCode ELSE s.AreaCode END AS AreaCode,
       CASE WHEN s.v1 IS NULL OR length(s.v1) < 2 THEN a.VillCode ELSE s.v1 END AS VilCode,
       CASE WHEN s.v1 IS NULL OR length(s.v1) < 2 THEN a.VillName ELSE s.VilName END AS VilName
FROM s LEFT JOIN a ON s.EA_Code_15 = a.EA_CODE_15
"""


def _clean_location_sql() -> str:
    from popsift.plans.sqltext import strip
    trimmed = ", ".join(f"{strip(c)} AS {c}" for c in fo.LOCATION_TEXT[:-1])
    capital = strip(f"regexp_replace({strip('DistName')}, '^เขต', '')")
    return (f"SELECT Building_No, {trimmed}, CASE WHEN ProvCode = '10' THEN {capital} "
            f"ELSE {strip('DistName')} END AS DistName FROM census_building")


CLEAN_LOCATION_TEXT_SQL = _clean_location_sql()

ID_AUDIT_SQL = """
WITH c AS (SELECT IDEN, count(*) AS n FROM master_record GROUP BY IDEN)
SELECT CAST(length(IDEN) AS INTEGER) AS id_length, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS repeated
FROM c GROUP BY 1
"""

MISSING_TIMESTAMP_COUNTS_SQL = """
SELECT 'Population_CrtdDateStart' AS column_name, count(*) AS rows,
       count(*) - count(Population_CrtdDateStart) AS missing FROM master_record
UNION ALL
SELECT 'Population_CrtdDateEnd', count(*), count(*) - count(Population_CrtdDateEnd) FROM master_record
"""

MASTER_OUTPUT_ORDER_SQL = f"""
SELECT IDEN, row_number() OVER (ORDER BY {', '.join(c + ' NULLS LAST' for c in (*OUTPUT_ORDER, 'IDEN'))}) AS position
FROM master_record
"""

ENUMERATION_PROGRESS_SQL = """
WITH p AS (SELECT Building_No, Household_No, count(*) AS n FROM census_person GROUP BY 1, 2),
h AS (SELECT h.Building_No, count(*) AS households, sum(p.n) AS persons
      FROM census_household h LEFT JOIN p ON h.Building_No = p.Building_No AND h.Household_No = p.Household_No
      GROUP BY 1),
a AS (SELECT EA_CODE_15 FROM ea_control GROUP BY 1 HAVING count(*) = 1 AND any_value(ApproveStatusProv) = 'Y')
SELECT b.EA_Code_15, count(*) AS buildings, coalesce(sum(h.households), 0) AS households,
       coalesce(sum(h.persons), 0) AS persons, bool_or(a.EA_CODE_15 IS NOT NULL) AS approved
FROM census_building b LEFT JOIN h ON b.Building_No = h.Building_No
LEFT JOIN a ON b.EA_Code_15 = a.EA_CODE_15
WHERE b.EA_Code_15 IS NOT NULL GROUP BY b.EA_Code_15
"""


def _quarantine_sql() -> str:
    from popsift.schema import CENSUS_PERSON
    all_columns = ", ".join(f'"{f.name}"' for f in CENSUS_PERSON.fields)
    return f"""
WITH hk AS (SELECT DISTINCT Household_No, Building_No FROM census_household WHERE Household_No <> ''),
lp AS (SELECT DISTINCT ProvCode FROM prov_labels),
r AS (SELECT p.Population_No, p.ProvCode,
             (p.Household_No IS NULL OR p.Household_No = '' OR hk.Household_No IS NULL) AS orphan,
             (lp.ProvCode IS NULL) AS bad, coalesce(p.CrtdDateStart >= TIMESTAMP '{WINDOW_END}', false) AS late
      FROM census_person p
      LEFT JOIN hk ON p.Household_No = hk.Household_No AND p.Building_No = hk.Building_No
      LEFT JOIN lp ON p.ProvCode = lp.ProvCode)
SELECT Population_No, ProvCode, 'orphan' AS reason FROM r WHERE orphan
UNION ALL SELECT Population_No, ProvCode, 'bad_province' FROM r WHERE bad
UNION ALL SELECT Population_No, ProvCode, 'late' FROM r WHERE late
UNION ALL SELECT Population_No, ProvCode, 'repeat' FROM (
  SELECT Population_No, ProvCode, row_number() OVER (PARTITION BY {all_columns}) AS copy FROM census_person)
WHERE copy > 1
"""


FIELD_QUARANTINE_SQL = _quarantine_sql()

INTERVIEWER_WORKLOAD_SQL = """
SELECT CrtdByCode, count(*) AS persons, count(m) AS timed, CAST(quantile_disc(m, 0.5) AS DOUBLE) AS median_minutes
FROM (SELECT CrtdByCode, date_diff('microsecond', CrtdDateStart, CrtdDateEnd) / 60000000.0 AS m
      FROM census_person WHERE CrtdByCode IS NOT NULL)
GROUP BY 1
"""

APPEND_NEW_PROVINCES_SQL = f"""
WITH b AS (SELECT * FROM census_building WHERE {_ACTIVE} AND AssignDetailId IS NOT NULL),
h AS (SELECT * FROM census_household WHERE {_ACTIVE} AND Building_No <> ''),
p AS (SELECT * FROM census_person WHERE {_ACTIVE} AND Building_No <> '' AND Household_No <> ''),
a AS ({_UNIQUE_AREAS})
SELECT b.ProvCode, b.Building_No, h.Household_No, p.Population_No
FROM b LEFT JOIN h ON b.Building_No = h.Building_No
LEFT JOIN p ON h.Building_No = p.Building_No AND h.Household_No = p.Household_No
JOIN a ON b.EA_Code_15 = a.EA_CODE_15
WHERE a.ApproveStatusProv = 'Y' AND b.ProvCode NOT IN (SELECT ProvCode FROM master_record WHERE ProvCode IS NOT NULL)
"""


def _build_master_sql() -> str:
    """Every master column but the id, taken by name from building, household or person."""
    from popsift.plans.sqltext import strip
    from popsift.schema import CENSUS_BUILDING, CENSUS_HOUSEHOLD, CENSUS_PERSON
    short = "(v1 IS NULL OR length(v1) < 2)"
    rules = {
        "ProvName": "CASE WHEN l.ProvCode IS NOT NULL THEN l.ProvName ELSE b.ProvName END",
        "RegName": "CASE WHEN l.ProvCode IS NOT NULL THEN l.RegName ELSE b.RegName END",
        "AreaCode": "CASE WHEN b.AreaCode IS NULL OR b.AreaCode = '' THEN a.AreaCode ELSE b.AreaCode END",
        "VilCode": f"CASE WHEN {short} THEN a.VillCode ELSE v1 END",
        "VilName": f"CASE WHEN {short} THEN a.VillName ELSE b.VilName END",
        "MunTaoCode": "a.MunTaoCode", "EA_No": "a.EA_No", "ApproveStatusProv": "a.ApproveStatusProv",
        "DistName": f"CASE WHEN b.ProvCode = '10' THEN {strip('regexp_replace(' + strip('b.DistName') + ', $$^เขต$$, $$$$)')} "
                    "ELSE b.DistName END",
        "Household_CrtdByCode": "h.CrtdByCode", "Household_CrtdByName": strip("h.CrtdByName"),
        "Population_CrtdDateStart": "p.CrtdDateStart", "Population_CrtdDateEnd": "p.CrtdDateEnd",
        "Household_No": "h.Household_No", "Population_No": "p.Population_No",
        "DataSources": "CASE WHEN contains(h.CrtdByName, 'ประชาชน') THEN '2' ELSE '1' END",
    }
    levels = {"b": CENSUS_BUILDING, "h": CENSUS_HOUSEHOLD, "p": CENSUS_PERSON}
    columns = []
    for name in MASTER_COLUMNS[1:]:
        level = next((alias for alias, schema in levels.items() if name in schema.names), None)
        columns.append(f"{rules.get(name) or f'{level}.{name}'} AS {name}")
    return f"""
WITH b AS (SELECT *, CASE WHEN AreaCode = '1' THEN '00' ELSE VilCode END AS v1 FROM census_building
           WHERE {_ACTIVE} AND AssignDetailId IS NOT NULL),
h AS (SELECT * FROM census_household WHERE {_ACTIVE} AND Building_No <> ''),
p AS (SELECT * FROM census_person WHERE {_ACTIVE} AND Building_No <> '' AND Household_No <> ''),
a AS ({_UNIQUE_AREAS}),
l AS (SELECT ProvCode, any_value(ProvName) AS ProvName, any_value(RegName) AS RegName FROM prov_labels GROUP BY 1)
SELECT {", ".join(columns)}
FROM b LEFT JOIN h ON b.Building_No = h.Building_No
LEFT JOIN p ON h.Building_No = p.Building_No AND h.Household_No = p.Household_No
JOIN a ON b.EA_Code_15 = a.EA_CODE_15 LEFT JOIN l ON b.ProvCode = l.ProvCode
WHERE a.ApproveStatusProv = 'Y'"""


# All columns but IDEN, whose digits are open.
BUILD_MASTER_SQL = _build_master_sql()
