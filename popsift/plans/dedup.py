"""Household deduplication jobs over the field master and the online responses."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.functions.text import blank_to_null, is_empty, normalize_code
from popsift.functions.times import is_bad_time, parse_time
from popsift.operators import dedup as dd
from popsift.operators.ids import fill_surrogate_ids as fill_ids
from popsift.presets import DEFAULT_BUILDING_CLASS, MASTER_CODE_WIDTHS, OUTPUT_ORDER, QUESTIONS, WINDOW_END
from popsift.schema import MASTER_RECORD
from popsift.session import cut_lineage, fresh_path
from popsift.sources import releases, sinks
from popsift.sources.ledger import record_run
from popsift.sources.tables import read_table

FIELD_RULES = dd.DedupRules()
ONLINE_RULES = dd.DedupRules(null_equals_blank=True, end_column="end_parsed", start_column="start_parsed")
RELEASE_TARGETS = ("survivors", "working_master")
AUDIT_COLUMNS = ["ProvCode", "building_class", "EA_Code_15", "All_POP_Count", "All_HH_Count",
                 "POP_Count", "HH_Count"]


def master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "master_record")


def online(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online responses with their text times parsed."""
    return with_parsed_times(read_table(spark, base_dir, "online_response"))


def with_parsed_times(df: DataFrame) -> DataFrame:
    return df.withColumns({"start_parsed": parse_time("Population_CrtdDateStart"),
                           "end_parsed": parse_time("Population_CrtdDateEnd")})


def kept_rows(df: DataFrame, rules: dd.DedupRules) -> DataFrame:
    """Rows of surviving and non-competing households, with the columns of ``prepare_rows``."""
    rows = dd.deduplicate(df, rules)["rows"]
    return rows.where("kept")


def _funnel(df: DataFrame, rules: dd.DedupRules) -> DataFrame:
    rows = dd.prepare_rows(df, rules)
    candidates = dd.competitors(cut_lineage(dd.household_profiles(rows.where(F.col("Residing") == "1"))))
    return dd.dedup_funnel(candidates)


def _audit(df: DataFrame, rules: dd.DedupRules) -> DataFrame:
    return dd.area_reconciliation(dd.deduplicate(df, rules)["rows"]).select(*AUDIT_COLUMNS)


# --- field master -------------------------------------------------------------

def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master codes as fixed-width zero-padded text; invalid input kept as it is."""
    m = master(spark, base_dir)
    return m.select("IDEN", *[normalize_code(c, w).alias(c) for c, w in MASTER_CODE_WIDTHS.items()])


def building_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows per province and building class."""
    m = master(spark, base_dir)
    cls = dd.building_class(normalize_code("BuildingType", 2))
    return m.groupBy("ProvCode", cls.alias("building_class")).agg(F.count(F.lit(1)).alias("rows"))


def area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct households per area and building class."""
    rows = dd.prepare_rows(master(spark, base_dir))
    return (rows.where(F.col("EA_Code_15").isNotNull())
            .groupBy("ProvCode", "building_class", "EA_Code_15")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("hh_real", "hh_id")).alias("households")))


def fill_surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master ids with blank household and person ids replaced by unique surrogates."""
    m = master(spark, base_dir).select("IDEN", "Household_No", "Population_No")
    return fill_ids(m, ["Household_No", "Population_No"]).select(
        "IDEN", "Household_No_filled", "Population_No_filled")


def blank_tokens_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder answers of residing rows turned into nulls."""
    return blank_answers_to_null(master(spark, base_dir)).select("IDEN", *QUESTIONS)


def blank_answers_to_null(df: DataFrame) -> DataFrame:
    """``df`` with the placeholder answers of its residing rows turned into nulls."""
    residing = F.coalesce(F.col("Residing") == "1", F.lit(False))
    return df.withColumns({q: F.when(residing, blank_to_null(q)).otherwise(F.col(q)) for q in QUESTIONS})


def household_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per household: class, first member's IDEN, answer score and first interview times."""
    profiles = dd.household_profiles(dd.prepare_rows(master(spark, base_dir)))
    return profiles.select("ProvCode", "building_class",
                           F.when(F.col("hh_real"), F.col("hh_id")).alias("Household_No"),
                           "member_iden", "score", "end_time", "start_time")


def survivor_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surviving household of each group of two or more competing duplicates."""
    result = dd.deduplicate(master(spark, base_dir))
    return (result["survivors"].where(F.col("households") >= 2)
            .select("ProvCode", "building_class", "winner_iden", "households"))


def dedup_replacements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of household deduplication: each removed household and its survivor.

    One row per competing household that lost, with its first member's IDEN,
    the surviving household's id and first member's IDEN, and the size of the
    duplicate group. Surrogate households (blank ``Household_No``) show a null id.
    """
    result = dd.deduplicate(master(spark, base_dir))
    out = dd.replacements(result["candidates"], result["survivors"])
    return out.select(
        "ProvCode", "building_class",
        F.when(F.col("hh_real"), F.col("hh_id")).alias("Household_No"),
        F.col("member_iden").alias("removed_iden"),
        F.when(F.col("winner_real"), F.col("winner_id")).alias("survivor_Household_No"),
        F.col("winner_iden").alias("survivor_iden"),
        F.col("households").alias("group_households"))


def surplus_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competing households, distinct keys and surplus records per province and class."""
    return dd.surplus_duplicates(dd.deduplicate(master(spark, base_dir))["candidates"])


def dedup_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows of surviving and non-competing households."""
    return kept_rows(master(spark, base_dir), FIELD_RULES).select(
        "IDEN", "Household_No", "ProvCode", "BuildingType", "Residing")


def dedup_area_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and households per area and class before and after deduplication."""
    return _audit(master(spark, base_dir), FIELD_RULES)


def dedup_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households still duplicated after each elimination rule, per province and class."""
    return _funnel(master(spark, base_dir), FIELD_RULES)


def survivors_for_publishing(df: DataFrame, rules: dd.DedupRules = FIELD_RULES) -> DataFrame:
    """Kept rows in master layout, codes normalised and null text turned into ''."""
    return in_publishing_form(kept_rows(df, rules).select(*df.columns))


def in_publishing_form(rows: DataFrame) -> DataFrame:
    """Null text turned into ''."""
    return rows.fillna("", subset=[f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"])


def publish_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivor rows as they are written to the survivor table, shown by key columns.

    ``survivors_for_publishing`` gives all 54 master columns; ``run_publish_survivors``
    writes them to both targets.
    """
    return survivors_for_publishing(master(spark, base_dir)).select(
        "IDEN", "ProvCode", "Household_No", "BuildingType", "Residing", "FirstName")


def run_publish_survivors(spark: SparkSession, base_dir: str, survivor_target: str,
                          master_target: str) -> dict[str, DataFrame]:
    """Write the survivors to both targets, each guarded per province."""
    return sinks.publish_to_targets(survivors_for_publishing(master(spark, base_dir)),
                                    [survivor_target, master_target])


def run_census_release(spark: SparkSession, base_dir: str, folder: str, ledger: str | None = None) -> DataFrame:
    """Release the deduplicated census under ``folder``: survivor table and working master, in publishing order.

    A province shows up in both at the same moment; a rerun adds nothing. Returns the rows written.
    """
    started = time.monotonic()
    source = master(spark, base_dir)
    survivors = kept_rows(source, FIELD_RULES).select(*source.columns)
    written = releases.publish(survivors, folder, RELEASE_TARGETS, [*OUTPUT_ORDER, "IDEN"], finish=in_publishing_form)
    if ledger:
        record_run(spark, ledger, "census_release", {"read": source, "written": written}, started)
    return written


def census_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a reader of a first release sees: every row of both targets with its position there."""
    folder = fresh_path(spark, "release")
    run_census_release(spark, base_dir, folder, f"{folder}/ledger")
    shown = [releases.read_released(spark, folder, target, MASTER_RECORD).select(
        F.lit(target).alias("target"), "position", "IDEN", "ProvCode") for target in RELEASE_TARGETS]
    return shown[0].unionByName(shown[1])


def run_dedup_households(spark: SparkSession, base_dir: str, survivor_target: str, master_target: str,
                         area_audit: str, funnel: str, ledger: str) -> DataFrame:
    """One deduplication run: survivors to both targets, the area audit, the funnel and the ledger.

    All outputs come from one computation, and each is guarded per province: a rerun, also
    after a stop between two writes, adds what is missing and nothing twice.
    """
    started = time.monotonic()
    source = master(spark, base_dir)
    result = dd.deduplicate(source)
    rows = cut_lineage(result["rows"].select(*source.columns, "building_class", "hh_real", "hh_id", "kept"))
    survivors = in_publishing_form(rows.where("kept").select(*source.columns))
    written = sinks.append_if_absent(survivors, survivor_target)
    sinks.append_if_absent(survivors, master_target)
    sinks.append_if_absent(dd.area_reconciliation(rows).select(*AUDIT_COLUMNS), area_audit)
    sinks.append_if_absent(dd.dedup_funnel(result["candidates"]), funnel)
    record_run(spark, ledger, "dedup_households", {"read": source, "written": written}, started)
    return written


def export_area_audit_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the area audit as spreadsheet CSV (one folder per province) and read it back."""
    from popsift.session import fresh_path
    path = path or fresh_path(spark, "area-audit-csv")
    audit = dedup_area_audit(spark, base_dir)
    as_text = audit.select(*[F.col(c).cast("string").alias(c) for c in AUDIT_COLUMNS])
    sinks.export_csv(as_text, path, text_columns=["EA_Code_15"])
    back = sinks.read_exported_csv(spark, path, AUDIT_COLUMNS, text_columns=["EA_Code_15"])
    counts = AUDIT_COLUMNS[3:]
    return back.select(*AUDIT_COLUMNS[:3], *[F.col(c).cast("long").alias(c) for c in counts])


def population_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated persons per province and sex."""
    kept = kept_rows(master(spark, base_dir), FIELD_RULES).where(~is_empty("Population_No"))
    from popsift.functions.text import strip_ws
    return kept.groupBy("ProvCode", strip_ws("Sex").alias("Sex")).agg(F.count(F.lit(1)).alias("persons"))


def household_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households per province by number of persons."""
    m = master(spark, base_dir).where(~is_empty("Household_No"))
    sizes = m.groupBy("ProvCode", "Household_No").agg(F.count_if(~is_empty("Population_No")).alias("size"))
    return sizes.groupBy("ProvCode", "size").agg(F.count(F.lit(1)).alias("households"))


# --- online responses --------------------------------------------------------------

def parse_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online interview start and end times parsed, with flags for unparsable text."""
    df = read_table(spark, base_dir, "online_response")
    return df.select("IDEN",
                     parse_time("Population_CrtdDateStart").alias("start_time"),
                     parse_time("Population_CrtdDateEnd").alias("end_time"),
                     is_bad_time("Population_CrtdDateStart").alias("bad_start"),
                     is_bad_time("Population_CrtdDateEnd").alias("bad_end"))


def online_late_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online responses that started after the enumeration window closed."""
    df = online(spark, base_dir)
    return (df.where(F.col("start_parsed") >= F.lit(WINDOW_END).cast("timestamp_ntz"))
            .select("IDEN", "ProvCode", F.col("start_parsed").alias("start_time")))


def dedup_online(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online rows of surviving and non-competing households."""
    return kept_rows(online(spark, base_dir), ONLINE_RULES).select(
        "IDEN", "Household_No", "ProvCode", "BuildingType", "Residing")


def dedup_online_area_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online rows and households per area and class before and after deduplication."""
    return _audit(online(spark, base_dir), ONLINE_RULES)


def dedup_online_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online households still duplicated after each elimination rule."""
    return _funnel(online(spark, base_dir), ONLINE_RULES)


def run_dedup_online(spark: SparkSession, base_dir: str, target: str, ledger: str | None = None) -> DataFrame:
    """Append online survivors to the checked table for provinces it lacks."""
    started = time.monotonic()
    raw = read_table(spark, base_dir, "online_response")
    kept = cut_lineage(kept_rows(online(spark, base_dir), ONLINE_RULES).select(*raw.columns))
    written = sinks.append_if_absent(kept, target)
    if ledger:
        record_run(spark, ledger, "dedup_online", {"read": raw, "written": written}, started)
    return written


# --- reference SQL (DuckDB, over views named like the tables) ------------------

def _dedup_sql(table: str, online_rules: bool, residing_only: bool = True) -> str:
    """CTEs rows -> prof -> comp -> ranked -> winners -> losers -> kept for one table."""
    from popsift.plans import sqltext as st
    from popsift.presets import DEDUP_KEY

    if online_rules:
        key = ", ".join(f"{c} := coalesce({st.q(c)}, '')" for c in DEDUP_KEY)
        end, start = st.parse_time("Population_CrtdDateEnd"), st.parse_time("Population_CrtdDateStart")
    else:
        key = ", ".join(f"{c} := {st.q(c)}" for c in DEDUP_KEY)
        end, start = "Population_CrtdDateEnd", "Population_CrtdDateStart"
    order = "mnum NULLS LAST, IDEN"
    group = "ProvCode, building_class, key"
    where = "WHERE res = '1'" if residing_only else ""
    return f"""
rows0 AS (
  SELECT *, {st.norm_code('BuildingType', 2)} AS bt, {st.norm_code('Residing', 1)} AS res,
         NOT {st.is_empty('Household_No')} AS hh_real,
         CASE WHEN {st.is_empty('Household_No')} THEN IDEN ELSE Household_No END AS hh_id,
         {st.parsed_int('HouseholdMemberNumber')} AS mnum, {st.answered()} AS answered,
         {end} AS end_t, {start} AS start_t, struct_pack({key}) AS key
  FROM {table}),
rows1 AS (SELECT *, {st.building_class('bt')} AS building_class FROM rows0),
prof AS (
  SELECT ProvCode, building_class, hh_real, hh_id,
         first(key ORDER BY {order}) AS key, first(IDEN ORDER BY {order}) AS member_iden,
         CAST(sum(answered) AS BIGINT) AS score,
         first(end_t ORDER BY {order}) FILTER (WHERE end_t IS NOT NULL) AS end_time,
         first(start_t ORDER BY {order}) FILTER (WHERE start_t IS NOT NULL) AS start_time
  FROM rows1 {where} GROUP BY ALL),
comp AS (SELECT * FROM prof WHERE score > 0 OR building_class = '{DEFAULT_BUILDING_CLASS}'),
grp AS (
  SELECT *, bool_or(end_time IS NOT NULL) OVER w AS any_end, count(*) OVER w AS households,
         first_value(hh_real) OVER wl AS low_real, first_value(hh_id) OVER wl AS low_id
  FROM comp
  WINDOW w AS (PARTITION BY {group}),
         wl AS (PARTITION BY {group} ORDER BY hh_real, hh_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
ranked AS (
  SELECT *, CASE WHEN end_time IS NOT NULL OR NOT any_end THEN
              rank() OVER (PARTITION BY {group}, (end_time IS NOT NULL OR NOT any_end)
                           ORDER BY score DESC, end_time DESC NULLS LAST, start_time DESC NULLS LAST) END AS rk
  FROM grp),
tops AS (SELECT *, count(*) FILTER (WHERE rk = 1) OVER (PARTITION BY {group}) AS n_top FROM ranked),
winners AS (
  SELECT * FROM tops
  WHERE (n_top = 1 AND rk = 1) OR (n_top > 1 AND hh_real = low_real AND hh_id = low_id)),
losers AS (
  SELECT c.ProvCode, c.building_class, c.hh_real, c.hh_id FROM comp c
  ANTI JOIN winners w ON c.ProvCode = w.ProvCode AND c.building_class = w.building_class
                     AND c.hh_real = w.hh_real AND c.hh_id = w.hh_id),
kept AS (
  SELECT r.*, NOT (r.res IS NOT DISTINCT FROM '1' AND l.hh_id IS NOT NULL) AS is_kept FROM rows1 r
  LEFT JOIN losers l ON r.ProvCode = l.ProvCode AND r.building_class = l.building_class
                    AND r.hh_real = l.hh_real AND r.hh_id = l.hh_id)"""


def _funnel_sql(table: str, online_rules: bool) -> str:
    group = "ProvCode, building_class, key"
    first_order = ("score DESC, end_time IS NULL, end_time DESC, start_time IS NULL, start_time DESC, "
                   "hh_real, hh_id")
    steps = []
    rules = [
        ("max", "score", None, "end_time IS NULL OR score = m"),
        ("max", "end_time", None, "end_time IS NULL OR end_time = m"),
        ("max", "start_time", None, "end_time IS NULL OR start_time = m"),
        ("first", None, "end_time IS NOT NULL", "end_time IS NULL OR is_first"),
        ("max", "score", None, "start_time IS NULL OR score = m"),
        ("max", "start_time", None, "start_time IS NULL OR start_time = m"),
        ("first", None, "start_time IS NOT NULL", "start_time IS NULL OR is_first"),
        ("max", "end_time", None, "end_time IS NOT DISTINCT FROM m"),
        ("max", "score", None, "score = m"),
        ("max", "start_time", None, "start_time IS NOT DISTINCT FROM m"),
        ("first", None, "true", "is_first"),
    ]
    previous = "f0"
    for number, (kind, column, where, keep) in enumerate(rules, start=1):
        alive = "dropped IS NULL"
        if kind == "max":
            stat = (f"SELECT *, max(CASE WHEN {alive} THEN {column} END) OVER (PARTITION BY {group}) AS m, "
                    f"false AS is_first FROM {previous}")
        else:
            cond = f"{alive} AND ({where})"
            stat = (f"SELECT *, NULL AS m, coalesce(hh_real = first_value(CASE WHEN {cond} THEN hh_real END) "
                    f"OVER wf AND hh_id = first_value(CASE WHEN {cond} THEN hh_id END) OVER wf, false) "
                    f"AND {cond} AS is_first FROM {previous} "
                    f"WINDOW wf AS (PARTITION BY {group} ORDER BY ({cond}) DESC, {first_order} "
                    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)")
        steps.append(
            f"f{number} AS (SELECT * EXCLUDE (m, is_first, dropped), CASE WHEN {alive} AND NOT coalesce({keep}, false) "
            f"THEN {number} ELSE dropped END AS dropped FROM ({stat}))")
        previous = f"f{number}"
    counts = ", ".join(f"count(*) FILTER (WHERE dropped IS NULL OR dropped > {s}) AS s{s}" for s in range(12))
    unpivot = " UNION ALL ".join(
        f"SELECT ProvCode, building_class, {s} AS step, greatest(s{s} - 1, 0) AS d FROM per_group"
        for s in range(12))
    return f"""WITH {_dedup_sql(table, online_rules)},
f0 AS (SELECT c.*, CAST(NULL AS INTEGER) AS dropped FROM comp c
       JOIN (SELECT {group} FROM comp GROUP BY ALL HAVING count(*) > 1) USING ({group})),
{', '.join(steps)},
per_group AS (SELECT {group}, {counts} FROM {previous} GROUP BY ALL),
dup AS ({unpivot}),
classes AS (SELECT DISTINCT ProvCode, building_class FROM comp),
steps AS (SELECT * FROM classes CROSS JOIN range(12) AS t(step))
SELECT s.ProvCode, s.building_class, CAST(s.step AS INTEGER) AS step,
       CAST(coalesce(sum(d.d), 0) AS BIGINT) AS Duplicated
FROM steps s LEFT JOIN dup d ON s.ProvCode = d.ProvCode AND s.building_class = d.building_class AND s.step = d.step
GROUP BY 1, 2, 3
"""


def _audit_sql(table: str, online_rules: bool) -> str:
    return f"""WITH {_dedup_sql(table, online_rules)}
SELECT ProvCode, building_class, EA_Code_15, count(*) AS All_POP_Count,
       count(DISTINCT (hh_real, hh_id)) AS All_HH_Count, count(*) FILTER (WHERE is_kept) AS POP_Count,
       count(DISTINCT (hh_real, hh_id)) FILTER (WHERE is_kept) AS HH_Count
FROM kept WHERE EA_Code_15 IS NOT NULL GROUP BY 1, 2, 3
"""


def _kept_sql(table: str, online_rules: bool) -> str:
    return f"""WITH {_dedup_sql(table, online_rules)}
SELECT IDEN, Household_No, ProvCode, bt AS BuildingType, res AS Residing FROM kept WHERE is_kept
"""


def _normalize_codes_sql() -> str:
    from popsift.plans import sqltext as st
    cols = ", ".join(f"{st.norm_code(c, w)} AS {c}" for c, w in MASTER_CODE_WIDTHS.items())
    return f"SELECT IDEN, {cols} FROM master_record"


def _blank_tokens_sql() -> str:
    from popsift.plans import sqltext as st
    cols = ", ".join(f"CASE WHEN Residing = '1' AND {st.is_blank(st.q(c))} THEN NULL ELSE {st.q(c)} END AS {c}"
                     for c in QUESTIONS)
    return f"SELECT IDEN, {cols} FROM master_record"


def _class_counts_sql() -> str:
    from popsift.plans import sqltext as st
    return (f"SELECT ProvCode, {st.building_class(st.norm_code('BuildingType', 2))} AS building_class, "
            f"count(*) AS rows FROM master_record GROUP BY 1, 2")


def _area_counts_sql() -> str:
    return f"""WITH {_dedup_sql('master_record', False)}
SELECT ProvCode, building_class, EA_Code_15, count(*) AS rows, count(DISTINCT (hh_real, hh_id)) AS households
FROM rows1 WHERE EA_Code_15 IS NOT NULL GROUP BY 1, 2, 3
"""


NORMALIZE_CODES_SQL = _normalize_codes_sql()
BLANK_TOKENS_TO_NULL_SQL = _blank_tokens_sql()
BUILDING_CLASS_COUNTS_SQL = _class_counts_sql()
AREA_COUNTS_SQL = _area_counts_sql()
HOUSEHOLD_PROFILES_SQL = f"""WITH {_dedup_sql('master_record', False, residing_only=False)}
SELECT ProvCode, building_class, CASE WHEN hh_real THEN hh_id END AS Household_No, member_iden, score,
       end_time, start_time FROM prof
"""
SURVIVOR_CHOICE_SQL = f"""WITH {_dedup_sql('master_record', False)}
SELECT ProvCode, building_class, member_iden AS winner_iden, households FROM winners WHERE households >= 2
"""
SURPLUS_DUPLICATES_SQL = f"""WITH {_dedup_sql('master_record', False)}
SELECT ProvCode, building_class, count(*) AS households, count(DISTINCT key) AS keys,
       count(*) - count(DISTINCT key) AS surplus FROM comp GROUP BY 1, 2
"""
DEDUP_HOUSEHOLDS_SQL = _kept_sql("master_record", False)
DEDUP_AREA_AUDIT_SQL = _audit_sql("master_record", False)
DEDUP_FUNNEL_SQL = _funnel_sql("master_record", False)
DEDUP_ONLINE_SQL = _kept_sql("online_response", True)
DEDUP_ONLINE_AREA_AUDIT_SQL = _audit_sql("online_response", True)
DEDUP_ONLINE_FUNNEL_SQL = _funnel_sql("online_response", True)
POPULATION_BY_SEX_SQL = f"""WITH {_dedup_sql('master_record', False)}
SELECT ProvCode, regexp_replace(Sex, '^\\s+|\\s+$', '', 'g') AS Sex, count(*) AS persons
FROM kept WHERE is_kept AND Population_No IS NOT NULL AND Population_No <> '' GROUP BY 1, 2
"""
HOUSEHOLD_SIZE_DISTRIBUTION_SQL = """
SELECT ProvCode, size, count(*) AS households FROM (
  SELECT ProvCode, Household_No, count(*) FILTER (WHERE Population_No IS NOT NULL AND Population_No <> '') AS size
  FROM master_record WHERE Household_No IS NOT NULL AND Household_No <> '' GROUP BY 1, 2)
GROUP BY 1, 2
"""


def _response_times_sql() -> str:
    from popsift.plans import sqltext as st

    def bad(c: str) -> str:
        s = st.strip(c)
        return f"({s} IS NOT NULL AND {s} NOT IN ('', 'nan') AND {st.parse_time(c)} IS NULL)"
    return (f"SELECT IDEN, {st.parse_time('Population_CrtdDateStart')} AS start_time, "
            f"{st.parse_time('Population_CrtdDateEnd')} AS end_time, "
            f"{bad('Population_CrtdDateStart')} AS bad_start, {bad('Population_CrtdDateEnd')} AS bad_end "
            f"FROM online_response")


def _late_sql() -> str:
    from popsift.plans import sqltext as st
    t = st.parse_time("Population_CrtdDateStart")
    return (f"SELECT IDEN, ProvCode, {t} AS start_time FROM online_response "
            f"WHERE {t} >= TIMESTAMP '{WINDOW_END}'")


PARSE_RESPONSE_TIMES_SQL = _response_times_sql()
ONLINE_LATE_RESPONSES_SQL = _late_sql()


def _publish_sql() -> str:
    return f"""WITH {_dedup_sql('master_record', False)}
SELECT coalesce(k.IDEN, '') AS IDEN, coalesce(k.ProvCode, '') AS ProvCode, coalesce(k.Household_No, '') AS Household_No,
       coalesce(k.bt, '') AS BuildingType, coalesce(k.res, '') AS Residing, coalesce(m.FirstName, '') AS FirstName
FROM kept k JOIN master_record m ON m.IDEN = k.IDEN WHERE k.is_kept"""


PUBLISH_SURVIVORS_SQL = _publish_sql()

CENSUS_RELEASE_SQL = f"""
WITH published AS (SELECT IDEN FROM ({DEDUP_HOUSEHOLDS_SQL.strip().rstrip(";")})),
placed AS (
    SELECT IDEN, ProvCode, row_number() OVER (ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in (*OUTPUT_ORDER, "IDEN"))}) AS position
    FROM master_record WHERE IDEN IN (SELECT IDEN FROM published))
SELECT target, position, IDEN, ProvCode FROM placed, (VALUES ('survivors'), ('working_master')) AS targets(target)
"""
