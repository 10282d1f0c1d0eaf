"""House-register top-up: recodes, address matching, head-count expansion and new ids."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popsift.functions.text import last_digits, normalize_code, pad_integer, strip_ws
from popsift.operators.ids import assign_sequential_ids
from popsift.presets import (
    AREA_CLASS_RULES,
    CATEGORY_NATIONALITY,
    CATEGORY_SEX,
    DEFAULT_TEXT_WIDTH,
    DWELLING_TYPE_NAMES,
    MASTER_WIDTHS,
    OCCUPIED,
    REGION_NAMES,
    REGION_RANGES,
    REGISTER_BUILDING_LABEL,
    REGISTER_BUILDING_TYPE,
    REGISTER_COUNT_COLUMNS,
    SOURCE_REGISTER,
    VACANT,
)
from popsift.schema import MASTER_RECORD
from popsift.session import cut_lineage
from popsift.sources import sinks
from popsift.sources.ledger import record_run
from popsift.sources.tables import read_table

ADDRESS = ["ProvCode", "DistCode", "SubDistCode", "VilCode", "HouseNumber"]


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def region_code(province: str | Column = "CC_CODE") -> Column:
    """Region code of a numeric province code; null outside the known ranges."""
    p = F.col(province) if isinstance(province, str) else province
    expr = None
    for low, high, region in REGION_RANGES:
        cond = p.between(low, high)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr


def area_class(office: str | Column = "RCODE_NAME") -> tuple[Column, Column]:
    """(AreaCode, AreaName) from the registration office name; the first matching rule wins."""
    o = F.col(office) if isinstance(office, str) else office
    code = name = None
    for fragment, area_code, area_name in AREA_CLASS_RULES:
        cond = F.coalesce(o.contains(fragment), F.lit(False))
        code = F.when(cond, F.lit(area_code)) if code is None else code.when(cond, F.lit(area_code))
        name = F.when(cond, F.lit(area_name)) if name is None else name.when(cond, F.lit(area_name))
    return code, name


def occupancy(total: str | Column = "TOTAL_MEMBERS") -> Column:
    """'11' for occupied dwellings, '13' for a zero or missing head count; negative gives null."""
    t = F.col(total) if isinstance(total, str) else total
    return F.when(t > 0, F.lit(OCCUPIED)).when(t.isNull() | (t == 0), F.lit(VACANT))


def is_dwelling(type_name: str = "HTYPE_NAME") -> Column:
    return F.col(type_name).isNull() | F.col(type_name).isin(list(DWELLING_TYPE_NAMES))


def local_codes(df: DataFrame) -> DataFrame:
    """Two-digit province, district, subdistrict and village codes from cumulative codes."""
    return df.withColumns({
        "ProvCode": last_digits("CC_CODE"),
        "DistCode": last_digits("AA_CODE"),
        "SubDistCode": last_digits("TT_CODE"),
        "VilCode": last_digits("MM"),
    })


def synthetic_area_code(df: DataFrame) -> Column:
    """Kept area code, or region + subdistrict code + area class + '0' + village digits."""
    area, _ = area_class()
    region = region_code()
    built = F.concat(region,
                     F.coalesce(F.col("TT_CODE").cast("string"), F.lit("0")),
                     F.coalesce(area, F.lit("0")),
                     F.lit("0"),
                     F.coalesce(last_digits("MM"), F.lit("00")))
    return F.coalesce(F.col("EA_Code_15"), F.when(region.isNotNull(), built))


def register_address_key(df: DataFrame) -> DataFrame:
    return local_codes(df).withColumn("HouseNumber", strip_ws("HNO"))


def master_address_keys(master: DataFrame) -> DataFrame:
    """Distinct master addresses with codes trimmed and padded when numeric."""
    return master.select(
        *[normalize_code(c, 2).alias(c) for c in ADDRESS[:4]],
        strip_ws("HouseNumber").alias("HouseNumber")).distinct()


def new_dwellings(register: DataFrame, master: DataFrame) -> DataFrame:
    """Register dwelling rows whose address matches no master address (null never matches)."""
    keyed = register_address_key(register.where(is_dwelling()))
    return keyed.join(master_address_keys(master), ADDRESS, "left_anti")


def expand_counts(df: DataFrame) -> DataFrame:
    """One row per person from head counts, with ``position``, ``category`` and ``Residing``.

    A positive total gives the four category counts (nulls as 0) in order,
    then uncategorised rows up to the total, never cutting back; a zero total
    gives one row without category or residing flag; null or negative totals
    give nothing.
    """
    total = F.col("TOTAL_MEMBERS")
    counts = [F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)) for c in REGISTER_COUNT_COLUMNS]
    categorised = sum(counts[1:], counts[0])
    people = F.concat(*[F.array_repeat(F.lit(i + 1), n) for i, n in enumerate(counts)],
                      F.array_repeat(F.lit(None).cast("int"), F.greatest(total - categorised, F.lit(0))))
    categories = (F.when(total > 0, people)
                  .when(total == 0, F.array(F.lit(None).cast("int"))))
    out = df.select("*", F.posexplode(categories).alias("_pos", "category"))
    return out.withColumns({
        "position": (F.col("_pos") + 1).cast("int"),
        "Residing": F.when(F.col("TOTAL_MEMBERS") > 0, F.lit("1")),
        "Sex": F.try_element_at(_literal_map(CATEGORY_SEX), F.col("category")),
        "NationalityNumeric": F.try_element_at(_literal_map(CATEGORY_NATIONALITY), F.col("category")),
    }).drop("_pos")


def dwelling_persons(dwellings: DataFrame) -> DataFrame:
    """The persons of :func:`new_dwellings`, before ids: recodes and expanded head counts."""
    rows = expand_counts(dwellings)
    area, area_name = area_class()
    return rows.withColumns({
        "EA_Code_15": synthetic_area_code(rows),
        "RegCode": region_code(),
        "RegName": F.try_element_at(_literal_map(REGION_NAMES), region_code()),
        "AreaCode": area,
        "AreaName": area_name,
        "BuildingType": F.try_element_at(_literal_map(REGISTER_BUILDING_TYPE), F.col("HTYPE_CODE")),
        "BuildingName": F.try_element_at(_literal_map(REGISTER_BUILDING_LABEL), F.col("HTYPE_CODE")),
        "HouseholdEnumeration": occupancy(),
        "DataSources": F.lit(SOURCE_REGISTER),
    })


def with_register_ids(persons: DataFrame, master: DataFrame) -> DataFrame:
    """EA code ('' if none) + the smallest free 8-digit numbers per EA, in (HOUSE_ID, position) order."""
    return assign_sequential_ids(persons, master.select("IDEN"), F.coalesce(F.col("EA_Code_15"), F.lit("")),
                                 ["HOUSE_ID", "position"])


def to_master_layout(persons: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Register persons as master rows: mapped names, missing columns null, text cut to width.

    Columns of ``keep`` follow the master columns unchanged.
    """
    mapped = persons.withColumns({
        "ProvName": F.col("CC_NAME"), "DistName": F.col("AA_NAME"), "SubDistName": F.col("TT_NAME"),
        "VilName": F.col("MM_NAME"), "RoadName": F.col("THANON"), "AlleyWayName": F.col("TROK"),
        "AlleyName": F.col("SOI"),
    })
    columns = []
    for field in MASTER_RECORD.fields:
        name = field.name
        value = F.col(name) if name in mapped.columns else F.lit(None)
        if field.dataType.simpleString() == "string":
            width = MASTER_WIDTHS.get(name, DEFAULT_TEXT_WIDTH)
            value = F.substring(value.cast("string"), 1, width)
        columns.append(value.cast(field.dataType).alias(name))
    return mapped.select(*columns, *keep)


# --- jobs ---------------------------------------------------------------------

def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "house_register"), read_table(spark, base_dir, "master_record")


def register_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region code of every register row."""
    register = read_table(spark, base_dir, "house_register")
    return register.select("HOUSE_ID", region_code().alias("RegCode"))


def register_building_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census building type and label of every register dwelling."""
    register = read_table(spark, base_dir, "house_register").where(is_dwelling())
    return register.select(
        "HOUSE_ID",
        F.try_element_at(_literal_map(REGISTER_BUILDING_TYPE), F.col("HTYPE_CODE")).alias("BuildingType"),
        F.try_element_at(_literal_map(REGISTER_BUILDING_LABEL), F.col("HTYPE_CODE")).alias("BuildingName"))


def register_area_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal or non-municipal class of every register row."""
    register = read_table(spark, base_dir, "house_register")
    code, name = area_class()
    return register.select("HOUSE_ID", code.alias("AreaCode"), name.alias("AreaName"))


def register_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupied or vacant from the total head count."""
    register = read_table(spark, base_dir, "house_register")
    return register.select("HOUSE_ID", occupancy().alias("HouseholdEnumeration"))


def synthesize_area_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register rows' area codes, synthesised from geography where missing."""
    register = read_table(spark, base_dir, "house_register")
    return register.select("HOUSE_ID", synthetic_area_code(register).alias("EA_Code_15"))


def register_local_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-digit local codes from cumulative register codes; a longer province code stays whole."""
    register = read_table(spark, base_dir, "house_register")
    return local_codes(register).select("HOUSE_ID", pad_integer(F.col("CC_CODE"), 2).alias("ProvCode"), "DistCode", "SubDistCode", "VilCode")


def register_count_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: register rows whose total disagrees with its category counts."""
    register = read_table(spark, base_dir, "house_register")
    total = F.col("TOTAL_MEMBERS")
    counts = [F.coalesce(F.col(c), F.lit(0)) for c in REGISTER_COUNT_COLUMNS]
    summed = sum(counts[1:], counts[0])
    return register.groupBy("CC_CODE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(total.isNull()).alias("null_total"),
        F.count_if(total < 0).alias("negative_total"),
        F.count_if(total < summed).alias("over"),
        F.count_if(total > summed).alias("under"))


def expand_register_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per registered person with sex and nationality."""
    register = read_table(spark, base_dir, "house_register")
    return expand_counts(register).select("HOUSE_ID", "position", "Sex", "NationalityNumeric", "Residing")


def register_new_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register dwellings whose address is absent from the master."""
    register, master = _tables(spark, base_dir)
    return new_dwellings(register, master).select("HOUSE_ID", *ADDRESS)


def sequential_register_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """New register persons numbered per area with the smallest free suffixes."""
    register, master = _tables(spark, base_dir)
    persons = dwelling_persons(cut_lineage(new_dwellings(register, master)))
    return with_register_ids(persons, master).select("HOUSE_ID", "position", "IDEN")


def register_top_up_rows(register: DataFrame, master: DataFrame) -> DataFrame:
    """Register persons missing from ``master``, as full master rows with new ids."""
    return to_master_layout(with_register_ids(dwelling_persons(cut_lineage(new_dwellings(register, master))), master))


def top_up_from_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register persons missing from the master, as master rows with new ids."""
    return register_top_up_rows(*_tables(spark, base_dir))


def run_top_up_from_register(spark: SparkSession, base_dir: str, target: str, ledger: str | None = None) -> DataFrame:
    """Append persons of the register table to the master rows at ``target``; a rerun adds nothing."""
    return append_from_register(spark, *_tables(spark, base_dir), target, ledger)


def append_from_register(spark: SparkSession, register: DataFrame, master: DataFrame, target: str,
                         ledger: str | None = None) -> DataFrame:
    """Append register persons that ``master`` lacks to the master rows at ``target``; returns the rows added.

    Written rows carry the dwelling's ``HOUSE_ID`` as one more column. A dwelling found there is
    not applied again, even if its address can never match (no house number), and a stop
    cannot separate the rows from that record.
    """
    started = time.monotonic()
    written = sinks.read_target(spark, target, T.StructType([*MASTER_RECORD.fields, register.schema["HOUSE_ID"]]))
    current = master.unionByName(written.select(*master.columns))
    fresh = register.join(written.select("HOUSE_ID").distinct(), ["HOUSE_ID"], "left_anti")
    dwellings = cut_lineage(new_dwellings(fresh, current))
    persons = with_register_ids(dwelling_persons(dwellings), current)
    added = cut_lineage(to_master_layout(persons, keep=["HOUSE_ID"]))
    sinks.append_rows(added, target)
    if ledger:
        record_run(spark, ledger, "top_up_from_register", {
            "read": local_codes(register), "reference": master, "dwellings": local_codes(register.where(is_dwelling())),
            "new_addresses": dwellings, "written": added}, started)
    return added.drop("HOUSE_ID")


# --- reference SQL (DuckDB) ---------------------------------------------------------

def _sql_text(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_code_map(column: str, mapping: dict) -> str:
    groups: dict[str, list] = {}
    for code, value in mapping.items():
        groups.setdefault(value, []).append(str(code))
    arms = " ".join(f"WHEN {column} IN ({', '.join(codes)}) THEN '{value}'" for value, codes in groups.items())
    return f"(CASE {arms} END)"


def _sql_region(column: str = "CC_CODE") -> str:
    groups: dict[str, list] = {}
    for low, high, region in REGION_RANGES:
        groups.setdefault(region, []).append(f"{column} BETWEEN {low} AND {high}")
    arms = " ".join(f"WHEN {' OR '.join(conds)} THEN '{region}'" for region, conds in groups.items())
    return f"(CASE {arms} END)"


def _sql_area(column: str = "RCODE_NAME", label: bool = False) -> str:
    arms = " ".join(f"WHEN contains({column}, '{fragment}') THEN '{name if label else code}'"
                    for fragment, code, name in AREA_CLASS_RULES)
    return f"(CASE {arms} END)"


def _sql_last2(column: str) -> str:
    return f"lpad(CAST(abs({column}) % 100 AS VARCHAR), 2, '0')"


_SQL_DWELLING = f"(HTYPE_NAME IS NULL OR HTYPE_NAME IN ({_sql_text(DWELLING_TYPE_NAMES)}))"
_SQL_SYNTHETIC_EA = (f"coalesce(EA_Code_15, CASE WHEN {_sql_region()} IS NOT NULL THEN {_sql_region()} || "
                     f"coalesce(CAST(TT_CODE AS VARCHAR), '0') || coalesce({_sql_area()}, '0') || '0' || "
                     f"coalesce({_sql_last2('MM')}, '00') END)")


def _new_person_rows_sql() -> str:
    """CTEs ``new_dwellings`` and ``persons`` (new register persons with their id)."""
    from popsift.plans.sqltext import norm_code, strip
    counts = [f"greatest(coalesce({c}, 0), 0)" for c in REGISTER_COUNT_COLUMNS]
    return f"""
keyed AS (
  SELECT *, lpad(CAST(CC_CODE AS VARCHAR), 2, '0') AS k_prov, {_sql_last2('AA_CODE')} AS k_dist,
         {_sql_last2('TT_CODE')} AS k_sub, {_sql_last2('MM')} AS k_vil, {strip('HNO')} AS k_house
  FROM house_register WHERE {_SQL_DWELLING}),
master_keys AS (
  SELECT DISTINCT {norm_code('ProvCode', 2)} AS p, {norm_code('DistCode', 2)} AS d,
         {norm_code('SubDistCode', 2)} AS s, {norm_code('VilCode', 2)} AS v, {strip('HouseNumber')} AS h
  FROM master_record),
new_dwellings AS (
  SELECT * FROM keyed WHERE NOT EXISTS (
    SELECT 1 FROM master_keys WHERE p = k_prov AND d = k_dist AND s = k_sub AND v = k_vil AND h = k_house)),
counted AS (
  SELECT *, {counts[0]} AS c1, {counts[1]} AS c2, {counts[2]} AS c3, {counts[3]} AS c4 FROM new_dwellings),
expanded AS (
  SELECT *, CAST(unnest(generate_series(1, CAST(greatest(c1 + c2 + c3 + c4, TOTAL_MEMBERS) AS BIGINT)))
         AS INTEGER) AS position
  FROM counted WHERE TOTAL_MEMBERS > 0
  UNION ALL
  SELECT *, 1 AS position FROM counted WHERE TOTAL_MEMBERS = 0),
persons AS (
  SELECT *,
    CASE WHEN TOTAL_MEMBERS > 0 THEN
      CASE WHEN position <= c1 THEN 1 WHEN position <= c1 + c2 THEN 2
           WHEN position <= c1 + c2 + c3 THEN 3 WHEN position <= c1 + c2 + c3 + c4 THEN 4 END END AS category,
    coalesce({_SQL_SYNTHETIC_EA}, '') AS prefix
  FROM expanded),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY HOUSE_ID, position) AS k FROM persons),
taken AS (
  SELECT DISTINCT p.prefix, CAST(substr(m.IDEN, length(p.prefix) + 1) AS BIGINT) AS t
  FROM (SELECT DISTINCT prefix FROM ranked) p JOIN master_record m
    ON starts_with(m.IDEN, p.prefix) AND length(m.IDEN) = length(p.prefix) + 8
   AND regexp_full_match(substr(m.IDEN, length(p.prefix) + 1), '[0-9]{{8}}')),
gaps AS (
  SELECT prefix, t - row_number() OVER (PARTITION BY prefix ORDER BY t) AS g FROM taken WHERE t > 0),
numbered AS (
  SELECT r.*, r.prefix || lpad(CAST(r.k + (SELECT count(*) FROM gaps WHERE gaps.prefix = r.prefix AND gaps.g < r.k)
         AS VARCHAR), 8, '0') AS IDEN
  FROM ranked r)"""


REGISTER_REGIONS_SQL = f"SELECT HOUSE_ID, {_sql_region()} AS RegCode FROM house_register"

REGISTER_BUILDING_TYPES_SQL = f"""
SELECT HOUSE_ID, {_sql_code_map('HTYPE_CODE', REGISTER_BUILDING_TYPE)} AS BuildingType,
       {_sql_code_map('HTYPE_CODE', REGISTER_BUILDING_LABEL)} AS BuildingName
FROM house_register WHERE {_SQL_DWELLING}"""

REGISTER_AREA_CLASS_SQL = f"""
SELECT HOUSE_ID, {_sql_area()} AS AreaCode, {_sql_area(label=True)} AS AreaName FROM house_register"""

REGISTER_OCCUPANCY_SQL = f"""
SELECT HOUSE_ID, CASE WHEN TOTAL_MEMBERS > 0 THEN '{OCCUPIED}'
                      WHEN TOTAL_MEMBERS IS NULL OR TOTAL_MEMBERS = 0 THEN '{VACANT}' END AS HouseholdEnumeration
FROM house_register"""

SYNTHESIZE_AREA_CODE_SQL = f"SELECT HOUSE_ID, {_SQL_SYNTHETIC_EA} AS EA_Code_15 FROM house_register"

REGISTER_LOCAL_CODES_SQL = f"""
SELECT HOUSE_ID, lpad(CAST(CC_CODE AS VARCHAR), 2, '0') AS ProvCode, {_sql_last2('AA_CODE')} AS DistCode,
       {_sql_last2('TT_CODE')} AS SubDistCode, {_sql_last2('MM')} AS VilCode
FROM house_register"""

REGISTER_COUNT_CONFLICTS_SQL = f"""
SELECT CC_CODE, count(*) AS rows, count(*) FILTER (WHERE TOTAL_MEMBERS IS NULL) AS null_total,
       count(*) FILTER (WHERE TOTAL_MEMBERS < 0) AS negative_total,
       count(*) FILTER (WHERE TOTAL_MEMBERS < {' + '.join(f'coalesce({c}, 0)' for c in REGISTER_COUNT_COLUMNS)})
         AS over,
       count(*) FILTER (WHERE TOTAL_MEMBERS > {' + '.join(f'coalesce({c}, 0)' for c in REGISTER_COUNT_COLUMNS)})
         AS under
FROM house_register GROUP BY CC_CODE"""

_SQL_SEX = "CASE WHEN category IN (1, 3) THEN '1' WHEN category IN (2, 4) THEN '2' END"
_SQL_NATIONALITY = "CASE WHEN category IN (1, 2) THEN '764' WHEN category IN (3, 4) THEN '996' END"

EXPAND_REGISTER_COUNTS_SQL = """
WITH counted AS (
  SELECT HOUSE_ID, TOTAL_MEMBERS, """ + ", ".join(
    f"greatest(coalesce({c}, 0), 0) AS c{i + 1}" for i, c in enumerate(REGISTER_COUNT_COLUMNS)) + f"""
  FROM house_register),
expanded AS (
  SELECT *, CAST(unnest(generate_series(1, CAST(greatest(c1 + c2 + c3 + c4, TOTAL_MEMBERS) AS BIGINT)))
         AS INTEGER) AS position
  FROM counted WHERE TOTAL_MEMBERS > 0
  UNION ALL
  SELECT *, 1 AS position FROM counted WHERE TOTAL_MEMBERS = 0),
persons AS (
  SELECT *, CASE WHEN TOTAL_MEMBERS > 0 THEN
      CASE WHEN position <= c1 THEN 1 WHEN position <= c1 + c2 THEN 2
           WHEN position <= c1 + c2 + c3 THEN 3 WHEN position <= c1 + c2 + c3 + c4 THEN 4 END END AS category
  FROM expanded)
SELECT HOUSE_ID, position, {_SQL_SEX} AS Sex, {_SQL_NATIONALITY} AS NationalityNumeric,
       CASE WHEN TOTAL_MEMBERS > 0 THEN '1' END AS Residing
FROM persons"""

REGISTER_NEW_ADDRESSES_SQL = f"""
WITH {_new_person_rows_sql()}
SELECT HOUSE_ID, k_prov AS ProvCode, k_dist AS DistCode, k_sub AS SubDistCode, k_vil AS VilCode,
       k_house AS HouseNumber
FROM new_dwellings"""

SEQUENTIAL_REGISTER_IDS_SQL = f"""
WITH {_new_person_rows_sql()}
SELECT HOUSE_ID, position, IDEN FROM numbered"""


def _top_up_sql() -> str:
    """All master columns of the new persons; those the register cannot fill are null."""
    region = _sql_region()
    names = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in REGION_NAMES.items())
    values = {
        "IDEN": "IDEN", "EA_Code_15": _SQL_SYNTHETIC_EA, "NsoBuilding_No": "NsoBuilding_No", "RegCode": region,
        "RegName": f"CASE {region} {names} END", "ProvCode": "k_prov", "ProvName": "CC_NAME", "DistCode": "k_dist",
        "DistName": "AA_NAME", "SubDistCode": "k_sub", "SubDistName": "TT_NAME", "AreaCode": _sql_area(),
        "AreaName": _sql_area(label=True), "VilCode": "k_vil", "VilName": "MM_NAME", "HouseNumber": "k_house",
        "RoadName": "THANON", "AlleyWayName": "TROK", "AlleyName": "SOI",
        "BuildingType": _sql_code_map("HTYPE_CODE", REGISTER_BUILDING_TYPE),
        "Residing": "CASE WHEN TOTAL_MEMBERS > 0 THEN '1' END",
        "HouseholdEnumeration": f"CASE WHEN TOTAL_MEMBERS > 0 THEN '{OCCUPIED}' ELSE '{VACANT}' END",
        "Sex": _SQL_SEX, "NationalityNumeric": _SQL_NATIONALITY, "DataSources": f"'{SOURCE_REGISTER}'",
    }
    columns = [f"substr(CAST({values[name]} AS VARCHAR), 1, {MASTER_WIDTHS.get(name, DEFAULT_TEXT_WIDTH)}) AS {name}"
               if name in values else f"NULL AS {name}" for name in MASTER_RECORD.names]
    return f"WITH {_new_person_rows_sql()}\nSELECT {', '.join(columns)} FROM numbered"


TOP_UP_FROM_REGISTER_SQL = _top_up_sql()
