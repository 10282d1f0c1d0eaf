"""Cross-source reports and duplicate-address clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popsift.functions.text import is_empty, pad_integer, parse_integer
from popsift.operators.components import connected_components
from popsift.plans import online as online_jobs
from popsift.plans import register as register_jobs
from popsift.plans import survey as survey_jobs
from popsift.presets import ADDRESS_KEY, CITIZEN_MARKER
from popsift.session import cut_lineage
from popsift.sources.tables import read_table


def source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: persons from the field master, online additions, register and survey top-ups."""
    master = read_table(spark, base_dir, "master_record").select("ProvCode", F.lit("master").alias("source"))
    online = online_jobs.reconcile_online(spark, base_dir).select("ProvCode", F.lit("online_new").alias("source"))
    persons = read_table(spark, base_dir, "master_record")
    register = register_jobs.dwelling_persons(
        register_jobs.new_dwellings(read_table(spark, base_dir, "house_register"), persons)).select(
        "ProvCode", F.lit("register_new").alias("source"))
    survey = survey_jobs.admitted_rows(read_table(spark, base_dir, "supp_survey"), persons).select(
        "ProvCode", F.lit("survey_new").alias("source"))
    rows = master.unionByName(online).unionByName(register).unionByName(survey)
    sources = ["master", "online_new", "register_new", "survey_new"]
    return rows.groupBy("ProvCode").agg(*[F.count_if(F.col("source") == s).alias(s) for s in sources])


def first_members(master: DataFrame) -> DataFrame:
    """One row per household (non-blank id, per province) with its first member's fields."""
    member = parse_integer("HouseholdMemberNumber")
    order = F.struct(member.isNull(), member, F.col("IDEN"))
    fields = [*ADDRESS_KEY, "FirstName", "LastName", "YearOfBirth"]
    return (master.where(~is_empty("Household_No"))
            .groupBy("ProvCode", "Household_No")
            .agg(F.min_by(F.struct(*fields), order).alias("m"))
            .select("ProvCode", "Household_No",
                    *[F.col("m." + c).alias(c) for c in fields if c != "ProvCode"]))


def household_links(households: DataFrame) -> DataFrame:
    """Edges from each household to the key nodes it shares with others.

    A household points at its address node (all address parts present) and
    its name node (first name, last name and birth year present); households
    are linked through shared nodes, so no pair of households is ever listed.
    """
    address_ok = None
    for c in ADDRESS_KEY:
        ok = F.col(c).isNotNull()
        address_ok = ok if address_ok is None else address_ok & ok
    name_ok = F.col("FirstName").isNotNull() & F.col("LastName").isNotNull() & F.col("YearOfBirth").isNotNull()
    address = households.where(address_ok).select(
        "ProvCode", "Household_No",
        F.to_json(F.struct(F.lit("a").alias("k"), *ADDRESS_KEY)).alias("node"))
    name = households.where(name_ok).select(
        "ProvCode", "Household_No",
        F.to_json(F.struct(F.lit("n").alias("k"), "FirstName", "LastName", "YearOfBirth")).alias("node"))
    return address.unionByName(name)


def connected_households(households: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest household id of each household's connected component (per province).

    Households and the key nodes they share form the graph. Households sort before key
    nodes, so a component is named by its smallest household.
    """
    def node(kind: int, name: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col("ProvCode").alias("province"), F.col(name).alias("name"))

    components = connected_components(links.select(node(0, "Household_No").alias("a"), node(1, "node").alias("b")))
    labels = components.where("node.kind = 0").select(
        F.col("node.province").alias("ProvCode"), F.col("node.name").alias("Household_No"), F.col("component.name").alias("label"))
    return (households.select("ProvCode", "Household_No").join(labels, ["ProvCode", "Household_No"], "left")
            .withColumn("label", F.coalesce("label", "Household_No")))


def duplicate_address_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households clustered transitively by shared address or first-member name and birth year."""
    master = read_table(spark, base_dir, "master_record")
    households = first_members(master)
    labels = connected_households(households.select("ProvCode", "Household_No"), household_links(households))
    sizes = labels.groupBy("ProvCode", "label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["ProvCode", "label"], "inner").select(
        "ProvCode", "Household_No", F.col("label").alias("cluster_id"), "size")


def overlapping_interviews(interviews: DataFrame) -> DataFrame:
    """Per ``code``: interviews (``start`` up to ``end``), those that overlap another, and the most at one moment.

    Starts and ends are counted per moment, and running totals give the interviews under way. Totals are taken within
    days first and then over days, so that one very busy code is shared out over tasks.
    """
    starts = interviews.select("code", F.col("start").alias("at"), F.lit(1).alias("change"), "end")
    ends = interviews.select("code", F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(None).alias("end"))
    moments = cut_lineage(starts.unionByName(ends).groupBy("code", "at").agg(
        F.sum("change").alias("change"), F.count("end").alias("started"), F.max("end").alias("end")).withColumn("day", F.to_date("at")))
    began = F.when(F.col("started") > 0, F.col("at"))
    days = moments.groupBy("code", "day").agg(F.sum("change").alias("change"), F.min(began).alias("first"))
    by_day = Window.partitionBy("code").orderBy("day")
    carried = days.select("code", "day",
                          F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
                          F.min("first").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next_day"))
    within = Window.partitionBy("code", "day").orderBy("at")
    under_way = F.col("carried") + F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0))
    following = F.coalesce(F.min(began).over(within.rowsBetween(1, Window.unboundedFollowing)), F.col("next_day"))
    swept = moments.join(carried, ["code", "day"]).select("code", "started", "end", under_way.alias("under_way"), following.alias("following"))
    # An interview overlaps another if one is under way at its start or starts before its end.
    overlaps = (F.col("under_way") > 1) | F.coalesce(F.col("following") < F.col("end"), F.lit(False))
    return swept.groupBy("code").agg(
        F.sum("started").alias("interviews"), F.sum(F.when(overlaps, F.col("started")).otherwise(0)).alias("conflicting"),
        F.max("under_way").alias("most_at_once"))


def interviewer_time_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per interviewer: household interviews, those held at the same time as another, and the most at one moment.

    Households that citizens entered themselves, and those without a code or a positive duration, are left out.
    """
    households = read_table(spark, base_dir, "census_household")
    by_citizen = F.coalesce(F.col("CrtdByName").contains(CITIZEN_MARKER), F.lit(False))
    interviews = households.where(~is_empty("CrtdByCode") & (F.col("CrtdDateEnd") > F.col("CrtdDateStart")) & ~by_citizen)
    return overlapping_interviews(interviews.select(
        F.col("CrtdByCode").alias("code"), F.col("CrtdDateStart").alias("start"), F.col("CrtdDateEnd").alias("end"))
    ).withColumnRenamed("code", "CrtdByCode")


# --- reference SQL (DuckDB) ---------------------------------------------------------

def _source_coverage_sql() -> str:
    from popsift.plans.online import RECONCILE_ONLINE_SQL
    from popsift.plans.register import _new_person_rows_sql
    from popsift.plans.survey import _survey_households_sql
    return f"""
WITH {_new_person_rows_sql()}, {_survey_households_sql()},
by_source AS (
  SELECT ProvCode, 'master' AS source FROM master_record
  UNION ALL SELECT ProvCode, 'online_new' FROM ({RECONCILE_ONLINE_SQL})
  UNION ALL SELECT k_prov, 'register_new' FROM numbered
  UNION ALL SELECT ProvCode, 'survey_new' FROM admitted)
SELECT ProvCode,
  count(*) FILTER (WHERE source = 'master') AS master,
  count(*) FILTER (WHERE source = 'online_new') AS online_new,
  count(*) FILTER (WHERE source = 'register_new') AS register_new,
  count(*) FILTER (WHERE source = 'survey_new') AS survey_new
FROM by_source GROUP BY ProvCode"""


SOURCE_COVERAGE_SQL = _source_coverage_sql()


def district_coverage_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district: persons the house register records against residing master persons.

    Register persons are the positive head counts of distinct dwellings
    (copies of a dwelling count once); master persons are rows with
    ``Residing`` '1'. Districts known to only one side show 0 for the other.
    ``coverage`` is master over register persons, null when the register
    has none. Both sides are aggregated before the join, so the join sees one
    row per district.
    """
    from popsift.functions.text import last_digits, normalize_code
    register = read_table(spark, base_dir, "house_register").dropDuplicates(["HOUSE_ID"])
    registered = (register.groupBy(pad_integer(F.col("CC_CODE"), 2).alias("ProvCode"),
                                   last_digits("AA_CODE").alias("DistCode"))
                  .agg(F.sum(F.greatest(F.coalesce(F.col("TOTAL_MEMBERS"), F.lit(0)), F.lit(0)))
                       .cast("long").alias("register_persons")))
    master = read_table(spark, base_dir, "master_record")
    counted = (master.where(normalize_code("Residing", 1) == "1")
               .groupBy(normalize_code("ProvCode", 2).alias("ProvCode"),
                        normalize_code("DistCode", 2).alias("DistCode"))
               .agg(F.count(F.lit(1)).alias("master_persons")))
    joined = registered.join(counted, ["ProvCode", "DistCode"], "full")
    reg, mas = F.coalesce("register_persons", F.lit(0)), F.coalesce("master_persons", F.lit(0))
    return joined.select("ProvCode", "DistCode", reg.alias("register_persons"), mas.alias("master_persons"),
                         F.when(reg > 0, mas / reg).alias("coverage"))


def _district_coverage_sql() -> str:
    from popsift.plans.sqltext import norm_code
    return f"""
WITH dwellings AS (SELECT DISTINCT * FROM house_register),
registered AS (
  SELECT lpad(CAST(CC_CODE AS VARCHAR), 2, '0') AS ProvCode,
         lpad(CAST(abs(AA_CODE) % 100 AS VARCHAR), 2, '0') AS DistCode,
         sum(greatest(coalesce(TOTAL_MEMBERS, 0), 0)) AS register_persons
  FROM dwellings GROUP BY 1, 2),
counted AS (
  SELECT {norm_code('ProvCode', 2)} AS ProvCode, {norm_code('DistCode', 2)} AS DistCode, count(*) AS master_persons
  FROM master_record WHERE {norm_code('Residing', 1)} = '1' GROUP BY 1, 2)
SELECT coalesce(r.ProvCode, c.ProvCode) AS ProvCode, coalesce(r.DistCode, c.DistCode) AS DistCode,
       coalesce(r.register_persons, 0) AS register_persons, coalesce(c.master_persons, 0) AS master_persons,
       CASE WHEN coalesce(r.register_persons, 0) > 0
            THEN coalesce(c.master_persons, 0) / r.register_persons END AS coverage
FROM registered r FULL OUTER JOIN counted c ON r.ProvCode = c.ProvCode AND r.DistCode = c.DistCode"""


DISTRICT_COVERAGE_GAP_SQL = _district_coverage_sql()

INTERVIEWER_TIME_CONFLICTS_SQL = """
WITH held AS (
  SELECT row_number() OVER () AS id, CrtdByCode, CrtdDateStart AS s, CrtdDateEnd AS e FROM census_household
  WHERE CrtdByCode <> '' AND CrtdDateEnd > CrtdDateStart AND coalesce(CrtdByName NOT LIKE '%ประชาชน%', true)),
pairs AS (
  SELECT a.id, a.CrtdByCode, count(*) FILTER (WHERE b.id <> a.id) AS others,
         count(*) FILTER (WHERE b.s <= a.s) AS at_start
  FROM held a JOIN held b ON a.CrtdByCode = b.CrtdByCode AND a.s < b.e AND b.s < a.e GROUP BY ALL)
SELECT CrtdByCode, count(*) AS interviews, count(*) FILTER (WHERE others > 0) AS conflicting, max(at_start) AS most_at_once
FROM pairs GROUP BY ALL
"""
