"""Household deduplication: profiles, survivor choice, the audit funnel and area reconciliation.

Two households are duplicates when their first members agree on address and
name within one province and building class. Every step here is an
aggregation (combined map-side, so a key shared by a large share of all
households never lands whole in one task) or a join on a salted key; windows
only run over groups whose size has been checked to be bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsift.functions.text import is_blank, is_empty, normalize_code, parse_integer
from popsift.presets import BUILDING_CLASSES, DEDUP_KEY, DEFAULT_BUILDING_CLASS, QUESTIONS
from popsift.session import cut_lineage

# Households per join task when a duplicate group is split across tasks.
SPLIT_HOUSEHOLDS = 200_000
HOUSEHOLD = ["ProvCode", "building_class", "hh_real", "hh_id"]
GROUP = ["ProvCode", "building_class", "key"]
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@dataclass(frozen=True)
class DedupRules:
    """Column choices of one deduplication run."""

    key: Sequence[str] = DEDUP_KEY
    questions: Sequence[str] = QUESTIONS
    null_equals_blank: bool = False
    end_column: str = "Population_CrtdDateEnd"
    start_column: str = "Population_CrtdDateStart"
    member_id: str = "IDEN"  # orders members that share a member number
    row_id: str = "IDEN"  # identifies, and orders, rows that are households of their own


def building_class(code: str | Column = "BuildingType") -> Column:
    """Dedup class of a normalised building type; anything unlisted is the default class."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for name, codes in BUILDING_CLASSES.items():
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_BUILDING_CLASS))


def prepare_rows(df: DataFrame, rules: DedupRules = DedupRules()) -> DataFrame:
    """Per-row columns that deduplication needs.

    Normalises ``BuildingType`` (width 2) and ``Residing`` (width 1), derives the
    building class, the household identity (a blank ``Household_No`` makes the
    row its own household, identified by its ``IDEN``), the member order, the
    row's count of answered questions and its duplicate-key struct.
    """
    key_cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if rules.null_equals_blank else F.col(c)
                for c in rules.key]
    # One expression over all answers: spelt out per question, the generated code is too long to be compiled.
    answered = F.size(F.filter(F.array(*rules.questions), lambda answer: ~is_blank(answer)))
    member = parse_integer("HouseholdMemberNumber")
    out = df.withColumns({
        "BuildingType": normalize_code("BuildingType", 2),
        "Residing": normalize_code("Residing", 1),
    })
    return out.withColumns({
        "building_class": building_class("BuildingType"),
        "hh_real": ~is_empty("Household_No"),
        "hh_id": F.when(~is_empty("Household_No"), F.col("Household_No")).otherwise(F.col(rules.row_id)),
        "member_order": F.struct(member.isNull().alias("m_null"), member.alias("m"), F.col(rules.member_id).alias("iden")),
        "answered": answered,
        "key": F.struct(*key_cols),
        "end_time": F.col(rules.end_column),
        "start_time": F.col(rules.start_column),
    })


def household_profiles(rows: DataFrame) -> DataFrame:
    """One row per household: first member's key and IDEN, score, first non-null end and start.

    ``rows`` come from :func:`prepare_rows`. The first member is the lowest
    member number (as an integer, missing last), then the lowest IDEN; the end
    and start times are each the first non-null one in that order.
    """
    order = F.col("member_order")
    return rows.groupBy(*HOUSEHOLD).agg(
        F.min_by("key", order).alias("key"),
        F.min_by("IDEN", order).alias("member_iden"),
        F.sum("answered").cast("long").alias("score"),
        F.min_by("end_time", F.when(F.col("end_time").isNotNull(), order)).alias("end_time"),
        F.min_by("start_time", F.when(F.col("start_time").isNotNull(), order)).alias("start_time"),
    )


def competitors(profiles: DataFrame) -> DataFrame:
    """Households that compete: answered something, or in the default building class."""
    return profiles.where((F.col("score") > 0) | (F.col("building_class") == DEFAULT_BUILDING_CLASS))


def _household_order() -> Column:
    return F.struct(F.col("hh_real"), F.col("hh_id"))


def choose_survivors(candidates: DataFrame) -> DataFrame:
    """The surviving household of each (province, class, key) group.

    If any household of the group has an end time, only those compete. Rank by
    (score, end, start) descending with missing values last; a sole top household
    wins, otherwise the group's lowest household id wins (surrogate ids first),
    even when that household was not among the tied.

    Done as two aggregations: households are counted per (group, rank tuple),
    then the group keeps its best tuple with its count and lowest id.
    """
    ranked = candidates.withColumn(
        "rank_tuple",
        F.struct(F.col("end_time").isNotNull().alias("has_end"), "score", "end_time", "start_time"))
    per_tuple = ranked.groupBy(*GROUP, "rank_tuple").agg(
        F.count(F.lit(1)).alias("n"), F.min(_household_order()).alias("first_id"),
        F.min_by("member_iden", _household_order()).alias("first_iden"))
    per_group = per_tuple.groupBy(*GROUP).agg(
        F.max(F.struct("rank_tuple", "n", "first_id", "first_iden")).alias("top"),
        F.min(F.struct("first_id", "first_iden")).alias("lowest"),
        F.sum("n").alias("households"))
    sole = F.col("top.n") == 1
    return per_group.select(
        *GROUP,
        F.when(sole, F.col("top.first_id.hh_real")).otherwise(F.col("lowest.first_id.hh_real")).alias("hh_real"),
        F.when(sole, F.col("top.first_id.hh_id")).otherwise(F.col("lowest.first_id.hh_id")).alias("hh_id"),
        F.when(sole, F.col("top.first_iden")).otherwise(F.col("lowest.first_iden")).alias("winner_iden"),
        F.col("households"),
    )


def losing_households(candidates: DataFrame, survivors: DataFrame) -> DataFrame:
    """Competing households that lost to another household of their group."""
    winners = survivors.select(*HOUSEHOLD)
    return candidates.select(*HOUSEHOLD).join(winners, HOUSEHOLD, "left_anti")


def replacements(candidates: DataFrame, survivors: DataFrame) -> DataFrame:
    """Each losing household with the survivor that replaced it.

    Every loser is joined to the one survivor row of its group, so the output
    grows with the number of losers, never with pairs within a group. Groups
    are matched on their key as JSON text with nulls kept, which compares
    keys exactly and treats a null part as equal to a null part, as the
    grouping did.
    """
    def group_text(df: DataFrame) -> Column:
        return F.to_json(F.col("key"), {"ignoreNullFields": "false"})

    winners = survivors.select("ProvCode", "building_class", group_text(survivors).alias("_group"),
                               F.col("hh_real").alias("winner_real"), F.col("hh_id").alias("winner_id"),
                               "winner_iden", "households")
    members = candidates.select(*HOUSEHOLD, "member_iden", group_text(candidates).alias("_group"))
    joined = members.join(winners, ["ProvCode", "building_class", "_group"], "inner")
    lost = ~((F.col("hh_real") == F.col("winner_real")) & (F.col("hh_id") == F.col("winner_id")))
    return joined.where(lost).drop("_group")


def mark_kept(rows: DataFrame, losers: DataFrame) -> DataFrame:
    """Adds ``kept``: false only for residing rows of losing households."""
    flagged = losers.withColumn("_lost", F.lit(True))
    out = rows.join(flagged, HOUSEHOLD, "left")
    lost = F.coalesce(F.col("_lost"), F.lit(False)) & F.col("Residing").eqNullSafe("1")
    return out.withColumn("kept", ~lost).drop("_lost")


def deduplicate(df: DataFrame, rules: DedupRules = DedupRules()) -> dict[str, DataFrame]:
    """Full deduplication of wide records.

    Returns ``rows`` (all input rows, prepared, with a ``kept`` flag),
    ``profiles`` (residing households), ``candidates`` (competitors) and
    ``survivors`` (one row per group).
    """
    rows = prepare_rows(df, rules)
    profiles = cut_lineage(household_profiles(rows.where(F.col("Residing") == "1")))
    candidates = competitors(profiles)
    survivors = choose_survivors(candidates)
    losers = losing_households(candidates, survivors)
    return {"rows": mark_kept(rows, losers), "profiles": profiles,
            "candidates": candidates, "survivors": survivors}


def area_reconciliation(rows: DataFrame, area: str = "EA_Code_15") -> DataFrame:
    """Rows and distinct households per area and class, before and after deduplication.

    ``rows`` carry the ``kept`` flag of :func:`mark_kept`. Areas that are null
    are left out; an area with nothing kept reports zeros.
    """
    hh = _household_order()
    kept = F.col("kept")
    return (rows.where(F.col(area).isNotNull())
            .groupBy("ProvCode", "building_class", area)
            .agg(F.count(F.lit(1)).alias("All_POP_Count"),
                 F.count_distinct(hh).alias("All_HH_Count"),
                 F.count_if(kept).alias("POP_Count"),
                 F.count_distinct(F.when(kept, hh)).alias("HH_Count")))


def surplus_duplicates(candidates: DataFrame) -> DataFrame:
    """Competing households, distinct keys and their difference per province and class."""
    return (candidates.groupBy("ProvCode", "building_class")
            .agg(F.count(F.lit(1)).alias("households"), F.count_distinct("key").alias("keys"))
            .withColumn("surplus", F.col("households") - F.col("keys")))


# ---------------------------------------------------------------------------
# Audit funnel: eleven successive elimination rules.

def _micros(c: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, `{c}`)")


def _first_order() -> Column:
    """Ascending struct whose minimum is the 'first' household: highest score,
    latest end, latest start (missing last), then lowest household id."""
    return F.struct(
        (-F.col("score")).alias("s"),
        F.col("end_time").isNull().alias("e_null"), (-_micros("end_time")).alias("e"),
        F.col("start_time").isNull().alias("t_null"), (-_micros("start_time")).alias("t"),
        F.col("hh_real"), F.col("hh_id"))


# Each rule: (statistic over the alive households of the group, rule to stay).
def _funnel_rules(alive: Column) -> list[tuple[Column, object]]:
    """The eleven rules; each statistic only looks at rows where ``alive`` holds."""
    end, start, score = F.col("end_time"), F.col("start_time"), F.col("score")
    first = F.col("first_order")
    has_end, has_start = end.isNotNull(), start.isNotNull()

    def top(c: Column, where: Column | None = None) -> Column:
        cond = alive if where is None else alive & where
        return F.max(F.when(cond, c))

    def least(c: Column, where: Column | None = None) -> Column:
        cond = alive if where is None else alive & where
        return F.min(F.when(cond, c))

    return [
        (top(score), lambda m: end.isNull() | (score == m)),
        (top(end), lambda m: end.isNull() | (end == m)),
        (top(start), lambda m: end.isNull() | (start == m)),
        (least(first, has_end), lambda m: end.isNull() | (first == m)),
        (top(score), lambda m: start.isNull() | (score == m)),
        (top(start), lambda m: start.isNull() | (start == m)),
        (least(first, has_start), lambda m: start.isNull() | (first == m)),
        (top(end), lambda m: end.eqNullSafe(m)),
        (top(score), lambda m: score == m),
        (top(start), lambda m: start.eqNullSafe(m)),
        (least(first), lambda m: first == m),
    ]


FUNNEL_STEPS = 11


def _step_counts(hh: DataFrame, steps: int) -> DataFrame:
    """Per group, survivors after each step, from the step at which each household dropped."""
    return hh.groupBy(*GROUP).agg(*[
        F.count_if(F.col("dropped_at").isNull() | (F.col("dropped_at") > s)).alias(f"s{s}")
        for s in range(steps + 1)])


def _funnel_small_groups(hh: DataFrame) -> DataFrame:
    """The rule chain as successive whole-group windows over one partitioning by group.

    Only used for groups of bounded size, so each window partition is small.
    """
    group = Window.partitionBy(*GROUP)
    for number in range(1, FUNNEL_STEPS + 1):
        alive = F.col("dropped_at").isNull()
        stat, keep = _funnel_rules(alive)[number - 1]
        stays = F.coalesce(keep(stat.over(group)), F.lit(False))
        hh = hh.withColumn("dropped_at", F.when(alive & ~stays, F.lit(number)).otherwise(F.col("dropped_at")))
    return hh


def _funnel_large_groups(hh: DataFrame) -> DataFrame:
    """The rule chain for very large groups: per step, a map-side combined aggregate
    joined back on (group, salt), with the lineage cut after every step."""
    for number in range(1, FUNNEL_STEPS + 1):
        alive = F.col("dropped_at").isNull()
        stat, keep = _funnel_rules(F.lit(True))[number - 1]
        stats = (hh.where(alive).groupBy(*GROUP)
                 .agg(stat.alias("_m"), F.max("salts").alias("_salts"))
                 .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
                 .drop("_salts"))
        stays = F.coalesce(keep(F.col("_m")), F.lit(False))
        hh = cut_lineage(hh.join(stats, [*GROUP, "salt"], "left")
                         .withColumn("dropped_at", F.when(alive & ~stays, F.lit(number)).otherwise(F.col("dropped_at")))
                         .drop("_m"))
    return hh


def dedup_funnel(candidates: DataFrame, split_households: int = SPLIT_HOUSEHOLDS) -> DataFrame:
    """Households still duplicated after each of the eleven rules, per province and class.

    Step 0 counts all competitors. Each step sees the survivors of the
    previous one, and its maximum covers every survivor of the key. A group's
    duplicates are max(survivors - 1, 0). Only groups with two or more
    households can contribute, so singletons skip the chain; every (province,
    class) with competitors still reports all twelve steps.

    Groups up to ``split_households`` households run the chain as windows
    over one partitioning by group. Larger groups are spread over several
    salts, and each step aggregates them map-side and joins the statistic back
    on (group, salt), so no task holds a whole large group.
    """
    n_steps = FUNNEL_STEPS
    # No more than (households / split_households) groups are large, so their list can be broadcast.
    large_groups = cut_lineage(
        candidates.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > split_households)
        .select(*GROUP, F.ceil(F.col("_size") / F.lit(split_households)).cast("int").alias("salts")))
    hh = candidates.withColumn("first_order", _first_order()).withColumn("dropped_at", F.lit(None).cast("int"))
    others = hh.join(F.broadcast(large_groups.select(*GROUP)), GROUP, "left_anti")
    in_group = F.count(F.lit(1)).over(Window.partitionBy(*GROUP))
    small = _funnel_small_groups(others.withColumn("_size", in_group).where("_size > 1"))
    counts = _step_counts(small, n_steps)
    if not large_groups.isEmpty():
        large = hh.join(F.broadcast(large_groups), GROUP).withColumn(
            "salt", F.pmod(F.xxhash64("hh_real", "hh_id"), F.col("salts")).cast("int"))
        counts = counts.unionByName(_step_counts(_funnel_large_groups(large), n_steps))
    step_ids = list(range(n_steps + 1))
    dup = counts.select("ProvCode", "building_class", F.explode(F.array(*[
        F.struct(F.lit(s).alias("step"), F.greatest(F.col(f"s{s}") - 1, F.lit(0)).alias("d"))
        for s in step_ids])).alias("x"))
    per_step = (dup.groupBy("ProvCode", "building_class", F.col("x.step").alias("step"))
                .agg(F.sum("x.d").alias("Duplicated")))
    classes = (candidates.select("ProvCode", "building_class").distinct()
               .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n_steps)))))
    return (classes.join(per_step, ["ProvCode", "building_class", "step"], "left")
            .select("ProvCode", "building_class", F.col("step").cast("int").alias("step"),
                    F.coalesce(F.col("Duplicated"), F.lit(0)).cast("long").alias("Duplicated")))
