"""Field enumeration records: activity filters, hierarchy flattening, area control and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsift.functions.text import is_empty, strip_ws
from popsift.presets import (
    ACCEPTED_SUPERVISOR_STATUS,
    CAPITAL_DISTRICT_PREFIX,
    CAPITAL_PROVINCE,
    CITIZEN_MARKER,
    SOURCE_CITIZEN,
    SOURCE_FIELD,
)
from popsift.schema import MASTER_RECORD

LOCATION_TEXT = ("HouseNumber", "RoomNumber", "RoadName", "AlleyWayName", "AlleyName", "DistName")


def filter_active(df: DataFrame, require_assignment: bool = False) -> DataFrame:
    """Active, supervisor-accepted records (exact status match; null fails).

    Buildings also need an assignment id that is not null ('' passes).
    """
    cond = (F.col("IsActive") == 1) & F.col("ApproveStatusSupCode").isin(list(ACCEPTED_SUPERVISOR_STATUS))
    if require_assignment:
        cond = cond & F.col("AssignDetailId").isNotNull()
    return df.where(cond)


def unique_areas(control: DataFrame, key: str = "EA_CODE_15",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Areas listed exactly once in area control, with their attributes.

    An area listed twice is ambiguous and is treated as missing. Counting is an
    aggregation, so a heavily repeated code is combined map-side.
    """
    columns = [c for c in (columns or control.columns) if c != key]
    aggs = [F.count(F.lit(1)).alias("_listed")] + [F.first(c).alias(c) for c in columns]
    return control.groupBy(key).agg(*aggs).where(F.col("_listed") == 1).drop("_listed")


def approved_areas(control: DataFrame, key: str = "EA_CODE_15",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Areas listed once whose province approval is exactly 'Y'."""
    return unique_areas(control, key, columns).where(F.col("ApproveStatusProv") == "Y")


def crowded_parents(children: DataFrame, keys: Sequence[str], least: int) -> dict[str, int]:
    """Parents with more than two tasks' fair share of all children (and more than ``least``), with the tasks they call for.

    A frequency sketch finds them in one pass over the key columns, so there are at most half as many as tasks.
    Parents are named by :func:`joint_key`.
    """
    tasks = int(children.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = F.expr(f"approx_top_k(_key, {tasks}, {min(16 * tasks + 100, 1_000_000)})")
    rows, top = children.select(joint_key(keys).alias("_key")).agg(F.count(F.lit(1)), sketch).first()
    return {item: -(-count * tasks // rows) for item, count in top or [] if count > max(2 * rows / tasks, least)}


def joint_key(keys: Sequence[str]) -> Column:
    """One text for several key columns, different for different keys."""
    return F.concat_ws("\u0001", *[F.col(k) for k in keys])


def left_join_children(parents: DataFrame, children: DataFrame, keys: dict[str, str], least: int = 100_000) -> DataFrame:
    """Parents with their children; a parent without any stays as one row with null child columns.

    ``keys`` maps parent columns to child columns, and child keys are never null. Both sides are read once. The
    children of a crowded parent (see :func:`crowded_parents`) are dealt out over several tasks, each of which
    gets a copy of the parent. A crowded parent has children, so its copies without any are dropped.
    """
    cond = F.lit(True)
    crowded = crowded_parents(children, list(keys.values()), least)
    if crowded:
        parts = F.broadcast(children.sparkSession.createDataFrame(list(crowded.items()), "_crowded string, _parts long"))
        parents = (parents.join(parts, joint_key(list(keys)) == F.col("_crowded"), "left")
                   .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_parts") - 1, F.lit(0))))))
        dealt = F.pmod(F.xxhash64(*children.columns), F.coalesce("_parts", F.lit(1)))
        children = (children.join(parts, joint_key(list(keys.values())) == F.col("_crowded"), "left")
                    .withColumn("_child_part", dealt).drop("_crowded", "_parts"))
        cond = F.col("_part") == F.col("_child_part")
    for parent_key, child_key in keys.items():
        cond = cond & (parents[parent_key] == children[child_key])
    joined = parents.join(children, cond, "left")
    if crowded:
        joined = joined.where(F.col("_crowded").isNull() | F.col("_child_part").isNotNull()).drop(
            "_crowded", "_parts", "_part", "_child_part")
    return joined


def join_households(building: DataFrame, household: DataFrame, household_prefix: str = "Household_",
                    least: int = 100_000) -> DataFrame:
    """Buildings with their households: one row per household, plus one row per
    building without households (household columns null).

    Households join on ``Building_No``; a null or '' key never matches. Household
    columns that clash with building columns get ``household_prefix``; the
    household's own ``Household_No`` keeps its name.
    """
    b_cols = set(building.columns)

    def household_name(c: str) -> str:
        if c == "Building_No":
            return "_hh_building"
        return household_prefix + c if c in b_cols and c != "Household_No" else c

    hh = household.where(~is_empty("Building_No"))
    hh = hh.select(*[F.col(c).alias(household_name(c)) for c in hh.columns])
    return left_join_children(building, hh, {"Building_No": "_hh_building"}, least).drop("_hh_building")


def join_persons(units: DataFrame, person: DataFrame, how: str = "left", person_prefix: str = "Population_",
                 parent_columns: Sequence[str] | None = None, least: int = 100_000) -> DataFrame:
    """Units (building-household rows) with their persons.

    Persons join on (``Building_No``, ``Household_No``); null or '' keys never
    match. With ``how='left'`` a unit without persons stays as one row with
    null person columns; ``how='inner'`` keeps person rows only. Person columns
    that clash with ``parent_columns`` (by default the units' columns) get
    ``person_prefix``; ``Population_No`` keeps its name.
    """
    taken = set(parent_columns if parent_columns is not None else units.columns)

    def person_name(c: str) -> str:
        if c == "Population_No":
            return c
        return person_prefix + c if c in taken or c in ("Building_No", "Household_No") else c

    pp = person.where(~is_empty("Building_No") & ~is_empty("Household_No"))
    pp = pp.select(*[F.col(c).alias(person_name(c)) for c in pp.columns])
    pb, ph = person_prefix + "Building_No", person_prefix + "Household_No"
    if how == "inner":
        return units.join(pp, (units["Building_No"] == pp[pb]) & (units["Household_No"] == pp[ph]), "inner")
    return left_join_children(units, pp, {"Building_No": pb, "Household_No": ph}, least)


def flatten_hierarchy(building: DataFrame, household: DataFrame, person: DataFrame,
                      household_prefix: str = "Household_", person_prefix: str = "Population_",
                      least: int = 100_000) -> DataFrame:
    """One row per person, plus one row per building without households and per
    household without persons.

    Households join buildings on ``Building_No``; persons join households on
    (``Building_No``, ``Household_No``). Null or '' keys never match, so such
    children vanish with the other orphans. Household and person columns that
    clash with building columns get a level prefix; the join keys keep the
    parent's name and the children's ids keep their own names. Each table is read
    once; a parent with more than ``least`` children and more than a task's share of them
    is split over several tasks.
    """
    units = join_households(building, household, household_prefix, least)
    return join_persons(units, person, "left", person_prefix, least=least)


def attach_areas(df: DataFrame, areas: DataFrame, how: str = "left",
                 key: str = "EA_Code_15", area_key: str = "EA_CODE_15",
                 prefix: str = "Area_") -> DataFrame:
    """Join area attributes by area code; clashing area columns get ``prefix``."""
    # Spark resolves names case-insensitively, so the area key is renamed
    # before the join rather than dropped by name afterwards.
    own = {c.lower() for c in df.columns}
    renamed = areas.select(*[F.col(c).alias("_area_key" if c == area_key
                                            else (prefix + c if c.lower() in own else c))
                             for c in areas.columns])
    return df.join(renamed, df[key] == renamed["_area_key"], how).drop("_area_key")


def label_mismatches(df: DataFrame, labels: DataFrame,
                     keys: Sequence[str] = ("ProvCode", "RegCode"),
                     label_columns: Sequence[str] = ("ProvName", "RegName")) -> DataFrame:
    """Distinct (codes, found labels) whose labels differ from the label table, with row counts.

    Rows whose code combination is not in the label table are ignored. A label
    differs when it is not equal null-safely (exact text).
    """
    expected = F.broadcast(labels.select(*keys, *[F.col(c).alias("expected_" + c) for c in label_columns]))
    joined = df.select(*keys, *label_columns).join(expected, list(keys), "inner")
    differs = None
    for c in label_columns:
        d = ~F.col(c).eqNullSafe(F.col("expected_" + c))
        differs = d if differs is None else differs | d
    return (joined.where(differs)
            .groupBy(*keys, *label_columns, *["expected_" + c for c in label_columns])
            .agg(F.count(F.lit(1)).alias("rows")))


def repair_labels(df: DataFrame, labels: DataFrame, keys: Sequence[str] = ("RegCode", "ProvCode"),
                  label_columns: Sequence[str] = ("ProvName", "RegName")) -> DataFrame:
    """Overwrite labels from the label table where the code combination is known."""
    fixes = F.broadcast(labels.select(*keys, *[F.col(c).alias("_fix_" + c) for c in label_columns])
                        .dropDuplicates(list(keys)).withColumn("_known", F.lit(True)))
    out = df.join(fixes, list(keys), "left")
    matched = F.coalesce(F.col("_known"), F.lit(False))
    out = out.withColumns({c: F.when(matched, F.col("_fix_" + c)).otherwise(F.col(c)) for c in label_columns})
    return out.select(*df.columns)


def force_municipal_village(df: DataFrame, area_column: str = "AreaCode",
                            village_column: str = "VilCode") -> DataFrame:
    """Municipal buildings (own area code '1') have village code '00'."""
    return df.withColumn(village_column,
                         F.when(F.col(area_column) == "1", F.lit("00")).otherwise(F.col(village_column)))


def backfill_from_areas(df: DataFrame, area_code: str = "Area_AreaCode", vill_code: str = "VillCode",
                        vill_name: str = "VillName") -> DataFrame:
    """Fill a blank area code from the area, and a short village code and its name together.

    Both village columns are tested on the code as it stands before this step,
    and are replaced even by blanks from the area.
    """
    short_village = F.col("VilCode").isNull() | (F.length("VilCode") < 2)
    return df.withColumns({
        "AreaCode": F.when(is_empty("AreaCode"), F.col(area_code)).otherwise(F.col("AreaCode")),
        "VilCode": F.when(short_village, F.col(vill_code)).otherwise(F.col("VilCode")),
        "VilName": F.when(short_village, F.col(vill_name)).otherwise(F.col("VilName")),
    })


def clean_location_text(df: DataFrame, columns: Sequence[str] = LOCATION_TEXT) -> DataFrame:
    """Trim location text; in the capital, drop one leading district prefix from DistName."""
    out = df.withColumns({c: strip_ws(c) for c in columns if c in df.columns})
    if "DistName" in df.columns:
        stripped = strip_ws(F.regexp_replace(F.col("DistName"), "^" + CAPITAL_DISTRICT_PREFIX, ""))
        out = out.withColumn("DistName", F.when(F.col("ProvCode") == CAPITAL_PROVINCE, stripped)
                             .otherwise(F.col("DistName")))
    return out


def clean_master_text(df: DataFrame) -> DataFrame:
    """District names of the capital without their prefix, creator names trimmed; other text stays as stored."""
    district = strip_ws(F.regexp_replace(strip_ws("DistName"), "^" + CAPITAL_DISTRICT_PREFIX, ""))
    return df.withColumns({
        "DistName": F.when(F.col("ProvCode") == CAPITAL_PROVINCE, district).otherwise(F.col("DistName")),
        "Household_CrtdByName": strip_ws("Household_CrtdByName")})


def in_master_layout(df: DataFrame) -> DataFrame:
    """The 54 master columns; columns the frame lacks are null."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in MASTER_RECORD.fields])


def tag_source(creator_name: str | Column = "Household_CrtdByName") -> Column:
    """Lineage code: citizen-entered households are '2', all other field rows '1'."""
    c = F.col(creator_name) if isinstance(creator_name, str) else creator_name
    return F.when(F.coalesce(c.contains(CITIZEN_MARKER), F.lit(False)), F.lit(SOURCE_CITIZEN)) \
        .otherwise(F.lit(SOURCE_FIELD))
