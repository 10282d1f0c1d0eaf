"""The replacement audit agrees with the survivors and the rows removed by deduplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from popsift.plans import dedup


def test_every_loser_is_listed_once_against_a_survivor(spark, odd_dir):
    out = dedup.dedup_replacements(spark, odd_dir).cache()
    survivors = dedup.survivor_choice(spark, odd_dir)
    # Each removed first member appears once, never as its own survivor.
    assert out.select("removed_iden").distinct().count() == out.count()
    assert out.where(F.col("removed_iden") == F.col("survivor_iden")).count() == 0
    # Losers of a group number its size minus one, and their survivor is the group's.
    per_survivor = out.groupBy("survivor_iden", "group_households").count()
    assert per_survivor.where(F.col("count") != F.col("group_households") - 1).count() == 0
    listed = per_survivor.select(F.col("survivor_iden").alias("winner_iden"))
    assert listed.join(survivors, ["winner_iden"], "left_anti").count() == 0
    assert survivors.count() == listed.count()


def test_removed_households_are_those_missing_from_the_kept_rows(spark, small_dir):
    out = dedup.dedup_replacements(spark, small_dir)
    kept = dedup.dedup_households(spark, small_dir).select("IDEN")
    removed = out.select(F.col("removed_iden").alias("IDEN"))
    assert removed.join(kept, ["IDEN"], "left_semi").count() == 0


def test_rows_without_a_residing_code_stay_when_their_household_loses(spark):
    from popsift.operators.dedup import mark_kept

    # Invented household that lost, with a residing row and one whose code is missing.
    rows = spark.createDataFrame([("10", "c", True, "h1", "1"), ("10", "c", True, "h1", None)],
                                 "ProvCode string, building_class string, hh_real boolean, hh_id string, Residing string")
    losers = rows.select("ProvCode", "building_class", "hh_real", "hh_id").distinct()
    assert {r.Residing: r.kept for r in mark_kept(rows, losers).collect()} == {"1": False, None: True}
