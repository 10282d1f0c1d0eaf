"""Model-based jobs: held-out accuracy against a trivial predictor, and the
shape of their outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from popsift.plans import learned
from popsift.sources.tables import read_table


def test_age_model_beats_the_mean_on_held_out_persons(spark, medium_dir):
    features = learned.age_features(read_table(spark, medium_dir, "master_record")).where("label is not null")
    train, test = features.randomSplit([0.8, 0.2], seed=11)
    model = learned.fit_age_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    model_error = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    mean_error = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    assert model_error < 0.5 * mean_error


def test_age_imputation_gives_every_person_one_age(spark, odd_dir):
    out = learned.learned_age_imputation(spark, odd_dir)
    master = read_table(spark, odd_dir, "master_record")
    persons = master.where(learned.is_person(master))
    assert out.count() == persons.count()
    assert out.where(F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 115)).count() == 0
    # A usable stated age is kept as it is.
    kept = out.where("age_known").join(persons.select("IDEN", "Age_01"), ["IDEN", "Age_01"])
    assert kept.where(F.col("age") != F.bround(F.col("Age_01").cast("double"), 0)).count() == 0


def test_age_model_takes_any_number_of_codes_and_scores_unseen_ones(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 300 / 4).alias("label"), *[F.lit("1").alias(c) for c in learned.AGE_CATEGORIES if c != "NationalityNumeric"],
        (F.col("id") % 300).cast("string").alias("NationalityNumeric"), *[F.lit(0.0).alias(c) for c in learned.AGE_NUMERIC])
    model = learned.fit_age_model(rows, max_iter=3)
    ages = {r.NationalityNumeric: r.prediction for r in model.transform(
        rows.limit(1).drop("NationalityNumeric").crossJoin(
            spark.createDataFrame([("3",), ("290",), ("unseen",)], "NationalityNumeric string"))).collect()}
    assert ages["3"] < ages["unseen"] < ages["290"]


def test_candidate_pairs_grow_linearly_and_never_pair_a_household_with_itself(spark, odd_dir):
    households = learned.household_summaries(read_table(spark, odd_dir, "master_record"))
    pairs = learned.candidate_pairs(households)
    assert pairs.where(F.col("household_a") == F.col("household_b")).count() == 0
    assert pairs.count() <= len(learned.BLOCKS) * households.count()
    assert pairs.count() == pairs.distinct().count()


def test_matcher_separates_rule_matches_on_held_out_pairs(spark, medium_dir):
    households = learned.household_summaries(read_table(spark, medium_dir, "master_record"))
    features = learned.pair_features(learned.candidate_pairs(households), households)
    train, test = features.randomSplit([0.7, 0.3], seed=5)
    scored = learned.score_pairs(learned.fit_matcher(train), test)
    correct = scored.where((F.col("score") >= 0.5) == F.col("rule_match")).count()
    total = scored.count()
    majority = max(scored.where("rule_match").count(), scored.where("not rule_match").count())
    assert total > 0
    assert correct >= majority
    assert correct / total >= 0.9


def test_misspelt_duplicates_with_common_names_become_pairs(spark, medium_dir):
    """One province, 25 names in all; every tenth household has a made-up copy with one field written differently."""
    number = F.pmod(F.xxhash64("Household_No"), F.lit(1000))
    households = learned.household_summaries(read_table(spark, medium_dir, "master_record")).where("HouseNumber is not null").withColumns({
        "ProvCode": F.lit("10"), "FirstName": F.concat(F.lit("Anna"), number % 5), "LastName": F.concat(F.lit("Berg"), (number / 5).cast("int") % 5)})
    field = (number / 10).cast("int") % 3
    copies = households.where(number % 10 == 0).withColumns({
        "original": F.col("Household_No"), "Household_No": F.concat(F.lit("~"), "Household_No"),
        "HouseNumber": F.when(field == 0, F.concat("HouseNumber", F.lit("/1"))).otherwise(F.col("HouseNumber")),
        "FirstName": F.when(field == 1, F.lit("Ana")).otherwise(F.col("FirstName")),
        "LastName": F.when(field == 2, F.lit("Brg")).otherwise(F.col("LastName"))})
    everyone = households.unionByName(copies.drop("original")).localCheckpoint()
    pairs = learned.candidate_pairs(everyone).localCheckpoint()
    planted = copies.select(F.col("original").alias("household_a"), F.col("Household_No").alias("household_b")).localCheckpoint()
    assert planted.count() > 50
    assert planted.join(pairs, ["household_a", "household_b"], "left_anti").count() <= 0.02 * planted.count()
    assert pairs.count() <= len(learned.BLOCKS) * everyone.count()
