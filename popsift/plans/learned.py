"""Model-based jobs: age prediction for persons without a usable age, and a
household duplicate scorer trained on the rule-based duplicate key.

Both build their features with DataFrame expressions and aggregations, and
train and score with Spark ML, so training and scoring are distributed over
all rows; nothing is collected to the driver except the fitted model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.functions.birth import MAX_PLAUSIBLE_AGE, UNKNOWN_YEAR, parse_age
from popsift.functions.text import is_blank, is_empty, normalize_code, parse_integer, strip_ws
from popsift.operators.ids import positions
from popsift.plans.reports import first_members
from popsift.presets import ADDRESS_KEY, CENSUS_YEAR, DEDUP_KEY, QUESTIONS
from popsift.session import cut_lineage
from popsift.sources.tables import read_table

# --- age ----------------------------------------------------------------------------

# Answer codes used as categories (trimmed; each distinct text is its own category).
AGE_CATEGORIES = ("Relationship", "Sex", "EducationalAttainment", "EmploymentStatus", "NationalityNumeric",
                  "MigrationCharecteristics", "DurationOfResidence", "Gender")
AGE_NUMERIC = ("household_size", "others_mean_age", "others_known", "head_age", "year_age", "year_known")


def is_person(df: DataFrame) -> Column:
    """Master rows standing for a person (not the placeholder of an empty unit):
    a person id, or any answer that is not a placeholder token."""
    answers = F.array(*[F.col(q) for q in QUESTIONS])
    answered = F.exists(answers, lambda v: ~is_blank(v))
    return ~is_empty("Population_No") | answered


def usable_age() -> Column:
    age = parse_age("Age_01")
    return F.when((age >= 0) & (age <= MAX_PLAUSIBLE_AGE), age.cast("double"))


def age_features(master: DataFrame) -> DataFrame:
    """Per person: answer codes, household size, ages of the other members and of
    the head, and the age implied by a usable birth year.

    Household figures are aggregations joined back, so a very large household
    is combined map-side rather than held by one task.
    """
    persons = master.where(is_person(master))
    household = F.coalesce(F.when(~is_empty("Household_No"), F.col("Household_No")), F.col("IDEN"))
    year = parse_integer("YearOfBirth")
    year_age = F.when((year != UNKNOWN_YEAR) & (year <= CENSUS_YEAR) & (year > CENSUS_YEAR - MAX_PLAUSIBLE_AGE),
                      (F.lit(CENSUS_YEAR) - year).cast("double"))
    rel = normalize_code("Relationship", 2)
    rows = persons.select(
        "IDEN", "ProvCode", "Age_01", F.col("ProvCode").alias("_p"), household.alias("_hh"),
        usable_age().alias("label"), year_age.alias("_year_age"), rel.alias("_rel"),
        *[F.coalesce(strip_ws(c), F.lit("")).alias(c) for c in AGE_CATEGORIES])
    per_household = rows.groupBy("_p", "_hh").agg(
        F.count(F.lit(1)).alias("household_size"),
        F.sum("label").alias("_age_sum"),
        F.count("label").alias("_age_n"),
        F.max(F.when(F.col("_rel") == "01", F.col("label"))).alias("_head_age"))
    own_known = F.col("label").isNotNull().cast("long")
    others_n = F.col("_age_n") - own_known
    others_sum = F.col("_age_sum") - F.coalesce(F.col("label"), F.lit(0.0))
    return (rows.join(per_household, ["_p", "_hh"], "inner")
            .withColumns({
                "others_known": others_n.cast("double"),
                "others_mean_age": F.when(others_n > 0, others_sum / others_n).otherwise(F.lit(-1.0)),
                "head_age": F.coalesce(F.when(F.col("_rel") != "01", F.col("_head_age")), F.lit(-1.0)),
                "year_age": F.coalesce(F.col("_year_age"), F.lit(-1.0)),
                "year_known": F.col("_year_age").isNotNull().cast("double"),
                "household_size": F.col("household_size").cast("double"),
            })
            .drop("_p", "_hh", "_age_sum", "_age_n", "_head_age", "_year_age", "_rel"))


class AgeModel:
    """Mean ages by answer code, and a regression on those means and the numeric features.

    A column may have any number of codes. An unseen code counts as the overall mean age.
    """

    def __init__(self, code_ages: DataFrame, mean_age: float, regression: PipelineModel | None = None):
        self.code_ages, self.mean_age, self.regression = code_ages, mean_age, regression

    def with_code_ages(self, features: DataFrame) -> DataFrame:
        """Adds the mean age of each answer code as ``<column>_age``."""
        for c in AGE_CATEGORIES:
            ages = self.code_ages.where(F.col("question") == c).select(F.col("code").alias(c), F.col("age").alias(c + "_age"))
            features = features.join(ages, c, "left").fillna(self.mean_age, [c + "_age"])
        return features

    def transform(self, features: DataFrame) -> DataFrame:
        """Adds ``prediction``, the predicted age."""
        return self.regression.transform(self.with_code_ages(features))


def age_pipeline(max_iter: int = 40, max_depth: int = 5, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=[c + "_age" for c in AGE_CATEGORIES] + list(AGE_NUMERIC),
                                outputCol="features")
    model = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                         maxIter=max_iter, maxDepth=max_depth, maxBins=64, seed=seed)
    return Pipeline(stages=[assembler, model])


def fit_age_model(features: DataFrame, prior_persons: int = 20, **params) -> AgeModel:
    """Train on every person with a usable age.

    A code's mean age is drawn towards the overall mean as if ``prior_persons`` more persons had
    that age, so rare codes do not give away the ages of the few who have them.
    """
    known = features.where(F.col("label").isNotNull())
    mean_age = known.agg(F.avg("label")).first()[0]
    answers = F.explode(F.array(*[F.struct(F.lit(c).alias("question"), F.col(c).alias("code")) for c in AGE_CATEGORIES]))
    code_ages = cut_lineage(known.select("label", answers.alias("answer")).groupBy("answer.question", "answer.code").agg(
        ((F.sum("label") + prior_persons * mean_age) / (F.count("*") + prior_persons)).alias("age")))
    model = AgeModel(code_ages, mean_age)
    model.regression = age_pipeline(**params).fit(cut_lineage(model.with_code_ages(known)))
    return model


def predict_ages(model: AgeModel, features: DataFrame) -> DataFrame:
    """Per person: the stated age when usable, else the model's prediction (whole years, 0 to 115)."""
    scored = model.transform(features)
    predicted = F.least(F.greatest(F.round("prediction"), F.lit(0.0)), F.lit(float(MAX_PLAUSIBLE_AGE)))
    return scored.select(
        "IDEN", "ProvCode", "Age_01",
        F.col("label").isNotNull().alias("age_known"),
        predicted.cast("int").alias("predicted_age"),
        F.coalesce(F.col("label"), predicted).cast("int").alias("age"))


def learned_age_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master persons with their stated or predicted age."""
    features = cut_lineage(age_features(read_table(spark, base_dir, "master_record")))
    return predict_ages(fit_age_model(features), features)


# --- duplicate households -------------------------------------------------------------

# Blocks that propose candidate pairs within a province. The narrow ones leave out what may be written
# differently, so that two spellings of one household meet even where its name or address is common.
BLOCKS = {
    "address": ("EA_Code_15", "HouseNumber", "RoomNumber"),
    "house": ("EA_Code_15", "HouseNumber"),
    "name": ("FirstName", "LastName"),
    "name_in_area": ("EA_Code_15", "FirstName", "LastName"),
    "name_and_year": ("FirstName", "LastName", "YearOfBirth"),
    "name_and_house_number": ("FirstName", "LastName", "HouseNumber"),
    "first_name_in_house": ("EA_Code_15", "HouseNumber", "FirstName"),
    "last_name_in_house": ("EA_Code_15", "HouseNumber", "LastName"),
    "first_name_and_year_in_area": ("EA_Code_15", "FirstName", "YearOfBirth"),
    "last_name_and_year_in_area": ("EA_Code_15", "LastName", "YearOfBirth"),
}
# Within a block, households stand in this order; like ones are near each other.
BLOCK_ORDER = ("EA_Code_15", "HouseNumber", "RoomNumber", "LastName", "FirstName", "YearOfBirth")
PAIR_FEATURES = (*[f"same_{c}" for c in ADDRESS_KEY], "first_name_distance", "last_name_distance",
                 "same_year", "year_gap", "size_gap")


def household_summaries(master: DataFrame) -> DataFrame:
    """One row per household: first member's key fields, birth year and household size."""
    households = first_members(master)
    sizes = (master.where(~is_empty("Household_No")).groupBy("ProvCode", "Household_No")
             .agg(F.count(F.lit(1)).alias("size")))
    return households.join(sizes, ["ProvCode", "Household_No"], "inner")


def block_members(households: DataFrame) -> DataFrame:
    """Each household once for every block it shares with others, with the block's smallest id and size.

    Besides ``BLOCKS``, households with the same duplicate key, nulls equal, form a block.
    """
    keys = [F.when(reduce(Column.__and__, [~is_empty(c) for c in cols]), F.struct(F.lit(block).alias("block"), F.to_json(F.struct(*cols)).alias("key")))
            for block, cols in BLOCKS.items()]
    keys.append(F.struct(F.lit("all").alias("block"), F.to_json(F.struct(*DEDUP_KEY), {"ignoreNullFields": "false"}).alias("key")))
    members = households.select("ProvCode", "Household_No", *BLOCK_ORDER, F.explode(F.array_compact(F.array(*keys))).alias("in"))
    members = members.select("ProvCode", "in.block", "in.key", "Household_No", *BLOCK_ORDER)
    sizes = members.groupBy("ProvCode", "block", "key").agg(F.min("Household_No").alias("anchor"), F.count("*").alias("members"))
    return members.join(sizes.where("members > 1"), ["ProvCode", "block", "key"])


def candidate_pairs(households: DataFrame, reach: int = 3) -> DataFrame:
    """Each household paired with the anchor (smallest id) of every block it shares and with the next ``reach`` there.

    Small blocks are thereby compared in full, and the pairs of a large one grow with its size, never with
    the square of it. Anchors are found by an aggregation and neighbours by a range-partitioned sort,
    so no task holds a whole block. Pairs proposed more than once are kept once.
    """
    members = cut_lineage(block_members(households))
    anchored = members.where(F.col("Household_No") != F.col("anchor")).select(
        "ProvCode", F.col("anchor").alias("household_a"), F.col("Household_No").alias("household_b"))
    block = ["ProvCode", "block", "key"]
    placed = positions(members.where("members > 2"), [], [*block, *BLOCK_ORDER, "Household_No"]).select(*block, "position", "Household_No")
    following = placed.withColumn("position", F.explode(F.array(*[F.col("position") + k for k in range(1, reach + 1)])))
    near = following.join(placed.withColumnRenamed("Household_No", "other"), [*block, "position"]).select(
        "ProvCode", F.least("Household_No", "other").alias("household_a"), F.greatest("Household_No", "other").alias("household_b"))
    return anchored.unionByName(near).distinct()


def pair_features(pairs: DataFrame, households: DataFrame) -> DataFrame:
    """Similarity of the two households' first members, and the rule-based label.

    The label is 1 when the two households share the whole duplicate key
    (address parts and first-member name) exactly, nulls equal.
    """
    fields = [*ADDRESS_KEY, "FirstName", "LastName", "YearOfBirth", "size"]
    fields = [c for c in dict.fromkeys(fields) if c != "ProvCode"]
    a = households.select("ProvCode", F.col("Household_No").alias("household_a"),
                          *[F.col(c).alias("a_" + c) for c in fields])
    b = households.select("ProvCode", F.col("Household_No").alias("household_b"),
                          *[F.col(c).alias("b_" + c) for c in fields])
    joined = pairs.join(a, ["ProvCode", "household_a"], "inner").join(b, ["ProvCode", "household_b"], "inner")
    key_equal = None
    for c in DEDUP_KEY:
        eq = F.lit(True) if c == "ProvCode" else F.col("a_" + c).eqNullSafe(F.col("b_" + c))
        key_equal = eq if key_equal is None else key_equal & eq

    def distance(c: str) -> Column:
        x, y = F.coalesce(F.col("a_" + c), F.lit("")), F.coalesce(F.col("b_" + c), F.lit(""))
        longest = F.greatest(F.length(x), F.length(y), F.lit(1))
        return (F.levenshtein(x, y) / longest).cast("double")

    ya, yb = parse_integer("a_YearOfBirth"), parse_integer("b_YearOfBirth")
    same = {f"same_{c}": (F.lit(1.0) if c == "ProvCode"
                          else F.col("a_" + c).eqNullSafe(F.col("b_" + c)).cast("double")) for c in ADDRESS_KEY}
    return joined.select(
        "ProvCode", "household_a", "household_b",
        key_equal.cast("double").alias("label"),
        *[v.alias(k) for k, v in same.items()],
        distance("FirstName").alias("first_name_distance"),
        distance("LastName").alias("last_name_distance"),
        F.coalesce((ya == yb).cast("double"), F.lit(0.0)).alias("same_year"),
        F.coalesce(F.abs(ya - yb).cast("double"), F.lit(-1.0)).alias("year_gap"),
        F.abs(F.col("a_size") - F.col("b_size")).cast("double").alias("size_gap"))


def matcher_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(PAIR_FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[assembler, model])


def fit_matcher(features: DataFrame, **params) -> PipelineModel:
    return matcher_pipeline(**params).fit(features)


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each candidate pair with the model's duplicate probability and the rule-based decision."""
    scored = model.transform(features)
    return scored.select(
        "ProvCode", "household_a", "household_b",
        vector_to_array(F.col("probability")).getItem(1).alias("score"),
        (F.col("label") == 1.0).alias("rule_match"))


def learned_duplicate_matcher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate household pairs with a learned duplicate probability and the rule-based decision."""
    master = read_table(spark, base_dir, "master_record")
    households = household_summaries(master)
    features = cut_lineage(pair_features(candidate_pairs(households), households))
    return score_pairs(fit_matcher(features), features)
