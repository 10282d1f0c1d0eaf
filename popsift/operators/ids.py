"""Identifiers: row positions, surrogate ids, scrambled, sequential and fresh ids.

Numbering rows within a group must not put a large group into one task, so
positions come from a range-partitioned sort: each partition numbers its rows
locally, and a small table of per-(partition, group) counts gives every
partition its offset within the group.

The sorted, partition-tagged rows are checkpointed before the counts are
taken. A range partitioning depends on a random sample of its input (seeded
per evaluation), so two evaluations, or a recomputation after a lost
executor, could draw different bounds and place rows in different
partitions; reading both the counts and the rows from one checkpoint keeps
every position consistent. Within the checkpoint's own plan, the shuffles
upstream of the sample are computed once and shared with the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsift.functions.text import is_empty
from popsift.session import cut_lineage

# An odd multiplier not divisible by 5 is invertible modulo any power of ten,
# so n -> (a*n + b) mod 10^d permutes the d-digit suffixes.
SCRAMBLE_MULTIPLIER = 7_340_033
SCRAMBLE_OFFSET = 31_415_926


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
              name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row within its group in the given order.

    ``order`` should make rows distinct (rows tied in every order column get
    distinct positions in an unspecified order). The sort is range-partitioned
    on (group, order), so one group may span many tasks.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group] + _order_columns(order)
    ordered = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_pid", "_first", "_offset", *[F.col(g).alias("_g_" + g) for g in group])
    cond = tagged["_pid"] == offsets["_pid"]
    for g in group:
        cond = cond & tagged[g].eqNullSafe(offsets["_g_" + g])
    joined = tagged.join(offsets, cond, "inner").drop(offsets["_pid"]).drop(*["_g_" + g for g in group])
    return (joined.withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + 1)
            .drop("_pid", "_mono", "_first", "_offset"))


def group_numbers(df: DataFrame, group: Sequence[str], name: str = "number") -> DataFrame:
    """Adds a 0-based number unique within each group, in no particular order.

    No global sort: each partition is sorted locally by group, so a group's
    rows form one block per partition, and per-(partition, group) counts give
    each block its offset within the group. A large group is numbered by all
    the tasks that hold it. The tagged rows are checkpointed before counting:
    the counting branch reads fewer columns, so without one materialisation
    its upstream exchanges could be planned, coalesced or split differently
    and place rows in other partitions than the numbering branch.
    """
    local = df.sortWithinPartitions(*[F.col(g).asc_nulls_last() for g in group])
    tagged = local.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_pid", "_first", "_offset", *[F.col(g).alias("_g_" + g) for g in group])
    cond = tagged["_pid"] == offsets["_pid"]
    for g in group:
        cond = cond & tagged[g].eqNullSafe(offsets["_g_" + g])
    joined = tagged.join(offsets, cond, "inner").drop(offsets["_pid"]).drop(*["_g_" + g for g in group])
    return (joined.withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_pid", "_mono", "_first", "_offset"))


def scramble(n: Column, digits: int, multiplier: int = SCRAMBLE_MULTIPLIER,
             offset: int = SCRAMBLE_OFFSET) -> Column:
    """A d-digit text permutation of 0 <= n < 10^d (exact decimal arithmetic)."""
    modulus = 10 ** digits
    dec = "decimal(38,0)"
    value = F.pmod(n.cast(dec) * F.lit(multiplier % modulus).cast(dec) + F.lit(offset % modulus).cast(dec),
                   F.lit(modulus).cast(dec))
    return F.lpad(value.cast("string"), digits, "0")


def unscramble(text: Column, digits: int, multiplier: int = SCRAMBLE_MULTIPLIER,
               offset: int = SCRAMBLE_OFFSET) -> Column:
    """Inverse of :func:`scramble` for d-digit text."""
    modulus = 10 ** digits
    inverse = pow(multiplier % modulus, -1, modulus)
    dec = "decimal(38,0)"
    shifted = F.pmod(text.cast(dec) - F.lit(offset % modulus).cast(dec), F.lit(modulus).cast(dec))
    return F.pmod(shifted * F.lit(inverse).cast(dec), F.lit(modulus).cast(dec)).cast("long")


def assign_scrambled_ids(df: DataFrame, prefix: str | Column, order: Sequence[str | Column] | None,
                         digits: int = 8, name: str = "IDEN") -> DataFrame:
    """Identifier = prefix ('' if null) + ``digits`` scrambled digits, unique per prefix.

    Rows are numbered 0..n-1 per prefix and the number is permuted over the
    d-digit space, so ids are distinct and look unordered. With ``order`` the
    numbering follows it, and a rerun over the same input gives the same ids;
    with ``order=None`` rows are numbered without a global sort
    (:func:`group_numbers`), which is cheaper when only uniqueness matters.
    The job fails when a prefix has more rows than suffixes.
    """
    prefix_col = F.coalesce(F.col(prefix) if isinstance(prefix, str) else prefix, F.lit(""))
    with_prefix = df.withColumn("_prefix", prefix_col)
    if order is None:
        numbered = group_numbers(with_prefix, ["_prefix"], name="_n").withColumn("_n", F.col("_n") + 1)
    else:
        numbered = positions(with_prefix, ["_prefix"], order, name="_n")
    capacity = 10 ** digits
    n = F.col("_n") - 1
    guarded = F.when(n < capacity, n).otherwise(
        F.raise_error(F.concat(F.lit("identifier space exhausted for prefix "), F.col("_prefix"))))
    return numbered.withColumn(name, F.concat(F.col("_prefix"), scramble(guarded, digits))).drop("_prefix", "_n")


def taken_suffixes(existing: DataFrame, digits: int, column: str = "IDEN") -> DataFrame:
    """(prefix, number) of existing ids that end in exactly ``digits`` digits after their prefix."""
    c = F.col(column)
    length = F.length(c)
    tail = F.substring(c, -digits, digits)
    return (existing.where(c.isNotNull() & (length >= digits) & tail.rlike(f"^[0-9]{{{digits}}}$"))
            .select(F.expr(f"substring(`{column}`, 1, length(`{column}`) - {digits})").alias("_prefix"),
                    tail.alias("_suffix")))


def free_numbers(needed: DataFrame, taken: DataFrame, block: int = 1_000) -> DataFrame:
    """``_prefix, _k, _free``: for each prefix its ``_needed`` smallest positive numbers not in ``taken`` (``_prefix, _t``).

    Taken numbers are gathered in blocks of ``block`` numbers. Running totals over the blocks tell how many free numbers lie
    before each one, so only the blocks that hold wanted numbers are opened. Existing ids are neither
    sorted nor moved as rows: they only fill their block's set.
    """
    used = (taken.join(needed.select("_prefix"), ["_prefix"], "left_semi").where(F.col("_t") > 0)
            .groupBy("_prefix", F.expr(f"(_t - 1) div {block}").alias("_block")).agg(F.collect_set("_t").alias("_used")))
    totals = used.groupBy("_prefix").agg(F.sum(F.size("_used")).alias("_taken"))
    # The k-th free number is at most k plus the count of taken ones.
    last = F.expr(f"(_needed + coalesce(_taken, 0) - 1) div {block}")
    blocks = (needed.join(totals, ["_prefix"], "left")
              .select("_prefix", "_needed", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_block"))
              .join(used, ["_prefix", "_block"], "left")
              .withColumn("_used", F.coalesce("_used", F.array().cast("array<bigint>"))))
    earlier = Window.partitionBy("_prefix").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opened = blocks.withColumn("_before", F.coalesce(F.sum(block - F.size("_used")).over(earlier), F.lit(0)))
    first = F.col("_block") * block + 1
    numbers = F.array_except(F.sequence(first, first + block - 1), "_used")
    return (opened.where(F.col("_before") < F.col("_needed"))
            .select("_prefix", "_needed", "_before", F.posexplode(numbers).alias("_at", "_free"))
            .select("_prefix", (F.col("_before") + F.col("_at") + 1).alias("_k"), "_free", "_needed")
            .where(F.col("_k") <= F.col("_needed")).drop("_needed"))


def with_free_numbers(rows: DataFrame, taken: DataFrame, key: Sequence[str]) -> DataFrame:
    """Adds ``_free``: rows of a ``_prefix``, in order of ``key``, get its smallest numbers not in ``taken``.

    Only the prefix and the key are sorted and numbered; the numbers are then joined to the rows. Rows that
    agree in the key must be copies of each other, and each of them gets a number.
    """
    group = ["_prefix", *key]
    copies = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_copies"))
    single = copies.select(*group, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    placed = cut_lineage(positions(single, ["_prefix"], [*key, "_copy"], name="_k"))
    needed = placed.groupBy("_prefix").agg(F.max("_k").alias("_needed"))
    numbers = placed.join(free_numbers(needed, taken), ["_prefix", "_k"]).select(
        *[F.col(c).alias("_n_" + c) for c in (*group, "_copy")], "_free")
    same_key = Window.partitionBy(*group).orderBy(F.lit(0))
    counted = rows.withColumn("_copy", F.row_number().over(same_key))
    cond = counted["_copy"] == numbers["_n__copy"]
    for c in group:
        cond = cond & counted[c].eqNullSafe(numbers["_n_" + c])
    return counted.join(numbers, cond).drop("_copy", *[c for c in numbers.columns if c != "_free"])


def _prefixed(df: DataFrame, prefix: str | Column) -> DataFrame:
    return df.withColumn("_prefix", F.coalesce(F.col(prefix) if isinstance(prefix, str) else prefix, F.lit("")))


def _checked(number: Column, most: int) -> Column:
    return F.when(number <= most, number).otherwise(
        F.raise_error(F.concat(F.lit("identifier space exhausted for prefix "), F.col("_prefix"))))


def assign_sequential_ids(df: DataFrame, existing: DataFrame, prefix: str | Column, key: Sequence[str],
                          digits: int = 8, name: str = "IDEN", existing_column: str = "IDEN") -> DataFrame:
    """Identifier = prefix + the smallest ``digits``-digit numbers from 1 not already used.

    The k-th row of a prefix, in order of ``key``, gets the k-th free number. Rows that agree in ``key`` must be copies.
    """
    taken = taken_suffixes(existing, digits, existing_column).select("_prefix", F.col("_suffix").cast("long").alias("_t"))
    numbered = with_free_numbers(_prefixed(df, prefix), taken, key)
    number = _checked(F.col("_free"), 10 ** digits - 1)
    return (numbered.withColumn(name, F.concat(F.col("_prefix"), F.lpad(number.cast("string"), digits, "0")))
            .drop("_prefix", "_free"))


def assign_fresh_ids(df: DataFrame, existing: DataFrame, prefix: str | Column, key: Sequence[str],
                     digits: int = 16, name: str = "IDEN", existing_column: str = "IDEN") -> DataFrame:
    """Identifier = prefix + ``digits`` scrambled digits used by no existing id or other row.

    Existing suffixes are mapped back through the permutation, the rows take the smallest free numbers in that space in order
    of ``key``, and those are permuted forward, so the result is unique, avoids every existing id and is
    stable on a rerun. Rows that agree in ``key`` must be copies.
    """
    taken = taken_suffixes(existing, digits, existing_column).select(
        "_prefix", (unscramble(F.col("_suffix"), digits) + 1).alias("_t"))
    numbered = with_free_numbers(_prefixed(df, prefix), taken, key)
    number = _checked(F.col("_free"), 10 ** digits) - 1
    return numbered.withColumn(name, F.concat(F.col("_prefix"), scramble(number, digits))).drop("_prefix", "_free")


def fill_surrogate_ids(df: DataFrame, columns: Sequence[str], row_id: str = "IDEN",
                       suffix: str = "_filled") -> DataFrame:
    """Copies each id column, replacing null or '' with a surrogate built from ``row_id``.

    A surrogate is the row id behind a run of '~' longer than any real id in
    the column, so it can equal no real id, and distinct row ids give distinct
    surrogates.
    """
    lengths = df.agg(*[F.max(F.when(~is_empty(c), F.length(c))).alias(c) for c in columns]).first()
    out = df
    for c in columns:
        longest = int(lengths[c] or 0)
        surrogate = F.concat(F.lit("~" * (longest + 1)), F.col(row_id))
        out = out.withColumn(c + suffix, F.when(is_empty(c), surrogate).otherwise(F.col(c)))
    return out
