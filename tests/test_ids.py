"""Identifier assignment against brute force on small rows the test builds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from popsift.operators.ids import assign_sequential_ids, free_numbers, group_numbers, positions, scramble, unscramble


def _free_numbers(taken: set[int], count: int) -> list[int]:
    out, n = [], 0
    while len(out) < count:
        n += 1
        if n not in taken:
            out.append(n)
    return out


def test_sequential_ids_take_the_smallest_free_numbers_in_order(spark):
    rng = random.Random(17)
    prefixes = ["", "A1", "B22", "C"]
    existing, rows, expected = [], [], {}
    for p in prefixes:
        taken = set(rng.sample(range(1, 40), rng.randint(0, 15)))
        existing += [p + f"{t:08d}" for t in taken]
        # Odd existing ids: too short, not digits, another prefix's shape.
        existing += [p + "123", p + "12a45678"]
        n = rng.randint(0, 12)
        for i in range(n):
            rows.append((p if p else None, 1000 + i, rng.randint(1, 3)))
        order = sorted(range(n), key=lambda i: (1000 + i))
        free = _free_numbers(taken, n)
        for rank, i in enumerate(order):
            expected[(p, 1000 + i)] = p + f"{free[rank]:08d}"
    df = spark.createDataFrame(rows, "prefix string, house long, size int")
    ex = spark.createDataFrame([(e,) for e in existing], "IDEN string")
    out = assign_sequential_ids(df, ex, F.col("prefix"), ["house"]).collect()
    got = {((r.prefix or ""), r.house): r.IDEN for r in out}
    assert got == expected


def test_positions_and_group_numbers_cover_each_group_exactly(spark):
    rows = [(g, i) for g in ("a", "b", None) for i in range(50 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    ranked = positions(df, ["g"], ["i"]).collect()
    by_group: dict = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.i, r.position))
    for pairs in by_group.values():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1))
    numbered = group_numbers(df, ["g"]).collect()
    sets: dict = {}
    for r in numbered:
        sets.setdefault(r.g, []).append(r.number)
    for g, numbers in sets.items():
        assert sorted(numbers) == list(range(len(numbers)))


def test_scramble_is_a_permutation_with_an_inverse(spark):
    df = spark.range(0, 1000).select(F.col("id"), scramble(F.col("id"), 3).alias("s"))
    back = df.select("id", "s", unscramble(F.col("s"), 3).alias("back")).collect()
    assert len({r.s for r in back}) == 1000
    assert all(r.back == r.id and len(r.s) == 3 for r in back)


def test_free_numbers_are_found_across_blocks(spark):
    rng = random.Random(4)
    taken = {"a": set(range(1, 60)) - {7, 31}, "b": {t for t in range(1, 90) if t % 3}, "c": {500}, "unused": {1}}
    wanted = {"a": 25, "b": 40, "c": 1, "d": 12}
    needed = spark.createDataFrame(list(wanted.items()), "_prefix string, _needed long")
    rows = [(p, t) for p, ts in taken.items() for t in ts] * 2 + [("a", 0), ("a", -3)]
    rng.shuffle(rows)
    got: dict = {}
    for r in free_numbers(needed, spark.createDataFrame(rows, "_prefix string, _t long"), block=8).collect():
        got.setdefault(r._prefix, []).append((r._k, r._free))
    assert {p: sorted(v) for p, v in got.items()} == {
        p: list(enumerate(_free_numbers(taken.get(p, set()), n), 1)) for p, n in wanted.items()}


def test_copies_of_a_row_get_numbers_of_their_own(spark):
    df = spark.createDataFrame([("A", 1, "x"), ("A", 1, "x"), ("A", None, "y"), ("A", 2, "z")], "prefix string, house long, name string")
    out = assign_sequential_ids(df, spark.createDataFrame([("A00000002",)], "IDEN string"), "prefix", ["house"]).collect()
    assert sorted((r.IDEN, r.name) for r in out) == [("A00000001", "x"), ("A00000003", "x"), ("A00000004", "z"), ("A00000005", "y")]
