"""Counts exchanged between blocks, against counting in one place."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from popsift.llm.blocks import Blocks, count_keys, key_counts, merge_slices, pack, rounds_of, slices, spread_totals, unpack


@pytest.mark.parametrize("values", [[], [0], [0, 255, 256], [1 << 32, 3, (1 << 64) - 1]])
def test_packed_numbers_come_back(values):
    values = np.array(values, np.uint64)
    assert unpack(pack(values), len(values)).tolist() == values.tolist()


def test_counts_above_32_bits_stay_exact():
    keys = np.array([5, 1 << 61], np.uint64)
    sent = [slices(run, keys, np.array([count, 1], np.uint64), 4, 8) for run, count in enumerate([(1 << 32) - 1, 1 << 33])]
    first = pa.concat_tables(s.slice(0, 1) for s in sent)
    merged, counts, _ = merge_slices(first)
    assert merged.tolist() == [5] and counts.tolist() == [(1 << 32) - 1 + (1 << 33)]


def test_what_a_block_sends_does_not_grow_with_the_corpus():
    keys, counts = key_counts(np.random.default_rng(1).integers(0, 1 << 63, 700_000, dtype=np.uint64) << np.uint64(1))
    sizes = []
    for ranges in (32, 2048, 65536):
        merged, bits = rounds_of(3 * ranges, ranges)
        sent = slices(0, keys, counts, bits[0], merged)
        assert sent.num_rows <= 256 and merged <= 256 and len(bits) <= 3
        sizes.append(sent.nbytes)
    assert max(sizes) < 1.1 * min(sizes)


@pytest.mark.parametrize("fan_in", [2, 3, 256])
def test_totals_match_counting_in_one_place(spark, fan_in):
    rng = np.random.default_rng(fan_in)
    values = [(int(b), int(v)) for b, v in zip(rng.integers(0, 11, 3000), rng.zipf(1.3, 3000) % 500)]
    docs = spark.createDataFrame(values, "block int, value long")

    def hashes(table: pa.Table) -> np.ndarray:
        return table["value"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.table({"value": table["value"], "n": spread_totals(hashes(table), answers).astype(np.int64)})

    counted = count_keys(Blocks(docs, 11, 16), lambda table: (hashes(table), table["value"].to_numpy() % 2 == 0), fan_in)
    found = docs.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(look_up, "value long, n long").collect()
    expected = Counter(v for _, v in values if v % 2 == 0)
    assert len(found) == len(values) and all(r.n == expected[r.value] for r in found)
    assert counted.agg({"fresh": "sum"}).first()[0] == len(expected)
