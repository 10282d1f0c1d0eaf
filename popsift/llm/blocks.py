"""Corpus-wide counts of hashed text features, exchanged between blocks of documents in rounds.

Documents are dealt into blocks of a few megabytes. A block cuts its sorted distinct hashes into slices of the
hash space and sends each slice, with its counts, as one compressed row. A task merges the same slice of at most
``FAN_IN`` blocks into one run. In the next round, runs of different blocks are cut finer and merged in the same
way, until every hash is in exactly one run, which knows its total. The totals go back along the same way. A hash
that occurs in a third of all documents costs one entry a block, no task holds more than about one
block's hashes, and what a block sends depends on the number of rounds, the logarithm of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BITS = 63  # of a hash are counted; two features fall together with a chance of (distinct features) / 2**63
FAN_IN = 256  # runs that one task merges


def pack(values: np.ndarray) -> bytes:
    """Compresses whole numbers from 0 to 2**64 - 1; bytes of equal place are stored together, unused high ones not at all."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` compressed."""
    width = data[0]
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(pa.Codec("zstd").decompress(data[1:], count * width, asbytes=True), np.uint8).reshape(width, count).T
    return values.reshape(-1).view(np.uint64)


@dataclass
class Blocks:
    """Documents with a ``block`` column below ``count``; ``ranges`` is the number of final ranges of the hash space (a power of two)."""

    docs: DataFrame
    count: int
    ranges: int


def into_blocks(docs: DataFrame, *keys: str, block_bytes: int = 8 << 20, range_bytes: int = 24 << 20) -> Blocks:
    """Deals documents into at least 8 blocks of about ``block_bytes`` of text by a hash of ``keys``."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = max(8, -(-total // block_bytes))
    ranges = max(16, 1 << int(total // range_bytes).bit_length())
    return Blocks(docs.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")), count, ranges)


def shortened(hashes: np.ndarray) -> np.ndarray:
    """Hashes of which only the first 47 bits differ. They take a third less room; for counts that only preselect."""
    return hashes & np.uint64(0xFFFFFFFFFFFE0000)


def key_counts(hashes: np.ndarray, counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of ``hashes`` and how often each occurs (only where ``counted``, if given)."""
    flags = np.uint64(1) if counted is None else counted.astype(np.uint64)
    marked = np.sort((hashes >> np.uint64(64 - KEY_BITS) << np.uint64(1)) | flags)
    keys = marked >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(marked & np.uint64(1), first) if len(keys) else keys


def rounds_of(count: int, ranges: int, fan_in: int = FAN_IN) -> tuple[int, list[int]]:
    """How many runs a task merges, and for each round the leading bits of a key that are the same in a slice."""
    rounds = 1
    while fan_in ** rounds < count:
        rounds += 1
    merged = next(n for n in range(1, fan_in + 1) if n ** rounds >= count)
    bits = ranges.bit_length() - 1
    return merged, [bits * (k + 1) // rounds for k in range(rounds)]


def slices(run: int, keys: np.ndarray, counts: np.ndarray, bits: int, merged: int) -> pa.Table:
    """A run of sorted keys, cut where their leading ``bits`` change; ``task`` is where equal slices of ``merged`` runs meet."""
    part = (keys >> np.uint64(KEY_BITS - bits)).astype(np.int64)
    start = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(zip(start, [*start[1:], len(keys)]))
    return pa.table({
        "task": pa.array([run // merged] * len(spans), pa.int32()), "part": pa.array(part[start], pa.int32()),
        "block": pa.array([run] * len(spans), pa.int32()), "size": pa.array([e - s for s, e in spans], pa.int32()),
        "keys": pa.array([pack(np.diff(keys[s:e], prepend=np.uint64(0))) for s, e in spans], pa.binary()),
        "counts": pa.array([pack(counts[s:e]) for s, e in spans], pa.binary())})


def merge_slices(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of all slices, their summed counts, and the place of each slice's entries among them."""
    rows = table.select(["size", "keys", "counts"]).to_pylist()
    keys = np.concatenate([np.cumsum(unpack(r["keys"], r["size"]), dtype=np.uint64) for r in rows])
    counts = np.concatenate([unpack(r["counts"], r["size"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[new], np.add.reduceat(counts[order], np.flatnonzero(new)), place


def _answer(table: pa.Table, totals: np.ndarray, fresh: int) -> pa.Table:
    """One row for each slice with the totals of its keys; the first one carries ``fresh``."""
    sizes = table["size"].to_numpy()
    ends = np.cumsum(sizes)
    return pa.table({"block": table["block"], "part": table["part"], "size": table["size"],
                     "fresh": pa.array([fresh] + [0] * (len(sizes) - 1), pa.int64()),
                     "totals": pa.array([pack(totals[e - n:e]) for e, n in zip(ends, sizes)], pa.binary())})


def count_keys(blocks: Blocks, hashes_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]], fan_in: int = FAN_IN) -> DataFrame:
    """Corpus-wide counts of every key of each block: ``block, part, size, fresh, totals``.

    The sum of ``fresh`` over all rows is the number of distinct keys that count anywhere.
    ``hashes_of`` gives the hashes of a block's documents, and which of them count (None: all).
    """
    merged, bits = rounds_of(blocks.count, blocks.ranges, fan_in)
    sent = "task int, part int, block int, size int, keys binary, counts binary"
    answered = "block int, part int, size int, fresh long, totals binary"

    def announce(table: pa.Table) -> pa.Table:
        return slices(table["block"][0].as_py(), *key_counts(*hashes_of(table)), bits[0], merged)

    def pass_on(finer: int) -> Callable[[pa.Table], pa.Table]:
        def merge(table: pa.Table) -> pa.Table:
            keys, counts, _ = merge_slices(table)
            return slices(table["task"][0].as_py(), keys, counts, finer, merged)
        return merge

    def add_up(table: pa.Table) -> pa.Table:
        _, totals, place = merge_slices(table)
        return _answer(table, totals[place], int(np.count_nonzero(totals)))

    def hand_back(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, place = merge_slices(table)
        return _answer(table, totals_of(answers)[place], int(answers["fresh"].to_numpy().sum()))

    rounds = [blocks.docs.groupBy("block").applyInArrow(announce, sent)]
    for finer in bits[1:]:
        rounds.append(rounds[-1].groupBy("task", "part").applyInArrow(pass_on(finer), sent))
    answers = rounds[-1].groupBy("task", "part").applyInArrow(add_up, answered)
    for k in range(len(bits) - 2, -1, -1):
        answers = answers.withColumn("of", F.shiftright("part", bits[k + 1] - bits[k]))
        answers = (rounds[k].groupBy("task", "part").cogroup(answers.groupBy("block", "of")).applyInArrow(hand_back, answered))
    return answers


def totals_of(answers: pa.Table) -> np.ndarray:
    """A run's totals in the order of its sorted distinct keys."""
    rows = sorted(answers.select(["part", "size", "totals"]).to_pylist(), key=lambda r: r["part"])
    return np.concatenate([np.zeros(0, np.uint64), *[unpack(r["totals"], r["size"]) for r in rows]])


def spread_totals(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The corpus-wide total of each hash of a block, in the order of ``hashes``."""
    keys = hashes >> np.uint64(64 - KEY_BITS)
    order = np.argsort(keys)
    keys = keys[order]
    totals = np.zeros(len(keys), np.uint64)
    if len(keys):
        totals[order] = totals_of(answers)[np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))]
    return totals
