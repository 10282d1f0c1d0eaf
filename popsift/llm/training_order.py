"""Token shards in training order.

A keyed Feistel permutation gives every document's token sequence a global slot. Each
shard covers a fixed range of slots: one task tokenizes its documents in slot order, joins
the sequences with an end token between them and writes records of fixed length. A reader
can therefore read a shard from start to end, or resume at record r by seeking to
``r * record_tokens * 2`` bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import mixed, small_batches
from popsift.llm.documents import read_documents
from popsift.session import fresh_path

# How byte-level BPE vocabularies of this family cut text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def feistel_slots(index: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """Permutes ``0 .. count-1`` by a keyed Feistel network; values outside are permuted again until inside."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    slots, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & low
        for k in range(rounds):
            left, right = right, left ^ (mixed(right + np.uint64((key * 1_000_003 + k) % (1 << 62))) & low)
        slots[outside] = left << half | right
        outside = slots >= count
    return slots.astype(np.int64)


def slots_of(docs: DataFrame, key: int) -> tuple[DataFrame, int]:
    """Adds ``slot``, a place of its own in the training order for every row; returns the number of rows too.

    Rows are numbered by their place in the input, so ``docs`` must be read straight from a
    table. The shard writer stops if two scans dealt the rows out differently.
    """
    place = F.monotonically_increasing_id()
    parts = {r.part: r.n for r in docs.select(F.shiftright(place, 33).alias("part")).groupBy("part").agg(F.count("*").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(parts):
        before[part], total = total, total + parts[part]

    @F.pandas_udf("long")
    def slot(places: pd.Series) -> pd.Series:
        part = places.to_numpy() >> 33
        known, which = np.unique(part, return_inverse=True)
        start = np.array([before.get(p, total) for p in known.tolist()], np.int64)
        return pd.Series(feistel_slots(start[which] + (places.to_numpy() & ((1 << 33) - 1)), total, key))

    return docs.withColumn("slot", slot(place)), total


def write_token_shards(docs: DataFrame, out: str, vocabulary: str, record_tokens: int = 2048,
                       shard_documents: int = 4096, key: int = 17) -> DataFrame:
    """Writes ``docs`` to ``out`` as shards of little-endian 16-bit token ids; returns what went where.

    ``vocabulary`` is a file of BPE ranks with fewer than 65,535 tokens; its size is the end
    token, which closes every text and fills up a shard's last record. Null and empty
    texts give just the end token. The result has one row per document: ``doc_id, slot, shard,
    first_token`` (its start in the shard), ``n_tokens`` with the end token, ``path`` and
    ``shard_sha256``. It is computed when read; a task that runs again
    writes the same bytes to the same path. No rows write no shards.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    placed, total = slots_of(docs.select("doc_id", "text"), key)
    end_token = len(ranks)

    def write(name: str, slots: np.ndarray, ids: pa.Array, tokens: list[np.ndarray]) -> pa.RecordBatch:
        from pyarrow import fs

        shard = int(slots[0]) // shard_documents
        wanted = np.arange(shard * shard_documents, min(total, (shard + 1) * shard_documents))
        if not np.array_equal(slots, wanted):
            raise RuntimeError(f"shard {shard} lacks documents: the input's rows changed places between two scans")
        sizes = np.array([len(t) for t in tokens])
        fill = -sizes.sum() % record_tokens
        content = np.concatenate([*tokens, np.full(fill, end_token, np.uint16)]).astype("<u2").tobytes()
        system, path = fs.FileSystem.from_uri(name)
        part = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
        with system.open_output_stream(part) as stream:
            stream.write(content)
        system.move(part, path)
        n = len(slots)
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "slot": slots, "shard": np.full(n, shard), "first_token": sizes.cumsum() - sizes, "n_tokens": sizes,
            "path": pa.array([name] * n), "shard_sha256": pa.array([hashlib.sha256(content).hexdigest()] * n)})

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        shard, slots, ids, tokens = None, [], [], []

        def finished() -> pa.RecordBatch:
            return write(f"{out}/shard-{shard:08d}.bin", np.array(slots), pa.array(ids, pa.int64()), tokens)

        for batch in small_batches(batches):
            for slot, doc_id, text in zip(*(batch[c].to_pylist() for c in ("slot", "doc_id", "text"))):
                if shard is not None and slot // shard_documents != shard:
                    yield finished()
                    slots, ids, tokens = [], [], []
                shard = slot // shard_documents
                slots.append(slot)
                ids.append(doc_id)
                tokens.append(np.array([*encoding.encode_ordinary(text or ""), end_token], np.uint16))
        if slots:
            yield finished()

    spark = docs.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(out)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(folder)
    out = str(system.makeQualified(folder).toString()).replace("file:/", "file:///").replace("file://///", "file:///")
    shards = max(1, -(-total // shard_documents))
    return (placed.repartitionById(shards, F.floor(F.col("slot") / shard_documents).cast("int"))
            .sortWithinPartitions("slot")
            .mapInArrow(tokenize, "doc_id long, slot long, shard long, first_token long, n_tokens long, path string, shard_sha256 string"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token shards of all documents, written to a new folder of the shared work folder."""
    return write_token_shards(read_documents(spark, base_dir), fresh_path(spark, "token-shards"), default_vocabulary())
