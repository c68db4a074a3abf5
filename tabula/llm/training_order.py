"""Token shards in training order.

Texts become sequences of equal length. A keyed permutation (a Feistel network,
walked until the result lies within the number of sequences) gives every
sequence its slot in the training order without sorting by a random number. A
shard is one file with a fixed range of slots and a fixed stride, so a reader
resumes at any step with one seek.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import stored, text_slices
from tabula.llm.encoders import RankEncoder, encoder
from tabula.llm.words import mixed

SEQUENCE = 2048
# Follows every text and fills up the last sequence of an input partition; free in the rank files.
END_OF_TEXT = 50256
SHARD_SLOTS = 2048
# Two zero bytes close every sequence in a file.
STRIDE = 2 * SEQUENCE + 2
ROUNDS = 6


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Slot of each index below ``n``: a permutation of 0..n-1 chosen by ``seed``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed % (1 << 63)) * np.uint64(2))
    value = np.array(index, np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right = value[todo] >> half, value[todo] & mask
        for key in keys:
            left, right = right, left ^ (mixed(right + key) & mask)
        value[todo] = left << half | right
        todo = todo[value[todo] >= n]
    return value.astype(np.int64)


def _sequences(docs: DataFrame, vocabulary: str, text: str) -> DataFrame:
    """Compressed token sequences, numbered within their input partition."""
    def run(batches):
        encode, pack = encoder(RankEncoder, vocabulary).encode, zstandard.ZstdCompressor(level=3).compress
        part, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")
        end = np.array([END_OF_TEXT], "<u2")

        def rows(tokens, n_tokens):
            nonlocal number
            made = pa.RecordBatch.from_arrays([
                pa.array(np.full(len(tokens), part, np.int32)), pa.array(np.arange(number, number + len(tokens))),
                pa.array(n_tokens, pa.int32()), pa.array([pack(t.tobytes()) for t in tokens], pa.binary())],
                names=["part", "number", "n_tokens", "tokens"])
            number += len(tokens)
            return made

        for _, texts in text_slices(batches):
            stream = np.concatenate([rest, *(x for t in texts for x in (encode(t), end))])
            full = len(stream) // SEQUENCE
            rest = stream[full * SEQUENCE:]
            if full:
                yield rows(stream[:full * SEQUENCE].reshape(full, SEQUENCE), [SEQUENCE] * full)
        if len(rest):
            yield rows([np.concatenate([rest, np.full(SEQUENCE - len(rest), END_OF_TEXT, "<u2")])], [len(rest)])

    return docs.select(text).mapInArrow(run, "part int, number long, n_tokens int, tokens binary")


def write_shards(docs: DataFrame, vocabulary: str, path: str, *, seed: int = 0, text: str = "text") -> int:
    """Write all texts as token shards below ``path`` and return the number of sequences.

    ``path`` must not exist. File ``part-k`` holds the slots from
    ``k * SHARD_SLOTS`` on, each ``STRIDE`` bytes of little-endian 16-bit ids.
    A null text is an empty one, which adds only its end mark; without rows
    there is no file.
    """
    spark = docs.sparkSession
    sequences = stored(_sequences(docs, vocabulary, text), "sequences")
    # One row per input partition: where its numbers start among all sequences.
    sizes = sorted((r["part"], r["n"]) for r in sequences.groupBy("part").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in sizes)
    if not total:
        return 0
    starts = np.concatenate([[0], np.cumsum([n for _, n in sizes])[:-1]]).tolist()
    offsets = spark.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, first long")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, seed))

    def unpack(batches):
        plain = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([plain(t) for t in batch.column(0).to_pylist()], pa.binary())], names=["value"])

    placed = (sequences.join(F.broadcast(offsets), "part")  # broadcast: one row per input partition
              .select(slot(F.col("first") + F.col("number")).alias("slot"), "tokens"))
    (placed.repartitionById(-(-total // SHARD_SLOTS), F.floor(F.col("slot") / SHARD_SLOTS).cast("int"))
     .sortWithinPartitions("slot").select("tokens").mapInArrow(unpack, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0\0").text(path))
    return total


def locate(slot: int) -> tuple[int, int]:
    """Shard and byte offset of a slot, to resume reading there."""
    return slot // SHARD_SLOTS, slot % SHARD_SLOTS * STRIDE


def read_shards(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The sequences of written shards: slot, shard, byte offset, checksum and, if wanted, the ids."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def run(batches):
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_buffer()
                ids = np.frombuffer(data, "<u2").reshape(-1, SEQUENCE + 1)[:, :-1]
                at = np.arange(len(ids))
                for i in range(0, len(ids), 512):
                    some = ids[i:i + 512]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(at[i:i + 512] + shard * SHARD_SLOTS), pa.array(np.full(len(some), shard, np.int32)),
                        pa.array(at[i:i + 512] * STRIDE), pa.array([zlib.crc32(s.tobytes()) for s in some], pa.int64()),
                        pa.array([s.tobytes() if with_ids else None for s in some], pa.binary())],
                        names=["slot", "shard", "byte_offset", "ids_crc32", "ids"])

    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    return files.select(shard.alias("shard"), "content").mapInArrow(
        run, "slot long, shard int, byte_offset long, ids_crc32 long, ids binary")
