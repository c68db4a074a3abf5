"""Removal of long repeated strings by a distributed difference-cover algorithm.

Suffixes are compared only as far as a repeated string is long. A byte string is
named from the names of three shorter parts, recursively, so equal names mean
equal strings. First only the suffixes at the places of a difference cover get
a name: any two equal long strings have such places at a common distance from
their starts, whatever their own positions. Sorting these names shows which
places repeat. The remaining suffixes near them are then merged in: they are
named over the full length and sorted with their order in the corpus, and of
neighbours with equal names all but the first repeat an earlier string.

Whole copies of documents are set aside by a digest first. The rest is cut into
chunks, ranges of ids in corpus order. Names travel as
sorted arrays, one per chunk and bucket of names, and come back as bits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import stored

SPAN = 100
# Residues whose differences are all numbers from 1 to 56, each once, modulo 57.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
SAMPLE = SPAN - PERIOD + 1
CHUNK_BYTES = 2 << 20
# Names that a bucket holds on average.
BUCKET_NAMES = 2_000_000
_BLOCK = 1 << 14

_COVERED = np.isin(np.arange(PERIOD), COVER)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _triple(x: np.ndarray, middle: int, last: int) -> np.ndarray:
    """Names of the strings made of three named parts, the later two at these distances."""
    n = len(x) - last
    y = x[:n] * _A
    y ^= y >> np.uint64(29)
    y += x[middle:middle + n]
    y *= _B
    y ^= y >> np.uint64(32)
    y += x[last:last + n]
    y *= _C
    y ^= y >> np.uint64(31)
    return y


def names(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit name of the string of ``length`` bytes at every position that has room for it."""
    found = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for at in range(0, len(found), _BLOCK):  # blocks that stay in the processor's cache
        x, size = _BYTES[data[at:at + _BLOCK + length - 1]], 1
        while size < length:
            last = min(2 * size, length - size)
            x, size = _triple(x, last // 2, last), size + last
        found[at:at + _BLOCK] = x
    return found


class _Chunk:
    """The documents of a chunk in corpus order, those that repeat no earlier one as one byte array."""

    def __init__(self, table: pa.Table, copies: set, key: str):
        table = table.take(pa.compute.sort_indices(table, [(key, "ascending")], null_placement="at_start"))
        self.ids = table.column(key)
        self.texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
        ids = {i for i, _ in copies}  # rows may share an id, so the text decides
        self.copy = [i in ids and (i, hashlib.sha256(t).digest()) in copies for i, t in zip(self.ids.to_pylist(), self.texts)]
        size = np.array([0 if c else len(t) for t, c in zip(self.texts, self.copy)], np.int32)
        self.data = np.frombuffer(b"".join(t for t, c in zip(self.texts, self.copy) if not c), np.uint8)
        self.start = np.cumsum(size, dtype=np.int32) - size
        self._place = np.arange(len(self.data), dtype=np.int32) - np.repeat(self.start, size)
        self._end = np.repeat(self.start + size, size)

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the difference cover and their names."""
        at = np.flatnonzero(_COVERED[self._place % PERIOD])
        at = at[at + SAMPLE <= self._end[at]]
        return at, names(self.data, SAMPLE)[at]

    def near(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places from which a string of full length covers one of ``at`` as its sample, and their names."""
        size = len(self.data) + 1
        edge = np.bincount(at - np.minimum(self._place[at], PERIOD - 1), minlength=size) - np.bincount(at + 1, minlength=size)
        found = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
        found = found[found + SPAN <= self._end[found]]
        return found, names(self.data, SPAN)[found]


def _borders(name: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted names; a bucket is a range of their top 24 bits."""
    first = ((np.arange(buckets + 1) << 24) + buckets - 1) // buckets
    return np.searchsorted((name >> np.uint64(40)).astype(np.int64), first)


def _sent(chunk: int, name: np.ndarray, buckets: int, width: int) -> pa.Table:
    """A row per bucket with the chunk's distinct names in it, each cut to its lowest ``width`` bytes."""
    name = np.sort(name)
    name = name[np.concatenate([[True], np.diff(name) != 0])] if len(name) else name
    borders = _borders(name, buckets)
    short = name.view(np.uint8).reshape(-1, 8)[:, :width]
    used = np.flatnonzero(np.diff(borders))
    return pa.table({"bucket": pa.array(used, pa.int32()), "chunk": pa.array(np.full(len(used), chunk, np.int64)),
                     "names": pa.array([short[borders[b]:borders[b + 1]].tobytes() for b in used], pa.binary())})


def _compared(table: pa.Table, width: int, later_only: bool) -> pa.Table:
    """For every chunk's names in a bucket, a bit each: does another (or an earlier) chunk have it?"""
    table = table.sort_by("chunk")
    parts = [np.frombuffer(b, np.uint8).reshape(-1, width) for b in table.column("names").to_pylist()]
    wide = np.zeros((sum(map(len, parts)), 8 if width > 4 else 4), np.uint8)
    np.concatenate(parts, out=wide[:, :width])
    name = wide.view(np.uint64 if width > 4 else np.uint32).ravel()
    order = np.argsort(name, kind="stable")  # equal names stay in corpus order
    same = np.diff(name[order]) == 0
    found = np.zeros(len(name), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    ends = np.cumsum([len(p) for p in parts])
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                     "bits": pa.array([np.packbits(found[e - len(p):e]).tobytes() for p, e in zip(parts, ends)], pa.binary())})


def _returned(name: np.ndarray, answers: dict[int, bytes], buckets: int, later_only: bool) -> np.ndarray:
    """Which of the chunk's names repeat: in other chunks by the answers, or within the chunk itself."""
    if not len(name):
        return np.zeros(0, bool)
    order = np.argsort(name)
    ordered = name[order]
    starts = np.concatenate([[True], np.diff(ordered) != 0])
    new = np.flatnonzero(starts)
    borders, found = _borders(ordered[new], buckets), np.zeros(len(new), bool)
    for bucket, bits in answers.items():
        a, b = borders[bucket], borders[bucket + 1]
        found[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(b - a))
    group = np.cumsum(starts) - 1
    if later_only:
        inside = order != np.minimum.reduceat(order, new)[group]
    else:
        inside = (np.diff(new, append=len(order)) > 1)[group]
    result = np.zeros(len(order), bool)
    result[order] = found[group] | inside
    return result


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """What remains of every text without strings of ``SPAN`` bytes that also start earlier.

    Earlier means in a document with a smaller id or further up in the same
    one; strings never cross documents and are judged on the input. Returns per
    document its bytes, the bytes and maximal runs removed, the SHA-256 of the
    rest and the rest itself (``kept``, bytes). A null text is empty. Rows that
    share an id count as consecutive documents, so repeated rows lose what
    their first copy has. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text)).alias("bytes"), F.count(key).alias("rows")).first()
    total = size["bytes"] or 0
    chunks = -(-total // chunk_bytes)
    buckets = max(1, round(total * len(COVER) / PERIOD / BUCKET_NAMES))
    borders = np.zeros(0)
    if chunks > 1 and size["rows"]:
        cuts = docs.agg(F.percentile_approx(key, [i / chunks for i in range(1, chunks)], max(10_000, 20 * chunks))).first()[0]
        borders = np.unique(cuts)

    @F.pandas_udf("long")
    def chunk_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(borders, ids.fillna(0), "left")))

    kind = docs.schema[key].dataType.simpleString()
    cut = docs.select(chunk_of(key).alias("chunk"), key, F.col(text).alias("text"))
    answer, none = "chunk long, bucket int, bits binary", F.lit(None)

    # Whole copies of an earlier document repeat it entirely and teach nothing about others.
    whole = stored(docs.select(key, F.sha2(F.col(text).cast("binary"), 256).alias("digest")), "digests")
    first = whole.groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(whole.join(first, "digest").where(F.col(key) > F.col("first")).select(
        chunk_of(key).alias("chunk"), key, F.unhex("digest").alias("digest")), "copies")
    copies = copies.select(
        "chunk", none.cast("int").alias("bucket"), F.col("digest").alias("bits"), F.lit(2).alias("step"), F.col(key).alias("copy"))

    def read(group: pa.Table, answers: pa.Table) -> tuple[_Chunk, list[dict[int, bytes]]]:
        bits: list[dict[int, bytes]] = [{}, {}]
        for bucket, found, step in zip(*(answers.column(c).to_pylist() for c in ("bucket", "bits", "step"))):
            if step < 2:
                bits[step][bucket] = found
        copies = {(i, digest) for i, digest, step in zip(*(answers.column(c).to_pylist() for c in ("copy", "bits", "step"))) if step == 2}
        return _Chunk(group, copies, key), bits

    def sample(group: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, _ = read(group, answers)
        return _sent(group.column("chunk")[0].as_py(), chunk.samples()[1], buckets, 4)

    def near_repeats(chunk: _Chunk, bits: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        at, name = chunk.samples()
        return chunk.near(at[_returned(name, bits, buckets, False)])

    def merge(group: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, bits = read(group, answers)
        return _sent(group.column("chunk")[0].as_py(), near_repeats(chunk, bits[0])[1], buckets, 7)

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, bits = read(group, answers)
        at, name = near_repeats(chunk, bits[0])
        at = at[_returned(name, bits[1], buckets, True)]
        size = len(chunk.data) + 1
        gone = np.cumsum((np.bincount(at, minlength=size) - np.bincount(at + SPAN, minlength=size))[:-1]) > 0
        rows = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        for body, start, copy in zip(chunk.texts, chunk.start, chunk.copy):
            own = np.full(len(body), len(body) >= SPAN) if copy else gone[start:start + len(body)]
            removed = int(np.count_nonzero(own))
            rest = np.frombuffer(body, np.uint8)[~own].tobytes() if removed else body
            spans = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if removed else 0
            for k, v in zip(rows, (len(body), removed, spans, hashlib.sha256(rest).hexdigest(), rest)):
                rows[k].append(v)
        return pa.table({key: chunk.ids, **rows}).cast(pa.schema(
            [(key, chunk.ids.type), *((k, pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")),
             ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    def answered(names_of: DataFrame, width: int, step: int) -> DataFrame:
        found = names_of.groupBy("bucket").applyInArrow(lambda t: _compared(t, width, step == 1), answer)
        return found.withColumn("step", F.lit(step)).withColumn("copy", none.cast(kind))

    sent = "bucket int, chunk long, names binary"
    by_chunk = cut.groupBy("chunk")
    places = answered(by_chunk.cogroup(copies.groupBy("chunk")).applyInArrow(sample, sent), 4, 0).union(copies)
    strings = answered(by_chunk.cogroup(places.groupBy("chunk")).applyInArrow(merge, sent), 7, 1)
    return by_chunk.cogroup(places.union(strings).groupBy("chunk")).applyInArrow(
        remove, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
