"""Helpers shared by the text operators: batching, storage between jobs, the training fold."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabula.session import new_sandbox

# Text handed to one vectorised step at a time; bounds the memory of a task whatever its input.
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared storage and read it back.

    Cuts the lineage: later jobs, also those that follow the loss of an
    executor, read the files instead of computing ``df`` again.
    """
    path = new_sandbox(df.sparkSession, label).path("data")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that the last column (text) of each part holds about ``limit`` bytes.

    Yields the part and its texts as UTF-8 bytes, empty for null. A longer
    text makes a part of its own.
    """
    for batch in batches:
        texts = [t or b"" for t in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def map_texts(docs: DataFrame, work: Callable[[list[bytes]], dict], schema: str, *, key: str = "doc_id",
              text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its key, the ``keep`` columns and what ``work`` computes for a list of texts.

    ``schema`` names and types the computed columns, in the order of the
    dictionary that ``work`` returns. No shuffle; rows keep no order.
    """
    kept = [key, *keep]

    def run(batches):
        for part, texts in text_slices(batches):
            columns = work(texts)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]],
                names=[*kept, *columns])

    types = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, text).mapInArrow(run, types + schema)


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents kept for evaluation: one fold by the CRC-32 of the id as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == 0


def attach(rows: DataFrame, info: DataFrame, keys: list[str], n: str = "_n") -> DataFrame:
    """Left join of ``rows`` with ``info``, which has one row per key and in ``n`` the rows that have it.

    Keys that hold over a thousandth of all rows number a thousand at most;
    their part of ``info`` is broadcast, so no task gets all rows of a key.
    """
    total = info.agg(F.sum(n)).first()[0] or 0
    hot = F.col(n) > total / 1000
    often = F.broadcast(info.where(hot).drop(n).withColumn("_often", F.lit(True)))
    seldom = info.where(~hot).drop(n)
    first = rows.join(often, keys, "left")
    added = [c for c in info.columns if c not in (*keys, n)]
    found = first.where("_often").select(*rows.columns, *added)
    rest = first.where("_often IS NULL").select(*rows.columns).join(seldom, keys, "left")
    return found.unionByName(rest.select(*rows.columns, *added))


def joined_sha256(parts: DataFrame, key: str, order: str, part: str, separator: str, name: str) -> DataFrame:
    """SHA-256 of the ``part`` texts of each key, joined in ``order``.

    A digest reads its input in sequence, so one task reads the parts of a key,
    but as a sorted stream: of a key with very many parts it holds one batch.
    """
    def run(batches):
        current, digest = None, None
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            done = []
            for k, text in zip(keys, texts):
                if digest is not None and k == current:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = k, hashlib.sha256()
                digest.update(text)
            yield _pairs(done)
        if digest is not None:
            yield _pairs([(current, digest.hexdigest())])

    def _pairs(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                          names=[key, name])

    kind = to_arrow_type(parts.schema[key].dataType)
    dealt = parts.repartition(key).sortWithinPartitions(key, order).select(key, part)
    return dealt.mapInArrow(run, f"`{key}` {parts.schema[key].dataType.simpleString()}, {name} string")
