"""Packing documents into full sequences, each around one seed and its lexical neighbours.

Documents gather in shards of bounded size. A shard has an inverted BM25 index
over token ids: the most telling tokens of a seed document retrieve the unused
documents nearest to it, and these fill the rest of its sequence. How telling a
token is depends on all documents, wherever they are. Shards are ranges of the
documents sorted by their telling tokens, the most widespread of these first, so
related documents meet in a shard and a frequent token is split by the next one.
"""

from __future__ import annotations

import zlib
from bisect import bisect
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import SLICE_BYTES, stored, text_slices
from tabula.llm.encoders import WordEncoder, encoder

SEQUENCE = 2048
END_OF_TEXT = 1
# Tokens of a shard on average.
SHARD_TOKENS = 1 << 20
# Tokens of the seed that query the index.
QUERY_TERMS = 12
# Tokens by which documents are sorted, and documents sampled per shard to find where it begins.
SORT_TERMS, SAMPLED = 6, 50
K1, B = 1.2, 0.75

SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Corpus:
    """What BM25 needs to know of all documents: in how many each token occurs, and their mean length."""

    def __init__(self, found: np.ndarray, mean: float):
        n = found[END_OF_TEXT]  # every document ends so
        self._idf, self._mean = np.log(1 + (n - found + 0.5) / (found + 0.5)), mean
        self._idf[END_OF_TEXT] = 0  # relates no documents
        self._telling = (found > 1) & (2 * found <= n)  # a token of most documents tells none apart
        self._rank = np.empty(len(found), ">u4")
        self._rank[np.argsort(-found, kind="stable")] = np.arange(len(found))

    def postings(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens of every document as (document, token, BM25 weight), sorted."""
        doc, term, times = _counted(texts)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        return doc, term, self._idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[doc] / self._mean))

    def places(self, texts: list[np.ndarray]) -> list[bytes]:
        """Sort keys that bring documents with the same telling tokens together."""
        doc, term, weight = self.postings(texts)
        used = self._telling[term]
        doc, term, weight = doc[used], term[used], weight[used]
        order = np.lexsort((-weight, doc))
        first = np.searchsorted(doc, np.arange(len(texts) + 1))
        rank = self._rank[term[order]]
        return [np.sort(rank[a:min(b, a + QUERY_TERMS)])[:SORT_TERMS].tobytes() for a, b in zip(first[:-1], first[1:])]


def _counted(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of every document and how often each occurs there."""
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), list(map(len, texts)))
    pairs, times = np.unique(doc << np.uint64(32) | np.concatenate(texts).astype(np.uint64), return_counts=True)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), times


class _Index:
    """BM25 postings of a shard: for each token the documents with it and its weight there."""

    def __init__(self, texts: list[np.ndarray], corpus: Corpus):
        self.n = len(texts)
        doc, term, weight = corpus.postings(texts)
        found = np.bincount(term)
        self._terms, self._weights = term, np.where(found[term] > 1, weight, 0)  # a token of one document finds no other
        self._first = np.searchsorted(doc, np.arange(self.n + 1))
        order = np.argsort(term, kind="stable")
        self._docs, self._by_term = doc[order], weight[order]
        self._places = np.concatenate([[0], np.cumsum(found)])

    def related(self, seed: int) -> np.ndarray:
        """Documents related to ``seed``, the nearest first; equal scores keep the shard's order."""
        a, b = self._first[seed], self._first[seed + 1]
        own = self._weights[a:b]
        best = self._terms[a:b][np.argsort(-own, kind="stable")[:QUERY_TERMS]]
        parts = [slice(self._places[t], self._places[t + 1]) for t in best]
        score = np.bincount(np.concatenate([self._docs[p] for p in parts]),
                            np.concatenate([self._by_term[p] for p in parts]), self.n)
        found = np.flatnonzero(score > 0)
        return found[np.argsort(-score[found], kind="stable")]


def _fitting(pool: np.ndarray, left: np.ndarray, space: int) -> np.ndarray:
    """Documents taken from ``pool`` in its order, passing over those that no longer fit uncut."""
    taken = [pool[:0]]
    while space and len(pool := pool[left[pool] <= space]):
        ends = np.cumsum(left[pool[:space]])
        n = int(np.searchsorted(ends, space, "right"))
        taken.append(pool[:n])
        pool, space = pool[n:], space - int(ends[n - 1])
    return np.concatenate(taken)


def pack(texts: list[np.ndarray], corpus: Corpus) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    All sequences are full, but for the last tokens of the shard: those fill
    sequences whose lengths are powers of two, so that none needs padding.
    """
    index = _Index(texts, corpus)
    left = np.fromiter(map(len, texts), np.int64, len(texts))
    size = left.copy()
    pieces, number = [], count()
    for seed in range(len(texts)):
        while left[seed]:
            window, space = [], SEQUENCE

            def take(docs):
                nonlocal space
                for doc in docs.tolist():
                    length = min(int(left[doc]), space)
                    window.append((doc, int(size[doc] - left[doc]), length))
                    left[doc] -= length
                    space -= length

            take(np.array([seed]))
            for pool in (index.related, lambda seed: np.arange(seed, len(texts))):  # unrelated documents come last
                if space:
                    pool = pool(seed)
                    pool = pool[left[pool] > 0]
                    take(_fitting(pool, left, space))
                    if space:
                        take(pool[left[pool] > 0][:1])  # none fits uncut
            sizes = [SEQUENCE] if not space else [1 << b for b in range(11, -1, -1) if (SEQUENCE - space) >> b & 1]
            parts = iter(window)
            doc, start, length = next(parts)
            for room in sizes:
                sequence, offset = next(number), 0
                while offset < room:
                    if not length:
                        doc, start, length = next(parts)
                    step = min(length, room - offset)
                    pieces.append((doc, start, step, sequence, offset))
                    start, length, offset = start + step, length - step, offset + step
    return pieces


def _texts(batches):
    """Arrow batches in parts, each with the token ids of its last column."""
    for part, texts in text_slices(batches):
        yield part, [np.frombuffer(t, "<u4") for t in texts]


def pack_documents(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is its ids by the ``tokenizer`` file and ``END_OF_TEXT``; a null
    or empty text is that one id. ``start`` and ``length`` cut the piece from
    the document's ids, ``sequence_id`` and ``offset`` place it. Repeated rows
    are packed once each; an empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encoded(batches):
        encode, found, key_type = encoder(WordEncoder, tokenizer).encode_all, np.zeros((2, 0), np.int64), pa.null()
        for part, bodies in text_slices(batches, SLICE_BYTES // 2):
            key_type = part.column(0).type
            texts = [np.append(ids, np.uint32(END_OF_TEXT)) for ids in encode(bodies)]
            _, term, times = _counted(texts)
            new = np.array([np.bincount(term), np.bincount(term, times)], np.int64)
            size = max(found.shape[1], new.shape[1])
            found = sum(np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (found, new))
            ids = pa.array([t.tobytes() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.nulls(len(texts), pa.binary())], names=[key, "_ids", "_found"])
        if found.size:  # one more row has the task's counts, so that no job needs to read the tokens for them
            yield pa.RecordBatch.from_arrays([pa.nulls(1, key_type), pa.nulls(1, pa.binary()), pa.array([found.astype("<i8").tobytes()], pa.binary())],
                                             names=[key, "_ids", "_found"])

    def counts(batches):
        for batch in batches:
            for one in batch.column(0).to_pylist():
                found = np.frombuffer(one, "<i8").reshape(2, -1)
                used = np.flatnonzero(found[0])
                yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, found[:, used])], names=["term", "found", "times"])

    written = stored(docs.select(key, text).mapInArrow(encoded, f"`{key}` {kind}, _ids binary, _found binary")
                     .withColumn("_row", F.monotonically_increasing_id()), "tokens")
    tokens = written.where("_ids IS NOT NULL").select(key, "_row", "_ids")
    terms = (written.where("_found IS NOT NULL").select("_found").mapInArrow(counts, "term long, found long, times long")
             .groupBy("term").agg(F.sum("found").alias("found"), F.sum("times").alias("times")).toPandas())
    found = np.zeros(max(terms.term.max() + 1, END_OF_TEXT + 1) if len(terms) else END_OF_TEXT + 1, np.int64)
    found[terms.term.to_numpy(np.int64)] = terms.found
    n, total = int(found[END_OF_TEXT]), int(terms.times.sum())
    corpus, shards = Corpus(found, total / max(n, 1)), max(1, round(total / SHARD_TOKENS))

    def places(part, texts):
        # The row's number tells equal documents apart, so that many copies fill several shards.
        return [place + row.to_bytes(8) for place, row in zip(corpus.places(texts), part.column("_row").to_pylist())]

    def sampled(batches):
        for part, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(places(part, texts), pa.binary()), pa.array(list(map(len, texts)), pa.int64())],
                                             names=["place", "size"])

    borders = []
    if shards > 1:
        some = (tokens.sample(min(1.0, SAMPLED * shards / n), seed=1).select("_row", "_ids")
                .mapInArrow(sampled, "place binary, size long").toPandas().sort_values("place"))
        share = some["size"].cumsum() / some["size"].sum()
        borders = [bytes(some["place"].iloc[i]) for i in np.searchsorted(share, np.arange(1, shards) / shards)] if len(some) else []

    def dealt(batches):
        for part, texts in _texts(batches):
            place = places(part, texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([bisect(borders, p) for p in place], pa.int64()), pa.array(place, pa.binary()), part.column(0), part.column(2)],
                names=["_shard", "_place", key, "_ids"])

    def packed(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("_place")
        texts = [np.frombuffer(t, "<u4") for t in shard.column("_ids").to_pylist()]
        doc, start, length, sequence, offset = np.array(pack(texts, corpus), np.int64).T
        crc = [zlib.crc32(texts[d][s:s + n]) for d, s, n in zip(doc, start, length)]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        first = shard.column("_shard")[0].as_py() << 40
        return pa.table([shard.column(key).take(pa.array(doc)), *map(pa.array, (
            start, length, np.array(crc, np.int64), size[doc], sequence + first, offset))],
            names=[key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return (tokens.mapInArrow(dealt, f"_shard long, _place binary, `{key}` {kind}, _ids binary")
            .groupBy("_shard").applyInArrow(packed, f"`{key}` {kind}, {SCHEMA}"))
