"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

A fingerprint bit is the majority of that bit over the hashes of a text's word
shingles. Fingerprints are laid out in tiles by how many bits are set in each
of a few segments. Two fingerprints within the radius differ in those counts
by no more than the radius in total, so only tiles that close are compared;
within a pair of tiles numpy compares every fingerprint with every other.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import map_texts, stored
from tabula.llm.components import components

SEED = 42
# Bits per segment; more segments make smaller tiles and more tile pairs.
SEGMENTS = (11, 11, 11, 11, 10, 10)
TILE = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint of one text: lower-cased ASCII, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in runs], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``fingerprint`` of every document as a signed 64-bit integer."""
    def work(texts):
        return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, work, "fingerprint long", key=key, text=text)


def _near_tiles(radius: int) -> list[int]:
    """Differences between the codes of tiles to compare, one of each opposite pair, and 0.

    A tile's code has the bit count of each segment as a base-32 digit.
    """
    steps = {0}
    for used in range(1, min(radius, len(SEGMENTS)) + 1):
        for places in combinations(range(len(SEGMENTS)), used):
            for change in product(range(-radius, radius + 1), repeat=used):
                if 0 not in change and sum(map(abs, change)) <= radius and change[0] > 0:
                    steps.add(sum(c << (5 * p) for c, p in zip(change, places)))
    return sorted(steps)


def _linked(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links between two tiles as pairs; each fingerprint gets one link to its smallest match only
    where more would say nothing new."""
    found = []
    step = max(1, (1 << 22) // max(len(right), 1))
    for at in range(0, len(left), step):
        i, j = np.nonzero(np.bitwise_count(left[at:at + step, None] ^ right[None, :]) <= radius)
        found.append(np.column_stack([left[at + i], right[j]]))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    if len(pairs) <= len(left) + len(right):
        return pairs
    # Many matches: a spanning forest connects the same fingerprints with fewer links.
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends, root = ends.reshape(-1, 2), np.arange(len(nodes))
    while True:
        low = np.minimum(root[ends[:, 0]], root[ends[:, 1]])
        new = root.copy()
        np.minimum.at(new, ends[:, 0], low)
        np.minimum.at(new, ends[:, 1], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = root != np.arange(len(nodes))
    return np.column_stack([nodes[other], nodes[root[other]]])


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``radius`` bits.

    Every linked pair is connected through the returned links, though not each
    has a link of its own. ``prints`` has one row per distinct ``fingerprint``.
    """
    code, low = F.lit(0).cast("long"), 0
    for i, width in enumerate(SEGMENTS):
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        code, low = code + F.shiftleft(F.bit_count(part).cast("long"), 5 * i), low + width
    coded = prints.select("fingerprint", code.alias("code"))
    sizes = coded.groupBy("code").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = stored(
        coded.join(sizes, "code").groupBy("code", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list("fingerprint").alias("tile")), "tiles")
    steps = F.array(*[F.lit(s).cast("long") for s in _near_tiles(radius)])
    pairs = (tiles.select(F.col("code").alias("from"), "part", "tile", F.explode(F.transform(steps, lambda s: F.col("code") + s)).alias("code"))
             .join(tiles.select("code", F.col("part").alias("part2"), F.col("tile").alias("tile2")), "code")
             .where("from <> code or part <= part2").select("tile", "tile2"))

    def compare(batches):
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                found = _linked(left.values.to_numpy().view(np.uint64), right.values.to_numpy().view(np.uint64), radius)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, k].view(np.int64) if found.flags.f_contiguous else np.ascontiguousarray(found[:, k]).view(np.int64)) for k in (0, 1)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits; documents without words share fingerprint zero
    and link like others. Repeated rows stay, with the same group; a null id
    never names a group that has another; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle, key=key, text=text), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct")
    roots = components(links(first, radius))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
