"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences are cut into groups wherever a token of either ends at the
same byte. A long text is cut into byte ranges that different tasks encode. A
token belongs to the range it ends in, so a range gives a fragment: tokens up to
its first cut, which may continue a group begun before (open prefix), whole
groups, and tokens after its last cut (open suffix). Fragments compose
associatively; a tree of Spark jobs joins the open ends of each text.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import stored, text_slices
from tabula.llm.encoders import PATTERN, encoder

# Bytes of a range, and of texts whose tokens are aligned at a time.
RANGE, SLICE = 1 << 16, 1 << 20
# Fragments that one task composes.
BRANCHES = 16
# Pairs of ids whose counts every task holds; the rarer ones are looked up by a join.
FREQUENT = 1 << 20
# Text units kept with their tokens. The first ones, which hold the frequent, stay; the rest make room beyond the limit.
CACHE_UNITS, LASTING_UNITS = 500_000, 400_000


class PairEncoder:
    """Tokens of a text by a byte-level BPE (``tokenizers`` file) and by a ``sentencepiece`` model.

    A unit is a stretch of text across whose ends neither tokenizer joins
    anything: it begins with a lone space or line feed. Each unit is encoded
    once and then looked up.
    """

    CUT = re.compile(rb"[ \n](?:(?<=[!-~].)|(?<=[\xc3-\xdf][\x80-\xbf].))(?=[!-~\xc3-\xdf])", re.DOTALL)
    # Texts with none of these need no pattern: white space other than a lone space or line feed, and the marks below.
    _RARE = [b"  ", b" \n", b"\n ", b"\n\n", *[bytes([b]) for b in (0, 1, 2, 9, 11, 12, 13, 28, 29, 30, 31)],
             b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80"]
    # Begin a unit that is written with its first character; other units leave out the space they begin with.
    _LINE, _WHOLE = b"\x01", b"\x02"

    def __init__(self, files: tuple[str, str]):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(files[0], encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if [model["vocab"][m] for m in made] != list(range(256, 256 + len(made))):
            raise ValueError(f"{files[0]}: ids do not follow the order of merges")
        ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in (*byte_of, *made)}
        self._first = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        second = SentencePieceProcessor(model_file=files[1])
        self._second = second.encode
        self.tokens = [sorted(ranks, key=ranks.get), []]
        for i in range(second.get_piece_size()):
            piece = second.id_to_piece(i)
            self.tokens[1].append(bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode())
        if max(map(len, self.tokens)) > 1 << 16:
            raise ValueError("vocabularies of more than 65,536 entries are not supported")
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens]
        self._apart = not any(re.search(rb"[A-Za-z][.,]", token) for tokens in self.tokens for token in tokens)
        self._known: tuple[dict[bytes, bytes], dict[bytes, bytes]] = ({}, {})
        self._altered: set[bytes] = set()

    def _learn(self, name: bytes) -> None:
        if self._apart and name[-1:] in b".," and name[-2:-1].isalpha():
            # Neither joins a letter with a stop after it, so the word's tokens serve with and without one.
            for part in (name[:-1], self._WHOLE + name[-1:]):
                if part not in self._known[0]:
                    self._learn(part)
                if part in self._altered:
                    self._altered.add(name)
            for known in self._known:
                known[name] = known[name[:-1]] + known[self._WHOLE + name[-1:]]
            return
        unit = b"\n" + name[1:] if name[:1] == self._LINE else name[1:] if name[:1] == self._WHOLE else b" " + name
        text = unit.decode()
        a = self._first(text)
        # The model puts a space before what it encodes; a line feed, which joins with nothing, keeps it away.
        b = self._second(text[1:]) if text[0] == " " else self._second("\n" + text)[2:]
        for known, tokens, ids in zip(self._known, self.tokens, (a, b)):
            known[name] = array("H", ids).tobytes()
            if b"".join(map(tokens.__getitem__, ids)) != unit:
                self._altered.add(name)

    def encode(self, text: bytes) -> tuple[bytes, bytes] | None:
        """Ids by both, two bytes each, of a text that begins with a space or at a cut; null if their bytes differ from it."""
        if any(map(text.__contains__, self._RARE)) or text[-1:] in b" \n":
            cuts = [] if b"\x00" in text else [m.start() for m in self.CUT.finditer(text)]
            units = [self._WHOLE + text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])]
        else:
            units = text.replace(b"\n", b" " + self._LINE).split(b" ")[1:]
        new = set(units).difference(self._known[0])
        if new:
            if len(self._known[0]) + len(new) > CACHE_UNITS:
                for known in self._known:
                    for name in list(known)[LASTING_UNITS:]:
                        del known[name]
                self._altered.intersection_update(self._known[0])
                new = set(units).difference(self._known[0])
            for name in new:
                self._learn(name)
        if self._altered and not self._altered.isdisjoint(units):
            return None
        a, b = (b"".join(map(known.__getitem__, units)) for known in self._known)
        return a, b

    def unit_around(self, text: bytes, place: int) -> tuple[int, int]:
        """Start and end of the unit that holds ``place``; a place between two is an empty unit."""
        if b"\x00" in text:
            return 0, len(text)
        after = self.CUT.search(text, place)
        back, start = 64, None
        while start is None:
            begin = max(0, place - back)  # two bytes tell what stands before a cut
            found = [begin + m.start() for m in self.CUT.finditer(text[begin:place + 2]) if m.start() >= 2]
            start = found[-1] if found else None if begin else 0
            back *= 4
        return start, after.start() if after else len(text)


def byte_ranges(coder: PairEncoder, text: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """Ranges (from, to) of a text, each with the (start, end) of the units it touches.

    A unit longer than a range is not divided: its tokens depend on all of it.
    """
    borders, place = [(0, 0, 0)], size
    while place < len(text):
        start, end = coder.unit_around(text, place)
        if end - start <= size:
            borders.append((place, start, end))
            place += size
        else:
            place = max(place + size, -(-end // size) * size)
    borders.append((len(text), len(text), len(text)))
    return [(a, b, start, end) for (a, start, _), (b, _, end) in zip(borders, borders[1:])]


def fragment(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple:
    """Tokens of a range as (open prefix, whole groups, open suffix), each a pair of id arrays; without a cut, all is prefix."""
    cuts = np.intersect1d(ends_a, ends_b)
    if not len(cuts):
        return (a, b), None, (a[:0], b[:0])
    at = [(np.searchsorted(e, cuts[0], "right"), np.searchsorted(e, cuts[-1], "right")) for e in (ends_a, ends_b)]
    return tuple(tuple(x[slice(*part(i, j))] for x, (i, j) in zip((a, b), at))
                 for part in (lambda i, j: (0, i), lambda i, j: (i, j), lambda i, j: (j, None)))


def compose(left: dict, right: dict) -> dict:
    """Join two neighbouring fragments; where both have a cut, the open ends between them close a group."""
    between = left["suffix_a"] + right["prefix_a"], left["suffix_b"] + right["prefix_b"]
    if left["cut"] is None:
        a, b = left["prefix_a"] + right["prefix_a"], left["prefix_b"] + right["prefix_b"]
        return right | {"prefix_a": a, "prefix_b": b, "closed": left["closed"] + right["closed"]}
    if right["cut"] is None:
        return left | {"suffix_a": between[0], "suffix_b": between[1], "closed": left["closed"] + right["closed"]}
    group = [{"at": right["cut"], "a": between[0], "b": between[1]}] if between[0] else []
    return {"cut": left["cut"], "prefix_a": left["prefix_a"], "prefix_b": left["prefix_b"], "suffix_a": right["suffix_a"],
            "suffix_b": right["suffix_b"], "closed": left["closed"] + group + right["closed"]}


_OPEN = ("cut long, prefix_a binary, prefix_b binary, suffix_a binary, suffix_b binary, "
         "closed array<struct<at: long, a: binary, b: binary>>")
_CLOSED = pa.list_(pa.struct([("at", pa.int64()), ("a", pa.binary()), ("b", pa.binary())]))
_OPEN_ARROW = pa.schema([("cut", pa.int64()), *[(n, pa.binary()) for n in ("prefix_a", "prefix_b", "suffix_a", "suffix_b")],
                         ("closed", _CLOSED)])


class _Aligned:
    """Groups and links of tokens that begin and end together, for many texts at a time."""

    def __init__(self, coder: PairEncoder, a: list[bytes], b: list[bytes]):
        self.a, self.b = (np.frombuffer(b"".join(x), "<u2").astype(np.int64) for x in (a, b))
        self.n_a, self.n_b = (np.fromiter(map(len, x), np.int64, len(x)) // 2 for x in (a, b))
        ends_a, ends_b = np.cumsum(coder.sizes[0][self.a]), np.cumsum(coder.sizes[1][self.b])
        begins_a = ends_a - coder.sizes[0][self.a]
        # Every token of the first meets the tokens of the second from the one that holds its first byte to that of its last.
        first, last = np.searchsorted(ends_b, begins_a, "right"), np.searchsorted(ends_b, ends_a, "left")
        links = last - first + 1
        self._cut_a, self._cut_b = ends_b[last] == ends_a if len(ends_b) else np.zeros(0, bool), np.isin(ends_b, ends_a, assume_unique=True)
        left = np.repeat(np.arange(len(links)), links)
        right = np.arange(len(left)) - np.repeat(np.cumsum(links) - links, links) + first[left]
        self.pairs = self.a[left] << 16 | self.b[right]
        self._doc_a = np.repeat(np.arange(len(a)), self.n_a)
        self.link_doc = self._doc_a[left]
        self.n_links = np.bincount(self.link_doc, minlength=len(a))
        self.n_groups = np.bincount(self._doc_a[self._cut_a], minlength=len(a))

    def texts(self) -> list[bytes]:
        """Groups of every text, written like ``1,2|3;4|5,6``."""
        group = np.concatenate([np.cumsum(cut) - cut for cut in (self._cut_a, self._cut_b)])
        code = np.concatenate([self.a << 1 | self._cut_a, (self.b << 1 | self._cut_b) + (1 << 17)])
        order = np.argsort(group, kind="stable")
        written, sizes = _written()
        code = code[order]
        size, flat = np.cumsum(sizes[code]), written[code].ravel()
        flat = flat[flat != 0].tobytes()
        ends = np.cumsum(self.n_a + self.n_b)
        at = np.where(ends > 0, size[ends - 1], 0) if len(size) else np.zeros(len(ends), np.int64)
        return [flat[i:max(i, j - 1)] for i, j in zip([0, *at[:-1].tolist()], at.tolist())]


@cache
def _written() -> tuple[np.ndarray, np.ndarray]:
    """Every id with what follows it (a comma, or at the end of a group's half a bar or semicolon), and the lengths."""
    text = np.array([b"%d%c" % (i, end) for ends in (b",|", b",;") for i in range(1 << 16) for end in ends], "S6")
    return text.view(np.uint8).reshape(-1, 6), np.char.str_len(text)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best")


def align_tokens(docs: DataFrame, tokenizers: tuple[str, str], *, key: str = "doc_id", text: str = "text",
                 range_bytes: int = RANGE, frequent: int = FREQUENT) -> DataFrame:
    """Aligned tokens of every text, by a byte-level BPE file and a sentencepiece model, each text with a space before it.

    One row per text; a longer text than ``range_bytes`` has a row per range
    and per group between ranges, which share ``row_id`` and follow each other
    by ``part``. Other texts have a null ``row_id``. Columns: the key,
    ``row_id``, ``part``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens that share a byte), ``count_sum`` (how often the linked
    pairs of ids are linked anywhere, summed over links), ``n_best`` (links
    whose pair is the most frequent of its second id) and ``groups``, written
    like ``1,2|3;4|5,6``.

    Texts that are null or empty, or that a tokenizer alters, have no tokens.
    Repeated rows are aligned, and counted, once each.
    """
    kind = docs.schema[key].dataType.simpleString()
    def encoded(batches):
        coder = encoder(PairEncoder, tokenizers)
        for part, bodies in text_slices(batches, SLICE):
            long = [t if len(t) > range_bytes else None for t in bodies]
            found = [(coder.encode(b" " + t) if t and later is None else None) or (b"", b"") for t, later in zip(bodies, long)]
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(x, pa.binary()) for x in ([a for a, _ in found], [b for _, b in found], long)]],
                                             names=[key, "a", "b", "_text"])

    texts = stored(docs.select(F.col(key), F.col(text).cast("binary").alias("_text")).mapInArrow(encoded, f"`{key}` {kind}, a binary, b binary, _text binary")
                   .withColumn("_row", F.monotonically_increasing_id()), "tokens")
    divided = stored(_long_texts(texts.where("_text IS NOT NULL"), tokenizers, key, range_bytes)
                     .withColumn("_row", -1 - F.monotonically_increasing_id()), "long-tokens")
    zero = F.lit(0).cast("long")
    tokens = texts.where("_text IS NULL").select(key, F.lit(None).cast("long").alias("row_id"), zero.alias("part"), "a", "b", "_row").unionByName(divided)

    def counted(batches):
        """Links of each pair of ids, with partial sums of bounded number."""
        coder, codes, times = encoder(PairEncoder, tokenizers), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(times)], names=["pair", "n"])

        def merged(found):
            codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            return codes, np.bincount(at, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)

        waiting = [(codes, times)]
        for aligned, _ in _slices(coder, batches):
            waiting.append(np.unique(aligned.pairs, return_counts=True))
            if len(waiting) > 8:
                codes, times = merged(waiting)
                if len(codes) > FREQUENT:
                    yield rows()
                    codes, times = codes[:0], times[:0]
                waiting = [(codes, times)]
        codes, times = merged(waiting)
        yield rows()

    pairs = stored(tokens.select("a", "b").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    highest = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("b")).agg(F.max("n").alias("most"))  # at most a row per id
    pairs = stored(pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFF)).join(F.broadcast(highest), "b")
                   .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    top = pairs.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    codes, times, best = (top[c].to_numpy() for c in ("pair", "n", "best"))
    known = docs.sparkSession.sparkContext.broadcast((codes.astype(np.int64), times.astype(np.int64), best.astype(bool)))

    def rare(batches):
        """Links whose pair is not among the frequent ones."""
        coder, codes = encoder(PairEncoder, tokenizers), known.value[0]
        for x, part in _slices(coder, batches):
            rest = codes[np.minimum(np.searchsorted(codes, x.pairs), len(codes) - 1)] != x.pairs
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(x.link_doc[rest])), pa.array(x.pairs[rest])], names=["_row", "pair"])

    if len(codes) < frequent:  # these are all
        tokens = tokens.withColumns({"_sum": zero, "_best": zero})
    else:
        found = (tokens.select("_row", "a", "b").mapInArrow(rare, "_row long, pair long").groupBy("_row", "pair").agg(F.count(F.lit(1)).alias("m"))
                 .join(pairs, "pair").groupBy("_row").agg(F.sum(F.col("m") * F.col("n")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("m")).otherwise(0)).alias("_best")))
        tokens = tokens.join(found, "_row", "left").fillna(0, ["_sum", "_best"])

    def summed(batches):
        coder, (codes, times, best) = encoder(PairEncoder, tokenizers), known.value
        for x, part in _slices(coder, batches):
            at = np.minimum(np.searchsorted(codes, x.pairs), max(len(codes) - 1, 0))
            hit = codes[at] == x.pairs
            total, good = (part.column(i).to_numpy().copy() for i in (3, 4))
            np.add.at(total, x.link_doc[hit], times[at[hit]])
            good += np.bincount(x.link_doc[hit][best[at[hit]]], minlength=len(good))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], *map(pa.array, (x.n_a, x.n_b, x.n_groups, x.n_links, total, good)), pa.array(x.texts(), pa.binary()).cast(pa.string())],
                names=[key, "row_id", "part", *_COUNTS, "groups"])

    return tokens.select(key, "row_id", "part", "_sum", "_best", "a", "b").mapInArrow(
        summed, f"`{key}` {kind}, row_id long, part long, {', '.join(c + ' long' for c in _COUNTS)}, groups string")


def _slices(coder: PairEncoder, batches):
    """Aligned tokens of a few texts at a time; the last two columns hold the ids."""
    for part, b in text_slices(batches, SLICE):
        a = [x or b"" for x in part.column(part.num_columns - 2).to_pylist()]
        yield _Aligned(coder, a, b), part


def _long_texts(docs: DataFrame, tokenizers: tuple[str, str], key: str, size: int) -> DataFrame:
    """Tokens of long texts in parts that begin and end with a group."""
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            coder = encoder(PairEncoder, tokenizers)
            for i, (row, body) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                body = b" " + body
                for n, (begin, stop, start, end) in enumerate(byte_ranges(coder, body, size)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i, 1), *[pa.array([v], pa.int64()) for v in (row, n, begin - start, stop - start)], pa.array([body[start:end]], pa.binary())],
                        names=[key, "row_id", "n", "begin", "stop", "_text"])

    def encoded(batches):
        coder = encoder(PairEncoder, tokenizers)
        for batch in batches:
            for i, row in enumerate(batch.select(["n", "begin", "stop", "_text"]).to_pylist()):
                found = coder.encode(row["_text"])
                a, b = (np.frombuffer(x, "<u2") for x in found or (b"", b""))
                ends = [np.cumsum(size[x]) for size, x in zip(coder.sizes, (a, b))]
                inside = [(e > row["begin"]) & (e <= row["stop"]) for e in ends]
                prefix, whole, suffix = fragment(a[inside[0]], b[inside[1]], ends[0][inside[0]], ends[1][inside[1]])
                ids = [x.tobytes() for x in (*(whole or (a[:0], b[:0])), *prefix, *suffix)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns[:3], pa.array([found is not None]), *[pa.array([x], pa.binary()) for x in ids[:2]],
                     pa.array([None if whole is None else row["n"]], pa.int64()), *[pa.array([x], pa.binary()) for x in ids[2:]], pa.array([[]], _CLOSED)],
                    names=[key, "row_id", "n", "same", "a", "b", *_OPEN_ARROW.names])

    def composed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n")
        whole = reduce(compose, rows.select(_OPEN_ARROW.names).to_pylist())
        above = pa.array([rows.column("n")[0].as_py() // BRANCHES])
        return pa.table([rows.column(key).slice(0, 1), rows.column("row_id").slice(0, 1), above] + [pa.array([whole[f.name]], f.type) for f in _OPEN_ARROW],
                        names=[key, "row_id", "n", *_OPEN_ARROW.names])

    ranges = stored(docs.select(key, F.col("_row").alias("row_id"), "_text").mapInArrow(cut, f"`{key}` {kind}, row_id long, n long, begin long, stop long, _text binary"), "ranges")
    parts = ranges.repartition("row_id", "n").mapInArrow(
        encoded, f"`{key}` {kind}, row_id long, n long, same boolean, a binary, b binary, {_OPEN}")
    parts = stored(parts, "fragments")
    altered = parts.where("NOT same").select("row_id").distinct()
    empty = parts.where("NOT same").select(key, "row_id").distinct().select(
        key, "row_id", F.lit(0).cast("long").alias("part"), *[F.lit(b"").alias(c) for c in "ab"])
    parts = parts.join(altered, "row_id", "left_anti")
    open_ends = parts.select(key, "row_id", "n", *_OPEN_ARROW.names)
    last = ranges.agg(F.max("n")).first()[0] or 0
    while True:
        open_ends = (open_ends.groupBy("row_id", F.floor(F.col("n") / BRANCHES))
                     .applyInArrow(composed, f"`{key}` {kind}, row_id long, n long, {_OPEN}"))
        last //= BRANCHES
        if not last:
            break
    # A text begins and ends with a cut, so what is open at its start is a group too.
    start = F.array(F.struct(F.col("cut").alias("at"), F.col("prefix_a").alias("a"), F.col("prefix_b").alias("b")))
    between = open_ends.select(key, "row_id", F.inline(F.concat(start, "closed"))).select(key, "row_id", (2 * F.col("at")).alias("part"), "a", "b")
    inner = parts.select(key, "row_id", (2 * F.col("n") + 1).alias("part"), "a", "b").where(F.length("a") > 0)
    return between.unionByName(inner).unionByName(empty)
