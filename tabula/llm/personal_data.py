"""Personal data: fixed formats, plus identifiers learned from the words around them.

Addresses, card and phone numbers in known formats are the seeds. The two words
before a seed are a lexical pattern. Patterns and the values that follow them
form a graph, scored in rounds: a pattern is as good as the values it leads to,
over all its occurrences, and a value as good as its best pattern. Whatever else
follows a trusted pattern is reported as a further identifier: a word with all
the groups of a number it begins, unless it is a word that mostly stands elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import stored, text_slices

KINDS = ("email", "ip", "card", "phone")
# A pattern needs this many different seeds of one kind; it is trusted from this confidence on.
MIN_SEEDS, MIN_CONFIDENCE = 3, 0.5
ROUNDS = 4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A word that is or ends in a group of digits, and a further group of the same number.
_GROUP = r"[0-9]++(?:[()/.+-]++[0-9]++)*+\)?"
_NUMBER = re.compile(rf"[^\x20\x09-\x0D0-9]*+{_GROUP}")
_MORE = re.compile(rf"[\x20\t\xA0]?(?:[-/\u2013][\x20\t\xA0]?)?[(+]*+{_GROUP}(?![^\x20\x09-\x0D.,;:!?\"')])")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses found from each ``@`` outwards, so long runs of letters cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the fixed formats, sorted; kinds may overlap each other."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _before(text: str, at: int) -> str | None:
    """The two words before a position, lower-cased; they may be any distance of white space away."""
    reach = 64
    while True:
        found = _WORD.findall(text, max(0, at - reach), at)
        if len(found) > 2 or reach >= at:
            return " ".join(found[-2:]).lower() if len(found) > 1 else None
        reach *= 4


def _scan(texts: list[str]) -> list[list[tuple[str, int | None, str]]]:
    """Every seed and other numbered word of each text, as (pattern, kind, value)."""
    near = []
    for text in texts:
        spans = fixed_formats(text)
        values = [(p, k, text[s:e]) for s, k, e in spans if (p := _before(text, s))]
        free = 0
        for m in _NUMBERED.finditer(text):
            while free < len(spans) and spans[free][2] <= m.start():
                free += 1
            if all(s >= m.end() or e <= m.start() for s, _, e in spans[free:free + 8]) and (p := _before(text, m.start())):
                values.append((p, None, m[0]))
        near.append(values)
    return near


def _follower(text: str, at: int) -> tuple[int, int] | None:
    """Where the value that begins with the next word from ``at`` starts and ends."""
    word = _WORD.search(text, at)
    if not word:
        return None
    end = word.start() + len(word[0].rstrip(".,;:!?\"'"))
    if _NUMBER.fullmatch(text, word.start(), end):
        while more := _MORE.match(text, end):
            end = more.end()
    return (word.start(), end) if end > word.start() else None


def _after(text: str, patterns: dict[str, int], fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the values after these patterns, without those that a fixed format already has."""
    found, last, free = [], None, 0
    for word in _WORD.finditer(text):
        kind = patterns.get(f"{last} {word[0]}".lower()) if last else None
        last = word[0]
        if kind is None or not (span := _follower(text, word.end())):
            continue
        start, end = span
        while free < len(fixed) and fixed[free][2] <= start:
            free += 1
        # A format that begins inside a word, as after an accented letter, has only a part of the value.
        if all(s >= end or e <= start or s > start and text[s - 1].isalnum() for s, _, e in fixed[free:free + 8]):
            found.append((start, kind, end))
    return found


def _ordinary(docs: DataFrame, text: str, patterns: dict[str, int]) -> frozenset[str]:
    """Words without digits that follow the patterns but mostly stand elsewhere."""
    def run(batches):
        after = Counter()
        for _, texts in text_slices(batches):
            for body in (t.decode("utf-8", "replace") for t in texts):
                after.update(v.lower() for s, _, e in _after(body, patterns, []) if not _DIGIT.search(v := body[s:e]))
        yield pa.RecordBatch.from_arrays([pa.array(after.keys(), pa.string()), pa.array(after.values(), pa.int64())], names=["term", "n"])

    after = stored(docs.select(text).mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")), "followers")
    total = _occurrences(docs, text, frozenset(r["term"] for r in after.select("term").toLocalIterator()), 1)
    return frozenset(r["term"] for r in after.join(total, "term").where(F.col("n") < MIN_CONFIDENCE * F.col("total")).select("term").collect())


def _occurrences(docs: DataFrame, text: str, wanted: frozenset[str], size: int) -> DataFrame:
    """How often each of the ``wanted`` runs of one or two words (``term``) occurs in all texts."""
    def run(batches):
        total = Counter()
        for _, texts in text_slices(batches):
            for body in texts:
                words = _WORD.findall(body.decode("utf-8", "replace").lower())
                terms = map(" ".join, zip(words, words[1:])) if size == 2 else (w.rstrip(".,;:!?\"'") for w in words)
                total.update(filter(wanted.__contains__, terms))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["term", "total"])

    return docs.select(text).mapInArrow(run, "term string, total long").groupBy("term").agg(F.sum("total").alias("total"))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def _trusted(near: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Patterns (``pattern``, ``kind``) that reliably lead to identifiers.

    Only patterns after which enough different seeds were seen are scored.
    """
    pairs = near.groupBy("pattern", "value").agg(F.max("kind").alias("kind"), F.count("*").alias("n"))
    teach = pairs.groupBy("pattern").pivot("kind", [0, 1, 2, 3]).agg(F.count("value")).na.fill(0)
    best = F.array_max(F.array(*[F.struct(F.col(str(k)).alias("seeds"), F.lit(k).alias("kind")) for k in range(4)]))
    teach = stored(teach.select("pattern", best.alias("best")).where(F.col("best.seeds") >= MIN_SEEDS)
                   .select("pattern", F.col("best.kind").alias("kind")), "patterns")
    if teach.isEmpty():
        return teach
    # How often each pattern occurs at all, whatever follows.
    wanted = frozenset(r["pattern"] for r in teach.select("pattern").toLocalIterator())
    total = _occurrences(docs, text, wanted, 2).withColumnRenamed("term", "pattern")
    graph = stored(pairs.withColumnRenamed("kind", "seed").join(teach, "pattern").join(total, "pattern"), "graph")
    values = graph.groupBy("value", "kind").agg(F.max((F.col("seed") == F.col("kind")).cast("double")).alias("score")).na.fill(0.0)
    for _ in range(ROUNDS):
        patterns = (graph.join(values, ["value", "kind"]).groupBy("pattern", "kind", "total")
                    .agg(F.sum(F.col("n") * F.col("score")).alias("good"))
                    .select("pattern", "kind", F.least(F.lit(1.0), F.col("good") / F.col("total")).alias("confidence")))
        patterns = stored(patterns, "patterns")
        values = (graph.join(patterns, ["pattern", "kind"]).groupBy("value", "kind")
                  .agg(F.max(F.when(F.col("seed") == F.col("kind"), 1.0).otherwise(F.col("confidence"))).alias("score")))
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern", "kind")


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every document, as arrays of (start, kind, end), sorted.

    Positions count characters, ends are exclusive and ``kind`` indexes
    ``KINDS``. ``fixed`` holds the fixed formats (matches of one kind never
    overlap), ``spans`` also what trusted patterns led to. Null and empty
    texts have none; repeated rows each get their own result; an empty table
    gives an empty one.
    """
    def contexts(batches):
        for _, texts in text_slices(batches):
            near = [v for values in _scan([t.decode("utf-8", "replace") for t in texts]) for v in values]
            yield pa.RecordBatch.from_arrays([pa.array([v[i] for v in near], t) for i, t in enumerate((pa.string(), pa.int32(), pa.string()))],
                                             names=["pattern", "kind", "value"])

    near = stored(docs.select(text).mapInArrow(contexts, "pattern string, kind int, value string"), "identifiers")
    patterns = {r["pattern"]: r["kind"] for r in _trusted(near, docs, text).collect()}
    ordinary = _ordinary(docs, text, patterns) if patterns else frozenset()

    def run(batches):
        for part, texts in text_slices(batches):
            fixed, spans = [], []
            for body in (t.decode("utf-8", "replace") for t in texts):
                known = fixed_formats(body)
                more = [(s, k, e) for s, k, e in _after(body, patterns, known) if body[s:e].lower() not in ordinary] if patterns else []
                fixed.append([{"start": s, "kind": k, "end": e} for s, k, e in known])
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in sorted({*known, *more})])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fixed, _SPANS), pa.array(spans, _SPANS)], names=[key, "fixed", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    span = "array<struct<start:int,kind:int,end:int>>"
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fixed {span}, spans {span}")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, found: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with every span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one mark, that of the first. All columns stay.
    ``found`` is the result of :func:`find_personal_data`; documents that share
    an id must share their text.
    """
    def mask(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            out = []
            for body, spans in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if spans:
                    parts, done = [], 0
                    for span in spans:
                        if span["start"] >= done:
                            parts += [body[done:span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                        done = max(done, span["end"])
                    body = "".join([*parts, body[done:]])
                out.append(body)
            columns = [pa.array(out, c.type) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    spans = found.where(F.size("spans") > 0).groupBy(key).agg(F.first("spans").alias("_spans"))
    return docs.join(spans, key, "left").select(*docs.columns, "_spans").mapInArrow(mask, docs.schema)
