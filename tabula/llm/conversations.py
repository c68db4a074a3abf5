"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. The cheapest edits that lead
there follow from a shortest path over the states of that pattern. Every turn
is a letter (its role and fault) with a matrix: the cheapest edits from each
state to each other. Re-Pair replaces frequent pairs of letters by rules; the
matrix of a rule is the min-plus product of its halves, is computed once and
serves all conversations of a batch. Audits, one letter per edit, are ropes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_FINAL = (0, 3)
# Letters by the initial of the role (x: any other): sound, truncated, to be deleted.
SOUND, TRUNCATED, DELETED = "suax", "SUAX", "0123"
_LETTERS = SOUND + TRUNCATED + DELETED
# Turns whose numbers fall in one span are gathered together; letters that one grammar covers; use that pays for a rule.
SPAN, GRAMMAR_LETTERS, RULE_USES = 1024, 1 << 16, 3
_SPACE = " \t\n\x0b\x0c\r"

PLAN = ("cost long, illegal long, audit string, kept array<struct<span: long, lines: array<struct<place: long, role: string>>>>, "
        "inserted array<struct<place: long, role: string>>")


def _less(a, b) -> bool:
    """True when rope ``a`` sorts before ``b``. Ropes are strings or pairs of ropes; parts they share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            left += x[::-1]
            right.append(y)
        elif isinstance(y, tuple):
            right += y[::-1]
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
    return bool(right)


def _joined(a, b):
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) < 64 else (a, b)


def _flat(rope) -> str:
    out, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            todo += part[::-1]
    return "".join(out)


def _offer(row: dict, state: int, cost: int, audit) -> None:
    """Keep the cheaper edits to ``state``, of equal ones those whose audit comes first.

    Audits of equal cost differ before either ends, so what follows them cannot change their order.
    """
    known = row.get(state)
    if known is None or cost < known[0] or cost == known[0] and _less(audit, known[1]):
        row[state] = (cost, audit)


def _times(row: dict, matrix: list[dict]) -> dict:
    out: dict = {}
    for middle, (cost, audit) in row.items():
        for state, (more, rest) in matrix[middle].items():
            _offer(out, state, cost + more, _joined(audit, rest))
    return out


def _product(a: list[dict], b: list[dict]) -> list[dict]:
    return [_times(row, b) for row in a]


def _insertions() -> list[dict]:
    rows = []
    for start in range(4):
        row, state, audit = {start: (0, "")}, start, ""
        for _ in range(3):
            state, audit = _NEXT[state, "a" if state == 2 else "u"], audit + INSERT
            _offer(row, state, INSERT_COST * len(audit), audit)
        rows.append(row)
    return rows


def _letter(letter: str) -> list[dict]:
    """Cheapest edits that insert any turns and then deal with one turn."""
    rows: list[dict] = [{state: (DELETE_COST, DELETE)} for state in range(4)]
    if letter not in DELETED:
        extra = TRUNCATED_COST if letter in TRUNCATED else 0
        for (state, role), after in _NEXT.items():
            if role == letter.lower():
                _offer(rows[state], after, extra, KEEP)
            if role != "s":
                _offer(rows[state], after, extra + REROLE_COST, REROLE)
    return _product(_INSERTIONS, rows)


_INSERTIONS = _insertions()
_MATRICES = [_letter(letter) for letter in _LETTERS]


def re_pair(text: np.ndarray, first: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace frequent pairs of symbols by new ones, numbered from ``first``; -1 separates sequences."""
    rules = []
    while len(text) > 1:
        pairs = np.where((text[:-1] < 0) | (text[1:] < 0), -1, text[:-1] << 32 | text[1:])
        found, uses = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or uses.max() < RULE_USES:
            break
        best = found[uses.argmax()]
        at = np.flatnonzero(pairs == best)
        if best >> 32 == best & 0xFFFFFFFF:  # of a run like aaaa, every second place begins a pair
            begins = np.diff(at, prepend=-2) != 1
            at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
        text[at] = first + len(rules)
        text = np.delete(text, at + 1)
        rules.append((int(best >> 32), int(best & 0xFFFFFFFF)))
    return text, rules


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str]]:
    """Cost and audit of the cheapest repair of each conversation, given as letters."""
    rows = [{0: (0, "")} for _ in conversations]
    # Pieces of a few conversations, or of one long one, share a grammar.
    pieces = [(i, c[at:at + GRAMMAR_LETTERS]) for i, c in enumerate(conversations) for at in range(0, len(c), GRAMMAR_LETTERS)]
    start = 0
    while start < len(pieces):
        stop, size = start, 0
        while stop < len(pieces) and size < GRAMMAR_LETTERS:
            size += len(pieces[stop][1])
            stop += 1
        codes = np.frombuffer("\n".join(p for _, p in pieces[start:stop]).encode(), np.uint8)
        text, rules = re_pair(_CODES[codes], len(_LETTERS))
        matrices = list(_MATRICES)
        for left, right in rules:
            matrices.append(_product(matrices[left], matrices[right]))
        at = start
        for symbol in text.tolist():
            if symbol < 0:
                at += 1
            else:
                i = pieces[at][0]
                rows[i] = _times(rows[i], matrices[symbol])
        start = stop
    out = []
    for row in rows:
        ends: dict = {}
        for state, (cost, audit) in _times(row, _INSERTIONS).items():
            if state in _FINAL:
                _offer(ends, 0, cost, audit)
        out.append((ends[0][0], _flat(ends[0][1])))
    return out


_CODES = np.full(256, -1, np.int64)
_CODES[np.frombuffer(_LETTERS.encode(), np.uint8)] = np.arange(len(_LETTERS))


def _illegal(letters: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = _CODES[np.frombuffer(letters.encode(), np.uint8)] % 4
    pair = roles[:-1] * 4 + roles[1:]
    return int(np.sum(~np.isin(pair, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])))


def _placed(letters: str, audit: str) -> tuple[list[tuple | None], list[tuple]]:
    """Place and new role (null: as it was) of every turn, null if deleted, and those of inserted turns."""
    turns, inserted, state, place = [], [], 0, 0
    at = iter(letters.lower())
    for edit in audit:
        wanted = "a" if state == 2 else "u"
        role = "assistant" if wanted == "a" else "user"
        letter = wanted if edit == INSERT else next(at)
        if edit == DELETE:
            turns.append(None)
            continue
        if edit == INSERT:
            inserted.append((place, role))
        else:
            turns.append((place, None if edit == KEEP else role))
        state = _NEXT[state, letter if edit == KEEP else wanted]
        place += 1
    return turns, inserted


def _plans(batches):
    names = [part.split()[0] for part in ("cost", "illegal", "audit", "kept", "inserted")]
    line = pa.struct([("place", pa.int64()), ("role", pa.string())])
    kept_type = pa.list_(pa.struct([("span", pa.int64()), ("lines", pa.list_(line))]))
    for batch in batches:
        spans = batch.column(1).to_pylist()
        whole = ["".join(letters for s in row for letters in s["letters"]) for row in spans]
        different = list(dict.fromkeys(whole))
        edits = dict(zip(different, cheapest_edits(different)))
        kept, inserted = [], []
        for row, letters in zip(spans, whole):
            turns, new = _placed(letters, edits[letters][1])
            at, out = 0, []
            for span in row:
                lines = []
                for copies in span["letters"]:
                    lines.append(turns[at])  # further copies of a turn are always deleted
                    at += len(copies)
                out.append({"span": span["span"], "lines": [t and {"place": t[0], "role": t[1]} for t in lines]})
            kept.append(out)
            inserted.append([{"place": p, "role": r} for p, r in new])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([edits[w][0] for w in whole], pa.int64()), pa.array(map(_illegal, whole), pa.int64()),
             pa.array([edits[w][1] for w in whole], pa.string()), pa.array(kept, kept_type), pa.array(inserted, pa.list_(line))],
            names=["_conv", *names])


def repair_conversations(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    The report has the key, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``.
    Repaired turns have the key, ``place`` (0, 1, ...), ``role`` and ``text``.

    Turns are taken by number, those without one first; equal numbers by role
    and text. A null role or text counts as one space, so such a turn is
    blank or has no known role. Rows with a null key form one conversation. A
    repeated row is a duplicate turn. Texts of any length pass through Spark
    only; what a task holds of a conversation is a few bytes per turn.
    """
    words = F.coalesce(F.col(text), F.lit(" "))
    who = F.coalesce(F.col(role), F.lit(" "))
    end = F.right(F.rtrim(words, F.lit(_SPACE)), F.lit(1))
    lines = turns.select(
        F.struct(F.col(key).alias("id")).alias("_conv"),
        F.struct(F.col(turn).alias("turn"), who.alias("role"), F.substring(words, 1, 32).alias("head"), F.xxhash64(words).alias("body"))
        .cast(f"struct<turn: {turns.schema[turn].dataType.simpleString()}, role: string, head: string, body: long>")  # as stored tables have it: one shuffle serves both
        .alias("_line"), end.alias("_end"), words.alias("text"))

    # Copies of a turn become one row with their number, so a turn sent a million times is no million rows.
    counted = stored(lines.groupBy("_conv", "_line", "_end").agg(F.count(F.lit(1)).alias("_n")), "turns")
    first = (counted.groupBy("_conv", F.col("_line.role").alias("r"), F.col("_line.body").alias("b")).agg(F.min("_line").alias("_line"))
             .select("_conv", "_line", F.lit(True).alias("_first")))
    initial = F.substring("_line.role", 1, 1)
    sound = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    deleted = F.translate(sound, SOUND, DELETED)
    blank, new = F.col("_end") == "", F.coalesce("_first", F.lit(False))
    cut = ~F.col("_end").isin(".", "!", "?")
    letter = F.when(blank | ~new, deleted).when(cut, F.upper(sound)).otherwise(sound)
    number = F.col("_line.turn")
    spans = stored(
        counted.join(first, ["_conv", "_line"], "left")
        .select("_conv", "_line", F.floor(number / SPAN).alias("span"),
                F.concat(letter, F.repeat(deleted, (F.col("_n") - 1).cast("int"))).alias("letters"),
                F.when(blank, F.col("_n")).otherwise(0).alias("blank"),
                F.when(blank, 0).otherwise(F.col("_n") - new.cast("int")).alias("duplicate"),
                (~blank & new & cut).cast("long").alias("truncated"))
        .groupBy("_conv", "span").agg(
            F.sort_array(F.collect_list(F.struct("_line", "letters"))).alias("lines"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
        .withColumn("_numbers", F.array_distinct(F.array_compact(F.transform("lines", lambda x: x["_line"]["turn"])))), "spans")

    letters = F.transform("lines", lambda x: x["letters"])
    per = spans.groupBy("_conv").agg(
        F.sort_array(F.collect_list(F.struct(F.col("span"), letters.alias("letters")))).alias("spans"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        (F.max(F.array_max("_numbers")) - F.min(F.array_min("_numbers")) + 1 - F.sum(F.size("_numbers"))).alias("gaps"))
    kind = per.schema["_conv"].dataType.simpleString()
    per = stored(per, "conversations")
    plans = stored(per.select("_conv", "spans").mapInArrow(_plans, f"_conv {kind}, {PLAN}"), "plans")

    id_ = F.col("_conv.id").alias(key)
    report = per.drop("spans").join(plans, "_conv").select(
        id_, F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # The span of turns without a number is null, and so is part of the key in a struct.
    kept = (plans.select("_conv", F.explode("kept").alias("k")).select("_conv", F.struct("k.span").alias("_span"), F.col("k.lines").alias("to"))
            .join(spans.select("_conv", F.struct("span").alias("_span"), "lines"), ["_conv", "_span"])
            .select("_conv", F.explode(F.arrays_zip(F.col("lines._line").alias("_line"), F.col("to").alias("to"))).alias("x"))
            .where("x.to IS NOT NULL").select("_conv", "x._line", "x.to.place", F.col("x.to.role").alias("_role")))
    texts = lines.select("_conv", "_line", "text").dropDuplicates(["_conv", "_line"])
    repaired = kept.join(texts, ["_conv", "_line"]).select(id_, "place", F.coalesce("_role", "_line.role").alias("role"), "text")
    added = plans.select("_conv", F.inline("inserted")).select(id_, "place", "role", F.lit("").alias("text"))
    return report, repaired.unionByName(added)
