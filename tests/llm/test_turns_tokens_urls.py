"""Conversation repair, token alignment, URL verdicts and personal data counts against brute-force answers.

All texts, turns and URLs are made up for the tests; some are deliberately damaged.
"""

import heapq
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tabula.llm import conversations, queries, token_alignment, url_templates
from tabula.llm.encoders import tokenizer_file

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _cheapest(letters):
    """Cost and audit by trying edits in order of cost, then of audit."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(letters) and state in (0, 3):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        moves = [(3, "I", 0, r) for r in "ua"]
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
            if letter not in "0123":
                extra = 3 if letter.isupper() else 0
                moves += [(extra, "K", 1, letter.lower())] + [(3 + extra, "R", 1, r) for r in "ua"]
        for more, edit, step, role in moves:
            if (state, role) in NEXT:
                heapq.heappush(heap, (cost + more, audit + edit, at + step, NEXT[state, role]))


def test_cheapest_edits_equal_a_search_over_all_edits():
    rng = random.Random(1)
    made = ["", *("".join(rng.choices("suaxSUAX0123", [2, 6, 6, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=rng.randint(1, 12))) for _ in range(300))]
    made += ["ua" * 40 + "u" + "ua" * 40, "uuuu" * 20]
    assert conversations.cheapest_edits(made) == [_cheapest(c) for c in made]


def test_long_conversations_are_composed_of_pieces(monkeypatch):
    rng = random.Random(2)
    made = ["".join(rng.choices("uaUA1", [8, 8, 1, 1, 1], k=200)) for _ in range(4)]
    whole = conversations.cheapest_edits(made)
    monkeypatch.setattr(conversations, "GRAMMAR_LETTERS", 16)
    assert conversations.cheapest_edits(made) == whole == [_cheapest(c) for c in made]


def test_repaired_turns_and_faults(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "user", "Well."), (1, 3, "assistant", "Cut sh"),
            (2, None, "user", None), (2, 7, None, "Hello."), (None, 1, "user", "A?"), (None, 2, "assistant", "B.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash"))
    report, repaired = conversations.repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (1, 0, 1, 1, 2, got[1][5], got[1][6]), 2: (0, 1, 0, 0, 1, got[2][5], got[2][6]), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert (got[1][5], got[1][6]) == _cheapest("u1uA") and (got[2][5], got[2][6]) == _cheapest("1x")
    texts = {}
    for r in repaired.orderBy("place").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert texts[None] == [("user", "A?"), ("assistant", "B.")]
    assert [role for role, _ in texts[1]] == ["user", "assistant"] * (len(texts[1]) // 2)
    empty, none = conversations.repair_conversations(turns.limit(0))
    assert empty.count() == none.count() == 0


def _aligned(coder, text):
    """Groups of one text, walking both token sequences."""
    import sentencepiece
    import tokenizers

    first = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")).encode(text)
    if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in zip(coder.tokens, (a, b))):
        return "", []
    ends = [[sum(len(t[i]) for i in ids[:n + 1]) for n in range(len(ids))] for t, ids in zip(coder.tokens, (a, b))]
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
             if max(ends[0][i] - len(coder.tokens[0][x]), ends[1][j] - len(coder.tokens[1][y])) < min(ends[0][i], ends[1][j])]
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, es) if last < e <= cut) for ids, es in zip((a, b), ends)))
        last = cut
    return ";".join(groups), links


@pytest.mark.parametrize("range_bytes,frequent", [(1 << 16, 1 << 20), (12, 5)])
def test_alignment_equals_walking_both_sequences(spark, range_bytes, frequent):
    texts = ["The cat, the dog.", "", None, "  two  spaces\n\nand\tlines \n", "Straße für Élodie.\nNeu", "<|endoftext|> <s> plain", "日本語のテキスト",
             "a▁b", "x" * 60 + " end", "tail ", "\x00 zero", "no\u00a0break here", "The cat, the dog."]
    docs = spark.createDataFrame([(i % 12, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("part", F.lit("clash"))
    files = (tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    parts = token_alignment.align_tokens(docs, files, range_bytes=range_bytes, frequent=frequent).collect()
    coder = token_alignment.PairEncoder(files)
    expected = [_aligned(coder, t) if t else ("", []) for t in texts]
    count = {}
    for _, links in expected:
        for link in links:
            count[link] = count.get(link, 0) + 1
    got = {}
    for r in sorted(parts, key=lambda r: (r["row_id"] is not None, r["row_id"] or 0, r["part"])):
        got.setdefault((r["doc_id"], r["row_id"] if r["row_id"] is not None else f"whole {len(got)}"), []).append(r)
    rows = sorted((k[0], ";".join(r["groups"] for r in v if r["groups"]), sum(r["n_links"] for r in v), sum(r["count_sum"] for r in v)) for k, v in got.items())
    assert rows == sorted((i % 12, g, len(links), sum(count[x] for x in links)) for i, (g, links) in enumerate(expected))
    if range_bytes < 100:
        assert len(parts) > len(texts)
    assert token_alignment.align_tokens(docs.limit(0), files).count() == 0


def test_written_rules_take_the_longest_fit(spark):
    urls = {"http://A.Example.org/es/1": ("example.org/es/", "block"), "https://example.org/en/12?x": ("example.org/en/1", "block"),
            "x://example.org/fr": ("org/", "allow"), "http://notexample.com/de/": ("com/de/", "block"), "http://com/fr/#": ("com/fr/", "allow"),
            "http://org": (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_templates.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_templates_spread_the_verdicts_of_rules(spark):
    """Half of a shop's offers are blocked by a rule; the offers without one follow, its articles do not."""
    rules = [("shop.example", "/offers/1", "block"), ("shop.example", "/news/1", "allow")]
    urls = [f"http://shop.example/{part}/{first}{i}" for part in ("offers", "news") for first in (1, 2) for i in range(30)]
    got = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert {(r["path"].split("/")[1], r["verdict"], r["template"]) for r in got.collect()} == {
        ("offers", "block", "offers/*"), ("news", "allow", "news/*")}


def test_personal_data_counts_equal_the_patterns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}

    def luhn(digits):
        doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    patterns = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s: True),
                (r"[0-9]+(?:\.[0-9]+){3}", lambda s: all(int(p) <= 255 for p in s.split("."))),
                (r"[0-9](?:[ -]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
                (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    want = {i: tuple(sum(ok(m) for m in re.findall(p, t)) for p, ok in patterns) for i, t in texts.items()}
    got = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in queries.personal_data_spans(spark, folder).collect()}
    assert got == want
