"""The text operators on small made-up rows, against plain Python versions of the same rules."""

import hashlib
import re
import time
import tracemalloc
import zlib

import numpy as np
import pytest

from tabula.llm import (decontamination, language, packing, personal_data, quality, repeated_text, repetition, simhash,
                        training_order, web_text)
from tabula.llm.encoders import RankEncoder, WordEncoder, encoder, tokenizer_file

# Made-up prose; nothing in it is real.
WORDS = "river stone light under the old bridge and a boat of grey wood went by while it rained on every roof".split()
SCHEMA = "doc_id long, text string, n_words string, fingerprint string, row string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Null, empty, blank, repeated and very long texts, a repeated row, and columns whose names clash with results.
TEXTS = [None, "", " \n\t ", "one", "Hello, World! it's 12.5", prose(1, 80), prose(1, 80), prose(1, 79) + " changed",
         "same line here\n" * 30, prose(2, 30_000), "é" * 500, "x" * 5_000, prose(3, 60) + "\n\n  double  spaces " + prose(4, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repetition_figures_match_a_plain_count(docs, nothing):
    found = by_id(repetition.repetition_rules(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen, again = {}, set()
        for k in range(len(words) - 2):
            seen.setdefault(tuple(words[k:k + 3]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                again.update(p + j for p in places for j in range(3))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
    assert repetition.repetition_rules(docs).count() == len(TEXTS) + 1
    assert repetition.repetition_rules(nothing).count() == 0


def test_fingerprints_and_groups_match_all_pairs(docs, nothing):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert all(found[i]["fingerprint"] == f"{p:016x}" for i, p in prints.items())
    root = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 2:
                    root[i] = min(root[i], root[j])
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert prints[0] == prints[1] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_many_close_fingerprints_stay_connected(spark):
    prints = np.unique(np.random.default_rng(5).integers(0, 1 << 12, 400))
    rows = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    linked = {(r["a"], r["b"]) for r in simhash.links(rows).collect()}
    root = {int(p): int(p) for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        assert (a in root) and (b in root)
        root[top(a)] = top(b)
    close = [(int(a), int(b)) for a in prints for b in prints if (int(a) ^ int(b)).bit_count() <= 2]
    assert all(top(a) == top(b) for a, b in close)


def test_repeated_strings_match_a_byte_scan(docs, nothing, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_NAMES", 500)
    found = by_id(repeated_text.remove_repeats(docs.dropDuplicates(["doc_id"]), chunk_bytes=20_000))
    seen = set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - 99):
            part = body[p:p + 100]
            gone[p:p + 100] |= part in seen
            seen.add(part)
        rest = np.frombuffer(body, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(body), gone.sum(), runs, rest)
        assert row["kept_sha256"] == hashlib.sha256(rest).hexdigest()
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_a_copy_does_not_take_other_texts_of_its_id_along(spark):
    copied, own = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own), (3, own)], "doc_id long, text string")
    found = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in repeated_text.remove_repeats(docs).collect())
    assert found == [(1, copied), (2, ""), (2, own), (3, "")]


def test_difference_cover_has_every_distance():
    apart = sorted((a - b) % repeated_text.PERIOD for a in repeated_text.COVER for b in repeated_text.COVER if a != b)
    assert apart == list(range(1, repeated_text.PERIOD))


def test_benchmark_passages(spark, docs, nothing):
    passage = prose(9, 20)
    short = "quiet harbour morning"
    items = spark.createDataFrame([(1, passage), (2, passage), (3, short), (4, None), (5, "..."), (6, prose(10, 40))], "item_id long, text string")
    rows = spark.createDataFrame([
        (0, f"Before. {passage.upper()}! after"), (1, " ".join(passage.split()[:13])), (2, " ".join(passage.split()[:12])),
        (3, f"a {short} b {short}"), (4, None), (5, "..."), (6, "x " * 400 + short)], "doc_id long, text string")
    found = by_id(decontamination.find_contamination(rows, items))
    got = {i: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for i, r in found.items()}
    assert got == {0: (22, 20, ["1", "2"], True), 1: (13, 13, ["1", "2"], True), 2: (12, 0, [], False),
                   3: (8, 6, ["3"], True), 4: (0, 0, [], False), 5: (0, 0, [], False), 6: (403, 3, ["3"], False)}
    assert decontamination.find_contamination(nothing, items).count() == 0
    assert not any(r["contaminated"] for r in decontamination.find_contamination(docs, items.limit(0)).collect())


def test_near_copies_of_short_passages(spark):
    names = [f"term{i}" for i in range(16)]
    items = spark.createDataFrame([(1, " ".join(names)), (2, "quiet harbour morning"), (3, " ".join([*names[:1], *(f"unseen{i}" for i in range(9))]))],
                                  "item_id long, text string")
    changed = [*names[:5], "other", *names[6:11], "new", "words", *names[11:]]
    rows = spark.createDataFrame([(0, " ".join(names)), (1, " ".join(changed)), (2, "a quiet grey harbour morning"), (3, "term0 alone"), (4, None),
                                  (5, " ".join(f"{n} {prose(i, 40)}" for i, n in enumerate(names)))], "doc_id long, text string")
    found = by_id(decontamination.find_contamination(rows, items))
    assert {i: (r["n_near"], r["n_hit"]) for i, r in found.items()} == {0: (1, 16), 1: (1, 0), 2: (1, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


# Made-up identifiers in reserved or invalid ranges.
PERSONAL = ["write to a.b@mail.example.com, or x@y and z@w.org.", "at 10.0.0.1 not 999.1.1.1 nor 1.2.3", "card 4111 1111 1111 1111 or 4111111111111112",
            "call +1 (555) 010-9999 now", None, "", "1" * 3000, "a" * 3000 + "@", "+" * 50 + "1" * 10,
            "0" * 5000 + "1.2.3.04"]


def test_fixed_formats_match_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    def holds(kind, text):
        digits = re.sub(r"\D", "", text)
        return [True, kind == 1 and all(int(p.lstrip("0") or 0) <= 255 for p in text.split(".")),
                12 <= len(digits) <= 19 and personal_data._luhn(digits), 9 <= len(digits) <= 15][kind]
    for text in filter(None, PERSONAL):
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if holds(k, m[0]))
        assert personal_data.fixed_formats(text) == expected


def test_patterns_discover_identifiers_and_redaction_masks_them(spark):
    # The words "support line" lead to telephone numbers; one is written in a form no fixed pattern knows.
    rows = [(i, f"our support line +1 555 010 {1000 + i} is open") for i in range(6)] + [(9, "our support line 0555/0109 is open"), (10, "only 3 boats")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert spans[9] == [(17, 3, 26)] and spans[10] == []
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, found).collect()}
    assert masked[9] == masked[0] == "our support line [PHONE] is open" and masked[10] == "only 3 boats"


def test_trusted_patterns_lead_to_whole_values_of_any_form(spark):
    # Made-up numbers and addresses; "support line" and "write to" lead to seeds in fixed formats.
    rows = [f"our support line +1 555 010 {1000 + i} is open" for i in range(6)] + [f"please write to m{i}@mail.example.com now" for i in range(6)]
    odd = {"our support line 0171 234 5678, is open": "our support line [PHONE], is open",
           "our support line (0555) 010-99 is open": "our support line [PHONE] is open",
           "please write to anna(at)mail.example now": "please write to [EMAIL] now",
           "please write to info@m\u00fcller.example.": "please write to [EMAIL].",
           "please write to j\u00f6rg@mail.example.com now": "please write to [EMAIL] now",
           "our support line is open": "our support line is open"}
    docs = spark.createDataFrame(list(enumerate([*rows, *odd])), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.find_personal_data(docs)).collect()}
    assert [masked[len(rows) + i] for i in range(len(odd))] == list(odd.values())


def test_page_wide_forms_and_article_headers_keep_the_article():
    # Made-up pages.
    body = "".join(f"<p>{prose(i, 60)}</p>" for i in range(3))
    text = "\n\n".join(["A headline", *(prose(i, 60) for i in range(3))])
    menu = '<div class="menu"><a href="/">Home</a></div>'
    assert web_text.main_text(f"<body><form action='/x'>{menu}<h1>A headline</h1>{body}<input name=q></form></body>") == text
    assert web_text.main_text(f"<body><article><header><div><h1>A headline</h1></div><span>12 May</span></header>{body}</article>"
                              "<form><p>Subscribe to our letter</p></form></body>") == text
    assert web_text.main_text("<body><form>Log in <input></form></body>") == ""


@pytest.mark.parametrize("part", ["<a ", "<i></b>", "<b><div><i></b>", "<i>x", "<!--", '<a "'])
def test_malformed_pages_take_time_in_proportion(part):
    def seconds(n):
        start = time.process_time()
        web_text.main_text(part * n)
        return time.process_time() - start

    assert seconds(80_000) < 8 * seconds(20_000) + 1


def test_packing_places_every_token_once(docs, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).toPandas()
    encode = encoder(WordEncoder, path).encode
    for i, text in enumerate(TEXTS):
        ids, at = np.append(encode((text or "").encode()), 1).astype("<u4"), 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum().bit_count() == 1 and own.length.sum() <= 2048  # full, or a power of two
    assert packing.pack_documents(nothing, path).count() == 0


def test_packing_brings_related_documents_together(spark, monkeypatch):
    from tokenizers import Tokenizer

    # Made-up documents of twenty topics in turn: related ones are never neighbours in the table.
    monkeypatch.setattr(packing, "SHARD_TOKENS", 6_000)
    vocabulary = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).get_vocab()
    whole = sorted(w[:-4] for w in vocabulary if w.endswith("</w>") and w[:-4].isascii() and w[:-4].isalpha() and len(w) > 11)
    topics = np.array(whole[:160 * 20:20]).reshape(20, 8)
    rng = np.random.default_rng(6)
    rows = [(i, " ".join([*rng.choice(topics[i % 20], 60), *rng.choice(WORDS, 60)])) for i in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                                    tokenizer_file("word_bpe_49k.json")).toPandas()
    assert pieces.sequence_id.floordiv(1 << 40).nunique() > 5
    same = [(own.doc_id % 20 == own.doc_id.iloc[0] % 20).mean() for _, own in pieces.sort_values("offset").groupby("sequence_id") if len(own) > 3]
    assert np.mean(same) > 0.6


def test_packing_cuts_a_neighbour_before_it_takes_unrelated_documents():
    texts = [np.append(np.resize(np.arange(a, a + 5), n), 1).astype("<u4") for a, n in ((10, 1500), (20, 200), (20, 200), (10, 1000))]
    found = np.bincount(np.concatenate([np.unique(t) for t in texts]))
    pieces = packing.pack(texts, packing.Corpus(found, np.mean(list(map(len, texts)))))
    assert {doc for doc, _, _, sequence, _ in pieces if sequence == 0} == {0, 3}


def test_packing_finds_the_neighbours_of_plain_bm25():
    rng = np.random.default_rng(3)
    texts = [np.append(rng.zipf(1.3, int(n)) % 60 + 2, 1).astype("<u4") for n in rng.integers(0, 40, 80)]
    found = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=62)
    mean = np.mean(list(map(len, texts)))
    index = packing._Index(texts, packing.Corpus(found, mean))

    def weight(term, text):
        times = (text == term).sum()
        idf = np.log(1 + (len(texts) - found[term] + 0.5) / (found[term] + 0.5)) if term != 1 else 0
        return idf * times * (packing.K1 + 1) / (times + packing.K1 * (1 - packing.B + packing.B * len(text) / mean))

    for seed, text in enumerate(texts):
        terms = sorted((t for t in np.unique(text) if found[t] > 1), key=lambda t: -weight(t, text))[:packing.QUERY_TERMS]
        score = np.array([sum(weight(t, other) for t in terms) for other in texts])
        near = index.related(seed)
        assert set(near) == set(np.flatnonzero(score > 0))
        assert (np.diff(score[near]) < 1e-9).all()


def test_packing_many_empty_texts_takes_no_search_each():
    texts = [np.ones(1, "<u4")] * 200_000  # a search of all for every one would take minutes
    start = time.process_time()
    pieces = packing.pack(texts, packing.Corpus(np.array([0, len(texts)]), 1.0))
    assert time.process_time() - start < 20
    assert sorted(p[0] for p in pieces) == list(range(len(texts)))


def test_cached_tokenizers_equal_the_plain_ones():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), encoder(WordEncoder, path)
    ranks = encoder(RankEncoder, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    odd = ["a\n b", "a.\nB, c", "End.\n\n next", "it's. 'S, no", " lead", "trail ", "l'sa's", "÷x&&", "a\u0301b.", "x<|endoftext|>", "tab\t x\n y", "é.\nÉ, 3.5", "\x01 mark"]
    for text in [t for t in TEXTS if t] + odd:
        assert words.encode(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert ranks.encode(text.encode()).tolist() == ranks._encode(text)


def test_word_encoder_equals_the_tokenizer_on_its_whole_vocabulary():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    tokens = [t.removesuffix("</w>") for t in plain.get_vocab()]
    # What a byte-level vocabulary writes for the bytes of such letters is read back as them.
    texts = tokens + [t.encode("latin-1", "ignore").decode("utf-8", "ignore") for t in tokens] + ["", " ", "d'\u00eatre \u00df\u00f7\u00ff\u00e0. \u00c3\u00a9-12", "\xa0"]
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in WordEncoder(path).encode_all([t.encode() for t in texts])] == expected


def test_word_encoder_takes_little_time_and_keeps_no_words():
    from tokenizers import Tokenizer

    path, rng = tokenizer_file("word_bpe_49k.json"), np.random.default_rng(8)
    plain, words = Tokenizer.from_file(path), WordEncoder(path)
    text = " ".join("".join(w) for w in rng.choice(list("etaoinshrdlu"), (100_000, 9)))  # made-up words, all seen once or twice
    start = time.process_time()
    expected = plain.encode(text, add_special_tokens=False).ids
    middle = time.process_time()
    assert words.encode(text.encode()).tolist() == expected
    assert time.process_time() - middle < middle - start
    tracemalloc.start()
    words.encode(text.encode())
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1 << 20


def test_shards_hold_all_sequences_in_permuted_order(spark, docs, nothing, tmp_path):
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    total = training_order.write_shards(docs.coalesce(1), vocabulary, str(tmp_path / "shards"), seed=3)
    read = {r["slot"]: r for r in training_order.read_shards(spark, str(tmp_path / "shards")).collect()}
    assert sorted(read) == list(range(total))
    stream = np.concatenate([np.frombuffer(read[s]["ids"], "<u2") for s in training_order.permuted(np.arange(total), total, 3)])
    encode = encoder(RankEncoder, vocabulary).encode
    expected = np.concatenate([np.append(encode((r["text"] or "").encode()), training_order.END_OF_TEXT) for r in docs.coalesce(1).collect()])
    assert (stream[:len(expected)] == expected).all() and (stream[len(expected):] == training_order.END_OF_TEXT).all()
    assert training_order.locate(total - 1)[1] == read[total - 1]["byte_offset"]
    assert training_order.write_shards(nothing, vocabulary, str(tmp_path / "none")) == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_reaches_every_slot(n):
    assert sorted(training_order.permuted(np.arange(n), n, 11)) == list(range(n))


PAGE = """<html><head><title>T</title></head><body class="menu"><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First <b>para</b>graph<br>goes on.<p>Second&nbsp;one.<script>var a="<p>no</p>"</script>
<div class="ad">Buy</div><ul><li>Item 1<li>Item 2</ul></article><div id="comments"><p>Nice post!</p></div><footer>End</footer></body></html>"""


def test_main_text_of_pages(spark):
    expected = "A & B\n\nFirst paragraph goes on.\n\nSecond one.\n\nItem 1\n\nItem 2"
    pages = spark.createDataFrame([(1, PAGE, "u"), (2, None, "u"), (3, "", None), (4, "plain text", "u"), (5, "<div>" * 3000 + "deep", "u")],
                                  "page_id long, html string, url string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in web_text.extract_text(pages, keep=("url",)).collect()}
    assert found == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("plain text", 10), 5: ("deep", 4)}
    plain = PAGE.replace("article>", "div>")
    assert web_text.main_text(plain) == expected


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "with-comments", "search-result"])
def test_wrappers_named_like_boilerplate_keep_their_article(name):
    expected = web_text.main_text(PAGE)
    for page in (PAGE, PAGE.replace("article>", "div>")):
        wrapped = page.replace('<body class="menu">', f'<body><div class="{name}">').replace("</body>", "</div></body>")
        assert web_text.main_text(wrapped) == expected
    results = "".join(f'<div class="{name}"><p>Result {i} of the page.</p></div>' for i in range(4))
    assert web_text.main_text(f"<body>{results}</body>") == "\n\n".join(f"Result {i} of the page." for i in range(4))


def test_headline_and_further_parts_beside_an_article_stay():
    texts = [prose(i, 60) for i in range(6)]
    parts = ["<article>" + "".join(f"<p>{t}</p>" for t in half) + "</article>" for half in (texts[:3], texts[3:])]
    page = ("<body><div><a href=x>Home</a> <a href=y>News</a></div><main><h1>The headline</h1>"
            f"{parts[0]}{parts[1]}<div><a href=z>More</a></div></main></body>")
    assert web_text.main_text(page) == "\n\n".join(["The headline", *texts])


def test_models_do_well_on_held_out_documents(spark, sf01, docs, nothing):
    from tabula.llm.common import held_out
    from tabula.sources.tables import read_table

    table, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    trees, model = quality.train(table, labels), language.train(table)
    scored = quality.score_quality(table, trees).join(labels, "doc_id").where(held_out()).toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    langs = language.identify_language(table, model).join(table.select("doc_id", "lang"), "doc_id").where(held_out()).where("lang is not null").toPandas()
    assert (langs.lang_pred == langs.lang).mean() > 0.97
    assert quality.score_quality(docs, trees).count() == language.identify_language(docs, model).count() == len(TEXTS) + 1
    none = by_id(language.identify_language(docs, model))
    assert all(none[i]["lang_pred"] == "und" and none[i]["rejected"] for i in (0, 1, 2))
    assert quality.score_quality(nothing, quality.train(nothing, labels.limit(0))).count() == 0
    assert {r["lang_pred"] for r in language.identify_language(docs, language.train(table.limit(0))).collect()} == {"und"}
