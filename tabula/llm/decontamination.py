"""Benchmark decontamination with a positional inverted index, in DataFrame operations only.

The index holds a posting (term, document, position) for every document word
that also occurs in the benchmark. Each benchmark window is looked up from its
two rarest terms: their postings, shifted by the terms' offsets in the item,
must agree on where the item would start. Only those places are compared word
by word, which gives exact phrase matches. The rarest terms of the whole item that
documents have, where half of them agree roughly, give proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.llm.common import stored

WINDOW = 13
# Contaminated when at least this share of a document's words lies in benchmark windows.
MIN_SHARE = 0.05
# A proximity match has half of an item's rarest terms, of which up to this many count, at shifted positions within the band.
NEAR_TERMS, NEAR_BAND = 8, 16
# Tables of up to this many short rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.filter(_pieces(text), lambda w: w != "")


def _pieces(text: Column) -> Column:
    """The words, with an empty one before or after them where the text starts or ends with none."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast when its row count is small enough."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def build_index(docs: DataFrame, terms: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of ``terms`` (column ``term``) in all documents, written to the shared folder.

    Every document has one row marked ``first``, also without such a term
    (``hit`` is then false); it keeps the document's word count at hand.
    """
    rows = docs.select(key, F.xxhash64(key, text).alias("row"), _pieces(F.col(text)).alias("words"))
    skip = (F.element_at("words", 1) == "").cast("int")
    total = F.greatest(F.lit(0), F.size("words") - skip - (F.element_at("words", -1) == "").cast("int"))
    spread = rows.select(key, "row", skip.alias("skip"), total.alias("n_words"), F.posexplode("words").alias("pos", "term"))
    known = if_small(terms.select("term", F.lit(True).alias("known")))
    return stored(spread.join(known, "term", "left").where("known or pos = 0").select(
        key, "row", "n_words", (F.col("pos") - F.col("skip")).alias("pos"), "term", (F.col("pos") == 0).alias("first"),
        F.coalesce("known", F.lit(False)).alias("hit")), "postings")


def _passages(items: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct word sequences of the benchmark with the items that have them."""
    return stored(items.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("words"))
                  .where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item").alias("items"))
                  .select(F.xxhash64("words").alias("passage"), F.size("words").alias("n"), "words", "items"), "passages")


def _anchors(places: DataFrame, counts: DataFrame) -> DataFrame:
    """The two rarest terms of every window, as distinct places of their passage."""
    spread = places.join(counts, "term").select(
        "passage", "n", "at", "term", "df",
        F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - (WINDOW - 1)),
                             F.greatest(F.lit(0), F.least("at", F.col("n") - WINDOW)))).alias("window"))
    # A window with a term that no document has cannot occur: it misses a row here.
    return (spread.groupBy("passage", "n", "window")
            .agg(F.array_sort(F.collect_list(F.struct("df", "at", "term"))).alias("rare"))
            .where(F.size("rare") == F.least(F.lit(WINDOW), "n"))
            .select("passage", "n", F.explode(F.slice("rare", 1, 2)).alias("rare"))
            .select("passage", "n", "rare.at", "rare.term").distinct())


def _near_terms(places: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest terms of every passage that documents have, a bit for each, and how many must agree."""
    first = places.groupBy("passage", "n", "term").agg(F.min("at").alias("at")).join(counts, "term")
    rare = (first.groupBy("passage", "n").agg(F.array_sort(F.collect_list(F.struct("df", "at", "term"))).alias("rare"))
            .withColumn("rare", F.slice("rare", 1, NEAR_TERMS)))
    # Two at least, so that one common word of a longer passage is no match.
    needed = F.greatest(F.ceil(F.size("rare") / 2), F.least(F.lit(2), "n")).cast("int")
    return (rare.select("passage", "n", needed.alias("needed"), F.posexplode("rare").alias("i", "rare"))
            .select("passage", "n", "rare.at", "rare.term", "needed", F.expr("shiftleft(1, i)").alias("bit")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark passages in every document.

    A window is ``WINDOW`` consecutive words of an item, or all words of a
    shorter one. ``n_hit`` counts the document's words inside any occurrence
    of a window, ``items`` lists the items found so, ``n_near`` counts the
    distinct passages with a proximity match. Null texts have no words, items
    without words match nothing, items with equal words are all reported, and
    repeated documents each get their own row. An empty benchmark leaves all
    documents clean; without documents the result is empty.
    """
    passages = _passages(benchmark, item, item_text)
    places = stored(passages.select("passage", "n", F.posexplode("words").alias("at", "term")), "places")
    index = build_index(docs, places.select("term").distinct(), key=key, text=text)
    postings = index.where("hit").select("row", "pos", "term")
    counts = stored(postings.groupBy("term").agg(F.count("*").alias("df")), "counts")
    anchors = stored(_anchors(places, counts).withColumn("exact", F.lit(True)).join(
        _near_terms(places, counts), ["passage", "n", "at", "term"], "full"), "anchors")

    meets = postings.join(if_small(anchors), "term").select(
        "row", "passage", "n", "exact", "needed", "bit", "at", (F.col("pos") - F.col("at")).alias("shift"))
    starts = stored(meets.groupBy("row", "passage", "n", "shift").agg(
        F.count_distinct(F.when(F.col("exact"), F.col("at"))).alias("terms"), F.max("needed").alias("needed"), F.bit_or("bit").alias("bits")), "starts")
    exact = starts.where("terms >= least(2, n)")
    band = lambda move: F.floor((F.col("shift") + move) / NEAR_BAND) * 2 + (1 if move else 0)
    near = (starts.where("bits is not null").select("row", "passage", "needed", "bits", F.explode(F.array(band(0), band(NEAR_BAND // 2))).alias("band"))
            .groupBy("row", "passage", "band").agg(F.bit_or("bits").alias("bits"), F.max("needed").alias("needed"))
            .where(F.bit_count("bits") >= F.col("needed"))
            .groupBy("row").agg(F.count_distinct("passage").alias("n_near")))

    # Word by word along each shift, then runs of consecutive equal words.
    candidates = if_small(stored(exact.select("row").distinct(), "candidates"))
    expected = exact.join(places.select("passage", "at", "term"), "passage").select(
        "row", "passage", "n", "shift", "at", "term", (F.col("shift") + F.col("at")).alias("pos"))
    equal = postings.join(candidates, "row", "left_semi").distinct().join(expected, ["row", "pos", "term"])
    along = Window.partitionBy("row", "passage", "shift").orderBy("at")
    runs = equal.withColumn("run", F.col("at") - F.row_number().over(along))
    whole = Window.partitionBy("row", "passage", "shift", "run")
    hits = runs.withColumn("length", F.count("*").over(whole)).where(F.col("length") >= F.least(F.lit(WINDOW), "n"))
    hits = stored(hits.select("row", "passage", "pos"), "hits")
    hit_words = hits.select("row", "pos").distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    hit_items = (hits.select("row", "passage").distinct().join(passages.select("passage", F.explode("items").alias("item")), "passage")
                 .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))

    found = stored(hit_words.join(hit_items, "row", "left").join(near, "row", "full"), "found")
    first = index.where("first").select(key, "row", F.col("n_words").cast("long").alias("n_words"))
    return first.join(if_small(found), "row", "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= MIN_SHARE * F.col("n_words")))
