"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is encoded
with every dictionary; the language whose dictionary gives the smallest output
fits best. When the runner-up is nearly as small, the text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import held_out, map_texts, text_slices

UNKNOWN = "und"
# A dictionary holds at most this much text, taken from at most so many sample documents.
DICTIONARY_BYTES, DICTIONARY_DOCS = 32 << 10, 64
# Texts are encoded in blocks, so that the start of a long text does not serve as its own dictionary.
BLOCK_BYTES = 8 << 10
# Rejected when the second-best size exceeds the best by less than this share.
MIN_MARGIN = 0.005
# Short matches and a lazy search tell languages apart better than the stock levels at the same speed.
SEARCH = dict(window_log=16, chain_log=15, hash_log=15, search_log=2, min_match=4, target_length=16,
              strategy=zstandard.STRATEGY_LAZY)

_LETTER = regex.compile(r"\p{L}")
# ASCII bytes other than letters become spaces, so symbols and numbers do not weigh in.
_TO_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def plain(text: bytes) -> bytes:
    """Lower-cased words of a text with single spaces between them."""
    return b" ".join(text.decode("utf-8", "replace").lower().encode().translate(_TO_LETTERS).split())


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary text per language, the most frequent language first."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]


def train(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = DICTIONARY_DOCS) -> LanguageModel:
    """Collect each language's dictionary from documents outside the held-out fold.

    At most ``per_language`` documents of a language are used, those with the
    smallest id hashes, and at most ``DICTIONARY_BYTES`` of their text.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
    # Ids first: the text column is read only for the chosen documents. The ranked
    # sample keeps the smallest hashes of each task before anything is shuffled.
    ids = (known.select(key, lang).groupBy(lang, (F.xxhash64(key) % 1024).alias("_cell"))
           .agg(F.min(F.struct(F.xxhash64(key), F.col(key))).alias("_first"), F.count("*").alias("_n"))
           .groupBy(lang).agg(F.slice(F.array_sort(F.collect_list("_first")), 1, per_language).alias("_ids"),
                              F.sum("_n").alias("_n"))
           .select(F.col(lang).alias("_lang"), "_n", F.explode("_ids").alias("_id"))
           .select("_lang", "_n", F.col(f"_id.{key}").alias(key)))
    rows = (known.select(key, text).join(F.broadcast(ids), key)  # broadcast: per_language ids for each language
            .select("_lang", "_n", key, F.substring(text, 1, DICTIONARY_BYTES // 4).alias("_text"))
            .dropDuplicates(["_lang", key]).orderBy(F.desc("_n"), "_lang", F.xxhash64(key)).collect())
    samples: dict[str, list[bytes]] = {}
    for row in rows:
        samples.setdefault(row["_lang"], []).append(plain((row["_text"] or "").encode()))
    return LanguageModel(tuple(samples), tuple(b" ".join(s)[:DICTIONARY_BYTES] for s in samples.values()))


_encoders: dict[LanguageModel, list] = {}


def _encoders_of(model: LanguageModel) -> list:
    """One compressor per language, prepared once per Python process."""
    if model not in _encoders:
        _encoders.clear()
        made = []
        for sample in model.samples:
            dictionary = zstandard.ZstdCompressionDict(sample or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=zstandard.ZstdCompressionParameters(**SEARCH))
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False,
                                                 write_content_size=False, write_dict_id=False))
        _encoders[model] = made
    return _encoders[model]


def identify(model: LanguageModel, texts: list[bytes]) -> dict:
    """Language, score, relative margin and rejection for a list of texts."""
    encoders = _encoders_of(model)
    names, scores, margins = [], [], []
    for text in texts:
        body = plain(text)
        if not encoders or not body or not _LETTER.search(body.decode("utf-8", "replace")):
            names.append(UNKNOWN), scores.append(0.0), margins.append(0.0)
            continue
        blocks = [body[i:i + BLOCK_BYTES] for i in range(0, len(body), BLOCK_BYTES)]
        sizes = np.array([sum(len(e.compress(b)) for b in blocks) - 6.0 * len(blocks) for e in encoders])
        best = int(sizes.argmin())
        second = np.delete(sizes, best).min() if len(sizes) > 1 else 2 * sizes[best] + 1
        names.append(model.languages[best])
        margins.append(float(second / max(sizes[best], 1.0) - 1))
        scores.append(float(1 / np.exp(np.clip(sizes[best] - sizes, -50, 0) / 8).sum()))
    margin = np.array(margins)
    return {"lang_pred": pa.array(names, pa.string()), "score": np.array(scores), "margin": margin,
            "rejected": margin < MIN_MARGIN}


def identify_language(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predicted language of every whole text.

    ``lang_pred`` is always the best-fitting language; ``rejected`` marks texts
    whose margin over the runner-up is too narrow to trust it. Null texts and
    texts without letters get ``und``, score 0 and are rejected. Ties go to the
    more frequent language; repeated rows get equal results; an empty table
    gives an empty result, and a model without languages only ``und``.
    """
    return map_texts(docs, lambda texts: identify(model, texts),
                     "lang_pred string, score double, margin double, rejected boolean", key=key, text=text)


def keep_identified(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """The documents, with all columns, whose language is not rejected."""
    def run(batches):
        for batch in batches:
            for part, texts in text_slices([batch.append_column("_text", batch.column(text))]):
                yield part.select(batch.schema.names).filter(pa.array(~identify(model, texts)["rejected"]))

    return docs.mapInArrow(run, docs.schema)
