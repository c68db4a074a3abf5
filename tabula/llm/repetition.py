"""Quality rules from repetition: how much of a text lies in repeated phrases and lines.

Word hashes roll into hashes of n-word windows for several n; a window found
twice in a text marks all its characters. Repeated lines are measured alike.
Everything is computed per slice of texts in numpy, without a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tabula.llm.common import map_texts
from tabula.llm.words import Texts

# Largest accepted share of characters in repeated windows, by window length in words.
WINDOW_LIMITS = {5: 0.30, 8: 0.25, 12: 0.20}
# Largest accepted share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, dup_line_share double, dup_window_share double")


def measure(texts: list[bytes]) -> dict:
    """The columns of :func:`repetition_rules` for a list of texts."""
    t = Texts(texts)
    chars = np.bincount(t.word_doc, t.word_chars, t.n)
    share = lambda part: part / np.maximum(chars, 1)
    repeat_words = t.per_text(t.word_doc[t.in_repeated_windows(3)])
    line_doc, start, end = t.repeated_lines
    # White space around the words does not count, so a line counts with its words.
    in_words = np.concatenate([[0], np.cumsum(t.word_chars)])
    line_chars = in_words[np.searchsorted(t.word_start, end)] - in_words[np.searchsorted(t.word_start, start)]
    line_share = share(np.bincount(line_doc, line_chars, t.n))
    failed = (t.n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * t.n_words)
    kept = ~failed & (line_share <= LINE_LIMIT)
    worst = np.zeros(t.n)
    for n, limit in WINDOW_LIMITS.items():
        inside = t.in_repeated_windows(n)
        part = share(np.bincount(t.word_doc[inside], t.word_chars[inside], t.n))
        kept &= part <= limit
        worst = np.maximum(worst, part)
    return {
        "n_words": t.n_words, "word_chars": chars.astype(np.int64), "n_symbols": t.count_bytes(_SYMBOLS),
        "n_dup_lines": t.per_text(line_doc), "n_repeat_words": repeat_words, "base_failed": failed,
        "kept": kept, "dup_line_share": line_share, "dup_window_share": worst,
    }


def repetition_rules(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition figures of every document and whether it passes the rules.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` words in three-word windows that occur twice or more.
    A document fails the base rules below 50 words or when more than half of
    its words repeat; ``kept`` also needs the shares of characters in repeated
    windows and lines to stay within the limits above. A null or empty text
    has zero everywhere and fails. Repeated rows each get their own result;
    an empty table gives an empty one.
    """
    return map_texts(docs, measure, SCHEMA, key=key, text=text)
