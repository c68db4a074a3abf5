"""Tokenizers that encode words once.

Encoding a word costs far more than looking it up, and texts repeat their
words, so a distinct word is encoded once for many texts. Texts are cut only
where the tokenizer never joins what stands on both sides.
"""

from __future__ import annotations

import base64
import json
import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept at most, which bounds the memory of a cache.
CACHE_WORDS = 1_000_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[tuple, object] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions of all ranges, one range after the other."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Ids by a ``tokenizers`` file that lower-cases, splits words from punctuation and marks the ends of both.

    The distinct words of some texts are encoded together and nothing is kept
    between calls. Words of common letters go through the file's merges without
    the normalisation that they do not need; all else goes through the tokenizer.
    """

    # Second bytes of the letters from U+00DF to U+00FF, whose first byte is _LEAD.
    _LEAD, _SECOND = 0xC3, [*range(0x9F, 0xB7), *range(0xB8, 0xC0)]

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Every byte of a common letter is one ASCII character, and another one where it ends a word.
        letters = [*range(ord("a"), ord("z") + 1), *self._SECOND, self._LEAD]
        self._inner, self._last = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
        self._inner[letters] = np.arange(len(letters))
        self._last[letters[:-1]] = np.arange(len(letters), 2 * len(letters) - 1)
        self._letter, self._second, self._tail = np.zeros((3, 256), bool)
        self._letter[letters[:26]] = self._second[self._SECOND] = True
        self._tail[[b for b in range(0x21, 0x7F) if not chr(b).isalpha()]] = True

        # The file writes a byte as the character of its number, or as a later one where that is not printable.
        written = {{0x9F: "\u0141", 0xA0: "\u0142", 0xAD: "\u0143"}.get(b, chr(b)): b for b in letters}
        symbols = {c: bytes([self._inner[b]]) for c, b in written.items()}
        symbols |= {c + "</w>": bytes([self._last[b]]) for c, b in written.items() if b != self._LEAD}
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            if left in symbols and right in symbols:
                symbols[left + right] = symbols[left] + symbols[right]
        self._ids = np.array([model["vocab"][token] for token in symbols], np.uint32)
        self._ends = np.array([token.endswith("</w>") for token in symbols])
        pattern = rf"[\x00-\x{len(letters) - 1:02x}]*[\x{len(letters):02x}-\x7f]"
        self._merge = tiktoken.Encoding("merges", pat_str=pattern, special_tokens={},
                                        mergeable_ranks={s: i for i, s in enumerate(symbols.values())}).encode_ordinary

    def _common(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of common letters, and how many each has."""
        text = self._inner[data[ranges(start, length)]]
        ends = np.cumsum(length) - 1
        text[ends] = self._last[data[start + length - 1]]
        found = np.array(self._merge(text.tobytes().decode("ascii")), np.int64)
        return self._ids[found], np.diff(np.flatnonzero(self._ends[found]), prepend=-1)

    def _others(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, and how many each has."""
        texts = [w.decode("utf-8", "replace") for w in words]
        found = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ends = np.cumsum([len(t) + 1 for t in texts])
        word = np.searchsorted(ends, [a for a, _ in found.offsets], "right")
        return np.array(found.ids, np.uint32), np.bincount(word, minlength=len(words))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct lower-case words, and how many each has."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:offsets[-1]]
        start, end = offsets[:-1], offsets[1:]
        lead, second = data == self._LEAD, self._second[data]
        letter = self._letter[data]
        pairs = np.flatnonzero(lead[:-1] & second[1:])
        letter[pairs] = letter[pairs + 1] = True

        def first(found, since):
            """The first place with ``found`` at or after ``since``, or the word's end."""
            return np.minimum(np.append(np.flatnonzero(found), len(data))[np.searchsorted(np.flatnonzero(found), since)], end)

        # Common letters and then punctuation or digits: both parts are encoded alike wherever they stand.
        stop = first(~letter, start)
        stop = np.where(first(~self._tail[data], stop) == end, stop, start)
        has_stem, has_rest = np.flatnonzero(stop > start), np.flatnonzero(stop < end)
        size, places, flat = np.zeros((2, len(words)), np.int64), np.zeros((2, len(words)), np.int64), [np.zeros(0, np.uint32)] * 2
        if len(has_stem):
            flat[0], size[0, has_stem] = self._common(data, start[has_stem], (stop - start)[has_stem])
            places[0] = np.cumsum(size[0]) - size[0]
        if len(has_rest):
            text = data.tobytes()
            rest = [text[a:b] for a, b in zip(stop[has_rest].tolist(), end[has_rest].tolist())]
            number = {part: i for i, part in enumerate(dict.fromkeys(rest))}
            flat[1], times = self._others(list(number))
            which = np.fromiter(map(number.__getitem__, rest), np.int64, len(rest))
            size[1, has_rest], places[1, has_rest] = times[which], (np.cumsum(times) - times)[which] + len(flat[0])
        return np.concatenate(flat)[ranges(places.T.ravel(), size.T.ravel())], size.sum(0)

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of every text."""
        split = pc.ascii_split_whitespace(pa.array([t.lower() for t in texts], pa.binary()).view(pa.string()))
        words = split.flatten().dictionary_encode()
        ids, size = self._words(words.dictionary)
        word = words.indices.to_numpy()
        length = size[word]
        found = ids[ranges((np.cumsum(size) - size)[word], length)]
        ends = np.append(0, np.cumsum(length))[split.offsets.to_numpy()]
        return [found[a:b] for a, b in pairwise(ends.tolist())]

    def encode(self, text: bytes) -> np.ndarray:
        return self.encode_all([text])[0]


class RankEncoder:
    """Ids by a rank file whose tokens may begin with a space but hold none after another character."""

    # Marks a piece that has no space before it.
    _TIGHT = b"\x01"
    _LINE = re.compile(rb"(?<=[!-~])\n(?=[!-~\xc3])")
    _STOP = re.compile(rb"(?<=[A-Za-z])([.,])(?=\s|\Z)")

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> np.ndarray:
        if b"  " in text or self._TIGHT in text:  # a run of spaces is cut by what follows it
            return np.array(self._encode(text.decode("utf-8", "replace")), "<u2")
        known, parts = self._known, []
        for word in self._STOP.sub(b" \x01\\1", self._LINE.sub(b" \x01\n \x01", self._TIGHT + text)).split(b" "):
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHE_WORDS // 3:  # these words keep their case and are cheaper to encode
                    known.clear()
                piece = word[1:] if word.startswith(self._TIGHT) else b" " + word
                ids = known[word] = np.array(self._encode(piece.decode("utf-8", "replace")), "<u2").tobytes()
            parts.append(ids)
        return np.frombuffer(b"".join(parts), "<u2")


def encoder(kind: type, path: str):
    """The encoder of a file, loaded once per Python process."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]
