"""Token ids of whole texts, with words tokenized once and then remembered by the worker process.

Byte-pair tokenizers cut a text before every run of white space that follows
other characters, and between a letter or digit and the punctuation behind it.
They never merge across such a cut. So a text's ids are those of its pieces
(white space and the word behind it, or punctuation) one after the other, and
the ids of a piece can be remembered. Strings of the tokenizer's added tokens,
such as its end-of-text mark, are cut out first and get the ids of those tokens.

Pieces are found on the UTF-8 bytes of many texts at once and known by 64-bit
fingerprints. The table of known pieces has a fixed size and two places for each;
where both are taken, a new piece replaces an old one.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from tokenizers import AddedToken, Tokenizer

from strata.llm.words import KEPT, slices

_WHITE, _MARKS, _LETTERS = (np.isin(np.arange(256), list(x.encode())) for x in (" \t\n\v\f\r", string.punctuation, string.ascii_letters + string.digits))
#: The rest of Unicode's White_Space characters, as UTF-8 bytes read as a number, by how many bytes they have.
_WIDE_WHITE = {
    2: [int.from_bytes(c.encode()) for c in "\x85\xa0"],
    3: [int.from_bytes(c.encode()) for c in "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"],
}
#: Pieces with more ids than this are not remembered, and forgotten ids are cleared away when there are so many.
_LONGEST, _MOST_IDS = 12, 1 << 24
#: A special token put between pieces, so that many are encoded as one text.
_CUT = "\x00|\x00"


def _added(tokens: Iterable[AddedToken]) -> re.Pattern[str]:
    """Find the strings of tokens, the longest first, with the white space that belongs to them."""
    patterns = []
    for token in tokens:
        longer = "".join(f"(?!{re.escape(t.content)})" for t in tokens if t.content != token.content and t.content.startswith(token.content))
        text = longer + re.escape(token.content)
        if token.single_word:
            text = rf"(?<!\w){text}(?!\w)"
        patterns.append((r"(?:(?<!\s)\s++)?" if token.lstrip else "") + text + (r"\s*+" if token.rstrip else ""))
    return re.compile(f"({'|'.join(patterns) or '(?!)'})")


def _piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of several texts, which start at ``texts``."""
    white, letter = _WHITE[data], _LETTERS[data]
    wide = np.flatnonzero(data >= 0xC2)
    for n, lead in ((2, data[wide] < 0xE0), (3, (data[wide] >= 0xE0) & (data[wide] < 0xF0))):
        at = wide[lead]
        code = np.zeros(len(at), np.int64)
        for i in range(n):
            code = code << 8 | data[at + i]
        found = at[np.isin(code, _WIDE_WHITE[n])]
        for i in range(n):
            white[found + i] = True
        if n == 2:  # Latin letters from U+00C0 to U+024F; the signs for times and divided by stand among them
            letter[at[(code >= 0xC380) & (code <= 0xC98F) & (code != 0xC397) & (code != 0xC3B7)] + 1] = True
    new, after_white = np.zeros(len(data), bool), np.zeros(len(data), bool)
    new[texts] = True
    after_white[1:] = white[:-1]
    words = np.flatnonzero(~white & (after_white | new))
    # A word is cut at its first punctuation mark, if a letter or digit stands before it.
    marks = np.flatnonzero(_MARKS[data])
    word = np.searchsorted(words, marks, "right") - 1
    first = np.diff(word, prepend=-1) > 0
    marks, word = marks[first], word[first]
    new[marks[(marks > words[word]) & letter[marks - 1]]] = True
    new |= white & ~after_white
    return np.flatnonzero(new)


def _spans(values: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[at : at + size]`` of all spans in a row, and where each span ends in them."""
    ends = np.cumsum(sizes)
    return values[np.repeat(at - ends + sizes, sizes) + np.arange(sizes.sum())], ends


class WordTokenizer:
    """Encode texts with a tokenizer given as JSON; at most ``2 ** memory_bits`` pieces are remembered."""

    def __init__(self, tokenizer_json: str, memory_bits: int = 21):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = _added(self.tokenizer.get_added_tokens_decoder().values())
        self.tokenizer.add_special_tokens([_CUT])
        self.cut = self.tokenizer.token_to_id(_CUT)
        self.bits = np.uint64(memory_bits)
        # At each place of the table a piece's fingerprint, and where in ``ids`` its ids are.
        self.known = np.zeros(1 << memory_bits, np.uint64)
        self.at, self.sizes = np.zeros((2, 1 << memory_bits), np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _places(self, prints: np.ndarray, held: np.ndarray | int) -> np.ndarray:
        """The first of the two places of each fingerprint if the table has ``held`` there, else the second."""
        first = prints >> (np.uint64(64) - self.bits)
        return np.where(self.known[first] == held, first, prints & ((np.uint64(1) << self.bits) - np.uint64(1)))

    def _encode(self, pieces: list[str]) -> np.ndarray:
        """The ids of all pieces, each followed by ``cut``."""
        text = _CUT.join([*pieces, ""])
        # A text can hold the string of _CUT, which is ordinary text there.
        if text.count("\x00") != 2 * len(pieces):
            found = []
            for piece in pieces:
                self.tokenizer.encode_special_tokens = not self.added.fullmatch(piece)
                found += [*self.tokenizer.encode(piece, add_special_tokens=False).ids, self.cut]
            self.tokenizer.encode_special_tokens = False
            return np.array(found, np.uint32)
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, prints: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and remember them; returns where in ``ids`` each has its ids, and how many."""
        found = np.concatenate([self._encode(pieces[i : i + 200]) for i in range(0, len(pieces), 200)])
        sizes = np.diff(np.flatnonzero(found == self.cut), prepend=-1) - 1
        found = found[found != self.cut]
        at = self.used + np.cumsum(sizes) - sizes
        if self.used + len(found) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(max(self.used, 2 * len(found)), np.uint32)])
        self.ids[self.used : self.used + len(found)] = found
        self.used += len(found)
        short = np.flatnonzero(sizes <= _LONGEST)
        places, one = np.unique(self._places(prints[short], 0), return_index=True)
        one = short[one]
        self.known[places], self.at[places], self.sizes[places] = prints[one], at[one], sizes[one]
        return at, sizes

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends in them. None counts as empty."""
        parts, tokens, counts = [], [], []
        for text in texts:
            for i, part in enumerate(self.added.split(text or "")):
                if part:
                    parts.append(part.encode())
                    tokens.append(i % 2 == 1)
            counts.append(len(parts))
        data = np.frombuffer(b"".join(parts), np.uint8)
        borders = np.concatenate([[0], np.cumsum([len(part) for part in parts], dtype=np.int64)])
        starts = _piece_starts(data, borders[:-1])
        if any(tokens):  # an added token is one piece
            part = np.searchsorted(borders, starts, "right") - 1
            starts = starts[~np.array(tokens)[part] | (starts == borders[part])]
        ends = np.append(starts[1:], len(data))[: len(starts)]

        if self.used > _MOST_IDS:
            self.ids, last = _spans(self.ids, self.at, self.sizes)
            self.at, self.used = last - self.sizes, len(self.ids)
        prints = slices(data, starts, ends)
        places = self._places(prints, prints)
        at, sizes = self.at[places], self.sizes[places]
        missed = np.flatnonzero(self.known[places] != prints)
        if len(missed):
            new, first, back = np.unique(prints[missed], return_index=True, return_inverse=True)
            spans = zip(starts[missed[first]].tolist(), ends[missed[first]].tolist())
            new_at, new_sizes = self._learn(new, [data[a:b].tobytes().decode() for a, b in spans])
            at[missed], sizes[missed] = new_at[back], new_sizes[back]
        ids, last = _spans(self.ids, at, sizes)
        return ids, np.concatenate([[0], last])[np.searchsorted(starts, borders[counts])]


@lru_cache(maxsize=1)
def worker_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The tokenizer of this process: Spark's Python workers run many tasks, and later ones know the words of earlier ones."""
    return WordTokenizer(tokenizer_json)


KEPT.append(worker_tokenizer.cache_clear)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text of ``WordTokenizer.encode``'s result."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


def tokenizer_json(name: str, path: str | None = None) -> str:
    """The tokenizer file at ``path``, or else ``name`` in the folder that ``TOKENIZER_DIR`` names.

    It is read here and travels with the job, so executors need no copy."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
