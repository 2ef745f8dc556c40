"""Token ids of whole texts, encoding each distinct chunk of text once per worker.

Byte-level BPE merges never cross the bounds of a pre-token.  Between a character and a following
single space or line break there is always such a bound, so a text can be cut there, and the ids of
its chunks put together are the ids of the text.  Texts with long runs of white space, or with the
tokenizer's special strings, are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u180e\\u2000-\\u200b\\u2028\\u2029\\u202f\\u205f\\u3000"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Characters that byte-level BPE writes for the bytes 0 to 255: printable ones stand for themselves, the others follow from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_AS_CHARACTER = {b: 256 + i for i, b in enumerate(_OTHERS)}


class _Cache(dict):
    """Values of words by ``make(word)``, which tells whether to keep one; starts anew from ``fixed`` when full."""

    def __init__(self, make, limit: int, fixed: dict | None = None):
        super().__init__(fixed or {})
        self.make, self.limit, self.fixed = make, limit, fixed or {}

    def __missing__(self, key):
        value, keep = self.make(key)
        if keep:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.fixed)
            self[key] = value
        return value


class ChunkEncoder:
    """Encodes with a byte-level BPE file of the tokenizers library, with its default settings.

    ``known`` holds token counts of frequent words, each counted with a space before it; ``limit``
    bounds the words that are kept.
    """

    def __init__(self, path: str, limit: int = 1_000_000, known: dict[str, int] | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pre, self.model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        self.special = ["\0", "\u180e", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.long_space = re.compile(f"[{_SPACE}]{{2}}(?:[{_SPACE}]|\\Z)").search
        self.ids = _Cache(functools.partial(self._word, self._ids, "ids"), limit)
        self.lengths = _Cache(functools.partial(self._word, self._length, "lengths"), limit, known)
        self.bare = _Cache(lambda key: ((self._ids if key[0] == "ids" else self._length)(key[1]), True), limit // 10)

    def _pieces(self, chunk: str) -> list[str]:
        """The chunk's pre-tokens as the model reads them."""
        word = chunk[1:] if chunk[:1] == " " else chunk
        if word.isalpha() and max(word) < "\u0250":
            return [chunk.encode().decode("latin-1").translate(_AS_CHARACTER)]
        return [piece for piece, _ in self.pre.pre_tokenize_str(chunk)]

    def _ids(self, chunk: str) -> bytes:
        return array("I", [t.id for p in self._pieces(chunk) for t in self.model.tokenize(p)]).tobytes()

    def _length(self, chunk: str) -> int:
        return sum(len(self.model.tokenize(p)) for p in self._pieces(chunk))

    def _word(self, encode, cache: str, word: str):
        """The value of a word that follows a space, and whether to keep it."""
        if "\n" in word:
            first, *lines = word.split("\n")
            value = getattr(self, cache)[first]
            for line in lines:
                value += self.bare[cache, "\n"] + self.bare[cache, line]
            return value, False
        if len(word) > 1 and word[-1] in ".,;:!?" and word[-2].isalpha():
            return getattr(self, cache)[word[:-1]] + self.bare[cache, word[-1]], True
        return encode(" " + word), True

    def _whole(self, text: str) -> bool:
        """Whether cutting the text at its spaces and line breaks could change its ids."""
        if any(s in text for s in self.special):
            return True
        plain = text.count(" ") + text.count("\n") + 1 == len(text.split())
        return not plain and self.long_space(text) is not None

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._whole(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        start = b"".join(self.bare["ids", x] for x in re.split("(\n)", first))
        return start + b"".join(map(self.ids.__getitem__, words))

    def count(self, text: str) -> int:
        if self._whole(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = text.split(" ")
        return sum(self.bare["lengths", x] for x in re.split("(\n)", first)) + sum(map(self.lengths.__getitem__, words))


@functools.lru_cache(maxsize=2)
def shared_encoder(path: str) -> ChunkEncoder:
    """One encoder per worker process, kept from task to task."""
    return ChunkEncoder(path)
