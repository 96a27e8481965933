"""Fast word-by-word use of a public tokenizer file."""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

WORD_FILE = "word_bpe_49k.json"
# ASCII marks, but no apostrophe, between a letter and white space form a piece of their own.
TRAILING_MARKS = re.compile(rb"(?<=[a-z])([!-&(-/:-@[-`{-~]+)(?=\s|\Z)")


def tokenizer_path(folder: str | None = None, name: str = WORD_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level BPE vocabularies write each byte: printable ones stand for themselves."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts through a cache of white-space separated words.

    For tokenizers that lower-case, drop white space and keep a run of letters
    as one piece: a text's ids are then the ids of its words in order.
    """

    def __init__(self, path: str, cached_words: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.cached_words = cached_words
        self.cache: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a UTF-8 text as unsigned 32-bit numbers, without special tokens added."""
        if b"<|" in text:  # may spell out a special token, which is matched before lower-casing
            return np.frombuffer(self._any_ids(text), "<u4")
        words = TRAILING_MARKS.sub(rb" \1", text.lower()).split()
        cache = self.cache
        try:
            packed = b"".join(map(cache.__getitem__, words))
        except KeyError:
            if len(cache) > self.cached_words:
                cache.clear()
            for word in words:
                if word not in cache:
                    cache[word] = self._word_ids(word)
            packed = b"".join(map(cache.__getitem__, words))
        return np.frombuffer(packed, "<u4")

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).lower()
        if not text.isalpha() or max(text) > "ɏ":
            return self._any_ids(word)
        piece = text if text.isascii() else "".join(map(self.letters.__getitem__, text.encode()))
        return np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes()

    def _any_ids(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a file; tasks that share a Python worker share its cache."""
    return WordTokenizer(path)
