"""Tokenizers applied word by word, so that each distinct word is encoded once in a task."""

from __future__ import annotations

import struct
import unicodedata
from functools import lru_cache

#: Words in each of the two generations that a word cache remembers (about 80 MB each, at most).
REMEMBERED_WORDS = 400_000
#: ASCII marks that never belong to a word; an apostrophe may.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters whose lower case depends on their place or has several characters.
_OWN_LOWER_CASE = frozenset("\u03a3\u0130")

#: Byte-level vocabularies write each byte as a letter: printable ones as themselves, the others as
#: the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {
    byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class WordCache(dict):
    """What ``encode`` gives for each word.

    When it is full, its words become the older generation, and the older ones are forgotten.  A
    word that is looked up again returns from there, so frequent words stay.
    """

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class WordTokenizer:
    """A ``tokenizers`` file that lower-cases and keeps blanks, letters and punctuation apart.

    The ids of a text are then those of its parts between blanks, tabs and line breaks, and a word
    has the ids of its lower-case letters, then those of the marks after it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def plain(word: str) -> bytes:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        self._plain, self._model = plain, tokenizer.model
        self._words = WordCache(self._encoded)
        if plain("A \u00e9t\u00e9?!") != b"".join(map(self._encoded, ("a", "\u00e9t\u00e9", "?!"))):
            raise ValueError(f"{path}: not a lower-casing byte-level tokenizer of single words")

    def _encoded(self, word: str) -> bytes:
        # It may hold a special token, or letters that change with their neighbours.
        if "<|" in word or not _OWN_LOWER_CASE.isdisjoint(word):
            return self._plain(word)
        stem = word.rstrip(_MARKS)
        if stem and stem != word and stem[-1].isalpha():
            return self._words[stem] + self._words[word[len(stem) :]]
        if not word.isalpha():
            return self._plain(word)
        low = word.lower()
        if low != word:
            return self._words[low]
        if not low.isascii():
            low = unicodedata.normalize("NFC", low).encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [token.id for token in self._model.tokenize(low)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, with the words it has seen, shared by the tasks of a Python worker."""
    return WordTokenizer(path)
