"""Byte-level BPE token ids of whole texts, with the ids of each distinct word remembered."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

from tokenizers import Tokenizer


#: The character that the byte-level alphabet writes for each byte: printable ones stand for
#: themselves, all others for the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Marks that often end a word. The split pattern keeps a run of them together, apart from the letters before.
MARKS = ".,;:!?*#&%"
ALPHABET = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def in_alphabet(text: str) -> str:
    return text.encode().decode("latin-1").translate(ALPHABET)


class _Uneven(Exception):
    """A run of white space that can't be cut at single spaces."""


class Pieces(dict):
    """Ids of runs of marks; a corpus has few distinct ones."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) > 10_000:
            self.clear()
        value = self[piece] = self.encode(piece)
        return value


class WordIds(dict):
    """Ids of words as packed unsigned integers, as they stand after `before` in a text.

    The byte-level split pattern joins a word with one space before it and never joins
    anything across that place, so a word's ids don't depend on its neighbours.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, kind: str, special: list[str], most: int = 500_000, bare: WordIds | None = None):
        self.tokenizer, self.before, self.kind, self.special, self.most = tokenizer, before, kind, special, most
        self.bare = self if bare is None else bare
        self.model = tokenizer.model
        self.marks = Pieces(self.model_ids)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            value = self.model_ids(self.before + word)
        elif (core := word.rstrip(MARKS)).isalpha():
            value = self[core] + self.marks[word[len(core) :]]
        elif not word or word[0].isspace() or word[-1].isspace() or any(s in word for s in self.special):
            raise _Uneven
        elif "\n" in word:
            line, _, rest = word.partition("\n")
            return self[line] + self.marks["\n"] + self.bare[rest]
        else:
            value = array(self.kind, self.tokenizer.encode(self.before + word, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = value
        return value

    def model_ids(self, piece: str) -> bytes:
        """Ids of a piece that the split pattern keeps whole."""
        return array(self.kind, [token.id for token in self.model.tokenize(in_alphabet(piece))]).tobytes()


class TextEncoder:
    """Encodes texts exactly as the tokenizer does without adding special tokens.

    `tokenizer_json` is the content of a byte-level BPE tokenizer file. Ids are packed as
    little-endian unsigned 16-bit integers if the vocabulary allows it, else as 32-bit ones.
    """

    def __init__(self, tokenizer_json: str) -> None:
        described = json.loads(tokenizer_json)
        if described["normalizer"] or described["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = kind_for(self.tokenizer.get_vocab_size())
        special = [token["content"] for token in described["added_tokens"]]
        self.first = WordIds(self.tokenizer, "", self.kind, special, 50_000)
        self.later = WordIds(self.tokenizer, " ", self.kind, special, bare=self.first)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text; null counts as empty."""
        if not text:
            return b""
        first, space, rest = text.partition(" ")
        try:
            if not space:
                return self.first[first]
            return self.first[first] + b"".join(map(self.later.__getitem__, rest.split(" ")))
        except _Uneven:
            return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def kind_for(vocabulary: int) -> str:
    """Array type code of the smallest unsigned integer that holds every id."""
    return "H" if vocabulary <= 1 << 16 else "I"


@lru_cache(maxsize=1)
def loaded(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


@contextmanager
def encoder(tokenizer_json: str) -> Iterator[TextEncoder]:
    """The encoder of this Python process, for one task: it forgets the task's words at the end."""
    words = loaded(tokenizer_json)
    try:
        yield words
    finally:
        words.first.clear()
        words.later.clear()
