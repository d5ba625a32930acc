"""BPE encoding and decoding with a memory-mapped lexicon of frequent words.

The words that make up the most of a corpus are compiled, with their token ids, into a minimal
acyclic automaton: words share beginnings and endings, and each transition carries how many
words come before it, so that a walk also yields the word's number and thereby its ids. All
workers of a machine map the same file. Words that it lacks are merged by the tokenizer itself,
so the result never depends on the lexicon.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinetally.llm.shared import shared_folder, text_slices

#: Python splits words at these, the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def compile_lexicon(words: dict[str, list[int]]) -> np.ndarray:
    """The automaton and the ids as one array of unsigned 32-bit integers.

    Layout: the numbers of states, transitions, words and ids; each state's first transition
    and whether a word ends there; each transition's character, target and words before it;
    each word's first id; all ids.
    """
    states: list[tuple] = []
    known: dict[tuple, int] = {}
    totals: list[int] = []

    def close(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The number of the state with these transitions, an equal one if there is any."""
        key = (final, *arcs)
        if key not in known:
            known[key] = len(states)
            states.append(key)
            totals.append(final + sum(totals[target] for _, target in arcs))
        return known[key]

    path: list[list] = [[False, []]]
    letters: list[int] = []

    def shorten(length: int) -> None:
        while len(letters) > length:
            final, arcs = path.pop()
            path[-1][1].append((letters.pop(), close(final, arcs)))

    ordered = sorted(words)
    for word in ordered:
        codes = [ord(letter) for letter in word]
        same = next((n for n, (a, b) in enumerate(zip(codes, letters, strict=False)) if a != b), min(len(codes), len(letters)))
        shorten(same)
        for code in codes[same:]:
            letters.append(code)
            path.append([False, []])
        path[-1][0] = True
    shorten(0)
    root = close(*path[0])

    firsts, finals, arcs = [0], [], []
    for final, *own in states:
        before = int(final)
        for letter, target in own:
            arcs.append((letter, target, before))
            before += totals[target]
        firsts.append(len(arcs))
        finals.append(int(final))
    ids = [words[word] for word in ordered]
    starts = np.concatenate([[0], np.cumsum([len(own) for own in ids])])
    flat = [number for own in ids for number in own]
    head = [len(states), len(arcs), len(ids), len(flat), root]
    return np.concatenate([head, firsts, finals, np.array(arcs).reshape(-1, 3).T.ravel(), starts, flat]).astype("<u4")


class Lexicon:
    """Looks words up in a compiled lexicon."""

    def __init__(self, data: memoryview) -> None:
        n_states, n_arcs, n_words, n_ids, self.root = data[:5]
        sizes = [n_states + 1, n_states, n_arcs, n_arcs, n_arcs, n_words + 1, n_ids]
        ends = np.cumsum([5, *sizes]).tolist()
        parts = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        self.firsts, self.finals, self.letters, self.targets, self.before, self.starts, self.ids = parts

    def __getitem__(self, word: str) -> list[int] | None:
        """The word's ids, or None if the lexicon lacks it."""
        state, number = self.root, 0
        for letter in map(ord, word):
            end = self.firsts[state + 1]
            arc = bisect_left(self.letters, letter, self.firsts[state], end)
            if arc == end or self.letters[arc] != letter:
                return None
            number += self.before[arc]
            state = self.targets[arc]
        return self.ids[self.starts[number] : self.starts[number + 1]].tolist() if self.finals[state] else None


def frequent_words(docs: DataFrame, size: int) -> list[str]:
    """The words that occur most in all texts, `size` at most.

    Each task counts all of its words and passes on those that make up at least one in `size`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch["text"]:
                words = (text.as_py() or "").split()
                total += len(words)
                seen.update(words)
            if len(seen) > 1_000_000:
                seen = Counter({word: n for word, n in seen.items() if n * size >= total})
        often = {word: n for word, n in seen.items() if n * size >= total}
        yield pa.RecordBatch.from_arrays([pa.array(often, pa.string()), pa.array(often.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


class WordEntries(dict):
    """For each distinct word its number of ids, the ids in decimal and the decoded text."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon, most: int = 600_000) -> None:
        self.tokenizer, self.lexicon, self.most = tokenizer, lexicon, most
        self.tokens = {number: token for token, number in tokenizer.get_vocab().items()}

    def __missing__(self, word: str) -> tuple[int, str, str]:
        ids = self.lexicon[word]
        if ids is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.entry(ids)
        return value

    def entry(self, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), " ".join(map(str, ids)), " ".join([self.tokens[number] for number in ids])


def plain_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer and the strings that it finds before it splits words."""
    described = json.loads(tokenizer_json)
    if described["decoder"] or described["model"]["type"] != "BPE":
        raise ValueError("a BPE tokenizer that decodes by joining its tokens with spaces is needed")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [token["content"] for token in described["added_tokens"]]


def encode(docs: DataFrame, tokenizer_json: str, size: int = 50_000) -> DataFrame:
    """Every whole text encoded and decoded again: doc_id, n_tokens, ids, decoded.

    The tokenizer must split words at white space. `ids` holds the ids in decimal, joined by
    one space. Null texts count as empty and give no ids and an empty decoded text.
    """
    tokenizer, _ = plain_tokenizer(tokenizer_json)
    frequent = {word: tokenizer.encode(word, add_special_tokens=False).ids for word in frequent_words(docs, size)}
    folder = shared_folder(docs.sparkSession)
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/lexicon") as out:
        out.write(compile_lexicon(frequent).tobytes())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, special = plain_tokenizer(tokenizer_json)
        filesystem, path = FileSystem.from_uri(folder)
        local = isinstance(filesystem, LocalFileSystem)
        file = pa.memory_map(f"{path}/lexicon") if local else filesystem.open_input_file(f"{path}/lexicon")
        entries = WordEntries(tokenizer, Lexicon(memoryview(file.read_buffer()).cast("B").cast("I")))
        apart = [*special, *SEPARATORS]

        def whole(text: str) -> Iterable[tuple[int, str, str]]:
            if any(mark in text for mark in apart):
                return [entries.entry(tokenizer.encode(text, add_special_tokens=False).ids)]
            return map(entries.__getitem__, text.split())

        for batch in batches:
            doc_ids, at = batch["doc_id"], 0
            for texts in text_slices(batch["text"].to_pylist()):
                rows = [tuple(zip(*whole(text), strict=True)) or ((), (), ()) for text in texts]
                columns = [
                    doc_ids.slice(at, len(texts)),
                    pa.array([sum(n) for n, _, _ in rows], pa.int64()),
                    pa.array([" ".join(ids) for _, ids, _ in rows], pa.string()),
                    pa.array([" ".join(decoded) for _, _, decoded in rows], pa.string()),
                ]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, n_tokens long, ids string, decoded string")
