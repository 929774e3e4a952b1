"""Byte-level BPE: whole texts to token ids and back, for vocabulary files of the tokenizers library.

The last token of a text's encoding, taken off, leaves the encoding of the text before it. So it is
enough to know, for every prefix of a word, which token ends it. The distinct words of a batch form a
trie, each node a prefix; a depth-first walk hands the states down, so a prefix that many words share is
encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where byte-level vocabularies of this family start a new piece of text.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CERTAIN_BREAK = regex.compile(r"(?<=\S) (?=\S)")
# White space that hangs together across a space; everywhere else a new word starts at each space.
JOINED_SPACES = re.compile(r"\s (?:\s|\Z)")
SEGMENT_CHARS = 2_000_000
MOST_WORDS = 250_000
MOST_PAIRS = 100_000
BATCH_BYTES = 8_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


class Vocabulary:
    """Tokens and merges of a vocabulary, and the encodings of words met so far (at most ``MOST_WORDS``)."""

    def __init__(self, definition: str):
        told, letters = json.loads(definition), byte_letters()
        in_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {in_bytes(token): i for token, i in told["model"]["vocab"].items()}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.order, self.halves, self.merges = dict.fromkeys(self.tokens, -1), {}, {}
        for place, merge in enumerate(told["model"]["merges"]):
            left, right = map(in_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            made, pair = self.ids[left + right], (self.ids[left], self.ids[right])
            self.order[made], self.halves[made], self.merges[pair] = place, pair, place
        endings: dict[bytes, set[int]] = {}
        for token in self.ids:
            endings.setdefault(token[-4:], {3, 2, 1}).add(len(token))
        # by last four bytes, how long tokens with this ending are, longest first
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in endings.items() if len(ending) == 4}
        self.marks = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.mark = re.compile("(" + "|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) + ")") if self.marks else None
        self.tokens |= {i: mark.encode() for mark, i in self.marks.items()}
        self.sizes = {i: len(token) for i, token in self.tokens.items()}
        self.known: dict[str, bytes] = {}
        self.stay_apart = lru_cache(MOST_PAIRS)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens that meet remain two tokens.

        Looks back in time: at each moment the two touching parts must not have a merge that comes before
        the merges which made them into larger parts. Of equal merges the one further left comes first.
        """
        left_until = right_until = inf
        while True:
            merge = self.merges.get((left, right), inf)
            if merge < left_until and merge <= right_until:
                return False
            if self.order[left] > self.order[right]:
                left_until, left = self.order[left], self.halves[left][1]
            elif self.order[right] >= 0:
                right_until, right = self.order[right], self.halves[right][0]
            else:
                return True

    def learn(self, words: Iterable[str]) -> None:
        """Encodes distinct words. Sorted, they are the paths of their trie in depth-first order: what a word
        shares with the one before it is the part of the path whose states, the last tokens, stay."""
        ids, sizes, lengths, stay_apart = self.ids, self.sizes, self.lengths, self.stay_apart
        path, last = b"", []
        for text in sorted(words):  # as their bytes would be sorted
            word = text.encode()
            shared = min(len(path), len(word))
            if path[:shared] != word[:shared]:
                shared = next(i for i, (a, b) in enumerate(zip(path, word)) if a != b)
            path = word
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 4:end], (3, 2, 1)) if end > 4 else range(end, 0, -1):
                    token = ids.get(word[end - size:end]) if size <= end else None
                    if token is not None and (size == end or stay_apart(last[end - size - 1], token)):
                        last.append(token)
                        break
                else:
                    raise ValueError(f"the vocabulary lacks the byte {word[end - 1]}")
            found, end = [], len(word)
            while end:
                found.append(last[end - 1])
                end -= sizes[last[end - 1]]
            self.known[text] = array("I", found[::-1]).tobytes()

    def split(self, part: str) -> list[str]:
        """The words of a text that has a space at most in front; most are letters, then perhaps a stop or comma."""
        word = part.rstrip(".,")
        if word[word[:1] == " ":].isalpha():
            return [word, part[len(word):]] if len(word) < len(part) else [part]
        return WORDS.findall(part)

    def _segments(self, text: str) -> Iterator[str]:
        """A long text in parts that no word crosses, so that its words are never in memory all at once."""
        start = 0
        while len(text) - start > SEGMENT_CHARS and (cut := CERTAIN_BREAK.search(text, start + SEGMENT_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Texts are cut at spaces, and only parts not met before are split into words."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        parts = [WORDS.findall(text) if "\0" in text or JOINED_SPACES.search(text) else text.replace(" ", "\0 ").split("\0")
                 for text in texts]
        words = {part: self.split(part) for part in set(chain.from_iterable(parts)) - self.known.keys()}
        self.learn(set(chain.from_iterable(words.values())) - self.known.keys())
        for part, split in words.items():
            if len(split) != 1:
                self.known[part] = b"".join(map(self.known.__getitem__, split))
        return [b"".join(map(self.known.__getitem__, found)) for found in parts]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; marks are one token each."""
        batch, size = [], 0
        for text in texts:
            text = text or ""
            marked = self.mark is not None and any(mark in text for mark in self.marks)
            if marked or len(text) > SEGMENT_CHARS:
                yield from self._encode_plain(batch)
                batch, size = [], 0
                parts = self.mark.split(text) if marked else [text]
                yield b"".join(array("I", [self.marks[part]]).tobytes() if marked and part in self.marks
                               else self._encode_plain([segment])[0] for part in parts for segment in self._segments(part))
                continue
            batch.append(text)
            size += len(text)
            if size > SEGMENT_CHARS:
                yield from self._encode_plain(batch)
                batch, size = [], 0
        yield from self._encode_plain(batch)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids or b"").cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a file's text, kept by a Python worker from task to task."""
    return Vocabulary(definition)


def _definition(vocabulary_path: str) -> str:
    """The vocabulary file's text. It is read where the plan is built and travels with the tasks (about a megabyte)."""
    with open(vocabulary_path, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary_path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: little-endian unsigned 32-bit numbers in a binary value.

    With ``decode`` also ``decoded``, the text that the ids lead back to. A null text is empty; other columns are
    ignored. Rows leave a task every ``BATCH_BYTES``, so texts of any number and length need little memory.
    """
    definition = _definition(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, ids = ([row[i] for row in rows] for i in (0, 1))
            columns = {"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(words.decode, ids), pa.string())
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            rows, held = [], 0
            encoded = words.encode(text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                rows.append((doc_id, ids))
                held += len(ids)
                if held > BATCH_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
            yield packed(rows)

    schema = "doc_id long, ids binary" + ", decoded string" * decode
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decoder(vocabulary_path: str) -> Callable[[str], Column]:
    """A column function from packed ids to their text."""
    definition = _definition(vocabulary_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(definition).decode(packed) for packed in ids], dtype=object)

    return decode
