"""Token ids of whole texts by a byte-level BPE vocabulary, fast on repetitive corpora."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np
import tiktoken

# Where a byte-level BPE vocabulary of this family starts a new piece of text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_UNITS = 400_000


def added_tokens(ranks_path: str) -> dict[str, int]:
    """Marks with an id of their own, from the tokenizer file (.json) beside the rank file."""
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder(dict):
    """Text to token ids, remembering the ids of each word with the space before it.

    The vocabulary never joins text across a single space, so words can be encoded one by one and
    looked up when they return. ``ranks`` holds lines of base64 token bytes and id, ``added`` the marks
    that are one token wherever they stand.
    """

    def __init__(self, ranks: str, added: dict[str, int] | None = None):
        super().__init__()
        self.added = {mark: int(i).to_bytes(4, "little") for mark, i in (added or {}).items()}
        self.marks = "(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")"
        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.encode_unit = encoding.encode_ordinary

    def __missing__(self, unit: str) -> bytes:
        word = unit.rstrip(".,")
        if word != unit and word[-1:].isalpha():
            ids = self[word] + self[unit[len(word):]]
        else:
            ids = np.array(self.encode_unit(unit), np.uint32).tobytes()
        if len(self) >= MOST_UNITS:
            self.clear()
        self[unit] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in self.added):
            return b"".join(self.added.get(part) or self.plain_ids(part) for part in re.split(self.marks, text) if part)
        return self.plain_ids(text)

    def plain_ids(self, text: str) -> bytes:
        """The ids of a text without marks."""
        if "  " in text or "\0" in text or re.search(r"\s \s", text):
            units = re.split(r"(?<=\S)(?= )|(?= \S)", text)  # a run of white space stays in one unit
        else:
            units = text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.__getitem__, units))
