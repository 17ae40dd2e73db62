"""Token ids of whole texts, with a memory of the words already seen.

Both supported kinds of tokenizer file split a text into pieces by a pattern
and encode every piece on its own, so ids of a word can be kept. New pieces
are merged by tiktoken, several times as fast, with the file's own vocabulary.
Texts with characters beyond ASCII and the common accented letters, on which
patterns of the two libraries could disagree, go through the tokenizer whole, and
so do texts that spell out one of its special tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
UNUSUAL = re.compile(f"[^\\t\\n\\r -~{LETTERS}]")
#: How the two kinds of tokenizer file split a text, for texts of usual characters.
WITH_SPACES = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\\s{LETTERS}0-9]+|\\s+(?!\\S)|\\s+")
WITHOUT_SPACES = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[^\\s{LETTERS}0-9]+")
#: Words remembered in one Python worker before it starts afresh; this bounds memory only.
REMEMBERED = 500_000

# Byte-level files write each byte as a printable character: itself, or the next free one from 256 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
_hidden = [b for b in range(256) if b not in _printable]
CHARACTER_BYTES = {chr(b): b for b in _printable} | {chr(256 + k): b for k, b in enumerate(_hidden)}


def merger(vocabulary: dict[str, int], word_end: str) -> tiktoken.Encoding:
    """Encodes one piece by the vocabulary; where the file marks word ends, a zero byte stands for the mark."""
    ranks = {}
    for token, number in vocabulary.items():
        ends = bool(word_end) and token.endswith(word_end)
        symbols = token.removesuffix(word_end) if ends else token
        ranks[bytes(map(CHARACTER_BYTES.__getitem__, symbols)) + b"\0" * ends] = number
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class _Words(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.make(word)
        return ids


class TextEncoder:
    """``encode(text)``: the ids as little-endian unsigned 32-bit integers, with no special tokens added."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.folds = self.tokenizer.normalizer is not None
        self.pattern = WITHOUT_SPACES if self.folds else WITH_SPACES
        model = json.loads(definition)["model"]
        self.special = special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        word_end = model["end_of_word_suffix"] or ""
        self.end = "\0" if word_end else ""
        self.merge = merger({t: n for t, n in model["vocab"].items() if t not in special}, word_end).encode_ordinary
        self.words = _Words(lambda w: self._text(w if self.folds else " " + w))

    def _text(self, text: str) -> bytes:
        merge, end = self.merge, self.end
        return array("I", [i for piece in self.pattern.findall(text) for i in merge(piece + end)]).tobytes()

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text) or any(t in text for t in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.folds:
            return b"".join(map(self.words.__getitem__, text.lower().split()))
        first, *rest = text.split(" ")
        if "" in rest or not first:  # runs of spaces are pieces that reach over several words
            return self._text(text)
        return self._text(first) + b"".join(map(self.words.__getitem__, rest))


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: Broadcast) -> TextEncoder:
    """The worker's encoder for a broadcast tokenizer file, made once."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition.value)
    return _encoders[key]


def definition(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file (about 2 MB), read where the job starts and sent to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
