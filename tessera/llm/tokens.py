"""Encoding texts with a tokenizer file inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Spark keeps every core busy with tasks of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: White space as byte-level tokenizers see it (the Unicode White_Space property).
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space other than spaces and line breaks, within ASCII and beyond.
RARE = ("\t\v\f\r", "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))))
#: The cut that always holds: a word takes one space before it along, other white space stays together.
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def evenly_spaced(text: str) -> bool:
    """Whether words are parted by one space or line break each, so that the text can be cut at every one."""
    rare = RARE[0] if text.isascii() else RARE[0] + RARE[1]
    return not any(pair in text for pair in ("  ", "\n\n", " \n", "\n ")) and not any(c in text for c in rare)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Token ids of texts, the same as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokenizers never join a word with the space after it, so each
    word is encoded once and looked up from then on.  Texts that name a special
    token, and tokenizers of other kinds, are encoded whole.  At most ``memo``
    words are remembered at a time.
    """

    def __init__(self, path: str, memo: int = 1_200_000, chunk_chars: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        cutter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            not parts.get("normalizer")
            and cutter.get("type") == "ByteLevel"
            and cutter.get("use_regex", True)
            and not cutter.get("add_prefix_space")
        )
        self.special = [x["content"] for x in parts.get("added_tokens", [])]
        self.memo, self.chunk_chars = memo, chunk_chars
        # Whether a token starts with a space, which byte-level tokenizers write as this letter.
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.memo:
            self.known.clear()
            new = list(words)
        # Words after a space are encoded as one text, which is cut again where a token starts with a space.
        spaced = [w for w in new if w and w[0] != "\n"]
        (found,) = self.tokenizer.encode_batch_fast(["".join(f" {w}" for w in spaced)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) == len(spaced):
            raw, ends = ids.tobytes(), np.append(starts[1:], len(ids)) * 4
            self.known.update((w, raw[since:until]) for w, since, until in zip(spaced, (starts * 4).tolist(), ends.tolist()))
        # A piece that starts with a line break stands as it is; any other had a space before it.
        rest = [w for w in new if w not in self.known]
        pieces = self.tokenizer.encode_batch_fast([w if w[:1] == "\n" else f" {w}" for w in rest], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(rest, pieces))

    def _whole(self, text: str) -> bytes:
        if self.by_word and not any(s in text for s in self.special):
            parts = self.tokenizer.encode_batch_fast(PIECE.findall(text), add_special_tokens=False)
            return np.array([i for e in parts for i in e.ids], "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunk(self, texts: list[str]) -> Iterator[bytes]:
        cut = []
        for text in texts:
            even = self.by_word and evenly_spaced(text) and not any(s in text for s in self.special)
            cut.append(text.replace("\n", " \n").split(" ") if even else None)
        self._learn({w for words in cut if words for w in words[1:]})
        for text, words in zip(texts, cut):
            if words is None:
                yield self._whole(text)
            else:
                yield self._whole(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in turn, as little-endian unsigned 32-bit integers."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= self.chunk_chars:
                yield from self._chunk(held)
                held, size = [], 0
        yield from self._chunk(held)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and Python worker, so that words stay known from task to task."""
    return Encoder(path)
