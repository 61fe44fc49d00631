"""Byte-level BPE token ids for whole columns of text.

The tokenizer's split pattern cuts a text into short pieces that are encoded
independently of each other.  A corpus repeats most of its pieces, so numpy
finds and hashes the pieces of many texts at once and the tokenizer itself
encodes each different piece once per process.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from labelbench.llm.text_arrays import _Powers, mix, utf8

#: Different pieces remembered by a process; beyond them it starts afresh.
REMEMBERED = 1_000_000
#: Pieces learned last, kept apart so that new ones are not inserted among all others each time.
RECENT = 50_000
#: Bytes of text to encode at a time; the arrays behind them take some fifty times as much.
TEXT_BYTES = 1 << 19
LETTER, NUMBER, SPACE = 1, 2, 3
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: After an apostrophe that starts a piece, these endings belong to it.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.frombuffer(bytes(kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)), np.uint8).copy()
    classes[_SPACES] = SPACE
    return classes


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two lists of ascending hashes and their numbers as one."""
    at = np.searchsorted(a[0], b[0])
    return np.insert(a[0], at, b[0]), np.insert(a[1], at, b[1])


class PieceTokenizer:
    """Token ids of texts under one byte-level tokenizer file."""

    _loaded: dict[str, PieceTokenizer] = {}

    @classmethod
    def load(cls, definition: str) -> PieceTokenizer:
        """The tokenizer defined by JSON text; made once per process."""
        if definition not in cls._loaded:
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def __init__(self, definition: str):
        # Every core has a task of its own, so more threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.classes = _character_classes()
        names = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        self.begins_word = np.array([x.startswith("\u0120") for x in names])
        self.values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        self._forget()

    def _forget(self) -> None:
        # Hashes of known pieces in ascending order, and the number of each: older pieces, then recent ones.
        self.known = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))] * 2
        self.count = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 17, np.uint32)

    def pieces(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Where the split pattern starts a piece in ``points``, code points of texts starting at ``firsts``."""
        n = len(points)
        kind = self.classes[points]
        begins = np.zeros(n + 1, bool)
        begins[firsts] = True
        new_run = begins[:n].copy()
        new_run[1:] |= kind[1:] != kind[:-1]
        start = new_run.copy()
        space = kind == SPACE
        # The last of several spaces goes with, or stands before, the word that follows.
        start[:-1] |= space[:-1] & ~space[1:] & ~begins[1:n]
        attached = np.flatnonzero(new_run[1:] & ~space[1:] & (points[:-1] == 32) & ~begins[1:n]) + 1
        start[attached] = False
        marks = np.flatnonzero(start[:-1] & (points[:-1] == 39) & (kind[1:] == LETTER) & ~begins[1:n])
        for at in marks.tolist():
            for ending in _ENDINGS:
                end = at + 1 + len(ending)
                if (end <= n and not begins[at + 2:end].any()
                        and points[at + 1:end].tolist() == [ord(c) for c in ending]):
                    start[at + 1] = False
                    if end < n:
                        start[end] |= kind[end] == LETTER
                    break
        return np.flatnonzero(start)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts`` in one array, and where each text's ids start (with the end)."""
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        whole = data.tobytes().decode("utf-8")
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        firsts = characters[offsets]
        starts = self.pieces(points, firsts)
        up, down = _Powers.to(len(points))
        sums = np.r_[np.uint64(0), np.cumsum(self.values[points] * up[:len(points)])]
        ends = np.r_[starts[1:], len(points)]
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        different, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if self.count + len(different) > REMEMBERED:
            self._forget()
        numbers = np.full(len(different), -1, np.int64)
        for held, number in self.known:
            if len(held):
                at = np.minimum(np.searchsorted(held, different), len(held) - 1)
                numbers = np.where(held[at] == different, number[at], numbers)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = self.count + np.arange(len(new))
            self._learn([whole[a:b] for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)])
            self._remember(different[new], numbers[new].astype(np.int32))
        place = numbers[which]
        begin, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        total = np.cumsum(length)
        ids = self.ids[np.repeat(begin - (total - length), length) + np.arange(int(total[-1]))]
        return ids, np.r_[0, total][np.searchsorted(starts, firsts)]

    def _remember(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        self.count += len(hashes)
        older, recent = self.known
        recent = _merged(recent, (hashes, numbers))
        self.known = [older, recent] if len(recent[0]) <= RECENT else [_merged(older, recent), (hashes[:0], numbers[:0])]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids.

        Pieces that begin with a space are joined, since the pattern splits
        them again at the same places, and told apart by the tokens that
        begin with one; this takes a third of the time of single calls.
        """
        spaced = np.array([len(p) > 1 and p[0] == " " and not p[1].isspace() for p in pieces])
        lengths = np.ones(len(pieces), np.int64)
        alone = [p for p, s in zip(pieces, spaced.tolist(), strict=True) if not s]
        joined = [p for p, s in zip(pieces, spaced.tolist(), strict=True) if s]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        texts = ["".join(joined[i:i + 2000]) for i in range(0, len(joined), 2000)]
        many = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        spaced_ids = np.concatenate([np.zeros(0, np.uint32), *many])
        lengths[~spaced] = [len(x) for x in found]
        lengths[spaced] = np.diff(np.r_[np.flatnonzero(self.begins_word[spaced_ids]), len(spaced_ids)])
        first = self.count
        while len(self.starts) < first + len(pieces) + 1:
            self.starts = np.r_[self.starts, np.zeros_like(self.starts)]
        ends = self.starts[first] + np.cumsum(lengths)
        self.starts[first + 1:first + len(pieces) + 1] = ends
        while len(self.ids) < ends[-1]:
            self.ids = np.r_[self.ids, np.zeros_like(self.ids)]
        of_spaced = np.repeat(spaced, lengths)
        new = self.ids[self.starts[first]:ends[-1]]
        new[of_spaced] = spaced_ids
        new[~of_spaced] = [i for x in found for i in x]
