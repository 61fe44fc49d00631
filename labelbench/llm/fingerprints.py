"""Document fingerprints by consistent weighted sampling.

Every sample picks one term of a text, with its weight rounded down on a
random grid.  Two texts pick the same with a probability equal to the
generalised Jaccard similarity of their term weights: the sum of the smaller
weights over the sum of the larger.  The share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labelbench.llm.id_order import in_id_order, or_null, unpacked
from labelbench.llm.text_arrays import mix, utf8, words

SAMPLES = 64
#: Gamma and uniform draws that samples look up by the hash of term and sample number.
DRAWS = 1 << 16


def _draws() -> tuple[np.ndarray, ...]:
    random = np.random.Generator(np.random.PCG64(20))
    grid = random.gamma(2.0, 1.0, DRAWS).astype(np.float32)
    height = np.log(random.gamma(2.0, 1.0, DRAWS)).astype(np.float32)
    return grid, 1 / grid, random.random(DRAWS, dtype=np.float32), height


_GRID, _PER_GRID, _SHIFT, _HEIGHT = _draws()


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of SAMPLES 16-bit samples for each text; terms are words, weights their counts.

    Equal texts have equal rows; a text without words has a row of zeros.
    """
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    hashes, rows = words(*utf8(pa.array(texts, pa.string())))
    if not len(hashes):
        return out
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
    weight = np.log(np.diff(np.r_[new, len(hashes)])).astype(np.float32)
    hashes, rows = hashes[new], rows[new]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    texts_with, counts = rows[first], np.diff(np.r_[first, len(rows)])
    owner = np.repeat(np.arange(len(first)), counts)
    look_up = partial(np.take, mode="clip")
    for k in range(SAMPLES):
        if k % 4 == 0:
            source = mix(hashes + np.uint64(k + 1))
        draw = (source >> np.uint64(16 * (k % 4)) & np.uint64(DRAWS - 1)).astype(np.intp)
        shift, grid = look_up(_SHIFT, draw), look_up(_GRID, draw)
        step = np.floor(weight * look_up(_PER_GRID, draw) + shift)
        height = look_up(_HEIGHT, draw) - grid * (step - shift + 1)
        least = np.minimum.reduceat(height, first)
        picked = np.flatnonzero(height == np.repeat(least, counts))[::-1]
        value = mix(hashes[picked] + step[picked].astype(np.int64).view(np.uint64)) >> np.uint64(48)
        out[texts_with[owner[picked]], k] = np.maximum(value, 1).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=1)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, at = ([], [], []), None
    for bucket, tails, ids, texts in unpacked(batches):
        if bucket == at:
            tails, ids, texts = held[0] + tails, held[1] + ids, held[2] + texts
        at, held = bucket, (tails[-1:], ids[-1:], texts[-1:])
        n = tails.index(1) if 1 in tails else len(texts) - 1
        if not n:
            continue
        changed = [edited(a, b) for a, b in zip(texts[:n], texts[1:n + 1], strict=True)]
        prints = fingerprints(texts[:n + 1] + changed)
        own, following, edits = prints[:n], prints[1:n + 1], prints[n + 1:]
        yield pa.RecordBatch.from_arrays(
            [or_null(ids[:n]), pa.array([len(t) for t in texts[:n]], pa.int64()),
             pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in changed]),
             pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in edits]),
             pa.array(likeness(own, edits)), pa.array(likeness(own, following))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and see how it moves when the text is edited.

    The edited text has its last quarter (of code points, rounded down)
    replaced by the start of the next document in ascending id order, the
    first one after the last.  ``near_edited`` and ``near_next`` estimate the
    likeness (0 to 1) of a text to its edited form and to the next document.
    Null text is empty; rows without an id come first; rows that share an id
    are ordered by content.  A row per input row.
    """
    return in_id_order(docs, doc_id, text).mapInArrow(_compare, SCHEMA)
