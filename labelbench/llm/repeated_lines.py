"""Runs of lines that occur earlier in the corpus.

Lines are cut further after each sentence, since shared passages often sit
inside longer lines.  A run counts from three lines or from fifty words on.
The shortest runs that count are at most three lines long and cover every
longer run.  They are the windows of a winnowing: the line with the smallest
hash in each is a fingerprint, so every repeated run that counts is certain to
hold one in all its occurrences.  Where fingerprints meet, matches are extended
both ways, first to the fingerprint's windows and then over all windows that
overlap, which finds every repeated run from end to end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labelbench.llm.staging import stage
from labelbench.llm.text_arrays import mix, text_chunks, utf8, words

LINE = re.compile(r"[^\n.!?]*(?:[.!?]+(?=\s|$)|\n|[.!?]+|$)[^\S\n]*\n?")
#: A run of fewer words counts only from three lines on.
LEAST_WORDS = 50


def line_spans(text: str) -> list[tuple[int, int]]:
    """Where the lines that hold words begin and end; together with blanks they cover the text."""
    return [m.span() for m in LINE.finditer(text) if m[0].strip()]


def line_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, equal for lines with equal words (A-Z read as a-z), and how many words each line has."""
    hashes, rows = words(*utf8(pa.array(lines, pa.string())))
    out = np.zeros(len(lines), np.uint64)
    if len(rows):
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        place = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
        out[rows[first]] = np.add.reduceat(mix(hashes + place.astype(np.uint64)), first)
    return out, np.bincount(rows, minlength=len(lines))


def shortest_runs(hashes: np.ndarray, counts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of the shortest runs that count from each line on, forwards and backwards.

    ``texts`` tells which text a line is in; no run goes beyond its text.
    """
    one = counts >= LEAST_WORDS
    two = counts[:-1] + counts[1:] >= LEAST_WORDS
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    firsts = [np.flatnonzero(one),
              np.flatnonzero(two & ~(one[:-1] & one[1:]) & (texts[:-1] == texts[1:])),
              np.flatnonzero(~(two[:-1] & two[1:]) & (texts[:-2] == texts[2:]))]
    values = [mix(hashes[firsts[0]]), mix(pairs[firsts[1]]), mix(pairs[firsts[2]] + hashes[firsts[2] + 2])]
    return np.concatenate(firsts), np.repeat([1, 2, 3], [len(x) for x in firsts]), np.concatenate(values)


def window_minima(hashes: np.ndarray, first: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The line with the smallest hash of each window, the earliest of equal ones."""
    least = first.copy()
    for k in (1, 2):
        at = np.minimum(first + k, len(hashes) - 1)
        least = np.where((lines > k) & (hashes[at] < hashes[least]), at, least)
    return least


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that is the minimum of some window, with those windows."""
    for batch in text_chunks(batches, "text"):
        cut = [[x for x in LINE.findall(t) if x and not x.isspace()] for t in batch.column("text").fill_null("").to_pylist()]
        sizes = np.array([len(lines) for lines in cut])
        texts = np.repeat(np.arange(len(cut)), sizes)
        hashes, counts = line_hashes([x for lines in cut for x in lines])
        first, lines, runs = shortest_runs(hashes, counts, texts)
        least = window_minima(hashes, first, lines)
        order = np.lexsort((first, least))
        first, lines, runs, least = first[order], lines[order], runs[order], least[order]
        opens = np.flatnonzero(np.r_[True, least[1:] != least[:-1]][:len(least)])
        start = first - (np.cumsum(sizes) - sizes)[texts[first]]
        windows = pa.StructArray.from_arrays([pa.array(runs.view(np.int64)), pa.array(start), pa.array(start + lines)], ["run", "start", "end"])
        text = pa.array(texts[least[opens]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[least[opens]].view(np.int64)), batch.column("doc_id").take(text), batch.column("key").take(text),
             pa.ListArray.from_arrays(pa.array(np.r_[opens, len(least)], pa.int32()), windows)], ["fingerprint", "doc_id", "key", "windows"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the runs of each text that overlap or touch."""
    for batch in batches:
        runs = batch.column("runs")
        rows = np.repeat(np.arange(len(runs)) << 32, runs.value_lengths().to_numpy())
        start, end = (rows + x.to_numpy() for x in runs.flatten().flatten())
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(end[order])
        opens = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]][:len(start)])
        closes = np.r_[opens[1:], len(start)][:len(opens)] - 1
        offsets = np.searchsorted(start[opens], np.arange(len(runs) + 1) << 32)
        merged = pa.StructArray.from_arrays([pa.array(x & 0xFFFFFFFF) for x in (start[opens], reach[closes])], ["start", "end"])
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merged)], ["key", "runs"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            gone = 0
            if runs:
                spans = line_spans(text)
                drop = sorted({i for run in runs for i in range(run["start"], run["end"])})
                kept, at = [], 0
                for i in drop:
                    kept.append(text[at:spans[i][0]])
                    at = spans[i][1]
                text, gone = "".join(kept) + text[at:], len(drop)
            texts.append(text)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         ["doc_id", "text", "removed_lines"])


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, removed_lines``: texts without runs of lines that occur earlier.

    A run of three or more lines, or of fifty or more words, is removed where
    the same lines stand together earlier, in a document with a smaller id or
    further up in the same text; its first occurrence stays, also where a
    later one overlaps it.  Null text stays null; a text may become empty.
    Rows without an id come first; rows that repeat both id and text are
    treated alike.

    Only hashes are shuffled.  Each window is compared with its first
    occurrence, a minimum that is combined before the shuffle, so a passage
    that a third of all documents share gives one match for each.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("key"))
    marks = stage(docs.mapInArrow(_fingerprints, "fingerprint long, doc_id long, key long, windows array<struct<run:long,start:long,end:long>>"),
                  "fingerprints")
    # Most fingerprints occur once; a count of plain numbers sets them aside before places are compared.
    repeated = stage(marks.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "repeated")
    # Lines around a fingerprint differ between its places, so each window looks for the first place that has it whole.
    found = stage(marks.join(repeated.hint("shuffle_hash"), "fingerprint").select("doc_id", "key", F.inline("windows")), "found")
    firsts = stage(found.groupBy("run").agg(F.min(F.struct("doc_id", "key", "start")).alias("first"))
                   .select("run", F.col("first.key").alias("first_key"), F.col("first.start").alias("first_start")), "firsts")
    begin = F.when(F.col("key") == F.col("first_key"), F.greatest("start", F.expr("first_start + end - start"))).otherwise(F.col("start"))
    # Repeated rows bring the same runs again, which the set merges.
    runs = (found.join(firsts.hint("shuffle_hash"), "run").where("key != first_key or start != first_start")
            .groupBy("key").agg(F.collect_set(F.struct(begin.alias("start"), "end")).alias("runs"))
            .mapInArrow(_merge, "key long, runs array<struct<start:long,end:long>>"))
    return (docs.join(stage(runs, "removed").hint("merge"), "key", "left").select("doc_id", "text", "runs")
            .mapInArrow(_remove, "doc_id long, text string, removed_lines long"))
