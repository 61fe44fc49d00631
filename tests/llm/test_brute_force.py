"""Corpus operators against plain versions on random rows, and long or removed rows."""

import random
import string
import time

import pytest

from labelbench.llm import near_duplicates
from labelbench.llm.exact_duplicates import index_digests, name_keepers
from labelbench.llm.repeated_lines import LEAST_WORDS, drop_repeated_lines
from labelbench.llm.secret_spans import find_secrets


def _removed(texts):
    """Lines of each text in runs that count and begin earlier, by comparing all runs."""
    first, out = {}, []
    for t, lines in enumerate(texts):
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if j - i >= 3 or sum(len(x.split()) for x in lines[i:j]) >= LEAST_WORDS:
                    text, at = first.setdefault(tuple(lines[i:j]), (t, i))
                    if (text, at) != (t, i):
                        # The first run stays whole, also where this one overlaps it.
                        gone.update(range(max(i, at + j - i) if text == t else i, j))
        out.append(gone)
    return out


def test_repeated_lines_equal_a_comparison_of_all_runs(spark):
    draw = random.Random(5)
    lines = [" ".join(f"s{k}w{i}" for i in range(n)) + "." for k, n in enumerate([1, 2, 3, 20, 26, 30, 49, 50, 61])]
    texts = [draw.choices(lines[:draw.randint(1, 9)], k=draw.randint(0, 8)) for _ in range(60)]
    texts += [draw.choices([f"Only {i} {k}." for k in range(9)] + lines, k=8) for i in range(200)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = dict((r.doc_id, r.text) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect())
    for i, (t, gone) in enumerate(zip(texts, _removed(texts), strict=True)):
        assert got[i].split() == " ".join(x for k, x in enumerate(t) if k not in gone).split(), (i, t)


def test_long_strings_take_time_by_their_length(spark):
    # Made up for the test: an embedded image, and a key that lies across the border of two slices of a long word-like string.
    draw = random.Random(1)
    image = "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=300_000))
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=32))
    words = "internationalizationandcommunication" * 20
    rows = [(1, image), (2, words[:245] + key + words), (3, words)]
    began = time.monotonic()
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].endswith("entropy:0:300000") and got[2] == f"entropy:0:{277 + len(words)}" and got[3] == ""
    assert time.monotonic() - began < 60


def test_removing_the_row_that_stays_names_the_next(spark):
    schema = "digest binary, keep_id long, keep_row long, copies long"
    rows = [(b"a" * 32, i, i, 1) for i in (4, 2, 9)] + [(b"b" * 32, i, i, 1) for i in (1, 3)] + [(b"c" * 32, 5, 5, 1)]
    index = index_digests(spark.createDataFrame(rows, schema), len(rows)).checkpoint()
    gone = [(b"a" * 32, 2, 2, -1), (b"b" * 32, 3, 3, -1), (b"c" * 32, 5, 5, -1)]
    left = [r for r in rows if (*r[:3], -1) not in gone]
    changed = index_digests(index.unionByName(spark.createDataFrame(gone, schema)), 6)
    named = name_keepers(changed, spark.createDataFrame(left, schema))
    assert sorted((bytes(r.digest)[:1], r.keep_id, r.copies) for r in named.collect()) == [(b"a", 4, 2), (b"b", 1, 1)]


@pytest.mark.parametrize("block", [3, 8192])
def test_similar_texts_equal_a_comparison_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(3)
    texts = []
    for _ in range(12):
        base = draw.choices("a b c d e f g h".split(), k=draw.randint(1, 60))
        for _ in range(draw.randint(1, 14)):
            base = [draw.choice("xyz") if draw.random() < 0.02 else w for w in base]
            texts.append(" ".join(base))
    texts += ["", None, "A b", "a B"]
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = near_duplicates.link_similar(docs, words_each=2, percent=80)
    assert sorted(got.collect()) == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]
