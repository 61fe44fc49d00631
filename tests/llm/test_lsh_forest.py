"""Near copies found by the forest against comparing all sets."""

import random
import re

import pytest

from labelbench.llm import lsh_forest
from labelbench.llm.lsh_forest import link_near_copies


def word_sets(texts, size):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    return out


def by_hand(ids, texts, size, percent):
    sets, root = word_sets(texts, size), {i: i for i in ids}
    for a in range(len(ids)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = root[ids[a]], root[ids[b]]
                root = {i: min(x, y) if r in (x, y) else r for i, r in root.items()}
    return {(i, len(s), root[i], root[i] == i) for i, s in zip(ids, sets, strict=True)}


@pytest.mark.parametrize("region", [5000, 3])
def test_components_equal_comparing_all(spark, monkeypatch, region):
    monkeypatch.setattr(lsh_forest, "REGION", region)
    chance = random.Random(11)
    # Made-up texts: chains of ever more changed copies, exact copies, and odd ones.
    texts = ["", None, " \t", "One", "one", "one two", "ONE  two", "word " * 50_000]
    for _ in range(25):
        text = [f"w{chance.randrange(300)}" for _ in range(chance.choice([3, 20, 60, 200]))]
        for _ in range(chance.choice([1, 4, 12])):
            texts.append(" ".join(text))
            text = [w if chance.random() > 0.04 else f"w{chance.randrange(300)}" for w in text]
    chance.shuffle(texts)
    ids = chance.sample(range(10_000), len(texts))
    rows = [(i, t, "k", 3) for i, t in zip(ids, texts, strict=True)]
    got = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string, region string, component int").repartition(6), 2, 80)
    assert set(map(tuple, got.collect())) == by_hand(ids, texts, 2, 80)


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, link_near_copies(df, 2).collect()), key=str) == [(1, 2, 1, True)] * 2 + [(None, 2, None, True)] * 2
    assert link_near_copies(df.limit(0)).count() == 0
