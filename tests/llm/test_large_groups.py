"""Large groups of near copies: their work must not grow faster than their size."""

import random

import pytest

from labelbench.llm import near_duplicates
from labelbench.llm.near_duplicates import link_similar
from tests.llm.test_lsh_forest import by_hand


@pytest.mark.parametrize("changed", [0, 60])
def test_a_large_group_is_compared_in_full_but_sent_on_once_or_twice(spark, monkeypatch, changed):
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 1500)
    monkeypatch.setattr(near_duplicates, "GUIDES", 2)
    monkeypatch.setattr(near_duplicates, "LARGE", 95)
    sent, stage = [], near_duplicates.stage

    def counted(df, name):
        df = stage(df, name)
        sent.extend([df.count()] if name == "tasks" else [])
        return df

    monkeypatch.setattr(near_duplicates, "stage", counted)
    draw = random.Random(8)
    # Made-up texts: near copies of one text, and a chain of ever more changed ones.
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(w if draw.random() > 0.01 else "other" + str(k) for w in base) for k in range(300)]
    for k in range(changed):
        base[draw.randrange(100)] = f"new{k}"
        texts.append(" ".join(base))
    ids = draw.sample(range(10_000), len(texts))
    got = link_similar(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(4), 2, 80)
    assert {tuple(r) for r in got.collect()} == {r[:3] for r in by_hand(ids, texts, 2, 80)}
    assert changed or sum(sent) < 3 * len(texts)


def test_long_texts_without_common_parts_are_not_compared(spark, monkeypatch):
    compared, stage = [], near_duplicates.stage

    def counted(df, name):
        df = stage(df, name)
        compared.extend([df.count()] if name == "tasks" else [])
        return df

    monkeypatch.setattr(near_duplicates, "stage", counted)
    texts = [(i, " ".join(f"{i}w{k}" for k in range(7000))) for i in range(60)]
    got = link_similar(spark.createDataFrame(texts, "doc_id long, text string"), 5, 80)
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(i, i) for i in range(60)}
    assert sum(compared) == 0
