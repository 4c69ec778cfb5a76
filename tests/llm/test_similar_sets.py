"""The similarity join against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from ridelens.llm import similar_sets
from ridelens.llm.similar_sets import similar_documents

SCHEMA = "doc_id long, text string, key string, size string, component string"


def made_up_documents() -> list[tuple]:
    """Chains of edited copies, a shared passage, repeated rows, odd texts and clashing column names."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    line = lambda n: draw.choices(words, k=n)
    texts = [None, "", " \n ", "One", "one", "a b c", "a b c d", "A b c d e", "ha " * 5000]
    shared = line(60)
    texts += [" ".join(shared + line(draw.choice([3, 8, 30]))) for _ in range(40)]
    for _ in range(4):
        text = line(150)
        for _ in range(25):
            texts.append(" ".join(text))
            if draw.random() < 0.7:
                text = list(text)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(150)] = draw.choice(words)
    draw.shuffle(texts)
    rows = [(i, text, "k", "s", "c") for i, text in enumerate(texts)]
    return [*rows, rows[11], rows[11], (500, None, None, None, None)]


def groups(rows: list[tuple]) -> list[tuple]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((r[0], len(sets[r[0]]), group[r[0]]) for r in rows)


@pytest.mark.parametrize("direct, block", [(0, 7), (10**9, 1000)])
def test_groups_match_all_pairs(spark, monkeypatch, direct, block):
    monkeypatch.setattr(similar_sets, "DIRECT_PAIRS", direct)
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", block)
    rows = made_up_documents()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == groups(rows)


def test_rows_without_text_or_id(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", *"xyz"), (4, "a b c d e f", *"xyz"), (4, "other words stand here", *"xyz"), (None, None, *"xyz")]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(None, 3, 4), (4, 3, 4), (4, 1, 4), (None, 0, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_filters_are_kept_once(spark):
    """What is written for later steps takes less room than the texts themselves."""
    draw = random.Random(9)
    words = [f"word{i}" for i in range(5000)]
    rows = [(i, " ".join(draw.choices(words, k=400)), *"xyz") for i in range(600)]
    files = lambda: set(Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).rglob("*.parquet"))
    before = files()
    assert similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(2)).count() == 600
    kept = sum(file.stat().st_size for file in files() - before)
    assert 0 < kept < 0.5 * sum(len(row[1]) for row in rows)


def test_texts_of_one_document_are_shared_out(spark, monkeypatch):
    """A document with many partners is compared by several tasks, also when its doc_id has other texts."""
    monkeypatch.setattr(similar_sets, "PARTNERS", 3)
    line = [f"w{i}" for i in range(200)]
    texts = [line, *[[*line[:i], "new", *line[i + 1 :]] for i in range(0, 200, 8)]]
    rows = [(i, " ".join(text), *"xyz") for i, text in enumerate(texts)] + [(i, f"one more text {i}", *"xyz") for i in range(5)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted([(i, 197, 0) for i in range(26)] + [(i, 1, i) for i in range(5)])
