"""All stages in turn, on made-up documents that each stage has something to do with."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, _common string, _later int"


def write_corpus(spark, folder: str, texts: dict[int, str | None], benchmark: list[tuple]) -> str:
    rows = [(i, t, None, f"host{i % 4}", len(t or ""), "p", "c", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )
    return folder


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch_dir):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n))
    text = lambda: "\n".join(line(20) for _ in range(6))
    clean = {i: text() for i in range(20)}
    clean[3] = line(120)  # a single line, so that an edited copy shares no whole line with it
    item, run = line(60), f"{line(30)}\n{line(30)}"
    edited = clean[3].replace(clean[3].split()[50], "edited")
    others = {
        100: None, 101: "", 102: "too short", 103: "again and again " * 100,
        110: clean[3], 111: edited,
        120: f"{text()}\n{item}",
        130: f"{text()}\n{run}", 131: f"{text()}\n{run}",
    }
    folder = write_corpus(spark, scratch_dir, clean | others, [(1, item), (2, None)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert set(tokens) == set(clean) | {130, 131}
    assert tokens[131] < 0.8 * tokens[130]  # the later copy of the lines is gone
    packed = Counter()
    for p in pieces:
        packed[p.doc_id] += p.length
    assert packed == tokens


def test_empty_tables_give_no_sequences(spark, scratch_dir):
    assert corpus_pipeline.run(spark, write_corpus(spark, scratch_dir, {}, [])).count() == 0
