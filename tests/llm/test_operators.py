"""The corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import packing, repeated_passages
from ridelens.llm.decontamination import benchmark_matches
from ridelens.llm.language_model import Lattice, score_documents, vocabulary
from ridelens.llm.line_quality import judge_documents, keep_good_documents
from ridelens.llm.main_text import LABELLED_PAGES, extract_main_text, main_text, minimum_cut
from ridelens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from ridelens.llm.packing import WordTokenizer, pack
from ridelens.llm.personal_data import (
    OUTSIDE_MARGIN,
    Decoder,
    ShapeCRF,
    find_personal_data,
    pattern_spans,
    shape_features,
)
from ridelens.llm.repeated_lines import drop_repeated_lines
from ridelens.llm.repeated_passages import drop_repeated_passages
from ridelens.llm.shards import contiguous_shards

SCHEMA = "doc_id long, text string, source string, n_shingles string, size string"


def made_up_texts() -> list[tuple]:
    """Made-up documents: copies, edited copies, shared lines, NULLs, empty and long texts.

    Two columns carry names that operators use for their own results.
    """
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    lines = [line(30) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "a b c", "ha " * 3000]
    texts += ["\n".join(line(20) for _ in range(draw.randint(1, 9))) for _ in range(40)]
    texts += [texts[10]] * 5
    for _ in range(20):
        edited = texts[12].split(" ")
        for _ in range(draw.randint(0, 4)):
            edited[draw.randrange(len(edited))] = "new"
        texts.append(" ".join(edited))
    texts += ["\n".join([line(20), *lines[: draw.randint(1, 4)], line(20)]) for _ in range(12)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return [*rows, (None, "no id at all", "s1", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in made_up_texts() if r[0] is not None}


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, t in texts().items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                n = len(sets[a] & sets[b])
                if n and 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got.pop(None)[1:] == (None, True)
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("spans", [repeated_passages.SHARD_SPANS, 2])
def test_passages_match_a_scan_in_id_order(docs, monkeypatch, spans):
    monkeypatch.setattr(repeated_passages, "SHARD_SPANS", spans)
    seen, want = {}, {}
    for i, t in texts().items():
        w = t.split()
        gone = {j for k in range(len(w) - 12) if seen.setdefault(tuple(w[k : k + 13]), i) < i for j in range(k, k + 13)}
        want[i] = (len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}
    assert got.pop(None) == (0, "no id at all")
    assert got == want


def test_no_automaton_gets_all_spans_of_a_frequent_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_SPANS", 10)
    reference = spark.createDataFrame([(7, i) for i in range(11)] + [(8, i) for i in range(10)], "anchor long, span long")
    few, many = repeated_passages.by_anchor_size(reference)
    assert ({r.anchor for r in few.collect()}, {r.anchor for r in many.collect()}) == ({8}, {7})
    assert few.count() + many.count() == 21


def test_repeated_line_runs_keep_their_first_copy(spark):
    run = "\n".join(f"line {i} " + "word " * 20 for i in range(4))
    rows = [(1, f"start\n{run}\nend"), (2, f"other\n{run}"), (3, run), (4, "short line\nonce"), (5, "short line"), (6, None)]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_dropped for i in range(1, 7)] == [0, 4, 4, 0, 0, 0]
    assert (got[2].text, got[3].text, got[6].text) == ("other", "", None)
    assert got[1].text == rows[0][1]


def test_quality_rejects_site_text_but_not_copies(spark):
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    site = text(100)
    own = text(80) + "\n" + text(80)
    rows = [(i, "\n".join([site, *(text(8) for _ in range(6))]), "a") for i in range(30)]
    rows += [(100 + i, own, "a") for i in range(40)] + [(200, None, "a"), (201, "x y z " * 40, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in judge_documents(df).where("kept").collect()}
    assert kept == set(range(100, 140))
    assert {r.text for r in keep_good_documents(df).collect()} == {own}
    assert judge_documents(df.limit(0)).count() == 0


def test_site_lines_are_found_beside_copies_and_on_pages_of_mostly_menu(spark):
    draw = random.Random(3)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    menu, banner = "\n".join(text(10) for _ in range(30)), text(100)
    rows = [(i, "\n".join([menu, *(text(10) for _ in range(5))]), "menu") for i in range(60)]
    pages = ["\n".join([banner, *(text(10) for _ in range(5))]) for _ in range(60)]
    rows += [(100 + i, page, "copies") for i, page in enumerate(pages + pages[:1] * 80)]
    article = [text(20) for _ in range(8)]
    for i in range(80):  # near copies with two changed words
        changed = [line.split() for line in article]
        for _ in range(2):
            draw.choice(changed)[draw.randrange(20)] = text(1)
        rows.append((300 + i, "\n".join(map(" ".join, changed)), "article"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in judge_documents(df).where("kept").collect()} == set(range(300, 380))


@pytest.mark.parametrize("shared, lead, own", [(100, 0, 20), (100, 5, 20), (300, 0, 20)])
def test_pages_that_are_mostly_one_site_line_are_rejected(spark, shared, lead, own):
    draw = random.Random(shared + lead)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    site, start = text(shared), text(lead)
    rows = [(i, f"{site}\n{start} {text(own)}", "a") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert judge_documents(df).where("kept").isEmpty() and keep_good_documents(df).isEmpty()


def test_text_measures_match_plain_counts(docs):
    want = {}
    for i, text in texts().items():
        w = [x for x in re.split(r"[ \t-\r]+", text) if x]
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        symbols = sum(c in "#*$%&|<>" for c in text)
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        want[i] = (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again), failed)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in judge_documents(docs).where("doc_id IS NOT NULL").collect()}
    assert got == want


def test_columns_that_clash_with_working_names_stay(docs):
    names = ["_common", "_counts", "_later", "doc", "common", "lost", "counts", "spans", "copy", "n_lines", "line"]
    wide = docs.withColumns({name: F.lit(name) for name in names})
    for out in (keep_good_documents(wide), drop_repeated_lines(wide), drop_near_duplicates(wide)):
        assert set(wide.columns) <= set(out.columns)
        assert {tuple(r) for r in out.select(*[n for n in names if n != "n_lines"]).collect()} == {tuple(n for n in names if n != "n_lines")}


def test_shards_are_contiguous_even_and_gapless(docs):
    rows = sorted(contiguous_shards(docs, 4).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == [None, *texts()]
    assert all(b.slot == (a.slot + 1 if a.shard == b.shard else 0) for a, b in zip(rows, rows[1:]))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(docs.where("doc_id IS NOT NULL"), path, window=256).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found[p.doc_id] = found.get(p.doc_id, b"") + p.ids
    want = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts().items()}
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in found.items()} == want
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert [ends[i] for i in range(len(ends) - 1)] == [256] * (len(ends) - 1)


@pytest.mark.parametrize("large", [0, 1, 400])
def test_small_sources_come_up_in_proportion(spark, monkeypatch, large):
    monkeypatch.setattr(packing, "BIN_TOKENS", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small = 2 if large == 400 else 60  # two small sources are too little for a queue
    rows = [(i, "a b c d e f g h i", f"s{i % small}") for i in range(10 * small)]
    rows += [(1000 + i, "a b c d e f g h i " * 10, "large") for i in range(large)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = sorted(pack(df, path, window=64 if small == 60 else 32).collect(), key=lambda p: (p.sequence_id, p.offset))
    ends, whole, half = Counter(), Counter(), Counter()
    for p in pieces:
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        whole[p.doc_id] += p.length
        half[p.doc_id % small if p.doc_id < 1000 else "large"] += p.length * (2 * p.sequence_id < pieces[-1].sequence_id)
    assert whole == {p.doc_id: p.doc_tokens for p in pieces} and len(whole) == len(rows)
    tokens = 10 * whole[0]
    assert all(0.3 * tokens <= half[i] <= 0.7 * tokens for i in range(small))


def packed_sources(spark, **shares) -> tuple[list[Counter], list]:
    """Tokens of each source in every sequence of 500, for 300 documents of 50 tokens a source."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "a b c d e f g " * 7, "abc"[i % 3]) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = pack(df, path, window=500, shares=shares).collect()
    found = [Counter() for _ in range(90)]
    for p in pieces:
        found[p.sequence_id]["abc"[p.doc_id % 3]] += p.length
    assert all(sum(x.values()) == 500 for x in found)
    return found, pieces


def test_packing_keeps_documents_whole_and_gives_the_asked_mixture(spark):
    found, pieces = packed_sources(spark)
    assert sum(p.length == p.doc_tokens for p in pieces) >= 0.8 * 900
    assert all(abs(x[s] - 500 / 3) <= 100 for x in found for s in "abc")

    found, _ = packed_sources(spark, a=0.6, b=0.3)
    for x in found[:49]:  # until "a" runs out
        assert abs(x["a"] - 300) <= 100 and abs(x["b"] - 150) <= 100 and abs(x["c"] - 50) <= 100
    for x in found[51:60]:  # "b" and "c" go on as 3 to 1
        assert x["a"] == 0 and abs(x["b"] - 375) <= 100

    found, _ = packed_sources(spark, a=0.5, b=0.5)
    assert all(x["c"] == 0 for x in found[:59]) and all(x["c"] == 500 for x in found[61:])
    with pytest.raises(ValueError):
        packed_sources(spark, a=0.7, b=0.5)


def test_packing_an_empty_table_gives_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(empty, path).count() == 0 and pack(empty, path, shares={"a": 1.0}).count() == 0


def test_words_encoded_once_give_the_ids_of_whole_texts():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(2)
    signs = [*"aaBé'.,1 \n", "e\u0301", "İ", "ß", "Σ", "\u1100\u1161", "\u0958", "²", "\xa0", "<|endoftext|>"]
    texts = ["", " \n", "it's A.. b., c."] + ["".join(draw.choices(signs, k=30)) for _ in range(3000)]
    whole = tokenizer.any_word.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(texts)] == [x.ids for x in whole]


def test_reordered_benchmark_items_are_found(spark):
    item = " ".join(f"t{i}" for i in range(40))
    words = item.split()
    rows = [(1, "x " + item), (2, " ".join(words[20:] + ["x"] + words[:20])), (3, " ".join(words[:12])), (4, None)]
    found = benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string"),
    )
    assert {r.doc_id for r in found.where("contaminated").collect()} == {1, 2}


def test_a_large_benchmark_gives_one_row_per_document_row(spark):
    items = [" ".join(f"{k}{i}" for i in range(20)) for k in "abc"]
    rows = [(1, items[0]), (1, "clean"), (None, items[1]), (None, "clean"), (2, " ".join(items)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lambda words: sorted(
        (str(r.doc_id), [x.item_id for x in r["items"]], r.contaminated)
        for r in benchmark_matches(docs, benchmark, block_words=words).collect()
    )
    assert found(25) == found(1000) and len(found(25)) == len(rows)


def test_lattice_sums_all_cuts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, logs = vocabulary(path)
    lattice, chance = Lattice(pieces, logs), dict(zip(pieces, np.exp(logs)))
    word = " thntation".encode()
    total = [1.0]
    for end in range(1, len(word) + 1):
        total.append(sum(total[i] * chance.get(word[i:end], 0) for i in range(end)))
    row = np.frombuffer(word, np.uint8)[None]
    assert lattice.forward(row, lattice.edges(row))[0, -1] == pytest.approx(np.log(total[-1]))
    got = {r.doc_id: r for r in score_documents(docs, path, frequent_words=50, rounds=1).collect()}
    counts = Counter()
    for i, t in [*texts().items(), ("", "no id at all")]:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*t.split(), None])
    for i, t in texts().items():
        tokens = [*t.split(), None]
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))


def test_personal_data_patterns_and_added_spans(spark):
    # Made-up personal data and keys.
    text = "écris à a.b@c.example.org ou +1 (640) 555-0953, carte 4111 1111 1111 1111 et 10.0.0.255\nkey = \"a6f1e07c93bd5248fe0b7d6a3c915e84027bd9cf\" !"
    row = find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    spans = {s.kind: text[s.start : s.end] for s in [*row[0].base, *row[0].added]}
    assert spans == {
        "email": "a.b@c.example.org", "phone": "+1 (640) 555-0953", "card": "4111 1111 1111 1111",
        "ip": "10.0.0.255", "secret": "a6f1e07c93bd5248fe0b7d6a3c915e84027bd9cf",
    }
    assert (row[1].base, row[1].added) == ([], [])


def test_accounts_and_contacts_are_added(spark):
    # Made-up account, card and phone numbers; the card number has a wrong check digit.
    text = "IBAN DE12500105170648489890 at the bank\nTel: 020 7946 0123\ncard 4556 7375 8689 9856 expires"
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, text[s.start : s.end]) for s in row.added] == [
        ("account", "DE12500105170648489890"), ("contact", "020 7946 0123"), ("account", "4556 7375 8689 9856"),
    ]


def test_every_line_of_a_list_gives_its_item(spark):
    # Made-up phone and account numbers.
    lines = ["Tel: 020 7946 0311", "Tel: 020 7946 0312", "020 7946 0313", "020 7946 0314", "account 7719203344058126", "7719203344058127"]
    text = "\n".join(lines)
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = [text[s.start : s.end] for s in row.added]
    assert found == [re.search("[0-9 ]+$", line)[0].strip() for line in lines]


def test_patterns_match_plain_regular_expressions():
    draw = random.Random(11)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and checks(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]

    def checks(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    found = Counter()
    for letters, n in [("a@.-", 3000), ("0123.", 3000), ("12345678 -", 3000), ("+123456789 (", 3000), ("aB0.@+ -5\n", 3000), ("0123456789", 9000)]:
        for _ in range(n):
            text = "".join(draw.choices(letters, k=draw.randint(1, 40)))
            want = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
            assert pattern_spans(text) == sorted(want), text
            found.update(k for _, k, _ in want)
    assert min(found[k] for k in range(4)) > 30


def test_decoder_finds_the_best_labels():
    crf = ShapeCRF()
    draw = np.random.default_rng(2)
    crf.own, crf.before, crf.pairs = (draw.normal(size=w.shape) for w in (crf.own, crf.before, crf.pairs))
    shapes = [b"a", b"Aaaa", b"000-0000", b"0" * 16, b"aaa@aaa", b"x=", b"a0" * 12]
    lines = [[shapes[i] for i in draw.integers(0, len(shapes), size)] for size in (1, 5, 2, 5, 3)]

    def score(line: list[bytes], labels: tuple[int, ...]) -> float:
        features = [np.array(shape_features(shape)) for shape in line]
        own = sum(x @ crf.own[:, k] - OUTSIDE_MARGIN * (k > 0) for x, k in zip(features, labels))
        before = sum(x @ crf.before[:, k] for x, k in zip(features, labels[1:]))
        return own + before + sum(crf.pairs[a, b] for a, b in zip(labels, labels[1:]))

    for line, got in zip(lines, Decoder(crf).labels(lines)):
        best = max(itertools.product(range(4), repeat=len(line)), key=lambda labels: score(line, labels))
        assert tuple(got.tolist()) == best


def test_main_text_of_pages(spark):
    for page in LABELLED_PAGES:
        assert "-" not in re.findall(r"(?:^| )([+-])(?=[A-Z])", main_text(page))
    # A made-up page with unseen names, an entity and a comment section.
    page = (
        "<html><title>x</title><div class='topmenu'><a>Home</a></div><div class='story'><p>Salt &amp; bread\n were "
        "scarce that year.</p><p>It <b>rain</b>ed.</p></div><section id='comments'><p>So true, every word.</p></section>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", "<nav><a>Only a menu</a></nav>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["Salt & bread were scarce that year. It rained.", "", ""]


def test_stray_quotes_leave_no_markup():
    page = """<article><p title=don't>The river rose in the night.</p><a href="x"">By morning</a> the lower road
        was gone.<p data-x = '>' class="a>b">Nobody was hurt.</p></article>"""
    assert main_text(page) == "The river rose in the night. By morning the lower road was gone. Nobody was hurt."


def test_minimum_cut_matches_all_labellings():
    draw = random.Random(4)
    for _ in range(200):
        n = draw.randint(1, 8)
        gain = [draw.randint(-9, 9) + 0.5 for _ in range(n)]
        edges = [(a, b, draw.randint(1, 6)) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(content: tuple[bool, ...]) -> float:
            missed = sum(abs(g) for g, keep in zip(gain, content) if keep != (g > 0))
            return missed + sum(c for a, b, c in edges if content[a] != content[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(tuple(minimum_cut(gain, edges))) == pytest.approx(least)


@pytest.mark.parametrize("item", ["<p>A line of text, number {}.</p><p><a>Link {}</a></p>", "<li>Item {}, read by many."])
def test_long_pages_take_time_in_proportion(item):
    page = "<article>" + "".join(item.format(i, i) for i in range(20_000)) + "</article>"
    start = time.monotonic()
    assert "19999" in main_text(page)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize(
    "tag",
    [
        '<svg-icon name="x"></svg-icon>', "<title-bar></title-bar>", "<select-menu>", '<svg class="a>b" />', "<math/>",
        "<svg><path/></svg>", "<svg >hidden</svg>",
    ],
)
def test_text_after_icons_and_custom_elements_stays(tag):
    page = f"<article><p>The river rose in the night.</p>{tag}<p>By morning the lower road was gone.</p></article>"
    assert main_text(page) == "The river rose in the night. By morning the lower road was gone."
