"""Shared passages of documents and test items, against a search word by word.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lakemask.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, items string, window string, passages string"


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text: str | None, items: list[tuple], width: int = 10) -> tuple:
    words, hit, of = _words(text), set(), set()
    for item, item_text in items:
        w = _words(item_text)
        length = min(width, len(w))
        windows = {tuple(w[i:i + length]) for i in range(len(w) - length + 1)} if w else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                of |= {str(item)} if item is not None else set()
    return len(words), len(hit), len(of), hashlib.sha256(",".join(sorted(of)).encode()).hexdigest(), bool(hit)


def _prose(draw: random.Random, n: int) -> str:
    return draw.choice(" \n") + "".join(draw.choice(["Ab", "b", "É", "c9", "中", "dé"]) + draw.choice([" ", ", ", "-", "\n", "\x7f"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(4)
    items = [(i, _prose(draw, n)) for i, n in enumerate([30, 12, 10, 9, 25, 40])]
    items += [items[0], (None, _prose(draw, 15)), (20, None), (21, ""), (22, "...")]
    texts = [None, "", " . ", "x" * 70_000, items[2][1].upper(), items[3][1], items[7][1]]
    for i in range(60):
        passage = _words(draw.choice(items)[1])
        at = draw.randrange(max(len(passage) - 8, 1))
        texts.append(_prose(draw, draw.randrange(40)) + " / ".join(passage[at:at + draw.randint(5, 20)]) + _prose(draw, draw.randrange(30)))
    texts += [texts[-1], _prose(draw, 30_000) + items[1][1] + _prose(draw, 70_000)]
    folder = str(tmp_path_factory.mktemp("passages"))
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[4], None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def test_every_shared_window_is_found(spark, corpus):
    folder, rows, items = corpus
    found = decontamination.document_contamination(spark, folder).collect()
    expected = [(r[0], *_expected(r[1], items)) for r in rows]
    assert sum(e[-1] for e in expected) > 20
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_a_large_benchmark_is_searched_in_parts(spark, corpus):
    folder, _, _ = corpus
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = decontamination.passages(documents, benchmark)
    parts = decontamination.passages(documents, benchmark, part=30)
    assert whole.columns == documents.columns  # the clashing column is replaced
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_passages_are_cut_out_and_nothing_else(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Keep this, é! ONE {item[4:].replace(' ', '; ')}. And this.", "Nothing to cut: one two three.", None, item, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    cut = {r.doc_id: r.text for r in decontamination.decontaminated(documents, benchmark).collect()}
    assert cut == {0: "Keep this, é! . And this.", 1: texts[1], 2: None, 3: "", 4: ""}
    left = decontamination.decontaminated(documents, benchmark, whole=True)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4] and left.columns == documents.columns


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.passages(documents, nothing).first().passages.asDict() == {"n_words": 3, "hits": [], "items": []}
    assert decontamination.passages(documents.limit(0), nothing).count() == 0
