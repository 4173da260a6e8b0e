"""The corpus pipeline from documents to tokens, on small documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from pydoc_data.topics import topics

import pytest

import corpus_pipeline
from lakemask.llm import text

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, _n int"


WORDS = sorted(set(re.findall(r"\b[a-z]{3,}\b", topics["objects"])))


def _prose(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(120))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t), "mine", 3) for i, t, lang, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    """Clean documents, near and exact copies, a secret, and rows without text, id, language or source."""
    clean = [(i, _prose(i), ["en", None][i % 2], "abc"[i % 3]) for i in range(12)]
    copies = [(20, clean[0][1], "en", "a"), (21, clean[1][1] + " again", "en", None), clean[2]]
    secret = [(30, f"{_prose(30)} password=hunter22 {_prose(31)}", "en", "b")]  # an invented password
    return clean + copies + secret + [(40, None, "en", "a"), (41, "", None, None), (42, "too short", "en", "a"), (None, _prose(43), "en", "a")]


def test_stages_keep_columns_and_clean_documents(spark, rows):
    docs = _documents(spark, rows)
    schema, left = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = text.staged(stage(spark, docs, ""), name)
        assert docs.columns == schema.names and [f.dataType for f in docs.schema] == [f.dataType for f in schema]
        left[name] = docs.collect()
    ids = {name: Counter(r.doc_id for r in found) for name, found in left.items()}
    assert ids["quality"] == Counter(r[0] for r in rows if r[0] not in (40, 41, 42))
    assert ids["near_dedup"] == Counter([*range(12), 30, None])
    assert ids["secrets"] == ids["near_dedup"]
    masked = next(r for r in left["secrets"] if r.doc_id == 30)
    assert masked.text == f"{_prose(30)} [secret] {_prose(31)}" and masked.n_chars == len(masked.text)
    assert set(ids["mix"]) <= set(ids["secrets"]) and max(ids["mix"].values()) <= 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.count() == docs.count()


@pytest.mark.parametrize("kept", [0, None])
def test_run(spark, rows, tmp_path, kept):
    _documents(spark, rows[:kept]).write.parquet(f"{tmp_path}/documents.parquet")
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() > 0) == (kept is None)
