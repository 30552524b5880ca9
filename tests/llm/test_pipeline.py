"""Every stage of the corpus pipeline on its own input, on documents made up for the test."""

import shutil
from collections import Counter

import pytest
from brute import prose

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="module")
def folder(sf001, tmp_path_factory):
    """Labelled documents for the quality rules."""
    path = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels"):
        shutil.copyfile(f"{sf001}/{name}.parquet", path / f"{name}.parquet")
    return str(path)


def _docs(spark, texts, lang=None):
    """Documents with an extra column, ids from 1, and sources in turn."""
    rows = [(i, t, lang, None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "kept") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_stages_keep_columns_and_pass_empty_tables(spark, folder):
    docs = _docs(spark, [prose(1, 150)]).limit(0)
    for _, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() == 0
    assert pipeline.training_sequences(spark, docs, folder).count() == 0


def test_good_documents(spark, folder):
    texts = [prose(1, 150), None, "", "too short", prose(1, 20) + " " + prose(1, 20), prose(1, 150)]
    kept = pipeline.good_documents(spark, _docs(spark, texts), folder)
    assert _texts(kept) == {1: texts[0], 6: texts[5]}
    assert kept.where("row = 'kept'").count() == 2


def test_distinct_documents(spark, folder):
    base = prose(2, 200)
    near = base.split()
    near[100] = "changed"
    docs = _docs(spark, [base, " ".join(near), prose(3, 200), base, "", None])
    docs = docs.unionByName(docs.where("doc_id in (1, 3)"))
    kept = pipeline.distinct_documents(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6]


def test_documents_without_repeats(spark, folder):
    passage = prose(4, 60)
    texts = [f"{prose(5, 30)} {passage}", f"{prose(6, 30)}\n{passage} {prose(7, 30)}", passage, prose(8, 80), None]
    kept = pipeline.documents_without_repeats(spark, _docs(spark, texts), folder)
    expected = {1: texts[0], 2: f"{prose(6, 30)} {prose(7, 30)}", 4: texts[3]}
    assert _texts(kept) == expected
    assert {r.doc_id: r.n_chars for r in kept.collect()} == {i: len(t) for i, t in expected.items()}


def test_mixed_sources(spark, folder):
    docs = _docs(spark, [prose(i, 50) for i in range(40)])
    mixed = pipeline.mixed_sources(spark, docs, folder)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and max(copies.values()) == 2
    assert 55 <= sum(copies.values()) <= 65  # 150% of all words
    assert Counter(r.doc_id for r in pipeline.mixed_sources(spark, docs.repartition(5), folder).collect()) == copies


def test_all_stages_in_turn(spark, folder):
    sequences = pipeline.run(spark, folder)
    used = sequences.selectExpr("sequence_id", "offset", "length").collect()
    filled = Counter()
    for r in used:
        filled[r.sequence_id] += r.length
    assert filled and max(filled.values()) <= 4096
    assert sequences.where("doc_id is null").count() == 0
