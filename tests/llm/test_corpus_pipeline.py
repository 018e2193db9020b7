"""Stages of the corpus pipeline on small tables with odd rows and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import bpe, decontamination, quality, toxicity, vector_search

SCHEMA = "items string, doc_id long, text string, spans int, toxic string, p_junk string, ids string, n_words string, _id int, rest int"
LONG = " ".join(f"word{i}" for i in range(20_000))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark made up for the test."""
    base = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 2 == 0), int(i % 2)) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    phrase = " ".join(f"known{i}" for i in range(12))
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


@pytest.fixture(scope="module")
def docs(spark):
    # All texts and the address are made up for the test.
    rows = [(i, f"{'vile nasty rotten' if i % 2 else 'kind gentle pleasant'} text about matter{i} and thing{i * 7}") for i in range(100, 160)]
    copy = "the same calm words stand here again and again for everyone"
    rows += [(1, copy), (2, copy), (3, "one id on three rows"), (3, "one id on three rows"), (3, "one id on three rows")]
    rows += [(4, "see " + " ".join(f"known{i}" for i in range(12))), (5, "write to someone@example.org now"), (6, None), (7, ""), (8, LONG), (None, "without an id")]
    return spark.createDataFrame([("i", d, t, 1, "t", "p", "x", "n", 2, 3) for d, t in rows], SCHEMA).repartition(3).cache()


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stages_keep_clean_rows_and_all_columns(spark, folder, docs):
    now = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    for name, found in now.items():
        assert found.columns[: len(docs.columns)] == docs.columns, name
        rest = found.select("items", "spans", "toxic", "p_junk", "ids", "n_words", "_id", "rest").distinct().collect()
        assert [tuple(r) for r in rest] == [("i", 1, "t", "p", "x", "n", 2, 3)], name

    ids = {name: sorted(r.doc_id or 0 for r in found.collect()) for name, found in now.items()}
    every = sorted(r.doc_id or 0 for r in docs.collect())
    assert {i for i in ids["toxicity"] if i >= 100} == set(range(100, 160, 2))
    assert {6, 7} <= set(ids["toxicity"])
    assert ids["near duplicates"] == [i for k, i in enumerate(every) if i != 2 and i not in every[:k]]
    assert ids["decontamination"] == [i for i in every if i != 4]
    assert ids["personal data"] == ids["tokens"] == every
    changed = now["personal data"].select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).collect()
    assert [tuple(r) for r in changed] == [(5, "write to [email] now")]
    tokens = {r.doc_id: r.ids_ for r in now["tokens"].collect()}
    assert (tokens[6], tokens[7]) == ([], [])
    vocabulary = bpe.vocabulary(bpe.read_vocabulary())
    assert b"".join(vocabulary.tokens[i] for i in tokens[8]).decode() == LONG


def test_near_duplicates_are_dropped_without_shuffling_texts(spark, folder, docs, monkeypatch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(corpus_pipeline, "SENT_IDS", 0)
        assert plain(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == plain(found)
    finally:
        spark.conf.set(limit, before)


def test_stages_take_an_empty_table(spark, folder, docs):
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.where("false"), folder)
        assert found.columns[: len(docs.columns)] == docs.columns, name
        assert found.count() == 0, name


def test_personal_data_stage_keeps_the_length_true(spark, folder):
    # The address is made up for the test.
    docs = spark.createDataFrame([(1, "a@example.org", 13)], "doc_id long, text string, n_chars long")
    assert plain(corpus_pipeline.redact_personal_data(spark, docs, folder)) == [(1, "[email]", 7)]


def test_classifiers_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1, 0), (None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    for own in (labels, labels.where("false")):
        for table in (docs, docs.where("false")):
            n = table.count()
            assert [r.score for r in quality.quality_report(table, own).collect()] == [0.0] * n
            assert [(r.p_junk, r.p_toxic, r.toxic) for r in toxicity.toxicity_report(table, own).collect()] == [(0.0, 0.0, False)] * n


def test_search_counts_repeated_rows_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(10, [10.0, 1.0]), (29, [29.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") == 10).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(k + 1, 29 - k) for k in range(10)]
    assert vector_search.nearest(table.where("false"), F.col("vec_id") == 10).count() == 0


def test_no_benchmark_marks_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.contamination_report(docs, items).collect()] == [0]
    assert decontamination.contamination_report(docs.where("false"), items).count() == 0


def test_whole_pipeline_on_stored_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    before = spark.read.parquet(f"{folder}/documents.parquet")
    assert found.columns == [*before.columns, "ids"]
    assert 0 < found.count() < before.count()
    assert found.where("n_chars <> char_length(text)").count() == 0
