"""Stages of the corpus pipeline on small documents with odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made up for the tests.
ITEM = " ".join(f"question{k}" for k in range(12))
INSULT = "you awful garbage people"


@pytest.fixture()
def tables(spark, scratch_dir):
    """Tables whose documents have nulls in every column, repeated rows and columns that operators use themselves."""
    texts = [(i, f"plain text number {i} about topic{i} and more of topic{i}\nA line that all of them share", "a")
             for i in range(40)]
    texts += [(100 + i, f"{INSULT} number {i}", "b") for i in range(15)]
    texts += [(200, f"before {ITEM} after " + " ".join(f"rest{k}" for k in range(20)), None), (201, ITEM, "a"),
              (202, None, "a"), (203, "", None), (204, "long " * 50_000 + "end", "b"),
              (205, "seen twice, word for word", "a"), (205, "seen twice, word for word", "a"),
              (None, "a text without any number", "b")]
    docs = spark.createDataFrame(
        [(i, t, None, s, len(t or ""), "own", i) for i, t, s in texts],
        "doc_id long, text string, lang string, source string, n_chars long, items string, lost long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 0.5, int(i >= 100)) for i in [*range(40), *range(100, 115)]] + [(202, None, None)],
                          "doc_id long, quality double, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string") \
        .write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def _ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = _ids(docs)
    clean = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert _ids(clean) == Counter({i: n for i, n in before.items() if i is None or not 100 <= i < 115})

    lines = corpus_pipeline.drop_repeated_lines(spark, docs, tables)
    texts = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert _ids(lines) == before and "share" in texts[0] and "share" not in texts[39]

    single = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert [_ids(single)[i] for i in (205, None, 202, 203)] == [2, 1, 1, 0]

    unspoilt = corpus_pipeline.drop_benchmark_passages(spark, docs, tables)
    texts = {r["doc_id"]: r["text"] for r in unspoilt.collect()}
    assert _ids(unspoilt) == before - Counter([201]) and "question" not in texts[200] and "rest19" in texts[200]

    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    assert not _ids(mixed) - before and mixed.filter("copies < 1 or copies > 3").isEmpty()
    for kept in (clean, lines, single, unspoilt):
        assert kept.columns == docs.columns and kept.filter("items <> 'own' or not (lost <=> doc_id)").isEmpty()


@pytest.mark.parametrize("toxic", [[], [None, None], [1, 1, 1], [0, 0]])
def test_one_sided_labels_drop_nothing(spark, tables, scratch_dir, toxic):
    folder = f"{scratch_dir}/one-sided"
    spark.createDataFrame([(i, 0.5, t) for i, t in enumerate(toxic)], "doc_id long, quality double, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert _ids(corpus_pipeline.drop_toxic(spark, docs, folder)) == _ids(docs)


def test_pipeline_runs_on_odd_and_empty_tables(spark, tables, scratch_dir):
    result = corpus_pipeline.run(spark, tables)
    assert result.columns[-1] == "copies" and 0 < result.count() < 50
    assert result.filter(F.col("text").contains("question3") | F.col("text").contains("awful")).isEmpty()
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
