"""Stages of the corpus pipeline on small written tables."""

import corpus_pipeline


def written(spark, docs, path):
    docs.write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_pieces_keep_the_order_of_the_mixture(spark, tmp_path):
    texts = [(i, "word " * (1 + i * i % 97) * (20 if i > 50 else 1)) for i in range(90)]
    docs = written(spark, spark.createDataFrame(texts, "doc_id long, text string").repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"), tmp_path / "mixed")
    cut = written(spark, corpus_pipeline.tokenise(spark, docs, ""), tmp_path / "pieces")
    assert [(r.position, r.doc_id) for r in cut.orderBy("position").collect()] == [(i, i) for i in range(90)]
    assert [r.doc_id for r in corpus_pipeline.with_position(cut.drop("position")).orderBy("position").collect()] == list(range(90))


def test_decisions_hold_for_rows_without_an_id_of_their_own(spark, tmp_path):
    good, other = (" ".join(f"{letter}{i}" for i in range(80)) for letter in "vw")
    rows = [(None, "short", None), (1, "short", None), (1, good, None), (None, good, None), (None, good, None), (2, other, None), (2, other, None)]
    docs = written(spark, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), tmp_path / "raw")
    kept = written(spark, corpus_pipeline.drop_low_quality(spark, docs, ""), tmp_path / "kept")
    assert sorted(r.text for r in kept.collect()) == [good] * 3 + [other] * 2
    assert sorted((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, kept, "").collect()) == [(1, good), (2, other)]
