"""The corpus pipeline keeps clean documents once and packs them."""

import corpus_pipeline as pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_dir):
    prose = [" ".join(f"the house{i}{d} of my{i}{d} friend{i}{d} is near{i} a river{d}{i}." for i in range(40)) for d in range(5)]
    rows = [*enumerate(prose), (10, prose[0]), (11, "too short"), (12, None), (13, prose[1] + " ends")]
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    kept = docs
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tmp_dir)
        assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(5))
    assert {r.doc_id for r in pipeline.run(spark, tmp_dir).collect()} == set(range(5))


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_dir):
    """Made-up rows with repeated and missing ids."""
    a, b, c, d = (" ".join(f"{x}{i} river{i}{x}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (2, b), (3, b), (3, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in pipeline.deduplicate(spark, docs, tmp_dir).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d)]
