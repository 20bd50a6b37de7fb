import corpus_pipeline


def test_stages_act_and_keep_columns(spark, tmp_path):
    # Made-up documents: a leak, a copy, a credential, and rows without a language.
    item = "seven silver ships sailed slowly south since sunday"
    prose = "the road by the river was closed again after heavy rain fell on the old bridge"
    rows = [(1, prose), (2, prose), (2, prose), (3, f"word {item} end of it"), (4, "my token=abcdefgh123 leaked here"),
            (5, None), (6, "12345 !!"), (None, "a document without any number of its own")]
    full = [(i, t, "en", "made-up", len(t or ""), "x") for i, t in rows]
    spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, ids string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left.append(sorted(str(r.doc_id) for r in docs.collect()))
    assert left == [["1", "2", "2", "3", "4", "None"], ["1", "3", "4", "None"], ["1", "4", "None"], ["1", "4", "None"]]
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 4, None} and out[4].text == "my <secret> leaked here" and len(out[1].ids) == 4 * out[1].n_tokens


def test_documents_without_any_label_are_kept(spark, make_docs):
    docs = make_docs([(1, "the road is open", None), (2, "ж", None), (3, None, None), (4, "12 !!", None), (5, "", None)])
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_tables_without_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
