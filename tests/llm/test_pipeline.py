import corpus_pipeline


def test_near_copies_at_four_fifths_go(spark):
    words = [f"w{k}" for k in range(104)]
    # 100 shingles of five words each, of which the last 11 differ: similarity 89 / 111.
    near = [*words[:93], *(f"x{k}" for k in range(11))]
    far = [*words[:80], *(f"y{k}" for k in range(24))]
    rows = [(k, " ".join(text)) for k, text in enumerate((words, near, far))]
    kept = corpus_pipeline.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_the_whole_pipeline_on_odd_and_empty_tables(spark, odd, empty, tmp_path):
    prose = [(100 + k, " ".join(f"word{k}x{j}" for j in range(60)) + ".", "en", f"s{k % 3}", 1) for k in range(12)]
    docs = odd.select("doc_id", "text", "lang", "source", "n_chars")
    for name, rows in (("odd", docs.union(spark.createDataFrame([*prose, prose[0]], docs.schema))), ("empty", docs.limit(0))):
        folder = str(tmp_path / name)
        rows.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        packed = corpus_pipeline.run(spark, folder)
        found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
        assert found <= {r[0] for r in prose} and bool(found) == (name == "odd")


def test_scarce_documents_are_repeated(spark):
    rows = [(k, "x" * 400, "en", "news" if k < 20 else "crawl", 400) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.source_mix(spark, docs, "")
    counts = mixed.groupBy("source", "doc_id").count().groupBy("source").max("count").collect()
    assert mixed.columns == docs.columns and dict(map(tuple, counts))["news"] > 1
