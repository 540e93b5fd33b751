"""The pipeline on a few documents made for the test, credentials included."""

import corpus_pipeline


def test_stages_in_order(spark, tmp_path):
    plain = lambda k: " ".join(f"{c}{k}word{i}" for i, c in enumerate("abcdefghijklmnopqrstuvwxyz"))
    passage = " ".join(f"bench{i}" for i in range(12))
    texts = {1: plain(1), 2: plain(1) + " more", 3: plain(2) + " " + passage, 4: plain(3) + " password=abcd1234efgh", 5: "%%% ### " * 30, 6: None}
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    rows += [(100 + i, plain(100 + i), "en", "s", 9) for i in range(20)] + [(200 + i, f"%%{i} ## $${i} " * 30, "en", "s", 9) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(100 + i, 1, 0) for i in range(20)] + [(200 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left.append({r.doc_id: r.text for r in docs.collect() if r.doc_id < 100})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert [sorted(x) for x in left] == [[1, 2, 3, 4, 6], [1, 3, 4, 6], [1, 4, 6], [1, 4, 6]]
    assert left[-1][4] == plain(3) + " [secret]"
    empty = corpus_pipeline.keep_first_copies(spark, docs.limit(0), str(tmp_path))
    assert empty.count() == 0 and empty.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 4, 6, *range(100, 120)}


def test_a_batch_read_twice_stays_once(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    batch = [(1, text(1), 1), (2, text(2), 2), (3, text(2) + " end", 3), (None, text(3), 4), (None, text(1), 5), (4, None, 6), (None, None, 7)]
    docs = spark.createDataFrame(batch + batch, "doc_id long, text string, _id int").repartition(3)
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, text(1)), (2, text(2)), (0, text(3)), (4, ""), (0, "")])
