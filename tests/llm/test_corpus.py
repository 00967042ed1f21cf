"""Stages of the training corpus on documents with odd ids."""

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]


def test_near_duplicates_go_and_texts_with_odd_ids_stay(spark, documents):
    first, second, third, fourth = (" ".join(WORDS[i:i + 90]) for i in range(0, 400, 100))
    docs = documents((1, first), (1, second), (None, third), (None, fourth), (None, first), (2, f"{second} more"), (3, third), (3, third),
                     (4, ""), (5, None))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, first), (1, second), (3, third), (None, fourth), (4, ""), (5, None)], key=str)


def test_leaks_go_and_other_texts_of_their_id_stay(spark, documents, tmp_path):
    item = "Which card of the old set sold best in May? The golden dragon."
    clean = " ".join(WORDS)
    spark.createDataFrame([(5, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents((1, item), (1, clean), (None, item), (None, clean))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, clean), (None, clean)], key=str)
