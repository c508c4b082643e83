"""Stages of the corpus pipeline on made-up documents with null and repeated ids."""

import random

import corpus_pipeline


def stored(spark, path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_decisions_follow_rows_and_not_their_ids(spark, tmp_path):
    rnd = random.Random(2)
    say = lambda n: " ".join(f"w{rnd.randrange(900)}" for _ in range(n))
    item, copied, clean = say(30), say(150), [say(80) for _ in range(4)]
    benchmark = spark.createDataFrame([(1, item), (2, "w1")], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (None, f"{say(20)} {item}", "leak"), (None, clean[0], "clean"), (7, f"{item} {say(9)}", "leak"), (7, clean[1], "clean"),
        (8, copied, "copy"), (8, copied, "copy"), (None, copied + " end", "copy"), (9, None, "clean"), (9, "", "clean"),
        (10, clean[2] + " w1", "clean"),
    ]
    docs = stored(spark, tmp_path / "docs", rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.source for r in kept.collect()) == ["clean"] * 5 + ["copy"] + ["leak"] * 2
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.source for r in kept.collect()) == ["clean"] * 5 + ["copy"] * 3
