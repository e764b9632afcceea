"""The whole pipeline on a small table with junk, copies, benchmark text and nulls."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, docs, tmp_path):
    rng = random.Random(3)
    common = "the of and to in is that it for was".split()
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(200))
    item = " ".join(f"exam{i}" for i in range(30))
    clean = [prose() for _ in range(12)]
    rows = [(i, t, "big" if i < 9 else "small") for i, t in enumerate(clean)]
    rows += [(20, clean[0]), (21, clean[1] + " end"), (22, prose() + " " + item), (23, "$$$ " * 50), (24, None), (0, clean[0], "big"), (None, None)]
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert set(got) == set(range(12))
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs([]).columns


def test_empty_table(spark, docs, tmp_path):
    docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
