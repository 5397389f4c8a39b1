"""The corpus pipeline on the small tables, step by step. Planted texts are made up for the test."""

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_steps_keep_columns_and_their_decisions_hold(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text
    clean = "quiet rivers carry small wooden boats past seven old mills while children count the herons and wave at every captain"
    planted = [
        (-9, clean, "en", "s", 1), (-8, clean + "!", "en", "s", 1), (-7, clean.replace("seven", "eight hundred and two") + " " + leak, "en", "s", 1),
        (-6, "another calm text about gardens, with password = hunter2hunter2 written down next to the roses and the tall blue gate", "en", "s", 1),
    ]
    docs = docs.unionByName(spark.createDataFrame(planted, docs.schema))
    seen = {}
    for name, stage in pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids <= {r.doc_id for r in before.select("doc_id").collect()}
        if name != pipeline.STAGES[-1][0]:
            assert docs.schema == before.schema
            seen[name] = {r.doc_id: r.text for r in docs.where("doc_id < 0").collect()}
    assert set(seen["quality_rules"]) == {-9, -8, -7, -6}
    assert -9 in seen["near_duplicates"]
    assert set(seen["benchmark_leaks"]) >= {-9, -6} and -7 not in seen["benchmark_leaks"]
    assert "[SECRET]" in seen["secrets"][-6] and "hunter2" not in seen["secrets"][-6]
    assert docs.where("doc_id = -9").first().token_ids


def test_first_step_cuts_lines_that_a_host_repeats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    own = lambda i: " ".join(f"word{chr(97 + i)}{chr(97 + k)}" for k in range(20))
    texts = [f"{own(i)}\nSubscribe to our letter number {i}\n\nlast {own(i)[::-1]}" for i in range(25)]
    docs = spark.createDataFrame([(i, t, "en", "made-up host", len(t)) for i, t in enumerate(texts)], schema)
    stage = pipeline.STAGES[0][1]
    got = {r.doc_id: (r.text, r.n_chars) for r in stage(spark, docs, folder).collect()}
    want = [f"{own(i)}\n\nlast {own(i)[::-1]}" for i in range(25)]
    assert got == {i: (t, len(t)) for i, t in enumerate(want)}


def test_run_reads_the_whole_table(spark, data_root):
    assert pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 50
