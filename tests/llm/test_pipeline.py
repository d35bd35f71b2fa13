import importlib.util
import os
from pathlib import Path

import pytest


@pytest.fixture(scope="module")
def pipeline():
    path = Path(__file__).parents[2] / "corpus_pipeline.py"
    spec = importlib.util.spec_from_file_location("corpus_pipeline", path)
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_each_stage_acts_on_what_the_one_before_kept(spark, documents, tmp_dir, pipeline):
    """The credential and the passages are made up for this test."""
    def prose(topic, n=40):
        return " ".join(f"{topic}{i}" for i in range(n))

    secret = "AKIA" + "Q3" * 8
    texts = ["too short", prose("a"), prose("a") + " end", prose("b") + " " + prose("test", 12), prose("c") + f" key {secret}",
             prose("d"), None, prose("e") + " ###" * 30]
    taken = ["n", "_id", "_key", "_row", "row", "secrets", "n_words", "n_hit", "failures", "key"]  # names that the stages use too
    docs = documents([*texts, (5, texts[5])]).selectExpr("*", *[f"'own' AS {name}" for name in taken])
    docs.write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame([(1, prose("test", 12))], "item_id bigint, text string").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    left = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir).cache()
        left.append(sorted(r.doc_id for r in docs.collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *taken]
        assert docs.where(" OR ".join(f"{name} IS DISTINCT FROM 'own'" for name in taken)).count() == 0
    assert left == [[1, 2, 3, 4, 5, 5], [1, 3, 4, 5], [1, 4, 5], [1, 4, 5]]
    masked = {r.doc_id: r for r in docs.collect()}
    assert secret not in masked[4].text and masked[1].text == texts[1]
    assert all(r.n_chars == len(r.text) for r in masked.values())
    packed = pipeline.run(spark, tmp_dir).collect()
    assert sorted(r.doc_id for r in packed) == [1, 4, 5] and len({r.sequence_id for r in packed}) == 1
