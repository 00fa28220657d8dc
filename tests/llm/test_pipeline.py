"""The corpus pipeline from end to end."""

import os

import corpus_pipeline
from odd_rows import odd_documents

from popstats.llm.common import stored


def test_run_on_a_stored_folder(spark):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    got.sort(key=lambda r: r["start"])
    assert len(got) > 50
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(got, got[1:]))


def test_stages_take_odd_and_empty_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns, name
            docs = stored(stage(spark, docs, root), name)
        assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
