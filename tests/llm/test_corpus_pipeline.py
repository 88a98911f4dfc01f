"""The corpus pipeline: what each stage keeps, and that its stages fit together."""

from __future__ import annotations

import random

import corpus_pipeline

from tests.llm.test_corpus_operators import sentence


def test_stages_drop_copies_and_pack_the_rest(spark, scratch_dir):
    rng = random.Random(1)
    texts = [sentence(rng, 60) for _ in range(40)]
    texts += [texts[0], texts[0] + "\n", texts[1], None, "", "123"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{scratch_dir}/{number}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        found = spark.read.parquet(path)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns
        docs = found
        kept[name] = {r.doc_id for r in found.select("doc_id").collect()}
    assert kept["language ID"] == set(range(43))
    assert kept["exact dedup"] == set(range(1, 40)) | {41}
    assert kept["near dedup"] == kept["exact dedup"]
    assert kept["packing"] == kept["source mix"] <= kept["near dedup"]
