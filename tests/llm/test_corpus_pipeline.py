from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, odd_documents, prose
from tests.llm.test_simhash import _fingerprint, _groups


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(10)
    clean = [prose(rng, rng.randrange(80, 500), 9000) for _ in range(120)]
    texts = clean + ODD_TEXTS + clean[:10] + [t.replace("w1", "w2", 1) for t in clean[10:30]]
    odd_documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch_dir}/{len(counts)}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        result = spark.read.parquet(path)
        assert result.columns == docs.columns, name
        docs = result
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[0] == 150 and counts[1] == 140
    assert counts[2] == len(set(_groups([_fingerprint(t) for t in clean + texts[-20:]])))
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.select("doc_id").distinct().count() == counts[3]


def test_empty_table(spark, scratch_dir):
    odd_documents(spark, ["a"]).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
