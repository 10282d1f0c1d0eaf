"""The corpus pipeline over the small sample: every stage keeps the columns, works on what was left, and has its effect."""

from __future__ import annotations

import re

import corpus_pipeline
from popsift.llm.documents import read_documents


def test_stages_follow_each_other(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "fresh_path", lambda spark, name: f"file://{tmp_path}/{name}")
    tokens = corpus_pipeline.run(spark, small_dir)
    docs = read_documents(spark, small_dir)
    rows = [docs.collect()]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage = spark.read.parquet(f"{tmp_path}/corpus/{name}")
        assert stage.columns == docs.columns
        rows.append(stage.collect())
    texts, good, distinct, clean, mixed = [{r.doc_id: r.text for r in stage} for stage in rows]
    assert len(texts) > len(good) > len(distinct) >= len(clean) > 0
    assert good.items() <= texts.items() and distinct.items() <= good.items() and clean.items() <= distinct.items()

    words = [" ".join(re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())) for t in distinct.values()]
    assert len({w for w in words if w}) == len([w for w in words if w])
    items = [" ".join(r.text.lower().split()) for r in read_documents(spark, small_dir, "benchmark").collect()]
    assert not any(len(i.split()) >= 5 and f" {i} " in f" {' '.join((t or '').lower().split())} " for i in items for t in clean.values())
    assert {r.doc_id for r in tokens.collect()} <= set(mixed)
    assert tokens.count() == len(rows[-1])
