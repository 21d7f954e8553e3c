"""The near-copy stage on rows whose ids are shared, repeated or missing."""

from __future__ import annotations

import corpus_pipeline


def test_no_text_is_lost_and_no_copy_stays(spark):
    first, second = (" ".join(f"{name}{k}" for k in range(60)) for name in ("alpha", "beta"))
    rows = [(1, first), (2, first + " more"), (2, second), (3, second), (3, second), (None, first), (None, "a text of its own"), (4, None)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, number int")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 4 and sum(t in (first, first + " more") for t in texts) == 1
    assert {second, "a text of its own", None} < set(texts)
