"""The corpus pipeline on a small sample table: what each stage may and may not do."""

import corpus_pipeline
from rookery.llm.common import DOCUMENT_COLUMNS, table
from rookery.session import written


def test_stages_follow_one_another(spark, sf001):
    docs = table(spark, sf001, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "exact copies", "near copies", "secrets", "packing"]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = {r.doc_id for r in docs.select("doc_id").collect()}, written(stage(spark, docs, sf001), "tested_stage")
        after = docs.collect()
        assert after and {r.doc_id for r in after} <= before
        if name == "packing":
            assert {r.doc_id for r in after} == before and all(len(r.ids) == r.length for r in after)
            continue
        assert docs.columns == DOCUMENT_COLUMNS and len({r.doc_id for r in after}) == len(after)
        if name == "secrets":
            assert {r.doc_id for r in after} == before and all(r.n_chars == len(r.text) for r in after if r.text is not None)
        else:
            assert all(r.text == texts[r.doc_id] for r in after)
        if name == "exact copies":
            assert len({" ".join((r.text or "").split()) for r in after}) == len(after)
