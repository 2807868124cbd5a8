"""The stages from raw documents to token files, each on what the stage before it kept."""

from collections import Counter

import corpus_pipeline
from mrrlake.llm.contamination import contained_items
from mrrlake.sources.storage import materialize


def test_stages_keep_whole_documents_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = documents.columns, Counter(tuple(r) for r in documents.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = materialize(stage(spark, documents, folder), "stage")
        rows = Counter(tuple(r) for r in documents.collect())
        assert documents.columns == columns and rows and set(rows) <= set(kept), name
        if name != "source mixing":
            assert rows.total() < kept.total() and max(rows.values()) == 1, name
        if name == "benchmark decontamination":
            found = contained_items(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
            assert found.filter("n_hit > 0").isEmpty()
        kept = rows
    tokens = corpus_pipeline.STAGES[-1][1](spark, documents, folder).orderBy("start").collect()
    assert Counter(r["doc_id"] for r in tokens) == Counter(r[columns.index("doc_id")] for r in kept.elements())
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(tokens, tokens[1:]))
