"""All stages from documents to packed sequences. The documents are made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from ledgerline.llm import packing


def test_bad_documents_and_copies_go_and_the_rest_is_packed(spark, tmp_path):
    words = random.Random(9)
    vocabulary = ["".join(words.choices("abcdefghilmnoprstu", k=words.randint(2, 9))) for _ in range(3000)]
    good = {i: " ".join(words.choices(vocabulary, k=words.randint(60, 300))) for i in range(60)}
    texts = good | {100 + i: good[i] for i in range(5)} | {200: "too short", 201: "again and again and again " * 30, 202: None, 203: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}").select("doc_id", "start", "length", "doc_tokens", "sequence_id", "ids").collect()
    assert {p["doc_id"] for p in pieces} <= good.keys() and len({p["doc_id"] for p in pieces}) > 30
    assert sum(p["length"] for p in pieces) == sum(p["doc_tokens"] for p in pieces if p["start"] == 0)
    tokenizer = packing.default_tokenizer()
    for p in pieces:
        whole = [*tokenizer.encode(good[p["doc_id"]]).tolist(), packing.END]
        assert np.frombuffer(p["ids"], "<u4").tolist() == whole[p["start"] : p["start"] + p["length"]]
