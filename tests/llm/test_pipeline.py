"""The corpus pipeline from raw documents to token ids.  The odd texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_become_a_clean_mix(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    text = "one two three four five six seven eight nine ten eleven twelve"
    odd = [text + " \x01 and password=hunter2222", text + " \x01 and password=hunter2222", None, "", "lone \x02 control", "word " * 50_000]
    rows = [(10**9 + i, t, None if i % 2 else "en", "odd", len(t or "")) for i, t in enumerate(odd)]
    more = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select(more.columns).unionByName(more).write.parquet(f"{scratch_dir}/documents.parquet")
    os.symlink(f"{sf0001}/labels.parquet", f"{scratch_dir}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    taken = Counter(r.doc_id for r in got)
    assert set(taken.values()) <= {1, 2} and len(taken) > 100
    assert not {10**9, 10**9 + 1} <= set(taken), "one of two equal texts stays"
    assert not any("hunter2222" in (r.text or "") for r in got)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids for r in got)


def test_no_documents(spark, sf0001, scratch_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
