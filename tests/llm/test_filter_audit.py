"""The filter audit against a plain loop over orders and documents.  All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from minecart.llm import filter_audit


def fails(text: str, smaller: set[str]) -> set[str]:
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": bool(set("#$%&*|") & set(text)), "E": text in smaller}
    return {f for f, bad in found.items() if bad}


def looped(rows, labels) -> dict:
    failed, seen = {}, set()
    for i, _, text in sorted(rows):
        failed[i] = fails(text or "", seen)
        seen.add(text or "")
    out = {}
    for part in {lang or "" for _, lang, _ in rows}:
        own = [i for i, lang, _ in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                redundant = sum(f in failed[i] for i in own) - len(gone)
                left -= gone
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(failed[i] == {f} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for f in "ABCDE":
            keys = [k for k in out if k[0] == part and k[1][k[2] - 1] == f]
            total = sum(out[k][1] for k in keys)
            for k in keys:
                out[k].append(total)
    return out


def test_audit_equals_a_loop(spark, scratch_dir):
    rng = random.Random(4)
    texts = [None, "", "x", "😀 A", " \t\n"]
    for _ in range(150):
        words = [rng.choice("abcdefgh") * rng.randint(1, 30 if rng.random() < 0.8 else 2) for _ in range(rng.choice([20, 130]))]
        text = rng.choice([" ", "\n", " \t"]).join(words)
        texts.append(rng.choice([str, str, str.upper, lambda t: t + " #1"])(text))
    texts += rng.choices(texts, k=60) + ["word " * 200_000]
    rows = [(i * 3 % 1009, rng.choice(["en", "de", None]), t) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in rows if rng.random() < 0.6}
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch_dir}/labels.parquet")
    got = filter_audit.filter_report(spark, scratch_dir).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == looped(rows, labels)
    assert len(got) == 3 * 600


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "t"), (1, "a", "t"), (None, "a", "t"), (2, "b", "t"), (3, "b", "w " * 100)]
    ids, failing = filter_audit.store_failing_ids(spark.createDataFrame(rows, "doc_id long, part string, text string"))
    assert sorted(map(tuple, ids.collect())) == [(1, "a"), (2, "b"), (3, "b")]
    assert {f: {r.doc_id for r in t.collect()} for f, t in failing.items()} == {"A": {1, 2}, "B": {3}, "C": set(), "D": set(), "E": {2}}


def test_no_documents(spark):
    ids, failing = filter_audit.store_failing_ids(spark.createDataFrame([], "doc_id long, part string, text string"))
    assert filter_audit.audit_orders(ids.withColumns({"good": F.lit(True), "toxic": F.lit(True)}), failing).collect() == []
