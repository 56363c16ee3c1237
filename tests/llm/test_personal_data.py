"""Personal data: strict formats against plain patterns, learned spans on made-up texts."""

from __future__ import annotations

import random
import re

from minecart.llm import personal_data
from minecart.llm.personal_data import KINDS

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind: int, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in found.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(1)
    texts = ["", "a@b.c@d.e", "@x.y", "1.2.3.4.5.6.7.8", "+1 2", "😀 +49 30 1234567", "4111 1111-1111 1111", "1.2.3.256", "a@b..c"]
    texts += ["".join(rng.choices("0123456789..- +()@aZ_\n", k=rng.randint(1, 60))) for _ in range(20_000)]
    for text in texts:
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m.group()))
        assert personal_data.strict_spans(text) == expected, text


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "@", "+1 ", "1.", "1-", "a@b", ".1.2.3"):
        personal_data.strict_spans(piece * 300_000)
        list(personal_data.proposals(piece * 300_000))


def digits(rng, n):
    return "".join(rng.choices("0123456789", k=n))


def with_check_digit(rng):
    body = digits(rng, 15)
    return next(body + d for d in "0123456789" if valid(2, body + d))


def test_learned_spans_and_redaction(spark):
    """Numbers that fail a check or run into each other are found, and clean texts are left alone."""
    rng = random.Random(2)
    kinds = [lambda: f"joe{digits(rng, 2)}@mail.example.com", lambda: "10.20.30.%d" % rng.randint(1, 255),
             lambda: with_check_digit(rng), lambda: f"+1 ({digits(rng, 3)}) 555-{digits(rng, 4)}",
             lambda: "id9f" + digits(rng, 10) + "c", lambda: "in 2021 we sold 350 of 1200"]
    rows = [(i, f"some words here {kinds[i % 6]()} and more words", None) for i in range(1200)]
    wrong = "4111111111111112"
    odd = [(5000, f"pay {wrong} now", "x"), (5001, f"two {wrong} {wrong[::-1]} end", "x"), (5002, "nothing 12 to 3 see", "x"),
           (5003, None, None), (5004, "", None), (None, f"pay {wrong} now", "x"), (None, f"pay {wrong} now", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, Kind string")
    got = [r for r in personal_data.redact_documents(docs).collect()]
    assert len(got) == len(rows + odd) and all(r.Kind == "x" for r in got if r.doc_id is None)
    text = {r.doc_id: r.text for r in got}
    assert text[5000] == text[None] == "pay [card] now" and text[5001] == "two [card] [card] end"
    assert text[5002] == "nothing 12 to 3 see" and text[5003] is None and text[5004] == ""
    for i, original, _ in rows:
        expected = f"some words here [{KINDS[i % 6]}] and more words" if i % 6 < 4 else original
        assert text[i] == expected


def test_trees_learn_from_every_text(spark, monkeypatch):
    """Many made-up addresses: none is left out of the examples, but for the quarter that is held out."""
    seen, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: seen.append(rows.count()) or fit(self, rows))
    docs = spark.range(25_000).selectExpr("id as doc_id", "concat('write to joe', id, '@mail.example.com') as text")
    personal_data.fit_span_model(docs)
    learned = docs.filter("pmod(xxhash64(text), 4) > 0 and text like '%@%'").count()
    assert learned > 18_000 and seen[0] >= learned


def test_without_examples(spark, scratch_dir):
    spark.createDataFrame([(1, "call 5551234 now"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/a/documents.parquet")
    rows = personal_data.personal_data_report(spark, f"{scratch_dir}/a").collect()
    assert sorted((r.doc_id, r.n_phone, r.spans) for r in rows) == [(1, 0, ""), (2, 0, "")]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/b/documents.parquet")
    assert personal_data.personal_data_report(spark, f"{scratch_dir}/b").collect() == []
