"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict formats (known endings, digit counts, check digits) find what can be
confirmed.  They miss numbers with a typo, or two that run into each other.  So
generous generators also propose every stretch that might be meant, many of
them overlapping, and boosted trees score them by format and surroundings.

The trees learn from the texts themselves: confirmed spans are examples, and
pieces of them, blends with their neighbours and digits within words are
counterexamples.  Stretches of the right form that only fail a check are left
out of the training, as they may be either.  A score counts from the lowest
threshold per kind that keeps held-out examples pure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from minecart.llm.expressions import read_table
from minecart.llm.secrets import span_list
from minecart.session import settled

KINDS = ["email", "ip", "card", "phone"]
#: Share of true examples that held-out candidates above a threshold must have.
PURITY = 0.95
TREES, DEPTH = 15, 4

# Strict formats.  Each matches in time proportional to the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Generous formats.
_HOST = re.compile(r"@[A-Za-z0-9.-]+")
_RUN = re.compile(r"[0-9]+")
_GAP = re.compile(r"[ ().\-/]{1,3}")
#: Runs of digits that one number may consist of, and its digits.
MOST_RUNS, DIGITS = 6, range(7, 20)
#: Words that announce personal data.
HINTS = re.compile(r"mail|contact|phone|tel|call|mobile|fax|card|visa|account|address|\bip\b", re.IGNORECASE)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _addresses(text: str, host: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of addresses whose part from the @ on matches ``host``."""
    last = 0
    for m in host.finditer(text):
        before = text[last:m.start()]
        start = last + len(before.rstrip(_LOCAL))
        if start < m.start():
            last = m.end()
            yield start, last


def strict_spans(text: str) -> list[Span]:
    """(start, kind, end) of the spans that pass all checks, sorted; spans of one kind don't overlap."""
    found = [(s, 0, e) for s, e in _addresses(text, _DOMAIN)] if "@" in text else []
    if not _RUN.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(len, _RUN.findall(m.group()))) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> Iterator[Span]:
    """(start, kind, end) of all stretches that might be meant as personal data; they overlap."""
    if "@" in text:
        yield from ((s, 0, e) for s, e in _addresses(text, _HOST))
    runs: list[tuple[int, int]] = []
    for m in _RUN.finditer(text):
        if runs and not _GAP.fullmatch(text, runs[-1][1], m.start()):
            runs.clear()
        runs = [*runs[1 - MOST_RUNS:], m.span()]
        digits = 0
        for i in range(len(runs) - 1, -1, -1):
            start, end = runs[i]
            digits += end - start
            if digits >= DIGITS.stop:
                break
            if digits in DIGITS:
                while start and text[start - 1] in "(+":
                    start -= 1
                yield start, 2, m.end()
                yield start, 3, m.end()


def _side(char: str) -> int:
    return 0 if not char or char.isspace() else 1 if char.isalpha() else 2 if char.isdigit() else 3


def features(text: str, span: Span) -> list[float]:
    """Format of a span and what is around it."""
    start, kind, end = span
    own = text[start:end]
    runs = [len(r) for r in _RUN.findall(own)] or [0]
    before, after = text[max(0, start - 24):start], text[end:end + 24]
    return [kind, len(own), sum(runs), len(runs), max(runs), runs[0], runs[-1], *(own.count(c) for c in ".- (/"),
            own[0] == "+", _side(before[-1:]), _side(after[:1]), sum(map(str.isdigit, before)), sum(map(str.isdigit, after)),
            HINTS.search(before) is not None]


def _covered(text: str, spans: list[Span]) -> bytearray:
    """A one for each character of a text that lies in a span."""
    marks = bytearray(len(text))
    for start, _, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def _label(text: str, span: Span, strict: set[Span], covered: bytearray) -> int | None:
    """1 for a confirmed span, 0 for a stretch that is none, None for one that may be."""
    start, kind, end = span
    within_word = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    if span in strict:
        return None if within_word else 1
    if within_word or covered.find(1, start, end) >= 0:
        return 0
    digits = sum(map(str.isdigit, text[start:end]))
    return 0 if kind == 2 and digits < 12 or kind == 3 and not 9 <= digits <= 15 else None


@F.pandas_udf(ArrayType(StructType().add("label", DoubleType()).add("features", ArrayType(DoubleType()))))
def _examples(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        strict = strict_spans(text)
        known, covered = set(strict), _covered(text, strict)
        labels = [(_label(text, span, known, covered), span) for span in proposals(text)]
        out.append([{"label": float(y), "features": [float(f) for f in features(text, span)]} for y, span in labels if y is not None])
    return pd.Series(out, dtype=object)


@dataclass
class SpanModel:
    """Boosted trees as arrays, a row for each tree, and the threshold of each kind."""

    #: Features and limits of inner nodes, level by level, and the weighted values of all leaves.
    tests: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    thresholds: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for tests, limits, leaves in zip(self.tests, self.limits, self.leaves):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), tests[node]] > limits[node])
            total += leaves[node - len(tests)]
        return 1 / (1 + np.exp(-2 * total))


def _as_arrays(model: GBTClassificationModel, thresholds: list[float]) -> SpanModel:
    """The fitted trees, filled up to full depth, so that tasks can score a batch without a join."""
    inner = 2 ** DEPTH - 1
    tests, limits = np.zeros((len(model.trees), inner), int), np.full((len(model.trees), inner), np.inf)
    leaves = np.zeros((len(model.trees), inner + 1))

    def fill(tree: int, place: int, node) -> None:
        split = node.subtreeDepth() > 0
        if place >= inner:
            leaves[tree, place - inner] = model.treeWeights[tree] * node.prediction()
            return
        if split:
            tests[tree, place], limits[tree, place] = node.split().featureIndex(), node.split().threshold()
        fill(tree, 2 * place + 1, node.leftChild() if split else node)
        fill(tree, 2 * place + 2, node.rightChild() if split else node)

    for i, tree in enumerate(model.trees):
        fill(i, 0, tree._call_java("rootNode"))
    return SpanModel(tests, limits, leaves, thresholds)


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel | None:
    """Train on all documents; None if they hold no example.

    A quarter of the texts is held out to find the thresholds.  Kinds without
    a held-out example get none, so only strict formats find them.
    """
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    examples = (rows.select(F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), F.explode(_examples("text")).alias("e"))
                .select("part", "e.label", array_to_vector("e.features").alias("features"))
                .transform(settled).coalesce(docs.sparkSession.sparkContext.defaultParallelism))
    train = examples.filter("part > 0")
    if train.filter("label = 1").isEmpty():
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, minInstancesPerNode=3, seed=7).fit(train)
    held = (model.transform(examples.filter("part = 0"))
            .select(vector_to_array("features")[0].cast("int").alias("kind"), F.round(vector_to_array("probability")[1], 3).alias("score"),
                    "label").groupBy("kind", "score").agg(F.sum("label").alias("true"), F.count("*").alias("all")).toPandas())
    thresholds = []
    for kind in range(len(KINDS)):
        own = held[held.kind == kind].sort_values("score", ascending=False)
        pure = own[(own["true"].cumsum() >= PURITY * own["all"].cumsum()) & (own["true"] > 0)]
        thresholds.append(float(pure.score.min()) - 0.0005 if len(pure) else 2.0)
    return _as_arrays(model, thresholds)


def _choose(texts: list[str], model: SpanModel | None) -> list[list[tuple[Span, float]]]:
    """Strict spans of each text with score 1, and the best proposals that overlap no other span."""
    found = [strict_spans(t) for t in texts]
    out = [[(s, 1.0) for s in spans] for spans in found]
    rows = [(i, span) for i, t in enumerate(texts) for span in proposals(t)] if model else []
    if rows:
        scores = model.score(np.array([features(texts[i], span) for i, span in rows], float))
        good = [(i, -p, s[0] - s[2], s) for (i, s), p in zip(rows, scores.tolist()) if p >= model.thresholds[s[1]]]
        taken: dict[int, bytearray] = {}
        for i, p, _, (start, kind, end) in sorted(good):
            if i not in taken:
                taken[i] = _covered(texts[i], found[i])
            if taken[i].find(1, start, end) < 0:
                taken[i][start:end] = b"\1" * (end - start)
                out[i].append(((start, kind, end), -p))
    return [sorted(spans) for spans in out]


def personal_spans(text: Column, model: SpanModel | None) -> Column:
    """Spans of a text as array of (start, kind, end, score), sorted by start; null has none.

    Positions are code points, the end exclusive.  Spans of strict formats have
    score 1 and may overlap spans of another kind.
    """
    @F.pandas_udf("array<struct<start:bigint,kind:string,end:bigint,score:double>>")
    def found(texts: pd.Series) -> pd.Series:
        chosen = _choose([t or "" for t in texts], model)
        return pd.Series([[{"start": s, "kind": KINDS[k], "end": e, "score": p} for (s, k, e), p in spans] for spans in chosen],
                         dtype=object)

    return found(text)


def redact_documents(docs: DataFrame, text: str = "text", mark: str = "[{}]") -> DataFrame:
    """The documents with personal data replaced by its kind in brackets; rows and other columns stay as they are."""
    model = fit_span_model(docs, text)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for value, spans in zip(texts, _choose([t or "" for t in texts], model)):
            parts, at = [], 0
            for (start, kind, end), _ in spans:
                if start >= at:
                    parts += [value[at:start], mark.format(KINDS[kind])]
                at = max(at, end)
            out.append("".join([*parts, value[at:]]) if parts else value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, redacted(F.col(text)))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts
    of the spans of strict formats, a digest of these spans and a list of all
    spans.  Null texts count as empty; every row has its own result, repeated
    or not.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_span_model(docs)).alias("found"))
    strict = F.filter("found", lambda s: s["score"] == 1)

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(span_list(strict), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))
