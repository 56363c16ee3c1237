"""Find credentials in texts through a trigram index.

From each rule's regular expression a Boolean query over trigrams is derived:
every text that the rule can match holds them.  The index lists, for each
trigram some query names, the documents that hold it; intersecting those
postings leaves candidates, and only there the expression itself runs.  A rule
that no trigram is mandatory for scans every text.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.llm.expressions import let, read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_chars=6),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    Rule("hex", r"[0-9a-f]{24,}", min_chars=24),
)
# Credentials with a fixed form of their own: code-hosting and chat tokens,
# signed web tokens and headers of private keys.
MORE_RULES = (
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES

#: Alternatives followed through a pattern before it is cut there.
MAX_STRINGS = 64

# A query is a list of clauses that must all hold.  A clause is a set of
# alternatives, and an alternative a set of trigrams that occur together.
Query = list[frozenset[frozenset[str]]]


def _clause(strings: set[str]) -> Query:
    options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    if not all(options):
        return []
    return [frozenset(o for o in options if not any(other < o for other in options))]


def _strings(op, arg) -> set[str] | None:
    """All lower-case strings that one parsed element matches, if they are few."""
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN:
        out: set[str] = set()
        for kind, value in arg:
            if kind is ops.LITERAL:
                out.add(chr(value).lower())
            elif kind is ops.RANGE and value[1] - value[0] < 8:
                out |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
            else:
                return None
        return out if len(out) <= 8 else None
    if op is ops.SUBPATTERN:
        return _sequence_strings(arg[3])
    if op is ops.BRANCH:
        parts = [_sequence_strings(p) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and arg[1] == 1:
        inner = _sequence_strings(arg[2])
        return inner if inner is None or arg[0] == 1 else inner | {""}
    return None


def _sequence_strings(items) -> set[str] | None:
    run = {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more is None or len(run) * len(more) > MAX_STRINGS:
            return None
        run = {a + b for a in run for b in more}
    return run


def _query(items) -> Query:
    run, query = {""}, []
    for op, arg in items:
        more = _strings(op, arg)
        if more is not None and len(run) * len(more) <= MAX_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        query += _clause(run)
        run = {""}
        if op is ops.SUBPATTERN:
            query += _query(arg[3])
        elif op is ops.MAX_REPEAT and arg[0] >= 1:
            query += _query(arg[2])
    return query + _clause(run)


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` holds; empty if none is mandatory."""
    return _query(regex_parser.parse(pattern))


def postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, key) for every listed trigram a text holds, by its index."""
    lower = docs.select(key, F.lower(text).alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)]))
    return lower.select(key, F.explode(held).alias("trigram"))


def candidates(index: DataFrame, key: str, trigrams: list[str], queries: dict[str, Query]) -> DataFrame:
    """Keys whose postings satisfy a query: (key, kinds).

    Postings meet by key as bit sets, 60 trigrams to a number, so a key's rows
    are combined before they are shuffled.
    """
    place = {t: divmod(i, 60) for i, t in enumerate(trigrams)}
    sets = range((len(trigrams) + 59) // 60)
    merged = index.groupBy(key).agg(*[
        F.bit_or(F.when(F.floor(F.col("trigram") / 60) == s, F.expr("shiftleft(1L, trigram % 60)"))
                 .otherwise(F.lit(0).cast("long"))).alias(f"set{s}") for s in sets])

    def together(option: frozenset[str]) -> Column:
        masks = {s: sum(1 << place[t][1] for t in option if place[t][0] == s) for s in sets}
        return reduce(Column.__and__, [F.col(f"set{s}").bitwiseAND(F.lit(m).cast("long")) == m
                                       for s, m in masks.items() if m])

    def holds(query: Query) -> Column:
        return reduce(Column.__and__, [reduce(Column.__or__, map(together, clause)) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return merged.select(key, kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule in a text: the pieces between matches and the matches add up to positions."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")

    def located(found: Column) -> Column:
        pieces = F.split(text, rule.pattern, -1)
        ends = let(pieces, lambda p: F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1), F.array(F.lit(0).cast("long")),
            lambda at, i: F.array_append(at, F.element_at(at, -1) + F.length(F.get(p, i)) + F.length(F.get(found, i)))))
        groups = F.regexp_extract_all(text, pattern, F.lit(rule.group))
        rows = let(ends, lambda e: let(groups, lambda g: F.transform(found, lambda m, i: F.struct(
            (F.get(e, i + 1) - F.length(m)).alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"),
            F.get(e, i + 1).alias("end"), F.length(F.get(g, i)).alias("chars")))))
        kept = F.filter(rows, lambda r: r["chars"] >= rule.min_chars)
        return F.transform(kept, lambda r: F.struct(r["start"], r["rank"], r["kind"], r["end"]))

    return F.when(F.rlike(text, pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), located)).otherwise(none)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find all secrets of every text.

    Returns (doc, secrets): the struct ``doc`` is the input row, and
    ``secrets`` an array of (start, rank, kind, end) sorted by start, then by
    the rules' order.  Positions are code points, the end exclusive; matches
    of one rule don't overlap.  Null texts have none.  Rows with a repeated or
    null key are searched like any other: a key only says where to look.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    if queries:
        trigrams = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
        found = candidates(postings(rows, "key", "body", trigrams), "key", trigrams, queries)
        rows = rows.join(found, "key", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    spans = [F.when(F.array_contains("kinds", r.kind), _spans(F.col("body"), r, i))
             .otherwise(F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>"))
             if r.kind in queries else _spans(F.col("body"), r, i) for i, r in enumerate(rules)]
    return rows.select("doc", F.array_sort(F.concat(*spans)).alias("secrets"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(gap, F.lit(mark))))
                        .otherwise(state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""),
                        F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets blacked out; rows and columns are those of the input, n_chars is renewed."""
    clean = find_secrets(docs).withColumn("clean", redacted(F.col("doc.text"), F.col("secrets")))
    renewed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[renewed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of
    the base kinds, a digest of their spans and the spans of all kinds.
    """
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(F.filter("secrets", _of_kind(r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc.doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
