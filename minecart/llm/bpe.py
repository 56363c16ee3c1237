"""Byte-pair encoding by a deterministic automaton.

The automaton reads tokens.  It starts with one state and a loop for every
base symbol, so it accepts every way to spell a word.  Each merge (a, b) -> ab,
in order, applies a gadget: wherever a path a, b exists, an arc ab is added
beside it, and the state after a loses its arc b.  What is left accepts exactly
one token sequence per word, the one that applying the merges would give.

Every token leads to one state, so states are named by tokens.  The state of
ab starts as a copy of b's state; only the arcs that later merges cut are
stored, with the merge's number, and all other arcs follow from those.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minecart.llm.expressions import read_table

#: File of the tokenizer in the tokenizer folder.
TOKENIZER = "word_bpe_49k.json"
#: Words and arcs remembered by a task.
MEMORY = 200_000
#: Rows of an Arrow batch that are Python objects at one time.
SLICE = 256
#: Tokens of a word that are found side by side with other words', and words that aren't worth it.
WIDTH, FEW = 24, 16

# Text of which the normalizer changes nothing but white space and case.
_LATIN = re.compile(r"[\t-\r\x20-\x7E\xA1-\xFF]*").fullmatch


def _byte_symbols() -> dict[int, int]:
    """Byte-level vocabularies write a byte that Latin-1 can print as itself, and the others from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_SYMBOLS = _byte_symbols()


class _Arcs(dict):
    """Whether the finished automaton has an arc, by state (-1 is the start) and token; found when first asked for."""

    def __init__(self, automaton: BpeAutomaton):
        super().__init__()
        self._automaton = automaton

    def __missing__(self, key: int) -> bool:
        state, token = key >> 32, key & 0xFFFFFFFF
        self[key] = found = state < 0 or self._automaton.has_arc(state, token)
        return found


class BpeAutomaton:
    """Encoder and decoder of one tokenizer file with a BPE model."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.labels = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t for t, i in self.special.items()}
        # Only the normalizer is used, so the library needs no vocabulary.
        self._rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "post_processor": None, "model": model | {
            "vocab": {}, "merges": [], "unk_token": None}}))
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                 ) if self.special else None
        # The normalizer turns all other white space into spaces.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern = pattern.replace(r"\s", r" \t-\r")
        self._find_words = regex.compile(pattern).findall
        # For Latin-1 text, letters and numbers are short lists that the plainer engine finds faster.
        for kind in "LN":
            pattern = pattern.replace(rf"\p{{{kind}}}", "".join(c for c in map(chr, range(256)) if category(c)[0] == kind))
        self._find_latin_words = re.compile(pattern).findall
        self._compile(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self._words: dict[str, bytes] = {}

    def _compile(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        size = max(vocab.values()) + 1
        self._born = [0] * size
        self._left, self._right = [-1] * size, [-1] * size
        self._end = len(merges)
        self._cut: list[dict[int, int]] = [{} for _ in range(size)]
        self._arcs = _Arcs(self)
        made = {a + b for a, b in merges}
        tokens = {t: i for t, i in vocab.items() if t not in made}
        for k, (a, b) in enumerate(merges, 1):
            left, right, both = vocab.get(a), vocab.get(b), vocab.get(a + b)
            if a not in tokens or b not in tokens or a + b in tokens or not self._has(left, k - 1, right):
                continue  # no path a, b is left: the merge never applies
            self._born[both], self._left[both], self._right[both] = k, left, right
            self._cut[left][right] = k
            tokens[a + b] = both
        # Tokens that end a word, by spelling without the suffix.
        self._final = {t.removesuffix(self.suffix): i for t, i in tokens.items() if t.endswith(self.suffix)}
        # All beginnings of other tokens, with the longest token that each one starts with, and for every token the
        # longest one that it starts with itself.
        inner = {t: i for t, i in tokens.items() if not self.suffix or not t.endswith(self.suffix)}
        self._inner: dict[str, int] = {}
        self._length, self._shorter = array("i", [0]) * size, array("i", [-1]) * size
        for text, token in inner.items():
            self._length[token] = len(text)
            longest = -1
            for end in range(1, len(text) + 1):
                if (found := inner.get(text[:end])) is not None:
                    self._shorter[found] = longest
                    longest = found
                self._inner[text[:end]] = longest
        self._tabulate(inner)

    def _tabulate(self, inner: dict[str, int]) -> None:
        """Spell all tokens by transitions (node, byte) -> node, so that many words are read at once."""
        byte = {s: b for b, s in BYTE_SYMBOLS.items()}
        children: list[dict[int, int]] = [{}]
        tokens = {}
        for kind, spelled in enumerate((inner, self._final)):
            for text, token in spelled.items():
                node = 0
                for c in map(ord, text):
                    c = byte.get(c, c)
                    if c not in children[node]:
                        children[node][c] = len(children)
                        children.append({})
                    node = children[node][c]
                tokens[kind, node] = token
        self._token = np.full((2, len(children)), -1, np.int32)
        self._token[tuple(zip(*tokens))] = list(tokens.values())
        # Nodes without children share the last row.
        self._row = np.full(len(children), -1, np.int32)
        open_nodes = [n for n, c in enumerate(children) if c]
        self._row[open_nodes] = np.arange(len(open_nodes))
        self._next = np.full((len(open_nodes) + 1, 256), -1, np.int32)
        for row, node in enumerate(open_nodes):
            self._next[row, list(children[node])] = list(children[node].values())
        self._lengths, self._shorter_than = np.asarray(self._length), np.asarray(self._shorter)

    def _longest_tokens(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in joined words: the longest token there that ends before the word does, and the one that ends it."""
        inner, final = np.full((2, len(text)), -1, np.int32)
        place = np.arange(len(text))
        at, node = place, np.zeros(len(text), np.int32)
        while len(place):
            node = self._next[self._row[node], text[at]]
            at = at + 1
            found, last = node >= 0, at == ends[place]
            whole = found & last
            final[place[whole]] = self._token[1, node[whole]]
            on = found & ~last
            place, at, node = place[on], at[on], node[on]
            token = self._token[0, node]
            inner[place[token >= 0]] = token[token >= 0]
        return inner, final

    def _allowed(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        keys, places = np.unique(state.astype(np.int64) << 32 | token, return_inverse=True)
        return np.fromiter(map(self._arcs.__getitem__, keys.tolist()), bool, len(keys))[places]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of many words, as 32-bit numbers in bytes; each word takes one transition at a time, all side by side.

        The steps are those of ``encode_word``, which also finishes the few longest words.
        """
        if len(self._arcs) >= MEMORY:
            self._arcs.clear()
        spelled = [w.encode() for w in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(words))
        stops = np.cumsum(sizes)
        inner, final = self._longest_tokens(np.frombuffer(b"".join(spelled), np.uint8), np.repeat(stops, sizes))
        paths = np.full((len(words), WIDTH + 1), -1, np.int32)  # the first column is the start state
        done = np.zeros(len(words), np.int64)
        word, at, depth = np.arange(len(words)), stops - sizes, np.zeros(len(words), np.int64)
        token, fresh = np.full(len(words), -1, np.int32), np.ones(len(words), bool)
        while len(word) > FEW:
            state = paths[word, depth]
            last = np.where(fresh, final[at], -1)
            ended = last >= 0
            ended[ended] = self._allowed(state[ended], last[ended])
            paths[word[ended], depth[ended] + 1] = last[ended]
            done[word[ended]] = depth[ended] + 1
            token = np.where(fresh, inner[at], token)
            back = ~ended & (token < 0)
            taken = ~ended & ~back
            taken[taken] = self._allowed(state[taken], token[taken])
            shorter = self._shorter_than[np.where(back, state, token)]
            paths[word[taken], depth[taken] + 1] = token[taken]
            at = at + np.where(taken, self._lengths[token], 0) - np.where(back, self._lengths[state], 0)
            depth = depth + taken - back
            on = ~ended & (depth < WIDTH - 1)
            word, at, depth, token, fresh = word[on], at[on], depth[on], shorter[on], taken[on]
        return [paths[i, 1:n + 1].tobytes() if n else array("i", self.encode_word(words[i])).tobytes() for i, n in enumerate(done.tolist())]

    def _has(self, state: int, time: int, token: int) -> bool:
        """Whether the state after token ``state`` had an arc ``token`` once merge ``time`` was applied."""
        born, cut = self._born, self._cut
        while True:
            if cut[state].get(token, time + 1) <= time:
                return False
            if born[token] >= born[state]:
                if not born[token]:
                    return True
                time, token = born[token], self._left[token]  # the arc was added beside its left part's
            else:
                time, state = born[state] - 1, self._right[state]  # the state began as a copy

    def has_arc(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc ``token`` after token ``state``."""
        return self._has(state, self._end, token)

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one pre-split word: the only path through the automaton that spells it."""
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        final, inner, arcs = self._final.get, self._inner.get, self._arcs
        if len(arcs) >= MEMORY:
            arcs.clear()
        # Try the longest token first, and step back where the automaton has no arc.  Every beginning of a
        # word has one path too, so no place in it is reached twice.
        path: list[int] = []
        i, n, state = 0, len(word), -1
        while True:
            token = final(word[i:])
            if token is not None and arcs[state << 32 | token]:
                path.append(token)
                return path
            # Few tokens are shorter than three symbols, so the search for the longest one starts there.
            token, j = -1, min(i + 3, n - 1)
            while j > i and (token := inner(word[i:j], -1)) < 0:
                j -= 1
            while j > i and (j := j + 1) < n and (longer := inner(word[i:j])) is not None:
                token = longer
            while token < 0 or not arcs[state << 32 | token]:
                if token < 0:
                    token = path.pop()
                    i -= self._length[token]
                    state = path[-1] if path else -1
                token = self._shorter[token]
            path.append(token)
            i += self._length[token]
            state = token

    def _split_words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        words = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self.special:
                words.append(part)
            elif part:
                words += (self._find_latin_words(part.lower()) if _LATIN(part)
                          else self._find_words(self._rules.normalizer.normalize_str(part)))
        return words

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of whole texts as 32-bit numbers in bytes; null counts as empty."""
        split = [self._split_words(t or "") for t in texts]
        if len(self._words) >= MEMORY:
            self._words.clear()
        if not self._words:
            self._words |= {t: i.to_bytes(4, sys.byteorder) for t, i in self.special.items()}
        new = list(set().union(*split) - self._words.keys())
        self._words.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self._words.__getitem__, words)) for words in split]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null counts as empty."""
        return np.frombuffer(self.encode_all([text])[0], np.int32)

    def decode(self, ids) -> str:
        """The labels of a path's arcs, joined by spaces as the tokenizer has no decoder of its own."""
        return " ".join(map(self.labels.__getitem__, np.asarray(ids).tolist()))


@lru_cache(maxsize=2)
def _automaton(content: str) -> BpeAutomaton:
    return BpeAutomaton(content)


def load_tokenizer(spark: SparkSession, folder: str | None = None, name: str = TOKENIZER) -> Broadcast:
    """Send a tokenizer file (a few megabytes) to all executors; they compile it once per process.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Token ids of a text column as array<int>; null counts as empty."""
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        automaton = _automaton(tokenizer.value)
        ids, ends = bytearray(), array("i", [0])
        for start in range(0, len(texts), SLICE):
            for found in automaton.encode_all(texts.slice(start, SLICE).to_pylist()):
                ids += found
                ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(ids, np.int32)))

    return encoded(text)


def decode(ids: Column, tokenizer: Broadcast) -> Column:
    """The text that an array of token ids stands for; null stays null."""
    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        automaton = _automaton(tokenizer.value)
        parts = [pa.array([None if row.values is None else automaton.decode(row.values) for row in rows.slice(start, SLICE)],
                          pa.string()) for start in range(0, len(rows), SLICE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decoded(ids)


def tokenized_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The documents with their token ids in a column ``token_ids``."""
    tokenizer = load_tokenizer(docs.sparkSession, folder)
    return docs.withColumn("token_ids", encode(F.col("text"), tokenizer))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and decoded text.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256).
    """
    tokenizer = load_tokenizer(spark)
    ids = (read_table(spark, folder, "documents")
           .select("doc_id", encode(F.col("text"), tokenizer).alias("ids")))
    return (ids.withColumn("decoded", decode(F.col("ids"), tokenizer))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
