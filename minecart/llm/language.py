"""Identify languages by string kernels.

Two texts are as alike as the share of character n-grams of several lengths
that both hold (a blended-spectrum presence kernel).  Kernel values against a
few landmark texts stand for a text (Nyström), and ridge regression of one
language against the rest is fitted on them.  As every step after the presence
of n-grams is linear, the fitted model is one matrix: a batch of texts is
scored by a single product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.llm.expressions import read_table

#: Labelled texts used for training, at most, per language; chosen by a hash of their id.
MAX_SAMPLES = 300
#: Landmark texts per language, the first of its samples.
LANDMARKS = 24
#: Lengths of the n-grams.
LENGTHS = (1, 2, 3, 4)
RIDGE = 1e-2
#: N-grams are told apart by so many bits of a hash.
BITS = 20
#: Texts scored by one matrix product.
BATCH = 64
UNKNOWN = "und"


def gram_slots(text: str | None) -> np.ndarray:
    """Hash slots of all n-grams of a whole text, letters in lower case, between two spaces."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    slots, mixed = [], np.zeros_like(codes)
    for n in range(1, max(LENGTHS) + 1):
        tail = codes[n - 1:]
        if not len(tail):
            break
        mixed = (mixed[:len(tail)] + tail + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        if n in LENGTHS:
            slots.append(((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(slots)


@dataclass(frozen=True)
class LanguageModel:
    """``columns`` maps a slot to a row of ``weights`` (n-gram, language), or to -1."""

    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def presence(self, texts) -> np.ndarray:
        """One row per text: the landmarks' n-grams it holds, scaled to length 1."""
        x = np.zeros((len(texts), len(self.weights)), np.float32)
        for row, text in zip(x, texts):
            held = self.columns[gram_slots(text)]
            row[held[held >= 0]] = 1
        return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 without a letter."""
        names, scores = [], []
        for i in range(0, len(texts), BATCH):
            part = texts[i:i + BATCH]
            margins = self.presence(part) @ self.weights
            for text, row in zip(part, margins):
                lettered = self.languages and any(map(str.isalpha, text or ""))
                best = int(row.argmax()) if lettered else -1
                names.append(self.languages[best] if lettered else UNKNOWN)
                scores.append(float(np.clip((row[best] + 1) / 2, 0, 1)) if lettered else 0.0)
        return names, np.array(scores)


def train(samples: list[tuple[str, str]]) -> LanguageModel:
    """Fit on (text, language) samples."""
    languages = sorted({lang for _, lang in samples})
    landmarks = [t for lang in languages for t in [t for t, x in samples if x == lang][:LANDMARKS]]
    slots = np.unique(np.concatenate([gram_slots(t) for t in landmarks])) if landmarks else np.zeros(0, np.int64)
    columns = np.full(1 << BITS, -1, np.int32)
    columns[slots] = np.arange(len(slots))
    blank = LanguageModel(languages, columns, np.zeros((len(slots), len(languages)), np.float32))
    if not landmarks:
        return blank
    marks = blank.presence(landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-8 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    gram, moment = np.zeros((kept.sum(), kept.sum())), np.zeros((kept.sum(), len(languages)))
    for i in range(0, len(samples), BATCH):
        part = samples[i:i + BATCH]
        x = blank.presence([t for t, _ in part]) @ marks.T @ whiten
        y = np.array([[1.0 if lang == other else -1.0 for other in languages] for _, lang in part])
        gram += x.T @ x
        moment += x.T @ y
    fitted = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), moment)
    return LanguageModel(languages, columns, (marks.T @ (whiten @ fitted)).astype(np.float32))


def language(text: Column, model: Broadcast) -> Column:
    """Struct (lang, score) of a text column."""
    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.value.predict(list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    return identified(text)


def train_from_documents(docs: DataFrame, max_samples: int = MAX_SAMPLES) -> LanguageModel:
    """Fit on documents with a text and a language, at most ``max_samples`` of each language."""
    first = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (docs.filter("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
              .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= max_samples)
              .select("doc_id", "place"))
    rows = docs.join(F.broadcast(chosen), "doc_id").select("place", "lang", "text").collect()
    return train([(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["place"], r["lang"] or "", r["text"] or ""))
                  if r["text"] is not None and r["lang"] is not None])


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: (doc_id, held_out, lang_pred, score).

    One document in five, by the CRC of its id, is held out of training.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = spark.sparkContext.broadcast(train_from_documents(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
