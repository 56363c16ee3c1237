"""Tell toxic from ordinary text by how well two dictionaries compress it.

Groups of toxic and of ordinary texts each become a zstandard dictionary.  What
most toxic groups compress better than any ordinary one recurs in
toxic text and only there; it makes up the final toxic dictionary.  A text is cut
into windows of one word, and a window that the toxic dictionary compresses to
clearly fewer bytes than the ordinary one speaks for toxicity.  A calibrated
curve turns the number of such windows into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.llm.expressions import read_table

#: Labelled texts used for training, at most, of each label; chosen by a hash of their id.
MAX_SAMPLES = 4_000
#: Groups of texts of each label that vote on a window, and bytes of a group's dictionary.
GROUPS, GROUP_BYTES = 8, 65_536
#: Bytes of the final dictionaries, at most.
ORDINARY_BYTES, TOXIC_BYTES = 131_072, 16_384
#: Share of the toxic groups that must compress a window better than every
#: ordinary group does, and toxic texts that must hold it.
MIN_VOTES, MIN_TEXTS = 0.5, 3
#: Bytes the toxic dictionary must save before a window counts: weakly or strongly.
WEAK, STRONG = 3, 5
# Every window and dictionary ends in capitals, which no window holds.  They give
# each compressed block the same fixed cost and let even a window's last bytes match.
FRAME = b"ABCDEFGHIJKLMNOP"
#: Windows remembered by a task, so that frequent words are compressed once.
MEMORY = 300_000


def windows(text: str | None) -> list[bytes]:
    """The windows of a text: its words, ASCII letters in lower case, between spaces."""
    return [b" %b " % w for w in (text or "").encode("utf-8", "replace").lower().split()]


def _sample(texts: list[list[bytes]], size: int) -> bytes:
    """Windows spread evenly over the texts, as many as fit into a dictionary of ``size`` bytes."""
    parts = [w for text in texts for w in text]
    return b"".join(parts[::1 + sum(map(len, parts)) // size])[:size]


def _lengths(dictionary: bytes) -> Callable[[bytes], int]:
    """The function that gives a window's compressed length under a dictionary."""
    known = zstandard.ZstdCompressionDict(dictionary + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=0, write_checksum=0, write_dict_id=0)
    known.precompute_compress(compression_params=plain)
    compress = zstandard.ZstdCompressor(dict_data=known, compression_params=plain).compress
    return lambda window: len(compress(FRAME + window + FRAME))


def _typical(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> list[bytes]:
    """Windows that toxic texts share and ordinary ones lack, the most frequent last."""
    groups = min(GROUPS, len(toxic))
    total = Counter(w for text in toxic for w in set(text))
    shared = [w for w, n in total.items() if n >= min(MIN_TEXTS, len(toxic))]
    plain = [_lengths(_sample(ordinary[g::GROUPS], GROUP_BYTES)) for g in range(GROUPS)]
    least = {w: min(length(w) for length in plain) for w in shared}
    votes: Counter = Counter()
    for g in range(groups):
        length = _lengths(_sample(toxic[g::groups], GROUP_BYTES))
        votes.update(w for w in shared if length(w) < least[w])
    found = [w for w in shared if votes[w] >= MIN_VOTES * groups]
    return sorted(found, key=lambda w: (total[w], w))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibrated curve over a text's evidence."""

    ordinary: bytes
    toxic: bytes
    curve: tuple[float, ...]

    def evidence(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: 1 and the logs of its numbers of weakly and of strongly toxic windows."""
        ordinary, toxic = _lengths(self.ordinary), _lengths(self.toxic)
        saved: dict[bytes, int] = {}
        rows = []
        for text in texts:
            weak = strong = 0
            for w in windows(text):
                d = saved.get(w)
                if d is None:
                    if len(saved) >= MEMORY:
                        saved.clear()
                    d = saved[w] = ordinary(w) - toxic(w)
                weak += d >= WEAK
                strong += d >= STRONG
            rows.append((1.0, np.log1p(weak), np.log1p(strong)))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of the toxic label, 0 to 1; null and empty texts get that of a text without evidence."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ np.array(self.curve), -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 1e-2 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return tuple(w)


def train(samples: list[tuple[str | None, int]]) -> ToxicityModel:
    """Fit on (text, label) samples, label 1 being toxic.  Without any of one label, all texts are ordinary.

    Of each label, three of four samples build the dictionaries and the rest
    calibrate the curve, which so sees words that the dictionaries may lack.
    """
    toxic, ordinary = ([text for text, y in samples if y == label] for label in (1, 0))
    known = [[windows(text) for i, text in enumerate(texts) if i % 4 != 3] for texts in (toxic, ordinary)]
    typical = _typical(*known) if toxic and ordinary else []
    model = ToxicityModel(_sample(known[1], ORDINARY_BYTES), b"".join(typical)[-TOXIC_BYTES:], (-30.0, 0.0, 0.0))
    rest = [(text, label) for texts, label in ((toxic, 1.0), (ordinary, 0.0)) for text in texts[3::4]]
    labels = np.array([y for _, y in rest])
    if not typical or len(set(labels)) < 2:
        return model
    return ToxicityModel(model.ordinary, model.toxic, _fit_curve(model.evidence([t for t, _ in rest]), labels))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity score of a text column."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return scored(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC of its id."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def train_from_labels(docs: DataFrame, labels: DataFrame, max_samples: int = MAX_SAMPLES) -> ToxicityModel:
    """Fit on labelled documents that are not held out, at most ``max_samples`` of each label."""
    usable = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .withColumn("draw", F.xxhash64("doc_id")))
    chosen = [usable.filter(F.col("toxic") == y).orderBy("draw", "doc_id").limit(max_samples) for y in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("draw", "doc_id", "text", "toxic").collect())
    return train([(r["text"], r["toxic"]) for r in sorted(rows, key=lambda r: (r["draw"], r["doc_id"], r["text"] or ""))])


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that don't score as toxic, with all their columns."""
    return docs.filter(toxicity(F.col("text"), train_from_labels(docs, labels)) < 0.5)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_from_labels(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
