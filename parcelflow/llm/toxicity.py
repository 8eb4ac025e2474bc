"""Classify toxic text by how well two compression dictionaries fit it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

# Labelled documents to learn from, drawn by a hash of their id. Half give the dictionaries, half
# set the thresholds. Longer documents are left out of the sample, so its size is bounded.
SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 20_000
# Windows of ordinary text from which the common part of the dictionaries is trained; more don't improve it.
SAMPLE_WINDOWS = 30_000
WINDOW = 128
LEVEL = 7
ORDINARY_BYTES = 30_000
# A word part is typical of toxic text if it occurs in this many different contexts per toxic
# document, and at most a twentieth as many per ordinary one.
SHARE, EXCESS = 0.03, 20
# Words are counted in this many slices by their first byte, which bounds the memory of counting.
SLICES = 4
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries of ordinary and toxic text, the weights that turn gains into a score, and the scores of
    labelled clean texts that gave no dictionary, in ascending order."""

    ordinary: bytes
    toxic: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    clean: np.ndarray

    def cut(self, loss: float) -> float:
        """The score from which a text is rejected if a share ``loss`` of clean texts may be lost with them."""
        return float(np.quantile(self.clean, 1 - loss)) + 1e-9 if len(self.clean) else 1.0

    def score(self, features: np.ndarray) -> np.ndarray:
        inputs = np.column_stack([np.ones(len(features)), (features - self.center) / self.scale])
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))


def compressors(*contents: bytes) -> list[zstandard.ZstdCompressor]:
    """A compressor for each dictionary content."""
    out = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False,
                                            write_dict_id=False))
    return out


def windows(text: str) -> list[bytes]:
    """A lower-cased text cut into windows of ``WINDOW`` bytes; a short rest joins the last one."""
    data = text.lower().encode()
    starts = range(0, max(len(data) - WINDOW // 2, 1), WINDOW)
    return [data[i:i + WINDOW] for i in starts[:-1]] + [data[starts[-1]:]]


def gains(text: str | None, pair: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """What the toxic dictionary saves over the ordinary one, in bytes, on some features: the most
    in a window, the mean, the mean of savings alone, and shares and counts of clear savings."""
    ordinary, toxic = pair
    saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text or "")], float)
    return np.array([saved.max(), saved.mean(), np.maximum(saved, 0).mean(), (saved >= 3).mean(), (saved >= 5).mean(),
                     (saved >= 8).mean(), np.log1p((saved >= 5).sum()), np.log1p((saved >= 8).sum())])


def _contexts(texts: list[str], among: set[bytes] | None = None, part: int | None = None) -> Counter[bytes]:
    """In how many contexts, told apart by the word before, each part of a word occurs. Parts are the
    word with the spaces around it and its beginnings of six bytes or more. Copies of one text give
    one context, however many there are. ``part`` takes one slice of all words only."""
    seen, found = set(), Counter()
    for text in texts:
        words = WORD.findall(text.lower().encode())
        for before, w in zip([b"", *words], words):
            if part is not None and w[0] % SLICES != part:
                continue
            word = b" " + w + b" "
            parts = [p for p in (word, *(word[:n] for n in range(6, len(word)))) if among is None or p in among]
            context = hash((before, w))  # the words themselves would take several times the memory
            if parts and context not in seen:
                seen.add(context)
                found.update(parts)
    return found


def _toxic_parts(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Word parts typical of toxic texts, rarest first. Of parts that begin alike, the longest that
    is nearly as frequent stays, so a whole word is kept but endings of an inflected one are not."""
    least = max(5.0, SHARE * len(toxic))
    seen = {p: n for i in range(SLICES) for p, n in _contexts(toxic, part=i).items() if n >= least}
    usual = Counter()
    for i in range(SLICES):
        usual += _contexts(ordinary, set(seen), i)
    typical = {p for p, n in seen.items() if n * len(ordinary) > EXCESS * (usual[p] + 0.5) * len(toxic)}
    best = {p for p in typical
            if not any(len(q) > len(p) and q.startswith(p) and seen[q] >= 0.8 * seen[p] for q in typical)}
    return sorted((p for p in best if not any(q != p and p.startswith(q) for q in best)), key=lambda p: (seen[p], p))


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularized logistic regression, by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.5 * np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (labels - p) - 0.5 * weights)
    return weights


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit a model on labelled texts: even positions give the dictionaries, odd ones the weights.

    Both dictionaries hold what a dictionary trained on ordinary text holds; the toxic one adds the
    word parts typical of toxic texts, nearest to the window and so cheapest to refer to.
    """
    even = list(zip(texts, labels))[::2]
    toxic, ordinary = ([t for t, y in even if y == label] for label in (1, 0))
    samples = list(islice((w for t in ordinary for w in windows(t)), SAMPLE_WINDOWS))
    try:
        common = zstandard.train_dictionary(32_768, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform samples: take the texts themselves
        common = b"".join(samples) or b" " * 8
    common = common[-ORDINARY_BYTES:].rjust(8)
    typical = common + b"".join(_toxic_parts(toxic, ordinary))
    odd, answers = texts[1::2] or [""], np.array(labels[1::2] or [0], float)
    pair = compressors(common, typical)
    features = np.array([gains(t, pair) for t in odd])
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    weights = _logistic(np.column_stack([np.ones(len(features)), (features - center) / scale]), answers)
    model = ToxicityModel(common, typical, center, scale, weights, np.zeros(0))
    return replace(model, clean=np.sort(model.score(features[answers == 0])) if texts[1::2] else np.zeros(0))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on the documents of at most ``rows`` labelled keys that are no longer than ``SAMPLE_CHARS``.

    Rows without a text or a label of 0 or 1 are no examples. Without any example, every text gets
    the same score.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key"))
              .agg(F.max(label).alias("_label")).orderBy(F.xxhash64("_key")).limit(rows))
    sample = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
              .where(F.length("_text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "_key")
              .select("_text", "_label", F.xxhash64("_key").alias("_order")).collect())
    sample.sort(key=lambda r: (r["_order"], r["_text"]))
    texts, answers = [r["_text"] for r in sample], [r["_label"] for r in sample]
    del sample
    return train(texts, answers)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of whole texts of any length between 0 and 1; higher means toxic. Null and empty texts get the score
    of a text on which neither dictionary saves anything."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = compressors(model.ordinary, model.toxic)
        for texts in batches:
            features = np.array([gains(t, pair) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(model.score(features) if len(texts) else [], dtype="float64")

    return scored(text)
