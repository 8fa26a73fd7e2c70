"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines beside it, and
the label of the line before, decide between the two; forward-backward gives each
line's probability of being good. The mean over a text, weighted by line length,
goes through a logistic curve fitted to labelled documents.

Only documents carry labels, so a training line starts with its document's label.
After a first fit, lines of bad documents that look good on their own count as good,
and the field is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.storage import read
from trapline.llm.wordarrays import NON_SPACE, RangeHashes, split_words, text_slices

# About this many labelled documents per label are read for training, chosen by a hash of their id.
TRAINING_DOCS = 3000
# Longer texts are left out of training by default, so that its memory is bounded.
TRAINING_CHARS = 50_000
# Chains of more lines are cut for training.
TRAINING_LINES = 64
GOOD_SCORE = 0.7

_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
N_LINE_FEATURES = 10


@dataclass
class Lines:
    """Lines of a slice of texts: features, lengths in bytes, and where each text's lines begin."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Features of every line; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    counts = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.append(starts[1:], len(data))
    ends = np.minimum(ends, offsets[owner + 1])
    closed = np.zeros(len(starts), bool)
    closed[np.flatnonzero(ends > starts)] = data[ends[ends > starts] - 1] == 0x0A
    ends = ends - closed

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)

    symbol = _SYMBOL[data]
    doubled = symbol.copy()
    doubled[1:] &= symbol[:-1]
    words = split_words(data, offsets, NON_SPACE)
    hashes = words.hashes()
    line = np.searchsorted(starts, words.starts, "right") - 1
    n_words = np.bincount(line, minlength=len(starts))

    def repeated(lags: range) -> np.ndarray:
        same = np.zeros(len(hashes), bool)
        for lag in lags:
            same[lag:] |= (hashes[lag:] == hashes[:-lag]) & (line[lag:] == line[:-lag])
        return np.bincount(line, same, minlength=len(starts)) / np.maximum(n_words, 1)

    whole = RangeHashes(data).of(starts, ends) ^ (owner.astype(np.uint64) << np.uint64(40))
    _, at = np.unique(whole, return_index=True)
    again = np.ones(len(starts))
    again[at] = 0.0
    again[ends == starts] = 0.0
    lengths = (ends - starts).astype(np.float64)
    own = np.column_stack([
        share(_UPPER[data]), share(symbol), share(doubled), share(_DIGIT[data]), repeated(range(1, 2)), repeated(range(2, 9)),
        again, np.log1p(lengths) / 10, np.minimum(lengths / np.maximum(n_words, 1), 40) / 10, lengths == 0])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    is_first, is_last = np.zeros(len(own)), np.zeros(len(own))
    is_first[first[:-1]], is_last[first[1:] - 1] = 1.0, 1.0
    before[is_first == 1], after[is_last == 1] = 0.0, 0.0
    return Lines(np.column_stack([own, before, after, is_first, is_last, np.ones(len(own))]), lengths, first)


N_FEATURES = 3 * N_LINE_FEATURES + 3


def forward_backward(scores: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of chains with two labels: P(good) per line, and the expected label pairs summed over all chains.

    ``scores`` are the log-odds of good; ``stay[a, b]`` scores a step from label a to
    b. Chains of similar length advance together, one line at a time.
    """
    counts = np.diff(first)
    good = np.empty(len(scores))
    pairs = np.zeros((2, 2))
    step = np.exp(stay - stay.max())
    order = np.argsort(counts, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(np.frexp(counts[order].astype(float))[1])) + 1)
    for chains in groups:
        if not len(chains) or not counts[chains[-1]]:
            continue
        size, longest = counts[chains], int(counts[chains].max())
        at = first[chains] + np.arange(longest)[:, None]
        inside = np.arange(longest)[:, None] < size
        odds = np.where(inside, scores[np.minimum(at, len(scores) - 1)], 0.0)
        emit = np.stack([1 / (1 + np.exp(np.clip(odds, -60, 60))), 1 / (1 + np.exp(np.clip(-odds, -60, 60)))], axis=2)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead[t] = (ahead[t - 1] @ step) * emit[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            later = (back[t + 1] * emit[t + 1]) @ step.T
            back[t] = np.where(inside[t + 1][:, None], later / later.sum(axis=1, keepdims=True), 1.0)
        both = ahead * back
        good[at[inside]] = (both[:, :, 1] / both.sum(axis=2))[inside]
        if longest > 1:
            joint = ahead[:-1, :, :, None] * step * (emit[1:] * back[1:])[:, :, None, :]
            joint /= joint.sum(axis=(2, 3), keepdims=True)
            pairs += joint[inside[1:]].sum(axis=0)
    return good, pairs


@dataclass
class QualityModel:
    """Feature weights and label steps of the field, and the logistic curve from line shares to documents."""

    weights: np.ndarray
    stay: np.ndarray
    curve: np.ndarray

    def document_scores(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """P(label 1) of each text and P(good) of each line."""
        good, _ = forward_backward(lines.features @ self.weights, lines.first, self.stay)
        return 1 / (1 + np.exp(-(_summaries(good, lines) @ self.curve))), good


def _summaries(good: np.ndarray, lines: Lines) -> np.ndarray:
    weight = lines.lengths + 1
    owner = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    mean = np.bincount(owner, good * weight) / np.bincount(owner, weight)
    return np.column_stack([mean * 4 - 2, np.log((mean + 0.01) / (1.01 - mean)), np.ones(len(mean))])


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam, on a gradient to climb."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return x


def fit(lines: Lines, labels: np.ndarray, steps: int = 150) -> QualityModel:
    """Fit the field and the document curve to texts with labels 0 and 1."""
    counts = np.diff(lines.first)
    cuts = [np.arange(a, b, TRAINING_LINES) for a, b in zip(lines.first[:-1], lines.first[1:])]
    chains = np.append(np.concatenate(cuts), lines.first[-1])
    of_text = np.repeat(labels, counts).astype(float)
    params = np.zeros(N_FEATURES + 4)
    target = of_text
    inner = np.ones(len(target), bool)
    inner[chains[:-1]] = False
    for _ in range(2):
        now = target
        seen = np.zeros((2, 2))
        here, past = now[inner], now[np.flatnonzero(inner) - 1]
        for a in (0, 1):
            for b in (0, 1):
                seen[a, b] = ((past == a) * (here == b)).sum()

        def gradient(x: np.ndarray, now=now, seen=seen) -> np.ndarray:
            good, pairs = forward_backward(lines.features @ x[:N_FEATURES], chains, x[N_FEATURES:].reshape(2, 2))
            return np.concatenate([lines.features.T @ (now - good), (seen - pairs).ravel()]) / len(now) - 1e-4 * x

        params = _ascend(gradient, params, steps, 0.1)
        alone = 1 / (1 + np.exp(-np.clip(lines.features @ params[:N_FEATURES], -60, 60)))
        target = np.where((of_text == 0) & (alone > 0.5), 1.0, of_text)
    model = QualityModel(params[:N_FEATURES], params[N_FEATURES:].reshape(2, 2), np.array([1.0, 0.0, 0.0]))
    good, _ = forward_backward(lines.features @ model.weights, lines.first, model.stay)
    x = _summaries(good, lines)
    model.curve = _ascend(lambda w: x.T @ (labels - 1 / (1 + np.exp(-(x @ w)))) / len(labels) - 1e-4 * w, model.curve, 500, 0.1)
    return model


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = TRAINING_DOCS, longest_text: int = TRAINING_CHARS) -> QualityModel:
    """Learn from the texts of ``docs`` and the ``quality`` 0 or 1 that ``labels`` gives them by ``doc_id``.

    Reads about ``docs_per_label`` documents of each label, all of them where there are fewer,
    but no text of more than ``longest_text`` characters. The documents are drawn from the labels
    alone, and only their ids go to the texts. Null texts and other labels are left out.
    """
    usable = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = {r[0]: r[1] for r in usable.groupBy("quality").count().collect()}
    draw = F.abs(F.xxhash64("doc_id") % 1_000_000)
    wanted = F.lit(False)
    for quality, n in sizes.items():
        wanted = wanted | ((F.col("quality") == quality) & (draw < 1e6 * docs_per_label / n))
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(F.length("text") <= longest_text)
    # However many labels there are, about docs_per_label ids of each are broadcast.
    rows = texts.join(F.broadcast(usable.filter(wanted)), "doc_id").toPandas().sort_values("doc_id")
    if rows["quality"].nunique() < 2:
        share = rows["quality"].mean() if len(rows) else 0.5
        return QualityModel(np.zeros(N_FEATURES), np.zeros((2, 2)), np.array([0.0, 0.0, np.log((share + 0.01) / (1.01 - share))]))
    texts = pa.array(rows["text"], pa.string())
    parts = [line_features(data, offsets) for _, _, data, offsets in text_slices(texts)]
    ends = np.cumsum([0] + [len(p.lengths) for p in parts])
    first = np.concatenate([p.first[:-1] + e for p, e in zip(parts, ends)] + [ends[-1:]])
    lines = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.lengths for p in parts]), first)
    return fit(lines, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score, lines)``: P(label 1) of every whole text, and of each of its lines to be good.

    A null text counts as empty; an empty text is one empty line and gets a score as
    well. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                lines = line_features(data, offsets)
                score, good = shared.value.document_scores(lines)
                per_line = pa.ListArray.from_arrays(pa.array(lines.first.astype(np.int32)), pa.array(good.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, end - start), pa.array(score), per_line], ["doc_id", "score", "lines"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, lines array<float>")


def held_out() -> Column:
    """One document in four, by its id: never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predict_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").filter(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
