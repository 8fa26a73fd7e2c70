"""Benchmark passages in training documents, found by winnowing.

A document is contaminated where it repeats ``window`` consecutive words of a
benchmark item. Both sides are fingerprinted alike: of the hashes of all five-word
grams, the smallest of each run of six is kept. Ten shared words hold the same six
grams on both sides, so the same gram is kept on both, and joining fingerprints
finds every shared passage. Each match is then extended word by word to the left
and right, and counts only if it reaches the full window.

Items shorter than the window are one window of their own length, matched as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.bitfilter import build_filter, matches
from trapline.llm.storage import read, written
from trapline.llm.wordarrays import ALPHANUMERIC, Words, mix, shingle_hashes, split_words, text_slices

WINDOW = 10
GRAM = 5
# Context kept with a fingerprint: the words that a window around its gram can reach.
BEFORE = WINDOW - GRAM
CONTEXT = 2 * WINDOW - GRAM

FINGERPRINTS = "n_words long, at array<long>, length array<long>, print array<long>, context array<long>"
PIECES = ["at", "length", "print", "context"]


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    out = values[:len(values) - size + 1].copy()
    for k in range(1, size):
        pick(out, values[k:len(values) - size + 1 + k], out=out)
    return out


def winnow(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window of one text."""
    grams = shingle_hashes(hashes, GRAM)
    n_windows = len(hashes) - WINDOW + 1
    if n_windows <= 0:
        return np.zeros(0, np.int64), grams[:0]
    smallest = _sliding(grams, WINDOW - GRAM + 1, np.minimum)
    owner = words.owners()
    smallest[owner[:n_windows] != owner[WINDOW - 1:]] = 0
    # A gram is kept if one of the windows that hold it has it as its smallest.
    edge = np.zeros(WINDOW - GRAM, np.uint64)
    largest = _sliding(np.concatenate([edge, smallest, edge]), WINDOW - GRAM + 1, np.maximum)
    kept = np.flatnonzero((largest == grams) & (grams != 0))
    return kept, grams[kept]


def whole_grams(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``length`` words inside one text, apart from those of other lengths."""
    grams = mix(shingle_hashes(hashes, length) + np.uint64(length))
    owner = words.owners()
    inside = np.flatnonzero(owner[:len(grams)] == owner[length - 1:]) if len(grams) else np.zeros(0, np.int64)
    return inside, grams[inside]


def _contexts(words: Words, hashes: np.ndarray, at: np.ndarray, missing: int) -> np.ndarray:
    """Word hashes around each gram, one row each; ``missing`` beyond the ends of the text."""
    owner = words.owners()[at]
    reach = at[:, None] + np.arange(-BEFORE, CONTEXT - BEFORE)
    inside = (reach >= words.first[owner][:, None]) & (reach < words.first[owner + 1][:, None])
    return np.where(inside, hashes[np.clip(reach, 0, max(len(hashes) - 1, 0))], np.uint64(missing))


def fingerprint(texts: DataFrame, key: str, lengths: list[int], known=None) -> DataFrame:
    """``(key, n_words, at, length, print, context)``: the fingerprints of each text as parallel arrays.

    With ``known``, a filter of the other side's fingerprints, only possible matches
    are kept, and runs of each of the short ``lengths`` are looked up as well.
    Without it, a text shorter than the window is a single run of its own length.
    """
    missing = 0 if known is None else 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                found = [(*winnow(words, hashes), GRAM)] + [(*whole_grams(words, hashes, n), n) for n in lengths]
                if known is None:
                    counts, owner = words.counts, words.owners()
                    found = [(at, h, n) if i == 0 else (at[m := counts[owner[at]] == n], h[m], n)
                             for i, (at, h, n) in enumerate(found)]
                else:
                    found = [(at[m := matches(known.value, h)], h[m], n) for at, h, n in found]
                at = np.concatenate([f[0] for f in found])
                prints = np.concatenate([f[1] for f in found])
                # A whole short item is marked by a negative length.
                length = np.concatenate([np.full(len(f[0]), f[2] if i == 0 else -f[2]) for i, f in enumerate(found)])
                order = np.argsort(at, kind="stable")
                at, prints, length = at[order], prints[order], length[order]
                cuts = np.searchsorted(at, words.first)
                base = words.first[words.owners()[at]] if len(at) else at
                context = _contexts(words, hashes, at, missing) if len(at) else np.zeros((0, CONTEXT), np.uint64)

                def lists(values: np.ndarray, width: int = 1) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array((cuts * width).astype(np.int32)), pa.array(values))

                yield pa.RecordBatch.from_arrays(
                    [batch[key].slice(start, end - start), pa.array(words.counts.astype(np.int64)),
                     lists((at - base).astype(np.int64)), lists(length.astype(np.int64)), lists(prints.view(np.int64)),
                     lists(context.ravel().view(np.int64), CONTEXT)],
                    [key, "n_words", *PIECES],
                )

    return texts.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(run, f"{key} long, {FINGERPRINTS}")


def _flat(prints: DataFrame, key: str) -> DataFrame:
    """One row per fingerprint."""
    i = F.col("i")
    return prints.select(key, *PIECES, F.posexplode("print").alias("i", "fingerprint")).select(
        key, "fingerprint", F.get("at", i).alias("at"), F.get("length", i).alias("length"),
        F.slice("context", i * CONTEXT + 1, CONTEXT).alias("context"))


def extend(matched: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, end)``: matches grown to the longest common run, if that fills a window."""

    def grid(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), CONTEXT)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            same = grid(batch["context"]) == grid(batch["item_context"])
            left = np.cumprod(same[:, BEFORE - 1::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, BEFORE:], axis=1).sum(axis=1)
            at, length = (batch[c].to_numpy(zero_copy_only=False) for c in ("at", "length"))
            whole = length < 0
            hit = np.where(whole, right >= -length, (right >= GRAM) & (left + right >= WINDOW))
            start, end = np.where(whole, at, at - left), np.where(whole, at - length, at + right)
            out = pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(start), pa.array(end)], ["doc_id", "item_id", "start", "end"])
            yield out.filter(pa.array(hit))

    return matched.mapInArrow(run, "doc_id long, item_id long, start long, end long")


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, the words and benchmark items that it repeats.

    Returns ``(doc_id, n_words, n_hit, item_ids)``: words inside an occurrence of a
    window, and the sorted items (as text) with such a window. Words are runs of
    digits, letters a-z after lower-casing A-Z, and non-ASCII characters. Null and
    empty texts have no words, and such items match nothing; a repeated item id
    counts once. Other columns are ignored.
    """
    every_short = list(range(1, WINDOW))
    tests = written(fingerprint(items, "item_id", every_short), "benchmark-prints")
    flat = _flat(tests, "item_id")
    short = [r[0] for r in tests.filter(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect()]
    known = build_filter(flat, "fingerprint")
    prints = written(fingerprint(docs, "doc_id", sorted(short), known), "document-prints")
    item_side = flat.select("item_id", "fingerprint", "length", F.col("context").alias("item_context")).distinct()
    hits = extend(_flat(prints, "doc_id").join(item_side, ["fingerprint", "length"]).select(
        "doc_id", "at", "length", "context", "item_id", "item_context"))
    hits = written(hits.distinct(), "benchmark-hits")
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = hits.select("doc_id", "start", "end").distinct().select(
        "doc_id", F.greatest(F.lit(0), F.col("end") - reached).alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    found = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return prints.select("doc_id", "n_words").join(covered.join(found, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items that it repeats."""
    overlap = benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
