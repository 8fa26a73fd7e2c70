"""Language of documents, and of the spans inside mixed-language texts.

A word's script (Latin, Cyrillic, Han, ...) first narrows the languages it can
belong to; byte four-grams learned from labelled documents then score the word
for each of them. A Viterbi path over the words, which pays a penalty for every
change of language, turns the scores into spans. The language with most letters
in its spans is the document's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.storage import read
from trapline.llm.wordarrays import Words, split_words, text_slices

UNDETERMINED = "und"
# About this many labelled documents per language are read for training, chosen by a hash of their id.
TRAINING_DOCS = 3000
# Log-likelihood that a span in another language must gain before the path changes to it.
SWITCH_PENALTY = 20.0
# Texts whose languages are so hard to tell that they are no surer than this are of no use.
LEAST_SCORE = 0.35
# A language uses a script if this share of its training words does.
SCRIPT_SHARE = 0.01
WRONG_SCRIPT = -30.0
GRAM_BUCKETS = 1 << 16

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

# First and last code point of the main letter blocks of each script.
SCRIPT_RANGES = [
    ("Latin", [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)]),
    ("Greek", [(0x370, 0x3FF), (0x1F00, 0x1FFF)]),
    ("Cyrillic", [(0x400, 0x52F)]),
    ("Armenian", [(0x540, 0x57F)]),
    ("Hebrew", [(0x5C0, 0x5FF)]),
    ("Arabic", [(0x600, 0x6FF), (0x740, 0x77F)]),
    ("Devanagari", [(0x900, 0x97F)]),
    ("Bengali", [(0x980, 0x9FF)]),
    ("Tamil", [(0xB80, 0xBFF)]),
    ("Thai", [(0xE00, 0xE7F)]),
    ("Georgian", [(0x10C0, 0x10FF)]),
    ("Kana", [(0x3040, 0x30FF)]),
    ("Han", [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)]),
    ("Hangul", [(0xAC00, 0xD7A3)]),
    ("Syriac", [(0x700, 0x73F)]),
    ("Thaana", [(0x780, 0x7BF)]),
    ("N'Ko", [(0x7C0, 0x7FF)]),
    ("Gurmukhi", [(0xA00, 0xA7F)]),
    ("Gujarati", [(0xA80, 0xAFF)]),
    ("Oriya", [(0xB00, 0xB7F)]),
    ("Telugu", [(0xC00, 0xC7F)]),
    ("Kannada", [(0xC80, 0xCFF)]),
    ("Malayalam", [(0xD00, 0xD7F)]),
    ("Sinhala", [(0xD80, 0xDFF)]),
    ("Lao", [(0xE80, 0xEFF)]),
    ("Tibetan", [(0xF00, 0xFFF)]),
    ("Burmese", [(0x1000, 0x107F)]),
    ("Ethiopic", [(0x1200, 0x137F), (0x2D80, 0x2DBF)]),
    ("Cherokee", [(0x1380, 0x13FF), (0xAB80, 0xABBF)]),
    ("Canadian syllabics", [(0x1400, 0x167F), (0x18C0, 0x18FF)]),
    ("Khmer", [(0x1780, 0x17FF)]),
    ("Mongolian", [(0x1800, 0x18BF)]),
    ("Limbu", [(0x1900, 0x193F)]),
    ("Tai Le", [(0x1940, 0x197F)]),
    ("New Tai Lue", [(0x1980, 0x19DF)]),
    ("Buginese", [(0x1A00, 0x1A1F)]),
    ("Tai Tham", [(0x1A40, 0x1ABF)]),
    ("Balinese", [(0x1B00, 0x1B7F)]),
    ("Sundanese", [(0x1B80, 0x1BBF)]),
    ("Batak", [(0x1BC0, 0x1BFF)]),
    ("Lepcha", [(0x1C00, 0x1C3F)]),
    ("Ol Chiki", [(0x1C40, 0x1C7F)]),
    ("Tifinagh", [(0x2D00, 0x2D7F)]),
    ("Bopomofo", [(0x3100, 0x312F)]),
    ("Yi", [(0xA000, 0xA4BF)]),
    ("Lisu", [(0xA4C0, 0xA4FF)]),
    ("Vai", [(0xA500, 0xA63F)]),
    ("Bamum", [(0xA6C0, 0xA6FF)]),
    ("Sylheti", [(0xA800, 0xA82F)]),
    ("Saurashtra", [(0xA880, 0xA8BF)]),
    ("Kayah Li", [(0xA900, 0xA92F)]),
    ("Javanese", [(0xA980, 0xA9DF)]),
    ("Cham", [(0xAA00, 0xAA3F)]),
    ("Tai Viet", [(0xAA80, 0xAABF)]),
    ("Meetei", [(0xABC0, 0xABFF)]),
    ("Chakma", [(0x11000, 0x11FFF)]),
    ("Adlam", [(0x1E000, 0x1EFFF)]),
    # Letters of all remaining scripts share one class; symbols have none.
    ("other", []),
]
OTHER_RANGES = [(0x800, 0x1FFF), (0x2C00, 0x2FFF), (0xA000, 0xABFF), (0x10000, 0x1EFFF)]


def _script_table() -> np.ndarray:
    """Script bit of a character by the first two bytes of its UTF-8 form; these tell blocks of 64 apart."""
    table = np.zeros(1 << 16, dtype=np.int64)
    for bit, (_, ranges) in enumerate(SCRIPT_RANGES):
        for first, last in ranges:
            for code in range(first, last + 1):
                lead = chr(code).encode()[:2]
                if len(lead) == 1:
                    table[lead[0] << 8:(lead[0] + 1) << 8] = 1 << bit
                else:
                    table[lead[0] << 8 | lead[1]] = 1 << bit
    for code in (code for first, last in OTHER_RANGES for code in range(first, last + 1) if chr(code).isalpha()):
        lead = chr(code).encode()
        if not table[lead[0] << 8 | lead[1]]:
            table[lead[0] << 8 | lead[1]] = 1 << len(SCRIPT_RANGES) - 1
    return table


SCRIPTS = _script_table()


def _prepare(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a slice, the four-gram bucket at each byte, and each word's scripts as bits."""
    words = split_words(data, offsets, LETTERS)
    data = words.data.copy()
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[capital] += 0x20
    data[~LETTERS[data]] = 0x20
    padded = np.concatenate([[0x20], data, [0x20] * 3]).astype(np.uint32)
    grams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    buckets = (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)
    pairs = (data.astype(np.uint16) << 8) | np.concatenate([data[1:], [0x20]]).astype(np.uint16)
    if not len(words.starts):
        return words, buckets, np.zeros(0, np.int64)
    # reduceat runs on to the next word, over bytes that belong to no script.
    return words, buckets, np.bitwise_or.reduceat(SCRIPTS[pairs], words.starts)


@dataclass
class LanguageModel:
    """Log-likelihoods of byte four-grams per language, and the scripts that each language uses."""

    languages: list[str]
    grams: np.ndarray  # language x bucket
    scripts: np.ndarray  # bits per language

    def foreign(self, scripts: np.ndarray) -> np.ndarray:
        """True for words in a script that no language uses."""
        return (scripts != 0) & ((scripts & np.bitwise_or.reduce(self.scripts)) == 0)

    def word_scores(self, buckets: np.ndarray, words: Words, scripts: np.ndarray) -> np.ndarray:
        """Score of every word for every language; 0 for all where no language uses the word's script."""
        scores = np.zeros((len(words.starts), len(self.languages)))
        used = np.bitwise_or.reduce(self.scripts) if len(self.languages) else 0
        known = (scripts & used) != 0
        sums = np.zeros(len(buckets) + 1)
        for k, own in enumerate(self.scripts):
            np.cumsum(self.grams[k][buckets], out=sums[1:])
            # Grams that begin with the character before the word or inside it.
            score = sums[words.ends] - sums[words.starts]
            scores[:, k] = np.where(known, np.where(scripts & own, score, score + WRONG_SCRIPT), 0.0)
        return scores


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Best language index per word when every change of language costs ``penalty``."""
    n, k = scores.shape
    came = np.zeros((n, k), dtype=np.int32)
    best, stay = scores[0].copy(), np.arange(k)
    for t in range(1, n):
        top = int(best.argmax())
        switch = best[top] - penalty
        moves = best < switch
        came[t] = np.where(moves, top, stay)
        best = np.where(moves, switch, best) + scores[t]
    path = np.empty(n, dtype=np.int32)
    path[-1] = best.argmax()
    for t in range(n - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def _single(scores: np.ndarray, first: np.ndarray, totals: np.ndarray, penalty: float) -> np.ndarray:
    """True for texts whose best path surely keeps to one language.

    A path that leaves the best language for m spans in a row pays at least m penalties
    (one more if it comes back), so it cannot win where no span gains more than one.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    best = totals.argmax(axis=1)
    single = np.ones(len(counts), dtype=bool)
    base = scores[np.arange(len(scores)), best[owner]]
    # Each text starts far below the one before, so running minima do not reach back.
    drop = owner * -(2 * np.abs(scores).max(initial=0) * counts.max(initial=0) + 1.0)
    for k in range(scores.shape[1]):
        gain = scores[:, k] - base
        before = np.concatenate([[0.0], np.cumsum(gain)])
        start = np.repeat(before[first[:-1]], counts)
        low = np.minimum.accumulate(before[:-1] - start + drop) - drop
        reached = before[1:] - start - low
        single[np.unique(owner[reached > penalty])] = False
    return single


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``(doc_id, text, lang)``; rows with a null language or text are left out.

    Reads about ``docs_per_language`` documents of each language, all of them where there are fewer.
    """
    labelled = labelled.filter("lang is not null and text is not null").select(
        F.col("lang").cast("string"), F.col("text").cast("string"), (F.xxhash64("doc_id") % 1_000_000).alias("draw"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = sizes.select("lang", (F.lit(1e6) * docs_per_language / F.col("n")).alias("limit"))
    chosen = labelled.join(F.broadcast(share), "lang").filter(F.abs("draw") < F.col("limit")).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for start, end, data, offsets in text_slices(batch["text"]):
                words, buckets, scripts = _prepare(data, offsets)
                owner = np.repeat(np.arange(start, end), np.diff(offsets))
                word_owner = words.owners() + start
                for lang in set(langs[start:end]):
                    found = counts.setdefault(lang, np.zeros(GRAM_BUCKETS + len(SCRIPT_RANGES), np.int64))
                    found[:GRAM_BUCKETS] += np.bincount(buckets[:-1][langs[owner] == lang], minlength=GRAM_BUCKETS)
                    own = scripts[langs[word_owner] == lang]
                    for bit in range(len(SCRIPT_RANGES)):
                        found[GRAM_BUCKETS + bit] += np.count_nonzero(own >> bit & 1)
        for lang, found in counts.items():
            slot = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot)), pa.array(slot), pa.array(found[slot])], ["lang", "slot", "n"])

    rows = chosen.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), GRAM_BUCKETS + len(SCRIPT_RANGES)))
    table[np.searchsorted(languages, rows["lang"]), rows["slot"].astype(int)] = rows["n"]
    grams, scripts = table[:, :GRAM_BUCKETS] + 0.5, table[:, GRAM_BUCKETS:]
    likely = np.log(grams / grams.sum(axis=1, keepdims=True))
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    bits = (uses * (1 << np.arange(len(SCRIPT_RANGES)))).sum(axis=1).astype(np.int64)
    return LanguageModel(languages, (likely - likely.mean(axis=0)).astype(np.float32) if languages else likely, bits)


def label_texts(texts: pa.Array, model: LanguageModel, penalty: float) -> Iterator[tuple[str, float, list[dict], float]]:
    """``(language, score, spans, certainty)`` per text; spans are byte ranges of its UTF-8 form.

    ``certainty`` is the probability of each span's language, averaged over the letters,
    however many languages share the text. A model without languages has no doubts about any letter.
    """
    names = model.languages
    for start, end, data, offsets in text_slices(texts):
        words, buckets, scripts = _prepare(data, offsets)
        scores = model.word_scores(buckets, words, scripts)
        first = words.first
        sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(scores, axis=0)])
        totals = sums[first[1:]] - sums[first[:-1]]
        single = _single(scores, first, totals, penalty) if names else np.ones(end - start, bool)
        lengths = words.ends - words.starts
        foreign = np.concatenate([[0], np.cumsum(lengths * model.foreign(scripts))]) if names else None
        letters_before = np.concatenate([[0], np.cumsum(lengths)])
        for i in range(end - start):
            a, b = first[i], first[i + 1]
            lettered = scripts[a:b].any() or any(c.isalpha() for c in texts[start + i].as_py() or "")
            if not names or not lettered:
                yield UNDETERMINED, 0.0, [], float(lettered)
                continue
            # Letters that no language could have written count against all of them.
            familiar = 1 - (foreign[b] - foreign[a]) / max(1, letters_before[b] - letters_before[a])
            if familiar < 0.5:
                yield names[int(totals[i].argmax())], 0.0, [], 0.0
                continue
            sure = np.exp(totals[i] - totals[i].max())
            sure /= sure.sum()
            if single[i] or a == b:
                k, share = int(totals[i].argmax()), 1.0
                spans, certainty = [(k, int(offsets[i]), int(offsets[i + 1]))], sure[k]
            else:
                path = viterbi(scores[a:b], penalty)
                letters = np.bincount(path, lengths[a:b], minlength=len(names))
                k = int(letters.argmax())
                share = letters[k] / letters.sum()
                turns = np.flatnonzero(np.diff(path, prepend=-1))
                ends = np.append(turns[1:], b - a)
                spans = [(int(path[s]), int(words.starts[a + s]), int(words.ends[a + e - 1])) for s, e in zip(turns, ends)]
                sure[:] = 1.0
                each = sums[a + ends] - sums[a + turns]
                each = np.exp(each - each.max(axis=1, keepdims=True))
                chosen = each[np.arange(len(turns)), path[turns]] / each.sum(axis=1)
                certainty = np.average(chosen, weights=np.add.reduceat(lengths[a:b], turns))
            base = int(offsets[i])
            yield names[k], float(familiar * share * sure[k]), [
                {"lang": names[j], "start": s - base, "end": e - base} for j, s, e in spans], float(familiar * certainty)


SPANS = "array<struct<lang: string, start: long, end: long>>"


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` for every document, from its text alone.

    ``spans`` are byte ranges of the text in UTF-8. ``score`` is the share of letters
    in the predicted language, times its probability where the text has one language.
    A text that is null or has no letter gets ``und``, a score of 0 and no spans. One that is
    mostly in a script that no language of the model uses gets the likeliest of these
    languages, but a score of 0 and no spans as well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                langs, scores, spans, _ = zip(*label_texts(batch["text"], shared.value, penalty))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(langs), pa.array(scores), pa.array(spans, spans_type)],
                    ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, lang_pred string, score double, spans {SPANS}")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = LEAST_SCORE) -> DataFrame:
    """The documents whose languages can be told, one or several, with all their columns; less certain ones than ``least`` go.

    If the model has no languages, only texts without letters go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = label_texts(batch["text"], shared.value, SWITCH_PENALTY)
            yield batch.filter(pa.array([certainty >= least for *_, certainty in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """One document in five, by its id: never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, root, "documents")
    model = train(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
