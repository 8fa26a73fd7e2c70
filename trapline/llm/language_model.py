"""Log-probability of documents under a word model backed by a subword lattice.

Known words weigh by their count in the training documents. What absolute
discounting takes from them goes to a subword model that can spell any word: the
pieces of a published vocabulary form a lattice over the word's bytes, and a
forward recursion in log space sums the probability of all its segmentations.
The piece weights start from the vocabulary's own scores and are fitted to the
training words by expectation-maximisation.

Each language of the training documents has word counts and piece weights of its own.
A text's probability is the sum over languages, weighted by how common each is, so
no label is needed to score a text.

Word counts and lattice probabilities live in one table with a row per distinct
word. The most frequent words are sent to every executor, as a table of fixed
size; only the remaining rare words of each document are joined with the rest.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.storage import read, written
from trapline.llm.wordarrays import NON_SPACE, RangeHashes, split_words, text_buffers, text_slices

BASE_WEIGHT = 0.1
DISCOUNT = 0.75
ROUNDS = 2
UNSPELLED = -300 * math.log(10)
# Languages with counts of their own. Rarer ones share one more class; texts without a label count with the most common language.
LANGUAGES = 8
# Words looked up on the executors, without a join.
FREQUENT_WORDS = 1 << 18
# Bytes of words in one lattice: few enough for its arrays to stay in a core's cache.
LATTICE_CELLS = 1 << 16
_MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F]
_SLOT_BITS = 17


class HashIndex:
    """Position of 64-bit keys in a list, looked up for whole arrays; -1 for keys that it lacks."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(_SLOT_BITS, int(len(keys)).bit_length())
        self.shift, self.levels, left, level = np.uint64(64 - bits), [], np.arange(len(keys)), 0
        # Most keys asked for are absent, and a small table of top bits tells so.
        self.top = np.uint64(64 - bits - 3)
        self.present = np.zeros(1 << (bits + 3), bool)
        self.present[keys >> self.top] = True
        while len(left):
            factor = np.uint64(_MULTIPLIERS[level % len(_MULTIPLIERS)] + 2 * level)
            slots = (keys[left] * factor) >> self.shift
            at, table = np.full(1 << bits, -1, np.int32), np.zeros(1 << bits, np.uint64)
            at[slots], table[slots] = left, keys[left]
            self.levels.append((factor, table, at))
            left, level = left[at[slots] != left], level + 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int32)
        maybe = np.flatnonzero(self.present[keys >> self.top])
        keys = keys[maybe]
        for factor, table, at in self.levels:
            slots = (keys * factor) >> self.shift
            hit = (table[slots] == keys) & (at[slots] >= 0)
            out[maybe[hit]] = at[slots[hit]]
        return out


def log_sum(terms: list[np.ndarray]) -> np.ndarray:
    """log(sum(exp(term))) over the terms; -inf where all are."""
    if len(terms) < 2:
        return terms[0]
    stack = np.stack(terms)
    top = np.maximum(stack.max(axis=0), -1e300)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(stack - top).sum(axis=0))


@dataclass
class Pieces:
    """Subword pieces as bytes, with natural-log weights; a leading space marks the start of a word.

    ``weights`` has a row per language.
    """

    pieces: list[bytes]
    weights: np.ndarray

    def __post_init__(self) -> None:
        # Every beginning of a piece, with the piece that it is, or -1.
        beginnings = {piece[:n]: -1 for piece in self.pieces for n in range(1, len(piece))}
        beginnings |= {piece: i for i, piece in enumerate(self.pieces)}
        data = np.frombuffer(b"".join(beginnings), np.uint8)
        lengths = np.array([len(b) for b in beginnings])
        ends = np.cumsum(lengths)
        self.index = HashIndex(RangeHashes(data).of(ends - lengths, ends))
        self.piece_of = np.array(list(beginnings.values()), np.int32)

    def lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]]:
        """Groups of words of similar length: (rows, lengths, piece ids by length, start and word)."""
        data, offsets = text_buffers(words)
        sizes = np.diff(offsets) + 1
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            n = max(1, LATTICE_CELLS // int(sizes[order[at]]))
            while n > 1 and n * int(sizes[order[min(at + n, len(order)) - 1]]) > 2 * LATTICE_CELLS:
                n //= 2
            rows = order[at:at + n]
            at += n
            size, longest = sizes[rows], int(sizes[rows[-1]])
            grid = np.full((len(rows), longest), 0x20, np.uint8)
            inside = np.arange(1, longest) < size[:, None]
            grid[:, 1:][inside] = data[(offsets[rows][:, None] + np.arange(longest - 1))[inside]]
            hashes = RangeHashes(grid.ravel())
            # Walk on from every byte for as long as some piece begins that way.
            room = (size[:, None] - np.arange(longest)).ravel()
            cells = np.arange(grid.size).reshape(longest, len(rows)).T.ravel()
            starts, length, arcs = np.arange(grid.size), 0, {}
            while len(starts):
                length += 1
                starts = starts[room[starts] >= length]
                found = self.index.find(hashes.of(starts, starts + length))
                starts, ids = starts[found >= 0], self.piece_of[found[found >= 0]]
                if (ids >= 0).any():
                    inside = np.full(grid.size, -1, np.int32)
                    inside[cells[starts]] = ids
                    arcs[length] = inside.reshape(longest, len(rows))[:longest - length + 1]
            yield rows, size, arcs

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural log of the summed probability of all segmentations, by language and word."""
        out = np.zeros((len(self.weights), len(words)))
        for rows, size, arcs in self.lattices(words):
            for language, weights in enumerate(self.weights):
                _, forward = forward_sums(weights, size, arcs)
                out[language, rows] = forward[size, np.arange(len(size))]
        return out

    def expected(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected, by language, where ``counts`` weighs the words for each."""
        out = np.zeros(self.weights.shape)
        for rows, size, arcs in self.lattices(words):
            for language, own in enumerate(counts[:, rows]):
                used = np.flatnonzero(own)
                if len(used):
                    chosen = {length: ids[:, used] for length, ids in arcs.items()}
                    out[language] += expected_pieces(self.weights[language], size[used], chosen, own[used])
        return out


def forward_sums(weights: np.ndarray, size: np.ndarray, arcs: dict[int, np.ndarray]) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Weights of all arcs, and the log of the summed probability of all ways to reach each byte of each word."""
    weights = np.append(weights, -np.inf)
    scored = {length: weights[ids] for length, ids in arcs.items()}
    forward = np.full((int(size.max()) + 1, len(size)), -np.inf)
    forward[0] = 0.0
    for t in range(1, len(forward)):
        forward[t] = log_sum([forward[t - length] + score[t - length] for length, score in scored.items() if length <= t])
    return scored, forward


def expected_pieces(weights: np.ndarray, size: np.ndarray, arcs: dict[int, np.ndarray], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words' segmentations, by forward and backward sums."""
    scored, forward = forward_sums(weights, size, arcs)
    columns = np.arange(len(size))
    total = forward[size, columns]
    backward = np.full_like(forward, -np.inf)
    backward[size, columns] = 0.0
    for t in range(len(forward) - 2, -1, -1):
        further = log_sum([backward[t + length] + score[t] for length, score in scored.items() if t + length < len(forward)])
        # A word's own end stays at certainty.
        backward[t] = np.where(t < size, further, backward[t])
    out = np.zeros(len(weights))
    for length, score in scored.items():
        start, word = np.nonzero(arcs[length] >= 0)
        share = np.exp(forward[start, word] + score[start, word] + backward[start + length, word] - total[word])
        out += np.bincount(arcs[length][start, word], share * counts[word], minlength=len(out))
    return out


def vocabulary_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece model that lower-cased words can contain, weighted by their place in it."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {bytes([b]): 1e-7 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        spelled = piece.encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or " " in piece[1:] or piece != piece.lower()):
            # Scores count down from 0 in the order of the merges, so their negative is a frequency rank.
            found[spelled] = 1 / (2 - max(model.get_score(i), -1e6))
    weights = np.array(list(found.values()))
    return Pieces(list(found), np.log(weights / weights.sum())[None])


def number_languages(docs: DataFrame, training: Column, lang: Column) -> tuple[Column, list[int]]:
    """The number of a training document's language, -1 for other documents, and how many texts each number has."""
    sizes = docs.filter(training).groupBy(lang.cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("n"))
    names = [r["lang"] for r in sizes.filter("lang is not null").orderBy(F.desc("n"), "lang").limit(LANGUAGES + 1).collect()]
    classes, names = len(names), names[:LANGUAGES]
    number = F.coalesce(*[F.when(lang == name, i) for i, name in enumerate(names)], F.when(lang.isNotNull(), LANGUAGES), F.lit(0))
    number = F.when(training, number).otherwise(-1)
    texts = dict(docs.groupBy(number.alias("number")).count().collect())
    return number, [texts.get(i, 0) for i in range(max(1, classes))]


def count_words(docs: DataFrame, number: Column, languages: int) -> DataFrame:
    """``(word, n, seen)`` for every word: its occurrences in training documents by language, and in all documents."""
    columns = [f"n_{i}" for i in range(languages)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["number"].to_numpy()
            for start, end, data, offsets in text_slices(batch["text"], 1 << 23):
                words = split_words(data, offsets, NON_SPACE)
                _, at, back, seen = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
                own = numbers[start:end][words.owners()]
                n = [pa.array(np.bincount(back[own == i], minlength=len(at)).astype(np.int64)) for i in range(languages)]
                sizes = words.ends[at] - words.starts[at]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                letters = words.data[np.arange(ends[-1]) + np.repeat(words.starts[at] - ends[:-1], sizes)]
                names = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays([names, *n, pa.array(seen)], ["word", *columns, "seen"])

    rows = docs.select(F.col("text").cast("string"), number.alias("number")).mapInArrow(
        run, ", ".join(["word string", *[f"{c} long" for c in columns], "seen long"]))
    return rows.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns], F.sum("seen").alias("seen")).select(
        "word", F.array(*columns).alias("n"), "seen")


def _by_language(counts: pa.Array, languages: int) -> np.ndarray:
    return counts.flatten().to_numpy().reshape(-1, languages).T


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Fit each language's weights to its training words; every distinct word counts once, as discounting leaves it."""
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.weights.shape)
            for batch in batches:
                total += shared.value.expected(batch["word"], (_by_language(batch["n"], len(total)) > 0).astype(float))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["piece", "n"])

        sums = words.filter(F.array_max("n") > 0).select("word", "n").mapInArrow(run, "piece long, n double")
        found = sums.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(pieces.weights.size, 0.01)
        counts[found["piece"].astype(int)] += found["n"]
        counts = counts.reshape(pieces.weights.shape)
        pieces = Pieces(pieces.pieces, np.log(counts / counts.sum(axis=1, keepdims=True)))
    return pieces


def base_share(n, total: int, distinct: int):
    """Probability of a token seen ``n`` times when every token's count is raised by a little."""
    return (n + BASE_WEIGHT) / (total + BASE_WEIGHT * (distinct + 1))


def word_scores(n: np.ndarray, spelled: np.ndarray, total: np.ndarray, distinct: np.ndarray, discount: float = DISCOUNT) -> np.ndarray:
    """log10 probabilities, by language and token: counts are discounted, with the lattice behind.

    ``spelled`` is the lattice's natural-log probability. Long words are far below what a plain probability can hold.
    """
    size = np.maximum(total, 1)[:, None]
    left = np.where(total > 0, discount * distinct / np.maximum(total, 1), 1.0)[:, None]
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(np.maximum(n - discount, 0) / size), np.log(left) + spelled) / math.log(10)


def score_words(words: DataFrame, pieces: Pieces, total: np.ndarray, distinct: np.ndarray, discount: float = DISCOUNT) -> DataFrame:
    """``(hash, seen, n, score_0, ...)``: training count and log10 probability in each language of every distinct word."""
    shared, languages = words.sparkSession.sparkContext.broadcast(pieces), len(total)
    columns = [f"score_{i}" for i in range(languages)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = _by_language(batch["n"], languages)
            data, offsets = text_buffers(batch["word"])
            hashes = RangeHashes(data[offsets[0]:offsets[-1]]).of(offsets[:-1] - offsets[0], offsets[1:] - offsets[0])
            scores = word_scores(n, shared.value.log_probability(batch["word"]), total, distinct, discount)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["seen"], pa.array(n.sum(axis=0)), *[pa.array(s.astype(np.float32)) for s in scores]],
                ["hash", "seen", "n", *columns])

    return words.select("word", "n", "seen").mapInArrow(
        run, ", ".join(["hash long", "seen long", "n long", *[f"{c} float" for c in columns]]))


def most_frequent(words: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``seen``, at most ``limit``, all those that share a level or none.

    Levels grow by a twentieth, so there are few of them to count, and only the chosen rows travel.
    """
    level = F.floor(16 * F.log2("seen"))
    sizes = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)
    held = np.cumsum([n for _, n in sizes])
    chosen = [at for (at, _), total in zip(sizes, held) if total <= limit]
    return words.filter(level >= chosen[-1]) if chosen else words.limit(0)


def score_documents(
    docs: DataFrame, training: Column, pieces: Pieces, frequent_words: int = FREQUENT_WORDS, lang: Column | None = None
) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Tokens are runs of anything but ASCII white space, with A-Z lower-cased, and one
    end per text. ``training`` selects the documents to learn from, and ``lang`` gives
    their language, if known; it is never read to score a text. Both scores are
    log10 probabilities of the whole text. A null text counts as empty: only the end
    is scored. Other columns are ignored.
    """
    number, texts = number_languages(docs, training, F.lit(None).cast("string") if lang is None else lang)
    languages, texts = len(texts), np.array(texts)
    words = written(count_words(docs, number, languages), "words")
    each = [F.get("n", F.lit(i)) for i in range(languages)]
    sums = words.agg(*[F.sum(n) for n in each], *[F.count_if(n > 0) for n in each], F.count_if(F.array_max("n") > 0)).first()
    own_total = np.array([n or 0 for n in sums[:languages]]) + texts
    own_distinct = np.array(sums[languages:-1]) + (texts > 0)
    total, distinct = int(own_total.sum()), sums[-1] + int(texts.sum() > 0)
    pieces = fit_pieces(words, Pieces(pieces.pieces, np.repeat(pieces.weights[:1], languages, axis=0)))
    scored = written(score_words(words, pieces, own_total, own_distinct), "word-scores")
    columns = [f"score_{i}" for i in range(languages)]
    top = most_frequent(scored, frequent_words).drop("seen").toArrow()
    counts = top["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((
        HashIndex(top["hash"].to_numpy().view(np.uint64)),
        [counts > 0, np.log10(base_share(counts, total, distinct)), *[top[c].to_numpy() for c in columns]]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch["text"]):
                found = split_words(data, offsets, NON_SPACE)
                hashes, owner, n = found.hashes(), found.owners(), stop - start
                at = index.find(hashes)
                here = at >= 0
                known, *sums = [np.bincount(owner[here], v[at[here]], minlength=n).astype(float) for v in values]
                rare = hashes[~here]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~here], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch["doc_id"].slice(start, n), pa.array(found.counts.astype(np.int64)),
                     pa.array(known.astype(np.int64)), *[pa.array(s) for s in sums],
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(rare.view(np.int64)))],
                    ["row", "doc_id", "words", "known", "base", *columns, "rare"])
                row += n

    partly = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ", ".join(
        ["row long", "doc_id long", "words long", "known long", "base double", *[f"{c} double" for c in columns], "rare array<long>"]
    )), "frequent-word-scores")
    rest = partly.select("row", F.explode("rare").alias("hash")).join(scored.select("hash", "n", *columns), "hash")
    rest = rest.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("rare_known"), F.sum(F.log10(base_share(F.col("n"), total, distinct))).alias("rare_base"),
        *[F.sum(c).alias(f"rare_{c}") for c in columns])

    def whole(column: str) -> Column:
        return F.col(column) + F.coalesce(f"rare_{column}", F.lit(0))

    # The end of a text and the share of each language are the same for all texts. No pieces spell the end;
    # without any training text it gets a fixed, very low probability.
    ends = word_scores(texts[:, None], np.full((languages, 1), UNSPELLED), own_total, own_distinct)[:, 0]
    common = ends + np.log10(np.maximum(texts, 1) / max(1, texts.sum()))
    by_language = partly.join(rest, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (whole("known") + int(texts.sum() > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (whole("base") + math.log10(base_share(int(texts.sum()), total, distinct))).alias("base_score"),
        F.array(*[whole(c) + float(x) for c, x in zip(columns, common)]).alias("scores"))
    best = F.array_max("scores")
    others = F.aggregate("scores", F.lit(0.0), lambda sum_, score: sum_ + F.pow(F.lit(10.0), score - best))
    return by_language.withColumn("score", best + F.log10(others)).drop("scores")


def held_out() -> Column:
    """One document in ten, by its id: never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document, learned from those that are not held out."""
    scored = score_documents(read(spark, root, "documents"), ~held_out(), vocabulary_pieces(), lang=F.col("lang"))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
