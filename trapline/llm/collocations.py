"""Phrases whose words belong together, mined with weighted acyclic automata.

An automaton here reads words: each path from its start spells a phrase of up to three
words, and every state carries how often its phrase occurs. States are stored in the
order of a depth-first walk, so a run of them is an automaton of the phrases in one range.

1. Every task sorts the phrases of about a million words at a time and builds their
   automaton, written in blocks of bounded size.
2. Phrases marked at random, one in every so many states, divide all phrases into ranges of
   about equal size, which may begin or end inside the continuations of a common word. Blocks
   are cut at these borders, and for each range one task unites what all shards have, adding weights.
3. The parts of every candidate are sent to the ranges that they fall into and composed with
   the counts there. A range asks for a part once, however many of its candidates need it.

Counts and scores are exact. Nothing is collected but the borders, one phrase for each range.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.storage import read, written
from trapline.llm.wordarrays import split_words, text_slices

LONGEST = 3
LEAST_COUNT = 10
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
CONTAINED_PERCENT = 50
TOP_PHRASES = 2000
NO_LANGUAGE = "und"

SHARD_WORDS = 1_000_000
BLOCK_STATES = 1 << 15
# Marks for each range: a task unites about half a million states at a time.
RANGE_MARKS = 16
# Blocks that a task reads at once; each takes up to a megabyte.
BLOCKS_READ = 16
# Sub-groups in which a language's phrases are ranked before the best of all are.
RANKING_GROUPS = 64

# [.,;:!?\x0A-\x0D] end a piece; [^\x20\x09]+ are its words.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS
_IN_WORD[[0x20, 0x09]] = False

AUTOMATON = "words binary, depths binary, symbols binary, weights binary"


def sum_paths(paths: np.ndarray, weights: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of word numbers below ``size`` in order, -1 standing for no word, and their summed weights."""
    base = size + 1
    first, scale = paths[:, 0] * base + paths[:, 1] + 1, None
    if base ** 3 >= 1 << 63:
        scale, first = np.unique(first, return_inverse=True)
    keys = first * base + paths[:, 2] + 1
    if weights is None:
        keys, weights = np.unique(keys, return_counts=True)
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, weights = keys[new], np.add.reduceat(weights[order], new)
    first = keys // base if scale is None else scale[keys // base]
    return np.column_stack([first // base, first % base - 1, keys % base - 1]), weights


@dataclass
class Automaton:
    """States in depth-first order: the depth, the last word and the weight of each one's phrase."""

    words: list[bytes]  # sorted
    depths: np.ndarray
    symbols: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_paths(cls, words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> Automaton:
        """From sorted phrases; states missing above the first one are added with weight 0."""
        above = [[*paths[0, :k], *[-1] * (LONGEST - k)] for k in range(1, int((paths[0] >= 0).sum()))]
        if above:
            paths, weights = np.concatenate([above, paths]), np.concatenate([np.zeros(len(above), np.int64), weights])
        depths = (paths >= 0).sum(axis=1)
        used, symbols = np.unique(paths[np.arange(len(paths)), depths - 1], return_inverse=True)
        return cls([words[i] for i in used], depths.astype(np.uint8), symbols.astype(np.int32), np.asarray(weights, np.int64))

    def paths(self) -> np.ndarray:
        """Word numbers of every state's phrase, -1 where it has no more words."""
        at = np.arange(len(self.depths))
        out = np.full((len(at), LONGEST), -1, np.int64)
        for k in range(1, LONGEST + 1):
            above = np.maximum.accumulate(np.where(self.depths == k, at, 0))
            out[:, k - 1] = np.where(self.depths >= k, self.symbols[above], -1)
        return out

    def columns(self) -> list[bytes]:
        # No word contains a space.
        return [b" ".join(self.words), self.depths.tobytes(), self.symbols.tobytes(), self.weights.tobytes()]

    @classmethod
    def of_columns(cls, words: bytes, depths: bytes, symbols: bytes, weights: bytes) -> Automaton:
        return cls(words.split(b" "), np.frombuffer(depths, np.uint8), np.frombuffer(symbols, np.int32), np.frombuffer(weights, np.int64))


def unite(automata: list[Automaton]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words, sorted phrases and summed weights of several automata."""
    words = sorted(set().union(*[a.words for a in automata]))
    number = {w: i for i, w in enumerate(words)}
    paths = []
    for a in automata:
        renumbered = np.array([number[w] for w in a.words] + [-1])
        paths.append(renumbered[a.paths()])
    paths, weights = sum_paths(np.concatenate(paths), np.concatenate([a.weights for a in automata]), len(words))
    return words, paths, weights


def _record(types: str, *values: list) -> pa.RecordBatch:
    """A small batch of named columns, given as ``name type, ...``."""
    fields = [field.split() for field in types.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[t]) for v, (_, t) in zip(values, fields)], [name for name, _ in fields])


class Shard:
    """Words of one language, collected until they are worth an automaton."""

    def __init__(self) -> None:
        self.texts: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.joined: list[np.ndarray] = []

    def add(self, data: np.ndarray, offsets: np.ndarray) -> int:
        found = split_words(data, offsets, _IN_WORD)
        if not len(found.starts):
            return 0
        ends = np.concatenate([[0], np.cumsum(_ENDS[found.data])])
        owners = found.owners()
        # Whether the next word follows in the same piece; the last one has none.
        joined = np.zeros(len(owners), bool)
        joined[:-1] = (owners[1:] == owners[:-1]) & (ends[found.starts[1:]] == ends[found.ends[:-1]])
        inside = np.zeros(len(found.data) + 1, np.int8)
        inside[found.starts] += 1
        inside[found.ends] -= 1
        self.texts.append(found.data[np.cumsum(inside[:-1], dtype=np.int8) > 0])
        self.lengths.append(found.ends - found.starts)
        self.joined.append(joined)
        return len(owners)

    def phrases(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Sorted words, and the distinct phrases with their counts."""
        lengths, joined = np.concatenate(self.lengths), np.concatenate(self.joined)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(self.texts))])
        coded = packed.dictionary_encode()
        order = pc.array_sort_indices(coded.dictionary).to_numpy()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        ids = number[coded.indices.to_numpy()]
        paths = np.full((LONGEST * len(ids), LONGEST), -1, np.int64)
        paths[:len(ids), 0] = ids
        starts, at = np.arange(len(ids)), len(ids)
        for k in range(1, LONGEST):
            starts = starts[:np.searchsorted(starts, len(ids) - k)]
            starts = starts[joined[starts + k - 1]]
            for j in range(k + 1):
                paths[at:at + len(starts), j] = ids[starts + j]
            at += len(starts)
        return coded.dictionary.take(pa.array(order)).to_pylist(), *sum_paths(paths[:at], None, len(order))


SHARDS = f"lang string, mark binary, n_words long, {AUTOMATON}"


def shard_automata(docs: DataFrame) -> DataFrame:
    """Blocks of the automata of every task's phrases, with their number of words and the phrase marked in them.

    Each automaton has a mark every ``BLOCK_STATES`` states from a random one on. Blocks
    themselves begin at much the same phrases in every automaton of a language, so borders
    taken from their ends would leave ranges that grow with the number of automata.
    """

    def blocks(shards: dict[str, Shard], random: np.random.Generator) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards.items():
            words, paths, counts = shard.phrases()
            marked = int(random.integers(BLOCK_STATES))
            for at in range(0, len(paths), BLOCK_STATES):
                part, weights = paths[at:at + BLOCK_STATES], counts[at:at + BLOCK_STATES]
                mark = b" ".join(words[i] for i in part[marked] if i >= 0) if marked < len(part) else None
                total = int(weights[part[:, 1] < 0].sum())
                columns = Automaton.of_paths(words, part, weights).columns()
                yield _record(SHARDS, [lang], [mark], [total], *[[c] for c in columns])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, size, random = defaultdict(Shard), 0, np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, _, data, offsets in text_slices(texts):
                    size += shards[lang].add(data, offsets)
                    if size >= SHARD_WORDS:
                        yield from blocks({k: s for k, s in shards.items() if s.lengths}, random)
                        shards, size = defaultdict(Shard), 0
        yield from blocks({k: s for k, s in shards.items() if s.lengths}, random)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, SHARDS)


def _border(lang: str, phrase: bytes) -> tuple:
    return lang.encode(), *phrase.split(b" ")


def range_borders(blocks: DataFrame) -> list[tuple]:
    """First phrases of the ranges: every so many marks in order, and each partition's first."""
    marks = blocks.select("lang", "mark").filter("mark is not null")
    in_order = marks.repartitionByRange("lang", "mark").sortWithinPartitions("lang", "mark")
    # The lower 33 bits count the rows of a partition.
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    chosen = in_order.withColumn("at", position).filter(F.col("at") % RANGE_MARKS == 0)
    return sorted({_border(r["lang"], bytes(r["mark"])) for r in chosen.collect()})


def united_counts(blocks: DataFrame, borders: list[tuple], least: int) -> DataFrame:
    """``(part, lang, automaton)`` of the phrases with at least ``least`` occurrences, one row for each range and language."""
    cut = f"part int, lang string, {AUTOMATON}"

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                automaton = Automaton.of_columns(*[row[c] for c in ("words", "depths", "symbols", "weights")])
                paths, lang = automaton.paths(), row["lang"].encode()

                def phrase(i: int) -> tuple:
                    return lang, *[automaton.words[k] for k in paths[i] if k >= 0]

                low, high = bisect_right(borders, phrase(0)), bisect_right(borders, phrase(len(paths) - 1))
                ends = [bisect_left(range(len(paths)), borders[b], key=phrase) for b in range(low, high)]
                for part, a, b in zip(range(low, high + 1), [0, *ends], [*ends, len(paths)]):
                    if a < b:
                        columns = Automaton.of_paths(automaton.words, paths[a:b], automaton.weights[a:b]).columns()
                        yield _record(cut, [part], [row["lang"]], *[[c] for c in columns])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        automata = [Automaton.of_columns(*row.values()) for row in table.select(["words", "depths", "symbols", "weights"]).to_pylist()]
        words, paths, weights = unite(automata)
        often = weights >= least
        rows = []
        if often.any():
            # A state above a frequent one is frequent as well, unless its range ends before it.
            rows = [_record(cut, [key[0].as_py()], [key[1].as_py()], *[[c] for c in Automaton.of_paths(words, paths[often], weights[often]).columns()])]
        return pa.Table.from_batches(rows, _record(cut, *[[]] * 6).schema)

    return blocks.drop("mark", "n_words").mapInArrow(split, cut).groupBy("part", "lang").applyInArrow(add, cut)


def frequent_phrases(counts: DataFrame) -> DataFrame:
    """``(part, lang, phrase, f)``: the phrases of the automata as rows."""
    out = "part int, lang string, phrase string, f long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a = Automaton.of_columns(*[row[c] for c in ("words", "depths", "symbols", "weights")])
                own = np.flatnonzero(a.weights)
                phrases = [b" ".join([a.words[k] for k in path if k >= 0]).decode() for path in a.paths()[own]]
                yield _record(out, [row["part"]] * len(own), [row["lang"]] * len(own), phrases, a.weights[own])

    return counts.mapInArrow(run, out)


def part_counts(parts: DataFrame, counts: DataFrame, borders: list[tuple]) -> DataFrame:
    """``(home, lang, phrase, f)``: occurrences of the phrases that each range asks for.

    A task composes the automaton of the phrases asked for in its range with that of the counts.
    """
    routed = "part int, home int, lang string, phrase string"
    out = "home int, lang string, phrase string, f long"

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, lang, phrase = (batch[c].to_pylist() for c in ("home", "lang", "phrase"))
            yield _record(routed, [bisect_right(borders, _border(a, b.encode())) for a, b in zip(lang, phrase)], home, lang, phrase)

    def compose(key: tuple, asked: pa.Table, counted: pa.Table) -> pa.Table:
        rows = asked.select(["home", "lang", "phrase"]).to_pydict()
        if not asked.num_rows or not counted.num_rows:
            return pa.Table.from_batches([], _record(out, *[[]] * 4).schema)
        automaton = Automaton.of_columns(*counted.select(["words", "depths", "symbols", "weights"]).to_pylist()[0].values())
        number = {w: i for i, w in enumerate(automaton.words)}
        # Both automata read the same word at every step; a phrase is lost where the counts have no such state.
        states = {tuple(path): w for path, w in zip(automaton.paths().tolist(), automaton.weights.tolist())}
        found = []
        for phrase in rows["phrase"]:
            path = [number.get(w, -2) for w in phrase.encode().split(b" ")]
            found.append(states.get((*path, *[-1] * (LONGEST - len(path))), 0))
        return pa.Table.from_batches([_record(out, rows["home"], rows["lang"], rows["phrase"], found)])

    asked = parts.select("home", "lang", "phrase").distinct().mapInArrow(route, routed)
    return asked.groupBy("part", "lang").cogroup(counts.groupBy("part", "lang")).applyInArrow(compose, out)


def cut_score() -> Column:
    """10^6 a^2 / (l r) in whole numbers, which may pass 64 bits on the way, rounded down."""
    a, left, right = (f"cast({c} as decimal(19,0))" for c in "alr")
    return F.expr(f"(1000000 * {a} * {a}) div ({left} * {right})")


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of the phrases of two or three words that hold together.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; phrases stay within
    a piece. ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n``
    all words of the language. The score is 10^6 a^2 / (l r), rounded down. Phrases with fewer
    than ``least`` occurrences are left out, and so are pairs that lie in a phrase of three
    words with ``contained_percent`` of their occurrences or more. Texts without a language
    count as ``und``; null and empty texts have no phrases; repeated rows count each time;
    other columns are ignored.
    """
    blocks = written(shard_automata(docs), "phrase-blocks", BLOCKS_READ)
    borders = range_borders(blocks)
    counts = written(united_counts(blocks, borders, least), "phrase-counts", BLOCKS_READ)
    phrases = frequent_phrases(counts).filter("instr(phrase, ' ') > 0").withColumnsRenamed({"part": "home", "f": "a"})
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("tail"))
    cuts = written(cuts, "phrase-cuts")
    parts = cuts.select("home", "lang", F.explode(F.array("head", "tail")).alias("phrase"))
    found = written(part_counts(parts, counts, borders), "part-counts")
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(found.withColumnsRenamed({"phrase": part, "f": count}), ["home", "lang", part])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut"))
    inner = cuts.select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase")).filter("instr(phrase, ' ') > 0")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language, ranked by score, then count, then the phrase itself.

    Each language is first ranked in groups, so that no task sorts all phrases of a common one.
    """
    phrases = find_collocations(read(spark, root, "documents"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    grouped = phrases.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS)))
    best = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).filter(F.col("rank") <= TOP_PHRASES)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= TOP_PHRASES).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
