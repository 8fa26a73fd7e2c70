"""Byte-pair encoding and decoding of documents with a published vocabulary.

The encoder follows the rules of a tokenizer file with word-end markers
(``end_of_word_suffix``): text is composed (NFC), white space collapses, case is
folded, words are cut out, and each word's bytes are merged pair by pair.

The next merge of a word is always the leftmost among those of lowest rank. A
segment tree over the ranks of adjacent pairs has it at its root; a merge changes
three leaves, so a word of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from trapline.llm.storage import read

# Words whose encoding a worker remembers, and their greatest length; the others are encoded again.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 40
NO_MERGE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """Results of a function of one string; those of short strings are kept, while there is room."""

    def __init__(self, compute: Callable[[str], object], size: int, chars: int) -> None:
        self.compute, self.size, self.chars = compute, size, chars

    def __missing__(self, word: str) -> object:
        found = self.compute(word)
        if len(word) <= self.chars and len(self) < self.size:
            self[word] = found
        return found


def _ranges(codes: list[int]) -> str:
    """Code points as the inside of a regex class."""
    starts = [c for c, before in zip(codes, [-1, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -1]) if c != after - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


def newer_characters() -> tuple[str, str]:
    """Letters and digits that Python's Unicode tables lack, and those of them that are symbols to tokenizer files.

    Python, the pattern library and the tokenizer library each follow a Unicode version of their own.
    """
    known = regex.compile(r"[\p{L}\p{N}]")
    newer = [c for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    split = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]"), "removed")
    letters = set("".join(piece for piece, _ in split.pre_tokenize_str("".join(map(chr, newer)))))
    return _ranges(newer), _ranges([c for c in newer if chr(c) not in letters])


class RankTree:
    """Minimum over the ranks of adjacent pairs, with point updates."""

    def __init__(self, ranks: list[int]) -> None:
        self.size = 1 << max(len(ranks) - 1, 0).bit_length()
        self.tree = tree = [NO_MERGE] * self.size + ranks + [NO_MERGE] * (self.size - len(ranks))
        for i in range(self.size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b

    def smallest(self) -> int:
        return self.tree[1]

    def set(self, i: int, rank: int) -> None:
        tree, i = self.tree, i + self.size
        tree[i] = rank
        while i > 1:
            beside = tree[i ^ 1]
            if beside < rank:
                rank = beside
            i >>= 1
            if tree[i] == rank:
                return
            tree[i] = rank


class WordEncoder:
    """Encodes and decodes texts by the contents of a tokenizer JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + end] for s in symbols]
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        newer, symbols = newer_characters()
        self.newer = regex.compile(f"[{newer}]" if newer else r"(?!)")
        # Most texts have no character from the first of them on, which is told much faster.
        self.beyond = regex.compile(f"[{newer[:10]}-\\U0010ffff]" if newer else r"(?!)")
        without = regex.sub(r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{symbols}]]", pattern) if symbols else pattern
        self.careful_words = regex.compile(without, regex.V1)
        self.careful_form = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known = Remembered(self._word, REMEMBERED_WORDS, REMEMBERED_CHARS)

    def merge(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode()
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        n, merges = len(ids), self.merges
        if n == 1:
            return ids
        # Leaves hold rank * n + position, so that the leftmost pair wins among equal ranks.
        none = (NO_MERGE, 0)
        tree = RankTree([m[0] * n + i if (m := merges.get(pair)) else NO_MERGE for i, pair in enumerate(zip(ids, ids[1:]))])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (found := tree.smallest()) < NO_MERGE:
            i = found % n
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            after[i] = right = after[gone]
            if gone < n - 1:
                tree.set(gone, NO_MERGE)
            if right < n:
                before[right] = i
                rank = merges.get((ids[i], ids[right]), none)[0]
                tree.set(i, rank * n + i if rank < NO_MERGE else NO_MERGE)
            else:
                tree.set(i, NO_MERGE)
            left = before[i]
            if left >= 0:
                rank = merges.get((ids[left], ids[i]), none)[0]
                tree.set(left, rank * n + left if rank < NO_MERGE else NO_MERGE)
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> tuple[bytes, str]:
        ids = self.merge(word)
        return np.array(ids, np.int32).tobytes(), self.decode(ids)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own strings, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        if not text.isascii():
            if self.beyond.search(text) and self.newer.search(text):
                return list(map(self.known.__getitem__, self.careful_words.findall(self.careful_form.normalize_str(text))))
            # Case folding goes letter by letter: a capital sigma has one small form wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return list(map(self.known.__getitem__, self.words.findall(text.lower())))

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text as packed 32-bit integers, and the text that they decode to."""
        parts = []
        if "<|" in text:
            for piece in self.specials.split(text):
                if piece in self.special:
                    parts.append((np.int32(self.special[piece]).tobytes(), piece))
                else:
                    parts += self._plain(piece)
        else:
            parts = self._plain(text)
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])


def tokenizer_source(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the word-end vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(1)
def _encoder(source: str) -> WordEncoder:
    return WordEncoder(source)


def encode_documents(docs: DataFrame, source: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every whole text.

    ``source`` is the content of a tokenizer file; it is sent to the executors, which
    need no copy. Special tokens written out in a text get their own ids. A null text
    counts as empty: no ids, and an empty decoded text. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, decoded = zip(*[encoder.encode(t or "") for t in part["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(decoded)], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def digest_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text, for every document."""
    encoded = encode_documents(read(spark, root, "documents"), tokenizer_source())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
