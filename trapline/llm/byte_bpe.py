"""Byte-level BPE by longest matches: encoding and decoding with published rank files.

A rank file gives every token's bytes and the order in which pairs merge. The merges
themselves are never replayed over a text. An automaton over all tokens finds the
longest token at every byte of a piece; the encoder takes it, falls back to shorter
ones where two neighbours don't go together, and steps back where none does. Two tokens
go together if merging their joined bytes gives just these two, which is remembered
for each pair. Every piece has exactly one sequence in which all neighbours go together,
the one that the merges lead to, and each byte position is given up at most once, so the
work grows with the length of the piece alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.bpe import Remembered
from trapline.llm.storage import read

# How texts are cut into pieces that no token crosses, as the rank file's makers state it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker remembers the encoding of so many pieces, none longer than so many characters.
REMEMBERED_PIECES = 200_000
REMEMBERED_CHARS = 40
REMEMBERED_PAIRS = 500_000
# Characters of text whose results form one Arrow batch; a longer text has one of its own.
BATCH_CHARS = 4_000_000


class ByteEncoder:
    """Encodes and decodes by the contents of a rank file: a base64 token and its rank on every line."""

    def __init__(self, source: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = [line.split() for line in source.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        # Latin-1 has one character for every byte, so the automaton's letters are bytes.
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self._compatible)
        self.shorter = lru_cache(None)(self._shorter)
        self.pieces = Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes(), REMEMBERED_PIECES, REMEMBERED_CHARS)
        size = max(self.tokens) + 1
        self.lengths = np.zeros(size, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(size)), np.uint8)

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens after replaying the merges one by one: lowest rank first, leftmost among equals."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.lengths)) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] == len(self.lengths):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        pair = [self.tokens[left], self.tokens[right]]
        return self.merged(b"".join(pair)) == pair

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper beginning of this one."""
        data = self.tokens[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        longest = [0] * len(data)
        # Matches come by their last byte, so the longest from any byte comes last.
        for end, token in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - self.lengths[token]] = token
        found: list[int] = []
        open_ends = bytearray(b"\1") * (len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            end = at + len(self.tokens[token])
            if open_ends[end] and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at = end
                token = longest[at] if at < len(data) else 0
                continue
            following = self.shorter(token)
            while following is None:
                # Nothing goes on from here: no later token may end at this byte again.
                open_ends[at] = 0
                last = found.pop()
                at -= len(self.tokens[last])
                following = self.shorter(last)
            token = following
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


def rank_source(path: str | None = None) -> str:
    """Contents of a rank file; by default the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


@lru_cache(1)
def encoder_of(source: str) -> ByteEncoder:
    """The encoder of a rank file's contents, made once for each worker."""
    return ByteEncoder(source)


def _runs(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``BATCH_CHARS`` characters together."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > BATCH_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_documents(docs: DataFrame, source: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of every whole text.

    ``source`` is the content of a rank file. ``ids`` are packed as little-endian unsigned
    32-bit integers, the form in which token files are stored; ``decoded`` are the bytes
    that they stand for. There are no special tokens: their names are ordinary text. A null
    or empty text has no ids. Repeated rows give repeated rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            at = 0
            for texts in _runs([t or "" for t in batch["text"].to_pylist()]):
                ids = [encoder.encode(t) for t in texts]
                decoded = [encoder.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array([len(i) // 4 for i in ids]), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    ["doc_id", "n_tokens", "ids", "decoded"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def digest_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the packed ids and the decoded bytes, for every document."""
    encoded = encode_documents(read(spark, root, "documents"), rank_source())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
