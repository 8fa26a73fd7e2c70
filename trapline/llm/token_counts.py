"""Tokens per section of a document, from one encoding of the whole text.

Encoding each section alone would count differently from encoding the document,
since tokens can cross a boundary. So a text is encoded once, the tokens' byte
ranges are joined with the ranges of its sections, and a token that crosses a
boundary is allocated by a stated rule.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.byte_bpe import encoder_of
from trapline.llm.storage import read

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "majority")
SECTION_END = 0x0A
# The tokenizer library gives up on longer runs of white space, so longer texts go to an encoder that doesn't.
LIBRARY_CHARS = 900_000


def rank_file(path: str | None = None) -> bytes:
    """Contents of a rank file; by default the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def attribute(sizes: np.ndarray, section_ends: np.ndarray, rule: str = "majority") -> np.ndarray:
    """Tokens per section, given the tokens' lengths and the sections' ends in the same units.

    ``start``: a token belongs to the section that its first byte is in. ``majority``:
    to the one that holds most of its bytes, the earliest of those that tie.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    section = np.searchsorted(section_ends, starts, "right")
    if rule == "majority":
        crossing = np.flatnonzero(ends > section_ends[section]) if len(section) else section
        for i in crossing:
            last = int(np.searchsorted(section_ends, ends[i], "left"))
            cuts = np.concatenate([[starts[i]], section_ends[section[i]:last], [ends[i]]])
            section[i] += int(np.diff(cuts).argmax())
    return np.bincount(section, minlength=len(section_ends))


def section_tokens(docs: DataFrame, ranks: bytes, rule: str = "majority") -> DataFrame:
    """``(doc_id, n_tokens, sections)``: tokens of every whole text and of each of its lines.

    A section is a line with its line break; ``sections`` has one
    ``(start, end, n_tokens)`` per section, in bytes of the UTF-8 text, and their
    tokens add up to ``n_tokens``. Null and empty texts have no tokens and no
    sections. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}, expected one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = ["start", "end", "n_tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(shared.value)
        for batch in batches:
            totals, offsets, columns = [], [0], [[], [], []]
            for value in batch["text"]:
                text = value.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                if len(text) <= LIBRARY_CHARS:
                    ids = encoding.encode_to_numpy(text, disallowed_special=())
                else:
                    ids = np.frombuffer(encoder_of(shared.value.decode()).encode(text), "<u4")
                ends = np.flatnonzero(data == SECTION_END) + 1
                if len(data) and (not len(ends) or ends[-1] < len(data)):
                    ends = np.append(ends, len(data))
                totals.append(len(ids))
                offsets.append(offsets[-1] + len(ends))
                counts = attribute(sizes[ids], ends, rule) if len(ends) else ends
                for column, part in zip(columns, (np.append(0, ends[:-1])[:len(ends)], ends, counts)):
                    column.append(part.astype(np.int64))
            flat = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in columns]
            sections = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, fields))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals, pa.int64()), sections], ["doc_id", "n_tokens", "sections"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, sections array<struct<start: long, end: long, n_tokens: long>>")


def count_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its sections."""
    return section_tokens(read(spark, root, "documents"), rank_file())
