"""Byte-level BPE gives the ids that the tokenizer's own library gives, and decodes to the same bytes."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.samples import odd_documents
from trapline.llm import byte_bpe

ALPHABETS = ["ab", "the ing", "=-_ ", "\n\t  a", "éàüñ x", "日本語テキ", "😀👍🏽a", "0123456789 ab", "aaaaaaab", " 　\xa0a", "'st re"]


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.ByteEncoder(byte_bpe.rank_source())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_texts_encode_as_the_library_does(encoder, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(0, 80))) for _ in range(5000)]
    for text in [*texts, "-" * 3000, "é" * 3000, "<|endoftext|>"]:
        packed = encoder.encode(text)
        assert ids(packed) == library.encode_ordinary(text)
        assert encoder.decode(packed) == text.encode()


def test_every_token_and_long_runs(encoder):
    assert all(encoder.merged(token) == [token] for token in encoder.ranks)
    for run in (" " * 1_000_000, "\n" * 300_000 + "x", "x" * 300_000):
        assert encoder.decode(encoder.encode(run)) == run.encode()


def test_job_digests_every_row(spark, tmp_path, library):
    docs = odd_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r) for r in byte_bpe.digest_byte_tokens(spark, str(tmp_path)).collect()), key=str)
    want = []
    for row in docs.collect():
        tokens = library.encode_ordinary(row["text"] or "")
        want.append((row["doc_id"], len(tokens), hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((row["text"] or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert byte_bpe.encode_documents(docs, byte_bpe.rank_source()).count() == 0
