"""Collocations against direct counting, over shards and ranges small enough to have many."""

import random
import re
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from tests.llm.samples import documents, odd_documents
from trapline.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows, least, top):
    """What the job must return, from counting every phrase in memory."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for k in (1, 2, 3):
                for i in range(len(found) - k + 1):
                    counts[lang][tuple(found[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        often, longer = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in often.items():
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        scored = []
        for p, a in often.items():
            if not longer[p] or 2 * longer[p] < a:
                cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-cut[0], -a, " ".join(p).encode(), *cut[2:]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus(seed, texts):
    """Made-up texts in which some words keep close company, one pair holding a third of all words."""
    rng = random.Random(seed)
    words = ["the", "of", "New", "York", "new", "étude", "日本", "\x01x", "x\x01", "a", "B", "zz"]
    return ["".join(rng.choice(["the of ", *[w + rng.choice([" ", " ", "\t", ". ", "\n", ", "]) for w in words]]) for _ in range(80)) for _ in range(texts)]


def test_job_equals_direct_counting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 3000)
    monkeypatch.setattr(collocations, "BLOCK_STATES", 50)
    monkeypatch.setattr(collocations, "RANGE_MARKS", 7)
    docs = documents(spark, corpus(3, 150)).selectExpr("* except (lang)", "case doc_id % 4 when 0 then null when 1 then 'fr' else 'en' end lang")
    docs = docs.unionByName(odd_documents(spark))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in collocations.best_collocations(spark, str(tmp_path)).collect())
    want = counted([(r["lang"], r["text"]) for r in docs.collect()], 10, 2000)
    assert len(want) > 100 and got == want


def test_scores_are_exact_beyond_64_bits(spark):
    values = [(3 * 10**12 + 7, 3 * 10**12 + 8, 9 * 10**12), (10**12 - 1, 10**12, 10**12), (10, 10, 10)]
    rows = spark.createDataFrame([(*v,) for v in values], "a long, l long, r long").select(collocations.cut_score().alias("score")).collect()
    assert [r["score"] for r in rows] == [10**6 * a * a // (left * right) for a, left, right in values]


def test_no_phrases(spark):
    docs = documents(spark, [None, "", " . "])
    assert collocations.find_collocations(docs).count() == 0
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_ranges_stay_even_over_many_alike_automata(spark, monkeypatch):
    """Sixty automata of the same made-up text give borders all over its phrases, not only where their blocks begin."""
    monkeypatch.setattr(collocations, "BLOCK_STATES", 400)
    monkeypatch.setattr(collocations, "RANGE_MARKS", 4)
    text = " ".join(f"w{i:03}" for i in range(300))
    docs = documents(spark, [text] * 60).repartition(60)
    borders = collocations.range_borders(collocations.written(collocations.shard_automata(docs), "test-blocks"))
    # 900 phrases make three blocks of each automaton, so block starts would give three borders.
    assert len(borders) > 20


def test_few_large_rows_are_read_at_once(spark):
    blocks = collocations.written(spark.range(100).coalesce(1), "test-groups", 5)
    [file] = blocks.inputFiles()
    found = pq.read_metadata(unquote(urlparse(file).path))
    assert [found.row_group(i).num_rows for i in range(found.num_row_groups)] == [5] * 20
