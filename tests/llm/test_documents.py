"""Operators on documents, against brute-force versions, exact round trips and held-out accuracy."""

import hashlib
import math
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_documents, prose
from trapline.llm import (
    bpe, decontamination, language_id, language_model, merkle, near_duplicates, personal_data, quality, token_counts, url_filter,
)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", lower(text))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def families(count, copies):
    """Families of near copies; their originals share most of their text, but less than copies do."""
    rng, start, texts = random.Random(8), prose(200, 240).split(), []
    for family in range(count):
        original = start + prose(201 + family, 60).split()
        for _ in range(copies):
            copy = list(original)
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    return texts


def test_similar_families_of_copies_are_not_paired_text_by_text(spark, monkeypatch):
    texts, second = families(2, 90), []
    pairs = near_duplicates.difference_pairs
    monkeypatch.setattr(near_duplicates, "difference_pairs", lambda *a: second.append(pairs(*a)) or second[-1])
    got = {i: tuple(r)[1:] for i, r in by_id(near_duplicates.near_duplicates(documents(spark, texts))).items()}
    assert got == groups(dict(enumerate(texts, 1)))
    assert len({component for _, component, _ in got.values()}) == 2
    assert second[0].count() <= len(texts)


def test_pairs_are_kept_by_the_sketch_of_their_union(spark):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 64, 400, np.uint64)) for _ in range(2)]
    sets += [np.unique(np.concatenate([sets[0][::2], sets[1][::2]])), sets[0][:-20], sets[0][:3], sets[0][:4], sets[0][:5]]
    rows = spark.createDataFrame([(i, s.view(np.int64).tolist()) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    pairs = spark.createDataFrame([(a, b, False) for a in range(7) for b in range(a)], "doc_id long, pivot long, more boolean")
    kept = {(r["doc_id"], r["pivot"]) for r in near_duplicates.similar_by_sketch(pairs, rows).collect()}
    # Of 3, 4 and 5 common values, 3 of 5 are too few.
    assert kept == {(3, 0), (5, 4), (6, 5)}


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [prose(i, rng.randint(1, 90)) for i in range(40)]
    for base in (prose(100, 150), prose(101, 80)):
        for _ in range(60):
            copy = base.split()
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(len(copy))] = prose(rng.random(), 1)
            texts.append(" ".join(copy))
    # A passage that every other text quotes must not join them.
    texts = [t + " " + prose(200, 12) if i % 2 else t for i, t in enumerate(texts)]
    texts += ["one two", "One  two", "", None]
    docs = documents(spark, texts)
    got = {i: tuple(r)[1:] for i, r in by_id(near_duplicates.near_duplicates(docs)).items()}
    assert got == groups(dict(enumerate(texts, 1)))


def test_similar_families_of_copies_are_kept_apart(spark):
    rng, texts = random.Random(3), []
    base = prose(100, 200).split()
    for family in range(3):
        # Each family replaces a passage of its own, so that two families have a similarity of about 0.6.
        own = base[:60 * family] + prose(300 + family, 45).split() + base[60 * family + 45:]
        for _ in range(80):
            copy = own.copy()
            for _ in range(rng.randint(1, 2)):
                copy[rng.randrange(len(copy))] = prose(rng.random(), 1)
            texts.append(" ".join(copy))
    got = {i: tuple(r)[1:] for i, r in by_id(near_duplicates.near_duplicates(documents(spark, texts))).items()}
    assert got == groups(dict(enumerate(texts, 1)))
    assert len({component for _, component, _ in got.values()}) >= 3


def test_benchmark_overlap_equals_a_search_for_every_window(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcé", k=rng.choice([0, 3, 9, 10, 11, 30, 200]))) for _ in range(80)] + [None]
    items = [" ".join(rng.choices("abcé", k=rng.choice([6, 8, 9, 10, 14, 40]))) for _ in range(12)] + ["..", None]
    windows = {}
    for i, item in enumerate(items):
        w = (item or "").replace(".", "").split()
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    want = {}
    for d, text in enumerate(texts, 1):
        w, hit, found = (text or "").split(), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want[d] = (len(w), len(hit), sorted(found))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = by_id(decontamination.benchmark_overlap(documents(spark, texts), tests))
    assert {i: (r["n_words"], r["n_hit"], r["item_ids"]) for i, r in got.items()} == want
    assert any(n for _, n, _ in want.values())


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [prose(1), prose(2, lang="fr"), "It's ΑΣ Σ. é é́", "a<|endoftext|>b <|startoftext|>", "ab" * 3000, "日本 😀👍🏽 1234", " ", "", None]
    got = by_id(bpe.encode_documents(documents(spark, texts), bpe.tokenizer_source(path)))
    for i, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices("a@..-1234_%+ ()", k=rng.randint(0, 50)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        spans = personal_data.find_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == mails
        assert [s[1:] for s in spans if s[0] == "ip"] == ips


def test_terms_that_give_an_entity_away_are_hidden_with_it(spark):
    # Made-up address and name: "zorblatt" stands beside the address in different passages and nowhere else.
    texts = [f"{prose(i, 20)} zorblatt jo@mail.example.com {prose(i + 50, 20)}" for i in range(3)] + [prose(i) for i in range(100, 140)]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    spans = personal_data.find_personal_data(docs)
    clean = by_id(personal_data.redact(docs, spans))
    for i in (1, 2, 3):
        assert "zorblatt" not in clean[i]["text"] and "jo@mail" not in clean[i]["text"] and "[email]" in clean[i]["text"]
        assert clean[i]["n_chars"] == len(clean[i]["text"])
    assert clean[10]["text"] == texts[9]


def test_telling_terms_are_hidden_in_the_whole_text(spark):
    # Made-up address and name: the name stands in the heading and the signature, never near the address.
    texts = [f"Zorblatt é\n{prose(i, 30)} jo@mail.example.com {prose(i + 50, 30)}\nyours, ZORBLATT" for i in range(3)]
    docs = documents(spark, texts + [prose(i) for i in range(100, 140)])
    clean = by_id(personal_data.redact(docs, personal_data.find_personal_data(docs)))
    for i in (1, 2, 3):
        assert "zorblatt" not in clean[i]["text"].lower()


def test_copies_neither_hide_nor_make_telling_terms(spark):
    # Made-up addresses and names: one contact line in many documents, one in two texts with many copies, one in copies of one text.
    texts = [f"{prose(i, 20)}\nask zorblatt jo@mail.example.com today" for i in range(8)]
    texts += [f"{prose(i, 20)} quimby {prose(i + 9, 9)} al@mail.example.com" for i in (20, 21) for _ in range(20)]
    texts += [f"{prose(30, 20)} wexford di@mail.example.com"] * 20 + [prose(i) for i in range(100, 160)]
    docs = documents(spark, texts)
    clean = by_id(personal_data.redact(docs, personal_data.find_personal_data(docs)))
    left = " ".join(r["text"] for r in clean.values())
    assert "zorblatt" not in left and "quimby" not in left and left.count("wexford") == 20


def test_card_and_phone_checks():
    # The standard test number of a payment network, and a number from the range reserved for fiction.
    assert personal_data.find_spans("pay 4111 1111 1111 1111 now") == [("card", 4, 23)]
    assert personal_data.find_spans("pay 4111 1111 1111 1112 now") == []
    assert personal_data.find_spans("call +1 (555) 010-9999.") == [("phone", 5, 22)]


def test_repeated_rows_and_rows_without_id_are_redacted_once(spark):
    # Addresses made up for the test.
    rows = [(1, "ask jo@mail.example.com"), (1, "ask jo@mail.example.com"), (1, "or al@mail.example.com now"), (None, "ask jo@mail.example.com"), (None, "nothing"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = personal_data.redact(docs, personal_data.find_personal_data(docs)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, "ask [email]"), (1, "ask [email]"), (1, "or [email] now"), (None, "ask [email]"), (None, "nothing"), (2, None)]))


def test_long_runs_of_white_space_have_their_tokens(spark):
    texts = [" " * 1_200_000 + "x", "\n" * 1_100_000]
    got = by_id(token_counts.section_tokens(documents(spark, texts), token_counts.rank_file()))
    assert [len(got[i]["sections"]) for i in (1, 2)] == [1, 1_100_000]
    assert all(sum(s["n_tokens"] for s in got[i]["sections"]) == got[i]["n_tokens"] > 0 for i in (1, 2))


def test_newly_assigned_letters_encode_as_symbols():
    tokenizer = Tokenizer.from_str(bpe.tokenizer_source())
    encoder = bpe.WordEncoder(bpe.tokenizer_source())
    codes = [c for c in range(0x80, 0x110000) if unicodedata.category(chr(c)) == "Cn"][::97]
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)}1" for c in [0x209D, *codes]]
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text)[0], np.int32).tolist() == encoded.ids, hex(ord(text[1]))


def test_fingerprints_compare_and_locate_edits(spark):
    texts = [prose(i, 80).replace(". ", ".\n") for i in range(30)] + ["", None, "ab"]
    got = by_id(merkle.compare_with_edits(documents(spark, texts)))
    for i, text in enumerate(texts):
        text, after, row = text or "", texts[(i + 1) % len(texts)] or "", got[i + 1]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
    assert all(got[i]["near_edited"] > 0.3 > got[i]["near_next"] for i in range(1, 30))
    pair = spark.createDataFrame([("one\ntwo\n\nthree\nfour", "one\ntwo\n\nthree\nfive")], "a string, b string")
    place = pair.select(merkle.changed_paragraphs(merkle.tree(F.col("a")), merkle.tree(F.col("b"))).alias("p")).first()["p"]
    assert [tuple(p) for p in place] == [(1, 1)]


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = [(i, prose(i, 40, lang), lang) for i in range(200) for lang in [("en", "fr")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 100"))
    mixed = spark.createDataFrame([(999, prose(1, 30) + " " + prose(2, 12, "fr")), (998, "12 + 3"), (997, None)], "doc_id long, text string")
    got = by_id(language_id.identify(docs.filter("doc_id >= 100").select("doc_id", "text").union(mixed), model))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows if i >= 100)
    assert got[999]["lang_pred"] == "en" and [s["lang"] for s in got[999]["spans"]] == ["en", "fr"]
    assert got[998]["lang_pred"] == got[997]["lang_pred"] == "und"


def test_languages_in_any_script(spark):
    # Made-up words: syllables of each script in random order.
    first = {"am": 0x1210, "gu": 0xA95, "km": 0x1780, "te": 0xC15, "ii": 0xA000, "osa": 0x104B0}
    rng = random.Random(2)
    rows = [(i, " ".join("".join(chr(first[lang] + rng.randrange(16)) for _ in range(4)) for _ in range(30)) + " ok the", lang)
            for i in range(120) for lang in [[*first][i % 6]]]
    docs = spark.createDataFrame(rows + [(i, prose(i), "en") for i in range(200, 220)], "doc_id long, text string, lang string")
    got = by_id(language_id.identify(docs, language_id.train(docs.filter("doc_id < 60 or doc_id >= 200"))))
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.9 for i, _, lang in rows)
    only_english = by_id(language_id.identify(docs, language_id.train(docs.filter("lang = 'en'"))))
    assert {(only_english[i]["lang_pred"], only_english[i]["score"]) for i, _, _ in rows} == {("en", 0.0)}


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.normal(0, 3, (5, 2))
        paths = [[n >> i & 1 for i in range(5)] for n in range(32)]
        value = [sum(scores[range(5), p]) - 2 * np.count_nonzero(np.diff(p)) for p in paths]
        assert language_id.viterbi(scores, 2.0).tolist() == paths[int(np.argmax(value))]


def test_base_scores_equal_direct_counts(spark):
    texts = [prose(i, 40) for i in range(60)] + ["", None, "unheard-of"]
    docs = documents(spark, texts)
    training = F.col("doc_id") <= 40
    got = by_id(language_model.score_documents(docs, training, language_model.vocabulary_pieces(), frequent_words=20))
    tokens = [[*words(t), "\n"] for t in texts]
    counts = Counter(w for t in tokens[:40] for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens, 1):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0


def test_words_of_a_language_make_its_texts_likelier(spark):
    rows = [(i, prose(i, 40, ("en", "fr")[i % 2]), ("en", "fr")[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces, training = language_model.vocabulary_pieces(), F.col("doc_id") < 150
    apart = by_id(language_model.score_documents(docs, training, pieces, lang=F.col("lang")))
    together = by_id(language_model.score_documents(docs, training, pieces))
    assert all(apart[i]["score"] > together[i]["score"] for i in range(150, 200))
    assert all(apart[i]["base_score"] == pytest.approx(together[i]["base_score"]) for i in range(200))


def test_rare_languages_do_not_count_with_the_most_common_one(spark):
    langs = ["a"] * 4 + [x for x in "bcdefgh" for _ in range(3)] + ["i", "i", "j", None]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(langs)], "doc_id long, lang string")
    number, texts = language_model.number_languages(docs, F.lit(True), F.col("lang"))
    assert texts == [5, *[3] * 7, 3]
    assert [r[0] for r in docs.orderBy("doc_id").select(number).collect()][-4:] == [8, 8, 8, 0]


def test_long_unseen_words_cost_by_their_length(spark):
    # Made-up runs without spaces, as in Chinese or encoded data.
    texts = [prose(i) for i in range(20)] + ["日本語" * 300, "日本語" * 600, "日本語" * 1200]
    got = by_id(language_model.score_documents(documents(spark, texts), F.col("doc_id") <= 20, language_model.vocabulary_pieces()))
    short, middle, long = (got[i]["score"] for i in (21, 22, 23))
    assert long < middle < short < -300 and (long - middle) / (middle - short) == pytest.approx(2, rel=0.01)


def test_lattice_sums_all_segmentations():
    chances = {b" ": 0.1, b"a": 0.2, b"b": 0.3, b" a": 0.15, b"ab": 0.25}
    pieces = language_model.Pieces(list(chances), np.log([list(chances.values())]))

    def total(rest):
        return 1.0 if not rest else sum(p * total(rest[len(s):]) for s, p in chances.items() if rest.startswith(s))

    names = ["a", "ab", "abab", "bbbab"]
    assert np.exp(pieces.log_probability(pa.array(names))[0]) == pytest.approx([total(b" " + n.encode()) for n in names])


def test_quality_of_held_out_documents(spark):
    # Bad texts made up for the test: shouting and symbols after a line of plain prose.
    texts = [prose(i) if i % 3 else f"{prose(i, 8)}\n" + " ".join(w.upper() + "!!" for w in prose(i).split()) for i in range(300)]
    docs = spark.createDataFrame([(i, t, int(i % 3 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    model = quality.train(docs, docs.filter("doc_id < 200"))
    got = by_id(quality.score_quality(docs, model))
    assert sum((got[i]["score"] >= 0.7) == (i % 3 > 0) for i in range(200, 300)) >= 98


def test_section_tokens_add_up(spark):
    texts = [prose(i).replace(". ", ".\n") for i in range(5)] + ["a\n\n\nb", "\n", "", None, "日本\n語"]
    for rule in token_counts.RULES:
        for i, row in by_id(token_counts.section_tokens(documents(spark, texts), token_counts.rank_file(), rule)).items():
            assert sum(s["n_tokens"] for s in row["sections"]) == row["n_tokens"]
            assert len(row["sections"]) == len((texts[i - 1] or "").splitlines())
    sizes, ends = np.array([3, 4, 5]), np.array([4, 12])
    assert token_counts.attribute(sizes, ends, "start").tolist() == [2, 1]
    assert token_counts.attribute(sizes, ends, "majority").tolist() == [1, 2]


def test_url_rules_and_model(spark):
    urls = [f"https://news{i}.example.com/de/{i}" for i in range(60)] + [f"http://casino-{i}.example.net/fr/win{i}" for i in range(60)]
    urls += ["http://casino-7.example.org/fr/win5", "http://News1.example.org/de/4", "HTTP://X.COM/a?b", "no address", None, "http://www.example.com/en/1#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.SITE_RULES).collect()}
    assert [got[i]["verdict"] for i in (120, 121)] == ["block", "allow"]
    assert tuple(got[122])[1:5] == ("x.com", "/a", "com/", "allow")
    assert tuple(got[124])[1:] == ("", "", None, "allow", 0.0)
    assert tuple(got[123])[1:4] == ("", "", None) and got[123]["ratio"] != 0 and (got[123]["verdict"] == "allow") == (got[123]["ratio"] > 0)
    assert got[125]["rule"] == "www.example.com/en/"


def operators(spark, docs):
    items = spark.createDataFrame([(1, prose(3, 20)), (2, None)], "item_id long, text string")
    labelled = docs.withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    return {
        "near_duplicates": lambda: near_duplicates.near_duplicates(docs),
        "benchmark_overlap": lambda: decontamination.benchmark_overlap(docs, items),
        "encode": lambda: bpe.encode_documents(docs, bpe.tokenizer_source()),
        "personal_data": lambda: personal_data.find_personal_data(docs),
        "fingerprints": lambda: merkle.compare_with_edits(docs),
        "language": lambda: language_id.identify(docs, language_id.train(docs)),
        "language_model": lambda: language_model.score_documents(docs, F.col("doc_id") > 5, language_model.vocabulary_pieces()),
        "quality": lambda: quality.score_quality(docs, quality.train(labelled, labelled)),
        "section_tokens": lambda: token_counts.section_tokens(docs, token_counts.rank_file()),
        "urls": lambda: url_filter.judge_urls(docs.selectExpr("doc_id as page_id", "text as url", "value as host"), url_filter.SITE_RULES),
    }


@pytest.mark.parametrize("name", [
    "near_duplicates", "benchmark_overlap", "encode", "personal_data", "fingerprints", "language", "language_model", "quality",
    "section_tokens", "urls",
])
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_documents(spark)
    assert operators(spark, docs)[name]().count() == docs.count()
    assert operators(spark, docs.limit(0))[name]().count() == 0
