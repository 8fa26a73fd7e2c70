"""Personal data in documents, and the words in them that would give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Hiding those is not enough where another word names the same person: if a rare
term keeps appearing in the documents that hold one address, reading the term
reveals the address, wherever in the text it stands.
Corpus co-occurrence measures that. The pointwise mutual information of a term and
an entity, divided by the information that the entity itself carries, is the share
of it that the term discloses. Terms above one threshold are generalised, those
above a higher one are removed, at every place in the documents that hold the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.bitfilter import build_filter, matches
from trapline.llm.storage import read, written
from trapline.llm.wordarrays import ALPHANUMERIC, split_words, text_slices, word_hashes

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "generalised", "removed"]
# A term must share this many documents with the entity; exact copies of a text count as one document everywhere.
MIN_DOCUMENTS = 2
# Natural log of how much likelier the shared documents are than by chance: 3 is about 20 times.
LEAST_EVIDENCE = 3.0
GENERALISE_FROM = 0.5
REMOVE_FROM = 0.8

# Pairs of entity and term handed on together.
PAIRS_AT_ONCE = 1 << 18

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind change no match: they only stop hopeless retries within one run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_LOWER = str.maketrans({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a dotted domain, found from each ``@`` outwards."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            low = domain.end()
            yield start, low
        at = text.find("@", max(low, at + 1))


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind and then start, in code points."""
    spans = [("email", *s) for s in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append(("phone", m.start(), m.end()))
    return spans


def _entities(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """Hashes of the different addresses and numbers that the spans name."""
    names = {f"{kind}:" + (_NOT_DIGIT.sub("", text[s:e]) if kind in ("card", "phone") else text[s:e].translate(_LOWER)) for kind, s, e in spans}
    return word_hashes(sorted(names)).view(np.int64).tolist()


_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, entities array<long>, text string, copy long"


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans, entities, text, copy)``: pattern matches of every text; ``text`` is null where there are none.

    ``copy`` is the same for equal texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, entities, texts = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = find_spans(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                entities.append(_entities(text, found) if found else [])
                texts.append(text if found else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, _SPAN), pa.array(entities, pa.list_(pa.int64())), pa.array(texts, pa.string()),
                 batch["copy"]], ["doc_id", "spans", "entities", "text", "copy"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _copy()).mapInArrow(run, FOUND)


def _copy() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("copy")


def _count_texts(rows: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, n)``: different texts by key, from ``(*keys, copy)`` with a row per document; ``copy`` is null for texts without copies."""
    once = rows.groupBy(*keys, "copy").agg(F.count(F.lit(1)).alias("n"))
    return once.groupBy(*keys).agg(F.sum(F.when(F.col("copy").isNull(), F.col("n")).otherwise(1)).alias("n"))


def _copies(values: np.ndarray, repeated: np.ndarray) -> pa.Array:
    """``copy`` for texts that may have copies, else null, so that most rows add up before they travel."""
    return pa.array(values, mask=~matches(repeated, values))


def count_documents(docs: DataFrame, terms: DataFrame, repeated: Broadcast) -> DataFrame:
    """``(term, documents)``: how many of all documents hold each of the given terms."""
    known = build_filter(terms, "term")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch["copy"].to_numpy()
            for start, end, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                hit = matches(known.value, hashes)
                found = np.unique(np.column_stack([hashes[hit].view(np.int64), words.owners()[hit]]), axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, 0]), _copies(copies[start:end][found[:, 1]], repeated.value)], ["term", "copy"])

    held = docs.select(F.col("text").cast("string"), _copy()).mapInArrow(run, "term long, copy long")
    return _count_texts(held, "term").withColumnRenamed("n", "documents").join(terms.select("term").distinct(), "term", "left_semi")


def _known_entities(batch: pa.RecordBatch, known: np.ndarray) -> list[np.ndarray]:
    """The entities of each text that may be in the filter ``known``."""
    own = [np.array(e, np.int64) for e in batch["entities"].to_pylist()]
    return [e[matches(known, e)] for e in own]


def terms_of_holders(holders: DataFrame, entities: Broadcast) -> DataFrame:
    """``(term)``: the words of texts that hold one of the entities, those found in at least ``MIN_DOCUMENTS`` of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holds = np.array([len(e) > 0 for e in _known_entities(batch, entities.value)], bool)
            for _, _, data, offsets in text_slices(batch["text"].filter(pa.array(holds))):
                words = split_words(data, offsets, ALPHANUMERIC)
                found = np.unique(np.column_stack([words.hashes().view(np.int64), words.owners()]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0])], ["term"])

    found = holders.select("entities", "text").mapInArrow(run, "term long")
    return found.groupBy("term").count().filter(F.col("count") >= MIN_DOCUMENTS).select("term")


def count_together(holders: DataFrame, entities: Broadcast, terms: Broadcast, repeated: Broadcast) -> DataFrame:
    """``(entity, term, together)``: how many documents hold both."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, copies = _known_entities(batch, entities.value), _copies(batch["copy"].to_numpy(), repeated.value).to_pylist()
            for start, _, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                hit = matches(terms.value, hashes)
                pairs, size = [], 0
                for i, (a, b) in enumerate(zip(words.first, words.first[1:]), start):
                    found = np.unique(hashes[a:b][hit[a:b]]).view(np.int64)
                    for entity in own[i] if len(found) else []:
                        pairs.append((pa.array(np.full(len(found), entity)), pa.array(found), pa.array([copies[i]] * len(found), pa.int64())))
                        size += len(found)
                        if size >= PAIRS_AT_ONCE:
                            yield _pairs(pairs)
                            pairs, size = [], 0
                if pairs:
                    yield _pairs(pairs)

    found = holders.select("entities", "text", "copy").mapInArrow(run, "entity long, term long, copy long")
    return _count_texts(found, "entity", "term").withColumnRenamed("n", "together")


def _pairs(pairs: list[tuple[pa.Array, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.concat_arrays(column) for column in zip(*pairs)], ["entity", "term", "copy"])


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``(entity, term, disclosure)``: the share of an entity's information that a term in its documents reveals.

    Only shares from ``GENERALISE_FROM`` on are given, and only where chance would hardly bring the two together so often.
    """
    copies = found.groupBy("copy").count()
    n = float(max(copies.count(), 2))
    repeated = build_filter(copies.filter(F.col("count") > 1), "copy")
    holders = found.filter("text is not null")
    entities = holders.select(F.explode("entities").alias("entity"), "copy").distinct().groupBy("entity").agg(
        F.count(F.lit(1)).alias("holding")).filter(F.col("holding") >= MIN_DOCUMENTS)
    known = build_filter(entities, "entity")
    counted = written(count_documents(docs, written(terms_of_holders(holders, known), "holder-terms"), repeated), "term-documents")
    # A term in more documents than this cannot reach the threshold, even if it stands in all that hold the entity.
    most = n * ((entities.agg(F.max("holding")).first()[0] or 0) / n) ** GENERALISE_FROM
    rare = counted.filter(F.col("documents") <= most * (1 + 1e-9))
    together = count_together(holders, known, build_filter(rare, "term"), repeated).filter(F.col("together") >= MIN_DOCUMENTS)
    information = F.log(n / F.col("holding"))
    mutual = F.log(F.col("together") * n / (F.col("documents") * F.col("holding")))
    apart = F.col("documents") - F.col("together")
    # Log-likelihood ratio of the term's documents: with the entity as often as seen, against as often as in any document.
    evidence = F.col("together") * mutual + F.when(apart > 0, apart * F.log(apart / F.col("documents") / (1 - F.col("holding") / n))).otherwise(0)
    return together.join(entities, "entity").join(rare, "term").filter((information > 0) & (evidence >= LEAST_EVIDENCE)).select(
        "entity", "term", F.least(F.lit(1.0), mutual / information).alias("disclosure")).filter(F.col("disclosure") >= GENERALISE_FROM)


def _outside(spans: list[dict], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the ranges that overlap none of the spans."""
    spans = sorted((s["start"], s["end"]) for s in spans)
    reach = np.maximum.accumulate([0, *[e for _, e in spans]])
    return reach[np.searchsorted([s for s, _ in spans], ends)] <= starts


def locate_terms(holders: DataFrame, telling: DataFrame) -> DataFrame:
    """``(doc_id, copy, entity, term, start, end)``: every place of a telling term in the texts that hold its entity, outside their spans."""
    entities, terms = build_filter(telling, "entity"), build_filter(telling, "term")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, spans = _known_entities(batch, entities.value), batch["spans"].to_pylist()
            for first, _, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                hit = matches(terms.value, hashes)
                # Code points before each byte.
                before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    at = a + np.flatnonzero(hit[a:b])
                    if not len(at) or not len(own[first + i]):
                        continue
                    starts, ends = before[words.starts[at]] - before[offsets[i]], before[words.ends[at]] - before[offsets[i]]
                    free = _outside(spans[first + i], starts, ends)
                    term, starts, ends = hashes[at[free]].view(np.int64), starts[free], ends[free]
                    for entity in own[first + i]:
                        yield pa.RecordBatch.from_arrays(
                            [*[pa.array([batch[c][first + i].as_py()] * len(term), pa.int64()) for c in ("doc_id", "copy")],
                             pa.array(np.full(len(term), entity)), pa.array(term), pa.array(starts), pa.array(ends)],
                            ["doc_id", "copy", "entity", "term", "start", "end"])

    places = holders.select("doc_id", "copy", "spans", "entities", "text").mapInArrow(
        run, "doc_id long, copy long, entity long, term long, start long, end long")
    return places.join(telling, ["entity", "term"])


def _same_text(doc_id: str | Column, copy: str | Column) -> Column:
    """Whether ``_doc`` and ``_copy`` name this row's text; a null id is an id like any other."""
    doc_id, copy = (F.col(c) if isinstance(c, str) else c for c in (doc_id, copy))
    return F.col("_doc").eqNullSafe(doc_id) & (F.col("_copy") == copy)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, copy, spans)`` for every document; spans are sorted by kind, as in ``KINDS``, then start.

    Spans count code points, the end exclusive. Null and empty texts have none. Equal texts
    have the same ``copy``. Repeated rows and rows without an id have their spans as well. Other
    columns are ignored.
    """
    found = written(scan(docs), "personal-data")
    telling = written(disclosing_terms(docs, found), "telling-terms")
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("generalised")
    # A word that discloses two entities keeps the stricter of its kinds.
    words = locate_terms(found.filter("text is not null"), telling).groupBy("doc_id", "copy", "start", "end").agg(F.max(kind).alias("kind"))
    added = words.groupBy(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy")).agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    return found.select("doc_id", "copy", "spans").join(added, _same_text("doc_id", "copy"), "left").select(
        "doc_id", "copy", F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.concat("spans", "added")).alias("spans"))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with every span hidden: ``[email]`` and so on, ``[...]`` for generalised terms, nothing for removed ones.

    Overlapping spans are hidden together under the kind that begins first. All columns
    stay; ``n_chars``, if present, is counted again for changed texts.
    """

    @F.udf("string", useArrow=True)
    def hide(text: str | None, found: list | None) -> str | None:
        out, at = [], 0
        for start, minus, kind in sorted((s["start"], -s["end"], s["kind"]) for s in found):
            if start >= at:
                out += [text[at:start], {"generalised": "[...]", "removed": ""}.get(kind, f"[{kind}]")]
            at = max(at, -minus)
        return "".join(out) + text[at:]

    hits = spans.filter(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy")).agg(F.first("spans").alias("_spans"))
    joined = docs.join(hits, _same_text("doc_id", _copy()), "left")
    changed = F.col("_spans").isNotNull()
    clean = joined.filter(~changed).select(docs.columns)
    hidden = joined.filter(changed).withColumn("text", hide("text", "_spans"))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(hidden.select(docs.columns))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the pattern matches, and all spans."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS))
    return find_personal_data(read(spark, root, "documents")).select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"))
