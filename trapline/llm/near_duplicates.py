"""Near-duplicate documents from bottom-k sketches.

Each text becomes the set of its distinct five-word shingles, hashed once to 64
bits; its sketch is the k smallest hashes. Two texts with a Jaccard similarity
of 0.75 or more agree in most of the k smallest values of their union, so
candidates come from inverted lists of retained values, and exact similarity on
the full sets confirms every link.

Groups of thousands of near copies would give millions of pairs, so lists are
not expanded. Every text in a list is compared with one *pivot*, the text whose
sketch is most widely shared. For two linked texts a and b of the list, either

* they share no difference from the pivot: then each is linked to the pivot as
  well, and the pair adds nothing to the groups; or
* they share differences (shingles that both add, or that both lack), and one of
  them is not linked to the pivot. The number that they must share follows from
  the sizes, so a second inverted index over the rarest differences finds them.

The second index holds only texts that a pivot did not settle, whose own edits
rarely coincide, so the work stays close to the number of texts. Two families of
copies that resemble each other, but too little to be linked, do share many
differences. By then each family is one group, and texts of one group need no
further comparison.

Pairs found this way, and those from lists of two, must look similar by the sketch
of their union before their full sets are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.bitfilter import build_filter, matches
from trapline.llm.storage import read, written
from trapline.llm.wordarrays import NON_SPACE, shingle_hashes, split_words, text_slices

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
# Of the 64 smallest hashes of a union, a pair at similarity 0.75 shares 48 on average with a
# deviation of 3.5. Requiring 32 misses such a pair about once in a million.
SKETCH_OVERLAP = 32

SKETCHES = "doc_id long, n_shingles long, set_key binary, sketch array<long>"


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; none for a text without words."""
    for start, end, data, offsets in text_slices(texts):
        words = split_words(data, offsets, NON_SPACE)
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, size)
        first = words.first
        for i in range(end - start):
            n = first[i + 1] - first[i]
            if n >= size:
                yield np.unique(shingles[first[i]:first[i + 1] - size + 1])
            else:
                yield shingle_hashes(hashes[first[i]:first[i + 1]], n) if n else np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def sketch_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """``(doc_id, n_shingles, set_key, sketch)``: equal keys mean equal shingle sets; null for empty ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, sketches = [], [], []
            for shingles in shingle_sets(batch["text"]):
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sketches.append(shingles[:k].copy())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), _lists(sketches)],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SKETCHES)


def candidate_lists(sets: DataFrame, overlap: int = SKETCH_OVERLAP) -> DataFrame:
    """``(value, doc_id, weight)``: inverted lists in which every linked pair meets at least once.

    Two sketches that share ``overlap`` values share one of the ``k - overlap + 1``
    rarest of each, so a passage that many unrelated texts quote makes no list
    unless it is most of a text. Values of a single text drop out first.
    """
    size = F.size("sketch")
    rows = sets.select("doc_id", size.alias("k"), F.explode("sketch").alias("value"))
    shared = rows.groupBy("value").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    by_rarity = Window.partitionBy("doc_id").orderBy("texts", "value")
    of_doc = Window.partitionBy("doc_id")
    # A text of few shingles has them all in its sketch, and must share three quarters of them.
    needed = F.least(F.ceil(F.col("k") * 0.75), F.lit(overlap))
    return (
        rows.join(shared, "value")
        .withColumns({"rank": F.row_number().over(by_rarity), "n": F.count(F.lit(1)).over(of_doc)})
        .filter(F.col("k") - F.col("n") + F.col("rank") <= F.col("k") - needed + 1)
        .select("value", "doc_id", (F.col("n") / F.col("k")).alias("weight"))
    )


def pivot_pairs(lists: DataFrame) -> DataFrame:
    """``(doc_id, pivot, more)``: each text of a list against the list's pivot; ``more``: others may link as well."""
    pivots = lists.groupBy("value").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("top"), F.count(F.lit(1)).alias("texts")
    ).filter("texts > 1").select("value", (-F.col("top.minus")).alias("pivot"), "texts")
    return (
        lists.select("value", "doc_id").join(pivots, "value").filter("doc_id != pivot")
        .groupBy("doc_id", "pivot").agg((F.max("texts") > 2).alias("more"))
    )


def similar_by_sketch(pairs: DataFrame, sets: DataFrame, k: int = SKETCH_SIZE, overlap: int = SKETCH_OVERLAP) -> DataFrame:
    """The pairs whose texts share enough of the k smallest hashes of their union.

    Those k hashes all stand in one of the two sketches, and in both if both texts
    have them. Texts with fewer than k shingles together are judged exactly.
    """
    # Hashes are unsigned; with the highest bit turned, signed longs have their order.
    sketches = sets.select("doc_id", F.transform(F.slice("shingles", 1, k), lambda x: x.bitwiseXOR(F.lit(-(1 << 63)))).alias("own"))
    both = pairs.join(sketches, "doc_id").join(sketches.toDF("pivot", "other"), "pivot")
    union = both.withColumn("union", F.slice(F.array_sort(F.array_union("own", "other")), 1, k))
    common = F.size(F.array_intersect("union", F.array_intersect("own", "other")))
    needed = F.when(F.size("union") < k, F.size("union") * 0.75).otherwise(overlap)
    return union.filter(common >= needed).select(pairs.columns)


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the wanted texts, built again from the documents.

    A filter of fixed size keeps most other texts out; those that slip through find no partner later.
    """
    bits = build_filter(wanted, "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bits.value
        for batch in batches:
            batch = batch.filter(pa.array(matches(table, batch["doc_id"].to_numpy(zero_copy_only=False))))
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], _lists(list(shingle_sets(part["text"])))], ["doc_id", "shingles"]
                )

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    return chosen.mapInArrow(run, "doc_id long, shingles array<long>")


# Bits that summarise a text's differences, so that most pairs are ruled out without reading them.
SIGNATURE_BITS = 512
COMPARED = ("doc_id long, pivot long, linked boolean, size long, differences long, indexed long, rarest array<long>, "
            "signature array<long>")


def _rows(column: pa.Array) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(np.diff(column.offsets.to_numpy()))
    return np.split(values, ends[:-1]) if len(column) else []


def compare_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact similarity of each ``(doc_id, pivot)``, and the differences to index where ``more`` is set."""
    own = sets.select("doc_id", F.col("shingles").alias("own"))
    other = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("other"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                out = [
                    _compare(a, p, more)
                    for a, p, more in zip(_rows(part["own"]), _rows(part["other"]), part["more"].to_pylist())
                ]
                linked, size, differences, indexed, rarest, signature = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["pivot"], pa.array(linked), pa.array(size, pa.int64()),
                     pa.array(differences, pa.int64()), pa.array(indexed, pa.int64()), _lists(list(rarest)), _lists(list(signature))],
                    ["doc_id", "pivot", "linked", "size", "differences", "indexed", "rarest", "signature"],
                )

    joined = pairs.join(own, "doc_id").join(other, "pivot")
    return joined.select("doc_id", "pivot", "more", "own", "other").mapInArrow(run, COMPARED)


def _compare(own: np.ndarray, pivot: np.ndarray, more: bool) -> tuple[bool, int, int, int, np.ndarray, np.ndarray]:
    """Link decision, and how far a text's differences from the pivot must be indexed.

    Let d count the differences of a text, n its shingles and p those of the pivot.
    A linked pair has at most (n + n') / 7 shingles outside its common part, so it
    shares at least (d + d' - (n + n') / 7) / 2 differences. A text without a link to
    the pivot has d' > (n' + p) / 7, which leaves more than (d + (p - n) / 7) / 2 for
    its partner; and as it cannot share more than d, it shares d' - n' / 3 itself.
    """
    common = len(np.intersect1d(own, pivot, assume_unique=True))
    linked = 100 * common >= 75 * (len(own) + len(pivot) - common)
    differences = len(own) + len(pivot) - 2 * common
    if not more or not differences:
        return linked, len(own), differences, 0, own[:0], own[:0]
    beside_unlinked = max(1, int(np.floor((differences + (len(pivot) - len(own)) / 7) / 2)) + 1)
    indexed = max(0, differences - beside_unlinked + 1)
    kept = indexed
    if not linked:
        beside_any = max(1, int(np.ceil(differences - len(own) / 3)))
        kept = max(indexed, differences - beside_any + 1)
    # Added shingles are rarer than missing ones, so they come first; ~ keeps the two apart.
    order = np.concatenate([np.setdiff1d(own, pivot, assume_unique=True), ~np.setdiff1d(pivot, own, assume_unique=True)])
    bits = np.zeros(SIGNATURE_BITS, np.uint8)
    bits[order % np.uint64(SIGNATURE_BITS)] = 1
    return linked, len(own), differences, indexed, order[:kept], np.packbits(bits).view(np.uint64)


def difference_pairs(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """``(doc_id, pivot, more)``: pairs of different groups that share enough differences from one pivot.

    ``groups`` holds ``(doc_id, component)`` of the texts linked so far; others stand alone.
    Lists whose texts all belong to one group are left out before anything is paired.
    """
    carried = ["doc_id", "component", "size", "differences", "signature"]
    grouped = compared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = grouped.select("pivot", *carried, "linked", "indexed", F.posexplode("rarest"))
    mixed = rows.groupBy("pivot", "col").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("linked").alias("all_linked")
    ).filter("low != high and not all_linked").select("pivot", "col")
    rows = rows.join(mixed, ["pivot", "col"], "left_semi")
    a = rows.filter("not linked").select("pivot", "col", *[F.col(c).alias(f"{c}_a") for c in [*carried, "pos"]])
    b = rows.filter("pos < indexed").select("pivot", "col", *[F.col(c).alias(f"{c}_b") for c in [*carried, "pos"]])
    # At their first common difference, enough must be left in both to reach the number required.
    left = F.least(F.col("differences_a") - F.col("pos_a"), F.col("differences_b") - F.col("pos_b"))
    needed = (F.col("differences_a") + F.col("differences_b") - (F.col("size_a") + F.col("size_b")) / 7) / 2
    # Common differences set common bits; where several share a bit, the surplus of either side bounds them.
    words = range(SIGNATURE_BITS // 64)
    common = sum(F.bit_count(F.get("signature_a", F.lit(i)).bitwiseAND(F.get("signature_b", F.lit(i)))) for i in words)
    surplus = [F.col(f"differences_{x}") - sum(F.bit_count(F.get(f"signature_{x}", F.lit(i))) for i in words) for x in "ab"]
    found = a.join(b, ["pivot", "col"]).filter(
        (F.col("component_a") != F.col("component_b")) & (left >= needed - 1e-6) & (common + F.least(*surplus) >= needed - 1e-6)
        & (4 * F.col("size_a") >= 3 * F.col("size_b")) & (4 * F.col("size_b") >= 3 * F.col("size_a"))
    )
    return found.select(
        F.greatest("doc_id_a", "doc_id_b").alias("doc_id"), F.least("doc_id_a", "doc_id_b").alias("pivot")
    ).distinct().withColumn("more", F.lit(False))


def components(links: DataFrame) -> DataFrame:
    """``(doc_id, component)`` for every end of a link ``(a, b)``: the smallest id that it reaches.

    Each round takes the smallest label among neighbours and then the label of
    that label, until nothing changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(both.distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("m")).select(
        "doc_id", F.least("doc_id", "m").alias("component")), "labels")
    while True:
        near = edges.join(labels.select(F.col("doc_id").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("doc_id")).agg(F.min("component").alias("near"))
        best = labels.join(near, "doc_id").select(
            "doc_id", F.col("component").alias("old"), F.least("component", "near").alias("best"))
        jump = labels.select(F.col("doc_id").alias("best"), F.col("component").alias("further"))
        new = written(best.join(jump, "best", "left").select(
            "doc_id", "old", F.least("best", "further").alias("component")), "labels")
        labels = new.select("doc_id", "component")
        if new.filter("component != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more, directly or through others.

    Returns ``(doc_id, n_shingles, component_id, kept)``; ``component_id`` is the
    smallest document id of the group and ``kept`` marks that document. Words are
    runs of anything but ASCII white space, with A-Z lower-cased. A text of one to
    four words is one shingle; a null or empty text has none and stands alone.
    Other columns are ignored. Document ids are taken to be unique and not null.
    """
    sketches = written(sketch_documents(docs), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    pairs = written(pivot_pairs(written(candidate_lists(sets), "lists")), "pairs")
    wanted = pairs.select("doc_id").union(pairs.select("pivot"))
    shingles = written(full_sets(docs, wanted), "shingles")
    first = pairs.filter("more").union(similar_by_sketch(pairs.filter("not more"), shingles))
    compared = written(compare_sets(first, shingles), "compared")
    groups = components(compared.filter("linked").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
    unsettled = written(similar_by_sketch(difference_pairs(compared, groups), shingles), "pairs")
    links = written(compare_sets(unsettled, shingles).filter("linked").select("doc_id", "pivot"), "links")
    if not links.isEmpty():
        groups = components(links.union(groups.filter("doc_id != component")).toDF("a", "b"))
    groups = groups.withColumnRenamed("doc_id", "first_id")
    labelled = classes.join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read(spark, root, "documents"))
