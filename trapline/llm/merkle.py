"""Document fingerprints that locate edits: a Merkle tree over sections and paragraphs.

A text is cut into sections at blank lines, sections into paragraphs at line breaks,
and paragraphs into sentences, long ones in runs of 32 characters; these are the leaves. Each
node is the hash of its children. Equal roots mean equal texts; where roots differ,
following the branches that differ leads to the edit, and the share of common leaves
tells how much of two texts agrees.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trapline.llm.storage import read

# A sentence or a run of a long one, with its closing marks. Together the alternatives leave no character out.
SENTENCE = r"[^.!?|]{1,32}[.!?|]*|[.!?|]+"
# Ranges of document ids per shuffle partition, when each document is set beside the next one.
RANGES_PER_PARTITION = 4


def tree(text: Column) -> Column:
    """Leaf hashes of a text by section and paragraph: ``array<array<array<long>>>``."""

    def paragraph(p: Column) -> Column:
        return F.transform(F.regexp_extract_all(p, F.lit(SENTENCE), F.lit(0)), lambda s: F.xxhash64(s))

    return F.transform(F.split(text, "\n\n"), lambda section: F.transform(F.split(section, "\n"), paragraph))


def fingerprint(nodes: Column) -> Column:
    """A tree as text: the root, then each section's hash with its paragraphs' hashes and leaves.

    ``root/section(paragraph:leafleaf...,paragraph:leaf...)...``; a leaf takes six hex digits.
    """

    def branch(p: Column) -> Column:
        return F.concat(F.hex(F.xxhash64(p)), F.lit(":"), F.array_join(F.transform(p, lambda leaf: F.right(F.hex(leaf), F.lit(6))), ""))

    def section(s: Column) -> Column:
        own = F.hex(F.xxhash64(F.transform(s, lambda p: F.xxhash64(p))))
        return F.concat(own, F.lit("("), F.array_join(F.transform(s, branch), ","), F.lit(")"))

    sections = F.transform(nodes, lambda s: F.hex(F.xxhash64(F.transform(s, lambda p: F.xxhash64(p)))))
    root = F.sha2(F.array_join(sections, ","), 256)
    return F.concat(root, F.lit("/"), F.array_join(F.transform(nodes, section), ""))


def leaves(nodes: Column) -> Column:
    return F.array_distinct(F.flatten(F.flatten(nodes)))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two leaf sets have in common, from 0 to 1; two empty ones are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Places ``(section, paragraph)`` in ``new`` whose hash occurs nowhere in ``old``, counted from 0."""
    known = F.flatten(old)
    return F.flatten(F.transform(new, lambda s, i: F.filter(
        F.transform(s, lambda p, j: F.when(~F.array_contains(known, p), F.struct(i.alias("section"), j.alias("paragraph")))),
        lambda place: place.isNotNull())))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher key; the highest is followed by the lowest.

    Keys, which must be unique, are cut into ranges at values that occur, and the first
    row of each range is sent to the end of the range before as well. So every row
    finds its successor inside its own range, in one shuffle.
    """
    spark = docs.sparkSession
    n = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min(key), F.percentile_approx(key, [i / n for i in range(1, n)], 10 * n)).first()
    if found[0] is None:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    bounds = sorted({found[0], *found[1]})
    # A range is looked up in two short lists rather than one long one.
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound <= F.col(key)))

    heads = F.array(*[F.lit(g[0]) for g in groups])
    group = passed(heads) - 1
    lists = F.array(*[F.array(*map(F.lit, g)) for g in groups])
    placed = docs.withColumn("_group", group).withColumn("_range", F.col("_group") * width + passed(F.get(lists, F.col("_group"))) - 1)
    opens = F.array_contains(F.get(lists, F.col("_group")), F.col(key))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("after"))
    before = F.struct(((F.col("_range") + len(bounds) - 1) % len(bounds)).alias("range"), F.lit(True).alias("after"))
    sent = placed.withColumn("_place", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    in_range = Window.partitionBy("_place.range").orderBy("_place.after", key)
    return sent.withColumns({f"next_{c}": F.lead(c).over(in_range) for c in columns}).filter("not _place.after").drop(
        "_group", "_range", "_place")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, whose second half comes from the start of the next document.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``. A null text counts as empty. A repeated id is followed by
    its next copy; a null id gets no next document. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("tree", tree(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    pairs = with_next(own, "doc_id", ["text", "tree"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "tree", "next_tree", edited.alias("edited"))
    trees = pairs.withColumn("edited_tree", tree(F.col("edited")))
    sets = trees.withColumn("leaves", leaves(F.col("tree")))
    return sets.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), leaves(F.col("edited_tree"))).alias("near_edited"),
        likeness(F.col("leaves"), leaves(F.col("next_tree"))).alias("near_next"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return compare_with_edits(read(spark, root, "documents"))
