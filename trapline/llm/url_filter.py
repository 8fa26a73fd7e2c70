"""URL filter: site rules first, and a character language model for the rest.

URLs that rules accept or reject train two variable-order Markov models of
characters. Any other URL is judged by the difference of its log-likelihoods under
the two, per character, against a threshold calibrated on labelled URLs that were
kept out of the models.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.storage import read

# Longest run of characters, the predicted one included.
ORDER = 6
# About this many URLs per label are read for training, chosen by a hash; longer URLs are left out.
TRAINING_URLS = 20_000
TRAINING_LENGTH = 500
# Longer contexts are kept only if they were seen so often.
MIN_CONTEXT = 2
ALPHABET = 256
END = "\n"

# (host, path, verdict): a rule covers its host and all subdomains, for paths that start with its own.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty where there is no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class MarkovModel:
    """Witten-Bell smoothed character model: a longer context counts as far as it was seen."""

    def __init__(self, grams: dict[str, int]) -> None:
        followers: Counter = Counter()
        totals: Counter = Counter()
        for gram, n in grams.items():
            totals[gram[:-1]] += n
            followers[gram[:-1]] += 1
        self.chance: dict[str, float] = {}
        self.backoff: dict[str, float] = {}
        for gram in sorted(grams, key=len):
            context = gram[:-1]
            if context and totals[context] < MIN_CONTEXT:
                continue
            seen = totals[context] + followers[context]
            self.backoff[context] = followers[context] / seen
            self.chance[gram] = (grams[gram] + followers[context] * self._chance(gram[1:] if context else "")) / seen

    def _chance(self, gram: str) -> float:
        weight = 1.0
        while gram:
            if gram in self.chance:
                return weight * self.chance[gram]
            weight *= self.backoff.get(gram[:-1], 1.0)
            gram = gram[1:]
        return weight / ALPHABET

    def score(self, text: str) -> float:
        """Natural-log probability per character, the end included."""
        text = text + END
        return sum(math.log(self._chance(text[max(0, i - ORDER + 1):i + 1])) for i in range(len(text))) / len(text)


@dataclass
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def ratio(self, text: str) -> float:
        """Above 0 for URLs that look accepted."""
        return self.accepted.score(text) - self.rejected.score(text) - self.threshold


def _count(urls: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for good, url in zip(batch["good"].to_pylist(), batch["address"].to_pylist()):
                url += END
                found.update((good, url[i:j]) for j in range(1, len(url) + 1) for i in range(max(0, j - ORDER), j))
        if found:
            labels, grams = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(grams), pa.array(found.values())], ["good", "gram", "n"])

    return urls.select("good", "address").mapInArrow(run, "good boolean, gram string, n long").groupBy("good", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, urls_per_label: int = TRAINING_URLS, longest_url: int = TRAINING_LENGTH) -> UrlModel:
    """Learn from ``(address, good)``. One labelled URL in five calibrates the threshold and is not learned from.

    Reads about ``urls_per_label`` URLs of each label, all of them where there are fewer, but
    none of more than ``longest_url`` characters. Without URLs of both labels, every URL counts as accepted.
    """
    usable = labelled.filter(F.length("address").between(1, longest_url) & F.col("good").isNotNull()).select("address", "good")
    sizes = {r[0]: r[1] for r in usable.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return UrlModel(MarkovModel({}), MarkovModel({}))
    draw = F.abs(F.xxhash64("address") % 1_000_000)
    limit = F.when(F.col("good"), 1e6 * urls_per_label / sizes[True]).otherwise(1e6 * urls_per_label / sizes[False])
    chosen = usable.filter(draw < limit).withColumn("calibrates", F.abs(F.hash("address")) % 5 == 0)
    grams: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for good, gram, n in _count(chosen.filter("not calibrates")).toLocalIterator():
        grams[good][gram] = n
    model = UrlModel(MarkovModel(grams[True]), MarkovModel(grams[False]))
    kept = chosen.filter("calibrates").select("address", "good").toPandas()
    model.threshold = _calibrate(np.array([model.ratio(a) for a in kept["address"]]), kept["good"].to_numpy(bool))
    return model


def _calibrate(scores: np.ndarray, good: np.ndarray) -> float:
    """The threshold that judges both labels best on average; 0 where one is missing."""
    if good.all() or not good.any():
        return 0.0
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    right = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum() + np.concatenate([[good.sum()], good.sum() - np.cumsum(good)]) / good.sum()
    edges = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1]])
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(edges[best].mean())


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, ratio)`` for every page.

    ``verdict`` is that of the longest fitting rule, else ``allow`` or ``block`` by the
    character model, whose calibrated log-likelihood ratio per character is ``ratio``.
    A URL without ``://`` has an empty host and path, and the model judges it as it stands.
    Nothing speaks against a null or empty URL, so it is allowed. Other columns are ignored.
    """
    host, path = split_url(F.col("url").cast("string"))
    parts = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", match_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "address", F.when(F.concat("host", "path") == "", F.col("url")).otherwise(F.concat("host", "path")))
    known = ruled.filter("found is not null").select("address", (F.col("found.verdict") == "allow").alias("good")).distinct()
    shared = pages.sparkSession.sparkContext.broadcast(train(known))

    @F.pandas_udf("double")
    def ratio(addresses: pd.Series) -> pd.Series:
        return addresses.map(lambda a: shared.value.ratio(a) if a else 0.0)

    scored = ruled.withColumn("ratio", ratio("address"))
    by_model = F.when(F.col("ratio") >= 0, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_model).alias("verdict"), "ratio")


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read(spark, root, "pages"), SITE_RULES)
