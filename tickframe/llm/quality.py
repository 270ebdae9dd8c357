"""Quality of documents: a text classifier's evidence combined with what its host and path usually hold."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import PLAIN, word_hashes
from tickframe.runtime import cut_lineage

#: Sites up to this number are sent to every task; more are joined by shuffling the documents.
FEW_SITES = 100_000
#: Hashed word features; the features of a text's shape come after them.
WORDS = 1 << 20
_BINS = 12


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (chance that the document is good) and ``site_score``.

    ``labels`` holds ``(id, good)``, good being true or false. The text classifier is fitted on ``sample``
    labelled documents at most, chosen by a hash of their ids. The mean score of every host is then drawn
    towards the mean of all documents, and that of every path towards its host's, the more so the fewer
    documents it has; how far, the data tell (empirical Bayes). Last, a document's own evidence is shifted
    by how much its path's odds differ from all documents'.

    Every row gets scores, also those with null or empty texts, hosts or paths; a null host or path is a
    site like others. Without usable labels of both kinds, every document scores the share of good labels,
    or 0.5. Columns of ``docs`` named like the new ones are replaced.
    """
    evidence = text_evidence(fit(docs, labels, sample, id_col, text_col))(F.col(text_col).cast("binary"))
    chance = 1 / (1 + F.exp(-evidence))
    sites = docs.select(F.col(host).alias("_host"), F.col(path).alias("_path"), chance.alias("_chance")).groupBy("_host", "_path").agg(*_sums("_chance"))
    sites, odds = site_scores(cut_lineage(sites))
    sites = cut_lineage(sites)
    sites = F.broadcast(sites) if sites.count() <= FEW_SITES else sites
    kept = docs.drop("quality_score", "site_score")
    joined = kept.join(sites, kept[host].eqNullSafe(sites["_host"]) & kept[path].eqNullSafe(sites["_path"]), "left")
    shifted = 1 / (1 + F.exp(-(evidence + _odds(sites["_site"]) - odds)))
    return joined.select(*[kept[c] for c in kept.columns], shifted.alias("quality_score"), sites["_site"].alias("site_score"))


def _sums(chance: str) -> list[Column]:
    return [F.count("*").alias("n"), F.sum(chance).alias("s"), F.sum(F.col(chance) ** 2).alias("q")]


def _odds(chance: Column) -> Column:
    bounded = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def site_scores(sites: DataFrame) -> tuple[DataFrame, float]:
    """``(_host, _path, _site)``: each path's mean score, shrunk twice; and the log odds of the mean of all."""
    hosts = sites.groupBy("_host").agg(*[F.sum(c).alias(c) for c in "nsq"])
    n, s = hosts.agg(F.sum("n"), F.sum("s")).first()
    mean = s / n if n else 0.5
    hosts = _shrunk(hosts.withColumn("above", F.lit(mean)))
    above = hosts.select(F.col("_host").alias("_of"), F.col("mean").alias("above"))
    paths = _shrunk(sites.join(above, F.col("_host").eqNullSafe(F.col("_of"))).drop("_of"))
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    return paths.select("_host", "_path", F.col("mean").alias("_site")), math.log(mean / (1 - mean))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds ``mean``: each group's mean, drawn towards ``above`` by the ratio of the variances in and between groups."""
    groups = cut_lineage(groups)
    own = F.col("s") / F.col("n")
    k, n, within, between = groups.agg(F.count("*"), F.sum("n"), F.sum(F.col("q") - F.col("s") * own), F.sum(F.col("n") * (own - F.col("above")) ** 2)).first()
    inside = (within or 0) / max((n or 0) - k, 1)
    spread = max((between or 0) - k * inside, 0) / max(n or 0, 1)
    weight = F.col("n") / (F.col("n") + inside / spread) if spread > 0 else F.lit(0.0)
    return groups.withColumn("mean", weight * own + (1 - weight) * F.col("above"))


def features(texts: list[bytes | None]) -> list[np.ndarray]:
    """For each text, the numbers of its features: the hashed words it has, and ranges of what describes its shape."""
    hashes, counts = word_hashes([text and text.translate(PLAIN) for text in texts])
    found = []
    for text, words in zip(texts, np.split((hashes % np.uint64(WORDS)).astype(np.int32), np.cumsum(counts)[:-1])):
        text, distinct = text or b"", np.unique(words)
        n = max(len(text), 1)
        letters = np.frombuffer(text, np.uint8)
        upper = np.count_nonzero((letters >= 65) & (letters <= 90)) / n
        marks = np.count_nonzero((letters > 32) & (letters < 127) & (np.frombuffer(text.translate(PLAIN), np.uint8) == 32)) / n
        digits = np.count_nonzero((letters >= 48) & (letters <= 57)) / n
        lines = text.split(b"\n")
        shape = [upper * 20, marks * 40, digits * 40, len(distinct) / max(len(words), 1) * 10, len(set(lines)) / len(lines) * 10, math.log2(1 + len(words)), len(text) / max(len(words), 1)]
        found.append(np.concatenate([distinct, [WORDS + k * _BINS + min(int(x), _BINS - 1) for k, x in enumerate(shape)]]).astype(np.int32))
    return found


def fit(docs: DataFrame, labels: DataFrame, sample: int, id_col: str, text_col: str) -> np.ndarray:
    """Weights of the features and, last, the constant, fitted on at most ``sample`` labelled documents."""
    ids, good = labels.columns
    some = labels.where(F.col(good).isNotNull()).orderBy(F.xxhash64(ids), good).limit(sample).select(F.col(ids).alias("_id"), F.col(good).cast("boolean").alias("_good"))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in features(list(texts))])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    rows = texts.join(F.broadcast(some), "_id").select(packed("_text").alias("features"), "_good").toPandas()
    return _logistic([np.frombuffer(row, np.int32) for row in rows["features"]], rows["_good"].to_numpy(float))


def _logistic(rows: list[np.ndarray], good: np.ndarray, steps: int = 300, sparse: float = 2e-4, telling: float = 3.5) -> np.ndarray:
    """Logistic regression with a penalty on absolute weights, by accelerated proximal steps.

    Only features count whose documents are good or bad more often than chance allows, by ``telling``
    standard deviations. That leaves out most words, and with them most of the noise and the work.
    """
    weights = np.zeros(WORDS + 7 * _BINS + 1)
    share = good.mean() if len(good) else 0.5
    if not len(good) or not 0 < share < 1:
        weights[-1] = math.log((share + 0.01) / (1.01 - share))
        return weights
    index, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    held = np.bincount(index, minlength=len(weights) - 1)
    excess = np.bincount(index, good[row], len(weights) - 1) - held * share
    chosen = np.abs(excess) > telling * np.sqrt(held * share * (1 - share))
    names = np.flatnonzero(chosen)
    if not len(names):
        weights[-1] = math.log(share / (1 - share))
        return weights
    place = np.cumsum(chosen) - 1
    keep = chosen[index]
    index, row = place[index[keep]], row[keep]
    # Features are scaled by how common they are, so that one step length suits all.
    scale = 1 / np.sqrt(np.bincount(index, minlength=len(names)) / len(good) + 0.01)
    seen, constant = np.zeros(len(names)), math.log(share / (1 - share))
    ahead, last, momentum = seen, seen, 1.0
    value = scale[index]
    length = 0.25 * _norm(index, row, value, len(names), len(good)) / len(good)
    for _ in range(steps):
        score = constant + np.bincount(row, value * ahead[index], len(good))
        wrong = 1 / (1 + np.exp(-score)) - good
        constant -= wrong.mean()
        moved = ahead - np.bincount(index, value * wrong[row], len(names)) / len(good) / length
        seen = np.sign(moved) * np.maximum(np.abs(moved) - sparse / length, 0)
        following = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = seen + (momentum - 1) / following * (seen - last)
        last, momentum = seen, following
    weights[names], weights[-1] = seen * scale, constant
    return weights


def _norm(index: np.ndarray, row: np.ndarray, value: np.ndarray, columns: int, rows: int) -> float:
    """The square of the largest singular value of the feature matrix, by power iteration."""
    top = np.ones(columns)
    for _ in range(12):
        top = np.bincount(index, value * np.bincount(row, value * top[index], rows)[row], columns)
        top /= np.linalg.norm(top)
    return 1.1 * np.linalg.norm(np.bincount(row, value * top[index], rows)) ** 2


def text_evidence(weights: np.ndarray):
    """A column function: the log odds, by the text alone, that a document is good."""
    kept = np.flatnonzero(weights[:-1]).astype(np.int32)
    values, constant, size = weights[kept], float(weights[-1]), len(weights) - 1

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        table = np.zeros(size)
        table[kept] = values
        return pd.Series([constant + table[row].sum() for row in features(list(texts))], dtype=float)

    return evidence
