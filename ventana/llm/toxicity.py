"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings (which catch inflected forms) that go with the label;
the closer they go with it, the more they weigh.
Examples with some of them form an inverted index in blocks.  The largest weight of each
term in a block bounds the cosine of all its examples, so a search visits blocks by their
bound and stops when no other can hold a nearer example; the result is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: Labelled documents to learn from and terms to keep, at most.
FIT_ROWS, MOST_TERMS = 20_000, 4_096
#: Least log-likelihood ratio (G²) between a term and the label.
LEAST_G2 = 30.0
#: Weight, besides its rarity, of a term that does not speak for label 1.
LEAST_TIE = 0.05
#: Letters of word beginnings.
STEMS = (5, 7)
#: Examples that vote, and examples of a block.
NEIGHBOURS, BLOCK = 15, 128
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> list[str]:
    """Words in lower case, and the beginnings of longer ones, marked by a star."""
    words = _WORD.findall((text or "").lower())
    return words + [w[:n] + "*" for n in STEMS for w in words if len(w) > n]


def with_repeats(counts: Counter[str]) -> Counter[str]:
    """``counts`` and, marked by a second star, the beginnings that come more than once.

    A common beginning often speaks for a label only where a text has several of its forms.
    """
    return counts + Counter({t + "*": n - 1 for t, n in counts.items() if n > 1 and t[-1] == "*"})


class BlockMaxIndex:
    """Unit example vectors in blocks, with the largest weight of every term in each."""

    def __init__(self, weights: np.ndarray, examples: list[dict[int, int]], labels: list[int]):
        self.weights = weights
        vectors = [self.vector(x) for x in examples]
        # Like vectors side by side make tight bounds.
        order = sorted(range(len(vectors)), key=lambda k: (sorted(vectors[k].items(), key=lambda x: (-x[1], x[0])), labels[k]))
        self.labels = np.array([labels[k] for k in order], float)
        blocks = -(-len(order) // BLOCK)
        self.bounds = np.zeros((len(weights), blocks))
        lists: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for place, k in enumerate(order):
            for term, weight in vectors[k].items():
                lists.setdefault((term, place // BLOCK), []).append((place % BLOCK, weight))
                self.bounds[term, place // BLOCK] = max(self.bounds[term, place // BLOCK], weight)
        self.lists = {k: (np.array([p for p, _ in x]), np.array([w for _, w in x])) for k, x in lists.items()}

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        raw = {t: (1 + np.log(n)) * self.weights[t] for t, n in counts.items()}
        norm = np.sqrt(sum(x * x for x in raw.values()))
        return {t: x / norm for t, x in raw.items()}

    def nearest(self, counts: dict[int, int], k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of the largest cosine over 0, as (cosine, place); ties to the smaller place."""
        vector = self.vector(counts)
        bound = sum(x * self.bounds[t] for t, x in vector.items())
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < -best[-1][0] - 1e-9:
                break
            cosine = np.zeros(BLOCK)
            for t, x in vector.items():
                if (t, block) in self.lists:
                    rows, weights = self.lists[t, block]
                    cosine[rows] += x * weights
            found = [(-round(float(cosine[p]), 9), int(block) * BLOCK + int(p)) for p in np.flatnonzero(cosine)]
            best = sorted(best + found)[:k]
        return [(-c, p) for c, p in best]


class ToxicityModel:
    """Distance-weighted votes of the nearest examples, turned into probabilities."""

    def __init__(self, vocabulary: dict[str, int], weights: np.ndarray, examples: list[dict[int, int]], labels: list[int], base: float):
        self.vocabulary, self.base = vocabulary, base
        self.beginnings = {t.replace("**", "*") for t in vocabulary}
        self.index = BlockMaxIndex(weights, examples, labels)
        self.steps: tuple[np.ndarray, np.ndarray] | None = None
        # Examples with the same terms and label have the same vote.
        keys = [(y, *sorted(x.items())) for x, y in zip(examples, labels)]
        votes = {key: self._vote(x, y) for key, (x, y) in dict(zip(keys, zip(examples, labels))).items()}
        self.steps = monotone(np.array([votes[x] for x in keys]), np.array(labels, float)) if votes else None

    def _vote(self, counts: dict[int, int], own: int | None = None) -> float:
        """The share of label 1 by votes; ``own`` is the label of an example that must not vote for itself."""
        near = self.index.nearest(counts, NEIGHBOURS + (own is not None))
        votes = np.array([1 / (1.05 - c) for c, _ in near])
        labels = self.index.labels[[p for _, p in near]]
        if own is not None:
            same = np.flatnonzero(labels == own)[:1]
            votes, labels = np.delete(votes, same), np.delete(labels, same)
        return float((votes @ labels + self.base) / (votes.sum() + 1))

    def score(self, counts: dict[int, int]) -> tuple[float, list[str]]:
        """Probability of label 1, and the terms that speak for it."""
        if not counts:
            return self.base, []
        vote = self._vote(counts)
        if self.steps is not None:
            vote = float(np.interp(vote, *self.steps))
        return vote, [t for t, k in self.vocabulary.items() if k in counts]

    def count(self, text: str | None) -> dict[int, int]:
        known = with_repeats(Counter(filter(self.beginnings.__contains__, terms(text))))
        return {self.vocabulary[t]: n for t, n in known.items() if t in self.vocabulary}


def monotone(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps nearest to the means of y along x (pooled neighbours)."""
    pools: list[list[float]] = []
    for k in np.argsort(x, kind="stable"):
        pools.append([float(x[k]), float(y[k]), 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([a / n for a, _, n in pools]), np.array([(b + 0.1) / (n + 0.2) for _, b, n in pools])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most FIT_ROWS labelled documents are used, chosen by a hash of their id.  Null
    labels are ignored.  Returns None without any labelled document.
    """
    ship_package(docs.sparkSession)
    some = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    some = some.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(some), F.col("doc_id") == F.col("id"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [with_repeats(Counter(terms(x))) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([list(x) for x in found], pa.list_(pa.string())), pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "terms", "times"],
            )

    examples = materialize(rows.select("doc_id", "text", "toxic").mapInArrow(split, "doc_id long, toxic int, terms array<string>, times array<int>"))
    n, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not n:
        return None
    seen = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    k, m = F.col("k"), F.col("n")
    g2 = 2 * (
        part(k, m * toxic / n) + part(m - k, m * (n - toxic) / n)
        + part(toxic - k, (n - m) * toxic / n) + part((n - toxic) - (m - k), (n - m) * (n - toxic) / n)
    )
    chosen = seen.withColumn("g2", g2).where(F.col("g2") >= LEAST_G2).orderBy(F.desc("g2"), "term").limit(MOST_TERMS).toPandas()
    vocabulary = {t: k for k, t in enumerate(chosen["term"])}
    pairs = F.filter(F.arrays_zip("terms", "times"), lambda x: x["terms"].isin(list(vocabulary)))
    kept = examples.select("doc_id", "toxic", pairs.alias("pairs")).orderBy("doc_id").toPandas() if vocabulary else None
    if kept is None:
        return ToxicityModel({}, np.zeros(0), [], [], (toxic or 0) / n)
    counts = [{vocabulary[x["terms"]]: x["times"] for x in row} for row in kept["pairs"]]
    bare = [y for x, y in zip(counts, kept["toxic"]) if not x]
    filled = [(x, int(y)) for x, y in zip(counts, kept["toxic"]) if x]
    # A term weighs by how much likelier label 1 is with it, so that one insult outweighs a long text around it.
    times = chosen["n"].to_numpy(float)
    weights = np.log1p(n / times) * (LEAST_TIE + np.maximum(chosen["k"].to_numpy(float) / times - toxic / n, 0))
    return ToxicityModel(vocabulary, weights, [x for x, _ in filled], [y for _, y in filled], (sum(bare) + 0.1) / (len(bare) + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every text: (doc_id, score, predicted, evidence).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  ``score``
    is the probability of label 1, ``predicted`` is 1 from ``threshold`` on, and
    ``evidence`` lists the terms that were compared.  Null and empty texts, and texts
    without such terms, get the share of label 1 among examples without them; without a
    model every score is 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple[float, list[str]]] = {}
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                counts = shared.value.count(text) if shared.value else {}
                key = tuple(sorted(counts.items()))
                if key not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[key] = shared.value.score(counts) if shared.value else (0.0, [])
                out.append(known[key])
            score = np.array([x for x, _ in out], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32)), pa.array([x for _, x in out], pa.list_(pa.string()))],
                ["doc_id", "score", "predicted", "evidence"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, evidence array<string>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` that are not held out."""
    docs, labels = (read_table(spark, tables_dir, x) for x in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
