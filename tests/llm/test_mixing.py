"""Source mixing: targets by hand, quotas by highest quotients, and what documents give."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from ventana.llm import mixing
from ventana.llm.mixing import mix_sources, sainte_lague

SCHEMA = "doc_id long, text string, source string, size string"


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.choice([0, 3, 80, 900]), rng.choice(["a", "a", "a", "b", "B", None, "é"]), "clash") for k in range(1500)]
    rows += [(2000, "one two", "tiny", None), (2001, None, "empty", None), (2002, " \n", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    size = {k: len((t or "").split()) for k, t, _, _ in rows}
    source = {k: s for k, _, s, _ in rows}
    total = defaultdict(int)
    for k, n in size.items():
        total[source[k]] += n
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    capped: set = set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in capped)
        level = left / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in total if s not in capped and level * weight[s] > 3 * total[s]}
        if not over:
            break
        capped |= over
    taken = defaultdict(int)
    assert sorted(r.doc_id for r in got) == sorted(size)
    for r in got:
        s = source[r.doc_id]
        want = 3 * total[s] if s in capped else level * weight[s]
        assert (r.size, r.source_size) == (size[r.doc_id], total[s]) and abs(r.target - want) < 1e-6 * max(1, want)
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    for s in total:
        want = 3 * total[s] if s in capped else level * weight[s]
        assert abs(taken[s] - want) <= max(100, 0.01 * want), s


def test_quotas_follow_highest_quotients(spark):
    rng = random.Random(8)
    votes = [round(rng.uniform(0.1, 30), 1) for _ in range(40)] + [5.0] * 6
    seats = round(sum(votes)) - 3
    heap = [(-v, k, 0) for k, v in enumerate(votes)]
    heapq.heapify(heap)
    want = [0] * len(votes)
    for _ in range(seats):
        _, k, n = heapq.heappop(heap)
        want[k] += 1
        if n < 19:
            heapq.heappush(heap, (-votes[k] / (2 * n + 3), k, n + 1))
    parties = spark.createDataFrame(list(enumerate(votes)), "party int, votes double").withColumn("most", F.lit(20).cast("long"))
    got = {r.party: r.quota for r in sainte_lague(parties, seats, ["party"]).collect()}
    assert [got[k] for k in range(len(votes))] == want


def test_long_documents_keep_their_share(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1_000)
    docs = spark.range(1400).selectExpr("id doc_id", "repeat('w ', 950) text", "CASE WHEN id < 600 THEN 'a' WHEN id < 1000 THEN 'b' ELSE 'c' END source")
    got = {r.source: r["count"] for r in corpus_pipeline.mixed_sources(spark, docs, "").groupBy("source").count().collect()}
    want = {"a": 1400 / 6, "b": 1400 / 3, "c": 1400 / 2}
    assert all(abs(got[s] - want[s]) < 0.1 * want[s] for s in want), got


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
