"""Language and toxicity models on invented words: held-out accuracy, exact parts, odd texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ventana.llm import language_id
from ventana.llm.language_id import fit_language_model, identify_languages, packed_grams
from ventana.llm.toxicity import BlockMaxIndex, ToxicityModel, fit_toxicity, monotone, score_toxicity

ODD = [None, "", " \n", "123 !?", "a", "Ж", "𐐷", "x\0y", "word " * 100_000]


def _text(rng: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(4)
    kinds = {"xx": "the ing and ion st er", "yy": "der sch ung ein ä ich", "zz": "que ción los ado ñ es"}
    rows = [(k, _text(rng, kinds[lang], 30), lang) for k, lang in enumerate(rng.choices(list(kinds), k=400))]
    docs = spark.createDataFrame(rows + [(1000, None, "xx"), (1001, "the", None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 4 != 0"))
    odd = spark.createDataFrame([(2000 + k, t, "yy") for k, t in enumerate(ODD)] + [(3000, "vwvqkz " * 60, "")], docs.schema)
    found = {r.doc_id: r for r in identify_languages(docs.union(odd), model).collect()}
    held = [(k, lang) for k, _, lang in rows if k % 4 == 0]
    assert sum(found[k].lang_pred == lang for k, lang in held) / len(held) >= 0.98
    assert sum(found[k].rejected for k, _ in held) <= 1 and found[3000].rejected
    assert [found[2000 + k].lang_pred == "und" for k in range(len(ODD))] == [True] * 4 + [False] * 5
    assert all(0 <= r.score <= 1 for r in found.values())
    assert fit_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    part = model.part(0).value
    for one in part.models:  # a distribution over the next character
        history = part.grams[:20] >> np.uint64(16) << np.uint64(16)
        every = (history[:, None] | np.arange(1 << 16, dtype=np.uint64)).ravel()
        assert np.allclose(one.probability(every).reshape(len(history), -1).sum(axis=1), 1)


def test_rare_language_in_a_table_of_many_parts(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(k, _text(rng, "the ing and ion st er", 60), "xx") for k in range(200)] + [(k, _text(rng, "que ción los ado ñ es", 60), "yy") for k in range(200, 206)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None), (None, None, None)], "doc_id long, text string, lang string")
    whole = fit_language_model(docs)
    want = sorted(map(repr, identify_languages(docs, whole).selectExpr("doc_id", "lang_pred", "round(score, 6)", "rejected").collect()))
    monkeypatch.setattr(language_id, "PART_GRAMS", 100)
    model = fit_language_model(docs)
    assert len(whole.starts) == 1 < len(model.starts) and np.allclose(model.limits, whole.limits)
    found = identify_languages(docs, model)
    assert sorted(map(repr, found.selectExpr("doc_id", "lang_pred", "round(score, 6)", "rejected").collect())) == want
    assert {r.lang_pred for r in found.where("doc_id >= 200").collect()} == {"yy"}


def test_limits_rest_on_whole_texts_of_every_language(spark):
    rng = random.Random(3)
    rows = [("the same opening " * 40 + _text(rng, "the ing and ion st er", 300), "xx") for _ in range(1100)]
    rows += [(_text(rng, "que ción los ado ñ es", 60), f"y{k}") for k in range(20)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert np.isfinite(model.limits).all()
    texts = [(k, _text(rng, "the ing and ion st er", 300)) for k in range(20)]
    assert not identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).where("rejected").count()


def test_grams_of_texts_do_not_mix():
    alone = [packed_grams([x])[0].tolist() for x in ("Ab c!?d", "", "xyz")]
    grams, ends = packed_grams(["Ab c!?d", "", "xyz"])
    assert [x.tolist() for x in np.split(grams, ends[:-1])] == alone


def test_block_search_is_exact():
    rng = random.Random(6)
    examples = [{t: rng.randint(1, 4) for t in rng.sample(range(30), rng.randint(1, 6))} for _ in range(900)]
    weights = np.array([rng.uniform(0.5, 5) for _ in range(30)])
    index = BlockMaxIndex(weights, examples, [0] * 900)

    def dense(counts):
        out = np.zeros(30)
        for t, x in index.vector(counts).items():
            out[t] = x
        return out

    every = np.array([dense(x) for x in examples])
    for query in examples[:40]:
        got = [c for c, _ in index.nearest(query, 15)]
        assert np.allclose(got, np.sort(every @ dense(query))[::-1][:15])


def test_toxicity(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for k in range(600):
        bad = k % 5 == 0
        words = _text(rng, "the ing and ion st er", 40).split()
        if bad:  # invented insults
            words[rng.randrange(40)] = rng.choice(["grumpf", "zornikel", "zornikaha"])
        rows.append((k, " ".join(words), "x"))
        labels.append((k, int(bad)))
    docs = spark.createDataFrame(rows + [(1000 + k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels + [(7000, 1), (1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, marks.where("doc_id % 3 != 1"))).collect()}
    assert len(found) == len(rows) + len(ODD)
    held = [(k, y) for k, y in labels if k % 3 == 1]
    assert sum(found[k].predicted == y for k, y in held) / len(held) >= 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert fit_toxicity(docs, marks.limit(0)) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_several_forms_of_a_common_beginning(spark):
    """Made-up texts: one word with the beginning is harmless, two different ones are not; long texts around them."""
    rng = random.Random(12)
    rows = []
    for k in range(900):
        words = _text(rng, "the ing and ion st er", rng.choice([20, 200])).split()
        forms = 2 if k % 6 == 0 else k % 2
        rows.append((k, " ".join(words + ["zornik" + x for x in rng.sample(["a", "elt", "ung", "ost", "ift", "emp", "ard", "usk"], forms)]), int(forms == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect()}
    held = [(k, y) for k, _, y in rows if k % 3 == 1]
    assert sum(found[k] for k, y in held if y) >= 0.95 * sum(y for _, y in held)
    assert sum(found[k] for k, y in held if not y) <= 2


def test_all_examples_calibrate_scores():
    examples, labels = [{0: 1}] * 2_100 + [{1: 1}] * 100, [0] * 2_100 + [1] * 100
    model = ToxicityModel({"mild": 0, "grumpf": 1}, np.ones(2), examples, labels, 0.05)
    assert model.score({0: 1})[0] < 0.1 and model.score({1: 1})[0] > 0.9


def test_steps_never_fall():
    x, y = monotone(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0.0, 0.0, 1.0, 1.0]))
    assert (np.diff(x) > 0).all() and (np.diff(y) >= 0).all()


def test_counting_long_batches_takes_little_memory():
    """Random letters, made up for the test: 3 million characters in one batch."""
    letters = "".join(random.Random(4).choices("abcdefgh ", k=3000))
    batch = pa.record_batch([pa.array([letters] * 1000), pa.array(["aa"] * 1000)], ["text", "lang"])
    tracemalloc.start()
    counted = sum(sum(x.column(2).to_pylist()) for x in language_id._count([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 1000 * len(packed_grams([letters])[0])
    assert peak < 100 << 20
