"""Language identification with interpolated Kneser-Ney character models.

Character n-grams are counted per language over all labelled texts.  Four characters
pack into one 64-bit number, so a model is a few sorted arrays, and the history and the
suffix of an n-gram are a shift and a mask away.  A text gets the language with the
lowest cross-entropy per character; one that no model fits is rejected.

All counts stay in a Spark table.  What the probability of an n-gram needs, but for the
counts of single characters, are n-grams with the same character before the last.  So the
table is cut by that character into parts that tasks can hold, texts are scored with one
part after the other, and the sums are the same as with the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: Characters of an n-gram (a 64-bit number holds four).
ORDER = 4
#: N-grams after which a new part of the table begins; all parts are used.
PART_GRAMS = 1_000_000
#: N-grams of a text that the limits of rejection are fitted on, at least.
LIMIT_GRAMS = 100
UNKNOWN = "und"
_DISCOUNT = 0.75
_UNIT = np.uint64(16)
_LETTER = np.fromiter((chr(k).isalpha() for k in range(1 << 16)), bool, 1 << 16)
#: Characters handled at a time when counting and when scoring, which bounds the memory of a worker.
_COUNTED, _SCORED = 1_000_000, 400_000


def _before_last() -> Column:
    """The character before the last of ``gram``."""
    return F.shiftright("gram", 16).bitwiseAND(F.lit(0xFFFF))


def packed_grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of texts, one after the other, and where each text ends.

    Letters are lower-cased; each run of other characters counts as one space.
    """
    joined = "\0".join(f" {x} " for x in texts).lower() if "\0" not in "".join(texts) else "\0".join(f" {x} ".replace("\0", " ") for x in texts).lower()
    units = np.frombuffer(joined.encode("utf-16-le", "surrogatepass"), np.uint16)
    end = units == 0
    units = np.where(_LETTER[units] | end, units, 32)
    space = units == 32
    keep = np.ones(len(units), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    units = np.concatenate([units[keep], np.zeros(ORDER, np.uint16)])
    grams = np.zeros(len(units) - ORDER + 1, np.uint64)
    broken = np.zeros(len(grams), bool)
    for k in range(ORDER):
        part = units[k : len(grams) + k]
        grams = (grams << _UNIT) | part
        broken |= part == 0
    ends = np.flatnonzero(units[: len(grams)] == 0)[: len(texts)]
    whole = ~broken
    return grams[whole], np.concatenate([[0], np.cumsum(whole)])[ends]


def _portions(texts: list[str], most: int) -> Iterator[tuple[int, list[str]]]:
    """Texts in portions of bounded length (with the place of the first); longer ones come in overlapping pieces."""
    start, held, part = 0, 0, []
    for k, text in enumerate(texts):
        if part and held + len(text) > most:
            yield start, part
            start, held, part = k, 0, []
        while len(text) > most:
            yield k, [text[:most]]
            text = text[most - ORDER + 1 :]
        if not part:
            start = k
        part.append(text)
        held += len(text)
    if part:
        yield start, part


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(1).to_pylist()
        texts = batch.column(0).to_pylist()
        for lang in sorted(set(langs)):
            for _, part in _portions([t for t, x in zip(texts, langs) if x == lang], _COUNTED):
                grams, times = np.unique(packed_grams(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(times)], ["lang", "gram", "times"]
                )


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class KneserNey:
    """An interpolated Kneser-Ney model over packed n-grams, in sorted arrays per order."""

    def __init__(self, grams: np.ndarray, times: np.ndarray, letters: tuple[np.ndarray, np.ndarray]):
        self.orders = []
        for k in range(ORDER, 0, -1):
            if k == 1:  # they follow characters of all parts
                grams, times = letters
            past, group = np.unique(grams >> _UNIT, return_inverse=True)
            total, kinds = np.bincount(group, times), np.bincount(group)
            self.orders.append((grams, (times - np.minimum(times, _DISCOUNT)) / total[group], past, _DISCOUNT * kinds / total))
            # Shorter n-grams count the different characters that they follow.
            grams, times = np.unique(grams & np.uint64((1 << 16 * (k - 1)) - 1), return_counts=True)

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of the last character of each n-gram after the others."""
        if not order or not len(grams):
            return np.full(len(grams), 1 / (1 << 16))
        known, share, past, rest = self.orders[ORDER - order]
        shorter = self.probability(grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        if not len(known):
            return shorter
        at, seen = _found(past, grams >> _UNIT)
        out = np.where(seen, rest[at], 1.0) * shorter
        at, seen = _found(known, grams)
        return out + np.where(seen, share[at], 0.0)


class ModelPart:
    """Models of several languages for n-grams with some characters before the last, and the costs of all seen side by side."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], letters: list[tuple[np.ndarray, np.ndarray]], start: int, end: int):
        self.start, self.end = start, end
        self.models = [KneserNey(*x, y) for x, y in zip(counts, letters)]
        self.grams = np.unique(np.concatenate([x for x, _ in counts]))
        self.cost = self._costs(self.grams)
        self.slots = np.zeros(1 << 20, np.int32)
        self.slots[self._slot(self.grams)] = np.arange(len(self.grams))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        return np.column_stack([-np.log(m.probability(grams)) for m in self.models]).astype(np.float32)

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed costs (texts x languages) and number of the n-grams of each text that belong to this part."""
        total, n = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), np.int64)
        for first, part in _portions(texts, _SCORED):
            grams, ends = packed_grams(part)
            before = grams >> _UNIT & np.uint64(0xFFFF)
            mine = (before >= self.start) & (before < self.end)
            if not mine.all():
                grams, ends = grams[mine], np.concatenate([[0], np.cumsum(mine)])[ends]
            at = self.slots[self._slot(grams)]
            other = np.flatnonzero(self.grams[at] != grams)
            at[other], seen = _found(self.grams, grams[other])
            cost = self.cost[at]
            cost[other[~seen]] = self._costs(grams[other[~seen]])
            starts = np.concatenate([[0], ends[:-1]])
            filled = ends > starts
            if filled.any():
                rows = first + np.flatnonzero(filled)
                total[rows] += np.add.reduceat(cost, starts[filled], dtype=np.float64)
                n[rows] += (ends - starts)[filled]
        return total, n


class LanguageModel:
    """Counts of all n-grams in a Spark table (lang, gram, times), read in parts."""

    def __init__(self, counts: DataFrame, letters: dict[str, tuple[np.ndarray, np.ndarray]], starts: list[int]):
        self.counts, self.letters, self.starts = counts, letters, starts
        self.langs = sorted(letters)
        self.limits = np.full(len(self.langs), np.inf)
        self._held: tuple[int, Broadcast] | None = None

    def part(self, k: int) -> Broadcast:
        """The part ``k`` for tasks; the driver holds one at a time."""
        if self._held is None or self._held[0] != k:
            self._held = None
            start, end = [*self.starts, 1 << 16][k : k + 2]
            counts = _by_language(self.counts.where(_before_last().between(start, end - 1)))
            none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            part = ModelPart([counts.get(x, none) for x in self.langs], [self.letters[x] for x in self.langs], start, end)
            self._held = k, self.counts.sparkSession.sparkContext.broadcast(part)
        return self._held[1]

    def costs(self, texts: DataFrame) -> DataFrame:
        """Add ``costs`` (one for each language) and ``n`` (n-grams) to texts (id, text, lang), in place of the text.

        ``letters`` says whether a text has any.
        """
        done = [_scored(texts, self.part(0))]
        if len(self.starts) == 1:
            return done[0]
        done[0] = materialize(done[0])
        done += [materialize(_scored(texts, self.part(k))) for k in range(1, len(self.starts))]
        # Rows with the same id and text have the same costs; each part has all of them.
        sums = [F.sum(F.col("costs")[k]) for k in range(len(self.langs))]
        copies = F.count("*") / len(done)
        rows = reduce(DataFrame.union, done).groupBy("id", "mark", "lang", "letters").agg(
            F.array(*[x / copies for x in sums]).alias("costs"), (F.sum("n") / copies).cast("long").alias("n"), copies.cast("int").alias("copies")
        )
        return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*done[0].columns)

    def fit_limits(self, texts: DataFrame) -> None:
        """Reject what a model fits no better than half-way between its own texts and those of other languages."""
        means = [F.sum(F.col("costs")[k] / F.col("n")) for k in range(len(self.langs))]
        rows = self.costs(texts).where(F.col("n") >= LIMIT_GRAMS).groupBy("lang").agg(F.count("*").alias("rows"), F.array(*means).alias("sums")).collect()
        for k, lang in enumerate(self.langs):
            own = [(r["sums"][k], r["rows"]) for r in rows if r["lang"] == lang]
            others = [(r["sums"][k], r["rows"]) for r in rows if r["lang"] != lang]
            if own:
                mean = own[0][0] / own[0][1]
                self.limits[k] = (mean + (sum(x for x, _ in others) / sum(n for _, n in others) if others else 2 * mean)) / 2


def _by_language(counts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams of each language, and their counts."""
    out = {}
    for lang, part in counts.select("lang", "gram", "times").toPandas().groupby("lang"):
        grams = part["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(grams)
        out[lang] = grams[order], part["times"].to_numpy(np.int64)[order]
    return out


def _scored(texts: DataFrame, shared: Broadcast) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(1).to_pylist()
            costs, n = shared.value.costs([x or "" for x in held])
            letters = [bool(x) and any(map(str.isalpha, x)) for x in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(letters, pa.bool_()), pa.array(list(costs), pa.list_(pa.float64())), pa.array(n)],
                ["id", "lang", "mark", "letters", "costs", "n"],
            )

    rows = texts.select("id", "text", "lang", F.xxhash64("text").alias("mark"))
    return rows.mapInArrow(run, "id long, lang string, mark long, letters boolean, costs array<double>, n long")


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Models of all languages of ``labelled`` (text, lang); rows with a null in either are ignored.

    All rows are counted, and all are scored for the limits of rejection.  Returns None
    when no text has an n-gram.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    counts = materialize(counts)
    pairs = counts.select("lang", F.col("gram").bitwiseAND(F.lit((1 << 32) - 1)).alias("gram")).distinct()
    letters = _by_language(pairs.groupBy("lang", F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("gram")).agg(F.count("*").alias("times")))
    if not letters:
        return None
    starts, held = [0], 0
    for before, n in sorted(map(tuple, counts.groupBy(_before_last().alias("before")).count().collect())):
        if held and held + n > PART_GRAMS:
            starts.append(before)
            held = 0
        held += n
    model = LanguageModel(counts, letters, starts)
    model.fit_limits(rows.select(F.lit(None).cast("long").alias("id"), "text", "lang"))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every text: (doc_id, lang_pred, score, rejected).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  ``score``
    (0 to 1) says how much better the language fits than the others.  A text that is null
    or has no letter gets ``und``, score 0 and is rejected, and so is every text without
    a model.  ``rejected`` also marks texts that fit no language.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"), F.lit(None).cast("string").alias("lang"))
    if model is None:
        return rows.select(F.col("id").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    langs, limits = model.langs, model.limits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, letters = batch.column(3).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            entropy = batch.column(2).flatten().to_numpy().reshape(len(n), len(langs)) / np.maximum(n, 1)[:, None]
            best, lowest = entropy.argmin(axis=1), entropy.min(axis=1)
            score = 1 / np.exp(-np.minimum(50, n)[:, None] * np.minimum(10, entropy - lowest[:, None])).sum(axis=1)
            # The mean of a few characters is uncertain, so short texts have a wider limit.
            rejected = lowest > limits[best] + 6 / np.sqrt(np.maximum(n, 1))
            found = [langs[k] if ok else UNKNOWN for k, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(rejected | ~letters)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return model.costs(rows).select("id", "letters", "costs", "n").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
