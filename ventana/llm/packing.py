"""Documents packed into as few training sequences as possible by a grouping genetic algorithm.

Documents longer than a sequence are cut; everything else stays whole.  The pieces are dealt
into shards of bounded size, and several islands, each a task of its own, evolve packings of a
shard: a child takes well-filled sequences of one parent whole, drops those of the other that
share pieces with them, and places what is displaced by best fit.  Between epochs the best
packing of every island moves to the next one.  The emptiest sequences of all shards are then
packed again together, until a single shard is left.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.llm.bpe import tokenizer_file
from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: Pieces of a shard, islands for each, and how often their best packings move on.
SHARD, ISLANDS, EPOCHS = 4000, 3, 2

#: Packings that an island holds, and children that it makes in an epoch.
POPULATION, CHILDREN = 6, 40

#: Sequences of a shard that are packed again together with those of other shards.
REPACKED = 4

#: Words whose tokens are remembered at a time, and characters of a text handled at a time.
_REMEMBERED, _PORTION = 700_000, 1_000_000

_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
_GAPS = regex.compile(r"\p{White_Space}+")


class WordTokens:
    """Token ids of texts for a vocabulary in which no token reaches across white space.

    Ids are those of the ``tokenizers`` library.  It sees every word once; new plain words go
    to it together, which takes half the time of asking for each.
    """

    def __init__(self, description: str):
        self.description = description

    def __reduce__(self):
        return WordTokens, (self.description,)

    def __getattr__(self, name: str):
        if name not in ("_encode", "_ends", "_known"):
            raise AttributeError(name)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.description)
        self._known: dict[str, bytes] = {}
        self._ends = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, number in tokenizer.get_vocab().items():
            self._ends[number] = token.endswith("</w>")
        self._encode = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        return getattr(self, name)

    def ids(self, text: str) -> Iterator[bytes]:
        """Little-endian 32-bit ids of a text, in portions."""
        start = 0
        while start < len(text):
            gap = _GAPS.search(text, start + _PORTION) if len(text) - start > _PORTION else None
            end = gap.start() if gap else len(text)
            yield self._portion(text[start:end])
            start = end

    def _portion(self, text: str) -> bytes:
        # str.split also cuts at these separators, which are no white space in Unicode.
        words = _GAPS.split(text) if any(x in text for x in "\x1c\x1d\x1e\x1f") else text.split()
        found = list(map(self._known.get, words))
        if None in found:
            if len(self._known) > _REMEMBERED:
                self._known.clear()
                found = [None] * len(words)
            self._learn({word for word, ids in zip(words, found) if ids is None})
            found = map(self._known.__getitem__, words)
        return b"".join(found)

    def _learn(self, words: set[str]) -> None:
        known, plain = self._known, {}
        for word in words:
            stem, stop = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
            if stem.isascii() and stem.isalpha():
                plain[word] = stem.lower(), stop
            else:
                known[word] = self._encode(word).tobytes()
        new = list({x for pair in plain.values() for x in pair if x and x not in known})
        if new:
            ids = self._encode(" ".join(new))
            ends = (np.flatnonzero(self._ends[ids]) + 1) * 4
            data, starts = ids.tobytes(), [0, *ends.tolist()]
            known.update((x, data[a:b]) for x, a, b in zip(new, starts, starts[1:]))
        known[""] = b""
        for word, (stem, stop) in plain.items():
            known[word] = known[stem] + known[stop]


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Pieces of at most ``size`` tokens (doc_id, piece, start, length, ids_crc32) of every text.

    ``tokenizer`` is the JSON description of the vocabulary.  Each document ends with the id
    ``end``, so null and empty texts have one token.  Rows with the same or no ``doc_id`` are
    documents of their own.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(WordTokens(tokenizer))
    last = np.array([end], "<u4").tobytes()

    def pieces(text: str | None) -> Iterator[tuple[int, int, int]]:
        held, start = b"", 0
        for part in (*shared.value.ids(text or ""), last) if text else (last,):
            held += part
            while len(held) > 4 * size:
                yield start, size, zlib.crc32(held[: 4 * size])
                held, start = held[4 * size :], start + size
        yield start, len(held) // 4, zlib.crc32(held)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += [(doc_id, number, *piece) for number, piece in enumerate(pieces(text.as_py()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the sequence of at most ``size`` tokens that holds each, and its place there.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each other without gaps.
    """
    pieces = materialize(pieces.select("*", F.monotonically_increasing_id().alias("row")))
    columns = pieces.drop("row").columns
    full = pieces.where(F.col("length") == size)
    done = full.select(*columns, (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, level = pieces.where(F.col("length") < size), 0
    while True:
        shards = -(-rest.count() // SHARD)
        if not shards:
            return done
        packed = materialize(_packed(rest, columns, size, shards, level))
        keep = packed.where("NOT again") if shards > 1 else packed
        done = done.union(keep.select(*columns, "sequence_id", "offset"))
        if shards == 1:
            return done
        rest, level = packed.where("again").select(*columns, F.monotonically_increasing_id().alias("row")), level + 1


def _packed(rest: DataFrame, columns: list[str], size: int, shards: int, level: int) -> DataFrame:
    """One level of packing: (columns, sequence_id, offset, again) of all pieces."""
    shard = F.pmod(F.xxhash64("row", F.lit(level)), F.lit(shards)).alias("shard")
    items = rest.groupBy(shard).agg(F.sort_array(F.collect_list(F.struct("length", "row", *[x for x in columns if x != "length"]))).alias("items"))
    items = materialize(items)
    lengths = items.select("shard", F.col("items.length").alias("lengths"))
    islands = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    islands = islands.withColumn("packings", F.array().cast("array<array<int>>"))
    schema = "shard long, island int, lengths array<int>, packings array<array<int>>, sequences int, fill double"
    for epoch in range(EPOCHS):
        seeds = islands.select("shard", "island", "lengths", "packings").repartition("shard", "island")
        islands = seeds.mapInArrow(_evolve_islands(size, epoch), schema)
        if epoch < EPOCHS - 1:
            # The best packing of an island stays there and also moves to the next one.
            best = F.struct("island", F.element_at("packings", 1).alias("one"))
            ring = materialize(islands).groupBy("shard").agg(F.first("lengths").alias("lengths"), F.sort_array(F.collect_list(best)).alias("all"))
            ring = ring.select("shard", "lengths", "all", F.posexplode("all").alias("island", "own"))
            before = F.element_at("all", (F.col("island") + ISLANDS - 1) % ISLANDS + 1)
            islands = ring.select("shard", "island", "lengths", F.array("own.one", before["one"]).alias("packings"))
    order = F.struct("sequences", -F.col("fill"), "island")
    best = islands.groupBy("shard").agg(F.min_by(F.element_at("packings", 1), order).alias("packing"))
    placed = items.join(best, "shard").mapInArrow(
        _lay_out(size), "shard long, sequences array<int>, offsets array<long>, again array<boolean>, items " + items.schema["items"].dataType.simpleString()
    )
    rows = placed.select("shard", F.explode(F.arrays_zip("items", "sequences", "offsets", "again")).alias("x"))
    sequence = ((F.lit(level) * 2**40 + F.col("shard")) * 2**16 + F.col("x.sequences")).cast("long")
    return rows.select(
        *[F.col(f"x.items.{c}").alias(c) for c in columns], sequence.alias("sequence_id"), F.col("x.offsets").alias("offset"), F.col("x.again").alias("again")
    )


def _evolve_islands(size: int, epoch: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                shard, island = one.column("shard")[0].as_py(), one.column("island")[0].as_py()
                lengths = one.column("lengths").flatten().to_numpy()
                packings = [np.array(x) for x in one.column("packings")[0].as_py()]
                best = evolve(lengths, size, packings, np.random.default_rng([shard, island, epoch]))
                loads = np.bincount(best, lengths)
                columns = {
                    "shard": one.column("shard"), "island": one.column("island"), "lengths": one.column("lengths"),
                    "packings": pa.array([[best.tolist()]], pa.list_(pa.list_(pa.int32()))),
                    "sequences": pa.array([len(loads)], pa.int32()), "fill": pa.array([_fitness(loads, size)]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _lay_out(size: int):
    """Offsets of the pieces of a packing, and which sequences are to be packed again."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                items, packing = one.column("items"), one.column("packing").flatten().to_numpy()
                lengths = items.flatten().field("length").to_numpy().astype(np.int64)
                order = np.argsort(packing, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(packing[order], packing[order])
                offsets = np.empty(len(packing), np.int64)
                offsets[order] = before - before[first]
                loads = np.bincount(packing, lengths)
                again = np.isin(packing, np.argsort(loads, kind="stable")[:REPACKED])
                columns = {
                    "shard": one.column("shard"), "sequences": pa.array([packing.astype(np.int32)]), "offsets": pa.array([offsets]),
                    "again": pa.array([again]), "items": items,
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can go below.

    For a threshold t, pieces over size - t share a sequence with none of at least t, and
    those over half the size not with each other; what the latter leave free holds the rest.
    """
    ordered = np.sort(lengths).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(ordered)])
    t = np.unique(np.append(ordered[ordered <= size // 2], 0))
    low, half, large = (np.searchsorted(ordered, x, side) for x, side in ((t, "left"), (size // 2, "right"), (size - t, "right")))
    spare = (large - half) * size - (total[large] - total[half])
    more = np.maximum(0, -(-(total[half] - total[low] - spare) // size))
    return int((len(ordered) - half + more).max()) if len(ordered) else 0


def _fitness(loads: np.ndarray, size: int) -> float:
    """Higher for sequences that are full next to ones that are nearly empty."""
    return float(((loads / size) ** 2).mean())


def _best_fit(lengths: np.ndarray, order: Iterable[int], packing: np.ndarray, loads: list[int], size: int) -> None:
    """Put pieces into the fullest sequence that still holds each, or into a new one."""
    by_room, rooms = defaultdict(list), 0  # sequences by free tokens; bit r is set where there are some
    for number, load in enumerate(loads):
        by_room[size - load].append(number)
        rooms |= 1 << size - load
    for item in order:
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = size, len(loads)
            loads.append(0)
        packing[item] = number
        loads[number] += length
        by_room[room - length].append(number)
        rooms |= 1 << room - length


def _child(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with well-filled sequences of ``other`` and as much of ``one`` as goes with them."""
    loads = np.bincount(other, lengths)
    best = np.argsort(-loads + rng.uniform(0, size / 16, len(loads)))[: max(1, len(loads) // 2)]
    chosen = rng.choice(best, rng.integers(1, len(best) + 1), replace=False)
    injected = np.isin(other, chosen)
    broken = np.isin(one, np.unique(one[injected]))
    child = np.where(injected, other + len(lengths), one)
    displaced = np.flatnonzero(broken & ~injected)
    child[displaced] = -1
    kept, child[child >= 0] = np.unique(child[child >= 0], return_inverse=True)
    loads = np.bincount(child[child >= 0], lengths[child >= 0], len(kept)).astype(int).tolist()
    _best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, loads, size)
    return child


def evolve(lengths: np.ndarray, size: int, packings: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """The sequence of every piece in the best packing found, starting from ``packings``.

    Ends as soon as no packing can be better.
    """
    least = fewest_sequences(lengths, size)
    scored = [(int(x.max()) + 1, -_fitness(np.bincount(x, lengths), size), k, x) for k, x in enumerate(packings)]

    def add(packing: np.ndarray) -> None:
        scored.append((int(packing.max()) + 1, -_fitness(np.bincount(packing, lengths), size), len(scored), packing))

    while len(scored) < POPULATION and min(scored, default=(least + 1,))[0] > least:
        packing, noise = np.full(len(lengths), -1), rng.uniform(0, len(scored) * size / 64, len(lengths))
        _best_fit(lengths, np.argsort(-lengths + noise, kind="stable"), packing, [], size)
        add(packing)
    for _ in range(CHILDREN):
        scored.sort(key=lambda x: x[:3])
        if scored[0][0] <= least:
            break
        one, other = rng.choice(len(scored), 2, replace=False)
        child = _child(scored[one][3], scored[other][3], lengths, size, rng)
        del scored[POPULATION - 1 :]
        scored = [(*x[:2], k, x[3]) for k, x in enumerate(scored)]
        add(child)
    return min(scored, key=lambda x: x[:3])[3]


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens of the 49k word vocabulary."""
    with open(tokenizer_file(name="word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = cut_documents(read_table(spark, tables_dir, "documents"), file.read(), 2048)
    packed = pack_pieces(pieces, 2048)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
