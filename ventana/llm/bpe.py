"""Byte-level BPE encoding as a streaming transducer, and decoding byte by byte.

The encoding of a byte string ends in exactly one token that fits the encoding of what
stands before it, so the last token of every prefix follows from those of shorter ones.
No token is longer than the sufficient lookahead that the merge list gives.  All
continuations therefore pass through one of the last prefixes of that length, and tokens
on which these agree can be emitted: memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.session import ship_package
from ventana.sources.tables import read_table

_SPLIT = regex.compile(
    r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose tokens are remembered, and words handled at a time.
_REMEMBERED, _PORTION = 1_000_000, 100_000
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizer:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON form of public tokenizers.

    The tables are made on first use, so a driver that only sends the tokenizer to tasks
    holds nothing but its description.
    """

    def __init__(self, description: str):
        self.description = description

    def __getattr__(self, name: str):
        if name.startswith("__") or "id_of" in self.__dict__:
            raise AttributeError(name)
        self._make_tables()
        return getattr(self, name)

    def _make_tables(self) -> None:
        content = json.loads(self.description)
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[x] for x in token)

        vocabulary = content["model"]["vocab"]
        self.id_of = {raw(t): k for t, k in vocabulary.items()}
        self.bytes_of = {k: t for t, k in self.id_of.items()}
        self.size_of = {k: len(t) for k, t in self.bytes_of.items()}
        self.special = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
        self.bytes_of |= {k: t.encode() for t, k in self.special.items()}
        self.merge_of: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(self.id_of.values(), -1)
        for rank, merge in enumerate(content["model"]["merges"]):
            one, two = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[one], vocabulary[two]
            whole = vocabulary[one + two]
            self.merge_of[pair] = rank, whole
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = pair, rank
        self.rank_of = {one << 32 | two: rank for (one, two), (rank, _) in self.merge_of.items()}
        self.lookahead = max(map(len, self.id_of))
        self.beginnings = {t[:k] for t in self.id_of for k in range(len(t) + 1)}
        self.names = {k: str(k) for k in self.bytes_of}
        self._states, self._number, self._ends = [b""], {b"": 0}, [[]]
        self._steps: dict[int, int] = {}
        self._fits: dict[int, bool] = {}
        self._edges: dict[int, list[tuple[int, int, int]]] = {}
        self._reached: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __reduce__(self):
        return Tokenizer, (self.description,)

    def merged(self, data: bytes) -> list[int]:
        """Tokens by the definition: always the first of the pairs that merge earliest."""
        out = [self.id_of[data[k : k + 1]] for k in range(len(data))]
        while len(out) > 1:
            (rank, whole), at = min((self.merge_of.get(pair, (_NEVER, 0)), k) for k, pair in enumerate(zip(out, out[1:])))
            if rank == _NEVER:
                break
            out[at : at + 2] = [whole]
        return out

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """Tokens at one edge of ``token`` while it is built: each with the merges that make and use it."""
        key = token << 1 | side
        if key not in self._edges:
            out, used, part = [], _NEVER, token
            while True:
                out.append((part, self.made[part], used))
                if part not in self.parts:
                    break
                used, part = self.made[part], self.parts[part][side]
            self._edges[key] = out
        return self._edges[key]

    def fits(self, one: int, two: int) -> bool:
        """Whether two tokens side by side stay as they are: no merge across comes before theirs.

        ``one`` is -1 at the start of the text.
        """
        fits = self.reached(two)
        for x, x_made, x_used in self._edge(one, 1) if one >= 0 and fits else ():
            for y, y_made, y_used in self._edge(two, 0):
                rank = self.rank_of.get(x << 32 | y)
                # Of equal merges the leftmost is first.
                if rank is not None and x_made < rank < x_used and y_made < rank <= y_used:
                    fits = False
        if len(self._fits) > 4 * _REMEMBERED:
            self._fits.clear()
        self._fits[one << 32 | two] = fits
        return fits

    def reached(self, token: int) -> bool:
        """Whether a token is the encoding of its own bytes."""
        if token not in self._reached:
            self._reached[token] = self.merged(self.bytes_of[token]) == [token]
        return self._reached[token]

    def _advance(self, state: int, byte: int) -> int:
        """The next state: the longest end of the text so far that begins a token."""
        text = self._states[state] + bytes([byte])
        while text not in self.beginnings:
            text = text[1:]
        if text not in self._number:
            self._number[text] = len(self._states)
            self._states.append(text)
            found = ((self.id_of.get(text[k:]), len(text) - k) for k in range(len(text)))
            self._ends.append([(token, size) for token, size in found if token is not None])
        self._steps[state << 8 | byte] = self._number[text]
        return self._number[text]

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a byte string, each as soon as no continuation can change it."""
        steps, ends, fits = self._steps, self._ends, self._fits
        last, state = [-1], 0  # the last token of every prefix, from the last one emitted on
        for byte in data:
            found = steps.get(state << 8 | byte)
            state = self._advance(state, byte) if found is None else found
            for token, size in ends[state]:
                if size <= len(last):
                    before = last[-size]
                    fit = fits.get(before << 32 | token)
                    if self.fits(before, token) if fit is None else fit:
                        break
            last.append(token)
            if len(last) > 4 * self.lookahead:
                stable = self._path(last, len(last) - 1)
                for k in range(len(last) - self.lookahead, len(last) - 1):
                    other = set(self._path(last, k))
                    stable = [x for x in stable if x in other]
                if stable:
                    yield from [last[k] for k in stable]
                    last = last[stable[-1] :]
        yield from [last[k] for k in self._path(last, len(last) - 1)]

    def _path(self, last: list[int], at: int) -> list[int]:
        """Where the tokens of a prefix end, back to the last one that was emitted."""
        out = []
        while at > 0:
            out.append(at)
            at -= self.size_of[last[at]]
        return out[::-1]

    def _word(self, word: str) -> tuple[int, ...]:
        found = tuple(self.stream(word.encode("utf-8", "replace")))
        if len(word) <= self.lookahead:
            if len(self._words) >= _REMEMBERED:
                self._words.clear()
            self._words[word] = found
        return found

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """Token ids of a text, in portions; strings of special tokens become these tokens."""
        parts = self._specials.split(text or "") if self._specials else [text or ""]
        for part in parts:
            if part in self.special:
                yield [self.special[part]]
                continue
            words = (m[0] for m in _SPLIT.finditer(part)) if len(part) > _PORTION else iter(_SPLIT.findall(part))
            while portion := list(islice(words, _PORTION)):
                known = self._words.get
                yield list(chain.from_iterable([known(w) or self._word(w) for w in portion]))

    def decode(self, portions: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of token ids, in portions; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in portions:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", True)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file that the driver can read."""
    with open(path, encoding="utf-8") as file:
        return Tokenizer(file.read())


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, tokens) for every row of ``docs`` (doc_id, text); null texts have no tokens."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                tokens = [list(chain.from_iterable(shared.value.encode(x))) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.list_(pa.int32()))], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, text) for every row of ``encoded`` (doc_id, tokens); null tokens give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(shared.value.decode([x or []])) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text), and return what identifies both results.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  Null texts count as empty.
    Tokens pass from encoder to decoder in portions and are never held for a whole text.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digests(text: str | None) -> tuple[int, str, str]:
        names, ids, decoded, n = shared.value.names, hashlib.sha256(), hashlib.sha256(), 0

        def counted() -> Iterator[list[int]]:
            nonlocal n
            for portion in filter(None, shared.value.encode(text)):
                ids.update(("," * (n > 0) + ",".join(map(names.__getitem__, portion))).encode())
                n += len(portion)
                yield portion

        for part in shared.value.decode(counted()):
            decoded.update(part.encode())
        return n, ids.hexdigest(), decoded.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [digests(x) for x in batch.column(1).to_pylist()]
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, with the 50k byte-level vocabulary."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), load_tokenizer(tokenizer_file()))
