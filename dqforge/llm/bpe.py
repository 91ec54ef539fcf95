"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text there is exactly one token that its
encoding ends with. An Aho-Corasick automaton lists the tokens that end at
each position; the one that fits is compatible with the last token of the
prefix before it. Following the last tokens back from the end gives the ids
that merging pairs by rank would give, in time linear in the text.

Two neighbouring tokens are compatible if merging their joined bytes gives
these two again: no pair of parts that meet at the border may merge before
one of them is absorbed by its own token.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import weakref
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.shared import map_texts, rows_of, table

VOCABULARY_FILE = "byte_bpe_50k.json"

# Encoded pieces a task remembers; beyond it, the memory starts anew.
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 300_000
# Longer ones, as in texts without spaces, hardly ever come again and aren't remembered.
REMEMBERED_LENGTH = 48

# The byte-level split of text into pieces, with white space as Unicode defines it.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    others = [b for b in range(256) if b not in set(printable)]
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Ids of text between two breaks, as little-endian 32-bit integers, keyed without what stands ``before`` it.

    The codec is referred to weakly, so that it is freed as soon as its task ends.
    """

    def __init__(self, codec: BytePairCodec, before: str):
        super().__init__()
        self._codec, self._before = weakref.ref(codec), before

    def __missing__(self, text: str) -> bytes:
        codec = self._codec()
        ids = b"".join(map(codec._encoded, codec._pieces.findall(self._before + text)))
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[text] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        import ahocorasick
        import regex

        spec = json.loads(vocabulary)
        letters = _byte_letters()
        to_bytes = lambda word: bytes(letters[c] for c in word)
        words = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*words.values(), *self.special.values()]) + 1
        self.token_bytes = np.full(size, b"", object)
        for word, i in words.items():
            if word not in self.special:
                self.token_bytes[i] = to_bytes(word)
        for word, i in self.special.items():
            self.token_bytes[i] = word.encode("utf-8")

        self.merged: dict[tuple[int, int], int] = {}
        made_at: dict[int, int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = words[left], words[right], words[left + right]
            self.merged.setdefault((a, b), rank)
            if whole not in made_at:
                made_at[whole], parts[whole] = rank, (a, b)

        self._made_at, self._parts, self._never = made_at, parts, len(self.merged) + 1

        self._automaton = ahocorasick.Automaton()
        for word, i in words.items():
            if word not in self.special:
                data = to_bytes(word)
                self._automaton.add_word(data.decode("latin-1"), i)
        self._automaton.make_automaton()
        self._lengths = [len(data) for data in self.token_bytes]
        self._pairs: dict[int, bool] = {}
        self._pieces = regex.compile(PIECES)
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._breaks = regex.compile(r"(?<=\P{White_Space})(?= )")
        self._run = regex.compile(r"\p{White_Space} ")
        self._plain, self._spaced, self._known = Remembered(self, ""), Remembered(self, " "), {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts at a token's left (0) or right (1) end, each with the rank at which it is absorbed."""
        edge, until = [], self._never
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge
            token, until = self._parts[token][side], self._made_at[token]

    def compatible(self, a: int, b: int) -> bool:
        """Whether the bytes of ``a`` and ``b``, joined, encode as these two tokens."""
        merged, left_edge = self.merged.get, self._edge(b, 0)
        for x, x_until in self._edge(a, 1):
            for y, y_until in left_edge:
                rank = merged((x, y))
                # Of equal pairs the left one merges first.
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, by the last token of each prefix."""
        last = [-1] * len(piece)  # by the prefix's last byte
        lengths, pairs = self._lengths, self._pairs
        for end, token in self._automaton.iter(piece.decode("latin-1")):
            if last[end] < 0:
                before = end - lengths[token]
                if before < 0:
                    last[end] = token
                else:
                    pair = last[before] << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= REMEMBERED_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(last[before], token)
                    if fits:
                        last[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last[end])
            end -= lengths[last[end]]
        ids.reverse()
        return ids

    def _encoded(self, piece: str) -> bytes:
        known = self._known.get(piece)
        if known is None:
            ids = self.encode_piece(piece.encode("utf-8"))
            known = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= REMEMBERED_LENGTH:
                if len(self._known) >= REMEMBERED_PIECES:
                    self._known.clear()
                self._known[piece] = known
        return known

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        # A space after a visible character always begins a new piece.
        if self._run.search(text):
            return b"".join(map(self._plain.__getitem__, self._breaks.split(text)))
        first, *rest = text.split(" ")
        return (self._plain[first] if first else b"") + b"".join(map(self._spaced.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers.

        The strings of special tokens in a text become those tokens.
        """
        if self._special_split is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._encode_plain(part)
            for part in self._special_split.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(self.token_bytes[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


def read_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """The vocabulary file's text; ``path`` is a file on the machine that submits the job.

    Without a path, the folder named by the environment variable TOKENIZER_DIR is used.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def tokenize(
    documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode every whole text and decode it again.

    Gives doc_id, n_tokens, ids_sha256, decoded_sha256 and, if wanted, the ids.
    A null text counts as empty and has no tokens. Rows are independent:
    repeated rows and null ids come back as they are, other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size, about 3 MB
    kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if with_ids:
        kinds["ids"] = pa.list_(pa.int32())
    schema = pa.schema(list(kinds.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, rows, held = None, [], 0
        for doc, value in rows_of(batches, "key", "text"):
            codec = codec or BytePairCodec(shared.value)
            ids = codec.encode(value or "")
            decoded = codec.decode(ids).encode("utf-8")
            row = [doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()]
            if with_ids:
                row.append(np.frombuffer(ids, "<i4"))
            rows.append(row)
            held += len(ids) if with_ids else 0
            if len(rows) >= 5000 or held > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ddl = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return map_texts(rows, encode, ddl)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in TOKENIZER_DIR."""
    return tokenize(table(spark, folder, "documents"), read_vocabulary(spark), with_ids=False)
