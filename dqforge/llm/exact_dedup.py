"""Exact deduplication of new batches against immutable snapshots.

A snapshot is indexed once: its distinct text digests lie in exact buckets,
and each bucket carries a static binary-fuse filter (about 9 bits a digest).
A new batch is first grouped by itself. Its distinct digests are screened by
the filter of their bucket; only those that pass are joined with the exact
buckets, where all 32 bytes of the digest and the text's length are compared.

Two texts are equal when they are identical after lower-casing A-Z only. A
null text counts as empty. Of equal texts, the row with the largest id stays.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.shared import map_texts, mixed, staged, table

# Digests to a bucket: one filter of about 230 KB, built and probed in one task.
BUCKET_DIGESTS = 200_000

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def _slots(keys: np.ndarray, seed: int, segment: int, count: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    h = mixed(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(count * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _marks(keys: np.ndarray, seed: int) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0x5851F42D4C957F2D + seed)) & np.uint64(255)).astype(np.uint8)


def build_fuse_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A static filter over 64-bit keys: (seed, segment length, segments, one byte per slot).

    Every key of the set passes; another passes with a chance of 1 in 256.
    Keys are peeled in rounds: all slots that hold one key give it up at once.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
    slots_wanted = round(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
    count = max(1, -(-slots_wanted // segment) - 2)
    size = (count + 2) * segment
    for seed in range(1, 1000):
        if seed % 20 == 0:  # a stubborn small set gets more room
            count += 1
            size += segment
        slots = _slots(keys, seed, segment, count)
        held = np.bincount(slots.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)
        for row in slots:
            np.add.at(owners, row, np.arange(len(keys)))
        rounds, left = [], len(keys)
        alone = np.flatnonzero(held == 1)
        while len(alone):
            who, first = np.unique(owners[alone], return_index=True)
            rounds.append((who, alone[first]))
            left -= len(who)
            touched = slots[:, who]
            for row in touched:
                np.subtract.at(held, row, 1)
                np.subtract.at(owners, row, who)
            near = np.unique(touched)
            alone = near[held[near] == 1]
        if left:
            continue
        table_, marks = np.zeros(size, np.uint8), _marks(keys, seed)
        for who, own in reversed(rounds):
            a, b, c = slots[:, who]
            # The own slot is still zero, so the xor of all three is that of the other two.
            table_[own] = marks[who] ^ table_[a] ^ table_[b] ^ table_[c]
        return seed, segment, count, table_.tobytes()
    raise RuntimeError("no seed peels the key set")


def passes_fuse_filter(keys: np.ndarray, seed: int, segment: int, count: int, slots: bytes) -> np.ndarray:
    """Which keys may be in the filter's set."""
    values = np.frombuffer(slots, np.uint8)
    a, b, c = _slots(keys.astype(np.uint64), seed, segment, count)
    return (values[a] ^ values[b] ^ values[c]) == _marks(keys.astype(np.uint64), seed)


def text_digests(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, digest, n_bytes) of each row's normalised whole text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes = [], []
            for value in batch.column(1):
                data = (value.as_py() or "").encode("utf-8").translate(_LOWER)
                digests.append(hashlib.sha256(data).digest())
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64())],
                names=["key", "digest", "n_bytes"],
            )

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, digest, "key long, digest binary, n_bytes long")


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct text: the id that stays and how many rows share it."""
    return digests.groupBy("digest", "n_bytes").agg(F.max("key").alias("keep"), F.count(F.lit(1)).alias("copies"))


@dataclass(frozen=True)
class SnapshotIndex:
    """Exact buckets and filters of one immutable snapshot."""

    buckets: DataFrame
    filters: DataFrame
    bucket_bits: int


def _bucket(bits: int):
    """The leading bits of the digest."""
    return F.conv(F.substring(F.hex("digest"), 1, 6), 16, 10).cast("long").bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d[8:16]) for d in digests), np.uint64)


def index_snapshot(digests: DataFrame) -> SnapshotIndex:
    """Index the digests of a snapshot; both tables are written once and only read afterwards."""
    groups = staged(_grouped(digests), "snapshot-groups")
    bits = max(0, min(24, math.ceil(math.log2(max(1, groups.count()) / BUCKET_DIGESTS))))
    buckets = groups.withColumn("bucket", _bucket(bits))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, count, slots = build_fuse_filter(_keys(rows["digest"]))
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "seed": [seed], "segment": [segment], "segments": [count], "slots": [slots]})

    filters = buckets.select("bucket", "digest").groupBy("bucket").applyInPandas(
        build, "bucket int, seed int, segment int, segments int, slots binary"
    )
    return SnapshotIndex(buckets, staged(filters, "snapshot-filters"), bits)


def screen(index: SnapshotIndex, groups: DataFrame) -> DataFrame:
    """``groups`` with ``maybe_seen``: false only for texts that the snapshot can't hold."""

    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="bucket")
        rows["maybe_seen"] = False
        if len(filters) and len(rows):
            f = filters.iloc[0]
            rows["maybe_seen"] = passes_fuse_filter(_keys(rows["digest"]), int(f.seed), int(f.segment), int(f.segments), f.slots)
        return rows

    return (
        groups.withColumn("bucket", _bucket(index.bucket_bits))
        .groupBy("bucket")
        .cogroup(index.filters.groupBy("bucket"))
        .applyInPandas(probe, "digest binary, n_bytes long, keep long, copies long, maybe_seen boolean")
    )


def merge_batch(index: SnapshotIndex, batch_digests: DataFrame) -> DataFrame:
    """The groups of snapshot and batch together: (digest, n_bytes, keep, copies), one row per distinct text."""
    screened = staged(screen(index, _grouped(batch_digests)), "screened-batch")
    positives = screened.where("maybe_seen").select(
        "digest", "n_bytes", F.col("keep").alias("new_keep"), F.col("copies").alias("new_copies")
    )
    met = index.buckets.join(positives, ["digest", "n_bytes"], "full").select(
        "digest",
        "n_bytes",
        F.greatest("keep", "new_keep").alias("keep"),
        (F.coalesce("copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("copies"),
    )
    return met.unionByName(screened.where("NOT maybe_seen").select("digest", "n_bytes", "keep", "copies"))


def find_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The corpus is treated as two loads, told apart by a hash of the id: the
    first becomes the snapshot, the second the batch that is merged into it.
    Rows without an id are grouped like others; such a row stays only if no
    copy has an id. Rows that repeat an id and its text all count, and stay or
    go together. An empty table gives an empty result; other columns are ignored.
    """
    digests = staged(
        text_digests(documents, key, text).withColumn("incoming", F.pmod(F.xxhash64("key"), F.lit(2)) == 1), "digests"
    )
    index = index_snapshot(digests.where("NOT incoming"))
    groups = staged(merge_batch(index, digests.where("incoming")), "text-groups")
    # Both sides are plain tables, so a digest that many rows share is split by adaptive execution.
    return digests.join(groups, ["digest", "n_bytes"]).select(
        F.col("key").alias("doc_id"),
        F.col("keep").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy groups of ``documents``."""
    return find_copies(table(spark, folder, "documents"))


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    coalesce(doc_id = max(doc_id) OVER same, false) AS kept,
    text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text_sha256)
"""
