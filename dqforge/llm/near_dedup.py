"""Near-duplicate texts by Jaccard similarity of their word shingles.

Texts with the same shingles count as one. Each distinct shingle set gets 16
MinHash signatures, each a branch of a sorted prefix trie: a MinHash LSH
forest. Texts are compared with their neighbours in each trie as long as they
share a prefix, and the prefix that counts is shortened until a pair of the
wanted similarity shares one in some trie with the target recall. Neighbours
whose signatures agree enough form clusters, and inside a cluster every pair is
verified on the shingles themselves. A cluster too large for one block is first
split into texts that share rare shingles, so that common boilerplate alone
doesn't cause comparisons.

Two texts that are both similar enough to a third have at least 1 - 2 (1 - s)
of their shingles in common, so the signatures of neighbours need to agree only
that far (less a margin for chance) for a cluster to hold all of its links.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqforge.llm.components import connected_components
from dqforge.llm.shared import map_texts, rows_of, shingle_codes, staged, table, word_codes

SIMILARITY = 0.8
RECALL = 0.999
TREES = 16
LONGEST_PREFIX = 8

# A cluster larger than this is compared block by block.
BLOCK_TEXTS = 1500
BLOCK_SHINGLES = 1_500_000

_HASHES = TREES * LONGEST_PREFIX
_FACTORS = np.random.default_rng(20).integers(0, 2**32, (2, _HASHES), dtype=np.uint64).astype(np.uint32) | np.array([[1], [0]], np.uint32)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix that a pair of this similarity shares in some trie with the wanted recall."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The 128 MinHash values of each non-empty shingle set, 16 bits each."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    shingles = np.concatenate(sets).astype(np.uint32)
    result = np.empty((len(sets), _HASHES), np.uint16)
    for i in range(_HASHES):
        result[:, i] = np.minimum.reduceat(shingles * _FACTORS[0, i] + _FACTORS[1, i], starts).astype(np.uint16)
    return result


def _signed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(key, size, code, signature) of each document with words; ``code`` names its shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(keys: list, sets: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int32()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([row.tobytes() for row in signatures(sets)], pa.binary()),
                ],
                names=["key", "size", "code", "signature"],
            )

        keys, sets, held = [], [], 0
        for k, value in rows_of(batches, "key", "text"):
            shingles = np.unique(shingle_codes(word_codes(value)))
            if len(shingles):
                keys.append(k)
                sets.append(shingles)
                held += len(shingles)
            if held > 100_000:
                yield pack(keys, sets)
                keys, sets, held = [], [], 0
        if sets:
            yield pack(keys, sets)

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return map_texts(rows.where("key IS NOT NULL"), sign, "key long, size int, code binary, signature binary")


def _neighbours(texts: DataFrame, length: int) -> DataFrame:
    """Pairs of texts that follow each other in a sorted trie and share a prefix of this length."""
    step = 2 * LONGEST_PREFIX
    branches = F.array(*[F.struct(F.lit(t).alias("tree"), F.substring("signature", t * step + 1, step).alias("branch")) for t in range(TREES)])
    branch = texts.select("key", F.inline(branches)).withColumn("prefix", F.substring("branch", 1, 2 * length))
    order = Window.partitionBy("tree", "prefix").orderBy("branch", "key")
    before = branch.select("key", F.array(F.lag("key", 1).over(order), F.lag("key", 2).over(order)).alias("others"))
    pairs = before.select("key", F.explode("others").alias("other")).where("other IS NOT NULL")
    return pairs.select(F.greatest("key", "other").alias("a"), F.least("key", "other").alias("b")).distinct()


def _agreeing(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs whose signatures agree in at least this share of places."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, _HASHES) for c in ("one", "two")
            )
            yield batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= least))

    one = texts.select(F.col("key").alias("a"), F.col("signature").alias("one"))
    two = texts.select(F.col("key").alias("b"), F.col("signature").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(agree, "a long, b long")


def links_among(sets: list[np.ndarray], similarity: float, border: int = 0) -> np.ndarray:
    """Which pairs of sorted, distinct shingle sets are similar enough, as a symmetric matrix.

    With a border, only pairs of a set before it and one after it count.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return (common >= similarity * (sizes.sum() - common)) * ~np.eye(2, dtype=bool)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = counts[places] > 1
    column = np.cumsum(counts > 1) - 1
    owners, places = owners[held], column[places[held]]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(places[-1]) + 1 if len(places) else 0, width):
        a, b = np.searchsorted(places, [first, first + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owners[a:b], places[a:b] - first] = 1
        common += present @ present.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if border:
        linked[:border, :border] = linked[border:, border:] = False
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's connected group."""
    roots = np.full(len(linked), -1)
    for i in range(len(linked)):
        if roots[i] < 0:
            group = np.zeros(len(linked), bool)
            new = group.copy()
            new[i] = True
            while new.any():
                group |= new
                new = linked[new].any(axis=0) & ~group
            roots[group] = i
    return roots


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """The clusters' (key, root, size) with the number of blocks that each cluster takes."""
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int")
    return clusters.join(clusters.groupBy("root").agg(blocks.alias("blocks")), "root").select("key", "root", "size", "blocks")


def _sharing_rare_shingles(documents: DataFrame, clusters: DataFrame, similarity: float, key: str, text: str) -> DataFrame:
    """Split clusters, given as (key, root, size), without parting any two similar texts.

    Similar texts share so much that, with each one's shingles ordered by how
    many texts of the cluster hold them, at least one of the rarest ones is
    common to both: of ``size`` shingles, one of the first ``size`` less the
    necessary overlap plus one. Texts are connected by these only. A text that
    shares none of them is similar to no other and left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "root", "size")]
            for *row, value in zip(*columns, batch.column("text")):
                codes = np.unique(shingle_codes(word_codes(value.as_py()))).view(np.int64)
                for first in range(0, len(codes), 100_000):
                    part = codes[first : first + 100_000]
                    repeated = [pa.array(np.full(len(part), v, t)) for v, t in zip(row, (np.int64, np.int64, np.int32))]
                    yield pa.RecordBatch.from_arrays([*repeated, pa.array(part)], names=["key", "root", "size", "shingle"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    texts = rows.join(clusters, "key").select("key", "root", "size", "text")
    shingles = staged(map_texts(texts, read, "key long, root long, size int, shingle long"), "cluster-shingles")
    # Written before it is joined, so that adaptive execution can split a shingle that very many texts hold.
    shared = staged(
        shingles.groupBy("root", "shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("key").alias("first")).where("texts > 1"),
        "shared-shingles",
    )
    ranked = shingles.join(shared, ["root", "shingle"]).groupBy("key", "size").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle", "first"))).alias("ranked")
    )
    # Shingles that no other text holds are the rarest; they take up places but connect nothing.
    alone = F.col("size") - F.size("ranked")
    rarest = F.col("size") - F.ceil(F.col("size") * similarity - 1e-3).cast("int") + 1 - alone
    others = F.array_distinct(F.transform(F.slice("ranked", 1, F.greatest(rarest, F.lit(0))), lambda s: s["first"]))
    pairs = ranked.select("key", F.explode(others).alias("first")).where("key != first")
    return connected_components(pairs).withColumnRenamed("node", "key").join(clusters.select("key", "size"), "key").select("key", "root", "size")


def _verified(documents: DataFrame, clusters: DataFrame, similarity: float, key: str, text: str) -> DataFrame:
    """(node, root, links, blocks) from comparing all pairs inside each cluster on their shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([np.unique(shingle_codes(word_codes(v.as_py()))).tobytes() for v in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "root", "block", "blocks")), codes], names=["key", "root", "block", "blocks", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for b in batches:
                columns = [b.column(c).to_pylist() for c in ("root", "low", "high", "block", "key", "blocks")]
                for i, row in enumerate(zip(*columns)):
                    yield *row, b.column("codes")[i]

        out, schema = [], pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64()), ("blocks", pa.int32())])
        for (_, low, high), group in itertools.groupby(rows(), key=lambda r: r[:3]):
            members = {r[4]: r for r in group}  # a repeated row counts once
            members = sorted(members.values(), key=lambda r: (r[3], r[4]))
            border = sum(r[3] == low for r in members) if low != high else 0
            if len(members) < 2 or (low != high and border in (0, len(members))):
                linked = np.zeros((len(members), len(members)), bool)
            else:
                linked = links_among([np.frombuffer(r[6].as_py(), np.uint64) for r in members], similarity, border)
            keys = [r[4] for r in members]
            out += [(k, keys[r], int(n), members[0][5]) for k, r, n in zip(keys, _roots(linked), linked.sum(axis=0))]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    members = staged(
        clusters.select("key", "root", "blocks", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block")), "cluster-members"
    )
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    texts = rows.join(members, "key").select("key", "root", "block", "blocks", "text")
    sets = map_texts(texts, read, "key long, root long, block int, blocks int, codes binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = sets.select("*", other.alias("with")).select(
        "key", "root", "block", "blocks", "codes", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
    )
    tasks = tasks.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    return tasks.mapInArrow(compare, "node long, root long, links long, blocks int")


def find_near_copies(
    documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    Documents with the same class are connected by links; the class is named
    by one of its documents. ``n_links`` counts the other distinct shingle sets
    that are similar enough, so copies of one text add no links. A shingle is
    five words; a shorter text is one shingle of all its words. A document
    without words (null, empty, only punctuation) or without an id is alone in
    its class. Other columns are ignored.
    """
    signed = staged(_signed(documents, key, text), "signatures")
    texts = staged(
        signed.groupBy("code").agg(F.max("key").alias("key"), F.any_value("size").alias("size"), F.any_value("signature").alias("signature")),
        "distinct-texts",
    )
    pairs = staged(_neighbours(texts, prefix_length(similarity, recall)), "trie-neighbours")
    least = max(0.0, 1 - 2 * (1 - similarity) - 0.1)
    clusters = connected_components(_agreeing(pairs, texts, least))
    clusters = clusters.join(texts.select(F.col("key").alias("node"), "size"), "node").select(F.col("node").alias("key"), "root", "size")
    clusters = staged(_in_blocks(staged(clusters, "clusters")), "sized-clusters")
    large = clusters.where("blocks > 1").drop("blocks")
    if not large.isEmpty():
        parts = _in_blocks(staged(_sharing_rare_shingles(documents, large, similarity, key, text), "cluster-parts"))
        clusters = clusters.where("blocks = 1").unionByName(parts)
    found = staged(_verified(documents, clusters, similarity, key, text), "verified-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"), F.min("root").alias("root"), F.max("blocks").alias("blocks"))
    split = found.where("blocks > 1").select("node", "root")
    if not split.isEmpty():
        roots = staged(connected_components(split), "split-clusters").select("node", F.col("root").alias("whole"))
        links = links.join(roots, "node", "left").withColumn("root", F.coalesce("whole", "root"))
    classes = staged(
        texts.join(links, texts["key"] == links["node"], "left").select(
            "code", F.coalesce("root", "key").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")
        ),
        "text-classes",
    )
    alone = documents.select(F.col(key).cast("long").alias("doc_id"))
    known = signed.join(classes, "code").select("key", "class_id", "n_links").distinct()
    return alone.join(known, alone["doc_id"] == known["key"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate classes of ``documents``."""
    return find_near_copies(table(spark, folder, "documents"))
