"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

All pairs of fingerprints within the radius are found by the generalised
pigeonhole principle. The 64 bits are grouped into partitions, bits that go
together in the same one. Each fingerprint deals radius + 1 units to its
partitions: one with u units is searched for fingerprints that differ there in
fewer than u bits, one without units isn't searched. Whatever the deal, two
fingerprints within the radius meet in some partition, because otherwise they
would differ in at least as many bits as there are units. A dynamic program
picks each fingerprint's cheapest deal from counts of how many others it would
meet, so it avoids crowded values. What meets is then compared bit by bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.components import connected_components
from dqforge.llm.shared import map_texts, rows_of, staged, table

SHINGLE_WORDS = 4
RADIUS = 4
BITS = 64
HASH_SEED = 42

# Looking a value up costs about as much as comparing this many fingerprints.
PROBE_COST = 200.0
# Partitions are cut into pieces of at most so many bits, whose values are counted one by one.
PIECE_BITS = 13
# A value that more fingerprints share, or look up, is compared block by block.
BLOCK_PRINTS = 1000
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words are separated by ASCII white space, and only A-Z are lower-cased. A
    text of fewer words is one shingle. A bit is set if most shingles' hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(words) - width + 1)].tolist(), ends[min(width, len(words)) - 1 :].tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        borders = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        codes = np.frombuffer(b"".join([digest(line[a:b], HASH_SEED) for a, b in borders]), np.uint8)
        counts += np.unpackbits(codes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def _signed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(doc_id, print) of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(value) for _, value in rows_of([batch], "doc_id", "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    return map_texts(rows, sign, "doc_id long, print long")


def _prints_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)


def _bits_of(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The number that these bits of each fingerprint make up."""
    value = np.zeros(len(prints), np.int64)
    for place, bit in enumerate(bits):
        value |= (((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)).astype(np.int64)
    return value


def _summed(prints: DataFrame, count, names: tuple[str, ...]) -> list:
    """Sum counts per key over all fingerprints; ``count`` gives the arrays of keys and counts of a batch."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in count(_prints_of(batch))], names=[*names, "seen"])

    rows = prints.select("print").mapInArrow(counted, ", ".join(f"{n} long" for n in (*names, "seen")))
    return rows.groupBy(*names).agg(F.sum("seen").alias("seen")).collect()


def correlations(prints: DataFrame, total: int) -> np.ndarray:
    """How strongly each two of the 64 bits go together over all fingerprints, from 0 to 1."""

    def count(own: np.ndarray) -> tuple:
        bits = np.stack([(own >> np.uint64(b)) & np.uint64(1) for b in range(BITS)]).astype(np.float64)
        both = (bits @ bits.T).astype(np.int64)
        return np.arange(BITS * BITS), both.ravel()

    both = np.zeros(BITS * BITS)
    for place, seen in _summed(prints, count, ("place",)):
        both[place] = seen
    both = both.reshape(BITS, BITS) / max(1, total)
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return np.abs(both - np.outer(share, share)) / np.outer(spread, spread)


def grouped_bits(alike: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal all bits to partitions of about equal width, each filled with the bits most alike to those in it."""
    left, groups = set(range(len(alike))), []
    for i in range(partitions):
        group = [max(left, key=lambda b: (sum(alike[b, o] for o in left), -b))]
        left -= set(group)
        while len(group) < (len(alike) + i) // partitions:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _ball(width: int, radius: int) -> int:
    """How many values of so many bits lie within a radius."""
    return sum(math.comb(width, d) for d in range(radius + 1))


def partition_count(prints: int, radius: int = RADIUS) -> int:
    """The cheapest number of partitions for so many fingerprints, were their bits random."""

    def cost(partitions: int) -> float:
        width, spare = BITS // partitions, radius + 1 - partitions
        deals = [_ball(width, spare // partitions + (i < spare % partitions)) for i in range(partitions)]
        return sum(values * (PROBE_COST + prints / 2**width) for values in deals)

    return min(range(2, radius + 2), key=cost)


def _pieces(group: list[int]) -> list[list[int]]:
    count = -(-len(group) // PIECE_BITS)
    return [group[i::count] for i in range(count)]


def _distances(seen: np.ndarray, radius: int) -> np.ndarray:
    """How many fingerprints differ from each value in exactly 0, 1, ... bits."""
    found = np.zeros((radius + 1, len(seen)))
    found[0] = seen
    values = np.arange(len(seen))
    for bit in range(len(seen).bit_length() - 1):
        found[1:] += found[:-1, values ^ (1 << bit)]
    return found


def deal_units(costs: np.ndarray) -> np.ndarray:
    """The cheapest way to deal all units: units per partition and fingerprint.

    ``costs`` holds the cost of 0, 1, ... units by partition, units and fingerprint.
    """
    partitions, units, count = costs.shape
    best = np.full((units, count), np.inf)
    best[0] = 0
    taken = np.zeros((partitions, units, count), np.int64)
    for i in range(partitions):
        after = np.full_like(best, np.inf)
        for total in range(units):
            for own in range(total + 1):
                cost = best[total - own] + costs[i, own]
                better = cost < after[total]
                after[total][better] = cost[better]
                taken[i, total][better] = own
        best = after
    dealt, left = np.zeros((partitions, count), np.int64), np.full(count, units - 1)
    for i in reversed(range(partitions)):
        dealt[i] = taken[i, left, np.arange(count)]
        left = left - dealt[i]
    return dealt


def _probes(prints: DataFrame, radius: int) -> DataFrame:
    """(bucket, print, probe): where each fingerprint lies, and where it looks for others.

    Only counts of bounded size reach the driver: 64 x 64 pairs of bits, and
    the values of at most ten pieces of 13 bits.
    """
    total = prints.count()
    groups = grouped_bits(correlations(prints, total), partition_count(total, radius))
    pieces = [(i, piece) for i, group in enumerate(groups) for piece in _pieces(group)]

    def count(own: np.ndarray) -> tuple:
        seen = [np.unique(_bits_of(own, piece), return_counts=True) for _, piece in pieces]
        return np.repeat(np.arange(len(pieces)), [len(v) for v, _ in seen]), *(np.concatenate(c) for c in zip(*seen))

    seen = [np.zeros(1 << len(piece)) for _, piece in pieces]
    for piece, value, times in _summed(prints, count, ("piece", "value")):
        seen[piece][value] = times
    shares = [_distances(s / max(1, total), radius) for s in seen]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [[sum(1 << b for b in bits) for d in range(radius + 1) for bits in combinations(range(len(g)), d)] if len(g) < 17 else None for g in groups]

        def near(i: int, within: int) -> np.ndarray:
            if masks[i] is not None:
                return np.array(masks[i][: _ball(len(groups[i]), within)], np.int64)
            return np.array([sum(1 << b for b in bits) for d in range(within + 1) for bits in combinations(range(len(groups[i])), d)], np.int64)

        for own in (p for batch in batches for p in np.split(_prints_of(batch), range(1000, batch.num_rows, 1000))):
            costs = np.zeros((len(groups), radius + 2, len(own)))
            for i, group in enumerate(groups):
                met = None  # the share of all fingerprints at each distance, as if pieces were independent
                for (owner, piece), share in zip(pieces, shares):
                    if owner == i:
                        new = share[:, _bits_of(own, piece)]
                        met = new if met is None else np.stack([sum(met[e] * new[d - e] for e in range(d + 1)) for d in range(radius + 1)])
                costs[i, 1:] = total * np.cumsum(met, axis=0) + PROBE_COST * np.array([[_ball(len(group), d)] for d in range(radius + 1)])
            dealt = deal_units(costs)
            for i, group in enumerate(groups):
                values = _bits_of(own, group)
                found = [(values, own, False)]
                for units in range(1, radius + 2):
                    chosen = dealt[i] == units
                    if chosen.any():
                        around = near(i, units - 1)
                        found.append(((values[chosen][:, None] ^ around).ravel(), np.repeat(own[chosen], len(around)), True))
                for value, print_, looks in found:
                    columns = [pa.array(value + (i << 40)), pa.array(print_.view(np.int64)), pa.array(np.full(len(value), looks))]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "print", "probe"])

    return prints.select("print").mapInArrow(probe, "bucket long, print long, probe boolean")


def spanning_links(lying: np.ndarray, looking: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within the radius connect, at most one for each fingerprint on either side."""
    apart = np.bitwise_count(lying[:, None] ^ looking)
    near = apart <= radius
    if not (near & (apart > 0)).any():
        return lying[:0], lying[:0]
    none = np.uint64(2**64 - 1)
    left = lying
    while True:  # each takes the smallest name among its neighbours until names stay
        right = np.minimum(looking, np.where(near, left[:, None], none).min(axis=0))
        new = np.minimum(left, np.where(near, right, none).min(axis=1))
        if (new == left).all():
            break
        left = new
    ones, others = np.concatenate([lying, looking]), np.concatenate([left, right])
    return ones[ones != others], others[ones != others]


def _links(probes: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all fingerprints which pairs within the radius connect."""
    blocks = [F.ceil(F.count_if(side) / BLOCK_PRINTS).cast("int") for side in (~F.col("probe"), F.col("probe"))]
    crowded = probes.groupBy("bucket").agg(blocks[0].alias("lying"), blocks[1].alias("looking")).where("lying > 1 OR looking > 1")
    crowded = staged(crowded, "crowded-values")
    # A block of those that lie in a bucket meets each block of those that look there.
    own, other = (F.when(F.col("probe"), F.col(a)).otherwise(F.col(b)) for a, b in (("looking", "lying"), ("lying", "looking")))
    block = F.pmod(F.xxhash64("print"), F.greatest(F.coalesce(own, F.lit(1)), F.lit(1)))
    met = F.explode(F.sequence(F.lit(0), F.greatest(F.coalesce(other, F.lit(1)), F.lit(1)) - 1))
    rows = probes.join(crowded, "bucket", "left").select("bucket", "print", "probe", block.alias("block"), met.alias("met"))
    places = F.when(F.col("probe"), F.xxhash64("bucket", "met", F.col("block").cast("int"))).otherwise(F.xxhash64("bucket", F.col("block").cast("int"), "met"))
    tasks = rows.select(places.alias("task"), "print", "probe").repartition("task").sortWithinPartitions("task")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            held = None
            for batch in batches:
                new = [batch.column("task").to_numpy(), _prints_of(batch), batch.column("probe").to_numpy(zero_copy_only=False).astype(bool)]
                held = new if held is None else [np.concatenate(c) for c in zip(held, new)]
                borders = [0, *(np.flatnonzero(held[0][1:] != held[0][:-1]) + 1).tolist()]
                for a, b in zip(borders, borders[1:]):
                    yield held[1][a:b][~held[2][a:b]], held[1][a:b][held[2][a:b]]
                held = [c[borders[-1] :] for c in held]
            if held is not None:
                yield held[1][~held[2]], held[1][held[2]]

        found, waiting = [], 0
        for lying, looking in groups():
            if len(lying) and len(looking):
                found.append(spanning_links(lying, looking, radius))
                waiting += len(found[-1][0])
                if waiting > 50_000 or len(found) > 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], names=["a", "b"])
                    found, waiting = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], names=["a", "b"])

    return tasks.mapInArrow(link, "a long, b long")


def find_similar_prints(documents: DataFrame, radius: int = RADIUS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Fingerprints that differ in at most ``radius`` bits are linked; the
    component is named by the smallest doc_id that links reach. Texts without
    words (null, empty, white space) have the fingerprint 0, linked like any
    other. Rows that repeat an id are documents of their own; one without an id
    is linked but never names a component, so a component of such rows only has
    a null id. Other columns are ignored.
    """
    signed = staged(_signed(documents, key, text), "simhashes")
    prints = staged(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-simhashes")
    groups = staged(connected_components(_links(staged(_probes(prints, radius), "simhash-probes"), radius)), "simhash-components")
    linked = prints.join(groups, prints["print"] == groups["node"]).select("print", "root", "first")
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("least")), "root").select("print", "least")
    classes = staged(prints.join(named, "print", "left").select("print", F.coalesce("least", "first").alias("component_id")), "simhash-classes")
    return signed.join(classes, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def similar_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` with nearly the same fingerprint."""
    return find_similar_prints(table(spark, folder, "documents"))
