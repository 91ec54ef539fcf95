"""Finding benchmark passages in a corpus.

Every benchmark item is cut into windows a little shorter than itself, and so
is every document. A window's SimHash fingerprint is the majority of its word
shingles' bits. Fingerprints are compared through a multi-index: 64 bits fall
into four blocks, and two fingerprints that differ in at most 11 bits differ in
at most 2 bits of some block, so looking up every block value within 2 bits
finds all of them. Each candidate passage is then compared with the whole item
by weighted shingle similarity.

Document windows start every few shingles; items are fingerprinted at as many
offsets, so a copied passage always meets an equal window wherever it starts.
Such sets of offsets follow each other along the whole item, so it doesn't
matter which part of a long item was left unchanged.

A changed word may turn more bits of a long window than that. But a passage
that is similar enough has a run of unchanged shingles of a known least length.
Each item therefore also has shorter windows, at every place, one of which lies
inside that run and equals a window of the document.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.shared import SHINGLE_WORDS, map_texts, rows_of, shingle_codes, table, word_codes

SIMILARITY = 0.8
RADIUS = 11
BLOCKS = 4
# Windows inside an unchanged run are equal, so a whole block is too.
EQUAL_RADIUS = BLOCKS - 1

# Items are searched for in packs of about this many characters, as their index takes about 150 bytes for each.
# More items mean more packs, each a pass over the corpus.
PACK_CHARACTERS = 2_000_000

# Words of documents that are fingerprinted together.
BATCH_WORDS = 200_000

_BIT_LANES = np.uint64(0x0101010101010101)
_TOP_LANES = np.uint64(0x8080808080808080)


def _window_sizes() -> list[tuple[int, int]]:
    """(shingles in a window, shingles between starts), growing by a quarter; lanes of 8 bits hold at most 127."""
    sizes, size = [], 1
    while size <= 127:
        sizes.append((size, max(1, size // 4)))
        size = max(size + 1, size * 5 // 4)
    return sizes


def _fitting(length: int) -> tuple[int, int]:
    """The longest window, with its step, of which a run of this length holds one wherever the run starts."""
    return [s for s in _window_sizes() if s[0] + s[1] - 1 <= length][-1]


def unchanged_run(length: int, similarity: float) -> int:
    """The least length of the longest unchanged run in a passage this similar to an item of ``length`` shingles.

    An edit between two runs costs at least SHINGLE_WORDS - 1 of the item's
    shingles, and adds as many others; what a document's border cuts off adds none.
    """
    cost = SHINGLE_WORDS - 1
    most = int(length * (1 - similarity) / (cost * (1 + similarity)) + 1e-9)
    return max(1, math.ceil(min(similarity * (length + cost * k) / (k + 1) for k in range(most + 1)) - 1e-9))


def _offsets(length: int, size: int, step: int) -> list[int]:
    """Where an item's windows start: ``step`` neighbouring places at every ``size`` shingles and at its end."""
    last = length - size - step + 1
    return sorted({first + i for first in (*range(0, last, size), last) for i in range(step)})


def bit_totals(shingles: np.ndarray) -> np.ndarray:
    """How many shingles before each place have each bit; eight counters share a 64-bit number."""
    totals = np.zeros((8, len(shingles) + 1), np.uint64)
    for shift in range(8):
        np.cumsum((shingles >> np.uint64(shift)) & _BIT_LANES, out=totals[shift, 1:])
    return totals


def fingerprints(totals: np.ndarray, size: int, step: int) -> np.ndarray:
    """SimHash of each window of ``size`` shingles, starting every ``step``."""
    count = max(0, (totals.shape[1] - 1 - size) // step + 1)
    result = np.zeros(count, np.uint64)
    # The top bit of each counter tells whether most shingles had the bit.
    bias = np.uint64(127 - size // 2) * _BIT_LANES
    for shift, total in enumerate(totals):
        most = (total[size::step][:count] - total[::step][:count] + bias) & _TOP_LANES
        result |= (most >> np.uint64(7)) << np.uint64(shift)
    return result


class BenchmarkIndex:
    """Fingerprints of a pack of items, by window size and block value."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS, similarity: float = SIMILARITY):
        self.similarity = similarity
        self.items, self.shingles = [], []
        by_size: dict[tuple[int, int, int], list] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, text in items:
            words = word_codes(text)
            if len(words) < SHINGLE_WORDS:
                if len(words):
                    self.short.setdefault(len(words), {}).setdefault(int(shingle_codes(words, len(words))[0]), []).append(item)
                continue
            shingles = shingle_codes(words)
            totals = bit_totals(shingles)
            size, step = _fitting(len(shingles))
            prints = fingerprints(totals, size, 1)
            by_size.setdefault((size, step, radius), []).extend((prints[o], len(self.items), o) for o in _offsets(len(shingles), size, step))
            size, step = _fitting(unchanged_run(len(shingles), similarity))
            prints = fingerprints(totals, size, 1)
            by_size.setdefault((size, step, EQUAL_RADIUS), []).extend((p, len(self.items), o) for o, p in enumerate(prints))
            self.items.append(item)
            self.shingles.append(Counter(shingles.tolist()))
        self.tables = []
        for (size, step, within), rows in by_size.items():
            near = [sum(1 << b for b in bits) for k in range(within // BLOCKS + 1) for bits in itertools.combinations(range(16), k)]
            near = np.array(near, np.uint16)
            prints = np.array([r[0] for r in rows], np.uint64)
            blocks = []
            for block in range(BLOCKS):
                own = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.uint16)
                values = (own[:, None] ^ near[None, :]).ravel()
                ends = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=65536))])
                blocks.append((ends, (np.argsort(values, kind="stable") // len(near)).astype(np.int32)))
            self.tables.append((size, step, prints, within, [r[1] for r in rows], [r[2] for r in rows], blocks))

    def search(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(item's position, start of the passage) of every window within the radius of an item's."""
        found, totals = set(), bit_totals(shingles)
        for size, step, prints, radius, owners, offsets, blocks in self.tables:
            own = fingerprints(totals, size, step)
            for block, (ends, entries) in enumerate(blocks):
                value = ((own >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
                first, count = ends[value], ends[value + 1] - ends[value]
                windows = np.repeat(np.arange(len(own)), count)
                within = np.arange(len(windows)) - np.repeat(np.cumsum(count) - count, count)
                matched = entries[first[windows] + within]
                close = np.bitwise_count(own[windows] ^ prints[matched]) <= radius
                for window, entry in zip(windows[close].tolist(), matched[close].tolist()):
                    found.add((owners[entry], window * step - offsets[entry]))
        return found

    def short_items(self, words: np.ndarray) -> list[tuple[int, int]]:
        """(item, first word) of each item shorter than a shingle that a text contains."""
        found = []
        for width, known in self.short.items():
            if len(words) >= width:
                own = shingle_codes(words, width)
                for code in np.unique(own[np.isin(own, np.array(list(known), np.uint64))]):
                    found += [(item, int(np.argmax(own == code))) for item in known[int(code)]]
        return found

    def best_passage(self, item: int, shingles: np.ndarray, near: int) -> tuple[float, int]:
        """(similarity, start) of the passage most like an item, among those of its length that overlap the one at ``near``.

        The similarity is weighted Jaccard: a shingle weighs as often as it
        occurs. It is 0 if no passage can be similar enough.
        """
        own = self.shingles[item]
        length = own.total()
        low = max(near - length + 1, 0)
        high = max(near + 2 * length - 1, 0)
        codes = shingles[low:high].tolist()
        if sum(map(own.__contains__, codes)) < self.similarity * length:
            return 0.0, 0
        best, inside, shared = (0.0, 0), Counter(), 0
        # Only the document's own borders make a passage shorter.
        least, most = (1 if low == 0 else length), len(codes) + (length - 1 if high >= len(shingles) else 0)
        for end in range(1, most + 1):
            if end <= len(codes):
                code = codes[end - 1]
                inside[code] += 1
                shared += inside[code] <= own[code]
            begin = end - length
            if begin > 0:
                code = codes[begin - 1]
                shared -= inside[code] <= own[code]
                inside[code] -= 1
            if end < least:
                continue
            size = min(end, len(codes)) - max(begin, 0)
            alike = shared / (length + size - shared)
            if alike > best[0]:
                best = alike, low + max(begin, 0)
        return best


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, similarity, first_word.

    One row per document and item, with the most similar passage and the
    position of its first word. Items of fewer than five words must occur as
    they are. Items and documents without words match nothing; items of equal text each give a row; rows that repeat a document
    are reported each. Other columns are ignored. Items reach the executors in
    packs of bounded size, one pass over the documents for each.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    packs = -(-size // PACK_CHARACTERS) or 1
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])
    result = None
    for pack in range(packs):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(packs)) == pack)
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def leaks(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(shared.value, similarity=similarity)

            def search(group: list[tuple[int, np.ndarray, list]]) -> list[tuple]:
                ends = np.cumsum([len(s) for _, s, _ in group])
                best: dict[tuple[int, int], tuple] = {}
                for item, start in index.search(np.concatenate([s for _, s, _ in group])):
                    length = index.shingles[item].total()
                    # Near a border between documents, the passage may lie in any of them.
                    first, last = (int(np.searchsorted(ends, min(max(p, 0), ends[-1] - 1), "right")) for p in (start, start + length - 1))
                    for at in range(first, last + 1):
                        shingles = group[at][1]
                        alike, begin = index.best_passage(item, shingles, start - int(ends[at]) + len(shingles))
                        if alike >= similarity and (-alike, begin) < best.get((at, item), (0, 0)):
                            best[(at, item)] = (-alike, begin)
                short = [(k, item, 1.0, first) for k, _, held in group for item, first in held]
                return short + [(group[at][0], index.items[item], -s, begin) for (at, item), (s, begin) in sorted(best.items())]

            def groups() -> Iterator[list[tuple[int, np.ndarray, list]]]:
                group, words = [], 0
                for k, value in rows_of(batches, "key", "text"):
                    codes = word_codes(value)
                    shingles = shingle_codes(codes)
                    if len(shingles):
                        group.append((k, shingles, index.short_items(codes)))
                        words += len(shingles)
                    if words >= BATCH_WORDS:
                        yield group
                        group, words = [], 0
                if group:
                    yield group

            for group in groups():
                found = search(group)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        found = map_texts(rows, leaks, "doc_id long, item_id long, similarity double, first_word long")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` contain."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
