"""Ranked search for many queries at once.

Documents are spread over the cluster together with their own postings, so no
term's list is ever gathered. Each task scores its documents term at a time,
with a limit on accumulators: a query's terms are taken from the rarest on, and
once the terms that are left can't lift a new document to the score of the kth
best one so far, no accumulators are created any more. Those that exist are
still updated, so their scores are exact. The best documents of all tasks are
then ranked together.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqforge.llm.shared import map_texts, rows_of, staged, table

KEPT = 20
# Queries are answered in packs of about this many characters; more queries mean more packs, each a pass over the corpus.
PACK_CHARACTERS = 20_000_000
# Postings that are scored together in a task.
POSTINGS_AT_ONCE = 2_000_000
# Documents of a long text are split so many bytes at a time.
BYTES_AT_ONCE = 8_000_000

# Letters and digits make up terms, and so does every non-ASCII character.
_PLAIN = bytes(ord(chr(i).lower()) if i < 128 and chr(i) in string.ascii_letters + string.digits else i if i >= 128 else 32 for i in range(256))


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, A-Z in lower case, a bounded number of bytes at a time."""
    plain, start = (text or b"").translate(_PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + BYTES_AT_ONCE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, times) of each document with terms; only terms of the vocabulary are listed."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            keys, lengths, terms, times = [], [], [], []
            for key, value in rows_of([batch], "doc_id", "text"):
                length, found = 0, Counter()
                for own in terms_of(value):
                    length += len(own)
                    found.update(map(known, own))
                found.pop(None, None)
                if length:
                    keys.append(key)
                    lengths.append(length)
                    terms.append(list(found))
                    times.append(list(found.values()))
            columns = [pa.array(keys, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "times"])

    return map_texts(documents, read, "doc_id long, length long, terms array<int>, times array<long>")


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings:
    """Postings of some documents by term, with what each adds to a document's score."""

    def __init__(self, lengths: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, documents: int, words: int):
        relative = 100 - 25 + (25 * lengths * documents) // words
        added = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * relative[owners]))
        order = np.argsort(terms, kind="stable")
        self.count, self.owners, self.added = len(lengths), owners[order], added[order]
        self.borders = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.borders))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.added, self.borders[held])

    def best(self, query: list[tuple[int, int]], kept: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all that may be among the ``kept`` best of a query.

        ``query`` lists terms with their repeats, the rarest first; ``least`` is a
        score that the ``kept`` best of other documents reach.
        """
        scores = np.zeros(self.count, np.int64)
        bounds = np.array([self.most[term] * repeats for term, repeats in query])
        left = np.cumsum(bounds[::-1])[::-1]  # what this term and those after it can add at most
        creating = True
        for (term, repeats), bound in zip(query, left.tolist()):
            if creating and self.count > kept:
                creating = bound >= max(least, int(np.partition(scores, -kept)[-kept]))
            elif creating:
                creating = bound >= least
            own = slice(self.borders[term], self.borders[term + 1])
            owners, added = self.owners[own], self.added[own] * repeats
            if not creating:
                known = scores[owners] > 0
                owners, added = owners[known], added[known]
            scores[owners] += added  # a term lists a document once
        found = np.flatnonzero(scores > 0)
        if len(found) > kept:
            found = found[scores[found] >= np.partition(scores[found], -kept)[-kept]]
        return found, scores[found]


def _scored(postings: DataFrame, queries: list[tuple[int, list[tuple[int, int]]]], weights: np.ndarray, documents: int, words: int, kept: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]

        def add(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, missing = (np.asarray(rows.column("doc_id").fill_null(0)), np.asarray(rows.column("doc_id").is_null()))
            sizes = np.asarray(rows.column("terms").combine_chunks().value_lengths())
            terms, times = (np.asarray(rows.column(c).combine_chunks().flatten()) for c in ("terms", "times"))
            own = Postings(np.asarray(rows.column("length")), np.repeat(np.arange(len(ids)), sizes), terms, times, weights, documents, words)
            for i, (_, query) in enumerate(queries):
                names, scores, nameless = best[i]
                found, new = own.best(query, kept, int(scores.min()) if len(scores) >= kept else 0)
                names, scores, nameless = (np.concatenate(c) for c in ((names, ids[found]), (scores, new), (nameless, missing[found])))
                order = np.lexsort((names, nameless, -scores))[:kept]
                best[i] = names[order], scores[order], nameless[order]

        held, waiting = [], 0
        for batch in batches:
            held.append(batch)
            waiting += len(batch.column("terms").flatten())
            if waiting >= POSTINGS_AT_ONCE:
                add(held)
                held, waiting = [], 0
        if held:
            add(held)
        sizes = [len(names) for names, _, _ in best]
        if sum(sizes):
            names, scores, nameless = (np.concatenate(c) for c in zip(*best))
            columns = [pa.array(np.repeat(np.arange(len(queries)), sizes)), pa.array(names, mask=nameless), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return postings.mapInArrow(score, "query long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, kept: int = KEPT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``kept`` best documents for each query: item_id, rank, doc_id, score.

    ``queries`` has item_id and text. Equal scores rank by ascending doc_id,
    documents without an id last. Only scores above 0 are listed, so a query
    without terms (null, empty, only punctuation) or whose terms no document
    holds gives no row. Rows that repeat an item are queries of their own, rows
    that repeat a document are documents of their own. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    packs = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PACK_CHARACTERS) or 1
    result = None
    for pack in range(packs):
        wanted = [(r[0], Counter(t for own in terms_of(r[1].encode()) for t in own)) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(packs)) == pack).collect()]
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, terms in wanted for t in terms))}
        postings = staged(_postings(texts, vocabulary), "query-postings")
        total, words = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, seen in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = seen
        weights = np.array([term_weight(total, int(n)) for n in holding], np.int64)
        rarest_first = [
            (number, sorted(((vocabulary[t], repeats) for t, repeats in terms.items()), key=lambda x: (holding[x[0]], x[0]))) for number, (_, terms) in enumerate(wanted)
        ]
        scored = _scored(postings, rarest_first, weights, total, words, kept)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
        names = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(wanted)], "query long, item_id long")
        found = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each item of ``benchmark`` best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT 'd' AS side, doc_id AS id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
    UNION ALL
    SELECT 'q', item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))
    FROM benchmark
), counted AS MATERIALIZED (
    SELECT side, id, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (
    SELECT id, sum(tf)::BIGINT AS n FROM counted WHERE side = 'd' GROUP BY id
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, totals WHERE side = 'd' GROUP BY term
), scored AS (
    SELECT q.id AS item_id, d.id AS doc_id,
        sum(q.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 12 * (100 - 25 + (25 * n * docs) // words))))::BIGINT AS score
    FROM counted q
    JOIN counted d ON q.side = 'q' AND d.side = 'd' AND q.term = d.term
    JOIN lengths ON lengths.id = d.id
    JOIN weights ON weights.term = d.term, totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""
