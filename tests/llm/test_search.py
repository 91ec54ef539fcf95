"""Fingerprint groups, collocations and ranked search against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from helpers import documents, words
from pyspark.sql import functions as F
from sqlcheck import compare

from dqforge.llm import components, search, simhash

ODD_TEXTS = [None, "", "  \t", "...", "one", "Two words", "two WORDS", "É é", "a b c", "漢字 かな", "x " * 60_000, "x" * 200_000]


def plain(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def print_of(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", plain(text))
    codes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]).encode(), 42) for i in range(max(1, len(own) - 3))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_fingerprint_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", 7)  # so that crowded values are compared block by block
    r = random.Random(3)
    base = words(r, 300)
    texts = ODD_TEXTS + [" ".join(words(r, r.randrange(1, 40))) for _ in range(60)]
    for _ in range(150):
        copy = base.copy()
        for _ in range(r.randrange(12)):
            copy[r.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    found = {row.doc_id: row for row in simhash.find_similar_prints(documents(spark, enumerate(texts))).collect()}
    prints = [print_of(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    roots = components.joined([(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    assert {i: row.component_id for i, row in found.items()} == {i: roots.get(i, i) for i in range(len(texts))}
    assert len(set(roots.values())) > 1


def test_fingerprints_of_repeated_and_nameless_rows(spark):
    rows = [(5, "same"), (5, "same"), (None, "same"), (None, "alone here"), (7, "SAME")]
    found = simhash.find_similar_prints(documents(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]
    assert simhash.find_similar_prints(documents(spark, [])).count() == 0


@pytest.mark.parametrize("partitions", [2, 3, 4, 5])
def test_every_deal_of_units_finds_all_neighbours(partitions):
    r = np.random.default_rng(partitions)
    groups = simhash.grouped_bits(r.random((64, 64)), partitions)
    assert sorted(b for g in groups for b in g) == list(range(64))
    dealt = simhash.deal_units(np.sort(r.random((partitions, simhash.RADIUS + 2, 500)), axis=1))
    assert (dealt.sum(axis=0) == simhash.RADIUS + 1).all()
    for units in dealt.T:
        flipped = set(r.choice(64, simhash.RADIUS, replace=False).tolist())
        assert any(len(flipped.intersection(g)) < u for g, u in zip(groups, units))


def test_cheapest_deal_of_units():
    costs = np.random.default_rng(1).random((3, 6, 40))
    deals = [d for d in np.ndindex(6, 6, 6) if sum(d) == 5]
    least = np.min([sum(costs[i, u] for i, u in enumerate(d)) for d in deals], axis=0)
    dealt = simhash.deal_units(costs)
    assert np.allclose(sum(costs[i, dealt[i], np.arange(40)] for i in range(3)), least)


def collocations_of(rows, least, longest):
    times, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(own)
            times[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    found = []
    for lang, counts in times.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        own = []
        for p, a in frequent.items():
            if not any(b >= a and inside(p, q) for q, b in frequent.items()):
                score, cut = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(own), 1)]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_sql(spark, data_root, folder):
    assert compare(search.benchmark_sources(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", search.RANKED_DOCUMENTS_SQL) == []


def test_accumulators_are_limited_without_changing_the_result():
    r = np.random.default_rng(5)
    lengths, terms = r.integers(20, 200, 3000), 40
    held = r.random((3000, terms)) < np.linspace(0.002, 0.9, terms)
    owners, own = np.nonzero(held)
    weights = np.array([search.term_weight(3000, int(n)) for n in held.sum(axis=0)])
    postings = search.Postings(lengths, owners, own, r.integers(1, 5, len(own)), weights, 3000, int(lengths.sum()))
    query = [(t, 1 + t % 3) for t in range(terms)]
    scores = np.zeros(3000, np.int64)
    for term, repeats in query:
        at = slice(postings.borders[term], postings.borders[term + 1])
        scores[postings.owners[at]] += postings.added[at] * repeats
    found, own = postings.best(query, 20, 0)
    assert (own == scores[found]).all() and set(np.argsort(-scores)[:20]) <= set(found.tolist())


def test_search_in_odd_tables(spark):
    texts = documents(spark, [(2, "red fox"), (1, "Red fox"), (None, "red FOX"), (3, None), (4, ""), (5, "fox " * 50_000)])
    queries = spark.createDataFrame([(1, "FOX, red?", 0), (1, "red", 0), (2, None, 0), (3, "", 0), (4, "unknown", 0)], "item_id long, text string, rank int")
    found = [tuple(row)[:3] for row in search.rank_documents(texts, queries).collect()]
    assert Counter(found)[1, 1, 1] == 2 and {row[0] for row in found} == {1}
    assert [row[2] for row in sorted(found, key=lambda x: x[1]) if row[1] <= 3] == [1, 1, 2, 2, None, None]
    assert search.rank_documents(texts.limit(0), queries).count() == search.rank_documents(texts, queries.where(F.lit(False))).count() == 0
