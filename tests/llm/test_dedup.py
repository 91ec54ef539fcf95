"""Exact and near copies against brute force."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from helpers import documents, words

from dqforge.llm import components, exact_dedup, near_dedup
from dqforge.llm.shared import shingle_codes, word_codes


@pytest.mark.parametrize("size", [0, 1, 2, 5, 100, 5000])
def test_fuse_filter_passes_all_its_keys_and_few_others(size):
    keys = np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64)
    built = exact_dedup.build_fuse_filter(keys)
    assert exact_dedup.passes_fuse_filter(keys, *built).all()
    others = np.random.default_rng(size + 1).integers(0, 2**63, 20_000).astype(np.uint64)
    assert exact_dedup.passes_fuse_filter(others, *built).mean() < 0.02


def test_exact_copies_match_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(["Abc", "aBC", "É", "é", "", None, " abc", "x" * 200_000, "X" * 200_000, "?", "Abc"] * 3)]
    rows += [(3, "É"), (None, "abc"), (None, "alone")]
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    expected = []
    for i, t in rows:
        own = groups[lower(t)]
        keep = max((x for x in own if x is not None), default=None)
        expected.append((i, keep, len(own), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()))
    found = exact_dedup.find_copies(documents(spark, rows)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_dedup.find_copies(empty).count() == 0
    assert near_dedup.find_near_copies(empty).count() == 0


def test_components_match_union_find(spark):
    r = random.Random(4)
    pairs = [(r.randrange(400), r.randrange(400)) for _ in range(250)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 2000 + i) for i in range(80)]
    pairs = [p for p in pairs if p[0] != p[1]]
    found = components.connected_components(spark.createDataFrame(pairs, "a long, b long").repartition(7))
    assert {r.node: r.root for r in found.collect()} == components.joined(pairs)


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 15)  # so that the large group is compared block by block
    r = random.Random(5)
    texts = [" ".join(words(r, 80)) for _ in range(40)]
    base = words(r, 150)
    for _ in range(60):
        copy = list(base)
        for _ in range(r.randrange(5)):
            copy[r.randrange(len(copy))] = "changed" + str(r.randrange(99))
        texts.append(" ".join(copy))
    texts += ["two words", "Two, words!", "", None, "...", texts[0], texts[50].upper()]
    found = {r.doc_id: r for r in near_dedup.find_near_copies(documents(spark, enumerate(texts))).collect()}
    assert sorted(found) == list(range(len(texts)))
    sets = [frozenset(shingle_codes(word_codes(t)).tolist()) for t in texts]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    roots = components.joined([(i, j) for i, j in combinations(range(len(texts)), 2) if alike(sets[i], sets[j])])
    for i, own in enumerate(sets):
        assert found[i].n_links == sum(alike(own, other) for other in set(sets) - {own})
        for j in range(i):
            assert (found[i].class_id == found[j].class_id) == (roots.get(i, -i - 1) == roots.get(j, -j - 1))


def test_common_boilerplate_causes_no_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 50)
    r = random.Random(6)
    notice = words(r, 140)  # held by all texts, whose own words are made up
    texts = [" ".join(notice + words(r, 60)) for _ in range(400)]
    texts += [texts[i] + " edited" for i in range(0, 60, 3)]
    compared = []
    verified = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda d, clusters, *rest: compared.extend(clusters.collect()) or verified(d, clusters, *rest))
    found = {row.doc_id: row for row in near_dedup.find_near_copies(documents(spark, enumerate(texts))).collect()}
    assert len(compared) <= 40 and {row.blocks for row in compared} == {1}
    for i in range(400):
        copied = i < 60 and i % 3 == 0
        assert found[i].n_links == copied
        assert not copied or found[i].class_id == found[400 + i // 3].class_id
    assert len({row.class_id for row in found.values()}) == 400


def test_recall_among_texts_that_share_lines(spark):
    r = random.Random(7)
    lines = [" ".join(words(r, 12)) for _ in range(60)]
    texts = []
    for _ in range(1500):  # made-up pages: a third of each comes from one pool of lines
        own = words(r, 100)
        texts.append(" ".join(r.sample(lines, 4) + own))
        own[r.randrange(100)] = own[r.randrange(100)] = "edited"
        texts.append(" ".join(texts[-1].split()[:48] + own))
    found = {row.doc_id: row.class_id for row in near_dedup.find_near_copies(documents(spark, enumerate(texts))).collect()}
    sets = [set(shingle_codes(word_codes(t)).tolist()) for t in texts]
    alike = [i for i in range(0, 3000, 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])]
    assert len(alike) > 1000
    assert sum(found[i] == found[i + 1] for i in alike) >= 0.998 * len(alike)
