"""Language, benchmark passages, tokens and secrets."""

import collections
import os
import random

import numpy as np
import pytest
from helpers import documents, words
from pyspark.sql import functions as F

from dqforge.llm import bpe, decontaminate, language, secrets, shared


def test_language_accuracy_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.classify(table, language.train(table)).join(table.select("doc_id", "lang"), "doc_id")
    right, total = found.where("held_out AND lang IS NOT NULL").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert total > 100 and right / total > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "123 !?"), (None, "words here"), (5, "x"), (5, "x"), (4, "½ ² !"), (6, "日本語"), (7, "word " * 50_000)]
    table = documents(spark, rows)
    found = language.classify(table, language.train(table)).collect()
    assert len(found) == len(rows)
    assert all((r.lang_pred == "und") == (r.doc_id in (1, 2, 3, 4)) and 0 <= r.score <= 1 for r in found)
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.classify(unlabelled, language.train(unlabelled)).collect()} == {"und"}
    assert language.classify(table.limit(0), None).count() == 0


def test_benchmark_passages_are_found_wherever_they_start(spark):
    r = random.Random(6)
    items = [(i, " ".join(words(r, n))) for i, n in enumerate([3, 7, 15, 22, 31, 44, 59, 300])] + [(90, None), (91, "")]
    rows, expected = [], set()
    for doc in range(120):
        text = words(r, r.randrange(0, 400))
        if doc % 2:
            item, passage = items[doc // 2 % 8]
            at = r.randrange(len(text) + 1)
            text[at:at] = passage.upper().replace(" ", ",  ").split()
            expected.add((doc, item))
        rows.append((doc, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == expected
    assert decontaminate.find_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_long_benchmark_items_are_found_by_any_unchanged_part(spark):
    r = random.Random(11)
    item = words(r, 300)
    rows = []
    for doc, changed in enumerate(range(5, 270, 12)):
        passage = [*item[:changed], *words(r, 26), *item[changed + 26 :]]
        rows.append((doc, " ".join([*words(r, r.randrange(90)), *passage, *words(r, 50)])))
    found = decontaminate.find_leaks(documents(spark, rows), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {row.doc_id for row in found.collect()} == {doc for doc, _ in rows}


def test_edited_benchmark_passages_are_found(spark):
    r = random.Random(12)
    items = [(i, words(r, n)) for i, n in enumerate([50, 52, 55, 59, 100, 180] * 10)]
    rows, expected = [], {}
    for item, own in items:
        for kind in range(3):
            passage, edits = own.copy(), len(own) // 50
            for i in range(edits):
                at = (i + 1) * len(own) // (edits + 1)
                passage[at : at + (kind != 1)] = words(r, int(kind != 2))  # a word is replaced, inserted or left out
            text = [*words(r, r.randrange(60)), *passage, *words(r, 40)]
            wanted, shingles = (list(zip(*(t[j:] for j in range(5)))) for t in (own, text))
            passages = [collections.Counter(shingles[max(0, end - len(wanted)) : end]) for end in range(1, len(shingles) + len(wanted))]
            alike = max((p & collections.Counter(wanted)).total() / (p | collections.Counter(wanted)).total() for p in passages)
            if alike >= 0.8:
                expected[len(rows), item] = alike
            rows.append((len(rows), " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.similarity for row in decontaminate.find_leaks(documents(spark, rows), benchmark).collect()}
    assert len(expected) > 100 and found == pytest.approx(expected)


def test_multi_index_finds_all_fingerprints_within_the_radius():
    r = np.random.default_rng(7)
    item = " ".join(words(random.Random(7), 60))
    index = decontaminate.BenchmarkIndex([(1, item)])
    size, step, prints, *_ = index.tables[0]
    for distance in range(decontaminate.RADIUS + 1):
        flipped = prints[0] ^ np.uint64(sum(1 << int(b) for b in r.choice(64, distance, replace=False)))
        blocks = index.tables[0][-1]
        hits = [n for b, (ends, entries) in enumerate(blocks) for v in [int(flipped >> np.uint64(16 * b)) & 0xFFFF] for n in entries[ends[v] : ends[v + 1]]]
        assert 0 in hits


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(None)


def test_tokens_equal_those_of_merging(vocabulary):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(vocabulary)
    codec, r = bpe.BytePairCodec(vocabulary), random.Random(8)
    texts = ["", " ", "a" * 3000, " " * 2000, "<|endoftext|>", "x<|endoftext|> y", "½ ² Ⅷ ٣", "it's WE'LL", "漢字 かな 🎉", "\x1c a\x85b\u2028c \n\n d  "]
    texts += ["".join(r.choice("ab c\n\t'sdtré1²!_-漢 ") for _ in range(r.randrange(60))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert codec.decode(ids) == text


def test_long_pieces_are_not_remembered(vocabulary):
    codec, r = bpe.BytePairCodec(vocabulary), random.Random(9)
    for _ in range(50):
        text = "".join(chr(0x4E00 + r.randrange(3000)) for _ in range(2000))
        assert codec.decode(codec.encode(text)) == text
    held = (*codec._plain, *codec._spaced, *codec._known)
    assert sum(map(len, held)) <= len(held) * bpe.REMEMBERED_LENGTH < 1000


def test_token_table(spark, vocabulary):
    rows = [(1, "some words"), (1, "some words"), (None, None), (3, "")]
    found = bpe.tokenize(documents(spark, rows), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, len(r.ids)) for r in found) == [(0, 0, 0), (1, 2, 2), (1, 2, 2), (3, 0, 0)]


def test_secrets_are_told_from_harmless_strings(spark):
    r = random.Random(9)
    made = lambda n, chars: "".join(r.choice(chars) for _ in range(n))
    # Made-up credentials and harmless strings of the same looks.
    secret = lambda: f'{r.choice(["token", "api_key", "password"])} = "{made(40, "0123456789abcdef")}"'
    harmless = lambda: r.choice([f"commit {made(40, '0123456789abcdef')}", f"order number {made(16, '0123456789')}", f"see report-final-version-{made(4, '0123456789')}"])
    text = lambda finding: " ".join([*words(r, 4), finding, *words(r, 4)])
    rows = [(text(secret()), "src", True) for _ in range(150)] + [(text(harmless()), "src", False) for _ in range(150)]
    model = secrets.train(spark.createDataFrame(rows, "text string, source string, is_secret boolean"), trees=10)
    texts = [(i, text(secret() if i % 2 else harmless())) for i in range(100)] + [(900, None), (901, ""), (902, "plain words only")]
    found = secrets.scan(documents(spark, texts), model).collect()
    assert len(found) == 100 and sum(r.is_secret == bool(r.doc_id % 2) for r in found) >= 97


def test_short_benchmark_items_are_found_as_they_are(spark):
    r = random.Random(13)
    items = [(n, " ".join(words(r, n)) + str(n)) for n in range(1, 5)] + [(9, None)]
    rows = [(10 * n + at, " ".join([*words(r, at), text.upper(), *words(r, 3 - at)])) for n, text in items if text for at in range(4)]
    rows += [(99, items[3][1].replace(" ", " other "))]
    found = decontaminate.find_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.doc_id, row.item_id, row.first_word) for row in found.collect()} == {(10 * n + at, n, at) for n in range(1, 5) for at in range(4)}


def test_words_beyond_ascii():
    count = lambda text: len(shared.word_codes(text))
    assert count("Äpfel, «naïve»… – so！") == 3 and count("漢字かな、x") == 5 and count("привет мир") == 2 and count(None) == 0
    text = "".join(chr(0x4E00 + i * 7 % 3000) for i in range(300))
    one, two = (set(shared.shingle_codes(shared.word_codes(t)).tolist()) for t in (text, text[:150] + "x" + text[151:]))
    assert len(one & two) >= 0.8 * len(one | two)


def test_secret_candidates_and_their_borders(spark):
    # Made-up credentials of different looks.
    cases = {
        "password=hunter2abcdef12345": ("password=", "hunter2abcdef12345"),
        "the api_key = \"abcdefghijklmnopqrstuvwx\".": ('api_key = "', "abcdefghijklmnopqrstuvwx"),
        "pwd: s3cr3t!, then": ("pwd: ", "s3cr3t"),
        "Bearer eyJhbGciOi.eyJzdWIiOjEy.SflKxwRJSM-eKKF2": ("Bearer ", "eyJhbGciOi.eyJzdWIiOjEy.SflKxwRJSM-eKKF2"),
        "use SG.abcDEF123456.ghiJKL789 here": ("use ", "SG.abcDEF123456.ghiJKL789"),
        "padded QWxhZGRpbjpvcGVuIHNlc2FtZQ1== end": ("padded ", "QWxhZGRpbjpvcGVuIHNlc2FtZQ1=="),
    }
    found = secrets.find_candidates(documents(spark, enumerate(cases))).collect()
    assert {(row.doc_id, row.before[-len(b) :], row.value) for row, (b, _) in zip(sorted(found), cases.values())} == {(i, *c) for i, c in enumerate(cases.values())}
    assert secrets.find_candidates(documents(spark, [(1, "The key: it is here. A long-hyphenated-word-without-digits."), (2, None)])).count() == 0


def test_secrets_in_lines_unlike_the_training_lines(spark):
    r = random.Random(10)
    made = lambda n, chars: "".join(r.choice(chars) for _ in range(n))
    letters, hexes = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", "0123456789abcdef"
    text = lambda finding: " ".join([*words(r, 4), finding, *words(r, 4)])
    # Made-up lines; those to judge differ in names, punctuation and length from those learned from.
    rows = []
    for _ in range(80):
        learned = [(f'token = "{made(40, hexes)}"', True), (f"password={made(12, letters)}", True), (f"api_key: {made(32, letters)}", True)]
        learned += [(f"commit {made(40, hexes)}", False), (f"order number {made(16, hexes[:10])}", False), ("password: changeme-example", False), ("token = your-token-value", False)]
        rows += [(text(line), "src", label) for line, label in learned]
    model = secrets.train(spark.createDataFrame(rows, "text string, source string, is_secret boolean"), trees=20)
    judged = [f"pwd : '{made(9, letters)}'" for _ in range(50)] + [f"client secret={made(24, letters)}" for _ in range(50)]
    judged += [f"revision {made(40, hexes)}" for _ in range(50)] + [f"invoice no. {made(18, hexes[:10])}" for _ in range(25)] + ["secret: example-value-here"] * 25
    found = {row.doc_id: row.is_secret for row in secrets.scan(documents(spark, [(i, text(line)) for i, line in enumerate(judged)]), model).collect()}
    right = sum(bool(found.get(i)) for i in range(100))
    wrong = sum(bool(found.get(i)) for i in range(100, 200))
    assert right >= 95 and right / (right + wrong) >= 0.95, (right, wrong)


def test_secrets_without_documents_or_labels(spark):
    empty = documents(spark, [])
    model = secrets.train(empty.withColumn("is_secret", F.lit(True)))
    assert model is None and secrets.scan(empty, model).count() == 0
    assert [row.is_secret for row in secrets.scan(documents(spark, [(1, "token=abcdef12")]), model).collect()] == [None]
