"""Text formats against a brute-force search of the cheapest ones."""

import math
import re
from collections import Counter, defaultdict

import pytest

from dqforge.operators import formats as X
from dqforge.plans import formats as jobs
from dqforge.sources.tables import read_table


def shape_levels(value):
    for symbol in (X.WIDE, X.DIGIT, X.UPPER, X.LOWER):
        value = re.sub(X.CLASS_PATTERNS[symbol], symbol, value)
    runs = "".join(c for i, c in enumerate(value) if c <= "~" or value[i - 1 : i] != c)
    letters = re.sub(f"[{X.UPPER}{X.LOWER}]+", X.LETTER, runs)
    words = re.sub(f"[{X.DIGIT}{X.LETTER}]+", X.WORD, letters)
    tokens = re.sub(f"[{X.WORD}._-]+", X.TOKEN, words)
    return value, runs, letters, words, tokens, re.sub(f"[{X.TOKEN} ]+", X.PHRASE, tokens), X.ANY


def cheapest(values):
    """(level, shape, number of values) of each format in the cheapest cover, found by recursion."""

    def kind(c):
        return 0 if c in "0123456789" else 1 if c.isascii() and c.isalpha() else 2 if not " " <= c <= "~" else 3 if c in "._-" else 4 if c == " " else 5

    def cost(level, shape, members):
        length = sum(n for _, n in members)
        runs = members[0][0][1] if level == 0 else shape
        lengths = sum(c > "~" for c in runs)
        stating = 800 * (len(runs) + lengths) if level == 0 else 800 * len(runs) + 50 * lengths * length
        return stating + math.floor(100 * math.log2(total / length) + 1e-6) * length + sum(n * filling[s[0]][level] for s, n in members)

    def cover(level, shape, members):
        own = cost(level, shape, members)
        if level == 0:
            return own, [(0, shape, members[0][1])]
        below = defaultdict(list)
        for member in members:
            below[member[0][level - 1]].append(member)
        parts = [cover(level - 1, s, m) for s, m in below.items()]
        least = sum(p[0] for p in parts)
        return (own, [(level, shape, sum(n for _, n in members))]) if own <= least else (least, [f for p in parts for f in p[1]])

    total, filling = len(values), {}
    for value in values:
        filling[shape_levels(value)[0]] = [sum(c[kind(x)] for x in value) for c in X.COSTS]
    members = list(Counter(map(shape_levels, values)).items())
    return cover(6, X.ANY, members)[1] if values else []


def check(found, values):
    """The formats cover each value once and are as many and as large as those of the brute-force search."""
    assert sorted(r.row_count for r in found) == sorted(n for _, _, n in cheapest(values))
    for row in found:
        matched = [v for v in values if re.fullmatch(row.format, v)]
        assert (len(matched), min(matched)) == (row.row_count, row.example)
        assert row.row_share == pytest.approx(row.row_count / len(values)) and row.usual == (row.row_share >= 0.01)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_formats_of_stored_tables(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = defaultdict(list)
    for row in jobs.discover_text_formats(spark, folder).collect():
        found[row.table_name, row.column_name].append(row)
    for name in jobs.TABLES:
        frame = read_table(spark, folder, name)
        for column in [c for c, t in frame.dtypes if t == "string"]:
            check(found.pop((name, column), []), [r[0] for r in frame.select(column).collect() if r[0] is not None])
    assert not found


def test_odd_values_and_rules(spark):
    codes = [f"AB-{i:05d}" for i in range(500)] + ["it's", "", "a\nb", "é\\d+", "AB-00001\n"]  # made-up codes and exceptions
    rows = [(c, i, None, f"{'word ' * (i % 17)}No. {i}, see {c}!") for i, c in enumerate(codes)]
    frame = spark.createDataFrame(rows, "`value` string, `total` int, `shape` string, `a``b` string")
    found = X.text_formats({"codes": frame}).cache()
    check(found.where("column_name = 'value'").collect(), codes)
    assert found.where("column_name = 'shape'").count() == 0
    rules = {r.column_name: r for r in X.format_rules(found).collect()}
    assert rules["value"].rule_sql == r"`value` RLIKE r'\A(?:[A-Z]{2}\-[0-9]{5})\z'"
    for rule in rules.values():
        assert frame.where(f"NOT ({rule.rule_sql})").count() == rule.failing_rows
    assert rules["value"].failing_rows == 5 and rules["value"].checked_rows == 505
    assert X.text_formats({"codes": frame.limit(0)}).count() == 0
