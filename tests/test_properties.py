"""Randomised small tables checked against brute-force Python."""

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dqforge.operators import keys as K
from dqforge.operators import profile as P

RUN_TIME = dt.datetime(2026, 1, 1)

keys = st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), min_size=1, max_size=60)
doubles = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, -2.25, 1e7, 1e-4, float("nan")]))
texts = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "a ", "", "<NULL>", "é", "b"]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), doubles, texts), min_size=0, max_size=40)


def _text(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        value = value + 0.0
        text = repr(value)
        if abs(value) >= 1e7 or (value != 0 and abs(value) < 1e-3):
            mantissa, exponent = f"{value:e}".split("e")
            digits = repr(float(mantissa)).rstrip("0")
            digits = digits + "0" if digits.endswith(".") else digits
            return f"{digits}E{int(exponent)}"
        return text
    return str(value)


def _key(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, float):
        return value + 0.0
    return value


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_profile_matches_brute_force(spark, data):
    frame = spark.createDataFrame(data, "i int, d double, s string").repartition(3)
    got = {r.column_name: r for r in P.profile_table(frame, "t", RUN_TIME).collect()}
    for position, name in enumerate(["i", "d", "s"]):
        values = [row[position] for row in data]
        present = [v for v in values if v is not None]
        r = got[name]
        assert r.total_rows == len(values)
        assert r.null_count == len(values) - len(present)
        assert r.distinct_count == len({_key(v) for v in present})
        groups = Counter(_key(v) for v in values)
        text_of = {}
        for v in values:
            text_of[_key(v)] = _text(v)
        ranked = sorted(groups.items(), key=lambda kv: (-kv[1], text_of[kv[0]] is not None, text_of[kv[0]] or ""))
        expected = [("<NULL>" if text_of[k] is None else text_of[k], n) for k, n in ranked[:10]]
        assert [(e.value, e["count"]) for e in r.value_distribution] == expected
        if name in ("i", "d") and present:
            numbers = [v + 0 for v in present]
            if name == "d" and any(math.isnan(v) for v in numbers):
                assert r.max_value == "NaN"
            else:
                assert r.max_value == _text(max(numbers))
            finite = [v for v in numbers if not (isinstance(v, float) and math.isnan(v))]
            if finite:
                assert r.min_value == _text(min(finite))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=keys, count=st.integers(1, 20), offset=st.integers(0, 30))
def test_slices_match_brute_force(spark, values, count, offset):
    frame = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(4)
    ordered = sorted({v for v in values if v is not None})
    for limit in (K.SMALL_LIMIT, 0):
        if not ordered:
            try:
                K.select_slice(frame, "k", count, offset, small_limit=limit)
            except K.NoKeysError:
                continue
            raise AssertionError("expected NoKeysError")
        if len(ordered) < count:
            try:
                K.select_slice(frame, "k", count, offset, small_limit=limit)
            except K.TooFewKeysError:
                continue
            raise AssertionError("expected TooFewKeysError")
        chosen = K.select_slice(frame, "k", count, offset, small_limit=limit)
        expected = ordered[offset : offset + count]
        assert chosen.key_count == len(expected)
        hit = sorted({r.k for r in frame.where(chosen.hit()).collect()})
        assert hit == expected
