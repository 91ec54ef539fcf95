"""Cleansing raw retail tables: nothing gets lost, and a clean baseline stays as it is."""

import os

import pytest

from dqforge.plans import cleansing
from dqforge.plans.common import retail_tables


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rows_add_up_and_a_second_pass_rejects_nothing(spark, data_root, folder_name):
    raw = retail_tables(spark, os.path.join(data_root, folder_name))
    rejected = cleansing.cleanse(spark, raw, "cleansing_test")
    kept = {name: spark.table(f"cleansing_test.{name}") for name in raw}
    for name in raw:
        assert kept[name].count() + rejected[name].count() == raw[name].count()
        assert rejected[name].columns == [*raw[name].columns, "reason"]
        both = kept[name].unionAll(rejected[name].drop("reason"))
        assert both.exceptAll(raw[name]).isEmpty()
    again = cleansing.cleanse(spark, kept, "cleansing_again_test")
    assert {name: frame.count() for name, frame in again.items()} == dict.fromkeys(raw, 0)


def test_the_row_loaded_last_stays_and_copies_count_once(spark):
    # Made-up loads of two orders, one of them with equal rows.
    rows = spark.sql("""
        SELECT id, CAST(loaded AS TIMESTAMP_NTZ) AS loaded, note FROM VALUES
        (1, '2025-01-01', 'old'), (1, '2025-01-03', 'new'), (1, '2025-01-02', 'mid'),
        (2, '2025-01-01', 'same'), (2, '2025-01-01', 'same'), (3, NULL, 'alone'), (NULL, NULL, 'x'), (NULL, NULL, 'x')
        AS t(id, loaded, note)""")
    kept = cleansing.mark_repeated(rows, "id", "loaded").where("NOT repeated").select("note")
    assert sorted(r.note for r in kept.collect()) == ["alone", "new", "same", "x", "x"]
