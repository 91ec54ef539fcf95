"""Writing tables, appending manifests to older layouts, and finishing a stopped run."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from sqlcheck import compare

from dqforge.operators import audit as A
from dqforge.plans import storage
from dqforge.plans.common import retail_tables
from dqforge.sources import schemas
from dqforge.sources import tables as S

RUN_TIME = dt.datetime(2026, 2, 3, 4, 5, 6)


def _namespace(spark, scratch):
    name = f"t_store_{uuid.uuid4().hex[:8]}"
    S.ensure_namespace(spark, name, f"{scratch}/{name}")
    return name


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    namespace = _namespace(spark, scratch)
    old = spark.createDataFrame([(1, "x")], "a int, b string")
    S.write_table(spark, old, namespace, "t")
    # Made-up rows with awkward values for the round trip.
    new = spark.createDataFrame(
        [(1.5, "é ", None), (float("nan"), "  ", 3), (float("nan"), "  ", 3)], "x double, y string, z bigint"
    )
    S.write_table(spark, new, namespace, "t")
    S.write_table(spark, new, namespace, "t")
    stored = spark.table(f"{namespace}.t")
    assert stored.schema.simpleString() == new.schema.simpleString()
    assert A.multiset_difference(new, stored).first().asDict() == {"rows_removed": 0, "rows_added": 0}


def test_write_tables_job_round_trip(spark, scratch, odd):
    namespace = _namespace(spark, scratch)
    counts = {r.table_name: r.row_count for r in storage.write_tables_overwrite(spark, odd, namespace, suffix="_copy").collect()}
    tables = retail_tables(spark, odd)
    assert counts == {f"{n}_copy": f.count() for n, f in tables.items()}
    for name, frame in tables.items():
        stored = spark.table(f"{namespace}.{name}_copy")
        assert stored.columns == frame.columns
        assert A.multiset_difference(frame, stored).first().asDict() == {"rows_removed": 0, "rows_added": 0}


def _stage_history(spark, odd, namespace):
    S.write_table(spark, S.read_table(spark, odd, "injected_defects"), namespace, "injected_defects")


def test_append_widens_older_manifest_without_rewriting(spark, scratch, odd):
    namespace = _namespace(spark, scratch)
    _stage_history(spark, odd, namespace)
    location = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.injected_defects").collect()}["Location"]
    import glob
    import os

    before_files = {p: os.path.getmtime(p) for p in glob.glob(location.replace("file:", "") + "/*.parquet")}
    earlier = S.read_table(spark, odd, "injected_defects")
    from dqforge.operators import defects as D

    manifest = D.inject_defects(retail_tables(spark, odd, ("customers", "shop_orders", "order_items")), run_time=RUN_TIME).manifest
    stored = storage.append_manifest(spark, manifest, namespace)
    assert stored.columns == schemas.MANIFEST_STORED.fieldNames()
    assert dict(stored.dtypes)["affected_row_count"] == "bigint"
    assert stored.count() == earlier.count() + 8
    assert stored.where(F.col("requested_key_count").isNull()).count() == earlier.count()
    old_rows = stored.where(F.col("requested_key_count").isNull()).drop("requested_key_count")
    widened = earlier.withColumn("affected_row_count", F.col("affected_row_count").cast("bigint"))
    assert A.multiset_difference(widened, old_rows).first().asDict() == {"rows_removed": 0, "rows_added": 0}
    for path, mtime in before_files.items():
        assert os.path.getmtime(path) == mtime
    storage.append_manifest(spark, manifest, namespace)
    assert spark.table(f"{namespace}.injected_defects").count() == earlier.count() + 16


def test_resumed_run_ends_as_if_it_ran_once(spark, scratch, odd):
    namespace = _namespace(spark, scratch)
    _stage_history(spark, odd, namespace)
    tables = retail_tables(spark, odd)
    # A stopped run: one stale copy, the others missing, no manifest rows yet.
    S.write_table(spark, tables["shop_orders"], namespace, "shop_orders_defective")
    storage.run_injection(spark, tables, namespace, run_time=RUN_TIME)
    uninterrupted = _namespace(spark, scratch)
    _stage_history(spark, odd, uninterrupted)
    storage.run_injection(spark, tables, uninterrupted, run_time=RUN_TIME)
    for name in ("customers", "shop_orders", "order_items", "payments"):
        a = spark.table(f"{namespace}.{name}_defective")
        b = spark.table(f"{uninterrupted}.{name}_defective")
        assert A.multiset_difference(a, b).first().asDict() == {"rows_removed": 0, "rows_added": 0}
    history = spark.table(f"{namespace}.injected_defects")
    assert history.where(F.col("injected_at") == F.lit("2026-02-03 04:05:06").cast("timestamp_ntz")).count() == 8
    assert A.multiset_difference(history, spark.table(f"{uninterrupted}.injected_defects")).first().asDict() == {
        "rows_removed": 0,
        "rows_added": 0,
    }


def test_profile_snapshot_replaces_earlier_one(spark, scratch, odd):
    namespace = _namespace(spark, scratch)
    S.write_table(spark, spark.createDataFrame([(1,)], "junk int"), namespace, "dq_profiles")
    S.write_table(spark, S.read_table(spark, odd, "payments"), namespace, "payments")
    snapshot = storage.profile_stored_tables(spark, namespace, ["payments"], RUN_TIME)
    assert snapshot.schema.simpleString() == schemas.PROFILE.simpleString()
    assert snapshot.count() == 5


def test_load_raw_tables_rejects_a_changed_layout(spark, scratch):
    import pytest

    folder = scratch
    spark.createDataFrame([(1, "a")], "customer_id bigint, email string").write.parquet(f"{folder}/customers.parquet")
    with pytest.raises(S.SchemaMismatch, match="customers.*country"):
        S.read_declared(spark, folder, "customers", schemas.CUSTOMERS)
    spark.createDataFrame([(1, "a", "x", 5)], "customer_id int, email string, country string, created_at int").write.parquet(
        f"{folder}/bad.parquet"
    )
    with pytest.raises(S.SchemaMismatch, match="bad.*customer_id"):
        S.read_declared(spark, folder, "bad", schemas.CUSTOMERS)


def test_stored_copies_and_snapshot_equal_the_in_memory_results(spark, scratch, odd):
    from dqforge.operators import defects as D
    from dqforge.operators import profile as P

    namespace = _namespace(spark, scratch)
    _stage_history(spark, odd, namespace)
    tables = retail_tables(spark, odd)
    manifest = storage.run_injection(spark, tables, namespace, run_time=RUN_TIME)
    expected = D.inject_defects(tables, run_time=RUN_TIME)
    for name in tables:
        stored = spark.table(f"{namespace}.{name}_defective")
        assert stored.schema.simpleString() == expected.tables[name].schema.simpleString()
        assert A.multiset_difference(expected.tables[name], stored).first().asDict() == {"rows_removed": 0, "rows_added": 0}
    assert sorted(manifest.collect()) == sorted(expected.manifest.collect())
    names = [f"{n}_defective" for n in tables]
    snapshot = storage.profile_stored_tables(spark, namespace, names, RUN_TIME)
    direct = P.profile_tables({n: spark.table(f"{namespace}.{n}") for n in names}, RUN_TIME)
    assert sorted(map(str, snapshot.collect())) == sorted(map(str, direct.collect()))


def test_a_managed_manifest_gains_rows(spark, scratch, odd):
    from dqforge.operators import defects as D

    namespace = _namespace(spark, scratch)
    earlier = S.read_table(spark, odd, "injected_defects")
    earlier.write.saveAsTable(f"{namespace}.injected_defects")
    manifest = D.inject_defects(retail_tables(spark, odd, ("customers", "shop_orders", "order_items")), run_time=RUN_TIME).manifest
    stored = storage.append_manifest(spark, manifest, namespace)
    assert stored.count() == earlier.count() + 8 and stored.where("requested_key_count IS NULL").count() == earlier.count()


def test_replacing_a_table_is_safe(spark, scratch):
    import pytest

    namespace = _namespace(spark, scratch)
    S.write_table(spark, spark.range(5), namespace, "t")
    first = spark.table(f"{namespace}.t")
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stop"):
        S.write_table(spark, failing, namespace, "t")
    assert spark.table(f"{namespace}.t").count() == 5
    S.write_table(spark, spark.table(f"{namespace}.t").where("id > 1"), namespace, "t")
    assert spark.table(f"{namespace}.t").count() == 3 and first.count() == 5
    S.write_table(spark, spark.table(f"{namespace}.t").selectExpr("id", "'x' AS name"), namespace, "t")
    assert spark.table(f"{namespace}.t").columns == ["id", "name"] and first.count() == 5


def test_write_modes(spark, scratch):
    import pytest

    namespace = _namespace(spark, scratch)
    S.write_table(spark, spark.range(2), namespace, "t", mode="error")
    S.write_table(spark, spark.range(2), namespace, "t", mode="ignore")
    S.write_table(spark, spark.range(3), namespace, "t", mode="append")
    assert spark.table(f"{namespace}.t").count() == 5
    with pytest.raises(ValueError, match="exists"):
        S.write_table(spark, spark.range(2), namespace, "t", mode="error")


def test_one_deviating_file_among_many_is_found(spark, scratch):
    import pytest

    good = "SELECT id AS customer_id, 'a' AS email, 'x' AS country, timestamp_ntz'2024-01-01 00:00:00' AS created_at FROM range(4)"
    for name, bad in {
        "missing": "SELECT id AS customer_id, 'x' AS country, timestamp_ntz'2024-01-01 00:00:00' AS created_at FROM range(1)",
        "extra": good.replace(" FROM", ", 1 AS more FROM"),
        "typed": good.replace("id AS customer_id", "int(id) AS customer_id"),
    }.items():
        path = f"{scratch}/{name}.parquet"
        spark.sql(good).repartition(3).write.parquet(path)
        assert S.read_declared(spark, scratch, name, schemas.CUSTOMERS).count() == 4
        spark.sql(bad).write.mode("append").parquet(path)
        with pytest.raises(S.SchemaMismatch, match=f"{name}.*(email|more|customer_id)"):
            S.read_declared(spark, scratch, name, schemas.CUSTOMERS)


def test_append_creates_the_manifest_table_when_missing(spark, scratch, odd):
    from dqforge.operators import defects as D

    namespace = _namespace(spark, scratch)
    manifest = D.inject_defects(retail_tables(spark, odd, ("customers", "shop_orders", "order_items")), run_time=RUN_TIME).manifest
    stored = storage.append_manifest(spark, manifest, namespace)
    assert stored.count() == 8 and stored.columns == schemas.MANIFEST_STORED.fieldNames()


def test_generation_fails_before_writing_when_a_size_is_zero(spark, scratch):
    import pytest

    from dqforge.plans import generation

    folder = f"{scratch}/input"
    spark.createDataFrame([], schemas.CUSTOMERS).write.parquet(f"{folder}/customers.parquet")
    for name, schema in (("shop_orders", schemas.ORDERS), ("order_items", schemas.ORDER_ITEMS), ("payments", schemas.PAYMENTS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    namespace = f"t_gen_{uuid.uuid4().hex[:8]}"
    with pytest.raises(ValueError, match="positive"):
        generation.generate_clean_dataset(spark, folder, namespace=namespace)
    assert not spark.catalog.databaseExists(namespace)


def test_declared_layout_rejects_reordered_columns(spark, scratch):
    import pytest

    spark.createDataFrame([(1, "x", "a", None)], "customer_id bigint, country string, email string, created_at timestamp_ntz").write.parquet(
        f"{scratch}/customers.parquet"
    )
    with pytest.raises(S.SchemaMismatch, match="customers.*email.*position"):
        S.read_declared(spark, scratch, "customers", schemas.CUSTOMERS)


def test_orders_loaded_by_year_end_as_their_latest_rows(spark, odd, scratch):
    S.ensure_namespace(spark, "deliveries_test", scratch)
    orders = S.read_table(spark, odd, "shop_orders")
    current = storage.load_orders_by_year(spark, orders, "deliveries_test")
    assert compare(current, odd, storage.CURRENT_ORDERS_SQL) == []
    history = spark.table("deliveries_test.order_history")
    assert history.exceptAll(orders).count() == orders.exceptAll(history).count() == 0
    again = storage.load_order_delivery(spark, orders.where("year(load_ts) = 2024"), "deliveries_test")
    assert compare(again, odd, storage.CURRENT_ORDERS_SQL) == []
