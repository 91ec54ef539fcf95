"""Reading and writing tables.

A *dataset* is a ``dict`` of table name to ``DataFrame``. Tables are read from
a folder of Parquet files (one ``<name>.parquet`` per table) or from the
catalog, and written to a catalog namespace as tables whose files live at
``<namespace location>/<table name>``.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from dqforge.functions.frames import union_all

# Executors need pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SchemaMismatch(ValueError):
    """A stored table does not have the columns or types it is declared with."""


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; with ``schema``, read it with that layout."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Load several tables of a folder into a dataset."""
    return {name: read_table(spark, folder, name) for name in names}


def scan_catalog_tables(spark: SparkSession, namespace: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Load several tables of a catalog namespace into a dataset."""
    return {name: spark.table(f"{namespace}.{name}") for name in names}


def check_schema(table: str, actual: T.StructType, declared: T.StructType) -> None:
    """Fail, naming table and column, unless ``actual`` has exactly the declared columns.

    Names, order and types must agree; nullability is not compared.
    """
    actual_fields = list(actual.fields)
    declared_names = [f.name for f in declared.fields]
    for position, field in enumerate(declared.fields):
        match = next((a for a in actual_fields if a.name == field.name), None)
        if match is None:
            raise SchemaMismatch(f"table {table}: column {field.name} is missing")
        if match.dataType != field.dataType:
            raise SchemaMismatch(
                f"table {table}: column {field.name} has type {match.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        if actual_fields.index(match) != position:
            raise SchemaMismatch(f"table {table}: column {field.name} is at position {actual_fields.index(match)}, declared {position}")
    for a in actual_fields:
        if a.name not in declared_names:
            raise SchemaMismatch(f"table {table}: column {a.name} is not declared")


def file_layouts(spark: SparkSession, path: str) -> list[tuple[str, T.StructType]]:
    """The different layouts among a table's Parquet files, each with one file that has it.

    Tasks read the files' footers. A store that pyarrow doesn't know is read
    through Spark instead, which then loads whole files.
    """

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("path").to_pylist()
            contents = batch.column("content") if "content" in batch.schema.names else None
            found = []
            for i, name in enumerate(names):
                try:
                    if contents is not None:
                        schema = pq.read_schema(pa.BufferReader(contents[i].as_py()))
                    else:
                        store, inside = fs.FileSystem.from_uri(name)
                        with store.open_input_file(inside) as file:
                            schema = pq.read_schema(file)
                    found.append(from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
                except (pa.ArrowInvalid, OSError, ImportError):
                    if contents is not None:
                        raise
                    found.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], names=["path", "layout"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    schema = "path string, layout string"
    by_layout = files.select("path").mapInArrow(layouts, schema).groupBy("layout").agg(F.min("path").alias("path")).collect()
    if any(r["layout"] is None for r in by_layout):
        by_layout = files.select("path", "content").mapInArrow(layouts, schema).groupBy("layout").agg(F.min("path").alias("path")).collect()
    return [(r["path"], T.StructType.fromJson(json.loads(r["layout"]))) for r in by_layout]


def read_declared(spark: SparkSession, folder: str, name: str, declared: T.StructType) -> DataFrame:
    """Read a table after checking every file's layout against its declaration."""
    for _, layout in sorted(file_layouts(spark, f"{folder.rstrip('/')}/{name}.parquet"), key=lambda x: x[0]):
        check_schema(name, layout, declared)
    return read_table(spark, folder, name, declared)


def qualified(namespace: str, name: str) -> str:
    return f"{namespace}.{name}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the namespace if missing and return the folder its tables live in."""
    if location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect()}
    return info.get("Location", location or "").rstrip("/")


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    return f"{ensure_namespace(spark, namespace)}/{name}"


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(qualified(namespace, name))


def write_table(
    spark: SparkSession, frame: DataFrame, namespace: str, name: str, fmt: str = "parquet", mode: str = "overwrite"
) -> str:
    """Store ``frame`` as ``namespace.name``.

    ``mode`` says what happens to a table that exists: ``overwrite`` replaces
    its rows and schema, ``append`` adds rows, ``ignore`` leaves it, ``error``
    fails.

    An overwrite first writes a new folder below the namespace's location and
    then points the catalog at it. If writing fails, the old table stays as it
    was, the frame may read the table that it replaces, and results that were
    read from earlier files remain readable. Earlier folders are kept.
    """
    full = qualified(namespace, name)
    exists = spark.catalog.tableExists(full)
    if mode not in ("overwrite", "append", "ignore", "error"):
        raise ValueError(f"unknown mode {mode!r}")
    if exists and mode == "error":
        raise ValueError(f"table {full} exists")
    if exists and mode == "ignore":
        return full
    if exists and mode == "append":
        return append_rows(spark, frame, namespace, name, fmt)
    if fmt == "delta":
        # Its log makes the replacement one transaction.
        frame.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(full)
        return full
    path = f"{ensure_namespace(spark, namespace)}/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.format(fmt).save(path)
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in frame.schema.fields)
    if exists and _table_detail(spark, full, "Type", "MANAGED").upper() == "EXTERNAL" and _same_columns(spark.table(full).schema, frame.schema):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
        return full
    if exists:
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE {full} ({columns}) USING {fmt} LOCATION '{path}'")
    return full


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _same_columns(one: T.StructType, other: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in one.fields] == [(f.name, f.dataType) for f in other.fields]


def write_tables_overwrite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str,
    fmt: str = "parquet",
    suffix: str = "",
    location: str | None = None,
    mode: str = "overwrite",
) -> list[str]:
    """Create the namespace if missing, then store each table as ``name + suffix`` (see ``write_table``)."""
    ensure_namespace(spark, namespace, location)
    return [write_table(spark, frame, namespace, name + suffix, fmt, mode) for name, frame in tables.items()]


def stored_row_counts(spark: SparkSession, full_names: Iterable[str]) -> DataFrame:
    """One row per stored table with its row count, read back from storage in one job."""
    parts = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(full.split(".")[-1]).alias("table_name"), "row_count"
        )
        for full in full_names
    ]
    return union_all(parts)


def widen_stored_table(spark: SparkSession, namespace: str, name: str, target: T.StructType) -> None:
    """Add the columns of ``target`` that a stored table lacks; older files read them as null.

    Only the table's definition changes, in one statement that keeps its files,
    partitioning and properties, whether the table is managed or external.
    Stored types stay: appended values are cast to them.
    """
    full = qualified(namespace, name)
    current = spark.table(full).schema
    for field in current.fields:
        if field.name not in target.fieldNames():
            raise SchemaMismatch(f"table {name}: stored column {field.name} is not in the new layout")
    if current.fieldNames() != target.fieldNames()[: len(current.fields)]:
        raise SchemaMismatch(f"table {name}: stored columns are not a prefix of the new layout")
    missing = target.fields[len(current.fields) :]
    if missing:
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({columns})")


def append_rows(spark: SparkSession, frame: DataFrame, namespace: str, name: str, fmt: str = "parquet") -> str:
    """Append ``frame`` to a stored table (creating it if missing), never rewriting earlier rows."""
    full = qualified(namespace, name)
    if not spark.catalog.tableExists(full):
        ensure_namespace(spark, namespace)
        frame.write.format(fmt).mode("append").option("path", table_location(spark, namespace, name)).saveAsTable(full)
        return full
    stored = spark.table(full).schema
    frame.select([F.col(f.name).cast(f.dataType) for f in stored.fields]).write.insertInto(full)
    return full


def _table_detail(spark: SparkSession, full: str, field: str, default: str) -> str:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect():
        if r[0] == field:
            return r[1]
    return default

