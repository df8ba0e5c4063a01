"""Declared schemas of the cleaning domain's tables, and a reader that enforces them.

Reading with a declared schema skips schema inference; the file's own schema
(read from Parquet footers only) is checked first so that a missing column or a
column of another type fails the job instead of turning into nulls.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: File footers read at the same time when every file of a source is checked.
FOOTER_READS = 16

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A schema from 'name type, name type, ...' with the simple types above."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SCHEMAS: dict[str, StructType] = {
    "people": _schema(
        "id bigint, name string, age double, salary double, department string, city string, score double"
    ),
    "contacts": _schema(
        "id bigint, name string, email string, join_date string, phone string, score double, "
        "received_at timestamp_ntz"
    ),
    "accounts": _schema(
        "id bigint, name string, age double, country string, currency string, balance double, "
        "updated_at timestamp_ntz"
    ),
    "purchases": _schema(
        "order_id bigint, customer_id bigint, product string, price string, quantity bigint, "
        "ordered_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "merge_requests": _schema(
        "request_id bigint, keep_id bigint, drop_id bigint, requested_at timestamp_ntz, verdict string"
    ),
    "account_fixes": _schema(
        "fix_id bigint, account_id bigint, column_name string, new_value double, issued_at timestamp_ntz"
    ),
    "purchase_currencies": _schema("order_id bigint, currency string"),
    "account_versions": _schema(
        "version_id bigint, account_id bigint, balance double, currency string, updated_at timestamp_ntz"
    ),
    "undo_requests": _schema(
        "request_id bigint, table_name string, people_id bigint, contact_id bigint, account_id bigint, column_name string"
    ),
    "customer": _schema(
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": _schema(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``: one Parquet file or folder per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Raise ValueError when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise ValueError(f"{what}: column {field.name!r} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"{what}: column {field.name!r} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def check_files(spark: SparkSession, source: str, declared: StructType) -> None:
    """Raise ValueError when any Parquet file of ``source`` lacks a declared column or types it otherwise.

    Reads the footer of each file, several at a time.
    """
    files = [unquote(f) for f in spark.read.schema(declared).parquet(source).inputFiles()]
    with ThreadPoolExecutor(FOOTER_READS) as pool:
        for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
            check_schema(schema, declared, file)


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)
