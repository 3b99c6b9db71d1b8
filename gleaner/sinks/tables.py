"""Replacing the rows of catalog tables safely.

A table is a catalog entry whose location is one *version folder*.  A
replacement writes the new rows to a fresh version folder, validates them
there, and only then points the table at the new folder with
``ALTER TABLE ... SET LOCATION``.  Readers see either the old rows or the new
ones; a failed write or validation leaves the old table untouched.  Old
version folders are left in place for the operator's retention policy.

A partitioned table has a version folder for each partition, so one partition
can be replaced while the others stay, and runs on different partitions don't
get in each other's way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ValidationError(ValueError):
    """The staged rows break a rule of the target table; nothing was replaced."""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _new_version(location_root: str, name: str) -> str:
    return f"{location_root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"


def null_violations(schema: T.StructType, prefix: Column | None = None) -> list[Column]:
    """Boolean columns, one per required field (nested ones included), true on a null.

    Required means ``nullable=False`` for a field, or ``containsNull=False``
    for the elements of a repeated field.  A required field inside a null
    optional struct is not a violation.
    """
    checks: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name) if prefix is None else prefix.getField(field.name)
        parent_present = F.lit(True) if prefix is None else prefix.isNotNull()
        if not field.nullable:
            checks.append(parent_present & col.isNull())
        dtype = field.dataType
        if isinstance(dtype, T.StructType):
            checks.extend(null_violations(dtype, col))
        elif isinstance(dtype, T.ArrayType) and not dtype.containsNull:
            checks.append(F.coalesce(F.exists(col, lambda x: x.isNull()), F.lit(False)))
    return checks


def nullable_copy(dtype: T.DataType) -> T.DataType:
    """The same type with every field and element made nullable."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, nullable_copy(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(nullable_copy(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, nullable_copy(dtype.valueType), True)
    return dtype


def validate_required(df: DataFrame, schema: T.StructType) -> None:
    """Raise ValidationError when a required field holds a null."""
    checks = null_violations(schema)
    if not checks:
        return
    bad = F.lit(False)
    for check in checks:
        bad = bad | check
    count = df.agg(F.count_if(bad).alias("n")).first()["n"]
    if count:
        raise ValidationError(f"{count} rows have a null in a required field")


def _swap_in(spark: SparkSession, name: str, version: str, create: bool) -> None:
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    elif create:
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{version}'")
    else:
        raise ValidationError(f"table {name} does not exist")


def replace_table(spark: SparkSession, df: DataFrame, name: str, location_root: str,
                  *, create: bool = True, required: T.StructType | None = None) -> DataFrame:
    """Replace every row of table ``name`` with ``df``.

    An existing table keeps its column order: the input's columns are matched
    by name and must cover the table's columns.  ``required`` adds a null
    check of required fields.  Returns the table as read back.
    """
    version = _stage(spark, df, name, location_root, create, required)
    _swap_in(spark, name, version, create)
    return spark.table(name)


def replace_tables(spark: SparkSession, location_root: str,
                   tables: list[tuple[str, DataFrame, T.StructType | None]]) -> None:
    """Replace several tables (name, rows, required fields) together.

    All are staged and checked before the first one is switched, so rows that
    break a rule leave every table as it was.
    """
    versions = [(name, _stage(spark, df, name, location_root, True, required))
                for name, df, required in tables]
    for name, version in versions:
        _swap_in(spark, name, version, create=True)


def replace_partitions(spark: SparkSession, location_root: str, column: str, value: int | str,
                       tables: list[tuple[str, DataFrame, T.StructType | None]]) -> None:
    """Replace the partition ``column = value`` of several tables (name, rows, required fields).

    The rows are those of the partition, without its column.  Rows of other
    partitions stay as they are.  As with ``replace_tables``, nothing is
    switched before the rows of all tables are written and checked.  A missing
    table is created.
    """
    versions = [(name, df, _stage(spark, df, name, location_root, True, required, partition=column))
                for name, df, required in tables]
    spec = f"PARTITION (`{column}` = {_literal(value)})"
    for name, df, version in versions:
        if not spark.catalog.tableExists(name):
            columns = df.withColumn(column, F.lit(value).cast("bigint" if isinstance(value, int) else "string"))
            (columns.limit(0).write.format("parquet").partitionBy(column)
             .option("path", _new_version(location_root, name)).saveAsTable(name))
        known = spark.sql(f"SHOW PARTITIONS {_quote(name)} {spec}").count()
        change = f"{spec} SET LOCATION" if known else f"ADD {spec} LOCATION"
        spark.sql(f"ALTER TABLE {_quote(name)} {change} {_literal(version)}")
        spark.sql(f"REFRESH TABLE {_quote(name)}")


def _literal(value: int | str) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stage(spark: SparkSession, df: DataFrame, name: str, location_root: str, create: bool,
           required: T.StructType | None, partition: str | None = None) -> str:
    """Write and check a new version of a table, or of one partition, without switching to it."""
    if spark.catalog.tableExists(name):
        target = spark.table(name).columns
        if partition:
            if not any(c.name == partition and c.isPartition for c in spark.catalog.listColumns(name)):
                raise ValidationError(f"table {name} is not partitioned by {partition}")
            target.remove(partition)
        missing = [c for c in target if c not in df.columns]
        if missing:
            raise ValidationError(f"input lacks columns {missing} of table {name}")
        df = df.select(*target)
    elif not create:
        raise ValidationError(f"table {name} does not exist")
    version = _new_version(location_root, name)
    df.write.parquet(version)
    if required is not None:
        validate_required(spark.read.parquet(version), required)
    return version


def create_and_load(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType,
                    location_root: str) -> DataFrame:
    """Create ``name`` from a declared schema if missing, then replace its rows.

    Parquet does not enforce ``nullable=False``, so required fields (nested
    ones included) are checked before anything is replaced.  Extra input
    columns are an error rather than silently dropped.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValidationError(f"columns {extra} are not in the declared schema")
    conformed = df.to(nullable_copy(schema))
    if not spark.catalog.tableExists(name):
        empty = _new_version(location_root, name)
        spark.createDataFrame([], nullable_copy(schema)).write.parquet(empty)
        _swap_in(spark, name, empty, create=True)
    return replace_table(spark, conformed, name, location_root, required=schema)
