"""Folder tables that change as a whole.

Below its folder a table has ``data``, Parquet parts that never change once
written, and ``versions``, one small JSON file a version that names the parts
it consists of.  A writer writes new parts first and then publishes a version
with them in one step.  Readers therefore see all of a change or nothing, a
writer that stops leaves only files that no version names, and every earlier
version stays readable.  Of two writers that start from the same version one
gets ``TableChanged`` and must start again.

A version also carries numbers under names of the writer's choice, for instance
the last batch of a stream, so that a change and the note of it appear together.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelab.storage import path_exists

_WRITE, _PART = "written", "part_of_table"


class TableChanged(RuntimeError):
    """Another writer published a version first; nothing was changed."""


@dataclass(frozen=True)
class Version:
    """One state of a table: folders of its parts by name, and notes."""

    number: int
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and a function that makes paths for it."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, make = _file_system(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(make(folder))]


def _file(table: str, number: int) -> str:
    return f"{table}/versions/{number:09d}.json"


def read_version(spark: SparkSession, table: str, number: int | None = None) -> Version:
    """A version of a table, the latest by default; a missing one raises."""
    if not path_exists(spark, f"{table}/versions"):
        raise FileNotFoundError(f"not a table with versions: {table}")
    if number is None:
        number = max(int(n.removesuffix(".json")) for n in _names(spark, f"{table}/versions") if n[0].isdigit())
    text = spark.read.text(_file(table, number), wholetext=True).first()[0]
    return Version(number, **json.loads(text))


def publish(spark: SparkSession, table: str, before: Version | None, parts: dict[str, str], notes: dict[str, int] | None = None) -> Version:
    """Add the version after ``before`` (None for a new table); its notes stay unless replaced."""
    new = Version(before.number + 1 if before else 0, parts, {**(before.notes if before else {}), **(notes or {})})
    final, hidden = _file(table, new.number), f"{table}/versions/_{uuid.uuid4().hex}"
    fs, make = _file_system(spark, table)
    out = fs.create(make(hidden), False)
    out.write(bytearray(json.dumps({"parts": new.parts, "notes": new.notes}).encode()))
    out.close()
    # A rename does not replace an existing file, so only one writer can add this number.
    if fs.exists(make(final)) or not fs.rename(make(hidden), make(final)):
        fs.delete(make(hidden), False)
        raise TableChanged(f"{table} has a version {new.number} already")
    return new


def write_parts(rows: DataFrame, table: str, part: Column, by: tuple[str, ...] = ()) -> dict[str, str]:
    """Write rows as new parts, one for each value of ``part``, and return their folders below the table by that value as text.

    Nobody sees them until they are published.  Within a part files lie by the
    columns ``by``, the same ones for all parts that are read together.
    """
    folder = f"data/{_WRITE}=w{uuid.uuid4().hex}"
    rows.withColumn(_PART, part.cast("string")).write.partitionBy(_PART, *by).parquet(f"{table}/{folder}")
    names = [n for n in _names(rows.sparkSession, f"{table}/{folder}") if n.startswith(f"{_PART}=")]
    return {n.removeprefix(f"{_PART}="): f"{folder}/{n}" for n in names}


def read_parts(spark: SparkSession, table: str, folders: Iterable[str], schema: StructType | str) -> DataFrame:
    """The rows of some parts; columns that a part lacks are null."""
    paths = [f"{table}/{folder}" for folder in dict.fromkeys(folders)]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths).drop(_WRITE, _PART)
    return rows.select(*(schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names)


def _by_part(rows: DataFrame, part: Column) -> DataFrame:
    """Rows with their part, and those of a part brought together in as many partitions as their size needs."""
    return rows.withColumn(_PART, part.cast("string")).hint("rebalance", F.col(_PART))


def merge_rows(rows: DataFrame, table: str, keys: list[str], part: Column, notes: dict[str, int] | None = None) -> Version:
    """Add rows to a table, in place of those with equal keys; makes the table if it is missing.

    ``rows`` has each key once and no null in a key.  ``part`` says in which part
    a row is and must follow from the keys.  Only parts with changed keys are read
    and written again.
    """
    spark, schema = rows.sparkSession, rows.schema
    before = read_version(spark, table) if path_exists(spark, f"{table}/versions") else None
    parts = dict(before.parts) if before else {}
    changed = write_parts(_by_part(rows, part), table, F.col(_PART))
    old = [parts[name] for name in changed if name in parts]
    if old:
        fresh = read_parts(spark, table, changed.values(), schema)
        kept = read_parts(spark, table, old, schema).join(fresh.select(*keys), keys, "left_anti")
        changed = write_parts(_by_part(kept.union(fresh), part), table, F.col(_PART))
    return publish(spark, table, before, {**parts, **changed}, notes)
