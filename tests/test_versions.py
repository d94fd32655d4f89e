"""Tables that change as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelab.sources import versions as v

SCHEMA = "k int, part int, x string"


def test_only_one_of_two_writers_publishes(spark, scratch):
    table = f"{scratch}/t"
    first = v.publish(spark, table, None, {}, {"a": 1})
    second = v.publish(spark, table, first, {"p": "data/1"}, {"b": 2})
    assert v.read_version(spark, table) == second == v.Version(1, {"p": "data/1"}, {"a": 1, "b": 2})
    with pytest.raises(v.TableChanged):
        v.publish(spark, table, first, {"q": "data/2"})
    assert v.read_version(spark, table) == second and v.read_version(spark, table, 0) == first
    with pytest.raises(FileNotFoundError):
        v.read_version(spark, f"{scratch}/none")


def test_merge_rewrites_changed_parts_alone(spark, scratch):
    table = f"{scratch}/t"

    def merge(rows):
        v.merge_rows(spark.createDataFrame(rows, SCHEMA), table, ["k"], F.col("part"))
        now = v.read_version(spark, table)
        return now.parts, sorted(map(tuple, v.read_parts(spark, table, now.parts.values(), SCHEMA).collect()))

    one, rows = merge([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")])
    assert rows == [(1, 1, "a"), (2, 1, "b"), (3, 2, "c")]
    two, rows = merge([(2, 1, None), (4, 3, "d"), (5, 1, "e")])
    assert rows == [(1, 1, "a"), (2, 1, None), (3, 2, "c"), (4, 3, "d"), (5, 1, "e")]
    assert two["2"] == one["2"] and two["1"] != one["1"] and set(two) == {"1", "2", "3"}
    assert merge([]) == (two, rows)
