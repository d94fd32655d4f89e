"""Properties over generated series (Hypothesis), each checked with Spark."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelab.operators import indicators as ind
from pricelab.operators import prepare as prep
from tests.helpers import bars_frame

START = dt.date(2024, 1, 1)

series = st.lists(
    st.tuples(st.integers(min_value=1, max_value=5),
              st.one_of(st.none(), st.integers(min_value=0, max_value=60))),
    min_size=1,
    max_size=40,
)


def rows_for(symbol, steps):
    day, rows = START, []
    for gap, close in steps:
        day = day + dt.timedelta(days=gap)
        rows.append((symbol, day.isoformat(), None if close is None else float(close), 1.0))
    return rows


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(a=series, b=series)
def test_rsi_bounds_and_symbol_independence(spark, a, b):
    alone = ind.build_features(bars_frame(spark, rows_for("A", a))).orderBy("date").collect()
    both = (
        ind.build_features(bars_frame(spark, rows_for("A", a) + rows_for("B", b)))
        .where("symbol = 'A'").orderBy("date").collect()
    )
    assert [r.asDict() for r in alone] == [r.asDict() for r in both]
    assert all(r["rsi"] is None or -1e-9 <= r["rsi"] <= 100 + 1e-9 for r in both)


@SETTINGS
@given(a=series)
def test_input_order_and_partitioning_do_not_matter(spark, a):
    rows = rows_for("A", a)
    base = ind.build_features(bars_frame(spark, rows)).orderBy("date").collect()
    shuffled = ind.build_features(bars_frame(spark, list(reversed(rows))).repartition(3)).orderBy("date").collect()
    assert [r.asDict() for r in base] == [r.asDict() for r in shuffled]


@SETTINGS
@given(a=series)
def test_train_and_test_partition_the_rows(spark, a):
    split = prep.time_split(bars_frame(spark, rows_for("A", a))).collect()
    train = [r["date"] for r in split if r["split"] == "train"]
    test = [r["date"] for r in split if r["split"] == "test"]
    assert len(train) + len(test) == len(a) and train
    assert not test or max(train) < min(test)
