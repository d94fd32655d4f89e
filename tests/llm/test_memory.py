"""Python workers hold little memory between tasks."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from pricelab.llm import packing, restore, similar
from pricelab.llm.texts import tidy


def resident_mb() -> float:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_task_gives_its_freed_memory_back():
    @tidy
    def run(batches):
        for batch in batches:
            held = [pa.array([b"x" * 3000] * 100) for _ in range(1_000)]
            yield batch.assign(mb=resident_mb(), n=len(held))

    before = resident_mb()
    during = max(out["mb"].iloc[0] for out in run(iter([pd.DataFrame({"id": [1]})])))
    assert during - before > 200
    assert resident_mb() - before < 50


def test_small_arrays_are_given_back_too():
    @tidy
    def run(batches):
        for batch in batches:
            held = [np.ones(1_000) for _ in range(40_000)]
            kept.append(held[-1])  # lies above all others and keeps their memory from shrinking by itself
            yield batch.assign(mb=resident_mb())

    kept = []
    before = resident_mb()
    during = max(out["mb"].iloc[0] for out in run(iter([pd.DataFrame({"id": [1]})])))
    assert during - before > 200
    assert resident_mb() - before < 50


def test_packing_does_so():
    assert packing._pieces("", 0, 10).__wrapped__
    assert packing._place([]).__wrapped__


def test_text_operators_do_so():
    for run in (restore._count, similar._describe, similar._whole_sets, similar._compare):
        assert run.__wrapped__
