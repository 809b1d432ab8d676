"""Test running totals and exact medians against plain Python reference calculations."""

import random
import statistics

import pytest

from pointmill.operators import ordering
from pointmill.schemas import DOUBLE, LONG, TEXT, columns
from tests.books import make_dataframe

VALUES_SCHEMA = columns(key=TEXT, x=DOUBLE, n=LONG)


@pytest.mark.parametrize("banded", [True, False])
def test_running_totals_include_ties_and_order_nulls_first(spark, banded):
    rng = random.Random(3)
    sort_values = [
        None,
        0.0,
        *(rng.uniform(-1, 1) * 10 ** rng.randrange(12) for _ in range(60)),
    ]
    rows = [
        {"key": rng.choice("ab"), "x": rng.choice(sort_values), "n": n}
        for n in range(400)
    ]

    def compute_running_total(key, x):
        group = [row for row in rows if row["key"] == key]
        return sum(
            r["n"] for r in group if r["x"] is None or (x is not None and r["x"] <= x)
        )

    actual_df = ordering.with_running_totals(
        make_dataframe(spark, rows, VALUES_SCHEMA), "key", "x", ["n"], ["n"], banded
    )
    assert sorted((r.n, r.n_so_far, r.n_overall) for r in actual_df.collect()) == [
        (
            r["n"],
            compute_running_total(r["key"], r["x"]),
            compute_running_total(r["key"], float("inf")),
        )
        for r in rows
    ]


@pytest.mark.parametrize("max_rows_to_sort", [0, ordering.MAX_ROWS_TO_SORT])
def test_medians_are_exact(spark, max_rows_to_sort):
    rng = random.Random(4)
    groups = {
        "single": [3.5],
        "far apart": [1e-18, 1e18],
        "all equal": [2.0] * 500,
        "crowded": [12.5 + rng.random() * 1e-11 for _ in range(1_000)] + [12.51, 0.125],
        "neighbouring doubles": [1.0] * 200 + [1.0 + 2**-52] * 201,
        "both signs": [rng.gauss(0, 1e6) for _ in range(777)],
    }
    rows = [{"key": key, "x": x} for key, values in groups.items() for x in values]
    actual_df = ordering.compute_exact_medians(
        make_dataframe(spark, rows, VALUES_SCHEMA), "key", "x", max_rows_to_sort
    )
    assert dict(actual_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }
