"""Tests for in-force summary reports, using synthetic policy data."""

from collections import Counter

from pointmill.plans import reporting
from tests.books import make_component, write_book


def test_inforce_summary_counts_all_rows_and_distinct_policies_per_group(
    spark, tmp_path
):
    model = {"packcode": "RU5", "product": "R1LD", "dist": 1, "prod_name": "U_A"}
    data_dir = write_book(
        tmp_path,
        policy_components=[
            *[make_component(1)] * 2,
            make_component(1, "HI01"),
            make_component(1, partner="TW"),
            make_component(2, doi=None, op=None),
            make_component(3, None, partner=None, cur_sa=None),
            make_component(None),
            make_component(None, "CM01"),
        ],
        distributors=[
            {"partner": "SC", "dist": 1},
            *[{"partner": "TW", "dist": 2}] * 2,
        ],
        channels=[{"dist": 1, "spcode": 10}, {"dist": 2, "spcode": 20}],
        product_models=[
            model,
            model | {"product": "HI01", "prod_name": ""},
            model | {"product": "CM01", "prod_name": "U_C"},
        ],
    )
    expected = [
        ("model", 10, "U_A", 3, 1, 300_000, 3_000_000),
        ("model", 10, "", 1, 1, 100_000, 1_000_000),
        ("model", 10, "U_C", 1, 0, 100_000, 1_000_000),
        ("model", 10, None, 1, 1, None, 1_000_000),
        ("model", 20, None, 2, 1, 200_000, 2_000_000),
        ("model", None, None, 1, 1, 100_000, None),
        ("channel", 10, None, 6, 2, 500_000, 6_000_000),
        ("channel", 20, None, 2, 1, 200_000, 2_000_000),
        ("channel", None, None, 1, 1, 100_000, None),
        ("total", None, None, 9, 3, 800_000, 8_000_000),
    ]
    assert Counter(reporting.inforce_summary(spark, data_dir).collect()) == Counter(
        expected
    )
