"""Test commission packages against worked examples and a brute-force pairwise reference."""

import random
from collections import Counter

import pytest

from pointmill.operators import commission
from pointmill.operators.ordering import MAX_ROWS_TO_SORT
from pointmill.operators.skew import MAX_NAMED_POLICIES
from tests.books import make_component, make_dataframe

EXAMPLES = [
    (299_999, 100_000, None),
    (300_000, 100_000, "RU5B"),
    (1_500_000, 500_000, "RU5C"),
    (5_999_999, 2_000_000, None),
    (6_000_000, 2_000_000, "RU5D"),
    (10_000_000, 4_000_000, "RU5D"),
    (9_999_999, 4_000_000, None),
    (-1, None, "RU5C"),
    (None, 100_000, "RU5B"),
]


def make_policy(
    polno, illness_cover=10**7, base_prem=1, hospital_cover=10_000, mode="Y"
):
    return [
        make_component(polno, "R1LD", op=base_prem, mode=mode),
        make_component(polno, "HI01", init_sa=hospital_cover),
        make_component(polno, "CM01", init_sa=illness_cover),
    ]


def test_suffix_depends_on_illness_cover_and_base_premium(spark):
    rows = [
        row
        for polno, (cover, prem, _) in enumerate(EXAMPLES)
        for row in make_policy(polno, cover, prem)
    ]
    actual = commission.build_commission_packages(make_dataframe(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (polno, packcode) for polno, (*_, packcode) in enumerate(EXAMPLES)
    ]


def test_eligibility_reports_first_failed_check(spark):
    policies = {
        "no_hospital_rider": make_policy(1)[::2],
        "hospital_too_low": make_policy(2, hospital_cover="9999.99")[:2],
        "no_illness_rider": make_policy(3, mode="S")[:2],
        "no_regular_base": make_policy(4, mode="S"),
        "illness_too_low": make_policy(5, illness_cover=2),
        "eligible": make_policy(6, illness_cover=2) + [make_component(6, op=None)],
    }
    other_partner_row = make_component(7, partner="TW")
    rows = [other_partner_row, *(row for rows in policies.values() for row in rows)]
    actual = dict(commission.check_eligibility(make_dataframe(spark, rows)).collect())
    assert actual == {rows[0]["polno"]: status for status, rows in policies.items()}


def label(rider, base):
    cover, prem = rider["init_sa"], base["op"]
    if rider["packcode"] is None or (
        None not in (cover, prem) and cover < min(3 * prem, 10**7)
    ):
        return None
    return rider["packcode"] + (
        "C" if prem is None else "BCD"[(prem >= 5e5) + (prem >= 2e6)]
    )


@pytest.mark.parametrize(
    "large", [[], [0], range(MAX_NAMED_POLICIES)], ids=["none", "one", "all"]
)
def test_pair_counts_match_brute_force(spark, as_on_a_cluster, large):
    rng = random.Random(7)

    def random_amount(unit):
        return rng.choice([None, *(step * unit for step in range(-2, 45))])

    rows, expected = [], Counter()
    for polno in range(3):
        bases = [make_component(polno, op=random_amount(100_000)) for _ in range(150)]
        riders = [
            make_component(
                polno, "CM01", init_sa=random_amount(300_000), packcode=packcode
            )
            for packcode in rng.choices(["RU5", "RU6", "R70", None], k=120)
        ]
        rows += [*bases, *riders, make_component(polno, "HI01")]
        expected.update(
            (polno, label(rider, base)) for rider in riders for base in bases
        )

    policy_sizes = dict.fromkeys(large, MAX_ROWS_TO_SORT + 1)
    actual = commission.package_counts(
        make_dataframe(spark, rows), policy_sizes
    ).collect()
    assert {(row.polno, row.rpul_packcode): row.pairs for row in actual} == expected
    assert {row.policy_pairs for row in actual} == {150 * 120}
