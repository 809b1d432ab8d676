"""Tests for data quality audits of the extract. All policies and their errors are synthetic."""

from collections import Counter

import pytest

from pointmill.operators.audits import POLICY_WIDE_FIELDS, find_inconsistent_policies
from pointmill.sources.book import Book
from tests.books import make_component, make_dataframe
from tests.plans import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    "members", [2, 3_000], ids=["small policies", "a master policy"]
)
def test_counts_inconsistencies_with_nulls_duplicates_and_empty_strings(spark, members):
    rows = [
        *(
            make_component(None),
            make_component(None, sex="M"),
            make_component(None, sex="M"),
        ),
        *(
            make_component(1),
            make_component(1),
            make_component(1, partner=""),
            make_component(1, partner=None),
        ),
        *(make_component(2, dob1=99), make_component(2, dob1=100)),
        *(
            make_component(3),
            make_component(3, "R1TD", mode="S"),
            make_component(3, sex=None),
            {"polno": 3},
        ),
        *(
            make_component(4),
            make_component(4, None, mode="M"),
            make_component(4, "R1TD", mode="H"),
        ),
        *[{"polno": 5}] * 2,
        *[make_component(6)] * members,
        *(make_component(6, packcode="RU6"), make_component(6, packcode="R70")),
    ]
    expected = [
        (None, "sex", 2, "M", 1),
        (1, "partner", 2, "SC", 1),
        (2, "dob1", 2, "100", 1),
        (4, "mode", 2, "M", 1),
        (6, "packcode", 3, "RU5", 2),
    ]
    assert Counter(
        find_inconsistent_policies(make_dataframe(spark, rows)).collect()
    ) == Counter(expected)


def test_consistency_check_shuffles_audited_fields_about_once(spark, large_book):
    inforce_df = Book(spark, large_book).inforce
    audited_df = inforce_df.select("polno", *POLICY_WIDE_FIELDS)
    baseline_bytes = measure_shuffle_bytes(
        spark, audited_df.repartition("polno").collect
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: find_inconsistent_policies(inforce_df).collect()
        )
        < 1.5 * baseline_bytes
    )


def test_master_policy_values_are_aggregated_before_shuffle(spark):
    member_df = make_dataframe(spark, [make_component(1)]).drop("dob1")
    exploded_df = member_df.selectExpr("*", "explode(sequence(1, 100000)) AS n")
    master_df = exploded_df.selectExpr(
        "* EXCEPT (n)", "19800101 + pmod(hash(n), 28) AS dob1"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, master_df.select("polno", "dob1").repartition("polno").collect
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: find_inconsistent_policies(master_df).collect()
        )
        < baseline_bytes / 10
    )
