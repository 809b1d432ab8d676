"""Test sketch-based estimates and stratified sampling against exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pointmill import RunSettings
from pointmill.operators import estimates
from pointmill.operators.components import filter_inforce
from pointmill.plans import reporting
from pointmill.sources.book import Book
from tests.books import make_component, write_book
from tests.compare import assert_same_rows, sorted_rows


@pytest.fixture(params=["large_book", "awkward_book", "empty_book"])
def book(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_input_values_within_half_percent_rank_error(spark, book):
    covers_by_plan = defaultdict(list)
    for plan, cover in sorted_rows(Book(spark, book).inforce.select("plan", "cur_sa")):
        if cover is not None:
            covers_by_plan[plan].append(cover)

    actual = reporting.approx_sum_assured_quantiles(spark, book).collect()
    assert Counter(row.plan for row in actual) == dict.fromkeys(covers_by_plan, 5)
    for plan, pct, count, cover in actual:
        values = covers_by_plan[plan]
        assert count == len(values) and cover in values
        assert bisect.bisect_left(values, cover) <= (pct / 100 + 0.005) * count
        assert bisect.bisect_right(values, cover) >= (pct / 100 - 0.005) * count


def test_policy_counts_are_within_five_percent(spark, book):
    policies = defaultdict(list)
    inforce_df = filter_inforce(Book(spark, book).history).select(
        "val_month", "partner", "polno"
    )
    for month, partner, polno in sorted_rows(inforce_df):
        policies[month, partner].append(polno)

    def get_cumulative_policies(month, partner):
        return {
            n
            for (m, p), polnos in policies.items()
            if p == partner and m <= month
            for n in polnos
        }

    actual = reporting.approx_policy_counts(spark, book).collect()
    assert Counter(row[:2] for row in actual) == dict.fromkeys(policies, 1)
    for month, partner, component_count, monthly_count, cumulative_count in actual:
        assert component_count == len(policies[month, partner])
        assert monthly_count == pytest.approx(
            len(set(policies[month, partner])), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len(get_cumulative_policies(month, partner)), rel=0.05, abs=2
        )


def test_stored_sketches_are_reused_for_earlier_months(spark, tmp_path):
    prior_rows = [
        make_component(n, val_month=m)
        for n, m in [(1, 201812), (2, 201812), (2, 201901)]
    ]
    settings = RunSettings(output_dir=str(tmp_path / "output"))
    with_history = write_book(
        tmp_path / "a",
        prior_components=prior_rows,
        policy_components=[make_component(9)],
    )
    reporting.approx_policy_counts(spark, with_history, settings)

    without_history = write_book(
        tmp_path / "b", policy_components=[make_component(3)] * 2
    )
    assert sorted_rows(
        reporting.approx_policy_counts(spark, without_history, settings)
    ) == [
        (201812, "SC", 2, 2, 2),
        (201901, "SC", 1, 1, 2),
        (201902, "SC", 2, 1, 3),
    ]
    sketches_df = estimates.build_policy_sketches(
        filter_inforce(Book(spark, with_history).history)
    )
    assert sorted_rows(
        estimates.estimate_policy_counts_between(sketches_df, 201901, 201902)
    ) == [("SC", 2)]


def test_sample_selects_up_to_ten_policies_per_stratum(spark, book, tmp_path):
    inforce_df = Book(spark, book).inforce
    population = defaultdict(set)
    sampled = defaultdict(dict)
    for packcode, plan, polno in sorted_rows(
        inforce_df.select("packcode", "plan", "polno")
    ):
        population[packcode, plan].add(polno)

    settings = RunSettings(output_dir=str(tmp_path))
    sample_rows = reporting.validation_sample(spark, book, settings).collect()
    for packcode, plan, draw_no, stratum_size, polno in sample_rows:
        assert polno in population[packcode, plan] and stratum_size == len(
            population[packcode, plan]
        )
        sampled[packcode, plan][polno] = draw_no
    assert {
        stratum: sorted(draw_numbers.values())
        for stratum, draw_numbers in sampled.items()
    } == {
        stratum: list(range(1, min(10, len(polnos)) + 1))
        for stratum, polnos in population.items()
    }
    stored_df = spark.read.parquet(str(tmp_path / "sample_components"))
    assert_same_rows(
        stored_df,
        inforce_df.filter(F.col("polno").isin([row.polno for row in sample_rows])),
    )


def test_sample_is_not_biased_by_policy_number_or_size(spark):
    population_df = spark.range(20_000).selectExpr(
        "id % 200 AS packcode", "'A' AS plan", "id AS polno"
    )
    with_duplicates_df = population_df.union(
        population_df.filter("polno < 5000")
    ).orderBy(F.desc("polno"))
    sample_df = estimates.stratified_sample(with_duplicates_df)
    assert_same_rows(sample_df, estimates.stratified_sample(population_df))
    quartile_counts = Counter(row.polno // 5_000 for row in sample_df.collect())
    assert all(
        quartile_counts[quartile] == pytest.approx(500, abs=80) for quartile in range(4)
    )
