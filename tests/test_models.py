"""Test fitted models against reference calculations, known results and held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from pointmill import RunSettings
from pointmill.models.fund_growth import compute_implied_growth
from pointmill.operators.components import filter_inforce
from pointmill.plans import studies
from pointmill.sources.book import Book
from tests.books import (
    generate_edge_case_tables,
    make_component,
    make_dataframe,
    write_book,
)
from tests.compare import assert_same_rows, sorted_rows


def test_implied_growth_recovers_known_growth_factor(spark):
    rows, expected = [], []
    for mode, interval_months in [("S", 9999), ("Y", 12), ("H", 6), ("Q", 3), ("M", 1)]:
        for months in (12, 13, 23, 24, 100, 600, 1199, 1200):
            for growth in (0.09, 0.101, 0.5, 0.999999, 1, 1.000001, 1.07, 2.99, 3.01):
                payment_months = range(0, months + 1, interval_months)
                accumulation_factor = sum(
                    growth ** ((months - t) / 12) for t in payment_months
                )
                op = min(round(1e11 / accumulation_factor), 10**15)
                if op and op * accumulation_factor > 1e6:
                    year, month = divmod(2019 * 12 + 1 - months, 12)
                    doi = year * 10_000 + month * 100 + 128
                    fund_value = f"{op * accumulation_factor:.5f}"
                    rows.append(
                        make_component(
                            len(rows), mode=mode, op=op, doi=doi, ure_tt_uv=fund_value
                        )
                    )
                    expected_growth = (
                        pytest.approx(growth, rel=1e-10) if 0.1 < growth < 3 else None
                    )
                    expected.append((len(payment_months), expected_growth))

    actual = (
        compute_implied_growth(make_dataframe(spark, rows), 201902)
        .orderBy("polno")
        .collect()
    )
    assert [(row.payment_count, row.growth_factor) for row in actual] == expected


@pytest.mark.parametrize("book", ["sample_book", "awkward_book", "empty_book"])
def test_mortgage_estimates_match_least_squares_fit(spark, request, book):
    data_dir = request.getfixturevalue(book)
    points = Book(spark, data_dir).table("mortgage_points").collect()

    def get_features(point):
        is_valid = (point.init_sa or 0) > 0 and point.sex in (0, 1)
        if (
            is_valid
            and point.age_at_entry in range(121)
            and point.pol_term_y in range(121)
        ):
            return [1, point.age_at_entry, point.sex, point.pol_term_y]
        return None

    coefficients_by_month = {}
    for month in {point.val_month for point in points}:
        valid_points = [p for p in points if p.val_month == month and get_features(p)]
        training_points = [p for p in valid_points if (p.annual_prem or 0) > 0]
        log_rates = [math.log(p.annual_prem / p.init_sa) for p in training_points]
        coefficients, _, rank, _ = np.linalg.lstsq(
            list(map(get_features, training_points)), log_rates
        )
        if rank == 4:
            coefficients_by_month[month] = coefficients

    def estimate_premium(point):
        if get_features(point) and point.val_month in coefficients_by_month:
            return float(point.init_sa) * math.exp(
                coefficients_by_month[point.val_month] @ get_features(point)
            )
        return None

    def make_comparison_key(point, premium):
        return (
            point.cert_no,
            point.val_month,
            point.annual_prem,
            premium and round(premium, 3),
        )

    actual = studies.mortgage_premium_estimate(spark, data_dir).collect()
    assert Counter(
        make_comparison_key(row, row.estimated_prem) for row in actual
    ) == Counter(
        make_comparison_key(point, estimate_premium(point))
        for point in points
        if (point.annual_prem or 0) <= 0
    )


@pytest.mark.parametrize(
    "book", ["small_book", "sample_book", "large_book", "awkward_book"]
)
def test_clusters_are_compact_and_assign_covers_to_nearest_centroid(
    spark, request, book, tmp_path
):
    settings = RunSettings(output_dir=str(tmp_path))
    covers = studies.model_point_clusters(
        spark, request.getfixturevalue(book), settings
    ).toPandas()
    raw_features = covers[["att_age", "term2"]].assign(
        log_cur_sa=np.log(covers.cur_sa.astype(float))
    )
    features = (raw_features - raw_features.mean()) / raw_features.std(ddof=0)
    centroids = features.groupby(covers.cluster_id).mean()
    assigned_sq_dist = (
        (features.values - centroids.loc[covers.cluster_id].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )

    assert covers.cluster_id.between(0, 49).all()
    assert (
        covers.groupby(["att_age", "term2", "cur_sa"]).cluster_id.nunique() == 1
    ).all()
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert assigned_sq_dist.sum() <= 0.15 * (features.values**2).sum()

    cluster_summary = (
        spark.read.parquet(str(tmp_path / "clusters")).orderBy("cluster_id").toPandas()
    )
    by_cluster = covers.groupby("cluster_id")
    assert list(cluster_summary.row_count) == list(by_cluster.size())
    assert list(cluster_summary.total_cur_sa) == list(by_cluster.cur_sa.sum())
    assert np.allclose(
        cluster_summary.filter(like="mean_"),
        raw_features.groupby(covers.cluster_id).mean(),
    )


@pytest.mark.parametrize("ages", [[], [30, 30], [30, 30, 45]])
def test_fewer_distinct_covers_than_clusters(spark, tmp_path, ages):
    book = write_book(
        tmp_path, policy_components=[make_component(1, att_age=age) for age in ages]
    )
    actual = studies.model_point_clusters(spark, book).collect()
    assert sorted(row.att_age for row in actual) == ages
    assert len({row.cluster_id for row in actual}) == len(set(ages))


def test_lapse_scores_beat_constant_baseline_on_holdout_month(spark, large_book):
    book = Book(spark, large_book)
    prior_rows = sorted_rows(
        filter_inforce(book.prior_extracts).select("val_month", "polno")
    )
    train_polnos, holdout_polnos = (
        {polno for m, polno in prior_rows if m == month} for month in (201812, 201901)
    )
    current_polnos = {polno for (polno,) in sorted_rows(book.inforce.select("polno"))}

    scored = studies.lapse_propensity(spark, large_book).toPandas()
    assert sorted(scored.polno) == sorted(holdout_polnos)
    assert set(scored.polno[scored.exited]) == holdout_polnos - current_polnos

    def log_loss(probability):
        return -np.log(np.where(scored.exited, probability, 1 - probability)).mean()

    n_exited = scored.exited.sum()
    n_retained = (~scored.exited).sum()
    exited_rank_sum = scored.exit_probability.rank()[scored.exited].sum()
    assert log_loss(scored.exit_probability) < log_loss(
        len(train_polnos - holdout_polnos) / len(train_polnos)
    )
    assert (exited_rank_sum - n_exited * (n_exited + 1) / 2) / (
        n_exited * n_retained
    ) >= 0.65


def test_current_extract_does_not_leak_into_lapse_scores(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    with_current = write_book(tmp_path / "with", **tables)
    without_current = write_book(
        tmp_path / "without", prior_components=tables["prior_components"]
    )
    assert_same_rows(
        studies.lapse_propensity(spark, with_current).drop("exited"),
        studies.lapse_propensity(spark, without_current).drop("exited"),
    )


@pytest.mark.parametrize(
    "policies_by_month",
    [
        pytest.param({}, id="no months"),
        pytest.param({201901: [1]}, id="one month"),
        pytest.param({201812: [1], 201901: [1]}, id="no leavers"),
        pytest.param({201812: [1], 201901: [2]}, id="no stayers"),
        pytest.param({201812: [1, 2], 201901: [1]}, id="no difference"),
    ],
)
def test_lapse_scores_are_probabilities_with_degenerate_training_data(
    spark, tmp_path, policies_by_month
):
    prior_rows = [
        make_component(n, val_month=month)
        for month, polnos in policies_by_month.items()
        for n in polnos
    ]
    scored = studies.lapse_propensity(
        spark, write_book(tmp_path, prior_components=prior_rows)
    ).collect()
    assert len(scored) == bool(prior_rows)
    assert all(row.exited and 0 < row.exit_probability < 1 for row in scored)
