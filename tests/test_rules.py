"""Test product rules against worked examples, and date and age logic against the calendar."""

import calendar
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from pointmill.functions import ages, amounts, codes, dates, products, reinsurance
from pointmill.schemas import INT, MONEY, TEXT, UNITS, columns
from pointmill.settings import AgeRule
from tests.books import make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks a rule against cases of the form (*inputs, expected)."""

    def assert_rule(rule, input_types, cases):
        schema = columns(
            case=INT, **{f"in_{i}": dtype for i, dtype in enumerate(input_types)}
        )
        rows = [dict(zip(schema.names, (n, *case))) for n, case in enumerate(cases)]
        result_col = rule(*map(F.col, schema.names[1:]))
        actual = dict(
            make_dataframe(spark, rows, schema).select("case", result_col).collect()
        )
        assert [(*case[:-1], actual[n]) for n, case in enumerate(cases)] == cases

    return assert_rule


def test_code_normalisation_only_uppercases_and_trims_trailing_spaces(check):
    cases = [
        ("if  ", "IF"),
        (" IF", " IF"),
        ("if\t", "IF\t"),
        ("süd", "SÜD"),
        (" ", ""),
    ]
    check(codes.normal_spelling, [TEXT], [*cases, (None, None)])


def test_is_base_and_component_label_differ_for_long_plan_codes(check):
    check(
        codes.is_base,
        [TEXT],
        [("R7SD", True), ("R1LD2", True), ("R10LD", False), (None, None)],
    )
    labels = [
        ("R10LD", "Basic"),
        ("R1LD2", None),
        ("R7TD", "Topup"),
        ("R1LT", "Basic-TPD"),
    ]
    check(codes.component_label, [TEXT], labels)


def test_sex_code(check):
    check(codes.sex_code, [TEXT], [("M", 0), ("F", 1), ("", None), (None, None)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_accepts_only_valid_calendar_dates(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)

    def to_date_or_none(year, month, day):
        is_valid = 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
        return date(year, month, day) if is_valid else None

    cases = [
        (year * 10_000 + month * 100 + day, to_date_or_none(year, month, day))
        for year in (1600, 1900, 2000, 2016, 2019, 2562, 9999)
        for month in (*range(14), 99)
        for day in (*range(33), 99)
    ]
    malformed_dates = (None, 0, 190228, 9990101, -20190101, 120190101, -(2**31))
    cases += [(yyyymmdd, None) for yyyymmdd in malformed_dates]
    check(dates.to_date, [INT], cases)
    check(
        dates.is_real_date,
        [INT],
        [(yyyymmdd, day is not None) for yyyymmdd, day in cases],
    )


def test_date_validity_classification(check):
    cases = [
        (None, "missing"),
        (0, "placeholder"),
        (99999999, "placeholder"),
        (190228, "wrong_length"),
        (25621332, "other_era"),
        (20190229, "impossible"),
        (27000101, "valid"),
    ]
    check(dates.date_verdict, [INT], cases)


def test_corrected_age_rounds_completed_months_to_nearest_year(check):
    def to_yyyymmdd(day):
        return day.year * 10_000 + day.month * 100 + day.day

    def compute_age(entry, birth):
        months = (entry.year - birth.year) * 12 + entry.month - birth.month
        return (months - (entry.day < birth.day) + 6) // 12

    entry_dates = [date(2016, 1, 1) + timedelta(days) for days in range(366)]
    birth_dates = [date(1936, 1, 1) + timedelta(days) for days in range(0, 366, 13)]
    cases = [
        (to_yyyymmdd(e), to_yyyymmdd(b), compute_age(e, b))
        for e in entry_dates
        for b in birth_dates
    ]
    check(partial(ages.age_at_entry, rule=AgeRule.CORRECTED), [INT, INT], cases)


def test_legacy_age(check):
    cases = [
        (20150610, 19350215, 79),
        (20150610, 19350515, 80),
        (20150610, 19400215, 75),
        (20150910, 19800310, 36),
        (20150910, 19800311, 35),
        (20150310, 19800910, 34),
        (20150310, 19800909, 35),
        (20150110, 19801210, 34),
        (20150610, 20170610, -2),
        (20159999, 19800610, 36),
        (150610, 19350215, None),
        (20150610, None, None),
    ]
    check(ages.age_at_entry, [INT, INT], cases)


def test_term_is_treated_as_end_age_only_when_indicator_is_one(check):
    cases = [(99, 1, 40, 20, 59), (99, 0, 40, 20, 20)]
    cases += [(99, None, 40, 20, 20), (99, 1, None, 20, None)]
    check(ages.term_in_years, [INT] * 4, cases)


def test_topup_premium_frequency_is_one_regardless_of_mode(check):
    mode_frequencies = [
        ("S", 1),
        ("Y", 1),
        ("H", 2),
        ("Q", 4),
        ("M", 12),
        ("W", None),
        (None, None),
    ]
    cases = [
        (mode, plan, frequency)
        for mode, frequency in mode_frequencies
        for plan in ("R1LD", None)
    ]
    cases += [(mode, "R1TD", 1) for mode, _ in mode_frequencies]
    check(amounts.premium_frequency, [TEXT, TEXT], cases)


def test_amounts_are_rounded_only_when_enabled(check):
    check(
        lambda sa: amounts.round_sum_assured(sa, True),
        [MONEY],
        [("2.50", 3), ("2.49", 2), ("-2.50", -3)],
    )
    check(
        lambda op: amounts.ordinary_premium(op, True),
        [MONEY],
        [("2.99", 2), ("-2.01", -3)],
    )
    unrounded_cases = [("2.51", Decimal("2.51")), (None, None)]
    check(lambda sa: amounts.round_sum_assured(sa, False), [MONEY], unrounded_cases)
    check(lambda op: amounts.ordinary_premium(op, False), [MONEY], unrounded_cases)


def test_fund_value_rounds_down_with_tolerance(check):
    cases = [("1.235", "1.23"), ("1.23998", "1.23"), ("1.23999", "1.24")]
    cases += [("0", "0"), ("-1.231", "-1.24")]
    check(
        amounts.fund_value,
        [UNITS],
        [(value, Decimal(expected)) for value, expected in cases],
    )


def test_repriced_model_applies_from_the_repricing_date(check):
    cases = [
        (20180514, "OLD", "NEW", "OLD"),
        (20180515, "OLD", "NEW", "NEW"),
        (20180515, "OLD", None, None),
        (20180230, "OLD", "NEW", None),
        (None, "OLD", "NEW", None),
    ]
    check(products.model_name, [INT, TEXT, TEXT], cases)


def test_allocation(check):
    cases = [
        ("U_SULT", 1, 97),
        ("U_A", "499999.99", 95),
        ("U_A", 500_000, 97),
        ("U_A", None, 97),
        (None, 100, 95),
    ]
    check(
        lambda name, prem: products.allocation_pc(name, prem, 500_000),
        [TEXT, MONEY],
        cases,
    )


def test_reinsurance(check):
    cases = [
        ("CM01", 2_000_000, 1, 50),
        ("CM01", 3_000_000, 1, pytest.approx(200 / 3, rel=1e-14)),
        ("CM01", 10_000_000, 1, 90),
        ("CM01", -5, 1, 50),
        ("CM01", 0, 1, None),
        ("CM01", None, 1, None),
        ("R1LD", 2_500_000, 0, 0),
        ("R1LD", 2_500_001, 1, 0.00004),
        ("R1LD", 3_000_000, 1, 16.666667),
        ("R1LD", 51_200_000, 1, 95.117188),
        ("R1LD", None, 0, 0),
        ("R7PD", 9_000_000, 0, 0),
    ]
    check(reinsurance.reinsured_flag, [TEXT, MONEY], [case[:3] for case in cases])
    check(
        reinsurance.reinsured_pc,
        [TEXT, MONEY],
        [(*case[:2], case[3]) for case in cases],
    )
