"""Commission packages for policies sold with both a hospital and an illness rider.

The scheme evaluates every illness rider of such a policy against every regular-premium base, and
each pair yields a package label. A policy usually has one pair, but a master policy could have
billions, so pairs are counted without a cross join: riders and bases are sorted together by
cover, and a running count gives the number of bases whose required cover each rider meets.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmill.functions import codes
from pointmill.functions import commission as scheme
from pointmill.functions.amounts import annualise, payments_per_year
from pointmill.functions.columns import first_matching_label, alias_columns
from pointmill.operators.fields import fields
from pointmill.operators.ordering import MAX_ROWS_TO_SORT, with_running_totals
from pointmill.operators.skew import (
    PolicySizes,
    estimate_large_policy_sizes,
    may_exceed,
    repeat_rows,
    skew_join,
)
from pointmill.settings import Basis

# Maps each per-policy counter to the roles it counts. A base's role is its suffix.
ROLES_BY_COUNTER = {
    "qualifying_hospital": ["qualifying_hospital"],
    "qualifying_illness": ["qualifying_illness"],
    "riders": ["qualifying_illness", "other_illness"],
    "bases": list(scheme.SUFFIXES),
    **{f"bases_{suffix}": [suffix] for suffix in scheme.SUFFIXES},
}


class _SchemeTerms(NamedTuple):
    """Column expressions that evaluate the commission scheme's rules for a component."""

    in_scheme: Column
    hospital: Column
    qualifying_hospital: Column
    illness: Column
    qualifying_illness: Column
    regular_base: Column
    base_prem: Column
    required_cover: Column
    counted_cover: Column
    suffix: Column


@cache
def _build_scheme_terms() -> _SchemeTerms:
    plan, partner, mode, init_sa = map(F.col, ("plan", "partner", "mode", "init_sa"))
    in_scheme = scheme.in_scheme(partner, F.col("packcode"))
    is_hospital = codes.is_hospital_rider(plan)
    is_illness = codes.is_illness_rider(plan)
    # The scheme always uses unrounded amounts, regardless of the run's rounding setting.
    base_prem = annualise(
        fields(Basis(rounding=False)).payment, payments_per_year(mode)
    )
    return _SchemeTerms(
        in_scheme=in_scheme,
        hospital=is_hospital,
        qualifying_hospital=in_scheme
        & is_hospital
        & (init_sa >= scheme.MIN_HOSPITAL_COVER),
        illness=is_illness,
        qualifying_illness=in_scheme & is_illness,
        regular_base=scheme.is_regular_base(plan, partner, mode),
        base_prem=base_prem,
        required_cover=scheme.required_illness_cover(base_prem),
        counted_cover=scheme.effective_illness_cover(init_sa),
        suffix=scheme.premium_suffix(base_prem),
    )


def _has_both_riders() -> Column:
    terms = _build_scheme_terms()
    return F.bool_or(terms.qualifying_hospital) & F.bool_or(terms.qualifying_illness)


def find_policies_with_both_riders(inforce: DataFrame) -> DataFrame:
    """Find policies with both qualifying hospital and illness riders. Supports streaming input."""
    terms = _build_scheme_terms()
    return (
        inforce.filter(terms.qualifying_hospital | terms.qualifying_illness)
        .groupBy("polno")
        .agg(_has_both_riders().alias("qualifies"))
        .filter("qualifies")
        .drop("qualifies")
    )


def compute_base_premiums(inforce: DataFrame) -> DataFrame:
    """Compute the annual premium, required cover and suffix of each regular-premium base.

    Only includes policies returned by `find_policies_with_both_riders`.
    """
    terms = _build_scheme_terms()
    derived = alias_columns(
        base_prem=terms.base_prem,
        required_cover=terms.required_cover.cast("decimal(24,2)"),
        suffix=terms.suffix,
    )
    bases = inforce.filter(terms.regular_base).select(
        "polno", "packcode", "plan", "mode", *derived
    )
    return skew_join(bases, find_policies_with_both_riders(inforce), "left_semi")


def pair_count(row_filter: Column) -> Column:
    """Count the pairs among a policy's in-force rows matching `row_filter`, as an aggregate.

    The count is 0 if the policy does not qualify.
    """
    terms = _build_scheme_terms()
    pairs = F.count_if(terms.illness & row_filter) * F.count_if(
        terms.regular_base & row_filter
    )
    return F.when(_has_both_riders(), pairs).otherwise(0)


@cache
def roles() -> list[Column]:
    """Return the columns the scheme needs: a component's `rider` and `base` roles, if any.

    `rider_cover` is a rider's effective cover, and `base_cover` is the cover a base requires.
    """
    terms = _build_scheme_terms()
    rider_role = first_matching_label(
        {
            "qualifying_hospital": terms.qualifying_hospital,
            "qualifying_illness": terms.qualifying_illness,
            "other_illness": terms.illness,
        }
    )
    return alias_columns(
        rider=rider_role,
        rider_cover=F.when(terms.illness, terms.counted_cover),
        rider_packcode=F.when(terms.illness, F.col("packcode")),
        base=F.when(terms.regular_base, terms.suffix),
        base_cover=F.when(terms.regular_base, terms.required_cover),
    )


def pair_count_by_role() -> Column:
    """Aggregate a policy's `roles`, weighted by `count`, to a pair count (0 if not qualifying)."""
    totals = {
        name: F.expr(f"sum({_role_count_expr(name, 'rider')})")
        for name in ROLES_BY_COUNTER
    }
    qualifies = (totals["qualifying_hospital"] > 0) & (totals["qualifying_illness"] > 0)
    base_count = F.expr(f"sum({_role_count_expr('bases', 'base')})")
    return F.when(qualifies, totals["riders"] * base_count).otherwise(0)


def package_counts(inforce: DataFrame, sizes: PolicySizes) -> DataFrame:
    """Count `pairs` per policy and `rpul_packcode` label, with the policy total in `policy_pairs`.

    The label is null for pairs whose illness cover is too low.
    """
    return count_packages_by_role(
        inforce.select("polno", *roles(), F.expr("1L AS count")), sizes
    )


def count_packages_by_role(role_counts: DataFrame, sizes: PolicySizes) -> DataFrame:
    """Compute `package_counts` from each policy's `roles` and their component `count`."""
    running_columns = [f"bases_{suffix}_so_far" for suffix in scheme.SUFFIXES]
    labelled = [
        f"concat(packcode, '{suffix}'), {n}"
        for suffix, n in zip(scheme.SUFFIXES, running_columns)
    ]
    stack_rows = [*labelled, f"NULL, bases_overall - ({' + '.join(running_columns)})"]
    return (
        _compute_running_counts(_explode_roles(role_counts), sizes)
        .filter(
            "riders > 0 AND qualifying_hospital_overall > 0 AND qualifying_illness_overall > 0"
        )
        .selectExpr(
            "polno",
            "riders",
            "riders_overall * bases_overall AS policy_pairs",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rpul_packcode, per_rider)",
        )
        .filter("per_rider > 0")
        .groupBy("polno", "rpul_packcode", "policy_pairs")
        .agg(F.expr("sum(riders * per_rider) AS pairs"))
    )


def _explode_roles(role_counts: DataFrame) -> DataFrame:
    """Explode to one row per `role` with its `cover`. A component can be both rider and base."""
    return role_counts.selectExpr(
        "polno",
        "rider_packcode AS packcode",
        "inline(array((rider AS role, rider_cover AS cover), (base AS role, base_cover AS cover)))",
        "count",
    ).filter("role IS NOT NULL")


def _compute_running_counts(role_rows: DataFrame, sizes: PolicySizes) -> DataFrame:
    """Compute running counts per policy by cover. Large policies are pre-aggregated and banded."""
    is_large = may_exceed(sizes, MAX_ROWS_TO_SORT)
    if is_large is None:
        return _with_role_totals(role_rows, banded=False)
    large_grouped = role_rows.filter(is_large).groupBy(
        "polno", "packcode", "role", "cover"
    )
    large_counts = large_grouped.agg(F.sum("count").alias("count"))
    small_totals = _with_role_totals(role_rows.filter(~is_large), banded=False)
    return small_totals.unionByName(_with_role_totals(large_counts, banded=True))


def _role_count_expr(counter: str, role_column: str) -> str:
    return f"IF({role_column} IN ({', '.join(map(repr, ROLES_BY_COUNTER[counter]))}), count, 0)"


def _with_role_totals(role_rows: DataFrame, banded: bool) -> DataFrame:
    """Add running base counts for each suffix and policy totals for the other counters."""
    counter_exprs = (
        f"{_role_count_expr(name, 'role')} AS {name}" for name in ROLES_BY_COUNTER
    )
    running_columns = [f"bases_{suffix}" for suffix in scheme.SUFFIXES]
    total_columns = [name for name in ROLES_BY_COUNTER if name not in running_columns]
    counters = role_rows.selectExpr("polno", "packcode", "cover", *counter_exprs)
    return with_running_totals(
        counters, "polno", "cover", running_columns, total_columns, banded
    )


def build_commission_packages(inforce: DataFrame) -> DataFrame:
    """Return one row per pair with its policy and label (null if the illness cover is too low)."""
    counts = package_counts(inforce, estimate_large_policy_sizes(inforce)).drop(
        "policy_pairs"
    )
    return repeat_rows(counts, "pairs", redistribute=True)


def package_code() -> Column:
    """Return the label of a component joined to `package_counts`, falling back to `packcode`."""
    return F.expr("coalesce(rpul_packcode, packcode)")


def check_eligibility(inforce: DataFrame) -> DataFrame:
    """Label each policy in the scheme's packages as 'eligible' or with its first failed check.

    A passing pair exists if and only if the maximum rider cover meets the minimum required cover.
    """
    terms = _build_scheme_terms()

    def none_match(condition: Column) -> Column:
        return F.count_if(condition) == 0

    max_cover = F.max(F.when(terms.illness, terms.counted_cover))
    min_required_cover = F.min(F.when(terms.regular_base, terms.required_cover))
    all_bases_require_cover = none_match(terms.regular_base & terms.base_prem.isNull())
    eligibility = first_matching_label(
        {
            "outside_scheme": none_match(terms.in_scheme),
            "no_hospital_rider": none_match(terms.in_scheme & terms.hospital),
            "hospital_too_low": none_match(terms.qualifying_hospital),
            "no_illness_rider": none_match(terms.qualifying_illness),
            "no_regular_base": none_match(terms.regular_base),
            "illness_too_low": all_bases_require_cover
            & (max_cover < min_required_cover),
        },
        otherwise="eligible",
    )
    return (
        inforce.filter(terms.in_scheme | terms.illness | terms.regular_base)
        .groupBy("polno")
        .agg(eligibility.alias("verdict"))
        .filter("verdict != 'outside_scheme'")
    )
