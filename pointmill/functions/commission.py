"""Commission scheme rules for policies sold with hospital and illness riders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.amounts import SINGLE_PREMIUM
from pointmill.functions.codes import WHOLE_BASE_KIND, plan_kind
from pointmill.functions.columns import first_matching_label

# Scheme eligibility: distribution partner, packages and minimum hospital cover.
SCHEME_PARTNER = "SC"
SCHEME_PACKAGES = ("RU5", "RU6")
MIN_HOSPITAL_COVER = 10_000

# Required illness cover is this multiple of the annual base premium, up to the cap.
ILLNESS_COVER_MULTIPLE = 3
REQUIRED_ILLNESS_COVER_CAP = 10_000_000

# Package suffixes in ascending order of annual base premium, and the thresholds for C and D.
SUFFIXES = ("B", "C", "D")
SUFFIX_C_MIN_PREMIUM = 500_000
SUFFIX_D_MIN_PREMIUM = 2_000_000


def in_scheme(partner: Column, packcode: Column) -> Column:
    """Return whether the component was sold by the scheme partner in an eligible package."""
    return (partner == SCHEME_PARTNER) & packcode.isin(*SCHEME_PACKAGES)


def is_regular_base(plan: Column, partner: Column, mode: Column) -> Column:
    """Return whether the component is an unsplit, regular-premium base from the scheme partner."""
    return (
        (plan_kind(plan) == WHOLE_BASE_KIND)
        & (partner == SCHEME_PARTNER)
        & (mode != SINGLE_PREMIUM)
    )


def required_illness_cover(base_prem: Column) -> Column:
    """Return the minimum illness cover for a suffix, or null (no minimum) for a null premium."""
    capped = F.least(
        base_prem * ILLNESS_COVER_MULTIPLE, F.lit(REQUIRED_ILLNESS_COVER_CAP)
    )
    return F.when(base_prem.isNotNull(), capped)


def effective_illness_cover(init_sa: Column) -> Column:
    """Limit illness cover to the scheme's cap. Null maps to the cap, so it always qualifies."""
    return F.least(init_sa, F.lit(REQUIRED_ILLNESS_COVER_CAP))


def premium_suffix(base_prem: Column) -> Column:
    """Return the package suffix for the annual base premium, using the middle band for null."""
    low, middle, high = SUFFIXES
    return first_matching_label(
        {
            low: base_prem < SUFFIX_C_MIN_PREMIUM,
            high: base_prem >= SUFFIX_D_MIN_PREMIUM,
        },
        middle,
    )
