"""Codes used in the policy extract, and expressions that interpret them.

A plan code is a two-character product family followed by a two-character component kind. Some
rules parse the kind from characters 3-4 and others from the last two. The results differ for the
few plan codes that are not four characters long, so each rule preserves its legacy behaviour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointmill.functions.columns import map_values

IN_FORCE = "IF"
LAPSED = "LA"
SURRENDERED = "SU"

LIFE_PLAN = "R1LD"
PROTECTION_PLAN = "R7PD"
SAVINGS_PLAN = "R7SD"

HOSPITAL_FAMILY = "HI"
ILLNESS_FAMILY = "CM"

# Component kinds. Protection and savings are two parts of one base; savings has no life cover.
BASE_KINDS = ("LD", "PD", "SD")
LIFE_COVER_KINDS = ("LD", "PD")
WHOLE_BASE_KIND = "LD"
TOPUP_KIND = "TD"

# Reporting label for each component kind.
COMPONENT_LABELS = {
    "LD": "Basic",
    "ID": "Increase",
    "TD": "Topup",
    "LA": "Basic-ADB",
    "LT": "Basic-TPD",
}

# Sex encoding used by the projection system.
SEX_CODES = {"M": 0, "F": 1}


def normal_spelling(text: Column) -> Column:
    """Upper-case and right-trim text, since the source ignores case and trailing spaces."""
    return F.upper(F.rtrim(text))


def plan_kind(plan: Column) -> Column:
    """Return characters 3-4 of the plan code."""
    return F.substring(plan, 3, 2)


def plan_ending(plan: Column) -> Column:
    """Return the last two characters of the plan code."""
    return F.substring(plan, -2, 2)


def is_base(plan: Column) -> Column:
    """Return whether the component is all or part of the policy's base cover."""
    return plan_kind(plan).isin(*BASE_KINDS)


def is_life_cover(plan: Column) -> Column:
    """Return whether the component is base cover other than savings."""
    return plan_kind(plan).isin(*LIFE_COVER_KINDS)


def is_topup(plan: Column) -> Column:
    """Return whether the component is a top-up, a one-off payment into the fund."""
    return plan.endswith(TOPUP_KIND)


def is_hospital_rider(plan: Column) -> Column:
    """Return whether the component is a hospital rider."""
    return plan.startswith(HOSPITAL_FAMILY)


def is_illness_rider(plan: Column) -> Column:
    """Return whether the component is a critical illness rider."""
    return plan.startswith(ILLNESS_FAMILY)


def is_protection_component(plan: Column) -> Column:
    """Return whether this is the protection part of a split base, into which savings is merged."""
    return plan == PROTECTION_PLAN


def is_savings_component(plan: Column) -> Column:
    """Return whether this is the savings part of a split base, which is merged into protection."""
    return plan == SAVINGS_PLAN


def has_own_model_point(plan: Column) -> Column:
    """Return whether the component becomes a model point. Savings and null plans do not."""
    return plan != SAVINGS_PLAN


def component_label(plan: Column) -> Column:
    """Return the component's reporting label, or null for an unmapped kind."""
    return map_values(plan_ending(plan), COMPONENT_LABELS)


def sex_code(sex: Column) -> Column:
    """Encode sex as 0 for male, 1 for female, and null otherwise."""
    return map_values(sex, SEX_CODES)
