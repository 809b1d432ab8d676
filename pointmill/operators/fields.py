"""Shared expressions that apply product rules to extract columns consistently across jobs."""

from functools import cache, cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col

from pointmill.functions import ages, amounts, codes, dates, products
from pointmill.settings import STANDARD_BASIS, Basis


class DerivedFields:
    """Derived columns for normalised components under one basis. Get an instance from `fields`."""

    def __init__(self, basis: Basis) -> None:
        self.basis = basis

    @cached_property
    def sex(self) -> Column:
        """Sex code used by the projection system."""
        return codes.sex_code(col("sex"))

    @cached_property
    def entry_year(self) -> Column:
        """Year in which cover started."""
        return dates.year_of(col("doi"))

    @cached_property
    def entry_month(self) -> Column:
        """Month in which cover started."""
        return dates.month_of(col("doi"))

    @cached_property
    def entry_day(self) -> Column:
        """Day of the month on which cover started."""
        return dates.day_of(col("doi"))

    @cached_property
    def has_real_entry_date(self) -> Column:
        """Whether the cover start date is a valid calendar date."""
        return dates.is_real_date(col("doi"))

    @cached_property
    def age_at_entry(self) -> Column:
        """Age at the start of cover, using the basis's age rule."""
        return ages.age_at_entry(col("doi"), col("dob1"), self.basis.age_rule)

    @cached_property
    def init_sa(self) -> Column:
        """Initial sum assured, with the rounding setting applied."""
        return amounts.round_sum_assured(col("init_sa"), self.basis.rounding)

    @cached_property
    def cur_sa(self) -> Column:
        """Current sum assured, with the rounding setting applied."""
        return amounts.round_sum_assured(col("cur_sa"), self.basis.rounding)

    @cached_property
    def op(self) -> Column:
        """Ordinary premium per payment, with the rounding setting applied."""
        return amounts.ordinary_premium(col("op"), self.basis.rounding)

    @cached_property
    def payment(self) -> Column:
        """Sum of the ordinary, extra-health and extra-occupation premiums per payment."""
        return self.op + col("ehp") + col("eop")

    @cached_property
    def prem_freq(self) -> Column:
        """Number of premium payments per year."""
        return amounts.premium_frequency(col("mode"), col("plan"))

    @cached_property
    def annual_prem(self) -> Column:
        """Total annualised premium."""
        return amounts.annualise(self.payment, self.prem_freq)

    @cached_property
    def annual_prem_parts(self) -> dict[str, Column]:
        """Annualised ordinary, extra-health and extra-occupation premiums."""
        return {
            "annual_prem_b": amounts.annualise(self.op, self.prem_freq),
            "annual_prem_xh": amounts.annualise(col("ehp"), self.prem_freq),
            "annual_prem_xo": amounts.annualise(col("eop"), self.prem_freq),
        }

    @cached_property
    def measures(self) -> dict[str, Column]:
        """Amounts that a component contributes to its model point."""
        return {
            **self.annual_prem_parts,
            "annual_prem": self.annual_prem,
            "sum_assured": self.cur_sa,
            "val_units": amounts.fund_value(col("ure_tt_uv")),
            "init_sa": self.init_sa,
            "no_unit": col("ure_tt_unt"),
        }

    @cached_property
    def filename(self) -> Column:
        """Product model name. Requires a prior join to the model lookup."""
        return products.model_name(
            col("doi"), col("prod_name"), col("prod_name_repriced")
        )

    @cached_property
    def alloc_pc(self) -> Column:
        """Percentage of premium allocated to units. Requires a prior join to the model lookup."""
        return products.allocation_pc(
            self.filename, self.annual_prem, self.basis.alloc_level
        )

    @cached_property
    def terms(self) -> dict[str, Column]:
        """Policy and premium terms in years. Requires the model lookup columns and `age_at_entry`.

        If the lookup has no end age, the policy term falls back to the component's term and the
        premium term to the lookup's. The extract's premium term is never used.
        """
        age = col("age_at_entry")
        prm_term = col("prm_term")
        return {
            "pol_term_y": ages.term_in_years(
                col("pol_term"), col("pol_trm_age_ind"), age, otherwise=col("term")
            ),
            "prem_paybl_y": ages.term_in_years(
                prm_term, col("prm_trm_age_ind"), age, otherwise=prm_term
            ),
        }


_cached_fields = cache(DerivedFields)


def fields(basis: Basis = STANDARD_BASIS) -> DerivedFields:
    """Return the derived fields for `basis`, cached because each Column operation calls the JVM."""
    return _cached_fields(basis)
