"""Ceded and retained cover by component, by month and under alternative retention limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions import reinsurance as treaty
from pointmill.functions.codes import LIFE_PLAN
from pointmill.functions.columns import alias_columns, row_count, total
from pointmill.operators.components import filter_model_point_components
from pointmill.operators.fields import fields
from pointmill.operators.ordering import with_running_totals, top_n_per_group
from pointmill.settings import STANDARD_BASIS, Basis

LARGEST_RISKS_PER_PARTNER = 20
CESSION_TARGETS_PC = (5, 10, 20, 30, 40, 50)


def compute_reinsured_shares(
    inforce: DataFrame, basis: Basis = STANDARD_BASIS
) -> DataFrame:
    """Return each valued component's reinsurance flag and reinsured percentage of cover."""
    plan, cover = F.col("plan"), fields(basis).cur_sa
    share_cols = alias_columns(
        product=plan,
        cur_sa=cover,
        re_ind=treaty.reinsured_flag(plan, cover),
        rpr_reass_pc=treaty.reinsured_pc(plan, cover),
    )
    return filter_model_point_components(inforce).select("polno", *share_cols)


def _compute_cover_at_risk(inforce: DataFrame, basis: Basis) -> DataFrame:
    """Return the components with positive cover, adding `gross` and `retained` amounts."""
    covered = inforce.withColumn("gross", fields(basis).cur_sa).filter("gross > 0")
    return covered.withColumn(
        "retained", treaty.retained_cover(F.col("plan"), F.col("gross"))
    )


def compute_cessions(
    inforce_by_month: DataFrame, basis: Basis = STANDARD_BASIS
) -> DataFrame:
    """Aggregate gross, ceded and retained treaty cover by month, plan and entry year."""
    aggs = alias_columns(
        component_count=row_count(),
        reinsured_count=F.expr("count_if(retained < gross)"),
        gross_sa=total("gross"),
        ceded_sa=total("gross") - total("retained"),
        retained_sa=total("retained"),
    )
    return (
        _compute_cover_at_risk(
            inforce_by_month.filter(treaty.is_under_treaty(F.col("plan"))), basis
        )
        .groupBy("val_month", "plan", fields(basis).entry_year.alias("entry_year"))
        .agg(*aggs)
    )


def largest_risks(
    inforce: DataFrame,
    basis: Basis = STANDARD_BASIS,
    top_n: int = LARGEST_RISKS_PER_PARTNER,
) -> DataFrame:
    """Return each partner's top policies by retained cover; ties go to the lower policy number."""
    policies = (
        _compute_cover_at_risk(inforce, basis)
        .groupBy("partner", "polno")
        .agg(*alias_columns(gross_sa=total("gross"), retained_sa=total("retained")))
    )
    order_by = [F.desc("retained_sa"), "polno"]
    ranked = top_n_per_group(policies, ["partner"], order_by, top_n, "risk_rank")
    return ranked.select("partner", "risk_rank", "polno", "gross_sa", "retained_sa")


def compute_retention_limits(
    inforce: DataFrame, targets_pc: Sequence[int] = CESSION_TARGETS_PC
) -> DataFrame:
    """Find the lowest integer retention that cedes at most each target percentage of life cover.

    Between consecutive sums assured, the ceded total decreases linearly with the retention. A
    running total over the distinct sums locates the interval where a target is met, and exact
    division gives the retention, avoiding a search over the components.
    """
    sums_assured = (
        _compute_cover_at_risk(
            inforce.filter(F.col("plan") == LIFE_PLAN), STANDARD_BASIS
        )
        .groupBy("plan", F.expr("CAST(gross AS DECIMAL(18, 0)) AS sa"))
        .agg(row_count().alias("n"))
        .selectExpr("*", "-sa AS from_top", "sa * n AS cover")
    )
    target_intervals = (
        with_running_totals(
            sums_assured, "plan", "from_top", running=["n", "cover"], overall=["cover"]
        )
        .withColumn("target_pc", F.explode(F.lit(list(targets_pc))))
        # Total to retain across this and larger sums assured, scaled by 100 to stay an integer.
        .withColumn(
            "to_retain", F.expr("100 * cover_so_far - target_pc * cover_overall")
        )
        .filter("to_retain <= 100 * sa * n_so_far")
        .groupBy("target_pc")
        .agg(
            F.expr("min(sa) AS sa"),
            F.expr("max(n_so_far - n) AS n_above"),
            *(
                F.max(name).alias(name)
                for name in ("n_so_far", "cover_so_far", "to_retain")
            ),
        )
    )
    rounded_retention = F.expr(
        "greatest((to_retain + 100 * n_so_far - 1) div (100 * n_so_far), 0)"
    )
    return target_intervals.withColumn("retention", rounded_retention).selectExpr(
        "target_pc",
        "retention",
        "(cover_so_far - retention::DECIMAL(18, 0) * n_so_far)::DECIMAL(38, 2) AS ceded_sa",
        "IF(retention = sa, n_above, n_so_far) AS reinsured_count",
    )
