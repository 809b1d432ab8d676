"""Model the charged cost of insurance as a function of age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions.codes import SEX_CODES
from pointmill.functions.columns import alias_columns, row_count


def fit_cost_curves(inforce: DataFrame) -> DataFrame:
    """Regress log cost per unit sum assured on attained age by least squares, per plan and sex.

    Only lives without a health loading are used. The fit is null for groups with a single age.
    """
    age = F.col("att_age")
    log_rate = F.expr("ln(double(ure_coi) / double(cur_sa))")
    slope = F.when(F.min(age) < F.max(age), F.regr_slope(log_rate, age))
    rate_at_40 = F.exp(F.avg(log_rate) + slope * (40 - F.avg(age)))
    return (
        inforce.filter("plan IS NOT NULL AND att_age IS NOT NULL")
        .filter("sub_risk = 0 AND ure_coi > 0 AND cur_sa > 0")
        .filter(F.col("sex").isin(*SEX_CODES))
        .groupBy("plan", "sex")
        .agg(*alias_columns(row_count=row_count(), slope=slope, rate_at_40=rate_at_40))
    )
