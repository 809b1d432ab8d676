"""Audit the manually maintained lookups for missing, unused or duplicate keys and join fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointmill.functions import codes
from pointmill.functions.columns import (
    first_matching_label,
    alias_columns,
    count_distinct_policies,
    row_count,
)
from pointmill.operators.commission import pair_count
from pointmill.operators.components import filter_model_point_components
from pointmill.operators.lookups import (
    MODEL_KEY,
    Lookups,
    rename_model_join_keys,
    with_distributor,
    with_lookups,
)

KEY_COLUMNS = ["lookup_name", "partner", "packcode", "plan", "dist", "lookup_rows"]

# Unpivot to one row per lookup, with the component's join key and match count. The count is null
# if the partner was already counted, and for downstream lookups if the partner is unknown.
MATCHES_BY_LOOKUP = """stack(3,
    'distributors',   IF(is_repeat, NULL, nvl(partner_rows, 0)),   partner, NULL,     NULL, NULL,
    'channels',       nvl2(dist_rows, nvl(channel_rows, 0), NULL), NULL,    NULL,     NULL, dist,
    'product_models', nvl2(dist_rows, nvl(model_rows, 0), NULL),   NULL,    packcode, plan, dist
) AS (lookup_name, lookup_rows, partner, packcode, plan, dist)"""


def _with_match_counts(inforce: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per component and distinct distributor, with each lookup's match count.

    A count is null if nothing matches. `is_repeat` flags all but one of a component's rows.
    """
    partner_window = Window.partitionBy("partner")
    lookup_counts = Lookups(
        lookups.distributors.groupBy("partner", "dist")
        .agg(row_count().alias("dist_rows"))
        .withColumn("partner_rows", F.sum("dist_rows").over(partner_window))
        .withColumn(
            "is_repeat", F.row_number().over(partner_window.orderBy("dist")) > 1
        ),
        lookups.channels.groupBy("dist").agg(row_count().alias("channel_rows")),
        rename_model_join_keys(lookups.product_models)
        .groupBy(MODEL_KEY)
        .agg(row_count().alias("model_rows")),
    )
    return with_lookups(inforce, lookup_counts)


def _count_business_by_key(match_counts: DataFrame, condition: str) -> DataFrame:
    """Count components and policies per lookup key whose `lookup_rows` satisfies `condition`."""
    return (
        match_counts.selectExpr("polno", MATCHES_BY_LOOKUP)
        .filter(condition)
        .groupBy(KEY_COLUMNS)
        .agg(
            *alias_columns(
                component_count=row_count(), policy_count=count_distinct_policies()
            )
        )
    )


def find_missing_keys(inforce: DataFrame, lookups: Lookups) -> DataFrame:
    """Find keys missing from each lookup, with counts of the affected components and policies.

    Savings components need no lookup entry of their own. A component with an unknown partner is
    reported for the distributor lookup only.
    """
    match_counts = _with_match_counts(filter_model_point_components(inforce), lookups)
    return _count_business_by_key(match_counts, "lookup_rows = 0").drop("lookup_rows")


def find_duplicate_keys(inforce: DataFrame, lookups: Lookups) -> DataFrame:
    """Find duplicate keys in each lookup, with counts of the affected components and policies.

    Unused duplicate keys are reported with counts of 0. Keys containing a null can never match
    and are excluded.
    """

    def find_duplicates(
        name: str, lookup: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        counts = alias_columns(lookup_name=F.lit(name), lookup_rows=row_count())
        return (
            lookup.dropna(subset=join_keys)
            .groupBy(join_keys)
            .agg(*counts)
            .filter("lookup_rows > 1")
        )

    match_counts = _with_match_counts(inforce.filter("plan IS NOT NULL"), lookups)
    duplicates = _count_business_by_key(match_counts, "lookup_rows > 1")
    for lookup_duplicates in (
        find_duplicates("distributors", lookups.distributors, ["partner"]),
        find_duplicates("channels", lookups.channels, ["dist"]),
        find_duplicates(
            "product_models", rename_model_join_keys(lookups.product_models), MODEL_KEY
        ),
    ):
        duplicates = duplicates.unionByName(lookup_duplicates, allowMissingColumns=True)
    counts = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("component_count", "policy_count")
    )
    return duplicates.groupBy(KEY_COLUMNS).agg(*counts)


def audit_model_usage(
    inforce: DataFrame, distributors: DataFrame, product_models: DataFrame
) -> DataFrame:
    """Report row, distinct row and matching component counts, and a status, per model lookup key."""
    usage_counts = (
        with_distributor(inforce, distributors.select("partner", "dist").distinct())
        .groupBy(MODEL_KEY)
        .agg(row_count().alias("component_count"))
    )
    models = rename_model_join_keys(product_models)
    status = first_matching_label(
        {
            "conflicting": F.col("variants") > 1,
            "repeated": F.col("lookup_rows") > 1,
            "unused": F.col("component_count") == 0,
        },
        otherwise="ok",
    )
    return (
        models.groupBy(MODEL_KEY)
        .agg(
            *alias_columns(
                lookup_rows=row_count(),
                variants=F.count_distinct(F.struct(models["*"])),
            )
        )
        .join(usage_counts, MODEL_KEY, "left")
        .fillna({"component_count": 0})
        .withColumn("verdict", status)
        .withColumnRenamed("plan", "product")
    )


def find_join_fanout(inforce: DataFrame, lookups: Lookups) -> DataFrame:
    """Find policies that would produce more model points than they have components to value.

    Point counts are calculated from match counts without materialising the points, so this is safe
    to run even when the model-point table would be too large to write.
    """
    plan = F.col("plan")
    is_first_row = F.expr("is_repeat IS NOT TRUE")
    fanout = F.expr(
        "coalesce(dist_rows, 1) * coalesce(channel_rows, 1) * coalesce(model_rows, 1)"
    )
    has_own_point = codes.has_own_model_point(plan)
    is_protection = codes.is_protection_component(plan)
    is_savings = codes.is_savings_component(plan)
    aggregations = alias_columns(
        component_count=F.count_if(is_first_row & has_own_point),
        savings_count=F.count_if(is_first_row & is_savings),
        pair_count=pair_count(is_first_row),
        plain=F.sum(F.when(has_own_point & ~is_protection, fanout).otherwise(0)),
        protection=F.sum(F.when(is_protection, fanout).otherwise(0)),
        savings=F.sum(F.when(is_savings, fanout).otherwise(0)),
    )
    return (
        _with_match_counts(inforce, lookups)
        .groupBy("polno")
        .agg(*aggregations)
        .withColumn("labels", F.expr("greatest(pair_count, 1)"))
        .selectExpr(
            "polno",
            "component_count",
            "labels * (plain + protection * greatest(labels * savings, 1)) AS point_count",
            "pair_count",
            "savings_count",
        )
        .filter("point_count > component_count")
    )
