"""Policy amendments. Each upserts all rows of a policy (kind U) or deletes the policy (kind D).

Only a policy's highest `amend_no` applies, and redelivered rows are deduplicated. Processing is
therefore idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions.codes import IN_FORCE, normal_spelling
from pointmill.functions.columns import alias_columns, sum_or_zero
from pointmill.operators.skew import (
    filter_by_policies,
    broadcast_or_skew_join,
    skew_join,
)
from pointmill.schemas import COMPONENTS_SCHEMA, LONG, columns, concat_schemas

IS_UPDATE = "change_kind = 'U'"
IS_DELETE = "change_kind = 'D'"

AMENDED_COMPONENTS_SCHEMA = concat_schemas(COMPONENTS_SCHEMA, columns(amend_no=LONG))


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the deduplicated rows with the highest `amend_no` for each policy."""
    return _select_amendment_rows(
        amendments, amendments.groupBy("polno").agg(F.max("amend_no").alias("highest"))
    )


def get_changed_amendments(amendments: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest amendments across both inputs, for policies that differ from `existing`.

    `existing` only needs to contain the policies present in `amendments`.
    """
    new_rows = amendments.distinct().join(existing, "row_id", "left_anti")
    flagged = new_rows.withColumn("unseen_no", F.col("amend_no"))
    combined = flagged.unionByName(existing, allowMissingColumns=True)
    changed_policies = (
        combined.groupBy("polno")
        .agg(
            *alias_columns(highest=F.max("amend_no"), highest_unseen=F.max("unseen_no"))
        )
        .filter("highest_unseen = highest")
    )
    return _select_amendment_rows(
        combined.selectExpr(*amendments.columns), changed_policies
    )


def _select_amendment_rows(
    amendments: DataFrame, latest_versions: DataFrame
) -> DataFrame:
    latest = skew_join(amendments, latest_versions, "inner").filter(
        "amend_no = highest"
    )
    return latest.selectExpr(*amendments.columns).distinct()


def get_upserted_components(latest_amendments: DataFrame) -> DataFrame:
    """Return the components upserted by the latest amendments, with their `amend_no`."""
    return latest_amendments.filter(IS_UPDATE).selectExpr(
        *AMENDED_COMPONENTS_SCHEMA.names
    )


def apply_amendments(extract: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply policy upserts and deletes to the raw extract. Strings are not normalised."""
    unchanged = broadcast_or_skew_join(
        extract, amendments.select("polno").distinct(), "left_anti"
    )
    upserted = get_upserted_components(get_latest_amendments(amendments))
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def policy_states(latest_amendments: DataFrame) -> DataFrame:
    """Return each amended policy's deletion flag, component counts and in-force sum assured."""
    is_update = F.expr(IS_UPDATE)
    is_inforce = is_update & (normal_spelling(F.col("ppstat")) == IN_FORCE)
    aggregates = alias_columns(
        is_deleted=F.bool_or(F.expr(IS_DELETE)),
        component_count=F.count_if(is_update),
        inforce_count=F.count_if(is_inforce),
        cur_sa=sum_or_zero(F.when(is_inforce, F.col("cur_sa"))),
    )
    return latest_amendments.groupBy("polno", "amend_no").agg(*aggregates)


def compare_point_counts(
    policies: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count the model points in `before` and `after` for each policy in `policies`."""

    def tag_rows(
        df: DataFrame, is_listed: bool, in_before: int, in_after: int
    ) -> DataFrame:
        return df.selectExpr(
            "polno",
            f"{is_listed} AS listed",
            f"{in_before} AS before",
            f"{in_after} AS after",
        )

    counts = alias_columns(points_before=F.sum("before"), points_after=F.sum("after"))
    return (
        tag_rows(policies, True, 0, 0)
        .union(tag_rows(filter_by_policies(before, policies), False, 1, 0))
        .union(tag_rows(after, False, 0, 1))
        .groupBy("polno")
        .agg(*counts, F.bool_or("listed").alias("listed"))
        .filter("listed")
        .drop("listed")
    )
