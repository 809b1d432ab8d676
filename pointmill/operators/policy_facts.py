"""Policy-level aggregates, computed in one column-pruned scan of the components.

Components are aggregated by policy and commission role, and the result is materialised. Base sums
assured, commission labels and each policy's exact output row count are all derived from it. None
of them depends on the run's basis.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmill.functions.codes import (
    is_base,
    is_protection_component,
    is_savings_component,
)
from pointmill.functions.columns import alias_columns, row_count, total
from pointmill.operators import commission
from pointmill.operators.lanes import JoinKeyStats, collect_hot_keys, salted_join
from pointmill.operators.skew import repeat_rows
from pointmill.workspace import materialise

# Protection components are paired with their policy's savings, so they get a separate join key.
PART_KEY = ["polno", "is_protection"]

# Each component is repeated per commission pair, including the savings merged into protection.
_KEY_STATS_BY_PART = """stack(2,
    (polno, false), components - protection - savings, 1L, repeats,
    (polno, true), protection, greatest(savings, 1), IF(savings > 0, repeats * repeats, repeats)
) AS (key, left_rows, right_rows, repeats)"""


class PolicyFacts:
    """Policy-level aggregates of in-force components. The input must contain complete policies."""

    def __init__(self, inforce: DataFrame) -> None:
        plan = F.col("plan")
        role_aggs = alias_columns(
            count=row_count(),
            protection=F.count_if(is_protection_component(plan)),
            savings=F.count_if(is_savings_component(plan)),
            base_sa=F.sum(F.when(is_base(plan), F.col("init_sa"))),
        )
        self._by_role = materialise(
            inforce.groupBy("polno", *commission.roles()).agg(*role_aggs)
        )
        policy_aggs = alias_columns(
            components=F.sum("count"),
            protection=F.sum("protection"),
            savings=F.sum("savings"),
            base_sa=total("base_sa"),
            repeats=F.greatest(commission.pair_count_by_role(), F.lit(1)).cast(
                "double"
            ),
        )
        self._totals = self._by_role.groupBy("polno").agg(*policy_aggs)

    @cached_property
    def policy_loads(self) -> list[JoinKeyStats]:
        """Hot policy keys, by row count after repeating each component per commission pair."""
        stats_exprs = (
            "struct(polno) AS key",
            "components AS left_rows",
            "1 AS right_rows",
            "repeats",
        )
        return collect_hot_keys(self._totals.selectExpr(*stats_exprs))

    @cached_property
    def part_loads(self) -> list[JoinKeyStats]:
        """Hot `PART_KEY` values, by the number of model points they produce."""
        return collect_hot_keys(self._totals.selectExpr(_KEY_STATS_BY_PART))

    def package_counts(self, hot_keys: Sequence[JoinKeyStats]) -> DataFrame:
        """Count commission packages, sizing large policies from `policy_loads` or `part_loads`."""
        sorted_stats = sorted(hot_keys, key=lambda stats: stats.left_rows)
        policy_sizes = {stats.key[0]: stats.left_rows for stats in sorted_stats}
        return commission.count_packages_by_role(self._by_role, policy_sizes)

    @cached_property
    def by_part(self) -> DataFrame:
        """`base_sa` and the `package_counts` columns for each `PART_KEY` and commission label."""
        parts_expr = "explode(IF(protection > 0, array(false, true), array(false))) AS is_protection"
        return (
            self._totals.select("polno", "base_sa", "protection")
            .join(self.package_counts(self.part_loads), "polno", "left")
            .selectExpr("* EXCEPT (protection)", parts_expr)
        )


def relabel_packages(inforce: DataFrame) -> DataFrame:
    """Return each component with its `package_code`, once per commission pair of its policy.

    Components of a policy with no pairs appear once.
    """
    facts = PolicyFacts(inforce)
    output_cols = ["polno", "plan", "packcode"]
    # The extra columns distinguish the members of a master policy so that salting spreads them.
    members = inforce.select(*output_cols, "dob1", "doi", "op")
    labels = facts.package_counts(facts.policy_loads)
    repeats = F.expr("coalesce(pairs, 1)")
    labelled = salted_join(
        members, labels, ["polno"], "left", facts.policy_loads, repeats
    )
    package_code = commission.package_code().alias("package_code")
    return repeat_rows(labelled.select(*output_cols, package_code, "copies"), "copies")
