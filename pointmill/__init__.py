"""Month-end model points and data quality checks for unit-linked life insurance, on Spark."""

from pointmill.settings import AgeRule, Basis, RunSettings

__all__ = ["AgeRule", "Basis", "RunSettings"]
