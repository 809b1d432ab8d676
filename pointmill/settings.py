"""User-configurable run settings. Product rules are defined in `pointmill.functions`."""

from dataclasses import dataclass
from enum import Enum


class AgeRule(Enum):
    """Rule for calculating age nearest birthday at entry; see `pointmill.functions.ages`."""

    LEGACY = "legacy"
    CORRECTED = "corrected"


@dataclass(frozen=True)
class Basis:
    """Options that affect calculated values.

    Attributes:
        rounding: Round sums assured to whole amounts and floor the ordinary premium, as the
            legacy system does, so that the two can be compared exactly.
        alloc_level: Minimum annual premium for the higher unit allocation rate.
        age_rule: Rule for calculating the age at entry.
    """

    rounding: bool = True
    alloc_level: int = 500_000
    age_rule: AgeRule = AgeRule.LEGACY

    @property
    def label(self) -> str:
        """The options as a filename-safe string."""
        rounding = "rounded" if self.rounding else "unrounded"
        return f"{rounding}-{self.alloc_level}-{self.age_rule.value}"


STANDARD_BASIS = Basis()


@dataclass(frozen=True)
class RunSettings:
    """Settings that every job accepts.

    Attributes:
        month: Month to process, as YYYYMM. Defaults to the month of the valuation date.
        basis: Calculation options.
        output_dir: Directory for output tables. Defaults to a new folder under
            `spark.checkpoint.dir`; set it to keep results or to resume an interrupted job.
        archive_dir: Archive of monthly snapshots to use in place of `prior_components`.
        files_per_batch: Maximum number of files per streaming micro-batch.
    """

    month: int | None = None
    basis: Basis = STANDARD_BASIS
    output_dir: str | None = None
    archive_dir: str | None = None
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        if self.month is not None:
            year, month = divmod(self.month, 100)
            if not (1000 <= year <= 9999 and 1 <= month <= 12):
                raise ValueError(f"month must be given as YYYYMM, not {self.month}")
        if self.files_per_batch < 1:
            raise ValueError("files_per_batch must be at least 1")


DEFAULTS = RunSettings()
