"""The insurer's book of business at a month end: input tables read with their declared schemas."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmill.operators.components import filter_inforce, normalise
from pointmill.operators.lookups import Lookups
from pointmill.operators.model_points import build_model_points
from pointmill.operators.months import get_distinct_months
from pointmill.operators.policy_facts import PolicyFacts
from pointmill.schemas import COMPONENTS_SCHEMA, INPUT_SCHEMAS
from pointmill.settings import DEFAULTS, RunSettings
from pointmill.sources.folders import Folder
from pointmill.sources.inputs import open_inputs
from pointmill.sources.tables import MonthlyTable

# By default, a file stream ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"


class Book:
    """The input tables in `data_dir`, either a folder of Parquet tables or `catalog:DATABASE`.

    `policy_components` holds the valuation month. If the settings specify another month, that
    month's snapshot is used instead, so a batch job can run against any month.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULTS
    ):
        self.spark = spark
        self.inputs = open_inputs(spark, data_dir)
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema, without normalising strings.

        Numeric columns stored in a different numeric type are cast. Raises `ValueError` if a
        declared column is missing, as it would otherwise be read as nulls.
        """
        return _cast_to_schema(self.inputs.read(name), name)

    def table_as_stored(self, name: str) -> DataFrame:
        """Read an input table with its stored schema, including undeclared columns."""
        df = self.inputs.read_as_stored(name)
        return df.toDF(*map(str.lower, df.columns))

    def require_current(self) -> None:
        """Raise `ValueError` unless the run is for the valuation month, where the feeds start."""
        if not self.is_current:
            raise ValueError(
                f"the current feed does not belong to the month {self.month}"
            )

    def stream(self, name: str) -> DataFrame:
        """Stream an input table's existing and new files, with the same schema as `table`."""
        self.require_current()
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.settings.files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return _cast_to_schema(self.inputs.stream(name, reader), name)

    @cached_property
    def valuation_date(self) -> date:
        """The month-end valuation date. Raises `ValueError` unless there is exactly one."""
        dates = [row.end_date_e for row in self.table("valuation_date").take(2)]
        if len(dates) != 1 or dates[0] is None:
            raise ValueError(
                f"valuation_date must hold exactly one date, but starts with {dates}"
            )
        return dates[0]

    @property
    def _valuation_month(self) -> int:
        return self.valuation_date.year * 100 + self.valuation_date.month

    @property
    def month(self) -> int:
        """The run month, as YYYYMM."""
        return self.settings.month or self._valuation_month

    @property
    def is_current(self) -> bool:
        """Whether the run is for the month of the valuation date."""
        return (
            self.settings.month is None or self.settings.month == self._valuation_month
        )

    @property
    def year(self) -> int:
        """The run year; business that started in this year counts as new business."""
        return self.month // 100

    @property
    def label(self) -> str:
        """The run month and basis, formatted for use in a file name."""
        return f"{self.month}-{self.settings.basis.label}"

    @cached_property
    def snapshots(self) -> DataFrame:
        """The raw archived extracts, including `val_month`."""
        if self.settings.archive_dir is None:
            return self.table("prior_components")
        archive = MonthlyTable(
            Folder(self.spark, self.settings.archive_dir), COMPONENTS_SCHEMA
        )
        if not archive.exists():
            raise FileNotFoundError(
                f"there is no archive in {self.settings.archive_dir}"
            )
        return archive.read()

    @cached_property
    def extract(self) -> DataFrame:
        """The raw components for the run month."""
        if self.is_current:
            return self.table("policy_components")
        snapshot = self.snapshots.filter(F.col("val_month") == self.month).drop(
            "val_month"
        )
        if snapshot.isEmpty():
            raise ValueError(f"there is no extract for month {self.month}")
        return snapshot

    @cached_property
    def prior_extracts(self) -> DataFrame:
        """The raw snapshots that precede `extract`."""
        if self.settings.month is None and self.settings.archive_dir is None:
            return self.snapshots
        return self._before_month

    @cached_property
    def _before_month(self) -> DataFrame:
        return self.snapshots.filter(F.col("val_month") < self.month)

    @cached_property
    def history(self) -> DataFrame:
        """The raw components for the run month and all earlier months, including `val_month`."""
        current = self.extract.withColumn("val_month", F.lit(self.month))
        return self._before_month.unionByName(current)

    @cached_property
    def months(self) -> list[int]:
        """The months in `history`, ascending. Includes the run month even if it has no rows."""
        return [*get_distinct_months(self._before_month), self.month]

    @cached_property
    def components(self) -> DataFrame:
        """The run month's normalised components, regardless of status."""
        return normalise(self.extract)

    @cached_property
    def inforce(self) -> DataFrame:
        """The run month's normalised in-force components."""
        return filter_inforce(self.extract)

    @cached_property
    def distributors(self) -> DataFrame:
        """Distributor code by partner."""
        return normalise(self.table("distributors"))

    @cached_property
    def channels(self) -> DataFrame:
        """Channel code by distributor."""
        return normalise(self.table("channels"))

    @cached_property
    def product_models(self) -> DataFrame:
        """Model names and terms by package, plan and distributor."""
        return normalise(self.table("product_models"))

    @property
    def lookups(self) -> Lookups:
        """The distributor, channel and product model lookup tables."""
        return Lookups(self.distributors, self.channels, self.product_models)

    @property
    def lookups_in_full(self) -> Lookups:
        """The lookup tables, including any undeclared columns in `product_models`."""
        models = normalise(self.table_as_stored("product_models"))
        return Lookups(self.distributors, self.channels, models)

    @cached_property
    def policy_facts(self) -> PolicyFacts:
        """Policy-level facts shared by every model point build for the run month."""
        return PolicyFacts(self.inforce)

    def model_points(self, **overrides) -> DataFrame:
        """Build the month's model points on the run's basis, with optional basis overrides."""
        basis = replace(self.settings.basis, **overrides)
        return build_model_points(
            self.inforce, self.lookups, self.year, basis, self.policy_facts
        )


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in INPUT_SCHEMAS[name]
        if df.schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df
