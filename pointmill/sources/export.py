"""CSV export of model points for the projection system.

points/status=ready/model=NAME/      one partition per model, each file with a header
points/status=set_aside/model=none/  model points with no matching model
manifest/                            model point and policy counts per model
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointmill.operators.reports import count_model_points
from pointmill.sources.folders import Folder
from pointmill.sources.results import publish_results

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Model names are upper case, so these lower-case placeholders cannot collide with one.
MODEL_FOLDER = "IF(filename = '', 'blank', coalesce(filename, 'none'))"
STATUS_FOLDER = "IF(filename IS NULL, 'set_aside', 'ready')"


def read_text(folder: Folder, schema: StructType) -> DataFrame:
    """Read exported CSV files. Unquoted empty fields are null; quoted ones are empty strings."""
    # The default `nullValue` would also turn quoted empty strings into nulls.
    reader = folder.spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="null")
    return reader.schema(schema).csv(folder.path).selectExpr(*schema.names)


def export_model_points(points: DataFrame, output: Folder, name: str) -> DataFrame:
    """Export the model points as a new result called `name` and return its manifest.

    The manifest is computed from `points` rather than the CSV files, which must be read in full.
    This lets Spark prune the scan to the few columns that determine the model name.
    """
    export_df = points.withColumns(
        {"status": F.expr(STATUS_FOLDER), "model": F.expr(MODEL_FOLDER)}
    )
    manifest = count_model_points(points, "filename").drop("new_business_count")

    def write(staging: Folder) -> None:
        # Rebalance so that small models get one file and large ones get evenly sized files.
        writer = export_df.hint("rebalance", "model").write.partitionBy(
            "status", "model"
        )
        writer.options(**CSV_OPTIONS).csv((staging / name / "points").path)
        manifest.write.options(**CSV_OPTIONS).csv((staging / name / "manifest").path)

    publish_results(output, [name], write)
    return read_text(output / name / "manifest", manifest.schema)
