"""Tests for reading job inputs from a catalog database and registering results as tables."""

import uuid

import pytest

from pointmill.cli import main
from pointmill.plans import month_end
from pointmill.schemas import COMPONENTS_SCHEMA, INPUT_SCHEMAS
from pointmill.sources.book import Book
from pointmill.sources.folders import Folder
from pointmill.sources.results import register_results, write_result
from pointmill.streaming import jobs
from tests.compare import assert_meets_specification, assert_same_rows


@pytest.fixture
def new_database(spark, tmp_path):
    def create_database():
        name = f"book_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
        return name

    return create_database


@pytest.fixture
def catalogued_book(spark, new_database, small_book):
    database = new_database()
    for name in INPUT_SCHEMAS:
        spark.read.parquet(f"{small_book}/{name}.parquet").write.saveAsTable(
            f"{database}.{name}"
        )
    return f"catalog:{database}"


def test_month_end_reads_one_database_and_registers_results_in_another(
    spark, catalogued_book, new_database, small_book, tmp_path
):
    results_db = new_database()
    output_dir = str(tmp_path / "output")
    main(
        [
            "month_end_run",
            "--data",
            catalogued_book,
            "--output",
            output_dir,
            "--register-in",
            results_db,
        ]
    )
    registered_tables = {
        table.name
        for table in spark.catalog.listTables(results_db)
        if not table.isTemporary
    }
    assert registered_tables == set(month_end.RESULT_SCHEMAS)
    model_points_df = spark.table(f"{results_db}.inforce")
    assert_meets_specification(
        model_points_df, month_end.model_points_inforce, small_book
    )


def test_streaming_job_reads_catalog_table(spark, catalogued_book, small_book):
    job = jobs.stream_null_precheck
    assert_meets_specification(job(spark, catalogued_book), job, small_book)


def test_view_is_conformed_to_declared_schema_or_rejected(
    spark, new_database, small_book
):
    database = new_database()
    book = Book(spark, f"catalog:{database}")
    with pytest.raises(FileNotFoundError, match="no table policy_components"):
        book.table("policy_components")

    def create_view(select_list):
        view = f"{database}.policy_components"
        path = f"{small_book}/policy_components.parquet"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM parquet.`{path}`"
        )

    create_view("'x' AS remark, decimal(doi) AS DOI, * EXCEPT (doi)")
    assert book.extract.columns == COMPONENTS_SCHEMA.names
    assert_same_rows(book.extract, Book(spark, small_book).extract)
    create_view("* EXCEPT (cur_sa)")
    with pytest.raises(ValueError, match="lacks the columns cur_sa"):
        book.table("policy_components")


def test_registration_rejects_table_name_used_by_another_result(
    spark, new_database, tmp_path
):
    database = new_database()
    output_root = Folder(spark, tmp_path)
    for num_rows, subdir in enumerate(["first", "second"], 1):
        write_result(spark.range(num_rows), output_root / subdir, "report")
    for _ in range(2):
        register_results(output_root / "first", ["report"], database)
    with pytest.raises(FileExistsError, match="report"):
        register_results(output_root / "second", ["report"], database)
    assert spark.table(f"{database}.report").count() == 1


def test_unknown_database_fails_fast(spark, small_book, tmp_path, capsys):
    output_dir = tmp_path / "output"
    with pytest.raises(SystemExit):
        main(
            [
                "month_end_run",
                "--data",
                small_book,
                "--output",
                str(output_dir),
                "--register-in",
                "x",
            ]
        )
    assert "no database x" in capsys.readouterr().err and not output_dir.exists()
