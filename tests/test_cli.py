"""Tests for the command-line interface."""

from types import SimpleNamespace

import pytest

from pointmill.catalog import JOBS
from pointmill.cli import main
from pointmill.session import (
    MAX_SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    configure_shuffle_partitions,
)
from tests.books import make_component, write_book


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(f"  {name} " in stdout for name in JOBS)


def test_saved_report_uses_selected_basis_and_is_not_overwritten(
    spark, tmp_path, capsys
):
    book = write_book(
        tmp_path / "book", policy_components=[make_component(1, cur_sa="10.25")]
    )
    args = ["reinsurance_shares", "--data", book, "--output", str(tmp_path / "output")]
    args += ["--no-rounding", "--save-as", "shares"]
    main(args)
    assert "10.25" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "output" / "shares")).count() == 1

    with pytest.raises(SystemExit) as exc_info:
        main(args)
    assert (
        exc_info.value.code == 1
        and "will not overwrite shares" in capsys.readouterr().err
    )


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly():
    def resolve_partitions(input_bytes, **settings):
        conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
        session = SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(defaultParallelism=8)
        )
        configure_shuffle_partitions(session, input_bytes)
        return get_shuffle_partitions(session)

    assert [
        resolve_partitions(0),
        resolve_partitions(2**40),
        resolve_partitions(2**50),
    ] == [8, 16_384, MAX_SHUFFLE_PARTITIONS]
    assert resolve_partitions(2**40, **{"spark.sql.shuffle.partitions": "50"}) == 50
