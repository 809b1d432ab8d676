"""Tests for WARC round trips and payloads that look like records. All pages are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pytest

from pointmill.llm import queries, warc
from pointmill.llm.warc_format import ArchiveReader, format_record
from tests.compare import sorted_rows
from tests.llm.corpora import assert_matches_sql, table, with_clashing_columns


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_resource_record(block, gzip_level=None):
    return format_record({"WARC-Type": "resource"}, block, gzip_level)


@pytest.mark.parametrize("gzip_level", [None, 3], ids=["plain", "gzip"])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level):
    at_dedup_threshold = "é" * 500
    below_dedup_threshold = "x" * 999
    nested_records = (make_resource_record(b"decoy") * 2_000).decode()
    rows = [(n, f"http://example.com/{n}", at_dedup_threshold) for n in range(100)]
    rows += [
        rows[0],
        rows[99],
        (None, None, at_dedup_threshold),
        (200, "a b\r\nWARC-Type: x", None),
    ]
    rows += [
        (201, None, ""),
        (202, "u", below_dedup_threshold),
        (203, "u", below_dedup_threshold),
        (203, "u", "other"),
    ]
    rows += [(204, "u", nested_records), (205, "u", "\r\n\r\n" + "long " * 1_000_000)]
    archive_dir = str(tmp_path / "my archive")
    pages_df = with_clashing_columns(make_pages_df(spark, rows))
    files_df = warc.write_warc(pages_df, archive_dir, gzip_level=gzip_level)
    assert sum(file.records for file in files_df.collect()) == len(rows)

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 99)
            if html == at_dedup_threshold and page_id != 99
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    index_df = warc.index_pages(warc.read_warc(spark, archive_dir, split_bytes=100_000))
    expected = [make_expected_row(page_id, html) for page_id, _, html in rows]
    assert sorted(sorted_rows(index_df), key=repr) == sorted(expected, key=repr)
    if gzip_level:
        decompressed = b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.gz")
        )
        assert decompressed.count(at_dedup_threshold.encode()) == 2
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, archive_dir)


def test_records_nested_in_payloads_are_ignored_at_any_split_offset(spark, tmp_path):
    decoys = [
        make_resource_record(b"decoy") * 9,
        make_resource_record(b"decoy", 0) * 9,
        b"WARC/1.1\r\n\x1f\x8b\x08",
    ]
    # This decoy ends where its enclosing record does, so it chains into the next real record.
    decoys.append(b"x" * 400 + make_resource_record(b"decoy")[:-4])
    blocks = [block for i in range(3) for block in (b"true %d" % i, *decoys, b"")]
    for name, level in {"a.warc": None, "b.warc.gz": 0}.items():
        (tmp_path / name).write_bytes(
            b"".join(make_resource_record(block, level) for block in blocks)
        )
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes=311)
    actual = sorted_rows(records_df.select("path", "offset", "payload"))
    assert [payload for _, _, payload in actual] == blocks * 2


def test_reader_parses_long_headers_and_ignores_bare_magic_bytes():
    fields = {"Note": "long " * 5_000 + "\r\n folded"}
    reader = ArchiveReader(
        pa.BufferReader(format_record(fields, b"WARC/1.0\r\n" * 50_000, None))
    )
    offsets = list(reader.magic_offsets(0, reader.size))
    (record,) = filter(None, map(reader.record_at, offsets))
    assert len(offsets) == 50_001 and record.fields["note"].endswith("long  folded")


def test_corruption_is_reported_and_rest_of_file_is_skipped(spark, tmp_path):
    # The corruption is synthetic.
    plain = make_resource_record(b"good")
    gzipped = make_resource_record(b"good", 3)
    (tmp_path / "a.warc").write_bytes(plain + b"garbage" + plain * 4)
    (tmp_path / "b.warc.gz").write_bytes(gzipped + gzipped[:-5])
    (tmp_path / "c.warc").write_bytes(b"")
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes=100)
    actual = [
        row[1:]
        for row in sorted_rows(records_df.select("path", "offset", "record_type"))
    ]
    damaged_rows = [(len(plain), warc.DAMAGED), (len(gzipped), warc.DAMAGED)]
    assert actual == [
        (0, "resource"),
        damaged_rows[0],
        (0, "resource"),
        damaged_rows[1],
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert warc.write_warc(make_pages_df(spark, []), archive_dir).isEmpty()
    assert warc.index_pages(warc.read_warc(spark, archive_dir)).isEmpty()


def test_archived_pages_job_matches_reference_sql(spark, sample_book):
    assert_matches_sql(spark, queries.archived_pages, sample_book)
