"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, such
as a nested archive, so the reader validates record boundaries first. Tasks emit every candidate
record with its successor's offset. Pointer jumping from the start of each file then finds the
offset of the first real record in each split, and only records reachable from the start of the
file are read.

Tasks open the files through `pyarrow.fs`, so the path must be on a file system that it supports
(a shared mount, HDFS, S3 or GCS).
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointmill.llm.arrays import split_batches
from pointmill.llm.scratch import Store, scratch
from pointmill.llm.warc_format import (
    BLANK_LINE,
    ArchiveReader,
    WarcRecord,
    format_record,
)
from pointmill.sources.folders import Folder
from pointmill.workspace import materialise

PAGE_ID_FIELD = "Page-ID"
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)

# Record type of the sentinel row that marks where an archive is truncated or corrupt.
DAMAGED = "damaged"

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_CANDIDATES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 1 << 22


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    gzip_level: int | None = 3,
) -> DataFrame:
    """Write one record per page to a new folder, and return each file's `path` and `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    integer id is written as the `response` and the rest as `revisit` records. Each record is a
    gzip member unless `gzip_level` is None. Files are written to a temporary path and renamed on
    completion, so a retried task overwrites its own output.

    A null payload or URL is written as empty. A null id is omitted from the header and ranks
    lowest. Ties on id are broken by URL, and fully duplicate rows produce duplicate records. Other
    columns are ignored, and empty input produces an empty folder. Raises `FileExistsError` if the
    folder exists.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.exists():
        raise FileExistsError(f"{folder} already exists")
    output_folder.make()

    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    page_id = F.col(id_col).cast("long")
    url = F.coalesce(F.col(url_col), F.lit(""))
    page = F.struct(page_id.alias("id"), url.alias("url"))
    # Small payloads are never deduplicated. Keying them by page avoids skew.
    is_small = F.octet_length(payload) < min_revisit_bytes
    dedup_key = F.unhex(
        F.when(is_small, F.md5(F.to_json(page))).otherwise(F.sha2(payload, 256))
    )
    keyed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), dedup_key.alias("key")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_partition, output_folder.uri(), date, gzip_level)

    with scratch(pages.sparkSession) as store:
        originals = store(
            keyed_pages.groupBy("key")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        records = keyed_pages.join(originals, "key", "left").select(
            "page", "original", "payload"
        )
        return materialise(
            records.mapInArrow(write_partition, "path string, records long")
        )


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read plain or gzipped archives from a path or glob into a DataFrame with `RECORDS_SCHEMA`.

    `fields` holds all header fields, keyed by lowercase name. `payload` is the raw body for HTTP
    records and the whole content block for others. If a file is truncated or corrupt, one row of
    type `DAMAGED` reports the offset and the rest of the file is skipped. Empty files and folders
    produce no rows.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    with scratch(spark) as store:
        splits = store(files.select("path", F.explode(split_offsets).alias("offset")))
        num_partitions = max(splits.count(), 1)
        candidates = store(
            splits.repartition(num_partitions).mapInArrow(
                partial(_find_candidates, split_bytes),
                from_arrow_schema(_CANDIDATES_SCHEMA),
            )
        )
        start_offsets = materialise(
            _find_split_start_offsets(
                splits.where(F.col("offset") == 0), candidates, store
            )
        )
    read_splits = partial(_read_splits, split_bytes)
    return start_offsets.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORDS_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the `page_id`, full payload size and SHA-1, and type of each response or revisit.

    A revisit takes its size and digest from the response it references, and `refers_to` is that
    response's page id. All three are null if the response is missing from `records`.
    """
    pages = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
    )
    is_revisit = F.col("record_type") == "revisit"
    with scratch(records.sparkSession) as store:
        pages = store(pages)
        responses = pages.where(~is_revisit)
        response_lookup = responses.drop("record_type").withColumnRenamed(
            "page_id", "refers_to"
        )
        revisits = (
            pages.where(is_revisit)
            .select("page_id", "record_type", "response_id")
            .join(
                store(response_lookup.dropDuplicates(["response_id"])),
                "response_id",
                "left",
            )
        )
        page_index = responses.unionByName(revisits, allowMissingColumns=True)
        return materialise(page_index.drop("response_id"))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path string, which is an unescaped URI, to an Arrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    )


@contextmanager
def _open_archive(path: str) -> Iterator[ArchiveReader]:
    file_system, file_path = _resolve_filesystem(path)
    with file_system.open_input_file(file_path) as file:
        yield ArchiveReader(file)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _write_partition(
    folder: str, date: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = _iter_rows(split_batches(batches, "payload"))
    records = (
        format_record(*_build_page_record(date, **row), gzip_level) for row in rows
    )
    if (first_record := next(records, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
    file_system, output_dir = _resolve_filesystem(folder)
    temp_path = f"{output_dir}/.{name}.{uuid.uuid4().hex}"
    record_count = 1
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as file:
        file.write(first_record)
        for record in records:
            file.write(record)
            record_count += 1
    file_system.move(temp_path, f"{output_dir}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [record_count]})


def _build_page_record(
    date: str, page: dict, original: dict | None, payload: bytes
) -> tuple[dict[str, object], bytes]:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def build_record_id(source_page: dict) -> str:
        name = f"{source_page['id']} {source_page['url']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + BLANK_LINE
    if original in (None, page):
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _find_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every offset in each split that parses as a record.

    `exit` is the first offset in a later split reached by following the record's successors.
    """
    for split in _iter_rows(batches):
        path, start = split["path"], split["offset"]
        with _open_archive(path) as archive:
            end = min(start + split_bytes, archive.size)
            successors = {
                offset: record.end
                for offset in archive.magic_offsets(start, end)
                if (record := archive.record_at(offset, with_block=False))
            }
        exit_offsets = {}
        for offset, successor in reversed(successors.items()):
            exit_offsets[offset] = (
                successor
                if end <= successor < archive.size
                else exit_offsets.get(successor)
            )
        rows = [
            {
                "path": path,
                "offset": offset,
                "successor": successor,
                "exit": exit_offsets[offset],
            }
            for offset, successor in successors.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATES_SCHEMA)


def _find_split_start_offsets(
    file_starts: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Find each split's first real record by pointer jumping, doubling the distance each pass."""
    join_keys = ["path", "offset"]

    def select_targets(pointers: DataFrame) -> DataFrame:
        return pointers.select("path", F.col("exit").alias("offset"))

    split_exits = candidates.where(F.col("exit").isNotNull()).select(*join_keys, "exit")
    pointers = store(
        split_exits.join(
            select_targets(split_exits).union(file_starts).distinct(),
            join_keys,
            "left_semi",
        )
    )
    reachable = file_starts
    while not pointers.isEmpty():
        reachable = store(
            reachable.union(select_targets(reachable.join(pointers, join_keys)))
        )
        next_pointers = pointers.toDF("path", "exit", "next_exit")
        two_hop_pointers = pointers.join(next_pointers, ["path", "exit"])
        pointers = store(
            two_hop_pointers.select(*join_keys, F.col("next_exit").alias("exit"))
        )
    return reachable


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in _iter_rows(batches):
        path, offset = split["path"], split["offset"]
        rows, buffered_bytes = [], 0
        with _open_archive(path) as archive:
            end = min((offset // split_bytes + 1) * split_bytes, archive.size)
            while offset < end:
                if (record := archive.record_at(offset)) is None:
                    rows.append(
                        {"path": path, "offset": offset, "record_type": DAMAGED}
                    )
                    break
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                offset, buffered_bytes = (
                    record.end,
                    buffered_bytes + len(record.block) + record.end - offset,
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict[str, object]:
    http_header, payload = None, record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to": record.fields.get("warc-refers-to"),
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_head": http_header,
        "payload": payload,
    }
