"""Write web pages to WARC archives and build a globally sorted index of their captures.

Payloads are deduplicated: each is stored once in a response record, and its other captures are
revisit records. The index is built from the archives alone. Each file produces sorted runs of CDXJ
lines, ``URL-key timestamp {fields}``, which are merged to sort captures by URL key and timestamp.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    split,
    struct,
    unix_seconds,
)

from funnelmart import files
from funnelmart.llm.arrays import rebatch_by_bytes
from funnelmart.llm.documents import BROADCAST_BYTES
from funnelmart.llm.run_merge import PART_LINES, merge_runs
from funnelmart.llm.task_files import created, open_input_file
from funnelmart.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    encode_base32,
    escape_url,
    read_records,
    sha1_digest,
    url_key,
)
from funnelmart.operators.joins import lookup
from funnelmart.operators.sieve import prefilter_by_keys
from funnelmart.scratch import temporary_copy

RUN_LINES = 100_000
DEFAULT_URL = "about:blank"
_PAGE_ID_HEADER = "X-Page-ID"
_BATCH_BYTES = 4 * 1024 * 1024
_CAPTURE_SCHEMA = (
    "url string, page_id long, record_id string, record_type string, refers_to string,"
    " payload_digest string, payload_bytes long, file string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    fetched_at: Column | None = None,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among duplicate payloads, the page with the lowest id (nulls last) becomes the response. Null
    html defaults to an empty string, a null URL to ``about:blank``, and a null or omitted timestamp
    to the Unix epoch. Duplicate rows produce identical records. The ``archives`` table is the file
    manifest and is committed last.
    """
    if files.exists(pages.sparkSession, archive_dir):
        raise FileExistsError(archive_dir)
    uri = files.as_uri(pages.sparkSession, archive_dir)
    seconds = (
        lit(None) if fetched_at is None else unix_seconds(fetched_at.cast("timestamp"))
    )
    capture = struct(
        col("page_id").isNull().alias("no_id"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(seconds, lit(0)).cast("long").alias("seconds"),
        coalesce("url", lit(DEFAULT_URL)).alias("url"),
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    duplicate_digests = (
        captures.groupBy("sha1")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with created(uri, filename) as stream:
            for batch in rebatch_by_bytes(
                chain([first_batch], batches), "payload", _BATCH_BYTES
            ):
                for row in batch.to_pylist():
                    stream.write(_build_record(**row).compressed(compression_level))
                record_count += len(batch)
        yield pa.record_batch({"file": [filename], "records": [record_count]})

    with temporary_copy(duplicate_digests) as originals:
        resolved = lookup(captures, originals, ["sha1"], "left", BROADCAST_BYTES)
        manifest = resolved.mapInArrow(write_partition, "file string, records long")
        manifest.write.parquet(f"{archive_dir}/archives")


def index_archives(
    spark: SparkSession,
    archive_dir: str,
    run_lines: int = RUN_LINES,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Scan every record, then write and return the ``index`` table of all captures.

    Ordering by ``part`` and ``position`` sorts captures by ``url_key`` and ``timestamp``. Each row
    includes its ``file``, ``offset`` and ``length``. Digests are recomputed, and a corrupt or
    truncated file raises an error. For a revisit, ``payload_bytes`` is null and ``refers_to`` is
    the ``record_id`` of its response.
    """
    uri = files.as_uri(spark, archive_dir)

    def build_sorted_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            filename, record_count = archive["file"], 0
            with open_input_file(uri, filename) as stream:
                lines = (
                    _format_index_line(filename, *entry)
                    for entry in read_records(stream)
                )
                while run := sorted(islice(lines, run_lines)):
                    yield pa.record_batch(
                        {"run": [f"{filename}:{record_count}"] * len(run), "line": run}
                    )
                    record_count += len(run)
            if record_count != archive["records"]:
                raise ValueError(
                    f"{filename} has {record_count} of its {archive['records']} records."
                )

    # An explicit partition count stops AQE from sizing tasks by these small manifest rows.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    archives = spark.read.parquet(f"{archive_dir}/archives").repartitionByRange(
        num_partitions, "file"
    )
    with temporary_copy(
        archives.mapInArrow(build_sorted_runs, "run string, line string")
    ) as runs:
        fields = split("line", " ", 3)
        captures = merge_runs(runs, part_lines).select(
            "part",
            "position",
            fields[0].alias("url_key"),
            fields[1].alias("timestamp"),
            inline(array(from_json(fields[2], _CAPTURE_SCHEMA))),
        )
        captures.write.parquet(f"{archive_dir}/index")
    return spark.read.parquet(f"{archive_dir}/index")


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Return each capture with its full payload size and ``refers_to`` resolved to a page id."""
    responses = index.filter(col("record_type") == "response")
    targets = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("target"),
        "payload_bytes",
    )
    revisits = index.filter(col("record_type") == "revisit").drop("payload_bytes")
    referenced_targets = prefilter_by_keys(targets, revisits, ["refers_to"]).distinct()
    resolved = lookup(
        revisits, referenced_targets, ["refers_to"], "left", BROADCAST_BYTES
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("target").alias("refers_to"),
        "url_key",
        "timestamp",
        "part",
        "position",
    )


def read_payloads(index: DataFrame, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``payload_digest`` and ``payload`` for each response in ``index``."""
    uri = files.as_uri(index.sparkSession, archive_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, capture in enumerate(batch.to_pylist()):
                with open_input_file(uri, capture["file"]) as stream:
                    stream.seek(capture["offset"])
                    payload = next(read_records(stream))[2].payload
                metadata = batch.slice(row_index, 1).select(
                    ["page_id", "payload_digest"]
                )
                yield metadata.append_column("payload", pa.array([payload]))

    responses = index.filter(col("record_type") == "response")
    return responses.select("page_id", "payload_digest", "file", "offset").mapInArrow(
        read_partition, "page_id long, payload_digest string, payload binary"
    )


def _get_capture_identity(capture: dict, sha1: str) -> tuple[str, str, str]:
    """Return a capture's deterministic record id, escaped URL and WARC date."""
    name = f"{capture['page_id']} {capture['seconds']} {sha1} {capture['url']}"
    date = datetime.fromtimestamp(capture["seconds"], UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        escape_url(capture["url"]),
        date,
    )


def _build_record(
    capture: dict, original: dict | None, payload: bytes, sha1: str
) -> Record:
    record_id, url, date = _get_capture_identity(capture, sha1)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(sha1))}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not capture["no_id"]:
        fields[_PAGE_ID_HEADER] = str(capture["page_id"])
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, capture):
        return Record(fields, http_header + payload)

    references = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
    fields |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
    return Record(
        fields | dict(zip(references, _get_capture_identity(original, sha1))),
        http_header,
    )


def _format_index_line(filename: str, offset: int, length: int, record: Record) -> str:
    fields = record.fields
    is_response = record.fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and digest != sha1_digest(record.payload):
        raise ValueError(
            f"The payload at offset {offset} of {filename} does not match its digest."
        )
    capture = {
        "url": fields["WARC-Target-URI"],
        "page_id": int(fields[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in fields else None,
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": len(record.payload) if is_response else None,
        "file": filename,
        "offset": offset,
        "length": length,
    }
    timestamp = "".join(filter(str.isdigit, fields["WARC-Date"]))
    return f"{url_key(capture['url'])} {timestamp} {json.dumps(capture)}"
