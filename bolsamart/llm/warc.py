"""Derive metadata and plain-text records from WARC web archives.

Each response produces a `metadata` record (headers, title and links as JSON) and a `conversion`
record (visible text). Both reference the response in `WARC-Refers-To` and copy its URI, date and
digests; the metadata record also references the conversion record. Record ids are derived from the
response id, so task retries and reruns produce byte-identical output. Records are processed
independently, without a shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from bolsamart import filesystem
from bolsamart.llm import warc_format
from bolsamart.llm.frames import BATCH_BYTES, iter_bounded_batches
from bolsamart.llm.mapped import new_file
from bolsamart.llm.page_text import Page
from bolsamart.llm.warc_format import MalformedRecord, Message, digest, verify_digest

_DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")


def _extract_response_content(source: Message, metadata: dict) -> str | None:
    """Update `metadata` in place from the HTTP response in `source` and return its text, if any."""
    response = Message.parse(source.body, "HTTP")
    content = warc_format.payload(response)
    declared_digest = source.get("WARC-Payload-Digest")
    metadata["HTTP-Status-Line"], metadata["HTTP-Headers"] = (
        response.first_line,
        response.headers,
    )
    metadata["Payload-Length"], metadata["Payload-Digest"] = len(
        content
    ), declared_digest or digest(content)
    if verify_digest(declared_digest, content) is False and not verify_digest(
        declared_digest, response.body
    ):
        metadata["Problem"] = "payload digest does not match"
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES:
        return (
            warc_format.decode_payload(response) if media_type == "text/plain" else None
        )
    page = Page(warc_format.decode_payload(response))
    metadata["HTML"] = {
        "Title": page.title,
        "Language": page.language,
        "Metas": page.metas,
        "Links": page.links,
    }
    return page.text


def _derive_from_record(data: bytes) -> Iterator[dict]:
    try:
        source = warc_format.parse_record(data)
    except MalformedRecord as error:
        yield {"problem": str(error)}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    declared_digest = source.get("WARC-Block-Digest")
    metadata = {
        "WARC-Headers": source.headers,
        "Block-Digest": declared_digest or digest(source.body),
    }
    metadata["Payload-Digest"] = source.get("WARC-Payload-Digest")
    try:
        text = _extract_response_content(source, metadata)
    except MalformedRecord as error:
        text, metadata["Problem"] = None, str(error)
    if verify_digest(declared_digest, source.body) is False:
        metadata["Problem"] = "block digest does not match"

    source_id, uri, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    contents = {
        "metadata": json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    }
    if text is not None:
        contents["conversion"] = text
    source_key = f"{source_id or digest(data)} {metadata['Block-Digest']}"
    ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {source_key}').urn}>"
        for record_type in contents
    }
    for record_type, content in contents.items():
        block = content.encode(errors="replace")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                ids.get("conversion") if record_type == "metadata" else None
            ),
            "WARC-Source-Block-Digest": metadata["Block-Digest"],
            "WARC-Source-Payload-Digest": metadata["Payload-Digest"],
            "WARC-Truncated": (
                source.get("WARC-Truncated") if record_type == "conversion" else None
            ),
            "WARC-Block-Digest": digest(block),
            "Content-Type": _CONTENT_TYPES[record_type],
        }
        yield {
            "record_type": record_type,
            "record_id": ids[record_type],
            "refers_to": source_id,
            "target_uri": uri,
            "source_payload_digest": metadata["Payload-Digest"],
            "block_digest": headers["WARC-Block-Digest"],
            "problem": metadata.get("Problem"),
            "record": warc_format.write_record(headers, block),
        }


def derive_records(records: DataFrame) -> DataFrame:
    """Return one row per record derived from the WARC records in the binary `record` column.

    Every response produces a metadata record. HTML and plain-text responses of any length, even
    empty, also produce a conversion record. Other record types are skipped. A null or malformed
    record produces one row with only `problem` set; digest mismatches and undecodable payloads are
    also reported in that column. Duplicate records produce identical rows. Other input columns are
    passed through unless an output column replaces them.
    """
    passthrough_fields = [
        field
        for field in records.schema
        if field.name.lower() not in _DERIVED_SCHEMA.names
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "record"):
            rows_by_source = [
                list(_derive_from_record(data or b""))
                for data in batch["record"].to_pylist()
            ]
            derived = pa.RecordBatch.from_pylist(
                [row for rows in rows_by_source for row in rows], _DERIVED_SCHEMA
            )
            source_indices = pa.array(
                [i for i, rows in enumerate(rows_by_source) for _ in rows], pa.int64()
            )
            columns = [batch[name].take(source_indices) for name in passthrough_names]
            yield pa.record_batch(
                [*columns, *derived.columns],
                [*passthrough_names, *_DERIVED_SCHEMA.names],
            )

    return records.mapInArrow(
        derive_partition,
        StructType([*passthrough_fields, *from_arrow_schema(_DERIVED_SCHEMA)]),
    )


def _iter_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    is_compressed = stream.peek(2).startswith(b"\x1f\x8b")
    try:
        yield from warc_format.split_records(
            gzip.open(stream) if is_compressed else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, up to 2 GB each, into `path` and `record` columns.

    If a gzip stream is corrupt, a single null record is emitted for the rest of that file.
    """
    schema = pa.schema({"path": pa.string(), "record": pa.binary()})

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for record in _iter_file_records(content.as_buffer()):
                rows.append({"path": file_path.as_py(), "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, from_arrow_schema(schema))


def write_archives(records: DataFrame, output_dir: str) -> int:
    """Write the non-null `record` values to a new directory and return the number written.

    Each partition is written as one `.warc.gz` file, with records compressed individually so that
    readers can seek. A `_SUCCESS` marker indicates that the output is complete.
    """
    spark = records.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists; archives need a new folder")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count = 0
        with new_file(
            f"{output_dir}/part-{TaskContext.get().partitionId():05}.warc.gz"
        ) as file:
            for batch in batches:
                record_count += len(batch)
                for record in batch["record"].to_pylist():
                    file.write(gzip.compress(record, compresslevel=6, mtime=0))
        yield pa.record_batch({"written": [record_count]})

    non_null_df = records.select("record").where("record IS NOT NULL")
    total = (
        non_null_df.mapInArrow(write_partition, "written long")
        .groupBy()
        .sum()
        .first()[0]
    )
    filesystem.create_text_atomically(spark, f"{output_dir}/_SUCCESS", "")
    return total or 0
