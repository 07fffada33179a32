"""Write web pages to WARC files and read WARC files with recovery from corruption."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closecast.llm import batches, corpus, warc_records
from closecast.llm.warc_records import BLANK_LINE, Segment
from closecast.operators.partitioning import salted_join
from closecast.sources.folders import staging_folder

# Smaller payloads are not deduplicated, since a revisit record would take more space.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2000

# Spark loads files up to this size into memory. Larger files are streamed through PyArrow.
WHOLE_FILE_BYTES = 64 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    path: str,
    captured: datetime | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: rows with the smallest id become
    response records, and the rest become revisit records that refer to one of them. A null html is
    written as an empty payload, null ids sort last, and a null url is omitted from the headers.

    Each record is a separate gzip member. Spark's text writer commits the files, so the write
    tolerates executor loss on any file system, but the file names end in ``.txt``.
    """
    date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    body = (
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("body")
    )
    df = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body)
    df = df.withColumn("digest", F.unhex(F.sha2("body", 256)))

    def encode_partition(
        arrow_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_slices(arrow_batches):
            members = [
                _strip_trailing_zero(_encode_page(page, date))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"member": members})

    with staging_folder(pages.sparkSession) as staging_dir:
        by_digest = df.where(F.length("body") >= MIN_REVISIT_BYTES).groupBy("digest")
        first_ids = by_digest.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("pages")
        )
        duplicates = corpus.store(
            first_ids.where(F.col("pages") > 1).drop("pages"), staging_dir
        )
        joined = df.join(corpus.broadcast_if_small(duplicates), "digest", "left")
        members = joined.mapInArrow(encode_partition, "member binary").select(
            F.col("member").cast("string")
        )
        members.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a directory of WARC files into one row per valid record or quarantined gap.

    Every row has the file ``path`` and a byte range from ``start`` to ``end``. Records also have a
    ``record_type``, ``headers`` with lowercase names, and a ``payload`` without HTTP headers. Gaps
    (corrupt byte ranges) only add their first error, as ``problem``. Files are read in parallel.
    """

    def read_partition(
        arrow_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches:
            for row_idx in range(batch.num_rows):
                yield from _read_file(**batch.slice(row_idx, 1).to_pylist()[0])

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    files = files.select(
        F.col("_metadata.file_path").alias("path"), "length", "content"
    )
    small_files = files.where(F.col("length") <= whole_file_bytes)
    large_files = files.where(F.col("length") > whole_file_bytes).withColumn(
        "content", F.lit(None)
    )
    return small_files.union(large_files).mapInArrow(
        read_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def index_pages(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a page index and a gap log from the output of :func:`read_archives`.

    The index has ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the id of the referenced page. Size and digest are computed from the payload
    that was read, so they are null for a revisit whose response record is missing.
    """
    headers = F.col("headers")
    index = corpus.store(
        segments.select(
            *("path", "start", "end", "problem", "record_type"),
            headers["page-id"].try_cast("long").alias("page_id"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "original"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = index.where(F.col("record_type") == "response")
    originals = responses.select(
        "original", *payload_cols, F.col("page_id").alias("refers_to")
    )
    revisits = index.where(F.col("record_type") == "revisit").drop(*payload_cols)
    resolved = salted_join(
        revisits, originals.distinct(), ["original"], "start", "left"
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    gaps = index.where(F.col("problem").isNotNull()).select(
        "path", "start", "end", "problem"
    )
    return pages.select("page_id", *payload_cols, "record_type", "refers_to"), gaps


def _encode_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"

    digest = page["digest"].hex()
    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["first_id"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = (
        http_header % len(page["body"])
        + BLANK_LINE
        + (b"" if is_revisit else page["body"])
    )
    return warc_records.encode_record(headers, block)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as the line separator.
    Members under 16 MiB always end in zero. A member that does not is first padded with an empty
    member, which gzip readers skip.
    """
    return (
        member if member.endswith(b"\0") else member + warc_records.gzip_member(b"")
    )[:-1]


def _read_file(
    path: str, length: int, content: bytes | None
) -> Iterator[pa.RecordBatch]:
    if content is None:
        fs, fs_path = FileSystem.from_uri(path)
    with (
        fs.open_input_file(fs_path) if content is None else io.BytesIO(content)
    ) as file:
        rows, buffered_bytes = [], 0
        for segment in warc_records.recover_records(file, length):
            rows.append({"path": path, **_segment_to_row(segment)})
            buffered_bytes += len(segment.block or b"") + segment.end - segment.start
            if buffered_bytes >= batches.SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)


def _segment_to_row(segment: Segment) -> dict:
    row = {"start": segment.start, "end": segment.end, "problem": segment.problem}
    if segment.problem:
        return row
    headers, payload = segment.headers, segment.block
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    return row | {
        "record_type": headers["warc-type"],
        "headers": headers,
        "payload": payload,
    }
