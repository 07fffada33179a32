"""Joins on keys too numerous and too small to be Spark rows, such as every word in a corpus.

Rows are grouped into *chunks* of bounded size. Each chunk pre-aggregates to one fixed-width record
per key, so even the most frequent key costs one record per chunk. The records for one hash *bucket*
are serialized into a single binary message. Spark shuffles these requests by bucket for processing,
then routes the responses back to the rows of the requesting chunk.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm import batches, corpus
from closecast.llm.corpus import DOC_KEY

CHUNK_BYTES = 4 << 20
BUCKET_RECORDS = 1 << 19

MESSAGE_FIELDS = "address long, sender long, records binary"


class DistinctTexts:
    """Documents deduplicated by key, so heavily duplicated rows cannot create oversized chunks."""

    def __init__(self, docs_df: DataFrame):
        self._rows = docs_df.select(
            *corpus.key_columns(), corpus.doc_id(), corpus.text_bytes()
        )
        sizes_df = self._rows.groupBy(*DOC_KEY, F.length("body").alias("bytes")).count()
        total_bytes, max_count = sizes_df.agg(F.sum("bytes"), F.max("count")).first()
        self._has_repeats = (max_count or 0) > 1
        self.total_bytes = total_bytes or 0
        self.texts = (
            self._rows.dropDuplicates(DOC_KEY) if self._has_repeats else self._rows
        )

    def chunks(self) -> DataFrame:
        return assign_chunks(self.texts, DOC_KEY, self.total_bytes)

    def per_row(self, results_df: DataFrame) -> DataFrame:
        """Join per-document results back to every input row, including duplicates."""
        return (
            self._rows.select(*DOC_KEY).join(results_df, DOC_KEY)
            if self._has_repeats
            else results_df
        )


def assign_chunks(df: DataFrame, key_cols: list[str], total_bytes: int) -> DataFrame:
    num_chunks = corpus.hash_bucket_count(df, total_bytes, CHUNK_BYTES)
    return df.withColumn("chunk", F.pmod(F.xxhash64(*key_cols), F.lit(num_chunks)))


def hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to buckets, matching Spark's ``pmod`` on signed 64-bit integers."""
    return hashes.astype(np.int64) % num_buckets


def serialize_records(
    records: np.ndarray, addresses: np.ndarray, sender: int = 0
) -> pa.Table:
    """Serialize records into one ``MESSAGE_FIELDS`` row per address, preserving their order."""
    fits_uint16 = addresses.min(initial=0) >= 0 and addresses.max(initial=0) < 2**16
    order = np.argsort(
        addresses.astype(np.uint16) if fits_uint16 else addresses, kind="stable"
    )
    records, addresses = records.take(order), addresses[order]
    offsets = batches.run_bounds(addresses)
    payloads = [records[start:stop].tobytes() for start, stop in pairwise(offsets)]
    return pa.table(
        {
            "address": pa.array(addresses[offsets[:-1]], pa.int64()),
            "sender": np.full(len(payloads), sender, np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into their records and the sender of each record."""
    if not messages.num_rows:
        return np.empty(0, dtype), np.empty(0, np.int64)
    data, offsets = batches.flatten_binary(messages["records"])
    senders = np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return data.view(dtype), senders


def build_requests(
    chunks_df: DataFrame, request_fn: Callable[[pa.Table], np.ndarray], num_buckets: int
) -> DataFrame:
    """Build request messages from each chunk's records, bucketed by their ``hash`` field."""

    def build_chunk_requests(key: tuple, chunk: pa.Table) -> pa.Table:
        records = request_fn(chunk)
        return serialize_records(
            records, hash_bucket(records["hash"], num_buckets), key[0].as_py()
        )

    return chunks_df.groupBy("chunk").applyInArrow(build_chunk_requests, MESSAGE_FIELDS)


def process_requests(
    requests_df: DataFrame,
    dtype: np.dtype,
    response_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Process each bucket's requests and return the response messages.

    ``response_fn`` returns which of the bucket's records to respond to, and their responses.
    """

    def process_bucket(bucket: pa.Table) -> pa.Table:
        records, senders = deserialize_records(bucket, dtype)
        indices, responses = response_fn(records)
        return serialize_records(responses, senders[indices])

    return requests_df.groupBy("address").applyInArrow(process_bucket, MESSAGE_FIELDS)


def apply_responses(
    chunks_df: DataFrame,
    responses_df: DataFrame,
    dtype: np.dtype,
    finalize_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize_fn`` to each chunk and its responses. Response order is not guaranteed."""

    def finalize_chunk(chunk: pa.Table, messages: pa.Table) -> pa.Table:
        return finalize_fn(chunk, deserialize_records(messages, dtype)[0])

    return (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("address"))
        .applyInArrow(finalize_chunk, schema)
    )
