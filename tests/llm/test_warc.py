"""WARC read, write and recovery tests. All pages, archives and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import warc, warc_records
from tests.llm import made_up

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    made_up.generate_text(n, 30).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for n in range(5)
]
GZIP_MEMBERS = [
    warc_records.encode_record({"WARC-Type": "resource"}, block) for block in BLOCKS
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]


def recover_archive(archive: bytes):
    """Return recovered blocks and gaps, asserting that together they cover the archive exactly."""
    spans = list(warc_records.recover_records(io.BytesIO(archive), len(archive)))
    assert [0, *(span.end for span in spans)] == [
        *(span.start for span in spans),
        len(archive),
    ]
    gaps = [(span.start, span.end) for span in spans if span.problem]
    return [span.block for span in spans if not span.problem], gaps


@pytest.mark.parametrize(
    "records", [GZIP_MEMBERS, UNCOMPRESSED_RECORDS], ids=["gzip", "plain"]
)
@pytest.mark.parametrize(
    "damage",
    [
        lambda record: record[:30],
        lambda record: record[:-40],
        lambda record: record[3:],
        lambda record: record[:-50] + bytes([record[-50] ^ 1]) + record[-49:],
        lambda record: bytes(40_000),
    ],
    ids=["header cut", "block cut", "start lost", "bit flipped", "zeros"],
)
def test_quarantines_corrupt_records_and_recovers_valid_ones(records, damage):
    parts = [*records[:2], damage(records[2]), records[3], damage(records[4])]
    ends = list(accumulate(map(len, parts)))
    blocks, gaps = recover_archive(b"".join(parts))
    assert blocks == [BLOCKS[0], BLOCKS[1], BLOCKS[3]]
    assert gaps == [(ends[1], ends[2]), (ends[3], ends[4])]


@pytest.mark.parametrize("length", [b"99999999999999", b"-1", b"7", b"ten"])
def test_invalid_content_length_does_not_affect_later_records(length):
    corrupt = UNCOMPRESSED_RECORDS[0].replace(
        b"Length: %d" % len(BLOCKS[0]), b"Length: " + length
    )
    assert recover_archive(corrupt + GZIP_MEMBERS[1] + UNCOMPRESSED_RECORDS[2]) == (
        BLOCKS[1:3],
        [(0, len(corrupt))],
    )


@settings(deadline=None, database=None)
@given(st.integers(0, len(GZIP_MEMBERS[1])), st.integers(0, 60), st.binary(max_size=30))
def test_byte_splice_drops_at_most_the_affected_record(offset, n_deleted, inserted):
    spliced = (
        GZIP_MEMBERS[1][:offset] + inserted + GZIP_MEMBERS[1][offset + n_deleted :]
    )
    assert recover_archive(GZIP_MEMBERS[0] + spliced + GZIP_MEMBERS[2])[0] in (
        BLOCKS[:3],
        BLOCKS[:3:2],
    )


def blocks_and_gaps(archive: bytes):
    """Return the recovered blocks in order, with None for each gap."""
    return [
        span.block
        for span in warc_records.recover_records(io.BytesIO(archive), len(archive))
    ]


@pytest.mark.parametrize(
    "bad",
    [
        UNCOMPRESSED_RECORDS[2][:30],
        UNCOMPRESSED_RECORDS[2][:-40],
        UNCOMPRESSED_RECORDS[2][3:],
    ],
    ids=len,
)
def test_corrupt_record_does_not_affect_others_in_same_gzip_member(bad):
    archive = (
        gzip.compress(
            b"".join([*UNCOMPRESSED_RECORDS[:2], bad, *UNCOMPRESSED_RECORDS[3:]])
        )
        + GZIP_MEMBERS[0]
    )
    assert blocks_and_gaps(archive) == [*BLOCKS[:2], None, *BLOCKS[3:], BLOCKS[0]]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
@pytest.mark.parametrize("followers", [0, 1])
def test_truncated_gzip_member_yields_each_complete_record_once(level, followers):
    member = gzip.compress(b"".join(UNCOMPRESSED_RECORDS[:4]), level)
    ends = [*accumulate(map(len, UNCOMPRESSED_RECORDS[:4]))]
    for cutoff in range(1, len(member)):
        decompressed_size = len(
            zlib.decompressobj(wbits=31).decompress(member[:cutoff])
        )
        n_complete = sum(end <= decompressed_size for end in ends)
        actual = blocks_and_gaps(member[:cutoff] + GZIP_MEMBERS[4] * followers)
        assert actual == [*BLOCKS[:n_complete], None, *BLOCKS[4:] * followers]


def test_gzip_checksum_mismatch_keeps_only_digest_verified_records():
    no_digest = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    member = gzip.compress(
        UNCOMPRESSED_RECORDS[0]
        + no_digest
        + UNCOMPRESSED_RECORDS[1]
        + UNCOMPRESSED_RECORDS[2],
        0,
    )
    recovered = blocks_and_gaps(member.replace(BLOCKS[1], BLOCKS[1].swapcase()))
    assert [*filter(None, recovered)] == [BLOCKS[0], BLOCKS[2]]
    no_digest_member = gzip.compress(no_digest)
    assert blocks_and_gaps(
        no_digest_member[:-8] + bytes(4) + no_digest_member[-4:]
    ) == [None]


def test_reads_legacy_records_with_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha1:%s\r\n"
        % digest
    )
    record += b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    assert recover_archive(record + record.replace(b"abc", b"abd"))[0] == [b"abc"]


def test_edge_case_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    page = "<p>é</p>\r\n\r\n" * 20
    large_page = "long " * 3_500_000
    rows = [
        (5, "http://a.example/\r\nWARC-Type: x", page),
        (3, None, page),
        (3, None, page),
    ]
    rows += [
        (None, "http://b.example/é", page),
        (7, "", None),
        (8, "u", ""),
        (9, "u", large_page),
    ]
    rows += [
        (10, "u", "x" * 99),
        (11, "u", "x" * 99),
        (12, "u", "é" * 50),
        (13, "u", "é" * 50),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS body", "2 AS digest"
    )
    warc.write_pages(pages, f"{tmp_path}/out")

    page_index, gaps = warc.index_pages(warc.read_archives(spark, f"{tmp_path}/out"))
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {5: 3, None: 3, 13: 12}.get(page_id)
        warc_type = "revisit" if original_id else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            warc_type,
            original_id,
        ] += 1
    assert made_up.collect_row_counts(page_index, "*") == expected and gaps.isEmpty()
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")
    )
    assert (
        content.count(b"WARC/1.1\r\n") == len(rows)
        and content.count(page.encode()) == 2
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20], ids=["streamed", "whole"])
def test_gaps_are_reported_per_file(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a b.warc.gz").write_bytes(GZIP_MEMBERS[0] + b"junk" + GZIP_MEMBERS[1])
    (tmp_path / "c.warc").write_bytes(UNCOMPRESSED_RECORDS[2])
    spans = warc.read_archives(spark, str(tmp_path), whole_file_bytes)
    assert {row.payload for row in spans.collect()} == {*BLOCKS[:3], None}
    (gap,) = warc.index_pages(spans)[1].collect()
    assert gap.path.endswith("b.warc.gz") and gap.end - 4 == gap.start == len(
        GZIP_MEMBERS[0]
    )


def test_empty_table(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/out")
    assert warc.index_pages(warc.read_archives(spark, f"{tmp_path}/out"))[0].isEmpty()
