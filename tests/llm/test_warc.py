"""Tests for WARC round trips and fixity audits, using synthetic pages and injected corruption."""

import gzip
import os
import shutil
from collections import Counter
from datetime import datetime, timezone

import pytest

from tallyhouse.llm.fixity import (
    audit_replicas,
    find_mismatched_leaves,
    build_merkle_trees,
)
from tallyhouse.llm.warc import parse_record, read_warc, write_warc
from tests.llm.corpora import documents, generate_text
from tests.support import to_multiset, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
LEAF_SCHEMA = "replica string, archive string, number long, offset long, length long, sha256 binary"
CAPTURED_AT = datetime(2025, 9, 16, tzinfo=timezone.utc)


@pytest.fixture
def pages(chance):
    edge_rows = [(None, None, None), (1, "", ""), (2, "u", "é\r\n\r\nWARC/1.1\r\n")]
    edge_rows += [edge_rows[2], (3, "u", generate_text(chance, 60_000))]
    return [
        *edge_rows,
        *((n, f"https://a.test/{n}", generate_text(chance, 20)) for n in range(600)),
    ]


@pytest.fixture
def index(spark, pages, tmp_path):
    return write_warc(
        documents(spark, pages, PAGE_SCHEMA), str(tmp_path / "a"), CAPTURED_AT
    )


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 1
    path.write_bytes(data)


def test_archives_round_trip_and_support_reads_by_offset(spark, pages, index, tmp_path):
    records = read_warc(spark, str(tmp_path / "a"))
    assert to_multiset(records, "page_id", "url", "html") == Counter(pages)
    assert to_multiset(records, *index.columns) == to_multiset(index)
    entry = index.where("page_id = 77").first()
    member = (tmp_path / "a" / entry.archive).read_bytes()[entry.offset :][
        : entry.length
    ]
    fields, block = parse_record(gzip.decompress(member))
    assert (fields["warc-target-uri"], fields["warc-date"]) == (
        entry.url,
        "2025-09-16T00:00:00Z",
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n")


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    write_warc(
        create_df(spark, PAGE_SCHEMA, [(1, "a b\r\nPage-ID: 2", "x")]),
        str(tmp_path),
        CAPTURED_AT,
    )
    (record,) = read_warc(spark, str(tmp_path)).collect()
    assert (record.page_id, record.url) == (1, "a%20b%0D%0APage-ID:%202")


def test_reader_reports_malformed_records(spark, tmp_path):
    member = gzip.compress(b"not a record")
    (tmp_path / "bad.warc.gz").write_bytes(member + b"no gzip either")
    assert set(
        to_multiset(read_warc(spark, str(tmp_path)), "offset", "length", "error")
    ) == {
        (0, len(member), "not a single whole WARC record"),
        (len(member), 14, "broken gzip stream"),
    }


def test_audit_locates_bit_flips_truncation_trailing_bytes_and_missing_archive(
    index, tmp_path
):
    replicas = {name: tmp_path / name for name in "abc"}
    for name in "bc":
        shutil.copytree(replicas["a"], replicas[name])
    replica_dirs = {name: str(path) for name, path in replicas.items()}
    assert audit_replicas(index, replica_dirs).isEmpty()

    archives = {}
    for entry in index.orderBy("archive", "number").collect():
        archives.setdefault(entry.archive, []).append(entry)
    flipped, truncated, extended, missing = list(archives)[:4]
    corrupt_byte(replicas["a"] / flipped, archives[flipped][40].offset)
    corrupt_byte(replicas["b"] / flipped, archives[flipped][40].offset)
    corrupt_byte(replicas["b"] / flipped, archives[flipped][3].offset - 1)
    os.truncate(replicas["c"] / truncated, archives[truncated][-1].offset - 1)
    (replicas["b"] / extended).write_bytes(
        (replicas["b"] / extended).read_bytes() + b"\0"
    )
    (replicas["c"] / missing).unlink()

    findings = audit_replicas(index.union(index), replica_dirs).collect()
    assert {(row.archive, row.number): "".join(row.damaged) for row in findings} == {
        (flipped, 2): "b",
        (flipped, 40): "ab",
        (extended, len(archives[extended])): "b",
        **{
            (entry.archive, entry.number): "c"
            for entry in archives[truncated][-2:] + archives[missing]
        },
    }
    assert all(sorted(row.damaged + row.intact) == list("abc") for row in findings)


def test_merkle_traversal_skips_subtrees_with_matching_parent_hashes(spark):
    def build_trees(*changed_leaves):
        rows = [
            (replica, "x", n, n, 1, bytes([replica == "b" and n in changed_leaves]))
            for replica in "ab"
            for n in range(1100)
        ]
        return build_merkle_trees(create_df(spark, LEAF_SCHEMA, rows))

    levels = build_trees(1099)
    assert [level.count() for level in levels] == [2200, 70, 4, 2]
    tampered_leaves = build_trees(5, 1099)[0]
    assert set(
        to_multiset(find_mismatched_leaves([tampered_leaves, *levels[1:]]), "node")
    ) == {(1099,)}


def test_no_pages(spark, tmp_path):
    index = write_warc(create_df(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert index.isEmpty() and read_warc(spark, str(tmp_path)).isEmpty()
    assert audit_replicas(index, {"a": str(tmp_path)}).isEmpty()
