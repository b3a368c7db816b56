"""Tests for converting ARC to WARC and reading it back. Crawls and corruption are synthetic."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.archives import convert_arc, index_arc, read_archives, read_warc
from shelfcast.operators.joins import DuplicateKeyError
from tests.llm.corpus import with_clashing_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://fake.test/ 0.0.0.0 19960101000000 text/html 3\nabc\r\n\r\nWARC/1.1"
)


def arc(
    version: int, captures: list[tuple[str, int, bytes]], zipped: bool = False
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    blocks = [
        ("filedesc://crawl.arc", 1996, f"{version} 0 test\nURL ...\n".encode()),
        *captures,
    ]
    records = [
        f"{url} 192.0.2.1 {year}1104142103 text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, year, block in blocks
    ]
    return b"".join(map(gzip.compress, records) if zipped else records)


def table(spark, archives: list[tuple]):
    return spark.createDataFrame(archives, "archive string, content binary").coalesce(2)


def convert_archives(spark, output_dir, archives, **options) -> list:
    convert_arc(archives, str(output_dir), **options)
    return read_warc(read_archives(spark, str(output_dir))).collect()


@pytest.mark.parametrize(("version", "zipped"), [(1, False), (2, True)])
def test_round_trip_preserves_payload_bytes(spark, tmp_path, version, zipped):
    random_bytes = random.Random(0).randbytes(9000)
    payloads = [b"", b"\0", RECORD_LIKE_PAYLOAD, random_bytes, b"x" * (17 << 20)]
    captures = [
        (f"http://a.test/{n} b", 1997, HTTP_HEADERS + body)
        for n, body in enumerate(payloads)
    ]
    (tmp_path / "crawl.arc").write_bytes(
        arc(version, [*captures, ("ftp://a", 1997, b"f")], zipped)
    )
    records = convert_archives(
        spark, tmp_path / "out", read_archives(spark, str(tmp_path))
    )
    assert [row.record_type for row in records] == [
        "warcinfo",
        *["response"] * 5,
        "resource",
    ]
    assert len({row.record_id for row in records}) == 7 and all(
        row.intact for row in records
    )
    for i, (row, body) in enumerate(zip(records[1:], payloads)):
        assert (row.url, row.date) == (f"http://a.test/{i}%20b", "1997-11-04T14:21:03Z")
        assert row.payload == body and row.http_headers == HTTP_HEADERS.decode()
        assert row.payload_digest == f"sha1:{b32encode(sha1(body).digest()).decode()}"
    warc_bytes = gzip.decompress(
        b"".join(f.read_bytes() for f in tmp_path.glob("out/*.warc.gz"))
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert warc_bytes.endswith(b"Content-Length: 1\r\n\r\nf\r\n\r\n")


def test_duplicate_payloads_become_revisit_records(spark, tmp_path):
    def make_captures(host: str, year: int) -> list:
        return [
            (f"http://{host}/{body}", year, HTTP_HEADERS + body.encode())
            for body in ("long", "s")
        ]

    later = arc(1, make_captures("a", 1999))
    earlier = arc(2, make_captures("b", 1998))
    archives = table(spark, [("a", later), ("b", earlier)])
    by_date = convert_archives(spark, tmp_path / "1", archives, min_revisit_bytes=4)
    records_by_url = {row.url: row for row in by_date}
    revisit = records_by_url["http://a/long"]
    original = records_by_url["http://b/long"]
    assert [row.url for row in by_date if row.record_type == "revisit"] == [
        "http://a/long"
    ]
    assert (revisit.refers_to, revisit.payload) == (original.record_id, b"")
    assert revisit.payload_digest == original.payload_digest

    tied = convert_archives(
        spark, tmp_path / "2", archives, precedence=lit(None).cast("int")
    )
    assert [row.url for row in tied if row.refers_to] == ["http://b/long", "http://b/s"]
    assert {row.record_id for row in tied} == {row.record_id for row in by_date}


def test_corrupt_archive_yields_valid_records_then_an_error(spark):
    captures = [
        ("http://a.test/", 1997, HTTP_HEADERS + b"one"),
        ("http://b.test/", 1997, HTTP_HEADERS + b"two"),
    ]
    corrupt = {
        "cut": (arc(1, captures)[:-3], 2),
        "cut gzip": (arc(1, captures, zipped=True)[:-30], 2),
        "wrong version": (arc(2, []) + arc(1, captures).split(b"...\n")[1], 1),
        "bad date": (arc(1, captures).replace(b"19971104", b"19971304"), 1),
        "unknown version": (arc(3, captures), 0),
        "no archive": (b"\xff\xfe text", 0),
    }
    index = index_arc(
        table(spark, [(name, data) for name, (data, _) in corrupt.items()])
    ).collect()
    for name, (_, n_valid) in corrupt.items():
        errors = [bool(row.error) for row in index if row.archive == name]
        assert errors == [False] * n_valid + [True]


def test_edge_case_rows_and_clashing_columns(spark, tmp_path):
    content = arc(1, [("http://a.test/", 1997, HTTP_HEADERS)])
    archives = table(
        spark,
        [
            (None, content),
            (None, content),
            ("a", None),
            ("b", b""),
            ("cut", content[:-9]),
        ],
    )
    records = convert_archives(spark, tmp_path / "odd", with_clashing_columns(archives))
    assert sorted(row.record_type for row in records) == [
        "response",
        "warcinfo",
        "warcinfo",
    ]
    assert convert_archives(spark, tmp_path / "none", table(spark, [])) == []
    with pytest.raises(DuplicateKeyError):
        convert_arc(
            table(spark, [("a", content), ("a", arc(2, []))]), str(tmp_path / "clash")
        )
