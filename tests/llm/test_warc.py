"""Tests that derived WARC records match their source responses and round-trip through files.

All pages, addresses and corrupt records here are synthetic.
"""

import base64
import gzip
import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bolsamart.llm import warc_format
from bolsamart.llm.page_text import Page
from bolsamart.llm.warc import (
    _derive_from_record,
    derive_records,
    read_archives,
    write_archives,
)
from bolsamart.llm.warc_format import parse_record

PAGE = """<html lang="pt"><head><title>Caf&eacute;  menu</title><meta name="a" content="b">
<script src="/app.js">var end = "</p>";</script></head><body><!-- no --><h1>Pão</h1>
<p>one <b>two</b><br>three <a href="/next">more</a><template><p>unseen</p></template></body>"""
PAGE_TEXT = "Pão\none two\nthree more"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(body, *http_headers, number=1, **warc_headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "Type": "response",
        "Record-ID": f"<urn:test:{number}>",
        "Date": "2025-01-02T03:04:05Z",
        "Target-URI": f"https://example.org/{number}",
        "Block-Digest": sha1(block),
    } | {name.replace("_", "-"): value for name, value in warc_headers.items()}
    header_lines = "".join(
        f"WARC-{name}: {value}\r\n" for name, value in headers.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def build_derivative_records(spark, *records):
    rows = [(number, record, "clash") for number, record in enumerate(records)]
    return derive_records(
        spark.createDataFrame(rows, "number long, record binary, problem string")
    )


def test_response_yields_linked_metadata_and_conversion_records(spark):
    http_headers = ["Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b;\r\n c"]
    source = make_response_record(
        PAGE.encode(),
        *http_headers,
        Payload_Digest=sha1(PAGE.encode()),
        IP_Address="192.0.2.1",
    )
    rows = build_derivative_records(spark, source).collect()
    metadata, conversion = (parse_record(bytes(row.record)) for row in rows)
    for row, record in zip(rows, (metadata, conversion)):
        assert (row.number, row.problem) == (0, None)
        assert record.get("WARC-Record-ID") == row.record_id
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:1>"
        assert (
            record.get("WARC-Target-URI") == row.target_uri == "https://example.org/1"
        )
        assert record.get("WARC-Date") == "2025-01-02T03:04:05Z"
        assert record.get("WARC-Block-Digest") == row.block_digest == sha1(record.body)
        assert record.get("WARC-Source-Payload-Digest") == sha1(PAGE.encode())
    assert metadata.get("WARC-Concurrent-To") == rows[1].record_id != rows[0].record_id
    assert (conversion.get("WARC-Type"), conversion.body.decode()) == (
        "conversion",
        PAGE_TEXT,
    )
    metadata_body = json.loads(metadata.body)
    assert metadata_body["WARC-Headers"] == [
        list(header) for header in parse_record(source).headers
    ]
    assert metadata_body["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; c"],
    ]
    assert metadata_body["HTML"] == {
        "Title": "Café menu",
        "Language": "pt",
        "Metas": [{"name": "a", "content": "b"}],
        "Links": [
            {"path": "SCRIPT@/src", "url": "/app.js"},
            {"path": "A@/href", "url": "/next"},
        ],
    }


def encode_chunked(body):
    return b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            make_response_record(
                PAGE.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
            ),
            PAGE_TEXT,
        ),
        (
            make_response_record(f'<meta charset="cp1252">{PAGE}'.encode("cp1252")),
            PAGE_TEXT,
        ),
        (
            make_response_record(
                PAGE.encode(), "Content-Type: text/html; charset=nonsense"
            ),
            PAGE_TEXT,
        ),
        (
            make_response_record(
                gzip.compress(PAGE.encode()), "Content-Encoding: gzip"
            ),
            PAGE_TEXT,
        ),
        (
            make_response_record(
                encode_chunked(PAGE.encode()), "Transfer-Encoding: chunked"
            ),
            PAGE_TEXT,
        ),
        (make_response_record(PAGE.encode(), "Transfer-Encoding: chunked"), PAGE_TEXT),
        (
            make_response_record(b"a <b>\r\n\r\nWARC/1.0", "Content-Type: text/plain"),
            "a <b>\r\n\r\nWARC/1.0",
        ),
        (make_response_record(b"<p>word</p>" * 100_000), "\n".join(["word"] * 100_000)),
        (make_response_record(b""), ""),
    ],
    ids=range(9),
)
def test_payloads_are_decoded(source, text):
    _, conversion = _derive_from_record(source)
    assert (
        parse_record(conversion["record"]).body.decode(),
        conversion["problem"],
    ) == (text, None)


def test_malformed_records_are_reported_without_raising(spark):
    derived_df = build_derivative_records(
        spark,
        None,
        make_response_record(b"whole")[:-8],
        make_response_record(b"a", Type="request"),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
        make_response_record(b"\xff", "Content-Encoding: gzip"),
        make_response_record(b"a", "Content-Type: x/y", Block_Digest=sha1(b"b")),
        make_response_record(b"a", "Content-Type: x/y", Payload_Digest=sha1(b"b")),
    )
    assert [
        tuple(row)
        for row in derived_df.select("number", "record_type", "problem").collect()
    ] == [
        (0, None, "no WARC header"),
        (1, None, "block is cut off"),
        (3, "metadata", None),
        (4, "metadata", "payload cannot be decompressed"),
        (5, "metadata", "block digest does not match"),
        (6, "metadata", "payload digest does not match"),
    ]
    assert build_derivative_records(spark).collect() == []


def test_decompression_bomb_is_reported(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_PAYLOAD_BYTES", 1000)
    (metadata,) = _derive_from_record(
        make_response_record(gzip.compress(bytes(10**6)), "Content-Encoding: gzip")
    )
    assert metadata["problem"] == "payload is too large once decompressed"


@given(
    st.lists(
        st.sampled_from(
            [*"<>![]-&#;/= \"'ax0", "script", "CDATA[", "title", "&#xD800;"]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_page_parser_does_not_raise_on_arbitrary_markup(fragments):
    assert isinstance(Page("".join(fragments)).text, str)


@pytest.mark.parametrize(
    "markup", ["<![x]>", "<![ ", "<!-- cut", "<a " * 50_000, "<a href='"], ids=range(5)
)
def test_malformed_and_truncated_markup_is_excluded_from_text(markup):
    assert Page(f"&#{'9' * 5000};{markup}").text == "\N{REPLACEMENT CHARACTER}"


def test_archives_round_trip_through_files(spark, tmp_path):
    sources = [
        make_response_record(f"<p>page {number}".encode(), number=number)
        for number in (1, 2, 3, 3)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(sources[:2]))
    gzip_members = b"".join(map(gzip.compress, sources[2:]))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip_members + gzip.compress(sources[0])[:30]
    )
    derived_df = derive_records(read_archives(spark, str(tmp_path)))
    assert write_archives(derived_df, str(tmp_path / "out")) == 8
    written_records = sorted(
        row.record for row in read_archives(spark, str(tmp_path / "out")).collect()
    )
    assert written_records == sorted(
        row["record"] for source in sources for row in _derive_from_record(source)
    )
    assert derived_df.where("problem IS NOT NULL").count() == 1
    with pytest.raises(FileExistsError):
        write_archives(derived_df, str(tmp_path / "out"))
