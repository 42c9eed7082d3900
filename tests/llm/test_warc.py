import gzip
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, substring_index

from stayflow.llm.queries import archived_pages
from stayflow.llm.warc import read_warc, write_warc
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, run_statement


def make_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def make_record_like_payloads() -> list[bytes]:
    """Return synthetic payloads that resemble WARC records.

    Includes a valid record sequence, a record that ends at a real record boundary, and malformed records.
    """
    return [
        b"plain",
        make_warc_record(b"quoted") * 8,
        make_warc_record(b"ends where its host does")[:-4],
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n",
        b"WARC/1." * 50,
        gzip.compress(make_warc_record(b"packed")) * 3,
        b"",
        bytes(range(256)) * 5,
    ]


@pytest.mark.parametrize("range_bytes", [61, 700, 1 << 20])
def test_ignores_records_embedded_in_payloads_for_any_range_size(
    spark, tmp_path, range_bytes
):
    expected = []
    # Compression level 0 leaves gzip members embedded in the payloads visible in the file.
    for name, encode in (
        ("a b.warc", bytes),
        ("c.warc.gz", lambda content: gzip.compress(content, 0)),
    ):
        content = b""
        for payload in make_record_like_payloads():
            expected.append((name, len(content), payload))
            content += encode(make_warc_record(payload))
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    records_df = read_warc(spark, str(tmp_path), range_bytes)
    assert_rows_equal(
        records_df.select(substring_index("file", "/", -1), "offset", "payload"),
        expected,
    )


# The corrupt files are synthetic.
@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", (make_warc_record(b"x" * 200) * 3)[:-50]),
        ("gap.warc", make_warc_record(b"x" * 200) + b"junk" + make_warc_record(b"y")),
        ("whole.warc.gz", gzip.compress(make_warc_record(b"x") * 2, mtime=0)),
    ],
    ids=["cut", "gap", "one-member"],
)
def test_corrupt_file_raises_instead_of_dropping_records(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_warc(spark, str(tmp_path), 300).collect()


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_pages_round_trip_byte_for_byte(spark, tmp_path, gzip_level):
    htmls = [
        *EDGE_CASE_TEXTS,
        make_warc_record(b"quoted").decode(),
        "a\r\n\r\nb",
        generate_text(1, 200_000),
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    edge_rows = [
        (90, None, "a"),
        (90, None, "a"),
        (91, "x\r\nPage-ID: 5", "b"),
        (92, "y" * 70_000, "c"),
        (None, "z", "d"),
    ]
    pages_df = make_df(spark, rows + edge_rows, "pages").withColumn(
        "payload", lit("stale")
    )
    write_warc(pages_df, str(tmp_path), gzip_level=gzip_level)
    headers = col("headers")
    actual_df = read_warc(spark, str(tmp_path), 300_000)
    actual_df = actual_df.select(
        headers["page-id"].cast("long"),
        headers["warc-target-uri"],
        col("payload").cast("string"),
    )
    expected = [(90, "about:blank", "a"), (91, "x%0D%0APage-ID: 5", "b"), edge_rows[3]]
    assert_rows_equal(
        actual_df,
        [(page_id, url, html or "") for page_id, url, html in rows] + expected,
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_revisit_record_references_response_and_has_no_payload(spark, tmp_path):
    pages_df = make_df(
        spark, [(1, "http://a/", "x" * 1000), (2, "http://b/", "x" * 1000)], "pages"
    )
    write_warc(
        pages_df, str(tmp_path), datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    )
    revisit, response = (
        read_warc(spark, str(tmp_path)).orderBy(col("headers")["page-id"]).collect()
    )
    assert (revisit.headers["warc-type"], revisit.payload, len(response.payload)) == (
        "revisit",
        b"",
        1000,
    )
    assert (
        revisit.headers["warc-refers-to"]
        == response.headers["warc-record-id"]
        != revisit.headers["warc-record-id"]
    )
    assert revisit.headers["warc-refers-to-target-uri"] == "http://b/"
    assert (
        revisit.headers["warc-refers-to-date"]
        == response.headers["warc-date"]
        == "2026-01-02T03:04:05Z"
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*.warc.gz")
    )


def test_archived_pages_matches_sql_spec(spark, any_corpus):
    assert_rows_equal(
        archived_pages(spark, any_corpus), run_statement("archived_pages", any_corpus)
    )
