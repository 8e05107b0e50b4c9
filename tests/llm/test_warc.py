"""Test lossless WARC round trips and corruption detection, using deliberately corrupted files."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from fundloom.llm import warc
from fundloom.llm.queries import warc_round_trip
from tests.llm.corpus import records, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(
    block: bytes, content_length: int | None = None, digest_of: bytes | None = None
) -> bytes:
    digest = hashlib.sha256(digest_of or block).hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha256:{digest}\r\n"
    )
    header += f"Content-Length: {content_length or len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n\x00"
    large_html = random.Random(0).randbytes(5_000_000).hex()
    html_by_id = {
        None: "same",
        -1: None,
        2: "",
        3: "same",
        4: edge_case_html,
        5: "same",
        6: large_html,
        7: "same",
    }
    rows = [
        (i, None if i == 2 else f"http://a.example/{i}\r\nX: y", html_by_id[i])
        for i in [*html_by_id, 3, 7]
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, PAGES_SCHEMA), "payload", "original", "content"
    )
    warc.write_archives(pages_df, str(tmp_path))
    resolved_df = warc.resolve_revisits(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    )
    id_columns = [
        warc.extract_page_id(name).alias(f"{name}_page")
        for name in ("record_id", "refers_to")
    ]
    actual = records(resolved_df.select(*id_columns, "*"))

    expected_refs = [
        (None, None),
        (-1, None),
        (2, -1),
        (3, None),
        (3, None),
        (4, None),
        (5, 3),
    ]
    expected_refs += [(6, None), (7, 3), (7, 3)]
    assert [
        (row["record_id_page"], row["refers_to_page"]) for row in actual
    ] == expected_refs
    for row in actual:
        payload = (html_by_id[row["record_id_page"]] or "").encode()
        assert (row["payload"], row["payload_bytes"]) == (payload, len(payload))
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row["record_type"] == ("revisit" if row["refers_to"] else "response")
    assert [row["url"] for row in actual[1:3]] == [
        "http://a.example/-1%0D%0AX:%20y",
        "about:blank",
    ]
    archive_content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_content.count(b"\r\n\r\nsame\r\n\r\n") == 3


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(i, "u", "ab" if i < 2 else "abc") for i in range(4)], PAGES_SCHEMA
    )
    records_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    )
    assert records_df.filter("record_type = 'revisit'").count() == 1
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    "by_default", [False, True], ids=["named", "default file system"]
)
def test_writes_archives_to_file_system_configured_only_in_spark(
    spark, settings, tmp_path, by_default
):
    rows = [(1, "u", "a"), (2, "u", "a"), (3, None, None)]
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    mount_table = f"mounts{by_default:d}"
    mounts = {
        "/lake": tmp_path,
        (checkpoint_dir := spark.conf.get("spark.checkpoint.dir")): checkpoint_dir,
    }
    mount_conf = {
        f"fs.viewfs.mounttable.{mount_table}.link.{mount_point}": f"file://{target}"
        for mount_point, target in mounts.items()
    }
    default_fs_conf = {"fs.defaultFS": f"viewfs://{mount_table}"} if by_default else {}
    lake_path = "/lake" if by_default else f"viewfs://{mount_table}/lake"
    with settings(mount_conf | default_fs_conf):
        actual = records(
            warc_round_trip(spark, lake_path, f"{lake_path}/archives").drop(
                "payload_digest"
            )
        )
    expected = [
        (1, 1, "response", None),
        (2, 1, "revisit", 1),
        (3, 0, "response", None),
    ]
    assert [tuple(row.values()) for row in actual] == expected
    assert any((tmp_path / "archives").glob("*.warc.gz"))


def test_archives_roll_over_at_record_boundaries_for_any_record_size(spark, tmp_path):
    htmls = [
        *(random.Random(n).randbytes(1_100_000).hex() for n in range(2)),
        "x" * (1 << 24),
    ]
    pages_df = table(
        spark,
        [(i, None, html) for i, html in enumerate(htmls)],
        PAGES_SCHEMA,
        partitions=1,
    )
    archives = warc.write_archives(pages_df, str(tmp_path), archive_bytes=1)
    sizes_df = warc.read_archives(archives, payloads=False, strict=True).select(
        "payload_bytes"
    )
    assert [row["payload_bytes"] for row in records(sizes_df)] == list(map(len, htmls))
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    assert [content.count(b"WARC/1.1") for content in file_contents] == [1, 1, 1]


@pytest.mark.parametrize("max_loaded", [1 << 20, 0], ids=["loaded", "streamed"])
def test_reports_corrupt_records_and_continues_reading(
    spark, tmp_path, monkeypatch, max_loaded
):
    monkeypatch.setattr(warc, "MAX_LOADED_BYTES", max_loaded)
    valid = make_gzip_member(b"good")
    corrupted = valid[:30] + bytes([valid[30] ^ 0xFF]) + valid[31:]
    members = [
        valid,
        corrupted,
        valid,
        make_gzip_member(b"long", 2),
        make_gzip_member(b"a", digest_of=b"b"),
    ]
    members += [gzip.compress(b"other"), valid, valid[:-5]]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    archives = warc.list_archives(spark, str(tmp_path))
    actual = records(
        warc.read_archives(archives).select("offset", "problem", "payload")
    )
    assert [row["problem"] or row["payload"] for row in actual] == [
        *(
            b"good",
            "broken gzip member",
            b"good",
            "wrong content length",
            "wrong block digest",
        ),
        *("not a WARC record", b"good", "broken gzip member"),
    ]
    assert [row["offset"] for row in actual] == [
        len(b"".join(members[:i])) for i in range(8)
    ]
    with pytest.raises(PythonException, match="broken gzip member"):
        warc.read_archives(archives, strict=True).collect()


def test_empty_input_returns_no_records(spark, store):
    archives = warc.write_archives(table(spark, [], PAGES_SCHEMA), store)
    assert warc.resolve_revisits(warc.read_archives(archives)).count() == 0
