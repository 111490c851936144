import gzip
import json
import re
from base64 import b32encode
from hashlib import sha1

import pytest

from coldlake.llm.shared_files import write_file
from coldlake.llm.warc import Archive, with_revisited_payloads
from coldlake.llm.warc_records import Page, serialize_record, unpacked_record
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id
from tests.support import assert_rows, create_df, utc

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = utc("2022-09-30 18:00")


def write_test_archive(spark, folder, rows, **options):
    return Archive.write(
        create_df(spark, PAGE_SCHEMA, *rows),
        str(folder / "an archive"),
        CAPTURE_TIME,
        **options,
    )


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", *zip(urls))


def test_pages_round_trip(spark, tmp_path):
    # Synthetic page content and URL that mimic WARC record framing.
    fake_record = "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        fake_record,
        fake_record,
        "http://a.org/" + "é" * 1_000_000,
    ]
    rows = [(page_id, text, text) for page_id, text in enumerate(texts)]
    records_df = write_test_archive(spark, tmp_path, rows).read_urls(
        create_urls_df(spark, *texts)
    )
    columns = ("url", "payload", "payload_bytes", "payload_digest")
    payloads = [(text or "").encode() for text in texts]
    assert collect_by_id(
        with_revisited_payloads(records_df, records_df), *columns, key="page_id"
    ) == {
        page_id: (
            texts[page_id],
            payload,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
        )
        for page_id, payload in enumerate(payloads)
    }


def test_deduplicates_payloads_meeting_min_size_to_lowest_page_id(spark, tmp_path):
    pages = [
        (5, "long"),
        (0, "long"),
        (0, "long"),
        (None, "long"),
        (7, "ab"),
        (8, "ab"),
    ]
    rows = [(page_id, "http://a.org/", html) for page_id, html in pages]
    assert_rows(
        write_test_archive(spark, tmp_path, rows, min_revisit_bytes=4)
        .read_all()
        .select("page_id", "record_type", "refers_to"),
        *((page_id, "response", None) for page_id in (0, 0, 7, 8)),
        *((page_id, "revisit", 0) for page_id in (5, None)),
    )


def test_writes_standard_gzipped_warc(spark, tmp_path):
    write_test_archive(
        spark,
        tmp_path,
        [(1, "http://a.org/1", "<p>same"), (2, "http://a.org/2", "<p>same")],
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert (content.count(b"WARC/1.1\r\n"), content.count(b"<p>same\r\n\r\n")) == (2, 1)
    response_id = re.search(rb"response\r\nWARC-Record-ID: (<urn:uuid:.+>)", content)[1]
    assert b"WARC-Refers-To: " + response_id in content


def test_lookup_prunes_index_blocks_by_key_range(spark, tmp_path):
    hosts = ["a.org", "m.a.org", "ab.org", "a.com"]
    rows = [
        (page_id, f"http://{hosts[page_id % 4]}/{page_id}", str(page_id))
        for page_id in range(200)
    ]
    archive = write_test_archive(spark, tmp_path, rows, block_lines=10, file_bytes=5000)
    assert len(list(tmp_path.rglob("*.warc.gz"))) > 10
    urls_by_id = collect_by_id(archive.read_domain("A.org"), "url", key="page_id")
    assert sorted(urls_by_id) == [page_id for page_id in range(200) if page_id % 4 < 2]

    # Deliberately zero out all blocks whose key range excludes the lookup key.
    for shard in spark.read.parquet(f"{archive.folder}/index/shards").collect():
        index_dir = tmp_path / "an archive" / "index"
        content = bytearray((index_dir / shard.blocks).read_bytes())
        for min_key, max_key, offset, length in json.loads(
            (index_dir / shard.directory).read_text()
        ):
            if not min_key <= "org,ab)/42" <= max_key:
                content[offset : offset + length] = bytes(length)
        (index_dir / shard.blocks).write_bytes(content)
    urls_df = create_urls_df(
        spark, "https://AB.org/42#top", "http://ab.org/42", "http://z.zone/"
    )
    assert_rows(archive.read_urls(urls_df).select("page_id", "payload"), (42, b"42"))


def test_handles_skewed_url_and_payload(large_cluster, tmp_path):
    pages_df = large_cluster.range(12_000).selectExpr(
        "id AS page_id", "'http://a/' url", "'p' html"
    )
    archive = Archive.write(
        pages_df, str(tmp_path / "hot"), CAPTURE_TIME, block_lines=100
    )
    assert (
        len(list(tmp_path.rglob("*.cdxj.gz")))
        > 8
        < len(list(tmp_path.rglob("*.warc.gz")))
    )
    assert_rows(
        archive.read_urls(pages_df).groupBy("refers_to").count(), (None, 1), (0, 11_999)
    )


def test_files_roll_over_at_record_limit(spark, tmp_path):
    pages_df = spark.range(25, numPartitions=1).selectExpr(
        "id page_id", "'http://a/' url", "'' html"
    )
    archive = Archive.write(
        pages_df, str(tmp_path / "tiny"), CAPTURE_TIME, file_records=10
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    ]
    assert sorted(content.count(b"WARC/1.1\r\n") for content in contents) == [5, 10, 10]
    assert_rows(archive.read_all().select("page_id"), *zip(range(25)))


def test_empty_archive_is_not_overwritten(spark, tmp_path):
    assert write_test_archive(spark, tmp_path, []).read_all().isEmpty()
    with pytest.raises(FileExistsError):
        write_test_archive(spark, tmp_path, [])


def test_task_retries_produce_one_complete_file(tmp_path):
    def fail_after_first_chunk():
        yield b"a"
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_file(tmp_path.as_uri(), ".gz", fail_after_first_chunk())
    names = {write_file(tmp_path.as_uri(), ".gz", [b"a", b"b"]) for _ in range(2)}
    assert [(file.name, file.read_bytes()) for file in tmp_path.glob("*.gz")] == [
        (*names, b"ab")
    ]


@pytest.mark.parametrize("damage", [b"jello", b"hello!"])
def test_rejects_corrupt_record(damage):
    # The record is corrupted on purpose.
    record = gzip.decompress(
        serialize_record(Page(1, "http://a.org/"), b"hello", "2022-09-30T18:00:00Z")
    )
    with pytest.raises(ValueError):
        unpacked_record(gzip.compress(record.replace(b"hello", damage)))
