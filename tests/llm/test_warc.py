"""Archives written and read back, and archives damaged on purpose for these tests."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from clicktide.llm import warc
from clicktide.session import scratch_dir

SCHEMA = "page_id long, url string, html string, payload string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pages(spark, texts):
    return spark.createDataFrame([(i, f"http://a.example/é {i}", t, "x")
                                  for i, t in enumerate(texts)], SCHEMA)


def test_round_trip_with_revisits(spark, tmp_path):
    texts = ["<p>one</p>", None, "", "long é " * 50_000, "<p>one</p>", "two\r\n\r\n", "<p>one</p>"]
    texts += [f"<html><body>page {i} of this site</body></html>" for i in range(600)]
    folder = scratch_dir(spark, "test-archives")
    rows = warc.page_records(pages(spark, texts)).repartition(2)
    assert sum(r.records for r in warc.write_archives(rows, folder).collect()) == len(texts)
    found = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, data = found[f"urn:page:{i}"], (text or "").encode()
        first = [t or "" for t in texts].index(text or "")
        assert (row.problem, row.payload_bytes, row.payload_digest) == (None, len(data), digest(data))
        assert row.record_type == ("response" if first == i else "revisit")
        assert row.refers_to == (None if first == i else f"urn:page:{first}")
        assert row.payload == (data if first == i else None)


def test_short_payloads_are_never_revisits(spark):
    rows = warc.page_records(pages(spark, ["ab", "ab", "long", "long"]), least_bytes=3).collect()
    assert {r.record_id for r in rows if r.refers_to} == {"urn:page:3"}


def record(**changes) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2024-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha1:{digest(b'hi')}", "Content-Length": str(len(block))} | changes
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("content, problem", [
    (record(), None), (b"", "no WARC header"), (b"HTTP/1.1 200\r\n\r\n", "no WARC header"),
    (record(**{"Content-Length": "7"}), "the block doesn't have the stated length"),
    (record(**{"Content-Length": "x"}), "the block doesn't have the stated length"),
    (record(**{"WARC-Date": ""}), "no warc-date"), (None, "the frame is cut short or damaged"),
    (record(**{"WARC-Payload-Digest": "sha1:AAAA"}), "the payload doesn't have the stated digest"),
])
def test_validation(content, problem):
    assert warc.parse_record(content).get("problem") == problem


def test_dictionary_in_its_own_frame_and_damaged_end():
    records = [record(**{"WARC-Record-ID": f"<urn:{i}>"}) for i in range(300)]
    dictionary = warc.train(records)
    pack = zstandard.ZstdCompressor(dict_data=dictionary).compress
    plain = dictionary.as_bytes()
    for content in (plain, zstandard.ZstdCompressor().compress(plain)):
        data = struct.pack("<II", warc.DICTIONARY_FRAME, len(content)) + content
        data += b"".join(map(pack, records))
        assert list(warc.frames(io.BytesIO(data))) == records
        assert list(warc.frames(io.BytesIO(data[:-5])))[-2:] == [records[-2], None]
    no_dictionary = b"".join(map(zstandard.ZstdCompressor().compress, records))
    assert list(warc.frames(io.BytesIO(no_dictionary))) == records
    assert list(warc.frames(io.BytesIO(b""))) == []


def test_empty_table(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0
