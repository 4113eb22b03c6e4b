"""Web archives (WARC 1.1) compressed with Zstandard: one frame for each record.

An archive may begin with a skippable frame that holds the dictionary of all its records.  Each
Spark task reads or writes whole archives as streams, and holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktide.llm.components import stored
from clicktide.session import scratch_dir
from clicktide.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records from which an archive's dictionary is made, and the dictionary's largest size.
SAMPLED_RECORDS, DICTIONARY_BYTES = 200, 1 << 16
RECORDS = ("archive string, record long, record_id string, record_type string, uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary, "
           "problem string")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def make_record(row, date: str) -> bytes:
    """A response record, or a revisit record without payload if the row refers to another."""
    payload = b"" if row.refers_to else bytes(row.payload)
    kind = "revisit" if row.refers_to else "response"
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode() + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": date,
              "WARC-Target-URI": quote(row.uri, safe=":/?#[]@!$&'()*+,;=%~") if row.uri else None,
              "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
              "WARC-Refers-To": f"<{row.refers_to}>" if row.refers_to else None,
              "WARC-Profile": PROFILE if row.refers_to else None,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write an archive for each partition to ``folder``, which all executors must share.

    ``records`` has ``record_id`` (a URI), ``uri``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``, null but for revisits.  Returns the archives' names
    and record counts.  An archive gets its name when it is complete, so that a task that is
    run again replaces it.  An empty partition writes none.
    """
    def write(frames):
        rows = chain.from_iterable(frame.itertuples(index=False) for frame in frames)
        made = (make_record(row, date) for row in rows)
        first = list(islice(made, SAMPLED_RECORDS))
        if not first:
            return
        files, path = open_folder(folder)
        files.create_dir(path)
        name = f"{path}/part-{TaskContext.get().partitionId():06d}.warc.zst"
        draft = f"{name}.{uuid.uuid4().hex}.draft"
        dictionary, count = train(first), 0
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        with files.open_output_stream(draft, compression=None) as out:
            if dictionary:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for record in chain(first, made):
                out.write(compressor.compress(record))
                count += 1
        files.move(draft, name)
        yield pd.DataFrame({"archive": [name], "records": [count]})

    return records.select("record_id", "uri", "payload", "payload_bytes", "payload_digest",
                          "refers_to").mapInPandas(write, "archive string, records long")


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; none if they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:1 << 16] for r in records])
    except zstandard.ZstdError:
        return None


def frames(stream) -> Iterator[bytes | None]:
    """The content of every frame; None at the end if the last one is cut short or damaged."""
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<I", data[4:])[0])
        if content.startswith(ZSTD_FRAME):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = data or stream.read(1 << 14)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                yield None
                return
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError:
                yield None
                return
            data = frame.unused_data if frame.eof else stream.read(1 << 14)
        data = data or stream.read(1 << 14)
        yield b"".join(parts)


def parse_record(content: bytes | None) -> dict:
    """A record's fields; ``problem`` says what is wrong with it, if anything."""
    if content is None:
        return {"problem": "the frame is cut short or damaged"}
    head, mark, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip()
              for name, colon, value in (line.partition(":") for line in lines) if colon}
    found = {"record_id": fields.get("warc-record-id", "").strip("<>") or None,
             "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
             "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if not re.fullmatch(r"WARC/1\.[01]", version) or not mark:
        return found | {"problem": "no WARC header"}
    missing = [name for name in ("warc-record-id", "warc-type", "warc-date", "content-length")
               if not fields.get(name)]
    if missing:
        return found | {"problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not re.fullmatch("[0-9]+", length) or rest[int(length):] != b"\r\n\r\n":
        return found | {"problem": "the block doesn't have the stated length"}
    if found["record_type"] not in ("response", "revisit"):
        return found | {"payload": rest[:int(length)], "payload_bytes": int(length)}
    http, mark, payload = rest[:int(length)].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    size = int(stated[1]) if stated else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    found |= {"payload_bytes": size, "payload_digest": digest}
    if found["record_type"] == "revisit":
        return found
    if len(payload) != size:
        return found | {"problem": "the payload doesn't have the stated length"}
    if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        return found | {"problem": "the payload doesn't have the stated digest"}
    return found | {"payload": payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the ``.warc.zst`` archives in ``folder``.

    A record with a wrong header, length or digest comes with its ``problem``, and the records
    after it are read; after a damaged frame the archive's reading ends.  ``payloads=False``
    checks payloads but doesn't return them.
    """
    columns = [column.split()[0] for column in RECORDS.split(", ")]

    def read(batches):
        for archive in chain.from_iterable(batch["path"] for batch in batches):
            files, path = open_folder(archive)
            with files.open_input_stream(path, compression=None) as stream:
                numbered = enumerate(frames(stream))
                while part := list(islice(numbered, 100)):
                    rows = [{"archive": archive, "record": number} | parse_record(content)
                            for number, content in part]
                    frame = pd.DataFrame(rows).reindex(columns=columns)
                    if not payloads:
                        frame["payload"] = None
                    frame["payload_bytes"] = frame["payload_bytes"].astype("Int64")
                    yield frame.astype(object).where(frame.notna(), None)

    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(
        folder).select("path")
    return names.mapInPandas(read, RECORDS)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records of ``page_id``, ``url``, ``html``; a null page is empty.

    Pages whose payloads are equal, and have ``least_bytes`` or more, are revisits of the one
    with the smallest id.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("hex"))
    first = pages.select(F.sha1(payload).alias("hex"), "page_id").groupBy("hex").agg(
        F.min("page_id").alias("first"))
    again = (F.col("first") < F.col("page_id")) & (F.col("payload_bytes") >= least_bytes)

    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda digest: base64.b32encode(bytes.fromhex(digest)).decode())

    return rows.join(first, "hex").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), "uri",
        F.when(~again, F.col("payload")).alias("payload"), "payload_bytes",
        base32("hex").alias("payload_digest"),
        F.when(again, F.concat(F.lit("urn:page:"), "first")).alias("refers_to"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all stored pages to archives in the shared folder, and list what they hold."""
    folder = scratch_dir(spark, "archives")
    written = stored(write_archives(page_records(read_table(spark, base, "pages")), folder),
                     "archive-names")
    if written.isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string,"
                                     " record_type string, refers_to long, problem string")

    def page(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("long")

    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
