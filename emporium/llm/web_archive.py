"""Web archives in ZIP packages: writing pages, and range-reading their records.

A package holds stored (uncompressed) members: ``archive/data.warc.gz``, in which
every WARC record is a gzip stream of its own, and ``indexes/index.cdx``, one line
per record with its place in the archive. A reader finds the members through the
package's central directory, with ZIP64 where sizes or counts need it, and then
reads single records by byte range. Nothing is extracted.

Pages whose payload has been archived already become ``revisit`` records.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.joins import spread_lookup
from emporium.session import new_run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALL_PAYLOAD = 100
RECORDS_AT_ONCE = 64
WHEN = "2000-01-01T00:00:00Z"  # used where a crawl time is not known


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI or an absolute path."""
    if location.startswith("file:"):
        location = "/" + location[5:].lstrip("/")
    return fs.FileSystem.from_uri(location)


def _record(page: dict) -> bytes:
    """One WARC record; a revisit has the response's HTTP head but no payload."""
    payload = (page["html"] or "").encode("utf-8", "replace")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
           f"Content-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # Line breaks in an address would break the head.
    url = "".join((page["url"] or "").split())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{page['page_id'] or ''}>", f"WARC-Target-URI: {url}",
            f"WARC-Date: {WHEN}", f"WARC-Payload-Digest: sha256:{page['payload_digest']}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one package per task; returns (package, records), one row per package.

    Of pages with equal payloads of at least ``SMALL_PAYLOAD`` bytes, that with
    the smallest page_id is a response and the others are revisits of it. File
    names are new for each attempt of a task, so an attempt that was lost or
    repeated leaves at most a file that no row names.
    """
    digested = pages.select("page_id", "url", "html", F.sha2(
        F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256).alias("payload_digest"))
    firsts = digested.where(F.octet_length("html") >= SMALL_PAYLOAD) \
        .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("payload_digest", "first")
    records = spread_lookup(digested, firsts, ["payload_digest"], F.col("page_id")) \
        .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first").cast("string"))).drop("first")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        batch = next(batches, None)
        if batch is None:
            return
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                while batch is not None:
                    for page in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                        member = gzip.compress(_record(page), 6, mtime=0)
                        archive.write(member)
                        index.append(f"{page['page_id']} {at} {len(member)}\n")
                        at += len(member)
                    batch = next(batches, None)
            package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        yield pd.DataFrame({"package": [f"{folder}/{name}"], "records": [len(index)]})

    return records.select(F.col("page_id").cast("string"), "url", "html", "payload_digest", "refers_to") \
        .mapInPandas(write, "package string, records long")


def read_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member, from the central directory."""
    tail_at = max(0, size - 66_000)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF) \
            and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra, end_of_extra = at + 46 + name_length, at + 46 + name_length + extra_length
        while extra + 4 <= end_of_extra:
            kind, extra_size = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # the 64-bit values of those fields that are full
                wide = list(struct.unpack_from(f"<{extra_size // 8}Q", directory, extra + 4))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                offset = wide.pop(0) if offset == 0xFFFFFFFF else offset
            extra += 4 + extra_size
        if method == 0:
            file.seek(offset + 26)
            local_name, local_extra = struct.unpack("<HH", file.read(4))
            members[name] = (offset + 30 + local_name + local_extra, packed)
        at = end_of_extra + comment_length
    return members


def parse_record(record: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = fields["WARC-Payload-Digest"].removeprefix("sha256:")

    def number(name: str) -> int | None:
        digits = fields[name].strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b"Content-Length: ")[2])
        return {"page_id": number("WARC-Record-ID"), "payload_bytes": length,
                "payload_digest": declared, "record_type": "revisit", "refers_to": number("WARC-Refers-To")}
    digest = hashlib.sha256(payload).hexdigest()
    if digest != declared:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not have the payload that it declares")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": len(payload),
            "payload_digest": digest, "record_type": "response", "refers_to": None}


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per record of the packages named in column ``package``."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for location in (p for batch in batches for p in batch["package"]):
            store, path = open_store(location)
            with store.open_input_file(path) as file:
                members = read_members(file, file.size())
                start, length = members[INDEX]
                file.seek(start)
                ranges = [tuple(map(int, line.split()[-2:])) for line in file.read(length).splitlines()]
                archive = members[ARCHIVE][0]
                for first in range(0, len(ranges), RECORDS_AT_ONCE):
                    rows = []
                    for at, size in ranges[first:first + RECORDS_AT_ONCE]:
                        file.seek(archive + at)
                        rows.append(parse_record(gzip.decompress(file.read(size))))
                    yield pd.DataFrame(rows, columns=columns, dtype=object) \
                        .astype({"page_id": "Int64", "refers_to": "Int64"})

    return packages.select("package").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to packages in the shared folder and read every record back.

    One row per page: (page_id, payload_bytes, payload_digest, record_type,
    refers_to). A NULL html is an empty payload and a NULL url an empty address.
    Repeated rows each have a record, and a page without a page_id is a response
    without one. An empty table gives an empty result.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    # The list of packages is stored, so that no later step writes them anew.
    packages = write_archives(pages, folder).checkpoint()
    # Each package stays with a task of its own, as when it was written.
    return read_archives(packages)
