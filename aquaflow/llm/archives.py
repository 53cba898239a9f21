"""Legacy ARC archives converted to WARC, with repeated payloads as revisits.

An ARC record is a header line and a declared number of bytes; the line's
fields depend on the file's version.  WARC asks for more than ARC has, so the
converter derives it: record ids from a record's place, timestamps from the
14-digit dates, types from the content, digests from the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.llm.shared import NewFile, file_system, new_folder, stored
from aquaflow.session import importable_on_workers

#: Payloads below this size are always stored.
REVISIT_BYTES = 100
#: HTTP header whose integer names a record and orders equal payloads.
KEY_HEADER = "X-Record-Key"
#: Fields of the header line by version, between the address and the length.
FIELDS = {1: ("ip", "date", "mime"),
          2: ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename")}
LEVEL = 3


class ArcRecord(NamedTuple):
    """One archived document; ``position`` counts the file's records from 0."""

    position: int
    url: str
    ip: str
    date: str
    mime: str
    content: bytes


def read_arc(source) -> Iterator[ArcRecord]:
    """The records behind the version block of an open, unpacked ARC stream.

    An address may contain spaces, so fields are counted from the line's end.
    A record shorter than its declared length is an error.
    """
    version, position = 1, -1
    while line := source.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        names = FIELDS[version]
        parts = text.rsplit(" ", len(names) + 1)
        if position < 0 and not text.startswith("filedesc:"):
            raise ValueError(f"no version block: {text[:100]}")
        if position < 0:
            parts = text.split(" ")
        if not parts[-1].isdigit() or position >= 0 and len(parts) != len(names) + 2:
            raise ValueError(f"not a header line of version {version}: {text[:200]}")
        content = source.read(int(parts[-1]))
        if len(content) != int(parts[-1]):
            raise ValueError(f"record ends early: {text[:200]}")
        if position < 0:
            version = int(content.split(b" ", 1)[0])
            if version not in FIELDS:
                raise ValueError(f"unknown version {version}")
        else:
            field = dict(zip(names, parts[1:-1], strict=True))
            yield ArcRecord(position, parts[0], field["ip"], field["date"], field["mime"], content)
        position += 1


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its blank line) and payload; without a head all is payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def header(head: bytes, name: str) -> str | None:
    """The value of a header, whatever the case of its name."""
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def timestamp(date: str) -> str:
    """A 14-digit date as WARC writes it; missing digits are the earliest."""
    d = date + "19700101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(file: str, position: int) -> str:
    """The same place in the same file has the same id in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{position}')}>"


def _warc(fields: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n",
                         LEVEL, mtime=0)


def _files(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    fs, root = file_system(folder)
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
                   if i.base_name.endswith(ending))
    files = spark.createDataFrame([(n,) for n in names], "file string")
    return files.repartition(max(1, len(names)), "file")


def _table(rows: list[tuple], names: str, kinds: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names.split())


def convert(spark: SparkSession, folder: str) -> str:
    """Write a ``.warc.gz`` file for each ``.arc.gz`` file of ``folder``; returns the new folder.

    Of records with equal payloads of at least ``REVISIT_BYTES`` bytes the one
    with the smallest key (then file and place) is stored and the others refer
    to it.  Keys come from the HTTP header ``KEY_HEADER``; records without it
    come last.  The payloads stay in the files: only digests are shuffled.
    """
    out = new_folder(spark, "warc")
    text, number = pa.string(), pa.int64()

    def scan(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                fs, root = file_system(folder)
                rows = []
                with fs.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for r in read_arc(source):
                        head, payload = split_http(r.content)
                        if len(payload) >= REVISIT_BYTES:
                            key = header(head, KEY_HEADER)
                            rows.append((name, r.position, int(key) if key else None, hashlib.sha256(payload).hexdigest(),
                                         r.url, timestamp(r.date)))
                yield _table(rows, "file position key digest url date", [text, number, number, text, text, text])

    files = _files(spark, folder, ".arc.gz")
    records = stored(files.mapInArrow(scan, "file string, position long, key long, digest string, url string, date string"),
                     "arc-records")
    place = F.struct(F.col("key").isNull().alias("keyless"), "key", "file", "position", "url", "date")
    firsts = records.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (records.join(firsts, "digest").where("file != first.file OR position != first.position")
             .groupBy("file").agg(F.collect_list(F.struct("position", "first.file", "first.position", "first.url",
                                                          "first.date")).alias("again")))

    def write(batches):
        for batch in batches:
            for name, again in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                refers = {tuple(a.values())[0]: tuple(a.values())[1:] for a in again or ()}
                fs, root = file_system(folder)
                with (fs.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source,
                      NewFile(out, name.replace(".arc.gz", ".warc.gz")) as target):
                    target.write(_warc({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(name, -1),
                                        "WARC-Date": timestamp(""), "Content-Type": "application/warc-fields"},
                                       f"source: {name}\r\n".encode()))
                    for r in read_arc(source):
                        target.write(_converted(name, r, refers.get(r.position)))
                yield _table([(name,)], "file", [text])

    stored(files.join(again, "file", "left").select("file", "again").repartition(max(1, files.rdd.getNumPartitions()), "file")
           .mapInArrow(write, "file string"), "warc-files")
    return out


def _converted(file: str, r: ArcRecord, refers: tuple | None) -> bytes:
    head, payload = split_http(r.content)
    fields = {"WARC-Type": "response" if head else "resource", "WARC-Record-ID": record_id(file, r.position),
              "WARC-Date": timestamp(r.date), "WARC-Target-URI": r.url, "WARC-IP-Address": r.ip,
              "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
              "Content-Type": "application/http;msgtype=response" if head else r.mime}
    if not refers:
        return _warc(fields, r.content)
    first_file, position, url, date = refers
    fields |= {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "WARC-Refers-To": record_id(first_file, position), "WARC-Refers-To-Target-URI": url,
               "WARC-Refers-To-Date": date, "WARC-Payload-Length": str(len(payload))}
    return _warc(fields, head)


def read_warc(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open, unpacked WARC stream."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:100]!r}")
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, source.read(int(fields["Content-Length"]))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """A row per converted record of the WARC files of ``folder``.

    ``key``, ``url``, ``date``, ``record_type``, ``record_id``, ``refers_to``
    (the record id that a revisit names), ``payload_bytes`` and
    ``payload_digest`` (SHA-256 of the full payload, revisits included; of a
    stored payload it is computed anew and must equal the header's).
    """
    names = "key url date record_type record_id refers_to payload_bytes payload_digest"
    text, number = pa.string(), pa.int64()

    def scan(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                fs, root = file_system(folder)
                rows = []
                with fs.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for fields, block in read_warc(source):
                        kind = fields["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        head, payload = split_http(block)
                        key, digest = header(head, KEY_HEADER), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kind != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload: {fields['WARC-Record-ID']}")
                        size = int(fields.get("WARC-Payload-Length", len(payload)))
                        rows.append((int(key) if key else None, fields["WARC-Target-URI"], fields["WARC-Date"], kind,
                                     fields["WARC-Record-ID"], fields.get("WARC-Refers-To"), size, digest))
                yield _table(rows, names, [number, text, text, text, text, text, number, text])

    importable_on_workers(spark)
    return _files(spark, folder, ".warc.gz").mapInArrow(
        scan, "key long, url string, date string, record_type string, record_id string, refers_to string, "
              "payload_bytes long, payload_digest string")


def with_referred_keys(records: DataFrame) -> DataFrame:
    """``refers_to`` as the key of the record that a revisit names."""
    known = records.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("key").alias("_key"))
    return records.join(known, "refers_to", "left").drop("refers_to").withColumnRenamed("_key", "refers_to")
