"""Token-id files in which ids lie as bit or byte planes.

A file holds the ids of many texts in a row, cut into chunks of a fixed number
of ids.  The ids of a chunk are transposed: plane 0 has the lowest bit (or
byte) of every id, and so on.  High planes are nearly constant and low planes
alike in kind, so zstandard packs each plane better than whole ids.

Layout, integers little-endian::

    planes of chunk 0 | planes of chunk 1 | ... | index | index length (u64) | "IDPLANE1"

The index is zstandard-packed JSON with ``bits`` (1 or 8: width of a plane),
``chunk`` (ids per chunk), ``ids`` (ids in the file), ``planes`` (per chunk the
packed length of each plane), and ``docs`` (per text its document id, or null,
and its number of ids).  A reader finds any chunk, and any text, from it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaflow.llm.encoding import encoder, packed
from aquaflow.llm.shared import NewFile, file_system, new_folder, stored
from aquaflow.session import importable_on_workers

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 16
#: Rows of one result batch.
BATCH = 5_000


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The 32 bit planes or 4 byte planes of 32-bit ids, lowest first."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [plane.tobytes() for plane in raw.T]
    flags = np.unpackbits(raw, axis=1, bitorder="little")
    return [plane.tobytes() for plane in np.packbits(flags.T, axis=1, bitorder="little")]


def from_planes(planes: list[bytes], count: int, bits: int) -> np.ndarray:
    """The ids of :func:`to_planes`."""
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if bits == 1:
        flags = np.unpackbits(rows, axis=1, count=count, bitorder="little")
        rows = np.packbits(np.ascontiguousarray(flags.T), axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class IdFileWriter:
    """Writes texts' ids to an open binary stream."""

    def __init__(self, out, bits: int = 8, chunk_ids: int = CHUNK_IDS):
        self.out, self.bits, self.chunk_ids = out, bits, chunk_ids
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.waiting = bytearray()
        self.planes: list[list[int]] = []
        self.docs: list[tuple[int | None, int]] = []

    def _chunk(self, ids: bytes) -> None:
        planes = [self.pack(p) for p in to_planes(np.frombuffer(ids, "<u4"), self.bits)]
        self.planes.append([len(p) for p in planes])
        self.out.write(b"".join(planes))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one text's ids, given as little-endian 32-bit integers."""
        self.docs.append((doc_id, len(ids) // 4))
        self.waiting += ids
        step = 4 * self.chunk_ids
        full = len(self.waiting) // step * step
        for k in range(0, full, step):
            self._chunk(bytes(self.waiting[k:k + step]))
        if full:
            del self.waiting[:full]

    def close(self) -> None:
        """Write the rest and the index."""
        if self.waiting:
            self._chunk(bytes(self.waiting))
        index = self.pack(json.dumps({"bits": self.bits, "chunk": self.chunk_ids, "planes": self.planes,
                                      "ids": sum(n for _, n in self.docs), "docs": self.docs}).encode())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_texts(source) -> Iterator[tuple[int | None, bytes]]:
    """Document id and ids of every text of a seekable file, one chunk in memory at a time."""
    source.seek(0, 2)
    size = source.tell()
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete token-id file")
    length = int.from_bytes(tail[:8], "little")
    source.seek(size - 16 - length)
    unpack = zstandard.ZstdDecompressor().decompress
    index = json.loads(unpack(source.read(length)))
    source.seek(0)
    chunks, left = iter(index["planes"]), index["ids"]
    have, at = b"", 0
    for doc_id, n in index["docs"]:
        parts, need = [], 4 * n
        while need:
            if at == len(have):
                count = min(index["chunk"], left)
                have = from_planes([unpack(source.read(k)) for k in next(chunks)], count, index["bits"]).tobytes()
                at, left = 0, left - count
            take = min(need, len(have) - at)
            parts.append(have[at:at + take])
            at, need = at + take, need - take
        yield doc_id, b"".join(parts)


def write_id_files(docs: DataFrame, tokenizer: str, end_id: int, bits: int = 8,
                   chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Encode every text and write all ids, in ascending ``doc_id`` order, as files.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty, so it has only the end id; rows without ``doc_id`` come
    first; rows that share a ``doc_id`` all stay, in the order of their texts.
    Returns a row per file: ``folder``, ``file`` (names sort as the ids do),
    ``part``, ``n_docs`` and ``n_ids``.  An empty table has no files.
    """
    folder = new_folder(docs.sparkSession, "token-ids")
    end = packed([end_id])

    def write(batches):
        part, writer, place = TaskContext.get().partitionId(), None, None
        encode = encoder(tokenizer).encode
        try:
            for batch in batches:
                if batch.num_rows and writer is None:
                    place = NewFile(folder, f"part-{part:06d}.ids")
                    writer = IdFileWriter(place.__enter__(), bits, chunk_ids)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    writer.add(doc_id, encode(text.as_py() or "") + end)
            if writer:
                writer.close()
        except BaseException as e:
            if place:
                place.__exit__(type(e), e, None)
            raise
        if writer:
            place.__exit__(None, None, None)
            yield pa.RecordBatch.from_pydict({
                "folder": [folder], "file": [f"part-{part:06d}.ids"], "part": [part],
                "n_docs": [len(writer.docs)], "n_ids": [sum(n for _, n in writer.docs)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "folder string, file string, part long, n_docs long, n_ids long"),
                  "token-id-files")


def _with_starts(files: DataFrame) -> DataFrame:
    """One row per file is all that meets here, however many ids the files hold."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read(files: DataFrame, schema: str, value) -> DataFrame:
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                fs, root = file_system(row["folder"])
                start, rows = row["start"], []
                with fs.open_input_file(f"{root}/{row['file']}") as source:
                    for doc_id, ids in read_texts(source):
                        rows.append((doc_id, start, len(ids) // 4, value(ids)))
                        start += len(ids) // 4
                        if len(rows) == BATCH:
                            yield _batch(rows)
                            rows = []
                if rows:
                    yield _batch(rows)

    def _batch(rows):
        doc_id, start, n, values = zip(*rows, strict=True)
        kind = pa.int64() if schema.endswith("long") else pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                                           pa.array(n, pa.int64()), pa.array(values, kind)],
                                          ["doc_id", "start", "n_tokens", schema.split(", ")[-1].split()[0]])

    importable_on_workers(files.sparkSession)
    files = _with_starts(files)
    return files.repartition(max(1, files.count()), "part").mapInArrow(read, schema)


def read_ids(files: DataFrame) -> DataFrame:
    """The texts of written files: ``doc_id``, ``start`` (ids before it in all
    files), ``n_tokens`` and the ``ids`` themselves."""
    return _read(files, "doc_id long, start long, n_tokens long, ids array<long>",
                 lambda ids: np.frombuffer(ids, "<u4").astype(np.int64))


def read_checksums(files: DataFrame) -> DataFrame:
    """As :func:`read_ids`, with the CRC-32 of each text's ids in place of the ids."""
    return _read(files, "doc_id long, start long, n_tokens long, ids_crc32 long", zlib.crc32)
