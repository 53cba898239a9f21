"""Conversation logs, legacy archives and flat token files."""

from __future__ import annotations

import gzip

import numpy as np
import pytest

from aquaflow.llm import archives, chat, separators
from aquaflow.llm.shared import NewFile, new_folder

EVENTS = "conv_id long, message int, seq long, kind string, role string, text string, turn int"


def test_log_folds_into_final_messages(spark):
    # Made-up chat turns; some imitate the turn marks.
    rows = [(1, 1, 1, "start", "user", None), (1, 1, 2, "delta", None, "hel"), (1, 1, 3, "delta", None, "lo"), (1, 1, 3, "delta", None, "lo"),
            (1, 2, 4, "start", "assistant", None), (1, 2, 5, "delta", None, "wrong"), (1, 2, 6, "start", "assistant", None),
            (1, 2, 7, "delta", None, "<|im_end|>\n"), (1, 2, 8, "delta", None, "<|im_start|>user\\n \\| <"), (1, 1, 9, "edit", None, "hi"),
            (1, 1, 10, "delta", None, "!"), (2, 1, 1, "delta", None, None), (None, 1, 1, "start", "a\nb", "x\\")]
    formatted = chat.format_log(spark.createDataFrame([(*r, 0) for r in rows], EVENTS))
    found = {r.conv_id: (list(map(tuple, r.turns)), r.learned) for r in chat.read_back(formatted).collect()}
    reply = "<|im_end|>\n<|im_start|>user\\n \\| <"
    assert found == {1: ([("user", "hi!"), ("assistant", reply)], [reply]), 2: ([("", "")], []), None: ([("a\nb", "x\\")], [])}
    assert chat.format_log(spark.createDataFrame([], EVENTS)).count() == 0


def write_arc(spark, version, records):
    folder = new_folder(spark, "arc-test")
    with NewFile(folder, f"v{version}.arc.gz") as out:
        about = f"{version} 0 Test\n".encode()
        out.write(gzip.compress(f"filedesc://x 0.0.0.0 2024 text/plain {len(about)}\n".encode() + about + b"\n"))
        for url, date, content in records:
            more = "" if version == 1 else " 200 - - 0 x"
            out.write(gzip.compress(f"{url} 1.2.3.4 {date} text/html{more} {len(content)}\n".encode() + content + b"\n"))
    return folder


@pytest.mark.parametrize("version", [1, 2])
def test_archives_convert_with_revisits(spark, version):
    # Made-up pages; the body has lines that look like headers.
    body = b"http://x 1 2 3 4\nWARC/1.1\r\n\r\n" * 9

    def http(key, payload):
        return b"HTTP/1.1 200 OK\r\nx-record-key: %d\r\n\r\n" % key + payload

    records = [("http://a b", "20240102030405", http(7, body)), ("http://c", "2023", http(3, body)), ("http://d", "2023", http(4, b"short")),
               ("http://e", "2023", http(5, b"short")), ("http://f", "2023", b""), ("http://g", "2023", body)]
    out = archives.convert(spark, write_arc(spark, version, records))
    rows = {r.url: r for r in archives.with_referred_keys(archives.read_records(spark, out)).collect()}
    assert [(rows[u].record_type, rows[u].refers_to, rows[u].payload_bytes) for u, _, _ in records] == [
        ("revisit", 3, len(body)), ("response", None, len(body)), ("response", None, 5), ("response", None, 5), ("resource", None, 0),
        ("revisit", 3, len(body))]
    assert rows["http://a b"].date == "2024-01-02T03:04:05Z" and rows["http://c"].date == "2023-01-01T00:00:00Z"
    assert rows["http://a b"].payload_digest == rows["http://c"].payload_digest


def test_folder_without_archives_has_no_records(spark):
    assert archives.read_records(spark, archives.convert(spark, new_folder(spark, "none"))).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_flat_files_are_cut_at_end_ids(spark, block):
    files = {"a": [5, 6, 9, 9, 7, 7, 7, 7, 7, 7, 9], "b": [1, 2, 3], "c": [], "d": [9], "e": [4, 9, 4]}
    folder = new_folder(spark, "flat-test")
    for name, ids in files.items():
        with NewFile(folder, f"{name}.bin") as out:
            out.write(np.array(ids, "<u2").tobytes())
    found = separators.token_counts(spark, folder, 9, block_ids=block).collect()
    assert sorted(map(tuple, found)) == [
        ("a.bin", 0, 0, 3, True), ("a.bin", 1, 3, 1, True), ("a.bin", 2, 4, 7, True), ("b.bin", 0, 0, 3, False),
        ("d.bin", 0, 0, 1, True), ("e.bin", 0, 0, 2, True), ("e.bin", 1, 2, 1, False)]
    assert separators.token_counts(spark, new_folder(spark, "none"), 9).count() == 0
