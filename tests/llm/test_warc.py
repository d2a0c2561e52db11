import base64
import hashlib

import zstandard
from pyarrow import fs

from dwell.llm import warc

SCHEMA = "page_id long, url string, html string"


def archived(spark, scratch, rows, **settings):
    pages = warc.with_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3), **settings)
    return warc.write_archive(pages, scratch)


def test_pages_round_trip_and_equal_payloads_are_stored_once(spark, scratch, monkeypatch):
    rows = [(i, f"http://a/{i}", f"<p>é {i % 5}</p>\r\n\r\n" * (1 + i % 5)) for i in range(40)]
    rows += [(100, None, None), (101, "http://a/ b\nc", ""), (None, "u", "x"), (7, "http://a/7", rows[7][2])]
    records = warc.read_archive(archived(spark, scratch, rows)).collect()
    assert len(records) == len(rows)
    first = {}
    for page_id, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    html_of = {page_id: html or "" for page_id, _, html in rows}
    for r in records:
        payload = html_of[r.page_id].encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = first.get(payload.decode(), r.page_id)
        if r.page_id is None or refers_to == r.page_id:
            assert r.record_type == "response" and r.refers_to is None and bytes(r.payload) == payload
        else:
            assert r.record_type == "revisit" and r.refers_to == refers_to and r.payload is None


def test_small_payloads_stay_responses(spark, scratch):
    records = warc.read_archive(archived(spark, scratch, [(1, "u", "x"), (2, "u", "x")], min_payload=2)).collect()
    assert {r.record_type for r in records} == {"response"}


def test_any_zstandard_reader_takes_a_bundle_and_frames_read_alone(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 300)
    bundle = warc.Bundle(f"file://{tmp_path}")
    records = [warc.format_record(i, "http://a", b"x" * i, None, "2026-03-02T00:00:00Z") for i in range(20)]
    places = [bundle.add(record) for record in records]
    bundle.close()
    store, path = fs.FileSystem.from_uri(bundle.uri)
    with store.open_input_stream(path, compression=None) as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert whole == b"".join(records)
    for record, (frame, start, length) in zip(records, places, strict=True):
        assert warc.read_frame(bundle.uri, frame)[start : start + length] == record


def test_empty_table(spark, scratch):
    assert warc.read_archive(archived(spark, scratch, [])).count() == 0
