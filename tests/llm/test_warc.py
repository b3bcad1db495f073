import hashlib
import random
import struct
from base64 import b32encode

import pytest
import zstandard

from granary.llm.warc import parse_record, read_archives, record, records_of, write_archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, f"http://a.example/{i}", " ".join(rng.choices(["<p>", "</p>", "word", "é", "😀"], k=rng.randint(0, 300)))) for i in range(400)]
    rows += [(i, None, rows[i % 7][2]) for i in range(400, 500)] + [(600, "a\r\nb c", None), (601, "", ""), (None, "x", "alone"), (602, "long", "y" * 300_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, digest string")
    write_archives(pages, f"{tmp_path}/archives")
    got = read_archives(spark, f"{tmp_path}/archives").collect()
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    assert {r.record_id for r in got} == {None if i is None else str(i) for i, *_ in rows} and len(got) == len(rows)
    by_id = {i: (url, html or "") for i, url, html in rows}
    for r in got:
        url, html = by_id[None if r.record_id is None else int(r.record_id)]
        data = html.encode()
        assert r.error is None
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        smallest = first.get(html)
        if smallest is None or r.record_id == str(smallest):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", str(smallest), None)
        assert r.url == (url if url != "a\r\nb c" else "a%0D%0Ab%20c")


def test_short_payloads_are_all_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd"), (3, "u", "abcd")], "page_id bigint, url string, html string")
    write_archives(pages, f"{tmp_path}/a", least_bytes=3)
    got = sorted((r.record_id, r.refers_to) for r in read_archives(spark, f"{tmp_path}/a").collect() if r.refers_to) 
    assert got == [("4", "3")]


def test_damage_is_reported():
    good = record(5, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert parse_record(good)["record_id"] == "5"
    for bad in (good[:-1], good.replace(b"payload", b"pAyload"), good.replace(b"WARC-Date", b"Date"), good.replace(b"WARC/1.1", b"HTTP/1.1"), b""):
        with pytest.raises(ValueError):
            parse_record(bad)
    frames = [zstandard.ZstdCompressor(write_checksum=True).compress(x) for x in (good, good[:-3], good)]
    errors = [r.get("error") for r in records_of(b"".join(frames))]
    assert errors[0] is None and "content-length" in errors[1] and errors[2] is None
    cut = list(records_of(b"".join(frames)[:-9]))
    assert "cut off" in cut[2]["error"]
    assert "no frame" in list(records_of(frames[0] + b"rubbish bytes"))[1]["error"]


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").count() == 0


def test_compressed_dictionary():
    records = [record(i, f"http://a.b/{i}", f"<html>page {i} of many</html>".encode() * 9, None, "2024-01-01T00:00:00Z") for i in range(200)]
    dictionary = zstandard.train_dictionary(1024, records)
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    frames = zstandard.ZstdCompressor(dict_data=dictionary)
    archive = struct.pack("<II", 0x184D2A5D, len(packed)) + packed + b"".join(map(frames.compress, records))
    found = list(records_of(archive))
    assert len(found) == 200 and all(r["error"] is None for r in found)
