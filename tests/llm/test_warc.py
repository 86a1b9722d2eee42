import gzip
import hashlib
from base64 import b32encode

from tidemark.llm.warc import read_warc, salvage, write_warc


def digest(text):
    return b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_with_revisits_and_odd_payloads(spark, tmp_path):
    pages = {1: "<p>a</p>", 2: None, 3: "", 4: "é\r\n\r\nWARC/1.1\r\nnot a record\x00", 5: "<p>a</p>", 0: "<p>a</p>",
             7: "long " * 50_000}
    rows = spark.createDataFrame([(i, f"http://x/{i} b" if i else None, t, "extra") for i, t in pages.items()],
                                 "record_id bigint, target_uri string, payload string, digest string")
    write_warc(rows, str(tmp_path / "w"), archive_bytes=80_000)
    got = {int(r.record_id): r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert got.keys() == pages.keys() and not any(r.problem for r in got.values())
    for i, text in pages.items():
        first = min(j for j, t in pages.items() if (t or "") == (text or ""))
        assert got[i].payload_digest == digest(text) and got[i].payload_bytes == len((text or "").encode())
        assert got[i].record_type == ("response" if i == first else "revisit")
        assert got[i].refers_to == (None if i == first else str(first))
        assert bytes(got[i].payload) == ((text or "").encode() if i == first else b"")
    write_warc(rows, str(tmp_path / "big"), min_revisit_bytes=100)
    assert {r.record_type for r in read_warc(spark, str(tmp_path / "big"), payloads=False).collect()} == {"response"}
    write_warc(rows.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def record(text, size=None):
    block = text.encode()
    return (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <" + block[:3] + b">\r\nWARC-Payload-Digest: sha1:"
            + digest(text).encode() + b"\r\nContent-Length: " + str(size or len(block)).encode()
            + b"\r\n\r\n" + block + b"\r\n\r\n")


def spell(data):
    return [(r["offset"], r["length"], r.get("record_id") or "gap") for r in salvage(data)]


def test_later_records_are_recovered_after_damage():
    # Archives that are damaged on purpose for the test.
    one, two, three = record("one text"), record("two text"), record("three text")
    a, b, c = len(one), len(two), len(three)
    assert spell(one + two + three) == [(0, a, "one"), (a, b, "two"), (a + b, c, "thr")]
    torn = one + two[:-12] + three
    assert spell(torn) == [(0, a, "one"), (a, b - 12, "gap"), (a + b - 12, c, "thr")]
    flipped = one + two.replace(b"two text", b"two tExt") + three
    assert spell(flipped)[1] == (a, b, "gap")
    assert spell(b"junk" + one + record("two text", 10**9) + three)[::2] == [(0, 4, "gap"), (4 + a, len(record("two text", 10**9)), "gap")]
    assert spell(one + two[:40]) == [(0, a, "one"), (a, 40, "gap")]
    assert spell(b"") == [] and spell(b"no archive at all") == [(0, 17, "gap")]


def test_headers_of_any_length_are_read():
    long = record("one text").replace(b"WARC-Type", b"WARC-Target-URI: http://x/" + b"a" * 100_000 + b"\r\nWARC-Type")
    assert spell(long + record("two text")) == [(0, len(long), "one"), (len(long), len(record("two text")), "two")]


def test_gzip_members_are_salvaged_one_by_one():
    members = [gzip.compress(record(t)) for t in ("one text", "two text", "three text")]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF                  # damaged on purpose for the test
    got = spell(members[0] + bytes(broken) + members[2])
    assert [g[2] for g in got] == ["one", "gap", "thr"]
    assert got[1][:2] == (len(members[0]), len(broken))
