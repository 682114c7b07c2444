"""ARC to WARC conversion: parsing by declared lengths, and an exact round trip."""

import gzip
import hashlib

from pyspark.sql import functions as F

from invoicelens.llm.web_archives import convert_archives, mark_revisits, parse_arc, read_warc, write_warc

FIRST = b"filedesc://a.arc 0.0.0.0 20010203 text/plain %s%d\n%s\n"


def archive(version, records):
    """A made-up ARC file of (url, date, type, block)."""
    more = b"200 - - 0 a.arc " if version == 2 else b""
    about = b"%d 0 someone\nURL ..." % version
    out = FIRST % (more, len(about), about)
    for url, date, kind, block in records:
        out += b"%s 192.0.2.7 %s %s %s%d\n%s\n" % (url, date, kind, more, len(block), block)
    return out


def http(body, number):
    return b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % number + body


def test_round_trip(spark, tmp_path):
    long_, odd = b"<p>" + b"long \xff\x00" * 300, b"a\r\n\r\nWARC/1.0\r\nhttp://x 1 2 3 4\n"
    one = archive(1, [(b"http://a/1", b"20010203040506", b"text/html", http(long_, 1)),
                      (b"http://a/with space", b"2001", b"text/html", http(odd, 2)),
                      (b"dns:a", b"20010203040506", b"text/dns", b"a. 60 IN A 192.0.2.7")])
    two = archive(2, [(b"http://b/1", b"20020203040506", b"text/html", http(long_, 3)),
                      (b"http://b/2", b"99", b"text/html", http(b"", 4)), (b"http://b/3", b"20020203040506", b"t", http(odd, 5))])
    files = spark.createDataFrame([("one", one), ("two", two), ("empty", b""), ("none", None), ("junk", b"no header\n\n")],
                                  "path string, content binary")
    records = mark_revisits(convert_archives(files), F.col("headers")["x-number"].cast("long"))
    write_warc(records, str(tmp_path / "warc"), records_per_file=2)
    got = {r.target_uri: r for r in read_warc(spark, str(tmp_path / "warc")).collect() if r.target_uri}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a/1": "revisit", "http://a/with space": "response", "dns:a": "resource", "http://b/1": "response",
        "http://b/2": "response", "http://b/3": "response"}
    assert got["http://a/1"].refers_to == got["http://b/1"].record_id
    for uri, payload in {"http://a/with space": odd, "http://b/1": long_, "http://b/2": b"", "http://b/3": odd}.items():
        assert bytes(got[uri].payload) == payload and got[uri].intact
    for uri in ("http://a/1", "http://b/1"):
        assert got[uri].payload_digest == hashlib.sha1(long_).hexdigest() and got[uri].payload_bytes == len(long_)
    assert got["http://a/with space"].date == "2001-01-01T00:00:00Z" and got["http://b/2"].date == "2001-02-03T00:00:00Z"
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.gz"))
    assert text.count(b"WARC-Record-ID: <urn:uuid:") == 8 and text.endswith(b"\r\n\r\n")


def test_cut_off_archive():
    whole = archive(1, [(b"http://a/1", b"2001", b"t", b"0123456789")])
    assert [r[2] for r in parse_arc(whole[:-5])][1] == b"012345"


def test_gzipped_archives_give_the_same_records():
    records = [(b"http://a/%d" % i, b"2001", b"t", http(b"page %d" % i, i)) for i in range(3)]
    whole = archive(1, records)
    cut = whole.index(b"http://a/1")
    members = gzip.compress(whole[:cut]) + gzip.compress(whole[cut:])
    want = list(parse_arc(whole))
    assert len(want) == 4 and list(parse_arc(gzip.compress(whole))) == want == list(parse_arc(members))
    assert list(parse_arc(members[:-20]))[:2] == want[:2]
