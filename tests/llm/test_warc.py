"""Web archives: exact round trips, and records recovered from damaged files."""

import gzip
import hashlib

from railboard.llm.warc import Gap, archive_round_trip, page_record, read_records, sha1_base32

DATE = "2024-01-01T00:00:00Z"
PAYLOADS = [b"", b"one\r\n\r\ntwo", b"WARC/1.1\r\n in a page", bytes(range(256)) * 40, b"last"]


def members():
    return [page_record(k, f"http://a.example/{k}", payload, k, DATE) for k, payload in enumerate(PAYLOADS)]


def split(data):
    found = list(read_records(data))
    return [x.payload for x in found if not isinstance(x, Gap)], [(x.start, x.stop) for x in found if isinstance(x, Gap)]


def test_undamaged_files_have_all_records_and_no_gap():
    assert split(b"".join(members())) == (PAYLOADS, [])
    assert split(b"".join(map(gzip.decompress, members()))) == (PAYLOADS, [])
    assert split(b"") == ([], [])


def test_files_compressed_as_a_whole_have_all_records():
    plain = [gzip.decompress(x) for x in members()]
    whole = gzip.compress(b"".join(plain))
    assert split(whole + members()[0]) == ([*PAYLOADS, PAYLOADS[0]], [])
    # the damage is made up for the test: one record is overwritten, or the file is cut off
    damaged = gzip.compress(b"".join([*plain[:3], plain[3][:-50] + b"\0" * 50, plain[4]]))
    assert split(damaged) == (PAYLOADS[:3] + PAYLOADS[4:], [(0, len(damaged))])
    assert split(whole[:-9]) == (PAYLOADS[:4], [(0, len(whole) - 9)])


def test_records_after_damage_are_found_and_the_gap_is_reported():
    # the damage is made up for the test: one record loses bytes, is overwritten or is cut off
    for unpack in (bytes, gzip.decompress):
        parts = [unpack(x) for x in members()]
        start, others = len(b"".join(parts[:3])), PAYLOADS[:3] + PAYLOADS[4:]
        whole = parts[3]
        for damaged in (whole[:-9], whole[:-220] + b"\0" * 20 + whole[-200:], whole[5:], b"junk"):
            assert split(b"".join([*parts[:3], damaged, parts[4]])) == (others, [(start, start + len(damaged))])
        assert split(b"".join(parts[:3]) + whole[:100]) == (PAYLOADS[:3], [(start, start + 100)])


def test_equal_pages_are_stored_once(spark):
    rows = [(1, "u", "same"), (2, None, "same"), (3, "a b", "é\r\n\r\n"), (4, "u", None), (5, "u", ""), (6, "u", "same"), (None, "u", "unnamed"), (3, "a b", "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("url", "URL")

    def expected(least):
        out = []
        for page_id, _, html in rows:
            payload = (html or "").encode()
            last = max(i for i, _, h in rows if i is not None and (h or "").encode() == payload) if page_id else None
            revisit = len(payload) >= least and last != page_id
            if page_id:
                out.append((page_id, len(payload), sha1_base32(payload), "revisit" if revisit else "response", last if revisit else -1))
        return sorted(out)

    for least in (0, 5):
        found = archive_round_trip(pages, least).collect()
        assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.refers_to is None else r.refers_to) for r in found) == expected(least)
    assert archive_round_trip(pages.limit(0)).count() == 0


def test_digest_is_bare_upper_case_base32():
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1(b"").digest()) == 20
