import gzip
import os
import random

from pyspark.sql import functions as F

from barflow.llm.warc import gzip_member, read_archives, salvage, sha1_base32, warc_record, write_archives


def test_pages_come_back_whole(spark, tmp_path):
    large = "".join(random.Random(1).choices("abcdefgh é", k=17_000_000))
    rows = [(3, "http://a.example/ \r\nX: y", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (4, "u", ""), (5, "u", large), (None, "u", "x\x00WARC/1.1\r\n")]
    write_archives(spark.createDataFrame(rows, "page_id int, url string, html string"), f"{tmp_path}/all")
    found = {r.record_id: r for r in read_archives(spark, f"{tmp_path}/all").collect()}
    assert len(found) == 6 and not any(r.problem for r in found.values())
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        "1": ("response", None, 11), "3": ("revisit", "1", 11), "2": ("response", None, 0), "4": ("revisit", "2", 0),
        "5": ("response", None, len(large.encode())), None: ("response", None, 12),
    }
    assert bytes(found["5"].payload) == large.encode() and found["3"].payload_digest == sha1_base32(b"<p>same</p>")
    stored = 0
    for name in os.listdir(f"{tmp_path}/all"):
        if name.startswith("part"):
            with gzip.open(f"{tmp_path}/all/{name}") as archive:
                stored += archive.read().count(b"WARC-Record-ID")
    assert stored == 6


def test_short_payloads_are_never_revisits(spark, tmp_path):
    rows = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id int, url string, html string")
    write_archives(rows, f"{tmp_path}/some", min_revisit_bytes=3)
    found = read_archives(spark, f"{tmp_path}/some", with_payload=False).groupBy("record_type").agg(F.collect_set("record_id").alias("ids"))
    assert {r.record_type: set(r.ids) for r in found.collect()} == {"response": {"1", "2", "3"}, "revisit": {"4"}}
    write_archives(rows.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def damaged(records, place):
    """Archives with deliberately corrupted bytes in the second of three records, made up for the test."""
    spoilt = bytearray(records[1])
    spoilt[place] ^= 0xFF
    return [records[0], bytes(spoilt), records[2]]


def test_reader_goes_on_after_damage_and_reports_the_gap():
    plain = [warc_record(i, "u", b"<p>%d</p>" % i * 50) for i in range(3)]
    for records, places in ((plain, (0, 200, -30)), ([gzip_member(r) for r in plain], (0, 40, -6))):
        for place in places:
            found = list(salvage(b"".join(damaged(records, place))))
            assert [r.get("record_id") for r in found] == ["0", None, "2"]
            assert (found[1]["offset"], found[1]["length"]) == (len(records[0]), len(records[1])) and found[1]["problem"]


def test_records_before_the_damage_in_their_member_are_kept():
    """The bytes are deliberately corrupted, made up for the test: inside the last record, and in the checksum."""
    noise = random.Random(4)
    whole = gzip.compress(b"".join(warc_record(i, "u", noise.randbytes(2_000)) for i in range(10)))
    for place, kept in ((-1_000, 9), (-6, 10)):
        (member,) = damaged([b"", whole, b""], place)[1:2]
        assert [r["record_id"] for r in salvage(member) if "problem" not in r] == [str(i) for i in range(kept)]


def test_reader_finds_records_around_junk_and_cut_ends():
    record, member = warc_record(1, "u", b"x" * 99), gzip_member(warc_record(2, "u", b"y" * 99))
    found = list(salvage(b"junk" + record + member + record[:80]))
    assert [(r.get("record_id"), r["length"]) for r in found] == [(None, 4), ("1", len(record)), ("2", len(member)), (None, 80)]
    whole = gzip.compress(record * 3 + b"noise" + record)
    assert [bool(r.get("problem")) for r in salvage(whole)] == [False, False, False, True, False]
    assert list(salvage(b"")) == [] and [r["problem"] for r in salvage(b"WARC/1.1\r\n")] == ["header without end"]
