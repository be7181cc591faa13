import io
import struct
from collections import Counter
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import PythonException

from stressledger.llm import jobs
from stressledger.llm.warc import list_archives, read_archives, write_archives
from stressledger.llm.warc_format import (
    digest,
    format_record,
    read_records,
    start_archive,
)
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import generate_text, read_table_rows, write_corpus


def make_warc_record(index: int) -> bytes:
    payload = generate_text(index, 100).encode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{index}>",
        "WARC-Date": "2024-01-15T08:00:00Z",
        "WARC-Target-URI": f"https://example.org/{index}",
        "WARC-Payload-Digest": digest(payload),
    }
    return format_record(headers, payload)


def read(archive: bytes, max_record_bytes: int = 2**20) -> list:
    return list(read_records(io.BytesIO(archive), max_record_bytes))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_dictionary_frame_and_ignores_other_skippable_frames(pack):
    records = [make_warc_record(index) for index in range(100)]
    dictionary = zstandard.train_dictionary(4_000, records)
    dict_bytes = pack(dictionary.as_bytes())
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    frames = list(map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records))
    actual = read(
        dict_frame + (struct.pack("<II", 0x184D2A50, 3) + b"abc").join(frames)
    )
    assert [record.payload.decode() for record in actual] == [
        generate_text(index, 100) for index in range(100)
    ]
    assert actual[1].offset == len(dict_frame) + len(frames[0]) + 11
    assert all(record.problem for record in read(b"".join(frames)))


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_warc_record(1).replace(b"WARC/1.1", b"WARC/9"), "version"),
        (
            make_warc_record(1).replace(b"WARC-Date", b"WARC-Day"),
            "warc-date is missing",
        ),
        (
            make_warc_record(1).replace(b"WARC-Target", b"WARC-Source"),
            "warc-target-uri is missing",
        ),
        (make_warc_record(1).replace(b"T08:00:00Z", b" at eight"), "no UTC time"),
        (make_warc_record(1).replace(b"WARC-Type:", b"WARC Type"), "malformed"),
        (make_warc_record(1).replace(b"Length: ", b"Length: 1"), "content-length"),
        (make_warc_record(1)[:-2], "content-length"),
        (make_warc_record(1) + make_warc_record(2), "content-length"),
        (make_warc_record(1)[:-6] + b"??\r\n\r\n", "warc-block-digest"),
        (
            make_warc_record(1).replace(
                b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"
            ),
            "payload-digest",
        ),
        (bytes(2**21), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    first, second, third = read(
        b"".join(
            map(zstandard.compress, (make_warc_record(0), damaged, make_warc_record(2)))
        )
    )
    assert problem in second.problem
    assert (first.problem, third.payload) == (None, generate_text(2, 100).encode())


def test_detects_truncation_anywhere_within_a_frame():
    records = [make_warc_record(index) for index in range(50)]
    dict_frame, compressor = start_archive(records, 3)
    archive = dict_frame + compressor.compress(records[0])
    assert dict_frame and not read(archive)[0].problem
    for length in {*range(1, len(archive))} - {len(dict_frame)}:
        assert read(archive[:length])[-1].problem


def test_job_round_trips_every_page(spark, sample_dir, tmp_path):
    large_html = generate_text(1, 400)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    pages += [(-n, f"https://example.org/{n}", large_html) for n in range(1, 200)]
    pages += [
        (1_000, None, None),
        (1_001, "a b\r\nWARC-Type: x", ""),
        (None, "", large_html),
    ]
    pages += [
        (1_002, "u", below_threshold),
        (1_003, "u", below_threshold),
        (1_004, "u", "\r\n\r\n" * 300_000),
    ]
    pages += [(1_005, "u", at_threshold), (1_006, "u", at_threshold)]
    latest_id_by_html = {
        html: page_id
        for page_id, _, html in sorted(pages, key=lambda page: page[0] or -999)
    }
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1_000 and page_id != latest_id_by_html[html]
        type_and_ref = (
            ("revisit", latest_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected[page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    actual = jobs.archive_round_trip(
        spark, write_corpus(tmp_path, pages=pages)
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_archives_roll_over_at_size_limit_and_strict_read_fails_on_corruption(
    spark, tmp_path
):
    rows = [(n, "u", generate_text(n, 300), "mine") for n in [*range(900), 7]]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string, payload string"
    )
    archive_dir = tmp_path / "a crawl"
    written_df = write_archives(
        pages_df.coalesce(1), str(archive_dir), max_archive_bytes=100_000
    )
    assert written_df.count() == len(list(archive_dir.glob("*.warc.zst"))) > 3
    records = read_archives(list_archives(spark, str(archive_dir))).collect()
    assert Counter(record.record_type for record in records) == {
        "response": 900,
        "revisit": 1,
    }
    assert {record.payload.decode() for record in records} == {
        "",
        *(row[2] for row in rows),
    }
    assert len({record.record_id for record in records}) == 901

    (archive_dir / "torn.warc.zst").write_bytes(b"made up")
    archives_df = list_archives(spark, str(archive_dir))
    assert (
        read_archives(archives_df, strict=False).where("problem IS NOT NULL").count()
        == 1
    )
    with pytest.raises(PythonException, match="torn.warc.zst at byte 0"):
        read_archives(archives_df).collect()
