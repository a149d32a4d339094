"""Round-trip tests for WARC archives, using the archive reader and a standard Zstandard reader."""

import io

import pytest
import zstandard
from pyspark.errors import AnalysisException

from kinpath.llm.seekable_zstd import SeekableReader, SeekableWriter
from kinpath.llm.sources import PAGES
from kinpath.llm.warc import Archive, BundleLayout
from tests.llm.support import odd_corpus, with_conflicting_columns
from tests.support import make_table, collect_sorted_rows


def test_round_trip_across_multiple_bundles(spark, tmp_path, either_size):
    rows = odd_corpus()["pages"] + [
        (None, "about:invalid", "<p>é🌳</p>"),
        (None, None, "own"),
    ]
    pages_df = with_conflicting_columns(make_table(spark, rows, PAGES.schema))
    archive = Archive(spark, str(tmp_path / "an archive"))
    archive.write(
        pages_df, min_revisit_bytes=1, layout=BundleLayout(900, bundle_records=4)
    )
    bundles = list((tmp_path / "an archive" / "bundles").glob("*.warc.zst"))
    # Simulate a partial file left by a failed task.
    (bundles[0].parent / "stray.warc.zst").write_bytes(bundles[0].read_bytes()[:50])

    records = archive.read().collect()
    payload_by_id = {
        record.page_id: record.payload for record in records if record.refers_to is None
    }
    payloads = [
        r.payload if r.refers_to is None else payload_by_id[r.refers_to]
        for r in records
    ]
    restored = [
        (r.page_id, r.url, payload.decode()) for r, payload in zip(records, payloads)
    ]
    assert sorted(restored, key=repr) == sorted(
        ((*r[:2], r[2] or "") for r in rows), key=repr
    )
    assert {r.record_type for r in records if not r.payload_bytes} == {"response"}
    assert {r.record_type for r in records if r.url == "about:invalid"} == {"revisit"}

    readers = (zstandard.open(bundle) for bundle in bundles)
    decompressed = b"".join(b"".join(iter(reader.read, b"")) for reader in readers)
    assert len(bundles) >= 5 and decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(
        rows
    )
    assert collect_sorted_rows(
        archive.read(archive.index().where("page_id = 7")), "url"
    ) == [(rows[7][1],)]
    with pytest.raises(AnalysisException, match="exists"):
        archive.write(pages_df)


def test_reads_record_without_decompressing_other_frames():
    buffer = io.BytesIO()
    records = [f"record {n};".encode() * 5 for n in range(40)]
    writer = SeekableWriter(buffer, frame_bytes=200, level=3)
    positions = [writer.add(record) for record in records]
    writer.finish()
    assert buffer.getvalue().endswith(bytes.fromhex("80b1ea928f"))

    # The first frame is corrupted on purpose.
    reader = SeekableReader(io.BytesIO(bytes(20) + buffer.getvalue()[20:]))
    for (frame, offset), record in reversed(list(zip(positions, records))):
        if frame:
            assert reader.read(frame, offset, len(record)) == record
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 0, 1)
