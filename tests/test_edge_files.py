"""Malformed CSV and JSON lines are quarantined and update no edges. All test data is synthetic."""

import csv
import io
import json
from itertools import product

import pytest

from kinpath.cli import main
from kinpath.functions.ids import ROOT
from kinpath.jobs.edge_files import import_edge_files
from kinpath.sources.catalog import EDGE_LOG, EDGE_RECORDS
from kinpath.storage.tables import VersionedTable
from kinpath.streaming.edge_files import EdgeFileImporter
from kinpath.streaming.parent_changes import ParentChangeTracker
from tests.odd_tables import EDGE_CASE_IDS
from tests.support import collect_as_dict, make_edge_log, collect_sorted_rows

# Input lines mapped to their rejection reason, or None if not rejected.
CSV_LINES = {
    b"seq,child_id,parent_id": None,
    b"1,b,a": None,
    b"2,b": "bad_fields",
    b'3,b,"cut of': "bad_syntax",
    b'4,"",': None,
    b"unknown,b,x": "bad_fields",
    b"5.0,b,x": "bad_fields",
    b"99999999999999999999,b,x": "bad_fields",
    b",b,x": "missing_value",
    b"6,b,x,y": "bad_fields",
    b'7,"b"x,y': "bad_syntax",
    b"8,b,\xff": "bad_utf8",
    b"  ": None,
    b"9,,x": "null_child",
    b'10,c,""': None,
}
JSON_LINES = {
    b'{"seq": 20, "child_id": "b"': "bad_syntax",
    b'{"seq": 0, "child_id": "b", "parent_id": "late", "note": 1}': None,
    b'{"seq": "unknown", "child_id": "b", "parent_id": "x"}': "bad_fields",
    b'{"child_id": "b", "parent_id": "x"}': "missing_value",
    b'{"seq": 21, "child_id": "b", "parent_id": {"id": "x"}}': "bad_syntax",
    b'{"seq": 22, "child_id": "b"}{"seq": 23': "bad_syntax",
    b'{"seq": 24, "child_id": "b"}, {"seq": 25}': "bad_syntax",
    b'{"seq": 26, "child_id": "b", "child_id": "c"}': "bad_syntax",
    b'[{"seq": 27, "child_id": "b"}]': "bad_fields",
    b'{"seq": 28, "child_id": "b", "parent_id": "__undef__"}': "reserved_parent",
    b'{"seq": 29, "child_id": "d"}': None,
}
EXPECTED_REPORT = [
    ("accepted", "", ROOT, 4, 1),
    ("accepted", "b", "a", 1, 2),
    ("accepted", "c", "", 10, 1),
    ("accepted", "d", ROOT, 29, 1),
    ("invalid", None, None, None, 2),
    ("malformed", None, None, None, 17),
]
SPECIAL_CHARS = '"\\n, \t#\x00\uffff\u2028'
IDS = EDGE_CASE_IDS + [
    "".join(chars) for n in (1, 2, 3) for chars in product(SPECIAL_CHARS, repeat=n)
]


def test_batch_import_matches_streaming_import(spark, tmp_path):
    lines_by_format = {"csv": CSV_LINES, "json": JSON_LINES}
    inputs = {
        str(tmp_path / file_format): file_format for file_format in lines_by_format
    }
    for file_format in lines_by_format:
        (tmp_path / file_format).mkdir()
    for file_format, lines in lines_by_format.items():
        (tmp_path / file_format / "part").write_bytes(b"\r\n".join(lines))
        importer = EdgeFileImporter(spark, inputs, f"{tmp_path}/stream")
        importer.drain()
    assert collect_sorted_rows(importer.report()) == EXPECTED_REPORT
    assert (
        collect_sorted_rows(import_edge_files(spark, inputs, f"{tmp_path}/once"))
        == EXPECTED_REPORT
    )

    expected_reasons = {
        line: reason for line, reason in (CSV_LINES | JSON_LINES).items() if reason
    }
    for rejected in (
        importer.rejected.read(),
        VersionedTable(spark, f"{tmp_path}/once/rejected").read(),
    ):
        assert (
            dict(rejected.selectExpr("binary(original)", "reason").collect())
            == expected_reasons
        )


@pytest.mark.parametrize("file_format", ["csv", "escaped-csv", "tsv", "json"])
def test_ids_with_special_characters_round_trip(spark, tmp_path, file_format):
    ids = IDS + ["a\nb", "\r\n", "\\\n"] * (file_format in ("escaped-csv", "json"))
    updates = [(seq, *pair) for seq, pair in enumerate(zip(ids, [None, *ids]))]
    escapes = (
        {"\\": "\\\\", "\n": "\\n", "\r": "\\r"} if file_format == "escaped-csv" else {}
    )
    buffer = io.StringIO()
    separator = "\t" if file_format == "tsv" else ","
    writer = csv.writer(buffer, delimiter=separator, quoting=csv.QUOTE_STRINGS)
    for seq, *edge in updates:
        if file_format == "json":
            print(
                json.dumps(dict(seq=seq, child_id=edge[0], parent_id=edge[1])),
                file=buffer,
            )
        else:
            writer.writerow(
                [
                    seq,
                    *(node and node.translate(str.maketrans(escapes)) for node in edge),
                ]
            )
    (tmp_path / "part").write_bytes(buffer.getvalue().encode())
    records = EDGE_RECORDS.read(spark, str(tmp_path), file_format)
    assert sorted(records.select("seq", "child_id", "parent_id").collect()) == updates


def test_imports_csv_written_by_spark(spark, tmp_path):
    log = make_edge_log(spark, [(1, 'say "a", b', None), (2, "", "back\\slash")])
    log.write.csv(f"{tmp_path}/files")
    main(
        [
            "import-edges",
            f"{tmp_path}/files",
            f"{tmp_path}/out",
            "--format",
            "spark-csv",
        ]
    )
    edges = collect_as_dict(
        VersionedTable(spark, f"{tmp_path}/out/edges").read(), "child_id", "parent_id"
    )
    assert edges == {'say "a", b': ROOT, "": "back\\slash"}


def test_rebuild_and_change_tracker_quarantine_malformed_lines(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    (log_dir / "part").write_text("0,a,,,0\n1,b,a,,0\n2,b\nx,b,,,0\n")
    expected_reasons = {"2,b": "bad_fields", "x,b,,,0": "bad_fields"}

    main(["rebuild", str(log_dir), f"{tmp_path}/batch", "--format", "csv"])
    assert collect_as_dict(
        VersionedTable(spark, f"{tmp_path}/batch/lineages").read()
    ) == dict(a=[], b=["a"])
    rejected = VersionedTable(spark, f"{tmp_path}/batch/rejected").read()
    assert collect_as_dict(rejected, "original", "reason") == expected_reasons

    tracker = ParentChangeTracker(
        spark, EDGE_LOG.stream(spark, str(log_dir), "csv"), f"{tmp_path}/out"
    )
    tracker.drain()
    assert collect_sorted_rows(tracker.transitions.parent_changes.read(), "seq") == [
        (0,),
        (1,),
    ]
    assert (
        collect_as_dict(tracker.malformed.read(), "original", "reason")
        == expected_reasons
    )


def test_import_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="CSV or JSON"):
        import_edge_files(spark, {str(tmp_path): "xml"}, f"{tmp_path}/out")
