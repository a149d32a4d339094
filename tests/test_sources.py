"""Decoding and parsing of each input format."""

from datetime import datetime

import pytest

from kinpath.sources import kafka
from kinpath.sources.catalog import CHILD_FEED, EDGE_LOG, PAIR_LINES, SOURCE_RECORDS
from kinpath.sources.pair_lines import parse_pairs, read_text, get_rejected_input
from kinpath.sources.records import decode_records, get_rejected_records
from kinpath.state.child_sets import ChildSetStore
from kinpath.storage.scratch import materialize
from tests.support import collect_as_dict, make_table, collect_sorted_rows

SOME_TIME = datetime(2025, 3, 1)


def test_pairs_are_split_on_each_ascii_whitespace_character(spark):
    texts = ["a __root__ b a", "a b c", "a  b", " a", "a\tb \r\n", "", "  "]
    texts += ["a\N{NO-BREAK SPACE}b c", "a __undef__"]
    lines = make_table(spark, list(enumerate(texts)), PAIR_LINES.schema)
    assert collect_sorted_rows(parse_pairs(lines)) == [
        (0, 1, "a", "__root__"),
        (0, 2, "b", "a"),
        (3, 1, "", "a"),
        (4, 1, "a", "b"),
        (7, 1, "a\N{NO-BREAK SPACE}b", "c"),
        (8, 1, "a", "__undef__"),
    ]
    assert collect_as_dict(get_rejected_input(lines), "line_no", "reason") == {
        **dict.fromkeys([1, 2, 5, 6], "incomplete_line"),
        8: "reserved_parent",
    }


def test_text_lines_are_numbered_across_blocks_and_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    texts = [f"c{n} p{n}" if n % 7 else "" for n in range(400)]
    (tmp_path / "1.txt").write_text("\n".join(texts[:100]) + "\n")
    (tmp_path / "2.txt").write_text("\r\n".join(texts[100:]) + "\r\n")
    assert sorted(read_text(spark, str(tmp_path)).collect()) == list(
        enumerate(texts, start=1)
    )


def test_records_are_decoded_or_rejected_with_first_validation_error(spark):
    # The invalid byte sequences are synthetic test data.
    pairs = [
        (b"", None),
        (None, b"\xff"),
        (b"__root__", b"\xff"),
        (b"__undef__", b"__undef__"),
    ]
    pairs += [(b"a", b"__undef__"), ("é ".encode(), b""), (b"\xed\xa0\x80", None)]
    records = make_table(
        spark,
        [(n, *pair, SOME_TIME) for n, pair in enumerate(pairs)],
        SOURCE_RECORDS.schema,
    )
    assert collect_sorted_rows(decode_records(records)) == [
        (0, "", None),
        (5, "é ", ""),
    ]
    assert collect_as_dict(
        get_rejected_records(records), "record_offset", "reason"
    ) == {
        1: "null_child",
        2: "bad_utf8",
        3: "reserved_child",
        4: "reserved_parent",
        6: "bad_utf8",
    }


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_edge_log_supports_non_parquet_formats(spark, tmp_path, file_format):
    rows = [(2**40, "a, b", "c", SOME_TIME, 0), (7, "c", None, SOME_TIME, 1)]
    log = make_table(spark, rows, EDGE_LOG.schema)
    log.write.save(f"{tmp_path}/log", file_format)
    loaded = EDGE_LOG.read(spark, f"{tmp_path}/log", file_format)
    assert collect_sorted_rows(loaded, *log.columns) == collect_sorted_rows(log)


def test_decoded_kafka_messages_preserve_order_within_partition(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    rows = [(b"b", b"z", 0, 4), (b"b", b"a", 0, 3), (b"c", b"a", 1, 3)]
    messages = make_table(spark, [(*row, SOME_TIME) for row in rows], schema)
    updates = sorted(decode_records(kafka.records_from_topic(messages)).collect())
    assert len({update.seq for update in updates}) == 3
    assert [update.parent_id for update in updates if update.child_id == "b"] == [
        "a",
        "z",
    ]


def test_chunked_child_set_round_trips_through_kafka_as_it_resizes(
    spark, tmp_path, either_size
):
    store = ChildSetStore(spark, str(tmp_path), part_members=8)
    members, topic, message_counts = set(), None, []
    steps = [
        (range(12), True),
        (range(12, 50), True),
        ([7], False),
        (range(2, 50), False),
    ]
    for batch_id, (children, is_add) in enumerate(steps):
        rows = [(batch_id, "é", str(n), is_add) for n in children] + [
            (0, "", "gone", False)
        ]
        feed = make_table(spark, rows, CHILD_FEED.schema)
        messages = kafka.child_sets_to_topic(
            store.apply_and_list(batch_id, feed, "record_offset")
        )
        messages = materialize(messages.selectExpr("*", f"{batch_id} AS offset"))
        topic = messages if topic is None else topic.union(messages)
        members = members.union(children) if is_add else members.difference(children)
        expected = [("", None), *(("é", str(n)) for n in members)]
        assert collect_sorted_rows(kafka.child_sets_from_topic(topic)) == sorted(
            expected, key=repr
        )
        message_counts.append(messages.count())
    assert message_counts[:3] == [3, 8, 1]


def test_lineages_round_trip_through_kafka(spark):
    rows = [("a", [], "rooted"), ("", ['"', "é"], "rooted"), ("c", None, "cycle")]
    lineages = make_table(
        spark, rows, "id STRING, lineage ARRAY<STRING>, status STRING"
    )
    metadata_columns = "0 AS partition", "0L AS offset", "now() AS timestamp"
    messages = kafka.lineages_to_topic(lineages).selectExpr("*", *metadata_columns)
    assert collect_as_dict(kafka.lineage_feed_from_topic(messages)) == collect_as_dict(
        lineages
    )
