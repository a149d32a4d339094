"""Small input tables covering every edge case and data quality issue the library must handle.

All rows are synthetic, and the invalid UTF-8 is intentional.
"""

import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kinpath.functions.ids import ROOT, UNDEFINED

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")

SCHEMAS = {
    "edge_log": dict(
        seq=_LONG, child_id=_TEXT, parent_id=_TEXT, sent_at=_TIME, batch_no=_INT
    ),
    "source_records": dict(
        record_offset=_LONG,
        record_key=pa.binary(),
        record_value=pa.binary(),
        sent_at=_TIME,
    ),
    "source_arrivals": dict(record_offset=_LONG, batch_no=_INT),
    "pair_lines": dict(line_no=_LONG, line=_TEXT),
    "move_requests": dict(request_id=_LONG, child_id=_TEXT, parent_id=_TEXT),
    "child_feed": dict(
        record_offset=_LONG, parent_id=_TEXT, child_id=_TEXT, is_add=pa.bool_()
    ),
    "lineage_feed": dict(
        record_offset=_LONG, id=_TEXT, lineage=pa.list_(_TEXT), published_at=_TIME
    ),
    "category_details": dict(
        category_id=_TEXT, display_name=_TEXT, owner_team=_TEXT, is_hidden=pa.bool_()
    ),
    "category_views": dict(
        view_id=_LONG,
        category_id=_TEXT,
        visitor_id=_LONG,
        viewed_at=_TIME,
        dwell_ms=_INT,
    ),
    "region": dict(r_regionkey=_INT),
    "nation": dict(n_nationkey=_INT, n_regionkey=_INT),
    "customer": dict(c_custkey=_LONG, c_nationkey=_INT),
    "orders": dict(o_orderkey=_LONG, o_custkey=_LONG),
}

# IDs that differ only in case, whitespace or Unicode normalization form, resemble syntax, or sort
# differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a, b",
    "[a]",
    "a/b",
    "%s",
    "'",
    "null",
    "__ROOT__",
    "x" * 1200,
]
EDGE_CASE_IDS += ["é", "é", "ｚ", "\U0001f333", "a b"]
IDS = EDGE_CASE_IDS + [f"n{number}" for number in range(40)]
BAD_UTF8 = [b"\xff", b"a\xc3", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]

_START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
_BASE_OFFSET = 2**33


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = SCHEMAS[name]
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


class Source:
    """A landing directory that tests use as a file source for one input table."""

    def __init__(self, base_dir: Path, table_name: str) -> None:
        self._table, self._numbers = table_name, count()
        self._folder = base_dir / table_name
        self._folder.mkdir()
        self.path = str(self._folder)

    def receive(self, rows: list[tuple]) -> None:
        staging_path = self._folder / "_arriving"
        write_table(staging_path, self._table, rows)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


def delivery(batch_no: int) -> list[tuple]:
    """Return one batch of ``edge_log`` rows from the edge-case dataset."""
    return [row for row in make_edge_case_rows()["edge_log"] if row[-1] == batch_no]


def write_empty_tables(output_dir: Path) -> str:
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    for name, rows in make_edge_case_rows(seed).items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    requests = _pairs(rng, 120) + [
        ("ring1", "ring5"),
        ("ring3", "tail"),
        ("deep0", "deep11"),
    ]
    return {
        "edge_log": _make_edge_log(rng),
        "source_records": _make_source_records(rng),
        "pair_lines": _make_pair_lines(rng),
        "move_requests": [
            (request_id, *pair) for request_id, pair in enumerate(requests)
        ],
        "child_feed": _make_child_feed(rng),
        "lineage_feed": _make_lineage_feed(rng),
        "category_details": _make_node_details(rng),
        "category_views": _make_views(rng),
        "region": [(0,), (1,)],
        "nation": [(0, 0), (1, None), (2, 9)],
        "customer": [(0, 0), (1, 1), (2, 2), (3, None), (4, 77), (-5, 0)],
        "orders": [
            (key, rng.choice([0, 1, 2, 3, 4, -5, 99, None])) for key in range(40)
        ],
        "source_arrivals": _make_source_arrivals(rng),
    }


def _pairs(rng: random.Random, num_pairs: int) -> list[tuple]:
    """Generate (child, parent) pairs. Most parents are earlier IDs, so cycles are uncommon."""
    pairs = []
    for _ in range(num_pairs):
        child_index = rng.randrange(len(IDS))
        child = IDS[child_index]
        parent = rng.choice([ROOT, *IDS[:child_index]][-4:])
        random_value = rng.random()
        if random_value < 0.15:
            parent = rng.choice(
                [None, ROOT, UNDEFINED, child, "never", "not yet", rng.choice(IDS)]
            )
        elif random_value < 0.2:
            parent = rng.choice(IDS[child_index : child_index + 4])
        elif random_value < 0.23:
            child = rng.choice([None, ROOT, UNDEFINED])
        pairs.append((child, parent))
    return pairs


def _make_move_history(rng: random.Random) -> list[tuple]:
    """Generate random moves, a chain, a cycle with a tail, high fan-out and a frequently moved parent."""
    pairs = _pairs(rng, 220)
    pairs += [(f"deep{n}", f"deep{n - 1}" if n else ROOT) for n in range(12)]
    pairs += [(f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)] + [
        ("tail", "ring4")
    ]
    pairs += [
        (f"leaf{n}", rng.choice(["wide", "wide", "wider"])) for n in list(range(40)) * 2
    ]
    pairs += [
        ("restless", rng.choice(["deep2", "deep3", "wide", "rider1"]))
        for _ in range(150)
    ]
    pairs += [(f"rider{n % 3}", rng.choice(["restless", "deep1"])) for n in range(15)]
    rng.shuffle(pairs)
    return pairs


def _random_timestamp(rng: random.Random, progress: float) -> datetime:
    """Return a timestamp roughly ``progress`` of the way through a 30-day range.

    Six-hour steps produce ties and values on midnight boundaries.
    """
    ticks = int(progress * 120) + rng.choice([0, 0, 0, 1, -1, -9])
    return _START_TIME + timedelta(
        hours=6 * ticks, microseconds=rng.choice([0, 0, 0, 1499, -1])
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 40
    rng.shuffle(rows)
    return rows


def _make_edge_log(rng: random.Random) -> list[tuple]:
    pairs = _make_move_history(rng)
    rows = []
    for index, pair in enumerate(pairs):
        progress = index / len(pairs)
        batch_no = [0, 1, 4][min(2, int(3 * progress) + (rng.random() < 0.1))]
        rows.append(
            (
                _BASE_OFFSET + index + index // 3,
                *pair,
                _random_timestamp(rng, progress),
                batch_no,
            )
        )
    return _with_duplicates(rng, rows)


def _make_source_records(rng: random.Random) -> list[tuple]:
    pairs = [
        tuple(None if node is None else node.encode() for node in pair)
        for pair in _make_move_history(rng)
    ]
    for invalid in BAD_UTF8:
        pairs += [
            (invalid, b"a"),
            (b"a", invalid),
            (None, invalid),
            (invalid, None),
            (ROOT.encode(), invalid),
        ]
    return [
        (_BASE_OFFSET + n, *pair, _random_timestamp(rng, rng.random()))
        for n, pair in enumerate(pairs)
    ]


def _make_source_arrivals(rng: random.Random) -> list[tuple]:
    """Assign offsets to non-consecutive batches, with some late, missing or unmatched offsets."""
    return [
        (_BASE_OFFSET + index, [0, 2, 5][min(2, index // 190 + (rng.random() < 0.15))])
        for index in range(600)
        if rng.random() < 0.97
    ]


def _make_pair_lines(rng: random.Random) -> list[tuple]:
    tokens = [
        node for pair in _make_move_history(rng) if None not in pair for node in pair
    ]
    lines = [
        "",
        " \t ",
        "dump all",
        "quit",
        " a",
        "a  b",
        "a   b",
        "p q\r\n",
        "p\x0bq\x0cr\ts",
    ]
    while tokens:
        num_tokens = rng.choice([2, 2, 4, 10])
        line, tokens = tokens[:num_tokens], tokens[num_tokens:]
        lines.append(rng.choice(" \t").join(line[:-1] if rng.random() < 0.05 else line))
    rng.shuffle(lines)
    return [(2**62 + 3 * index, line) for index, line in enumerate(lines)]


def _make_child_feed(rng: random.Random) -> list[tuple]:
    records = [
        (rng.choice([ROOT, "a", "a", *IDS[:14]]), rng.choice(IDS), rng.random() < 0.5)
        for _ in range(200)
    ]
    records += [("a", "A", rng.random() < 0.5) for _ in range(60)]
    rng.shuffle(records)
    records += [("n1", "n2", True), ("n1", "n2", False), ("n3", "never", False)]
    return _with_duplicates(
        rng, [(_BASE_OFFSET + n, *record) for n, record in enumerate(records)]
    )


def _make_lineage_feed(rng: random.Random) -> list[tuple]:
    latest_lineages, rows = {}, []
    for index in range(300):
        node = "a" if rng.random() < 0.3 else rng.choice(IDS[:50])
        parent = rng.choice(IDS)
        inherited_lineage = [*latest_lineages.get(parent, [UNDEFINED]), parent]
        choices = [
            [],
            [UNDEFINED],
            latest_lineages.get(node, []),
            [parent, UNDEFINED],
            [node],
        ]
        latest_lineages[node] = rng.choice(choices + [inherited_lineage] * 8)
        rows.append(
            (
                _BASE_OFFSET + index,
                node,
                latest_lineages[node],
                _random_timestamp(rng, rng.random()),
            )
        )
    return _with_duplicates(rng, rows)


def _make_node_details(rng: random.Random) -> list[tuple]:
    names = [None, "", " ", "Hats", "Tops > tees"]
    owners = [None, None, None, "", "team"]
    return [
        (node, rng.choice(names), rng.choice(owners), rng.choice([None, False, True]))
        for node in [*IDS[:50], "deep0", "deep5", "wide", "no node", ROOT, UNDEFINED]
    ]


def _make_views(rng: random.Random) -> list[tuple]:
    category_ids = [
        *IDS,
        None,
        ROOT,
        "no node",
        "tail",
        "deep11",
        *["restless", "rider0", "wide"] * 15,
    ]
    rows = [
        (
            _BASE_OFFSET + index,
            rng.choice(category_ids),
            rng.choice([None, *range(20)]),
            _random_timestamp(rng, rng.random()),
            rng.choice([None, 0, 2**31 - 1, 1500]),
        )
        for index in range(400)
    ]
    return _with_duplicates(rng, rows)
