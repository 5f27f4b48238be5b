"""Tests for parsing CSV files with malformed quotes. All records and corruption are synthetic."""

from __future__ import annotations

import csv
import io
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import EDGE_CASE_STRINGS
from tests.rows import as_text, collect_by_key, line
from tillscope import cli
from tillscope.plans import loading
from tillscope.sources import quoting, schemas, tables
from tillscope.sources.records import read_records
from tillscope.sources.store import Store

FRAGMENTS = ["a", "b", ",", ",", '"', '""', '",', ',"', ',"x"']
LINES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join), max_size=25
)


def find_record_end(lines, start, width):
    """Return the last line index of the record at line `start`, parsing character by character."""
    state, field_count = "start", 1
    for i in range(start, len(lines)):
        for character in lines[i]:
            if state == "quoted":
                state = "closed" if character == '"' else state
            elif character == ",":
                state, field_count = "start", field_count + 1
            elif character == '"' and state != "bare":
                state = "quoted"
            elif state == "closed" or (character == '"' and i > start):
                return start
            else:
                state = "bare"
        if state != "quoted":
            return i if field_count >= width else start
    return start


def reference_split_records(lines, width):
    start = 0
    while start < len(lines):
        end = find_record_end(lines, start, width) + 1
        yield lines[start:end]
        start = end


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


@settings(max_examples=600)
@given(LINES, st.integers(1, 4), st.integers(1, 6))
def test_batched_continuation_flags_match_reference_parser(lines, width, batch_size):
    all_lines = pa.array(lines, pa.binary())
    batches = [all_lines[i : i + batch_size] for i in range(0, len(lines), batch_size)]
    result = list(
        quoting.flag_continued_lines(
            batches, width, inside=False, delimiters_ahead=None
        )
    )
    assert [
        text for batch, _ in result for text in batch.to_pylist()
    ] == all_lines.to_pylist()
    assert [flag for _, flags in result for flag in flags] == [
        i < len(record)
        for record in reference_split_records(lines, width)
        for i in range(1, len(record) + 1)
    ]


def test_records_read_across_splits_match_reference_parser(spark, tmp_path):
    rng, expected = random.Random(0), []
    for i in range(12):
        pool = FRAGMENTS + ["a"] * 8 * (i % 4)
        lines = [
            "x,y,z",
            *("".join(rng.choices(pool, k=rng.randint(0, 4))) for _ in range(60)),
        ]
        (tmp_path / f"{i}.csv").write_text("\n".join(lines))
        expected += filter(None, map("\n".join, reference_split_records(lines, 3)))
    header, records = read_records(session_with_split_size(spark, 37), str(tmp_path))
    assert header == ["x", "y", "z"] and any("\n" in record for record in expected)
    assert sorted(row.record for row in records.collect()) == sorted(expected)


def test_closing_quote_lookahead_is_bounded(monkeypatch):
    monkeypatch.setattr(quoting, "FARTHEST_CLOSING", 1000)
    batches = [pa.array([b'1,"open']), *[pa.array([b"2,plain"] * 10)] * 100]
    result = list(
        quoting.flag_continued_lines(batches, 2, inside=False, delimiters_ahead=None)
    )
    assert sum(len(batch) for batch, _ in result) == 1001
    assert max(len(batch) for batch, _ in result) < 120
    assert not any(flags.any() for _, flags in result)


def write_edited_csv(folder, edits):
    """Write 1,000 transactions as CSV, overriding the raw country and channel of selected rows."""
    rows = [list(as_text(line(f"T{i}"))) for i in range(1000)]
    for i, raw_fields in edits.items():
        rows[i][-2:] = raw_fields
    folder.mkdir()
    text = "".join(
        ",".join(row) + "\r\n" for row in [schemas.TRANSACTIONS.names, *rows]
    )
    (folder / "transactions.csv").write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize(
    ("later", "country"),
    [
        (("Spain", "Web"), "Spain"),
        (('"Spain, north"', "Web"), "Spain, north"),
        (('"\r\nSpain"', "Web"), "\r\nSpain"),
        (("Spain", 'Screen 12"'), "Spain"),
    ],
)
def test_tolerant_load_quarantines_only_record_with_unclosed_quote(
    spark, tmp_path, later, country
):
    folder = write_edited_csv(tmp_path / "in", {2: ('"France', "Web"), 900: later})
    store = Store(session_with_split_size(spark, 20_000), str(tmp_path / "store"))
    loading.load_csv_tolerantly(store, folder, ["transactions"])

    expected = {f"T{i}": "Norland" for i in range(1000) if i != 2}
    assert collect_by_key(tables.read_transactions(store), "country") == expected | {
        "T900": country
    }
    (rejected,) = store.read(tables.quarantine("transactions")).collect()
    assert (rejected.transaction_id, rejected.reason) == ("T2", "bad_quotes")
    assert (rejected.country, rejected.channel) == ('"France', "Web")
    assert rejected.raw_record == ",".join(rejected[:9])


@pytest.mark.parametrize("country", ['"France', '"Fra"nce'])
def test_strict_load_rejects_malformed_quotes_and_preserves_table(
    store, tmp_path, caplog, country
):
    args = ["load", "--store", store.root, "--tables", "transactions", "--input"]
    assert cli.main([*args, write_edited_csv(tmp_path / "sound", {})]) == 0
    assert (
        cli.main([*args, write_edited_csv(tmp_path / "damaged", {2: (country, "Web")})])
        == 1
    )
    assert "a quote is not closed properly" in caplog.text and "T2,C1" in caplog.text
    assert tables.read_transactions(store).filter("country = 'Norland'").count() == 1000


def test_csv_writer_output_round_trips(spark, tmp_path):
    values = [*EDGE_CASE_STRINGS, '"', '",', ',"\n', '\n"', '1,"a"\n2,"b"\n', "\n,\n"]
    rows = [("a wrapped\nname", "other")]
    rows += [(first or "", second or "-") for first, second in pairwise(values)]
    with (tmp_path / "sound.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    header, records = read_records(session_with_split_size(spark, 31), str(tmp_path))
    parsed = [
        tuple(*csv.reader(io.StringIO(row.record, newline="")))
        for row in records.collect()
    ]
    assert tuple(header) == rows[0] and sorted(parsed) == sorted(rows)
