from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.awkward import EDGE_CASE_STRINGS
from tests.rows import collect_by_key, line, collect_tuples
from tillscope.plans.loading import seed
from tillscope.plans.merging import put
from tillscope.session import run_concurrently
from tillscope.sources import scratch, tables
from tillscope.sources.files import VersionedJsonLog
from tillscope.sources.schemas import INT, STRING, build_schema
from tillscope.sources.store import ConcurrentModificationError, Store, Table
from tillscope.sources.text_formats import read_csv, read_raw_csv, write_csv

NOTES_SCHEMA = build_schema(number=INT, note=STRING)
FIRST = Table("first", NOTES_SCHEMA)
SECOND = Table("second", NOTES_SCHEMA, partition="note")


def notes(frames, *rows):
    return frames.of(rows, number=INT, note=STRING)


def test_csv_round_trips_edge_case_strings_with_spark_and_python_readers(
    spark, frames, tmp_path
):
    # Extend the shared strings with more synthetic edge cases for this test.
    texts = [
        *EDGE_CASE_STRINGS,
        "\r",
        '"',
        '\\"',
        "\t",
        "null",
        "a\x00b",
        "x" * 100_000,
    ]
    write_csv(notes(frames, *enumerate(texts)), str(tmp_path / "out"))
    expected = {number: text or "" for number, text in enumerate(texts)}

    assert (
        collect_by_key(read_csv(spark, str(tmp_path / "out"), NOTES_SCHEMA), "note")
        == expected
    )
    actual = {}
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual |= {int(row["number"]): row["note"] for row in csv.DictReader(file)}
    assert actual == expected


def test_csv_with_crlf_line_endings_preserves_quoted_crlf(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'number,note\r\n1,"a\r\nb\nc"\r\n2,d\r\n')
    assert collect_tuples(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
        (1, "a\r\nb\nc"),
        (2, "d"),
    ]


def test_raw_csv_resolves_columns_by_name_and_pads_short_records(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text(
        'note,extra.1,number\r\n"a, b",x,1\r\n,y,2\r\n\r\ncut short\r\n', "utf-8-sig"
    )
    assert collect_tuples(read_raw_csv(spark, str(path), NOTES_SCHEMA)) == [
        ("1", "a, b"),
        ("2", None),
        (None, "cut short"),
    ]


@pytest.mark.parametrize(
    "record", ["12,50,an unquoted decimal comma", "1,,Web", '1,"a,b",']
)
def test_raw_csv_rejects_record_with_too_many_fields(spark, tmp_path, record):
    (tmp_path / "notes.csv").write_text(f"number,note\n{record}\n")
    with pytest.raises(Exception, match="too many fields"):
        read_raw_csv(spark, str(tmp_path), NOTES_SCHEMA).select("number").collect()


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_multiline_csv_file_is_split_across_partitions(spark, tmp_path, line_end):
    # One synthetic value spans several input splits and itself looks like CSV records.
    texts = [*EDGE_CASE_STRINGS, "\n\n", 'ends,"\r\n",x', "\r"] * 40 + [
        '7,"fake"\r\n' * 300,
        "last",
    ]
    with (tmp_path / "notes.csv").open("w", newline="", encoding="utf-8") as file:
        file.write(f'number,note{line_end}-1,a 5" nail{line_end}')
        csv.writer(file, lineterminator=line_end).writerows(enumerate(texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "509")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = read_raw_csv(session, str(tmp_path), NOTES_SCHEMA).withColumn(
        "task", spark_partition_id()
    )
    actual = collect_by_key(df, "note", "task")
    assert len({partition_id for _, partition_id in actual.values()}) > 8
    assert {int(number): note for number, (note, _) in actual.items()} == {
        number: text or None for number, text in [(-1, 'a 5" nail'), *enumerate(texts)]
    }


def test_csv_readers_reject_missing_columns_and_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("number,note\n1,2\n")
    with pytest.raises(ValueError, match="lacks the columns missing"):
        read_csv(spark, str(tmp_path), build_schema(NOTES_SCHEMA, missing=STRING))
    (tmp_path / "b.csv").write_text("note,number\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()
    with pytest.raises(Exception, match="another header"):
        read_raw_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_empty_export_overwrites_previous_export(spark, frames, tmp_path):
    write_csv(notes(frames, (1, "old")), str(tmp_path / "out"))
    write_csv(notes(frames), str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), NOTES_SCHEMA).collect() == []


@pytest.mark.parametrize("name", ["budget.csv", ".settings"])
def test_export_does_not_overwrite_unrelated_files(frames, tmp_path, name):
    (tmp_path / name).write_text("kept")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            write_csv(notes(frames, (1, "new")), str(path))
    assert (tmp_path / name).read_text() == "kept"


def test_failed_commit_leaves_all_tables_unchanged(spark, frames, store):
    store.commit(
        FIRST.replace(notes(frames, (1, "a"))), SECOND.replace(notes(frames, (2, "a")))
    )
    failing_df = spark.range(4).select(
        when(col("id") < 3, 0).otherwise(raise_error("made-up fault")).alias("number"),
        lit("b").alias("note"),
    )
    with pytest.raises(Exception, match="made-up fault"):
        store.commit(FIRST.replace(notes(frames, (9, "b"))), SECOND.replace(failing_df))

    reopened = Store(spark, store.root)
    assert collect_tuples(reopened.read(FIRST)) + collect_tuples(
        reopened.read(SECOND)
    ) == [(1, "a"), (2, "a")]


def test_partitions_are_replaced_appended_or_emptied_independently(frames, store):
    store.commit(SECOND.replace(notes(frames, (1, "a"), (2, "b"), (3, "c"))))
    old_snapshot = store.read(SECOND)
    store.commit(
        SECOND.replace(notes(frames, (4, "a"), (5, "b")), partitions=["b", "c"])
    )

    assert sorted(collect_tuples(store.read(SECOND))) == [(1, "a"), (4, "a"), (5, "b")]
    assert sorted(collect_tuples(old_snapshot)) == [(1, "a"), (2, "b"), (3, "c")]
    assert [Path(partition_dir).name for partition_dir in store.superseded()] == [
        "part=b",
        "part=c",
    ]


def test_read_transactions_prunes_month_partitions(frames, store):
    rows = [
        line("T1", on="2024-01-31"),
        line("T2", on="2024-02-01"),
        line("T3", on=None),
    ]
    seed(store, transactions=frames.lines(rows))
    february = tables.read_transactions(store, ["2024-02"])
    assert collect_tuples(february) == [rows[1]]
    assert len(february.inputFiles()) == 1
    assert collect_tuples(tables.read_transactions(store, ["undated", "1999-01"])) == [
        rows[2]
    ]


def test_concurrent_commits_to_different_tables_are_both_preserved(
    spark, frames, store, monkeypatch
):
    other_store = Store(spark, store.root)
    pending = [other_store.stage(SECOND.replace(notes(frames, (2, "b"))))]

    def save_after_concurrent_commit(log, document, after, save=VersionedJsonLog.save):
        if pending:
            other_store.publish(pending.pop())
        return save(log, document, after)

    monkeypatch.setattr(VersionedJsonLog, "save", save_after_concurrent_commit)
    store.commit(FIRST.replace(notes(frames, (1, "a"))))
    assert collect_tuples(store.read(FIRST)) + collect_tuples(store.read(SECOND)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_threads_sharing_versioned_log_load_latest_version(spark, tmp_path):
    reader = VersionedJsonLog(spark, str(tmp_path))
    writer = VersionedJsonLog(spark, str(tmp_path))
    for number in range(1, 11):
        writer.save({"number": number})
        assert run_concurrently(spark, [reader.load] * 8) == [{"number": number}] * 8


def test_commit_from_stale_read_is_rejected_until_recomputed(spark, frames, store):
    def build_doubling_change():
        return FIRST.replace(store.read(FIRST).withColumn("number", 2 * col("number")))

    store.commit(FIRST.replace(notes(frames, (1, "a"))))
    stale_change = build_doubling_change()
    Store(spark, store.root).commit(FIRST.append(notes(frames, (5, "b"))))
    with pytest.raises(ConcurrentModificationError):
        store.commit(stale_change)
    store.commit(build_doubling_change())
    assert sorted(collect_tuples(store.read(FIRST))) == [(2, "a"), (10, "b")]


def test_upsert_rewrites_only_affected_files_and_purge_deletes_only_own_writes(
    spark, frames, store
):
    store.commit(FIRST.replace(notes(frames, (1, "a"), (2, "b"), (3, "c"))))
    original_files = collect_by_key(store.read_located(FIRST), "stored_in")
    other_store = Store(spark, store.root)
    for number in (1, 2):
        other_store.commit(put(other_store, FIRST, notes(frames, (number, "new"))))

    assert collect_by_key(other_store.read(FIRST), "note") == {
        1: "new",
        2: "new",
        3: "c",
    }
    assert (
        collect_by_key(other_store.read_located(FIRST), "stored_in")[3]
        == original_files[3]
    )
    superseded = sorted(f"{store.root}/{original_files[number]}" for number in (1, 2))
    assert other_store.purge() == superseded and all(
        Path(file).exists() for file in superseded
    )
    assert store.purge() == [] and not any(Path(file).exists() for file in superseded)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_own_files(spark):
    def get_first_input_file(rows):
        return Path(rows.inputFiles()[0].removeprefix("file:"))

    unscoped_path = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        scoped_path = get_first_input_file(scratch.materialize(spark.range(3)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(
        scratch.get_shared_root(spark).removeprefix("file:")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert scratch.get_shared_root(configured_spark) == "/shared"
