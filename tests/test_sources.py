"""Test readers, output tables, settings and the shared checkpoint directory."""

from __future__ import annotations

import json
from datetime import date, datetime, time
from pathlib import Path
from types import SimpleNamespace

import pytest

from scripflow.errors import InputError
from scripflow.operators.signals import TrendSettings
from scripflow.session import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_dir
from scripflow.sources import files
from scripflow.sources.inputs import Inputs
from scripflow.sources.settings import apply_overrides
from scripflow.sources.snapshots import load_facts, to_snapshot_lines, write_snapshot
from scripflow.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    AppendOnlyTable,
    Table,
)
from tests.support import make_df

VERSIONED_SCHEMA = "name string, version int, item string"
TIMESTAMPED_SCHEMA = "id int, ts timestamp_ntz"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made-up failure')) id"
            )
        )
    assert table.read().count() == 3
    assert table.superseded() == []
    assert table.replace(spark.range(5)).count() == table.read().count() == 5
    assert Path(table.superseded()[0]).name.startswith("00000001")


def test_upsert_replaces_all_rows_per_key_and_compaction_preserves_data(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["name"], ["version"], max_writes=2
    )
    table.upsert(
        make_df(spark, [("A", 1, "x"), ("A", 1, "y"), ("B", 5, "x")], VERSIONED_SCHEMA)
    )
    updates_df = make_df(
        spark, [("A", 2, "z"), ("B", 4, "stale"), ("C", None, "x")], VERSIONED_SCHEMA
    )
    for _ in range(3):
        table.upsert(updates_df)
        assert sorted(table.read().collect()) == [
            ("A", 2, "z"),
            ("B", 5, "x"),
            ("C", None, "x"),
        ]
    assert len(table.current()) == 2


def test_upsert_keeps_all_rows_from_latest_write_per_key(spark, either_plan, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, ["name"])
    unchanged_rows = [("A", 1, "x"), ("A", 1, "x"), ("", None, None)]
    null_key_row = (None, 1, "x")
    table.replace(
        make_df(
            spark,
            [*unchanged_rows, ("B", 9, "x"), ("C", 9, "x"), null_key_row],
            VERSIONED_SCHEMA,
        )
    )
    second_batch = [("B", 2, None), *((f"N{n}", n, "x") for n in range(200))]
    third_batch = [("C", 1, "y"), ("C", 1, "y"), ("C", 1, "z")]
    table.upsert(
        make_df(spark, [*second_batch, ("C", 2, "x"), null_key_row], VERSIONED_SCHEMA)
    )
    for rows in ([*third_batch, null_key_row], []):
        table.upsert(make_df(spark, rows, VERSIONED_SCHEMA))
        for reader in (table, Table(spark, str(tmp_path))):
            assert sorted(reader.read().collect()) == sorted(
                [*unchanged_rows, *second_batch, *third_batch]
            )


def test_append_only_table_deduplicates_keys_and_prunes_date_partitions(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["id"], "ts")
    rows = [(day, datetime(2024, 3, day, 2, 30)) for day in (9, 10, 20)]
    for batch in (rows[:2], [], rows[1:2], rows[2:]):
        table.add(make_df(spark, batch, TIMESTAMPED_SCHEMA))
    assert sorted(table.read().collect()) == rows
    assert table.read((date(2024, 3, 11), date.max)).collect() == rows[2:]
    assert table.last_day() == date(2024, 3, 20)


def test_reads_csv_bars_with_declared_schema(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text(
        "ticker,trade_date,open_price,high_price,low_price,close_price\nA,2024-01-02,1,2,,3"
    )
    bars_df = Inputs(spark, daily_bars=str(path)).table("daily_bars")
    assert bars_df.collect() == [("A", date(2024, 1, 2), 1.0, 2.0, None, 3.0)]


def test_reads_snapshot_from_multiline_json(spark, tmp_path):
    path = tmp_path / "snapshot.json"
    # Synthetic input: the escape sequence is an unpaired surrogate.
    path.write_text(
        json.dumps({"A": {"ROE": 21, "Note": "\ud800"}, "BAD": 7}, indent=2)
    )
    facts = sorted(load_facts(spark, str(path)).collect())
    assert facts == [("A", "Note", 2, None, "?"), ("A", "ROE", 1, 21.0, None)]


def test_large_company_round_trips_as_single_json_line(spark, small_tasks, tmp_path):
    facts = [("HUGE", f"Key {n}", n, float(n), None) for n in range(1, 451)]
    facts.append(("SMALL", "", 1, None, "x"))
    round_trip_df = write_snapshot(
        make_df(spark, facts * 2, "company_facts"), str(tmp_path)
    )
    assert sorted(round_trip_df.collect()) == sorted(facts)
    lines = Table(spark, str(tmp_path)).read().collect()
    assert sorted(list(json.loads(line)) for (line,) in lines) == [["HUGE"], ["SMALL"]]


def test_snapshot_line_size_limit_applies_after_deduplication(spark):
    facts = [("HUGE", f"Key {n}", n, float(n), None) for n in range(50)]
    assert (
        to_snapshot_lines(make_df(spark, facts[:2] * 50, "company_facts"), 100).count()
        == 1
    )
    with pytest.raises(InputError, match="facts of HUGE"):
        to_snapshot_lines(make_df(spark, facts, "company_facts"), 100)


def test_compacting_completed_date_partitions_preserves_rows(spark, tmp_path):
    schema = "id int, day date, version int"
    append_table = AppendOnlyTable(spark, f"{tmp_path}/ledger", schema, ["id"], "day")
    upsert_table = DatePartitionedTable(
        spark, f"{tmp_path}/keyed", schema, ["id"], "day"
    )
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    batches = [[(n, monday, n), (n + 1, monday, n)] for n in range(4)]
    batches += [[(0, monday, 7), (9, tuesday, 7)], [(1, monday, 8)]]
    for batch in batches:
        upsert_table.upsert(
            make_df(spark, batch, schema),
            append_table.add(make_df(spark, batch, schema)),
        )
    rows = [row for batch in batches for row in batch]
    for table, ordered_rows in ((append_table, rows[::-1]), (upsert_table, rows)):
        assert (len(table.current()), len(table.superseded())) == (3, 5)
        assert sorted(table.read().collect()) == sorted(
            {row[0]: row for row in ordered_rows}.values()
        )


def test_partially_committed_write_can_be_retried(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), TIMESTAMPED_SCHEMA, ["id"], "ts")
    rows = [(day, datetime(2024, 3, day)) for day in (1, 2, 3)]
    original_put_marker = files.put_marker

    def fail_on_second_partition(session, path: str) -> None:
        if "2024-03-02" in path:
            raise OSError("made-up loss of storage")
        original_put_marker(session, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "put_marker", fail_on_second_partition)
        table.add(make_df(spark, rows, TIMESTAMPED_SCHEMA))
    assert table.read().collect() == rows[:1]
    table.add(make_df(spark, rows, TIMESTAMPED_SCHEMA))
    assert sorted(Table(spark, str(tmp_path)).read().collect()) == rows


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("absent.json", "does not exist"),
        ("cut.json", "malformed_json"),
        ("cut.parquet", "Parquet"),
    ],
)
def test_missing_or_corrupt_snapshot_raises_input_error(spark, tmp_path, name, message):
    if name.startswith("cut"):
        # Synthetic input: a file truncated mid-document.
        (tmp_path / name).write_text('{"A": {"ROE": ')
    with pytest.raises(InputError, match=message):
        load_facts(spark, str(tmp_path / name))


def test_rejects_snapshot_with_missing_columns(spark, market):
    with pytest.raises(InputError, match="lacks the columns"):
        load_facts(spark, f"{market}/watchlist.parquet")


@pytest.mark.parametrize(
    "values", [{"equty": 1}, {"equity": "1"}, {"start": "soon"}, []]
)
def test_rejects_settings_with_unknown_keys_or_wrong_types(values):
    with pytest.raises(InputError):
        apply_overrides(TrendSettings(), values)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_cluster_never_falls_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
