from datetime import date

import pytest
from pyspark.errors import AnalysisException

from bellwether.operators.bars import STOCK_SERIES
from bellwether.plans.common import append_bars
from bellwether.sources import warehouse as warehouse_module
from bellwether.sources.tables import OBSERVATIONS, STOCKS, Table
from bellwether.sources.warehouse import Warehouse, read_table
from bellwether.streaming.monitors import COUNTED_RECORDS
from tests.support import make_bar, failing_writes_to, make_df, rows_of, write_tables

NOTES = Table("notes", {"id": "bigint", "note": "string"}, key=("id",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "data folder"))


def make_notes_df(spark, notes_by_id):
    return make_df(
        spark, NOTES, [{"id": key, "note": note} for key, note in notes_by_id.items()]
    )


def test_appends_upserts_and_replacements_apply_in_order(spark, warehouse):
    assert rows_of(warehouse.read(NOTES)) == []
    warehouse.append(NOTES, make_notes_df(spark, {1: "a", 2: "b"}))
    warehouse.upsert(NOTES, make_notes_df(spark, {2: "c", 3: "d"}))
    warehouse.upsert(NOTES, make_notes_df(spark, {3: None}))
    snapshot = warehouse.read(NOTES)
    warehouse.replace(NOTES, make_notes_df(spark, {2: "e"}))
    warehouse.append(NOTES, make_notes_df(spark, {4: "f"}))
    assert rows_of(snapshot) == [(1, "a"), (2, "c"), (3, None)]
    assert rows_of(warehouse.read(NOTES)) == [(2, "e"), (4, "f")]


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    warehouse.replace(NOTES, make_notes_df(spark, {1: "kept"}))
    with pytest.raises(Exception, match="staged failure"):
        failing_expr = "if(id = 7, raise_error('staged failure'), 'x') AS note"
        warehouse.replace(NOTES, spark.range(8).selectExpr("id", failing_expr))
    warehouse.append(NOTES, make_notes_df(spark, {2: "added"}))
    assert rows_of(warehouse.read(NOTES)) == [(1, "kept"), (2, "added")]


def test_retry_with_same_label_supersedes_previous_write(spark, warehouse):
    monday = warehouse.labelled("monday")
    tuesday = warehouse.labelled("tuesday")
    monday.append(NOTES, make_notes_df(spark, {1: "a"}))
    assert monday.has_written(NOTES) and not tuesday.has_written(NOTES)
    tuesday.append(NOTES, make_notes_df(spark, {2: "first try"}))
    tuesday.append(NOTES, make_notes_df(spark, {2: "second try"}))
    assert rows_of(warehouse.read(NOTES)) == [(1, "a"), (2, "second try")]
    assert rows_of(tuesday.read_before(NOTES)) == [(1, "a")]
    assert (tuesday.version_before(NOTES), tuesday.version(NOTES)) == (1, 3)


def test_upserts_beyond_pending_write_limit_are_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_WRITES", 2)
    for batch_id in range(5):
        warehouse.labelled(f"batch-{batch_id}").upsert(
            NOTES, make_notes_df(spark, {0: batch_id, batch_id + 1: "x"})
        )
    current = warehouse.read(NOTES)
    assert rows_of(current) == [(0, "4"), *((row_id, "x") for row_id in range(1, 6))]
    assert len({path.rsplit("/", 1)[0] for path in current.inputFiles()}) == 2


def test_separate_output_dir_overlays_input_without_modifying_it(
    spark, warehouse, tmp_path
):
    warehouse.append(NOTES, make_notes_df(spark, {1: "a", 2: "b"}))
    overlay = Warehouse.open(spark, warehouse.output_dir, str(tmp_path / "trial"))
    overlay.upsert(NOTES, make_notes_df(spark, {2: "c"}))
    overlay.append(NOTES, make_notes_df(spark, {3: "d"}))
    assert rows_of(overlay.read(NOTES)) == [(1, "a"), (2, "c"), (3, "d")]
    assert rows_of(warehouse.read(NOTES)) == [(1, "a"), (2, "b")]


def test_date_range_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        observations=[make_bar(1, "2024-05-30", 1), make_bar(1, "2024-05-31", 2)],
    )
    new_bars = [
        {**make_bar(1, day, 3), "id": 9}
        for day in ("2024-04-01", "2024-06-03", "2024-06-04", None)
    ]
    Warehouse.create(spark, data_dir).append(
        OBSERVATIONS, make_df(spark, OBSERVATIONS, new_bars)
    )
    filtered = read_table(
        spark, data_dir, OBSERVATIONS, (date(2024, 5, 31), date(2024, 6, 3))
    )
    assert rows_of(filtered, "observation_date") == [
        (date(2024, 5, 31),),
        (date(2024, 6, 3),),
    ]
    assert read_table(spark, data_dir, OBSERVATIONS).count() == 6
    filtered.explain("formatted")
    plan = capsys.readouterr().out
    assert ">= 2024-05-01" in plan.split("PartitionFilters")[1]
    assert plan.count("GreaterThanOrEqual(observation_date,2024-05-31)") == 2


def test_reading_missing_input_table_raises(warehouse):
    with pytest.raises(AnalysisException, match="stocks.parquet"):
        warehouse.read(STOCKS)


def test_upsert_compaction_rewrites_only_affected_month_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_WRITES", 2)
    days = ["2024-04-30", "2024-05-01", "2024-06-03", None]
    warehouse = Warehouse.create(
        spark,
        write_tables(tmp_path, observations=[make_bar(1, day, 0) for day in days]),
    )
    expected = dict.fromkeys(range(1, 5), 0)
    for batch_id, row_id in enumerate([2, 4, 3, 3, 3, 3, 3], 1):
        batch = warehouse.labelled(f"batch-{batch_id}")
        expected_before = sorted(expected.items())
        batch.append(
            OBSERVATIONS,
            make_df(
                spark, OBSERVATIONS, [make_bar(2, "2024-06-04", 0, id=10 + batch_id)]
            ),
        )
        batch.upsert(
            OBSERVATIONS,
            make_df(
                spark,
                OBSERVATIONS,
                [make_bar(1, days[row_id - 1], batch_id, id=row_id)],
            ),
        )
        expected |= {10 + batch_id: 0, row_id: batch_id}
    assert (
        rows_of(batch.read_before(OBSERVATIONS), "id", "close_price") == expected_before
    )
    current = warehouse.read(OBSERVATIONS)
    assert rows_of(current, "id", "close_price") == sorted(expected.items())
    assert (
        len(
            {
                path.split("write=")[1][:6]
                for path in current.inputFiles()
                if "write=" in path
            }
        )
        == 4
    )
    assert not list(tmp_path.glob("observations/*/month=2024-04-01"))

    warehouse.consolidate(OBSERVATIONS)
    current = warehouse.read(OBSERVATIONS)
    assert rows_of(current, "id", "close_price") == sorted(expected.items())
    assert "Join" not in current._jdf.queryExecution().optimizedPlan().toString()


def test_months_without_pending_upserts_are_read_without_a_join(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        observations=[make_bar(1, "2024-05-31", 1), make_bar(1, "2024-06-03", 2)],
    )
    Warehouse.create(spark, data_dir).upsert(
        OBSERVATIONS, make_df(spark, OBSERVATIONS, [make_bar(1, "2024-06-03", 3, id=2)])
    )
    bars_through_may = read_table(
        spark, data_dir, OBSERVATIONS, (date.min, date(2024, 5, 31))
    )
    assert (
        "Join" not in bars_through_may._jdf.queryExecution().optimizedPlan().toString()
    )
    assert rows_of(read_table(spark, data_dir, OBSERVATIONS), "close_price") == [
        (1,),
        (3,),
    ]


def test_small_pending_upserts_are_merged_with_single_history_scan(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_bar(1, "2024-05-31", 1),
            make_bar(1, "2024-06-03", 2),
            make_bar(1, None, 4),
        ],
    )
    Warehouse.create(spark, data_dir).upsert(
        OBSERVATIONS, make_df(spark, OBSERVATIONS, [make_bar(1, "2024-06-03", 3, id=2)])
    )
    current = read_table(spark, data_dir, OBSERVATIONS)
    assert rows_of(current, "id", "close_price") == [(1, 1), (2, 3), (3, 4)]
    plan = current._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in node and "write#" not in node for node in plan) == 1


def test_surrogate_ids_need_no_history_scan_and_are_never_reused(spark, tmp_path):
    warehouse = Warehouse.create(
        spark,
        write_tables(tmp_path, observations=[make_bar(1, "2024-06-03", 1, id=2**40)]),
    )

    def append_and_get_id():
        return (
            append_bars(
                warehouse,
                STOCK_SERIES,
                make_df(spark, OBSERVATIONS, [make_bar(1, "2024-06-04", 1)]),
            )
            .first()
            .id
        )

    ids = [2**40, append_and_get_id(), append_and_get_id()]
    # Deliberately corrupt these files so that any further scan of them fails.
    for path in (
        tmp_path / "observations.parquet",
        *tmp_path.glob("observations/write=000001*/*/*.parquet"),
    ):
        path.write_bytes(b"unreadable")
    with failing_writes_to(OBSERVATIONS):
        append_and_get_id()
    ids.append(append_and_get_id())
    warehouse.replace(OBSERVATIONS, OBSERVATIONS.empty(spark))
    ids.append(append_and_get_id())
    assert ids == sorted(set(ids))


def test_streaming_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_WRITES", 2)
    timestamps = [
        "2024-05-31 23:00:00",
        "2024-06-01 00:00:00",
        "2024-06-30 23:00:00",
        "2024-05-01 00:00:00",
        None,
    ]
    for batch_id, timestamp in enumerate(timestamps):
        df = make_df(
            spark, COUNTED_RECORDS, [{"record_id": batch_id, "window_start": timestamp}]
        )
        warehouse.labelled(f"batch-{batch_id}").append(COUNTED_RECORDS, df)
    current = warehouse.read(COUNTED_RECORDS)
    assert [
        timestamp and str(timestamp) for _, timestamp in rows_of(current)
    ] == timestamps
    assert len({path.split("write=")[1][:6] for path in current.inputFiles()}) == 2
