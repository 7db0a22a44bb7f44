from datetime import date
from unittest import mock

from bellwether.operators import audits, bars
from bellwether.plans import index_reports, stock_reports, upkeep
from bellwether.sources.tables import (
    INDEX_MEMBERS,
    OBSERVATIONS,
    REPLAYED_INDEX_BARS,
    STOCKS,
    STORED_TABLES,
)
from bellwether.sources.warehouse import read_table
from tests.support import make_bar, failing_writes_to, make_df, rows_of, write_tables


def test_duplicate_ids_and_missing_required_values_violate_constraints(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stocks=[{"company": None}], market_indexes=[{"id": 7}, {"id": 7}]
    )
    upkeep.constraint_violations(spark, data_dir, data_dir)
    violations = rows_of(read_table(spark, data_dir, upkeep.CONSTRAINT_VIOLATIONS))
    assert violations == [
        ("market_indexes", 7, "repeated_id"),
        ("stocks", 1, "missing_required"),
    ]


def test_interrupted_cascade_delete_leaves_no_orphans_and_completes_on_rerun(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        stocks=[{"marketsymbol": "A"}, {"inactive": True}],
        market_indexes=[{}, {"inactive": True}],
        observations=[make_bar(1, None, 1), make_bar(2, None, 1)],
        index_observations=[{"index_id": 1}, {"index_id": 2}],
        index_members=[
            {"index_id": index_id, "stock_id": stock_id}
            for index_id in (1, 2)
            for stock_id in (1, 2)
        ],
    )
    for table in (INDEX_MEMBERS, STOCKS):
        with failing_writes_to(table):
            upkeep.cascade_delete_inactive(spark, data_dir, data_dir)
        assert rows_of(upkeep.constraint_violations(spark, data_dir)) == []
    assert rows_of(upkeep.cascade_delete_inactive(spark, data_dir, data_dir)) == [
        ("stocks", 2, "stock")
    ]
    assert rows_of(upkeep.cascade_delete_inactive(spark, data_dir, data_dir)) == []
    assert [
        rows_of(read_table(spark, data_dir, table), "id") for table in STORED_TABLES
    ] == [[(1,)]] * 5
    purge_log = rows_of(read_table(spark, data_dir, upkeep.PURGED_ROWS))
    assert len(purge_log) == 7 and [
        cause for name, _, cause in purge_log if name == "index_members"
    ] == ["stock", "index", "both"]


def test_compaction_retains_rejected_rows_after_rerun(spark, tmp_path):
    day = "2024-06-03"
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_bar(1, day, 1),
            make_bar(1, day, 1),
            make_bar(1, day, None),
            make_bar(1, None, 1),
        ],
    )
    assert rows_of(
        upkeep.compact_observations(spark, data_dir, data_dir),
        "id",
        "copies",
        "conflicting",
    ) == [(1, 3, True)]
    assert rows_of(
        upkeep.compact_observations(spark, data_dir, data_dir),
        "id",
        "copies",
        "conflicting",
    ) == [(1, 1, False)]
    assert rows_of(read_table(spark, data_dir, OBSERVATIONS), "id") == [(1,)]
    rejected = rows_of(
        read_table(spark, data_dir, upkeep.REJECTED_OBSERVATIONS), "id", "reason"
    )
    assert rejected == [(3, "conflict"), (4, "no_date")]


def test_rebuilds_overwrite_previous_results_without_modifying_source_tables(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        stocks=[{"shares_outstanding": 1_900_000, "current_price": 9}] * 2,
        observations=[
            make_bar(1, "2024-06-03", 1),
            make_bar(2, "2024-06-03", 1),
            make_bar(1, "2024-06-04", 2),
        ],
        market_indexes=[{}],
        index_members=[{"index_id": 1, "stock_id": stock_id} for stock_id in (1, 2, 2)],
    )
    for day in (3, 4, 3):
        index_reports.index_history_replay(spark, data_dir, data_dir)
        stock_reports.stock_snapshots_as_of(
            spark, data_dir, data_dir, date(2024, 6, day)
        )
    assert rows_of(
        read_table(spark, data_dir, REPLAYED_INDEX_BARS), "close_value", "open_value"
    ) == [(3, None), (5, 3)]
    snapshots = read_table(spark, data_dir, stock_reports.PAST_STOCK_SNAPSHOTS).filter(
        "stock_id = 1"
    )
    assert rows_of(snapshots, "as_of", "current_price") == [
        (date(2024, 6, 3), 1),
        (date(2024, 6, 4), 2),
    ]
    assert rows_of(read_table(spark, data_dir, STOCKS), "current_price") == [(9,), (9,)]


def test_compaction_compares_only_duplicate_bars_and_joins_only_conflicts(
    spark, as_if_huge
):
    unique_bars = [make_bar(stock_id, "2024-01-02", 5) for stock_id in range(1, 101)]
    history = make_df(
        spark,
        OBSERVATIONS,
        [
            *unique_bars,
            unique_bars[0],
            make_bar(2, "2024-01-02", None),
            make_bar(3, None, 5),
        ],
    )
    with mock.patch.object(bars, "daily_bars", wraps=bars.daily_bars) as daily_bars_spy:
        compacted = bars.compact_bars(history)
    with mock.patch.object(audits, "salted_join", wraps=audits.salted_join) as join_spy:
        rejected = audits.find_compaction_losses(history, compacted)
    assert rows_of(compacted, "id", "copies", "conflicting") == [
        (i, 1 + (i < 3), i == 2) for i in range(1, 101)
    ]
    assert rows_of(rejected, "id", "reason") == [(102, "conflict"), (103, "no_date")]
    assert (
        daily_bars_spy.call_args.args[0].count(),
        join_spy.call_args.args[0].count(),
    ) == (4, 2)
