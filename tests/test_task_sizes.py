"""Task count scales with the length of the history while task size stays bounded."""

import re
from datetime import date, timedelta

import pytest

from bellwether import runtime
from bellwether.operators import index_levels, member_periods
from bellwether.operators.trading_days import build_calendar_from_dates
from bellwether.plans import index_reports, membership_history, stock_reports
from bellwether.sources.tables import OBSERVATIONS, REPLAYED_INDEX_BARS
from bellwether.sources.warehouse import Warehouse, read_table
from tests.support import (
    assert_matches_definition,
    make_bar,
    make_df,
    make_page,
    rows_of,
    write_tables,
)

TASK_BYTES = 2**15
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CROWD = 20


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(0, 400, 10)]
    ids = range(1, 101)
    members = [{"index_id": 1, "stock_id": i} for i in ids]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        stocks=[{"symbol": f"S{i}", "shares_outstanding": 10**7} for i in ids],
        quote_pages=[make_page(f"S{i}", 10**7, fetched_at=days[0]) for i in ids],
        observations=[
            make_bar(i, day, 100 + i * day.toordinal() % 997 / 100)
            for i in ids
            for day in days
        ],
        market_indexes=[{}],
        index_members=members,
        index_member_periods=[
            member | {"valid_from": days[member["stock_id"] % 5]} for member in members
        ],
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with ``CROWD`` stocks, indexes and days, where every stock belongs to every index."""
    ids = range(1, CROWD + 1)
    days = [date(2023, 1, day) for day in ids]
    members = [
        {"index_id": index_id, "stock_id": stock_id}
        for index_id in ids
        for stock_id in ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        stocks=[{"symbol": f"S{i}", "shares_outstanding": 10**7} for i in ids],
        quote_pages=[make_page(f"S{i}", 10**7, fetched_at=days[0]) for i in ids],
        observations=[
            make_bar(i, day, 100 + i * day.day % 7) for i in ids for day in days
        ],
        market_indexes=[{} for _ in ids],
        index_members=members,
        index_member_periods=[
            member | {"valid_from": days[member["stock_id"] % 5]} for member in members
        ],
    )


@pytest.fixture
def session(spark, monkeypatch):
    """Return an isolated session in which data size alone determines the task count, as on large tables."""
    monkeypatch.setattr(runtime, "HISTORY_TASK_BYTES", TASK_BYTES)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


@pytest.mark.parametrize(
    "report",
    [
        stock_reports.new_52w_extremes,
        stock_reports.stock_rolling_52w_range,
        index_reports.chain_linked_index,
        membership_history.index_rebalance_impact,
        index_reports.index_breadth,
        index_reports.index_history_reconciliation,
        index_reports.index_history_replay,
    ],
)
def test_report_splits_long_history_into_small_partitions(session, market_dir, report):
    assert_matches_definition(session, report, market_dir)
    history = session.read.parquet(f"{market_dir}/observations.parquet")
    assert history.rdd.getNumPartitions() > 1
    assert history.repartition("stock_id").rdd.getNumPartitions() > 2


def test_stricter_partition_settings_are_preserved(session, market_dir):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1k")
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    read_table(session, market_dir, OBSERVATIONS)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1k"
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        is None
    )


@pytest.mark.parametrize(
    "report", [stock_reports.stock_rolling_52w_range, stock_reports.new_52w_extremes]
)
def test_rolling_ranges_limit_rows_per_task_regardless_of_byte_size(
    session, market_dir, monkeypatch, report
):
    monkeypatch.setattr(runtime, "HISTORY_TASK_BYTES", 2**30)
    monkeypatch.setattr(runtime, "SORT_TASK_ROWS", 200, raising=False)
    stocks_per_task = (
        report(session, market_dir)
        .rdd.glom()
        .map(lambda rows: len({row.stock_id for row in rows}))
    )
    # 200 rows correspond to five stocks; allow headroom because hash partitioning is uneven.
    assert max(stocks_per_task.collect()) <= 15
    assert_matches_definition(session, report, market_dir)


def get_executed_operators(node):
    """Yield every operator in an executed physical plan, including those inside AQE query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from get_executed_operators(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from get_executed_operators(node.plan())
    for i in range(node.children().size()):
        yield from get_executed_operators(node.children().apply(i))


@pytest.mark.parametrize(
    "report",
    [
        index_reports.chain_linked_index,
        membership_history.index_rebalance_impact,
        index_reports.index_breadth,
        index_reports.index_history_reconciliation,
    ],
)
def test_aggregation_is_partitioned_by_index(session, crowded_dir, monkeypatch, report):
    # Disable materialization of intermediate results so a single plan covers the whole computation.
    monkeypatch.setattr(member_periods, "stored", lambda df: df)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = report(session, crowded_dir)
    result.collect()
    aggregate_row_counts = [
        node.metrics().apply("numOutputRows").value()
        for node in get_executed_operators(result._jdf.queryExecution().executedPlan())
        if re.match(r"HashAggregate\(keys=\[index_id", node.simpleString(10))
    ]
    assert 0 < max(aggregate_row_counts) <= CROWD * CROWD
    assert_matches_definition(session, report, crowded_dir)


def get_shuffle_row_counts(df, pattern):
    """Execute ``df`` and return the number of rows written by each shuffle whose description matches ``pattern``."""
    df.collect()
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_operators(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and re.search(pattern, node.simpleString(10))
    ]


def test_index_replay_shuffles_only_quarters_overlapping_membership(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "replace", lambda warehouse, table, df: df)
    data_dir = write_tables(
        tmp_path,
        stocks=[{"symbol": "A"}],
        quote_pages=[make_page("A", 10**6, fetched_at="2023-01-01")],
        observations=[
            make_bar(1, date(2023, month, 1), month) for month in range(1, 13)
        ],
        market_indexes=[{}],
        index_member_periods=[
            {
                "index_id": 1,
                "stock_id": 1,
                "valid_from": "2023-05-01",
                "valid_to": "2023-07-01",
            }
        ],
    )
    replayed = membership_history.point_in_time_index_replay(session, data_dir)
    assert get_shuffle_row_counts(replayed, r"index_id#\w+, _quarter") == [1]
    assert rows_of(replayed, "close_value") == [(5,), (6,)]


def test_rebalance_looks_up_closes_only_for_days_before_membership_changes(
    session, crowded_dir, monkeypatch
):
    monkeypatch.setattr(member_periods, "stored", lambda df: df)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    impact = membership_history.index_rebalance_impact(session, crowded_dir)
    # Each stock is added to all of its indexes on the same day, so the closes are the smaller side of this join.
    assert (
        0
        < min(get_shuffle_row_counts(impact, r"\(stock_id#\w+, previous_date#\w+, \d"))
        <= CROWD
    )


def test_month_with_many_upserts_is_scanned_once(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse.create(session, str(tmp_path))
    table = REPLAYED_INDEX_BARS
    days = [
        date(2023, 1, 31),
        date(2023, 2, 1),
        date(2023, 2, 2),
        date(2023, 3, 1),
        None,
    ]
    bars = [{"index_id": 1, "observation_date": day, "close_value": 1} for day in days]
    warehouse.replace(table, make_df(session, table, bars))
    warehouse.upsert(table, make_df(session, table, [bars[1] | {"close_value": 2}]))
    merged = warehouse.read(table)
    assert {row.observation_date: row.close_value for row in merged.collect()} == dict(
        zip(days, [1, 2, 1, 1, 1])
    )
    nodes = get_executed_operators(merged._jdf.queryExecution().executedPlan())
    scan_row_counts = [
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if node.nodeName().startswith("Scan")
    ]
    # The upserted row is read twice: once for its key and once for its values.
    assert sum(scan_row_counts) == len(bars) + 2


def test_replay_sorts_deltas_before_expanding_to_daily_rows(session):
    days = [date(2023, 1, day) for day in range(1, 7)]
    deltas = session.createDataFrame(
        [(1, days[1], 12, 8, 10), (1, days[4], 3, 1, 2)],
        "index_id bigint, observation_date date, high_step bigint, low_step bigint, close_step bigint",
    )
    levels = index_levels.levels_from_deltas(
        deltas, build_calendar_from_dates(session, days)
    )
    assert rows_of(levels) == [
        (1, days[1], None, 12, 8, 10),
        (1, days[2], 10, 12, 8, 10),
        (1, days[3], 10, 12, 8, 10),
        (1, days[4], 10, 15, 9, 12),
        (1, days[5], 12, 15, 9, 12),
    ]
    sorts = (
        node
        for node in get_executed_operators(levels._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Sort"
    )
    sort_subtree_operators = {
        node.nodeName() for sort in sorts for node in get_executed_operators(sort)
    }
    assert sort_subtree_operators and "Generate" not in sort_subtree_operators
