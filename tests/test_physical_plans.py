"""Physical plan checks for performance problems that only appear on large tables."""

import re

import pytest

from bellwether.plans import feeds, index_reports, research, stock_reports, upkeep


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that lists a report's physical plan operators, from the root down to the scans."""

    def get_physical_plan(report):
        report(spark, sample_dir).explain()
        return [
            line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines() if line
        ]

    return get_physical_plan


@pytest.mark.parametrize(
    "report",
    [
        index_reports.index_history_reconciliation,
        index_reports.index_breadth,
        index_reports.index_stale_points,
        index_reports.traded_stocks,
        research.member_beta,
        stock_reports.carry_forward_caps,
        stock_reports.market_cap_history,
        stock_reports.max_drawdown,
        stock_reports.stock_rolling_52w_range,
        stock_reports.turnover_rollup,
        upkeep.missing_bar_gaps,
    ],
)
def test_raw_history_is_pre_aggregated_and_never_cross_joined(
    plan_of, as_if_huge, report
):
    plan = plan_of(report)
    assert not [
        node
        for node in plan
        if re.match("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", node)
    ]
    nodes = [node for node in plan if not node.startswith(("Filter", "Project"))]
    is_history_scan = re.compile(r"FileScan \S+ \S*observation_date").match
    scan_parents = [
        parent for parent, node in zip(nodes, nodes[1:]) if is_history_scan(node)
    ]
    assert scan_parents and all(
        node.startswith("HashAggregate") for node in scan_parents
    )


def test_scan_prunes_unused_columns(plan_of):
    scan = plan_of(stock_reports.rolling_volatility)[-1].split()[2]
    assert re.findall(r"(\w+)#", scan) == [
        "id",
        "stock_id",
        "observation_date",
        "close_price",
    ]


@pytest.mark.parametrize(
    "report", [stock_reports.stock_rolling_52w_range, stock_reports.resample_bars]
)
def test_series_reports_shuffle_once_to_deduplicate_and_once_by_stock(plan_of, report):
    assert sum(node.startswith("Exchange") for node in plan_of(report)) == 2


def test_top_movers_applies_partial_group_limit_before_shuffle(plan_of):
    plan = plan_of(stock_reports.top_movers)
    assert any(
        node.startswith("WindowGroupLimit") and node.endswith("Partial")
        for node in plan
    )


def test_filters_on_parsed_values_do_not_repeat_parsing(plan_of):
    # Two calls validate and parse the document, two more run only for a series with a type mismatch,
    # and one parses the day's entry.
    assert "".join(plan_of(feeds.quote_json_day)).count("from_json(") == 5
    assert "".join(plan_of(feeds.page_table_token)).count("regexp_extract_all(") == 1
