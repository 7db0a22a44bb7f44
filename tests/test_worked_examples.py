"""Test reports against hand-calculated values, focusing on boundary conditions.

Comparing against the SQL definitions cannot catch a rule misinterpreted the same way in both implementations; these examples can.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

from pytest import approx

from bellwether.plans import (
    feeds,
    index_reports,
    research,
    stock_reports,
    upgrades,
    upkeep,
)
from tests.support import make_bar, make_page, make_record, rows_of, write_tables

MILLION = 10**6
EXAMPLES = {}


def register_example(job, columns, expected, **tables):
    EXAMPLES[job.__name__] = job, columns.split(), expected, tables


def day(offset):
    """Return the date `offset` days from Monday, January 1, 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_bar_series(stock_id, *closes):
    return [
        make_bar(stock_id, day(offset), close) for offset, close in enumerate(closes)
    ]


def make_index_bar(bar_date, close):
    return {
        "index_id": 1,
        "observation_date": bar_date,
        **dict.fromkeys(("high_value", "low_value", "close_value"), close),
    }


def make_index_tables(*stock_ids):
    return {
        "market_indexes": [{}],
        "index_members": [
            {"index_id": 1, "stock_id": stock_id} for stock_id in stock_ids
        ],
    }


def make_market_caps(*caps_in_millions):
    return [
        dict.fromkeys(
            ("market_cap", "high_market_cap", "low_market_cap"), cap * MILLION
        )
        for cap in caps_in_millions
    ]


def make_share_count_page(symbol, offset, shares):
    return make_page(symbol, shares, fetched_at=day(offset + 1))


# Histories and ranges

register_example(
    stock_reports.stock_change_history,
    "observation_date prior_date change_price",
    [
        (day(0), None, None),
        (day(1), day(0), Decimal("2.66")),
        (day(3), day(1), Decimal("2.68")),
    ],
    observations=[
        *make_bar_series(1, 0, "2.665", None, "5.34"),
        make_bar(1, day(2), 7),
    ],
)
register_example(
    index_reports.index_change_history,
    "close_value prior_close_value change_value",
    [(3, 5, -2), (5, None, None)],
    index_observations=[
        make_index_bar(day(9), 3),
        make_index_bar(day(0), 5),
        make_index_bar(day(1), None),
        make_index_bar(day(1), 8),
    ],
)
register_example(
    stock_reports.stock_rolling_52w_range,
    "observation_date high_price_52_weeks low_price_52_weeks",
    [(day(0), 9, 0), (day(362), 9, 0), (day(363), 5, 4)],
    observations=[
        make_bar(1, day(0), 9),
        make_bar(1, day(0), 0),
        make_bar(1, day(362), 5),
        make_bar(1, day(363), 4),
        make_bar(1, None, 99),
    ],
)
register_example(
    index_reports.index_rolling_52w_range,
    "observation_date high_value_52_weeks high_date low_date",
    [
        (day(0), 9, day(0), day(0)),
        (day(362), 9, day(0), day(362)),
        (day(363), 5, day(363), day(363)),
    ],
    index_observations=[
        make_index_bar(day(0), 9),
        make_index_bar(day(362), 5),
        make_index_bar(day(363), 5),
    ],
)
RANGE_EDGES = {"2023-06-28": 9, "2023-06-29": 5, "2024-06-25": 4, "2024-06-26": 1}
register_example(
    stock_reports.stock_52w_range,
    "high_price_52_weeks low_price_52_weeks",
    [(5, 4)],
    observations=[make_bar(1, *edge) for edge in RANGE_EDGES.items()],
)
register_example(
    index_reports.index_52w_range,
    "high_value_52_weeks low_value_52_weeks",
    [(5, 4)],
    index_observations=[make_index_bar(*edge) for edge in RANGE_EDGES.items()],
)
register_example(
    stock_reports.new_52w_extremes,
    "observation_date side price previous_extreme",
    [(day(1), "low", 5, 9), (day(363), "high", 7, 6)],
    observations=[
        *make_bar_series(1, 9, 5, 5),
        make_bar(1, day(362), 6),
        make_bar(1, day(363), 7),
        make_bar(1, day(726), 99),
    ],
)
register_example(
    stock_reports.carry_forward_caps,
    "observation_date bar_date market_cap",
    [
        (day(1), day(1), 113 * MILLION),
        (day(2), day(1), 113 * MILLION),
        (day(9), day(1), 113 * MILLION),
    ],
    stocks=[{"shares_outstanding": 100 * MILLION}],
    observations=[
        *make_bar_series(1, None, "1.13"),
        make_bar(1, day(2), 5, low_price=None),
        make_bar(77, day(9), 1),
    ],
)
register_example(
    stock_reports.resample_bars,
    "grain period_start volume open_price high_price close_price bar_count",
    [
        ("month", day(0), 400, 2, 5, 3, 4),
        ("week", day(0), 300, 2, 5, 5, 3),
        ("week", day(7), 100, 3, 3, 3, 1),
    ],
    observations=[
        *make_bar_series(1, None, 2),
        make_bar(1, day(6), 5),
        make_bar(1, day(7), 3),
    ],
)

# Share counts and splits

register_example(
    stock_reports.share_count_periods,
    "valid_from valid_to last_seen shares_outstanding readings",
    [
        (day(0), day(5), day(1), 10, 2),
        (day(5), day(6), day(5), 20, 1),
        (day(6), None, day(6), 10, 1),
    ],
    quote_pages=[
        make_share_count_page("A", *reading)
        for reading in ((0, 10), (1, 99), (1, 10), (2, "N/A"), (5, 20), (6, 10))
    ],
)
register_example(
    stock_reports.market_cap_history,
    "observation_date shares_outstanding market_cap",
    [(day(0), None, None), (day(1), 10, 29), (day(2), 10, 30)],
    stocks=[{"symbol": "A-B", "shares_outstanding": 7, "inactive": True}],
    observations=make_bar_series(1, 1, "2.99", 3),
    quote_pages=[
        make_share_count_page("A.B", 1, 10),
        make_share_count_page("A.B", 3, 99),
    ],
)
# (shares before, shares after, close before, close after). Only the first three meet both split detection thresholds.
JUMPS = [(200, 300, 12, 10), (200, 300, 15, 8), (300, 200, 2, 3)]
JUMPS += [(200, 299, 3, 2), (2, 3, "11.9999", 10), (2, 3, 15.01, 8)]
SPLITS = {
    "stocks": [{"symbol": stock_id} for stock_id in range(1, 7)],
    "observations": [
        row
        for stock_id, jump in enumerate(JUMPS, 1)
        for row in make_bar_series(stock_id, *jump[2:])
    ],
    "quote_pages": [
        make_share_count_page(stock_id, offset, jump[offset])
        for stock_id, jump in enumerate(JUMPS, 1)
        for offset in (0, 1)
    ],
}
register_example(
    stock_reports.suspected_splits,
    "stock_id split_date price_ratio",
    [(1, day(1), 1.2), (2, day(1), 1.875), (3, day(1), 2 / 3)],
    **SPLITS,
)
register_example(
    stock_reports.split_adjusted_closes,
    "observation_date factor adjusted_close adjusted_volume",
    [(day(0), 1.5, 8, 150), (day(1), 1, 10, 100)],
    **SPLITS | {"observations": make_bar_series(1, 12, 10)},
)

# Indicators

register_example(
    stock_reports.moving_average_crossings,
    "observation_date direction average_50 average_200",
    [(day(200), "up", approx(10.1), approx(10.025)), (day(201), "down", 10, 10)],
    observations=make_bar_series(1, *[10] * 200, 15, 5, 4),
)
register_example(
    stock_reports.rolling_volatility,
    "observation_date volatility",
    [(day(21), approx(math.log(1.1) * math.sqrt(20 / 19 * 252)))],
    observations=make_bar_series(1, 1, *[10, 11] * 10, 10),
)
register_example(
    stock_reports.volume_spikes,
    "stock_id volume median_volume",
    [(2, 46, 15)],
    observations=[
        make_bar(stock_id, day(offset), 1, volume=volume)
        for stock_id, last_volume in ((1, 45), (2, 46))
        for offset, volume in enumerate([*[10, 20] * 10, -1, last_volume])
    ],
)
register_example(
    stock_reports.smoothed_price_indicators,
    "observation_date ema_12 rsi_14",
    [
        *((day(offset), 10, None) for offset in range(14)),
        (day(14), approx(12), 100),
        (day(15), approx(12), approx(16900 / 323)),
    ],
    observations=make_bar_series(1, *[10] * 14, 23, 12),
)
register_example(
    stock_reports.max_drawdown,
    "id max_drawdown peak_date trough_date recovery_date",
    [(1, 0.5, day(2), day(3), day(5)), (2, 0, None, None, None)],
    observations=[
        *make_bar_series(1, 8, 7, 8, 4, 0, 8, 10, 5),
        *make_bar_series(2, 1, 1, 2),
    ],
)
register_example(
    stock_reports.top_movers,
    "side mover_rank stock_id",
    [
        *(
            ("gainer", rank, stock_id)
            for rank, stock_id in enumerate((6, 1, 2, 3, 4), 1)
        ),
        ("loser", 1, 8),
    ],
    stocks=[{}] * 8,
    observations=[
        row
        for n, multiplier in enumerate((4, 4, 4, 4, 4, 5, 3, 2), 1)
        for row in make_bar_series(n, 3 * n, multiplier * n)
    ],
)
register_example(
    stock_reports.turnover_rollup,
    "grain month_label stock_count turnover",
    [
        ("market", "ALL", 1, 550),
        ("market_month", "2024-01", 1, 150),
        ("market_month", "2024-02", 1, 400),
        ("month", "2024-01", 1, 150),
        ("month", "2024-02", 1, 400),
        ("total", "ALL", 1, 550),
    ],
    stocks=[{"inactive": True}],
    observations=[
        *make_bar_series(1, "1.5", 0),
        make_bar(1, day(31), 4),
        make_bar(1, day(32), 9, volume=0),
        *make_bar_series(77, 1),
    ],
)
register_example(
    research.member_beta,
    "stock_id paired_days beta correlation",
    [(1, 30, approx(2), approx(1)), (2, 30, 0, None)],
    stocks=[{}] * 3,
    observations=[
        *make_bar_series(1, *[100, 121] * 15, 100),
        *make_bar_series(2, *[5] * 31),
        *make_bar_series(3, *[100, 121] * 15),
    ],
    index_observations=[
        make_index_bar(day(offset), close)
        for offset, close in enumerate([*[10, 11] * 15, 10])
    ],
    **make_index_tables(1, 2, 3),
)

# Index weights

register_example(
    index_reports.capped_index_weights,
    "stock_id capped_weight",
    [
        (stock_id, approx(weight))
        for stock_id, weight in enumerate(
            (0.15, 0.15, 0.14, 0.14, 0.14, 0.14, 0.07, 0.07), 1
        )
    ],
    stocks=make_market_caps(80, 10, 2, 2, 2, 1, 1, 1, 0),
    **make_index_tables(*range(1, 10), 6),
)
register_example(
    index_reports.index_constituent_weights,
    "stock_id points weight weight_rank",
    [(1, 2, 0.5, 1), (2, 2, 0.5, 2), (3, 0, 0, 3)],
    stocks=make_market_caps(1.9, 2, 0.9),
    **make_index_tables(2, 1, 1, 3, 77),
)
register_example(
    index_reports.index_concentration,
    "holdings total_points top_five_weight squared_weight_sum holdings_to_half",
    [(6, 10, approx(0.9), approx(0.3), 1)],
    stocks=make_market_caps(5, 1, 1, 1, 1, 1, 0),
    **make_index_tables(*range(1, 8)),
)
register_example(
    index_reports.index_level,
    "close_value",
    [(2,)],
    stocks=[*make_market_caps(1.9), {"market_cap": MILLION}],
    **make_index_tables(1, 1, 2),
)
register_example(
    index_reports.quarterly_reconstitution,
    "quarter_start cap_rank stock_id newcomer",
    [(day(0), 1, 1, True), (day(91), 1, 1, False), (day(91), 2, 2, True)],
    stocks=[{"shares_outstanding": 1}] * 2,
    observations=[
        *make_bar_series(1, 1, 85),
        *make_bar_series(2, 15),
        make_bar(1, day(91), 84),
        make_bar(2, day(91), 16),
    ],
)

# Index performance

# Stock 1 has a duplicate membership row; stock 2 starts a day late and has no bar on the third day.
TWO_MEMBER_TABLES = {
    "stocks": [{"shares_outstanding": MILLION}] * 2,
    "observations": [
        *make_bar_series(1, 10, 11, 11, 12),
        make_bar(2, day(1), 20),
        make_bar(2, day(3), 19),
    ],
    **make_index_tables(1, 1, 2),
}
register_example(
    index_reports.index_breadth,
    "observation_date advancers decliners unchanged advance_decline_line",
    [(day(1), 1, 0, 0, 1), (day(2), 0, 0, 1, 1), (day(3), 1, 1, 0, 1)],
    **TWO_MEMBER_TABLES,
)
register_example(
    index_reports.index_stale_points,
    "observation_date stale_members stale_points oldest_bar_date",
    [(day(2), 1, 20, day(1))],
    **TWO_MEMBER_TABLES,
)
register_example(
    index_reports.chain_linked_index,
    "observation_date cap_weighted_level equal_weighted_level",
    [
        (day(offset), approx(1100), approx(level))
        for offset, level in ((1, 1100), (2, 1100), (3, 1122.5))
    ],
    **TWO_MEMBER_TABLES,
)
register_example(
    index_reports.index_history_reconciliation,
    "observation_date status difference",
    [
        (day(1), "differs", 2),
        (day(2), "missing", None),
        (day(3), "differs", None),
        (day(4), "extra", None),
    ],
    index_observations=[
        make_index_bar(day(0), 20),
        make_index_bar(day(1), 40),
        make_index_bar(day(3), None),
        make_index_bar(day(4), 1),
    ],
    **TWO_MEMBER_TABLES,
)
register_example(
    index_reports.index_move_attribution,
    "stock_id start_points end_points contribution",
    [(1, 14, 24, 10), (2, 0, 19, 19)],
    **TWO_MEMBER_TABLES
    | {
        "observations": [
            *make_bar_series(1, 12),
            *make_bar_series(2, 19),
            make_bar(1, day(-3), 7.9),
            make_bar(1, day(177), 1),
        ]
    },
)
register_example(
    index_reports.index_period_returns,
    "month_start month_return ytd_return year_return",
    [
        (day(-365), None, None, None),
        (day(-31), 1, None, None),
        (day(0), 1, 1, 3),
        (day(31), 0.5, 2, 5),
    ],
    market_indexes=[{}],
    index_observations=[
        make_index_bar(day(offset), close)
        for offset, close in ((-335, 1), (-1, 2), (0, 9), (30, 4), (31, 6))
    ],
)
register_example(
    index_reports.traded_stocks,
    "month_start traded_stocks traded_to_date",
    [(day(0), 1, 1), (day(31), 1, 2)],
    observations=[
        *make_bar_series(1, 1, 1),
        make_bar(2, day(0), 1, volume=0),
        make_bar(2, day(31), 1),
    ],
    **make_index_tables(1, 1, 2),
)

# Data quality checks

register_example(
    upkeep.bar_sanity_audit,
    "id problem",
    [
        (2, "no_date"),
        (3, "missing_value"),
        (4, "not_positive"),
        (5, "negative_volume"),
        (6, "high_below_low"),
        (7, "outside_range"),
    ],
    observations=[
        make_bar(1, day(0), 5, volume=0),
        make_bar(1, None, 5),
        make_bar(1, day(0), 5, high_price=None),
        make_bar(1, day(0), 5, low_price=0),
        make_bar(1, day(0), 5, volume=-1),
        make_bar(1, day(0), 5, high_price=4),
        make_bar(1, day(0), 5, open_price=6),
    ],
)
register_example(
    upkeep.snapshot_drift_audit,
    "column_name stored_value expected_value",
    [("high_price", None, 2), ("low_market_cap", 7, 6)],
    stocks=[
        {
            "shares_outstanding": 3,
            "current_price": 2,
            "low_price": 2,
            "market_cap": 6,
            "low_market_cap": 7,
        }
    ],
    observations=[make_bar(1, "2024-06-25", 2), make_bar(1, "2024-06-26", 9)],
)
register_example(
    upkeep.missing_bar_gaps,
    "gap_start gap_end missing_days still_open",
    [(day(2), day(5), 2, False), (day(9), day(9), 1, True)],
    stocks=[{}],
    observations=[
        make_bar(1, day(1), 1),
        make_bar(1, day(6), None),
        *(make_bar(77, day(offset), 1) for offset in (0, 2, 5, 9)),
    ],
)
register_example(
    upkeep.issuer_groups,
    "stock_id issuer_id listings",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    stocks=[
        {"company": company, "marketsymbol": symbol}
        for company, symbol in (
            (" É  co", ""),
            ("é\tCo", "A"),
            ("", "A"),
            ("e co", ""),
            ("", ""),
        )
    ],
)
register_example(
    upkeep.display_labels,
    "entity display_label",
    [("index", " Name"), ("stock", "a-B ")],
    stocks=[{"symbol": "a-B "}],
    market_indexes=[{"index_name": "Name"}],
)

# Feeds, using synthetic pages

register_example(
    feeds.request_manifest,
    "stock_id url",
    [
        (
            1,
            "https://feed.example/query?function=TIME_SERIES_DAILY&symbol=M%3A%C3%A9+*&outputsize=compact",
        ),
        (1, "https://pages.example/quote?symbol=A.B"),
        (
            2,
            "https://feed.example/query?function=TIME_SERIES_DAILY&symbol=M%3A%C3%A9+*&outputsize=full",
        ),
    ],
    stocks=[
        {"symbol": "A-B", "marketsymbol": "M:é *", "inactive": inactive}
        for inactive in (False, True)
    ],
)
register_example(
    feeds.watchlist_coverage,
    "line_number status stock_id repeated",
    [
        (1, "active", 1, False),
        (3, "unknown", None, False),
        (4, "inactive", 3, False),
        (5, "active", 1, True),
    ],
    stocks=[
        {"marketsymbol": symbol, "inactive": inactive}
        for symbol, inactive in zip("AAB", (False, True, True))
    ],
    symbol_lists=[{"file_text": "A \r\n\n A\nB\nA"}],
)
register_example(
    feeds.page_price_change,
    "price_text price change_text",
    [("1,234.5", Decimal("1234.5"), " +1 ")],
    quote_pages=[
        {
            "html": '<div class="quote-prices">9</div><DIV class="x quote-price">&nbsp;$1,<div>234</div>.5</DIV>'
            '<div class="quote-change down"> +1 </div>'
        }
    ],
)
register_example(
    feeds.page_table_token,
    "page_id token shares_outstanding",
    [(1, "1234", 1234), (2, None, None)],
    quote_pages=[
        {"html": f"<table id=detailedquote><td> a{' ' * spaces}1,2<b>34</b></table>"}
        for spaces in (22, 21)
    ],
)
register_example(
    feeds.heavy_symbols,
    "marketsymbol estimated_rows day_rows",
    [("A", 3, 103)],
    bar_records=[make_record(symbol, None, None) for symbol in (*"AAA", *range(100))],
)

# Legacy schema migrations

LEGACY_FIELDS = {
    "market": "M",
    "shares_outstanding": 1,
    "current_mktcap": "2.9",
    "market_cap": "3.9",
    "prior_price": "4",
}
LEGACY_FIELDS |= {
    "prior_close_price": "5",
    "high_price": "6",
    "high_market_cap": "7",
    "prior_value": "1",
}
LEGACY_FIELDS |= {
    "prior_close_value": "2",
    "high_price_52_weeks": "3",
    "high_value_52_weeks": "4",
}
LEGACY_BACKUP_ROWS = [
    {
        "row_id": base_id + layout,
        "model_name": model,
        "layout": layout,
        "payload": json.dumps(LEGACY_FIELDS),
    }
    for base_id, model, layouts in (
        (0, "stock", (0, 1, 2, 3, 4, 9, 10, 14)),
        (100, "index", (2, 3, 8, 9, 12, 13)),
    )
    for layout in layouts
]
register_example(
    upgrades.upgrade_legacy_stocks,
    "row_id market shares_outstanding market_cap prior_close_price high_price high_market_cap",
    [
        (1, "", 0, 0, 4, 0, None),
        (2, "", 1, 2, 4, 0, None),
        (3, "", 1, 3, 5, 6, None),
        (4, "M", 1, 3, 5, 6, None),
        (9, "M", 1, 3, 5, 6, None),
        (10, "M", 1, 3, 5, 6, 7),
    ],
    legacy_rows=LEGACY_BACKUP_ROWS,
)
register_example(
    upgrades.upgrade_legacy_indexes,
    "row_id prior_close_value high_value_52_weeks",
    [
        (102, 1, None),
        (103, 2, None),
        (108, 2, None),
        (109, 2, 3),
        (112, 2, 3),
        (113, 2, 4),
    ],
    legacy_rows=LEGACY_BACKUP_ROWS,
)


def test_reports_match_hand_calculated_values(spark, subtests, tmp_path):
    def run_example(name):
        job, columns, _, tables = EXAMPLES[name]
        return rows_of(job(spark, write_tables(tmp_path / name, **tables)), *columns)

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_example, name) for name in EXAMPLES}
    for name, (_, _, expected, _) in EXAMPLES.items():
        with subtests.test(job=name):
            assert futures[name].result() == expected
