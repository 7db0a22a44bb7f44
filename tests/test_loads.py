"""Test the output of load, export and restore jobs. All input is synthetic, and some is deliberately malformed."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from bellwether.plans import feeds, loads, upgrades
from bellwether.plans.common import REJECTED_ENTRIES, REJECTED_PAGES, REJECTED_RECORDS
from bellwether.sources.files import CSV_FIELDS
from bellwether.sources.tables import OBSERVATIONS
from bellwether.sources.warehouse import read_table
from tests.support import (
    assert_results_equal,
    make_bar,
    make_page,
    make_record,
    rows_of,
    write_tables,
)

STOCKS = [{"marketsymbol": "M:A"}, {"marketsymbol": "M:B", "inactive": True}]
STORED_BARS = [
    {**make_bar(1, "2024-06-03", 1), "id": 2**40},
    {**make_bar(1, "2024-06-03", 9), "id": 2**40 + 1},
]
RECORDS = [
    make_record("M:A", "2024-06-03", 2),
    make_record("M:A", "2024-06-04", 3),
    make_record("M:A", "2024-06-04 00:00:00", "3.0"),
    make_record("M:A", "2024-06-05", 5, received_at="2024-06-28"),
    make_record("M:A", "2024-06-05", 4),
    *[make_record("M:B", "2024-06-05", 6, record_id=6)] * 2,
    make_record("M:A", "2024-06-31", 7),
    make_record("M:A", "2024-06-06", "$7"),
]


def read_history_summary(spark, data_dir):
    """Return (day of month, close price, has new ID) for each stored observation, asserting that IDs are unique."""
    rows = rows_of(
        read_table(spark, data_dir, OBSERVATIONS),
        "observation_date",
        "close_price",
        "id",
    )
    assert len({row_id for *_, row_id in rows}) == len(rows)
    return [(day.day, close, row_id > 2**40 + 1) for day, close, row_id in rows]


def write_landing_files(landing_dir, files):
    landing_dir.mkdir()
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())
    return str(landing_dir)


def test_append_is_idempotent_and_quarantines_invalid_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stocks=STOCKS, observations=STORED_BARS, bar_records=RECORDS
    )
    assert [
        loads.append_bar_records(spark, data_dir, data_dir).count() for _ in range(2)
    ] == [1, 0]
    assert read_history_summary(spark, data_dir) == [
        (3, 1, False),
        (3, 9, False),
        (4, 3, True),
    ]
    rejected = rows_of(
        read_table(spark, data_dir, REJECTED_RECORDS), "record_id", "reason"
    )
    assert rejected == [
        (4, "conflict"),
        (5, "conflict"),
        (6, "unknown_stock"),
        (8, "bad_date"),
        (9, "bad_field"),
    ]


def test_upsert_preserves_ids_and_unaffected_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stocks=STOCKS, observations=STORED_BARS, bar_records=RECORDS
    )
    assert [
        loads.upsert_bar_corrections(spark, data_dir, data_dir).count()
        for _ in range(2)
    ] == [3, 0]
    assert read_history_summary(spark, data_dir) == [
        (3, 2, False),
        (3, 9, False),
        (4, 3, True),
        (5, 5, True),
    ]
    assert rows_of(read_table(spark, data_dir, REJECTED_RECORDS), "record_id") == [
        (6,),
        (8,),
        (9,),
    ]


def test_csv_load_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    def make_csv_line(close, stock_id, day):
        return f"1,{close},{close},{close},{close},100,{stock_id},2024-06-{day:02d} 00:00:00"

    files = {
        "7_daily%20M+A.csv": "\r\n".join(
            [
                ",".join(CSV_FIELDS),
                make_csv_line(2, 1, 3),
                make_csv_line(3, 1, 4),
                "",
                make_csv_line(4, 1, 5),
                "1,2",
                "",
            ]
        ),
        "no_id.csv": "\n".join(
            [
                make_csv_line("3.00", 1, 4),
                make_csv_line(5, 1, 5),
                make_csv_line(6, 2, 6),
                make_csv_line(7, 3, 6),
            ]
        ),
        "8_ignored.txt": make_csv_line(8, 1, 8),
    }
    data_dir = write_tables(tmp_path, stocks=STOCKS, observations=STORED_BARS)
    landing_dir = write_landing_files(tmp_path / "drop", files)
    result_df = loads.load_csv_history(spark, data_dir, landing_dir, data_dir)
    assert rows_of(result_df, "stock_id", "status", "line_count", "close_price") == [
        (1, "appended", 2, 3),
        (1, "conflict", 2, None),
        (1, "stored", 1, None),
        (2, "appended", 1, 6),
        (3, "unknown_stock", 1, None),
    ]
    assert (
        loads.load_csv_history(spark, data_dir, landing_dir, data_dir)
        .filter("status = 'appended'")
        .isEmpty()
    )
    assert read_history_summary(spark, data_dir)[2:] == [(4, 3, True), (6, 6, True)]
    assert rows_of(
        read_table(spark, data_dir, loads.REJECTED_FILE_LINES),
        "file_name",
        "reason",
        "line",
    ) == [
        ("daily M+A.csv", "conflict", make_csv_line(4, 1, 5)),
        ("daily M+A.csv", "wrong_field_count", "1,2"),
        ("no_id.csv", "conflict", make_csv_line(5, 1, 5)),
        ("no_id.csv", "unknown_stock", make_csv_line(7, 3, 6)),
    ]


def test_csv_export_round_trips_and_never_overwrites(spark, tmp_path):
    bars = [
        make_bar(stock_id, f"2024-06-{day:02d}", f"{day}.1234", volume=0)
        for stock_id in (1, 2)
        for day in range(1, 9)
    ]
    source_dir = write_tables(tmp_path / "source", observations=bars)
    export_dir = str(tmp_path / "csv")
    target_dir = write_tables(tmp_path / "target", stocks=STOCKS)
    loads.export_csv_history(spark, source_dir, export_dir)
    loads.load_csv_history(spark, target_dir, export_dir, target_dir)
    assert_results_equal(
        *(
            read_table(spark, data_dir, OBSERVATIONS).drop("id")
            for data_dir in (target_dir, source_dir)
        )
    )
    with pytest.raises(AnalysisException, match="already exists"):
        loads.export_csv_history(spark, source_dir, export_dir)


def test_scrape_stores_share_counts_and_quarantines_invalid_pages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, quote_pages=[make_page("A", "1,000"), make_page("B", "--")]
    )
    feeds.scrape_shares_outstanding(spark, data_dir, data_dir)
    assert rows_of(
        read_table(spark, data_dir, feeds.SHARE_COUNTS), "symbol", "shares_outstanding"
    ) == [("A", 1000)]
    assert rows_of(read_table(spark, data_dir, REJECTED_PAGES), "symbol", "reason") == [
        ("B", "bad_number")
    ]


def test_backup_restore_writes_one_table_per_model(spark, tmp_path):
    backup_rows = [
        ("member", 5, '{"id": 1, "index_id_id": 2, "stock_id_id": 3}'),
        (
            "observation",
            6,
            '{"id": 1, "stock_id_id": 4, "observation_date": "2022-12-01 00:00:00"}',
        ),
        ("index_observation", 11, '{"id": 1, "index_id": 5, "close_value": "x"}'),
        ("member", 14, "{}"),
        ("observation", 1, '{"id": 1'),
    ]
    data_dir = write_tables(
        tmp_path,
        legacy_rows=[
            dict(zip(("model_name", "layout", "payload"), row)) for row in backup_rows
        ],
    )
    upgrades.upgrade_legacy_history(spark, data_dir, data_dir)

    def read_restored_rows(model, *columns):
        return rows_of(
            read_table(spark, data_dir, upgrades.RESTORED_TABLES[model]), *columns
        )

    assert read_restored_rows("member", "index_id", "stock_id") == [(2, 3)]
    assert read_restored_rows("observation", "stock_id", "observation_date") == [
        (4, date(2022, 12, 1))
    ]
    assert read_restored_rows("index_observation", "index_id", "close_value") == [
        (5, None)
    ]
    rejected = rows_of(
        read_table(spark, data_dir, upgrades.REJECTED_LEGACY_ROWS), "row_id", "reason"
    )
    assert rejected == [(4, "unknown_layout"), (5, "malformed")]


def test_subsequent_loads_append_to_quarantine_tables(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for batch_id in (1, 2):
        data_dir = write_tables(
            tmp_path / f"in{batch_id}", quote_documents=[{"document_id": batch_id}]
        )
        landing_dir = write_landing_files(
            tmp_path / f"drop{batch_id}",
            {f"{batch_id}_a.csv": "x\nx", f"{batch_id}_a.json": "{"},
        )
        loads.load_csv_history(spark, data_dir, landing_dir, output_dir)
        loads.import_json_history(spark, landing_dir, output_dir)
        loads.backfill_from_quote_documents(spark, data_dir, output_dir)
    for table in (
        loads.REJECTED_FILE_LINES,
        loads.REJECTED_FILE_ENTRIES,
        REJECTED_ENTRIES,
    ):
        assert rows_of(read_table(spark, output_dir, table), table.columns[0]) == [
            (1,),
            (2,),
        ]
