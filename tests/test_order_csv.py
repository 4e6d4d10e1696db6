"""Tests for loading and merging order CSV files. All records and their errors are synthetic."""

import os
from collections import Counter
from datetime import datetime
from itertools import permutations

import pytest

from latecast.errors import MissingInputError
from latecast.jobs import ingest
from latecast.schemas import EXPORT_FIELDS, ORDER_EXPORT_LINES, ORDER_LINES
from latecast.sources import order_csv
from latecast.sources.export_files import with_field_order
from latecast.sources.tables import load
from tests.samples import HEADER, csv_record, make_export_rows, make_order_line
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    setting,
    write_parquet,
)


def _write_csv(path, csv_lines, line_end="\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(text + line_end for text in csv_lines).encode("latin-1"))
    return str(path.parent)


def _as_row(line: dict) -> list:
    return [line.get(column) for column in ORDER_LINES]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_round_trip_through_csv(spark, tmp_path, line_end):
    lines = [
        make_order_line(
            1, customer_city=" São Paulo ", product_name='12", "XL"', order_state="a\\"
        ),
        make_order_line(
            2, product_description='ÿ, "\x85" ' * 4000, order_date="not a date"
        ),
        make_order_line(3, payment_type="#CASH", item_price=-1.5e-7),
    ]
    padded_header = HEADER.replace("Sales,", "Sales  ,").replace(
        "shipping date", "Shipping date"
    )
    csv_lines = [
        padded_header,
        *map(csv_record, lines),
        "",
        HEADER,
        csv_record(lines[0]),
    ]
    input_dir = _write_csv(tmp_path / "in" / "orders.csv", csv_lines, line_end)
    loaded = ingest.load_exports(spark, input_dir, str(tmp_path / "out"))
    assert loaded.order_lines.dtypes == list(ORDER_LINES.items())
    assert_same_rows(loaded.order_lines.collect(), map(_as_row, [*lines, lines[0]]))
    assert loaded.quarantine.isEmpty()


def test_rejected_records_report_reason_and_column(spark):
    valid_record = csv_record(make_order_line(1))
    missing_key_line = make_order_line(1, order_item_id=None, days_real="x")
    expected = {
        valid_record[:50]: ("bad_shape", None),
        valid_record + ",": ("bad_shape", None),
        valid_record.replace("Standard", '"Standard'): ("bad_shape", None),
        " ": ("bad_shape", None),
        "," * 51: ("missing_key", "order_id"),
        csv_record(missing_key_line): ("missing_key", "order_item_id"),
        csv_record(make_order_line(1, days_real="2.0", latitude="x")): (
            "bad_number",
            "days_real",
        ),
        csv_record(make_order_line(1, days_real=2**31)): ("bad_number", "days_real"),
        csv_record(make_order_line(1, order_id=" 5")): ("bad_number", "order_id"),
    } | {
        csv_record(make_order_line(1, sales_amount=text)): (
            "bad_number",
            "sales_amount",
        )
        for text in (
            "N/A",
            "$45.00",
            "129,90",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1e",
            "5 ",
        )
    }
    export_rows = make_export_rows(
        "a.csv", datetime(2025, 1, 1), 0, [HEADER, *expected, valid_record]
    )
    records_df = with_field_order(create_df(spark, ORDER_EXPORT_LINES, export_rows))
    rejected_rows = order_csv.rejected(records_df).collect()
    assert {
        row.line_text: (row.reason, row.bad_column) for row in rejected_rows
    } == expected
    validated_df = order_csv.validate_lines(records_df)
    assert sorted(order_csv.select_rejected_records(validated_df).collect()) == sorted(
        rejected_rows
    )
    outcome_counts = dict(validated_df.groupBy("outcome").count().collect())
    assert outcome_counts == {"skipped": 1, "accepted": 1, "rejected": len(expected)}


def test_line_numbers_span_file_splits_and_ids_are_unique_across_directories(
    spark, tmp_path
):
    line_counts = {"long.csv": 3000, "01/orders.csv": 5, "0 2+/orders.csv": 5}
    input_dir = tmp_path / "in box"
    for name, n_lines in line_counts.items():
        _write_csv(
            input_dir / name, [f"line {line_no}" for line_no in range(1, n_lines + 1)]
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        loaded = ingest.load_exports(spark, str(input_dir), str(tmp_path / "out"))
    rows = collect_by_key(loaded.quarantine, "line_id").values()
    assert Counter(row.file_name for row in rows) == line_counts
    assert all(row.line_text == f"line {row.line_no}" for row in rows)
    assert loaded.order_lines.isEmpty()
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "order_lines",
        "quarantine",
    ]


def test_records_with_partially_recognized_header_are_quarantined(spark, tmp_path):
    header = HEADER.replace("Latitude,Longitude", "Longitude,Latitude").replace(
        "Order City", "Town"
    )
    input_dir = _write_csv(
        tmp_path / "in" / "orders.csv", [header, csv_record(make_order_line(1))]
    )
    loaded = ingest.load_exports(spark, input_dir, str(tmp_path / "out"))
    assert loaded.order_lines.isEmpty()
    assert loaded.quarantine.select("line_no", "reason").collect() == [
        (2, "bad_header")
    ]
    assert ingest.summarize_sales(spark, input_dir, str(tmp_path / "sales")).isEmpty()


def test_fields_are_mapped_by_per_file_header(spark, tmp_path):
    header_names, columns, _ = zip(
        EXPORT_FIELDS[0], *reversed(EXPORT_FIELDS[1:]), strict=True
    )
    _write_csv(tmp_path / "in" / "usual.csv", [HEADER, csv_record(make_order_line(1))])
    reordered = [
        ",".join(header_names),
        csv_record(make_order_line(2), columns),
        "cut,off",
    ]
    input_dir = _write_csv(tmp_path / "in" / "reordered.csv", reordered)
    loaded = ingest.load_exports(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        loaded.order_lines.collect(), [_as_row(make_order_line(key)) for key in (1, 2)]
    )
    assert loaded.quarantine.select("file_name", "line_no", "reason").collect() == [
        ("reordered.csv", 3, "bad_shape")
    ]


def test_sales_summary_skips_record_type_validation(spark, tmp_path):
    lines = [
        make_order_line(1, sales_amount="10", days_real="broken"),
        make_order_line(2, sales_amount="3e1", order_id=None),
        make_order_line(3, sales_amount="N/A"),
        make_order_line(4, sales_amount="129,90", market="Zürich"),
    ]
    input_dir = _write_csv(
        tmp_path / "in" / "orders.csv", [HEADER, *map(csv_record, lines), "cut"]
    )
    sales_df = ingest.summarize_sales(spark, input_dir, str(tmp_path / "out"))
    assert sorted(sales_df.collect()) == [("Europe", 20.0, 2), ("Zürich", None, 1)]


def _create_export_df(spark, day: int, *lines: dict):
    records = list(map(csv_record, lines))
    rows = make_export_rows(
        f"{day}.csv", datetime(2025, 1, day), 100 - day * 10, records
    )
    return with_field_order(create_df(spark, ORDER_EXPORT_LINES, rows))


def test_merge_prefers_latest_export_and_output_is_readable_downstream(spark, tmp_path):
    history_path = write_parquet(
        tmp_path / "history.parquet", ORDER_LINES, [make_order_line(1)]
    )
    for name, mtime in (("a.csv", 2000), ("b.csv", 1000)):
        csv_lines = [HEADER, csv_record(make_order_line(1, market=name))]
        input_dir = _write_csv(tmp_path / "in" / name, csv_lines)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    table_path = str(tmp_path / "orders")
    with pytest.raises(MissingInputError):
        ingest.merge_exports(spark, input_dir, table_path)
    ingest.merge_exports(spark, input_dir, table_path, history_path)
    merged_rows = ingest.read_order_lines(spark, table_path).collect()
    assert_same_rows(merged_rows, [_as_row(make_order_line(1, market="a.csv"))])
    # A redelivered copy of the older export still counts as older, despite its newer mtime.
    redelivery_dir = _write_csv(
        tmp_path / "again" / "b.csv",
        [HEADER, csv_record(make_order_line(1, market="b.csv"))],
    )
    assert (
        ingest.merge_exports(spark, redelivery_dir, table_path).first().market
        == "a.csv"
    )
