"""Export CSV scan: Latin-1 bytes, quoting, ragged lines, header order and exact line numbers."""

from __future__ import annotations

import pytest

from orderlake import schema
from orderlake.sources.export_csv import scan_export_files

HEADERS = [schema.export_header(n) for n in schema.EXPORT_NAMES]


def _cells(i: int) -> dict[str, str]:
    c = {n: "" for n in schema.EXPORT_NAMES}
    c.update(
        Customer_Id=f" {100 + i}",
        Order_Id=str(5000 + i),
        Order_Item_Id=str(9000 + i),
        Sales="12.345",
        Product_Price="6.10",
        Order_Item_Quantity="2",
        Order_Country="México",
        Customer_Zipcode="00501",
        Product_Name='Tent "Lux", 2p',
        Order_Date="1/31/2018 22:56" if i % 2 else "2018-01-31 22:56:00",
        Shipping_Mode="Standard",
    )
    return c


def _quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v


def _write(path, headers, rows, ragged_every=0):
    names = [schema.field_for_header(h) for h in headers]
    out = [",".join(headers)]
    for i, r in enumerate(rows):
        cells = [_quote(r.get(n, "")) for n in names]
        if ragged_every and i % ragged_every == 0:
            cells = cells[: len(cells) - 5]
        out.append(",".join(cells))
    path.write_bytes(("\n".join(out) + "\n").encode("latin-1"))


def test_scan_reads_cells_and_line_numbers_across_blocks(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    _write(folder / "a.csv", HEADERS, [_cells(i) for i in range(400)], ragged_every=7)
    reordered = list(reversed(HEADERS)) + ["Unused Column"]
    _write(folder / "b.csv", reordered, [_cells(1000 + i) for i in range(50)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = scan_export_files(spark, str(folder))
        rows = {(r.source_file, r.line_no): r for r in scanned.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 450
    assert sorted(k[1] for k in rows if k[0] == "a.csv") == list(range(2, 402))
    for i in range(400):
        r = rows[("a.csv", i + 2)]
        assert r.Order_Id == str(5000 + i) and r.Customer_Id == f" {100 + i}"
        assert r.Order_Country == "México"
        if i % 7 == 0:
            assert r.Shipping_Mode is None and r.Product_Name is None
        else:
            assert r.Shipping_Mode == "Standard" and r.Product_Name == 'Tent "Lux", 2p'
        assert r.Type is None
    b = rows[("b.csv", 51)]
    assert b.Order_Id == str(6049) and b.Customer_Zipcode == "00501"


def test_line_numbers_join_without_shuffling_the_text(spark, tmp_path):
    from orderlake.sources.export_csv import numbered_lines, read_raw_lines

    folder = tmp_path / "export"
    folder.mkdir()
    _write(folder / "a.csv", HEADERS, [_cells(i) for i in range(20)])
    lines, headers = numbered_lines(read_raw_lines(spark, str(folder)))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(headers) == 1 and lines.count() == 21
