"""Sales jobs and set operations on small files built here (made up for the tests)."""

import datetime as dt
import decimal
import os
from shopflow.plans import sales
from shopflow.sources.tables import TBDATE, TBSTOCK, TBSTOCKDETAIL


def write_tables(spark, folder):
    headers = [("o1", " st1 ", "2021-3-5"), ("o1", " st1 ", "2021-3-5"), ("o2", "ST2", "2021-03-06"),
               ("o3", "st3", "2022-1-1"), ("o4", "st4", None), ("o5", "st5", "2021-13-1")]
    lines = [("o1", 0, "0123", 2, 10.0, 20.0), ("o1", 0, "0123", 2, 10.0, 20.0),
             ("o1", 1, "123", 1, 5.5, 5.5), ("o2", 0, "123", -1, 5.5, -5.5),
             ("o2", 1, "0123", 0, 3.0, 0.0), ("o3", 0, "9", 3, None, None),
             ("o3", 1, "8", 1, 7.0, 7.0), ("o9", 0, "123", 4, 1.0, 4.0)]
    days = []
    for d in [dt.date(2021, 3, 5), dt.date(2021, 3, 6), dt.date(2022, 1, 1)]:
        days.append((f"{d.year}-{d.month}-{d.day}", d.year * 100 + d.month, d.year, d.month, d.day,
                     d.isoweekday(), d.isocalendar()[1], (d.month - 1) // 3 + 1, 1, 1))
    for name, rows, schema in [("tbstock", headers, TBSTOCK), ("tbstockdetail", lines, TBSTOCKDETAIL),
                               ("tbdate", days, TBDATE)]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_sales_jobs(spark, scratch):
    d = write_tables(spark, scratch)
    by_year = {r.theyear: r for r in sales.sales_by_year(spark, d).collect()}
    assert by_year[2021].line_count == 4 and by_year[2021].order_count == 2
    assert by_year[2021].amount == decimal.Decimal("20.00")
    assert by_year[2022].amount == decimal.Decimal("7.00")
    best = sorted((r.theyear, r.itemid, r.amount) for r in sales.best_item_by_year(spark, d).collect())
    assert best == [(2021, "0123", decimal.Decimal("20.00")), (2022, "8", decimal.Decimal("7.00"))]
    qty = sorted(tuple(r) for r in sales.best_item_by_year_quantity(spark, d).collect())
    assert qty == [(2021, "0123", 2), (2022, "9", 3)]
    assert dict(sales.max_order_by_year(spark, d).collect()) == {
        2021: decimal.Decimal("25.50"), 2022: decimal.Decimal("7.00")}
    missing = sorted(r.ordernumber for r in sales.orders_without_lines(spark, d).collect())
    assert missing == ["o4", "o5"]
    lines = {(r.ordernumber, r.rownum): r for r in sales.sales_lines_conform(spark, d).collect()}
    assert len(lines) == 7
    assert lines[("o9", 0)].has_header is False and lines[("o9", 0)].order_date is None
    assert lines[("o1", 0)].locationid == "ST1"
    assert lines[("o2", 0)].order_date == dt.date(2021, 3, 6)
    total = sales.global_sales_total(spark, d).first()
    assert (total.line_count, total.order_count, total.total_number) == (7, 4, 10)
    cal = sales.calendar_dimension(spark, d).collect()
    assert len(cal) == (dt.date(2022, 1, 1) - dt.date(2021, 3, 5)).days + 1
    first = min(cal, key=lambda r: (r.theyear, r.month, r.day))
    assert (first.dateid, first.weekday, first.week, first.period, first.halfmonth) == \
        ("2021-3-5", 5, 9, 1, 1)
