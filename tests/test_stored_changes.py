"""A stored warehouse that lines, messages and merges change step by step, on a few invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.operators import facts
from starmart.plans import order_status, pricing, products as product_reports
from starmart.sources.feeds import FEED_SCHEMAS, tagged_order_lines
from starmart.star import Star
from starmart.warehouse import STEPS, LoadStopped, Warehouse

T0 = dt.datetime(2024, 1, 1)


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def feed(spark, name: str, rows: list[dict]):
    schema = FEED_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def customers(spark, *rows):
    return feed(spark, "customer_feed", [
        {"customer_id": c, "full_name": name, "batch_id": i, "row_in_batch": 1, "received_at": day(at)} for i, (c, name, at) in enumerate(rows, 1)
    ])


def products(spark, *rows):
    return feed(spark, "product_feed", [
        {"product_id": p, "product_name": p, "category": "Kitchen", "unit_cost": D(cost), "batch_id": i, "row_in_batch": 1, "received_at": day(at)}
        for i, (p, cost, at) in enumerate(rows, 1)
    ])


def lines(spark, *rows):
    given = [
        {"order_id": order, "line_no": 1, "customer_id": c, "product_id": p, "order_date": day(at).date(), "ship_city": "Alder", "ship_state": "Up",
         "quantity": 2, "unit_price": D("5.00"), "discount_pct": discount, "is_returned": 0, "ingested_at": day(at)}
        for order, c, p, at, discount in rows
    ]
    return tagged_order_lines(feed(spark, "order_lines", given), feed(spark, "order_lines_legacy", []))


def orders(wh, table="fact_orders"):
    return sorted(r.order_id for r in wh.table(table).collect())


@pytest.fixture()
def warehouse(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.load_dimension("dim_customer", customers(spark, ("C1", "One", 0), ("C2", "Two", 5)), 1)
    wh.load_dimension("dim_product", products(spark, ("P1", "3.00", 0)), 1)
    return wh


def test_rows_of_a_stopped_load_never_show_after_one_that_adds_nothing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create()
    given = customers(spark, ("C1", "One", 0))
    with pytest.raises(LoadStopped):
        wh.load_customers_incremental(given, stop_before_commit=True)
    wh.load_customers_incremental(given.where("false"))
    assert wh.table("dim_customer").count() == 0
    wh.load_customers_incremental(given)
    assert [r.customer_id for r in wh.table("dim_customer").collect()] == ["C1"]


def test_lines_leave_the_quarantine_once_what_they_lacked_is_delivered(spark, warehouse):
    zero = D("0.00")
    warehouse.load_facts(lines(spark, ("O1", "C1", "P1", 1, zero), ("O2", "C1", "P2", 1, zero), ("O3", "C9", "P2", 2, zero), ("O4", "C1", "P2", 2, None)), 2)
    assert (orders(warehouse), orders(warehouse, "fact_quarantine")) == (["O1"], ["O2", "O3", "O4"])
    assert warehouse.release_quarantine().count() == 0
    warehouse.load_dimension("dim_product", products(spark, ("P2", "1.00", 3)), 3)
    with pytest.raises(LoadStopped):
        warehouse.release_quarantine(stop_before_commit=True)
    assert orders(warehouse) == ["O1"]
    assert [r.order_id for r in warehouse.release_quarantine().collect()] == ["O2"]
    assert warehouse.release_quarantine().count() == 0
    assert (orders(warehouse), orders(warehouse, "fact_quarantine")) == (["O1", "O2"], ["O3", "O4"])
    assert {r.order_id: r.reason for r in warehouse.table("fact_quarantine").collect()} == {"O3": "unknown_customer", "O4": "null_discount"}
    assert sorted(r.order_line_id for r in warehouse.table("fact_orders").collect()) == [1, 2]


def test_lines_that_arrive_too_early_tell_what_they_waited_for(spark, warehouse):
    known = {
        "customer": spark.createDataFrame([("C1", day(0)), ("C2", day(5))], "customer_id string, known_at timestamp_ntz"),
        "product": spark.createDataFrame([("P1", day(3))], "product_id string, known_at timestamp_ntz"),
    }
    zero = D("0.00")
    given = [("O1", "C1", "P1", 3, zero), ("O2", "C1", "P1", 2, zero), ("O3", "C2", "P1", 4, zero), ("O4", "C2", "P1", 1, zero)]
    warehouse.load_facts(lines(spark, *given), 2, known=known)
    assert orders(warehouse) == ["O1"]
    found = facts.waiting_times(warehouse.release_quarantine(), known["customer"], known["product"]).collect()
    assert {(r.order_id, r.waited_for, r.released_at) for r in found} == {("O2", "product", day(3)), ("O3", "customer", day(5)), ("O4", "both", day(5))}
    assert orders(warehouse) == ["O1", "O2", "O3", "O4"]


def test_merged_tables_keep_their_rows_and_later_loads_go_on(spark, warehouse):
    zero = D("0.00")
    for n in range(1, 5):
        warehouse.load_facts(lines(spark, (f"O{n}", "C1", "P1", n, zero), (f"Q{n}", "C9", "P1", n, zero)), n + 1)
    with pytest.raises(LoadStopped):
        warehouse.load_facts(lines(spark, ("O5", "C1", "P1", 5, zero)), 6, stop_before_commit=True)
    tables = [*STEPS, "fact_quarantine"]
    before = {name: sorted(map(tuple, warehouse.stored(name, lineage=True).collect()), key=str) for name in tables}
    with pytest.raises(LoadStopped):
        warehouse.compact(stop_before_commit=True)
    files = warehouse.data_files("fact_orders")
    other = Warehouse(spark, warehouse.root)
    open_table = other.table("fact_orders")
    warehouse.compact()
    assert open_table.count() == 4  # a reader from before the merge
    for _ in range(2):
        warehouse.remove_leftovers()
        assert {name: sorted(map(tuple, warehouse.stored(name, lineage=True).collect()), key=str) for name in tables} == before
        assert warehouse.data_files("fact_orders") == 1 < files
        warehouse.compact()
    warehouse.load_facts(lines(spark, ("O1", "C1", "P1", 1, zero), ("O5", "C1", "P1", 5, zero)), 7)
    assert [r.order_line_id for r in warehouse.table("fact_orders").orderBy("order_id").collect()] == [1, 2, 3, 4, 5]


def test_merging_leaves_large_files_alone(spark, warehouse, monkeypatch):
    zero = D("0.00")
    warehouse.load_facts(lines(spark, *((f"O{n}", "C1", "P1", 1, zero) for n in range(4))), 2)
    warehouse.compact()
    [large] = warehouse._sets("fact_orders")
    for n in (4, 5):
        warehouse.load_facts(lines(spark, (f"O{n}", "C1", "P1", n, zero)), n)
    monkeypatch.setattr("starmart.warehouse.ROWS_OF_LARGE_FILE", 3)
    warehouse.compact()
    assert large in warehouse._sets("fact_orders") and len(warehouse._sets("fact_orders")) == 2
    assert orders(warehouse) == [f"O{n}" for n in range(6)]


def test_messages_count_once_in_any_order_and_wait_for_their_orders(spark, warehouse):
    def message(event, order, status, at, amount=None):
        return {"event_id": event, "order_id": order, "status": status, "refund_amount": amount, "occurred_at": day(at), "ingested_at": day(event)}

    zero = D("0.00")
    given = [
        message(1, "O1", "reinstated", 3), message(2, "O1", "CANCELLED ", 2), message(3, "O2", " cancelled", 4), message(4, "O2", "reinstated", 4),
        message(5, "O3", "Cancelled", 1), message(6, "O1", "refunded", 1, D("2.50")), message(7, "O1", "refunded", 1), message(8, "O3", "lost", 9),
        message(9, "O2", "refunded", 5, D("12.00")),
    ]
    warehouse.load_facts(lines(spark, ("O1", "C1", "P1", 1, zero), ("O2", "C1", "P1", 1, zero)), 2)
    for part in (given[5:], given[::-1], given[:6]):
        warehouse.load_order_status(feed(spark, "order_status", part + part))
    with pytest.raises(LoadStopped):
        warehouse.load_order_status(feed(spark, "order_status", given), stop_before_commit=True)
    assert sorted(r.event_id for r in warehouse.table("order_status").collect()) == [1, 2, 3, 4, 6, 7, 9]
    assert sorted(r.event_id for r in warehouse.table("order_status_aside").collect()) == [5, 8]
    warehouse.load_facts(lines(spark, ("O3", "C1", "P1", 2, zero), ("O4", "C1", "P1", 2, zero)), 3)
    warehouse.load_order_status(feed(spark, "order_status", []))
    assert warehouse.table("order_status_aside").count() == 0
    kept = order_status.kept_revenue(warehouse.table("fact_orders"), warehouse.table("order_status"))
    assert {tuple(r) for r in kept.collect()} == {
        ("O1", D("10.00"), False, D("2.50"), D("7.50")), ("O2", D("10.00"), False, D("12.00"), D("-2.00")),
        ("O3", D("10.00"), True, D("0.00"), D("0.00")), ("O4", D("10.00"), False, D("0.00"), D("10.00")),
    }


def test_a_warehouse_is_opened_by_its_folder(spark, warehouse, scratch_dir):
    warehouse.load_facts(lines(spark, ("O1", "C1", "P1", 1, D("0.00"))), 2)
    Warehouse.open(spark, scratch_dir).create_views("opened_")
    found = spark.sql("SELECT order_id, customer_id, product_id, year, region FROM opened_star_lines").collect()
    assert list(map(tuple, found)) == [("O1", "C1", "P1", None, None)]
    with pytest.raises(ValueError, match="no stored warehouse"):
        Warehouse.open(spark, f"{scratch_dir}/elsewhere")


def fact_star(spark, sold: list[tuple]) -> Star:
    """Sales of ``P1`` (key 1) and ``P2`` (key 2): line, product key, day, price."""
    sales = spark.createDataFrame(
        [(i, key, None if at is None else day(at).date(), D(price), 1, D(price)) for i, key, at, price in sold],
        "order_line_id long, product_key long, date_key date, unit_price decimal(18,2), quantity int, net_revenue decimal(18,2)",
    )
    catalogue = spark.createDataFrame([(1, "P1", D("3.00")), (2, "P2", D("1.00"))], "product_key long, product_id string, unit_cost decimal(18,2)")
    days = spark.range(60).select(F.date_add(F.lit(T0.date()), F.col("id").cast("int")).alias("date_key"), F.lit(2024).alias("year"), F.lit(1).alias("month"))
    return Star.from_tables(None, catalogue, None, days, sales)


def test_costs_apply_from_the_day_of_their_delivery(spark):
    # On day 5 two deliveries arrive; one of a lower batch arrives late, on day 8.
    given = products(spark, ("P1", "3.00", 2), ("P1", "9.00", 8), ("P1", "4.00", 5), ("P1", "5.00", 5), ("P2", "1.00", 50))
    star = fact_star(spark, [(1, 1, 0, "10"), (2, 1, 4, "10"), (3, 1, 5, "10"), (4, 1, 9, "10"), (5, 2, 9, "0")])
    found = {r.product_id: r for r in pricing.product_margin_trend(star, given).collect()}
    assert (found["P1"].cost, found["P1"].margin, found["P1"].margin_pct) == (D("16.00"), D("24.00"), 60.0)
    assert (found["P2"].cost, found["P2"].margin, found["P2"].margin_pct) == (D("1.00"), D("-1.00"), None)


def test_overlapping_price_entries_never_double_a_line(spark):
    def entry(number, promotion, low, high, start, end):
        return {"entry_id": number, "product_id": "P1", "promotion": promotion, "min_price": D(low), "max_price": D(high),
                "valid_from": day(start).date(), "valid_to": None if end is None else day(end).date()}

    entries = [entry(1, None, "8", "10", 1, None), entry(2, None, "9", "12", 5, 9), entry(4, "June", "5", "7", 3, 6), entry(3, "Spring", "6", "7", 3, 6)]
    sold = [(1, 1, 1, "10"), (2, 1, 5, "12"), (3, 1, 4, "12"), (4, 1, 6, "6"), (5, 1, 6, "5"), (6, 1, 7, "6"), (7, 1, 0, "9"), (8, 1, None, "9"), (9, 2, 5, "9")]
    found = pricing.price_list_audit(fact_star(spark, sold), feed(spark, "price_list", entries * 2)).collect()
    assert sorted((r.order_line_id, r.verdict, r.promotion) for r in found) == [
        (3, "error", None), (4, "promotion", "Spring"), (5, "promotion", "June"), (6, "error", None),
        (7, "unlisted", None), (8, "unlisted", None), (9, "unlisted", None),
    ]


def test_closed_months_never_change_and_corrections_stand_where_they_arrive(spark, warehouse):
    def message(event, order, status, at, amount=None):
        return {"event_id": event, "order_id": order, "status": status, "refund_amount": amount, "occurred_at": day(at), "ingested_at": day(at)}

    def ledger():
        return {tuple(r) for r in warehouse.table("revenue_ledger").collect()}

    january, february, march, april = (dt.date(2024, n, 1) for n in range(1, 5))
    zero = D("0.00")
    warehouse.close_months()
    assert ledger() == set()
    warehouse.load_facts(lines(spark, ("O1", "C1", "P1", 1, zero), ("O2", "C1", "P1", 2, zero), ("O3", "C1", "P1", 40, zero)), 2)
    warehouse.close_months(before=february)
    first = {(january, january, 2, D("20.00"))}
    assert ledger() == first
    # In February O1 is cancelled and O2 refunded in part; in March O1 comes back, and O3 is cancelled and reinstated.
    warehouse.load_order_status(feed(spark, "order_status", [
        message(1, "O1", "cancelled", 35), message(2, "O2", "refunded", 36, D("2.50")), message(3, "O1", "reinstated", 65),
        message(4, "O3", "cancelled", 66), message(5, "O3", "reinstated", 67),
    ]))
    with pytest.raises(LoadStopped):
        warehouse.close_months(before=march, stop_before_commit=True)
    assert ledger() == first
    second = first | {(january, february, 2, D("-12.50")), (february, february, 1, D("10.00"))}
    for _ in range(2):
        warehouse.close_months(before=march)
        assert ledger() == second
    warehouse.close_months()
    assert ledger() == second | {(january, march, 1, D("10.00"))}
    kept = order_status.kept_revenue(warehouse.table("fact_orders"), warehouse.table("order_status"))
    assert sum(r.kept_revenue for r in kept.collect()) == sum(amount for *_, amount in ledger())
    warehouse.close_months(before=april)
    assert len(ledger()) == 4


def test_the_calendar_grows_by_whole_years_for_real_orders_only(spark, warehouse):
    warehouse.load_dates(2)
    days = warehouse.table("dim_date").count()
    known = lines(spark, ("O1", "C1", "P1", 400, D("0.00")))
    warehouse.extend_calendar(known.withColumn("order_date", F.lit(dt.date(2031, 5, 5))))
    assert warehouse.table("dim_date").count() == days
    for _ in range(2):
        warehouse.extend_calendar(known)
        found = warehouse.table("dim_date").agg(F.max("date_key"), F.count("*"), F.count_distinct("date_key")).first()
        assert tuple(found) == (dt.date(2025, 12, 31), days + 365, days + 365)


def test_revenue_changes_are_explained_product_by_product(spark):
    # Product, year, units, gross revenue, net revenue.
    sold = [(1, 2021, 3, "10.00", "9.00"), (1, 2022, 4, "16.00", "15.50"), (2, 2021, 1, "5.00", "5.00"), (3, 2022, 1, "7.00", "6.00"),
            (4, 2021, 0, "0.00", "0.00"), (4, 2022, 2, "8.00", "8.00"), (5, 2021, 8, "0.20", "0.20"), (5, 2022, 7, "0.20", "0.20")]
    sales = spark.createDataFrame(
        [(p, dt.date(year, 6, 1), units, D(gross), D(net)) for p, year, units, gross, net in sold],
        "product_key long, date_key date, quantity int, gross_revenue decimal(18,2), net_revenue decimal(18,2)",
    )
    catalogue = spark.createDataFrame([(p, "AB"[p == 5]) for p in range(1, 6)], "product_key long, category string")
    days = sales.select("date_key", F.year("date_key").alias("year")).distinct()
    found = product_reports.revenue_change_drivers(Star.from_tables(None, catalogue, None, days, sales)).collect()
    by_row = {(r.year, r.category): tuple(r)[2:] for r in found}
    assert by_row[2022, "A"] == tuple(map(D, ("14.00", "29.50", "6.00", "-5.00", "3.33", "10.67", "0.50")))
    # 20 cents over 8 units: one unit less is 2.5 cents, rounded away from zero.
    assert by_row[2022, "B"] == tuple(map(D, ("0.20", "0.20", "0.00", "0.00", "-0.03", "0.03", "0.00")))
    for prev, revenue, *effects in by_row.values():
        assert sum(effects) == revenue - prev


def test_withdrawn_lines_never_return_but_their_other_copies_do(spark, warehouse):
    zero = D("0.00")
    given = lines(
        spark, ("O1", "C1", "P1", 1, zero), ("O2", "C1", "P1", 3, zero), ("O3", "C1", "P1", 4, zero), ("O3", "C1", "P1", 9, zero),
        ("O4", "C9", "P1", 4, zero), ("O5", "C9", "P1", 3, zero), ("O5", "C1", "P1", 7, zero), ("O6", "C1", "P1", 5, zero),
    )
    warehouse.load_facts(given, 2)
    assert (orders(warehouse), orders(warehouse, "fact_quarantine")) == (["O1", "O2", "O3", "O6"], ["O4", "O5"])
    with pytest.raises(LoadStopped):
        warehouse.withdraw_lines(given, day(3), day(5), stop_before_commit=True)
    assert orders(warehouse) == ["O1", "O2", "O3", "O6"]
    # IDs 1 to 4 were O1, O2, O3 and O6; O5 and O3 come back in the order of their other copies.
    expected = {"O1": 1, "O6": 4, "O5": 5, "O3": 6}

    def stored():
        assert warehouse.table("fact_quarantine").count() == 0
        return {r.order_id: r.order_line_id for r in warehouse.table("fact_orders").collect()}

    for _ in range(2):
        warehouse.withdraw_lines(given, day(3), day(5))
        assert stored() == expected
        warehouse.load_facts(given, warehouse._new_load_id())
        assert stored() == expected
    warehouse.compact()
    assert warehouse._read("fact_orders", warehouse._sets("fact_orders")).count() == 4
    # The largest ID is withdrawn, and not given again.
    warehouse.withdraw_lines(given, day(9), day(10))
    warehouse.load_facts(lines(spark, ("O7", "C1", "P1", 12, zero)), warehouse._new_load_id())
    assert stored() == {"O1": 1, "O6": 4, "O5": 5, "O7": 7}


def test_the_sales_summary_follows_new_lines_only(spark, warehouse):
    def summary():
        return {r.date_key: (r.lines, r.orders, r.units, r.net_revenue, r.region) for r in warehouse.table("sales_summary").collect()}

    zero, january, february = D("0.00"), day(1).date(), day(40).date()
    second = lines(spark, ("O1", "C1", "P1", 2, zero)).withColumns({"line_no": F.lit(2), "order_date": F.lit(january)})
    undated = lines(spark, ("O4", "C1", "P1", 3, zero)).withColumn("order_date", F.lit(None).cast("date"))
    warehouse.refresh_sales_summary()
    assert summary() == {}
    warehouse.load_facts(lines(spark, ("O1", "C1", "P1", 1, zero), ("O2", "C1", "P1", 1, zero), ("O3", "C1", "P1", 40, zero)), 2)
    warehouse.refresh_sales_summary()
    one = (1, 1, 2, D("10.00"), None)
    assert summary() == {january: (2, 2, 4, D("20.00"), None), february: one}
    months = warehouse._months("sales_summary")
    warehouse.load_facts(second.unionByName(undated), warehouse._new_load_id())
    with pytest.raises(LoadStopped):
        warehouse.refresh_sales_summary(stop_before_commit=True)
    expected = {january: (3, 2, 6, D("30.00"), None), february: one, None: one}
    for _ in range(2):
        warehouse.refresh_sales_summary()
        assert summary() == expected
        assert warehouse._months("sales_summary")["2024-02"] == months["2024-02"]
    warehouse.load_facts(lines(spark, ("O5", "C1", "P1", 1, zero)), warehouse._new_load_id())
    warehouse.refresh_sales_summary()
    expected[january] = (4, 3, 8, D("40.00"), None)
    warehouse.compact()
    warehouse.remove_leftovers()
    assert {len(folders) for folders in warehouse._months("sales_summary_orders").values()} == {1}
    assert summary() == expected
    warehouse.withdraw_lines(lines(spark), day(2), day(50))
    warehouse.refresh_sales_summary()
    assert summary() == {january: (3, 3, 6, D("30.00"), None)}
    assert warehouse.table("sales_summary_orders").count() == 3


def test_customers_who_stopped_ordering_lose_their_personal_data_for_good(spark, warehouse, scratch_dir):
    zero = D("0.00")
    given = customers(spark, ("C3", "Three", 0), ("C4", "Four", 0))
    warehouse.load_dimension("dim_customer", given, 2)
    impossible = lines(spark, ("O4", "C3", "P1", 1, zero)).withColumn("order_date", F.lit(dt.date(1970, 1, 1)))
    sold = lines(spark, ("O1", "C1", "P1", 1, zero), ("O2", "C2", "P1", 1, zero), ("O3", "C2", "P1", 9, zero))
    warehouse.load_facts(sold.unionByName(impossible), 3)

    def names():
        return {r.customer_id: r.full_name for r in warehouse.table("dim_customer").collect()}

    def names_in_files():
        return {r[0] for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/dim_customer").select("full_name").collect()}

    with pytest.raises(LoadStopped):
        warehouse.erase_dormant_customers(day(9).date(), stop_before_commit=True)
    assert names()["C1"] == "One"
    expected = {"C1": "erased", "C2": "Two", "C3": "Three", "C4": "Four"}
    for _ in range(2):
        assert warehouse.erase_dormant_customers(day(9).date()) == []
        assert names() == expected
        assert names_in_files() == set(expected.values())
        warehouse.load_dimension("dim_customer", customers(spark, ("C1", "One", 0)), warehouse._new_load_id())
    # Another session may not remove files that this one wrote, and names their folders instead.
    assert len(Warehouse.open(spark, scratch_dir).erase_dormant_customers(day(20).date())) == 1
