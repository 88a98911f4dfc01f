"""One entry point per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw feeds (``order_lines``,
``order_lines_legacy``, ``customer_feed``, ``product_feed`` and
``ship_locations`` as Parquet). Jobs over the star derive it from the feeds
with the dimension and fact load rules (calendar 2021-01-01 to 2024-12-31)
and return a lazy DataFrame; jobs that number rows globally materialise the
sorted rows in the session's checkpoint folder first. Jobs over the star alone
also take a ``Warehouse`` in place of the folder and then read its tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.numbering import number_globally
from starmart.plans import approx, baskets, customers, order_status, pricing, products, quality, reports, timeline
from starmart.sources.feeds import (
    feed_path,
    LEGACY,
    ORDER_LINES_SCHEMA,
    read_feed,
    read_order_lines,
    STAR_FEEDS,
    with_fact_defaults,
)
from starmart.star import Star
from starmart.warehouse import STEPS, LoadStopped, Warehouse, scratch_root


def star(spark: SparkSession, source_dir: str | Warehouse) -> Star:
    """The star derived from the feeds under ``source_dir``, or the committed one of a stored warehouse."""
    if isinstance(source_dir, Warehouse):
        return source_dir.star()
    return Star.from_feeds(spark, source_dir)


def feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five raw feeds of the star, each read with its fixed schema."""
    return {name: read_feed(spark, source_dir, name) for name in STAR_FEEDS}


# The seven business reports.
def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, net revenue, profit and mean discount per category."""
    return reports.category_performance(star(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and distinct orders per (year, month); the year is not shown."""
    return reports.monthly_revenue(star(spark, source_dir))


def product_revenue_rank(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` (product_name, category) groups by net revenue, with two ranks."""
    return reports.product_revenue_rank(star(spark, source_dir), k)


def cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per month number (years folded) with a running total."""
    return reports.cumulative_revenue(star(spark, source_dir))


def region_tier_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and net revenue per (ship-to region, loyalty tier)."""
    return reports.region_tier_revenue(star(spark, source_dir))


def product_return_rate(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` product names with the highest share of returned lines."""
    return reports.product_return_rate(star(spark, source_dir), k)


def monthly_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per month number with the previous month's and the change."""
    return reports.monthly_revenue_change(star(spark, source_dir))


# Loads: each stores its tables in a new warehouse and returns what is stored.
def _loaded_dimension(spark: SparkSession, source_dir: str, name: str, feed: str) -> DataFrame:
    warehouse = _fresh_warehouse(spark, name)
    warehouse.load_dimension(name, read_feed(spark, source_dir, feed), 1)
    return warehouse.table(name)


def _loaded_warehouse(spark: SparkSession, source_dir: str):
    warehouse = _fresh_warehouse(spark, "facts")
    warehouse.load(source_dir)
    return warehouse


def customer_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dim_customer: first valid feed row per customer ID, keys in delivery order."""
    return _loaded_dimension(spark, source_dir, "dim_customer", "customer_feed")


def product_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dim_product: first valid feed row per product ID; later cost changes are ignored."""
    return _loaded_dimension(spark, source_dir, "dim_product", "product_feed")


def location_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dim_location: one row per (city, state, pincode), NULL pincodes equal."""
    return _loaded_dimension(spark, source_dir, "dim_location", "ship_locations")


def calendar_extension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dim_date and extend it by whole years up to the latest real order date."""
    warehouse = _fresh_warehouse(spark, "calendar")
    warehouse.load_dates(1)
    warehouse.extend_calendar(read_order_lines(spark, source_dir))
    return warehouse.table("dim_date")


def fact_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dimensions, then fact_orders: accepted distinct lines of both feeds, keyed and priced, with line IDs."""
    return _loaded_warehouse(spark, source_dir).table("fact_orders")


def order_lines_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (order_id, line_no), the earliest-ingested copy, without the source tag."""
    return quality.dedup_order_lines(read_order_lines(spark, source_dir, defaults=False))


def order_lines_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored distinct lines that the fact load rejects, each with the first rule it breaks."""
    return _loaded_warehouse(spark, source_dir).table("fact_quarantine").select(*facts.QUARANTINE_COLUMNS)


def legacy_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy order lines at full width, with the schema defaults for absent columns."""
    return with_fact_defaults(read_feed(spark, source_dir, LEGACY))


def line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts of each distinct priced line of the current feed with a known product."""
    from starmart.functions.money import line_amounts

    s = star(spark, source_dir)
    lines = facts.distinct_lines(read_feed(spark, source_dir, "order_lines"))
    priced = lines.filter(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("discount_pct").isNotNull()
    ).join(s._dim("product", s.dim_product.select("product_id", "unit_cost")), "product_id")
    return priced.withColumns(line_amounts()).select(
        "order_id", "line_no", "quantity", "unit_price", "discount_pct", "unit_cost",
        "gross_revenue", "net_revenue", "profit",
    )


def fact_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of every raw order line, repeats included, and whether it resolves."""
    s = star(spark, source_dir)
    raw = read_order_lines(spark, source_dir)
    resolved = facts.resolve_keys(
        raw, s.dim_customer, s.dim_product, s.dim_location,
        broadcast_customers=s.small.get("customer", False),
        broadcast_products=s.small.get("product", False),
        broadcast_locations=s.small.get("location", False),
    )
    return resolved.select(
        "order_id", "line_no", "ingested_at", "customer_id", "product_id", "ship_city",
        "customer_key", "product_key", "location_key", "unit_cost",
        (F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()).alias("resolved"),
    )


def surrogate_keys(spark: SparkSession, source_dir: str, current_max: int = 1_000_000) -> DataFrame:
    """Number every order line above ``current_max`` by ingestion order, repeats included."""
    lines = read_feed(spark, source_dir, "order_lines")
    rest = [c for c in ORDER_LINES_SCHEMA.fieldNames() if c not in facts.LINE_ORDER]
    numbered = number_globally(lines, facts.LINE_ORDER + rest, "line_key", current_max)
    return numbered.select("order_id", "line_no", "ingested_at", "line_key")


# Data quality.
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column, zero included."""
    return quality.null_counts(feeds(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate key values and rows per key of the loaded star tables."""
    s = star(spark, source_dir)
    return quality.unique_check(quality.star_tables(s, s.fact_orders()))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(fk_column, orphan_rows, null_rows) for each fact foreign key."""
    s = star(spark, source_dir)
    return quality.foreign_key_check(s.lines, quality.star_tables(s, s.lines))


def star_integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One health report: nulls, duplicate keys, orphans, rejects and repeats."""
    s = star(spark, source_dir).with_stored_lines()
    tables = quality.star_tables(s, s.line_ids())
    return quality.star_integrity_summary(
        quality.null_counts(feeds(spark, source_dir)),
        quality.unique_check(tables),
        quality.foreign_key_check(s.lines, tables),
        s.quarantine,
        read_order_lines(spark, source_dir),
    )


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order feed: raw rows, distinct lines, accepted, rejected, revenue, unmatched places."""
    return quality.feed_reconciliation(read_order_lines(spark, source_dir), star(spark, source_dir))


def id_format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """(table_name, column_name, value, rows) for each ID value breaking its format."""
    return quality.id_format_violations(feeds(spark, source_dir))


def order_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines disagree on customer, order date or ship-to place."""
    return quality.order_header_conflicts(order_lines_dedup(spark, source_dir))


def late_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per (order month, arrival delay band) with the largest delay."""
    return quality.late_lines_report(order_lines_dedup(spark, source_dir))


def customer_dropped_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute values that later valid feed rows offered but the load ignored."""
    s = star(spark, source_dir)
    return quality.customer_dropped_changes(read_feed(spark, source_dir, "customer_feed"),
                                            s.dim_customer)


def product_cost_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose latest offered unit cost differs from the stored one."""
    s = star(spark, source_dir)
    return quality.product_cost_drift(read_feed(spark, source_dir, "product_feed"), s.dim_product)


def location_reload_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery batch: rows, valid rows, new places and plain re-insertions."""
    return quality.location_reload_effect(read_feed(spark, source_dir, "ship_locations"))


def customer_tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of each customer's loyalty tier as successive batches offered it."""
    return quality.customer_tier_history(read_feed(spark, source_dir, "customer_feed"))


# Revenue over time.
def monthly_revenue_by_year(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Net revenue and distinct orders per calendar (year, month), optionally one year."""
    return timeline.monthly_revenue_by_year(star(spark, source_dir), year)


def cumulative_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue with a running total that restarts every calendar year."""
    return timeline.cumulative_revenue_by_year(star(spark, source_dir))


def monthly_revenue_change_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change on a true timeline; January compares with December."""
    return timeline.monthly_revenue_change_by_year(star(spark, source_dir))


def quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, profit, units and distinct orders per calendar (year, quarter)."""
    return timeline.quarterly_revenue(star(spark, source_dir))


def weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, orders and active days per (calendar year, ISO week)."""
    return timeline.weekly_revenue(star(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, lines, distinct orders and units for every day with lines."""
    return timeline.daily_revenue(star(spark, source_dir))


def day_of_week_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, orders, active days and revenue per active day for each weekday."""
    return timeline.day_of_week_revenue(star(spark, source_dir))


def weekend_revenue_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of net revenue and orders on weekends versus weekdays per year."""
    return timeline.weekend_revenue_split(star(spark, source_dir))


def category_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, profit, units and orders per (category, year, month)."""
    return timeline.category_month_revenue(star(spark, source_dir))


def moving_average_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue with a trailing moving average over calendar days."""
    return timeline.moving_average_daily_revenue(star(spark, source_dir))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (year, month): orders, mean order value, lines and units per order, largest order."""
    return timeline.average_order_value(star(spark, source_dir))


# Customers.
def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with lines: orders, lines, units, revenue, profit, returns, first and last dates."""
    return customers.customer_lifetime_value(star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest net revenue, with rank and share of the total."""
    return customers.top_customers(star(spark, source_dir), k)


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every order, the days since the same customer's previous order."""
    return customers.customer_order_gaps(star(spark, source_dir))


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's cumulative net revenue after every order, in order sequence."""
    return customers.customer_running_spend(star(spark, source_dir))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (year, month): new and returning ordering customers and their revenue."""
    return customers.new_vs_returning_customers(star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-month cohort active in each later month."""
    return customers.cohort_retention(star(spark, source_dir))


def loyalty_tier_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders, net revenue and average order value per loyalty tier."""
    return customers.loyalty_tier_revenue(star(spark, source_dir))


def dormant_customers(spark: SparkSession, source_dir: str,
                      as_of: dt.date = dt.date(2024, 12, 31), days: int = 180) -> DataFrame:
    """Customers without an order in the ``days`` days before ``as_of``, never-buyers included."""
    return customers.dormant_customers(star(spark, source_dir), as_of, days)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1 worst to 5 best) per customer."""
    return customers.rfm_scores(star(spark, source_dir))


def customer_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: customers, top customer's share, top 1% share and the Gini coefficient."""
    return customers.customer_revenue_concentration(star(spark, source_dir))


# Products, places and discounts.
def product_rank_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with lines, ranked by net revenue overall and within its category."""
    return products.product_rank_all(star(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Products ranked at most ``k`` within their category, ties at the cut included."""
    return products.top_products_per_category(star(spark, source_dir), k)


def pareto_products(spark: SparkSession, source_dir: str, threshold: float = 80.0) -> DataFrame:
    """Products making up the first ``threshold`` percent of net revenue, with cumulative share."""
    return products.pareto_products(star(spark, source_dir), threshold)


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines and revenue as shares of all lines per category."""
    return products.return_rate_by_category(star(spark, source_dir))


def return_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line return rate per (ship-to region, year)."""
    return products.return_rate_by_region(star(spark, source_dir))


def discount_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, revenue, discount given and profit per discount level."""
    return products.discount_band_summary(star(spark, source_dir))


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose total profit is negative, with loss lines and mean discount."""
    return products.loss_making_products(star(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products that appear on no accepted fact line."""
    return products.unsold_products(star(spark, source_dir))


def price_markup_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines priced outside ``low``..``high`` times unit cost (bounds rounded to cents)."""
    s = star(spark, source_dir)
    return products.price_markup_outliers(s.fact_orders(), s.dim_product)


def revenue_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of net revenue and its profit margin."""
    return products.revenue_share_by_category(star(spark, source_dir))


def region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, net revenue and profit per ship-to region; unmatched places as NULL."""
    return products.region_revenue(star(spark, source_dir))


def city_rank_in_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-to places ranked by net revenue within their region."""
    return products.city_rank_in_region(star(spark, source_dir))


def region_category_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue by region and category with region subtotals and a grand total."""
    return products.region_category_subtotals(star(spark, source_dir))


# Costs, prices and order messages by date.
def product_margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per product and month, each cost applied from the day that its delivery arrived."""
    return pricing.product_margin_trend(star(spark, source_dir), read_feed(spark, source_dir, "product_feed"))


def price_list_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose price no regular entry of the price list admits: promotions, errors and unlisted products."""
    return pricing.price_list_audit(star(spark, source_dir), read_feed(spark, source_dir, "price_list"))


def order_status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order messages into a stored warehouse, then net cancellations and refunds from each order's revenue."""
    warehouse = _loaded_warehouse(spark, source_dir)
    warehouse.load_order_status(read_feed(spark, source_dir, "order_status"))
    return order_status.kept_revenue(warehouse.table("fact_orders"), warehouse.table("order_status"))


def month_close_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close all months of a stored warehouse: late lines, cancellations and refunds stand in the month they arrived."""
    warehouse = _loaded_warehouse(spark, source_dir)
    warehouse.load_order_status(read_feed(spark, source_dir, "order_status"))
    warehouse.close_months()
    return warehouse.table("revenue_ledger")


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue change to the year before, split into range, volume, price and discount effects."""
    return products.revenue_change_drivers(star(spark, source_dir))


def place_match_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates for the place of fact lines without one, whose ship-to text may differ in case or outer spaces."""
    return products.place_match_repair(star(spark, source_dir))


# Baskets.
def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: customer, place and date from its lines, with exact totals."""
    return baskets.order_summary(star(spark, source_dir))


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have one, two, ... accepted lines, with share and mean value."""
    return baskets.order_size_distribution(star(spark, source_dir))


def category_pair_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two categories are bought in the same order, with lift."""
    return baskets.category_pair_baskets(star(spark, source_dir))


def product_pair_counts(spark: SparkSession, source_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support."""
    return baskets.product_pair_counts(star(spark, source_dir), min_orders)


def product_cobuy_components(spark: SparkSession, source_dir: str, min_orders: int = 20) -> DataFrame:
    """Connected clusters of products linked by frequent co-purchase."""
    return baskets.product_cobuy_components(star(spark, source_dir), min_orders)


# Approximate and sampled answers.
def approx_distinct_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders and customers per calendar (year, month)."""
    return approx.approx_distinct_orders_by_month(star(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: exact order count and approximate median, 90th and 99th percentile order value."""
    return approx.approx_order_value_quantiles(star(spark, source_dir))


def heavy_hitter_products(spark: SparkSession, source_dir: str, threshold: float = 0.005) -> DataFrame:
    """Products on at least ``threshold`` of all fact lines, with their line counts."""
    return approx.heavy_hitter_products(star(spark, source_dir), threshold)


def sampled_revenue_estimate(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Yearly net revenue estimated from a Bernoulli sample of whole orders."""
    return approx.sampled_revenue_estimate(star(spark, source_dir), fraction, seed)


# Stored warehouse: loads, restarts, outputs and incremental runs. Each job
# writes into a new folder inside the session's shared checkpoint folder.
def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_root(spark, label))


def warehouse_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the tables below ``root`` (default: a new folder), load the dimensions, then the facts; report per table."""
    warehouse = Warehouse(spark, root) if root else _fresh_warehouse(spark, "warehouse")
    return warehouse.load(source_dir)


def warehouse_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a load after the dimensions, again inside the fact write, resume, and repeat.

    Returns the stored row count of each table after the final run, which
    equals that of one uninterrupted load.
    """
    wh = _fresh_warehouse(spark, "warehouse-restart")
    for stop in ({"stop_after": "dim_location"}, {"stop_inside_facts": True}):
        try:
            wh.load(source_dir, **stop)
        except LoadStopped:
            pass
    wh.load(source_dir)
    wh.load(source_dir)
    return wh.row_counts()


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows of the five star tables after a load (creating the schema again changes nothing)."""
    wh = _fresh_warehouse(spark, "warehouse-counts")
    wh.load(source_dir)
    wh.create()
    return wh.row_counts()


def reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then write each of the seven reports to its own output."""
    wh = _fresh_warehouse(spark, "warehouse-reports")
    wh.load(source_dir)
    return wh.run_reports(reports.REPORTS)


def fact_monthly_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write fact_orders partitioned by order year and month; report the written partitions."""
    wh = _fresh_warehouse(spark, "export")
    return wh.export_monthly(star(spark, source_dir).fact_orders())


def customer_dim_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customer batches in increments, one stopped and repeated; return dim_customer."""
    feed = read_feed(spark, source_dir, "customer_feed")
    wh = _fresh_warehouse(spark, "customer-incremental")
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    middle = batches[len(batches) // 2] if batches else None
    wh.load_customers_incremental(feed, up_to_batch=batches[0] if batches else None)
    try:
        wh.load_customers_incremental(feed, up_to_batch=middle, stop_before_commit=True)
    except LoadStopped:
        pass
    wh.load_customers_incremental(feed, up_to_batch=middle)
    wh.load_customers_incremental(feed)
    wh.load_customers_incremental(feed)
    return wh.table("dim_customer")


def fact_append_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append order lines in ingestion windows, one stopped and repeated; return fact_orders."""
    wh = _fresh_warehouse(spark, "fact-incremental")
    try:
        wh.load(source_dir, stop_after="dim_date")
    except LoadStopped:
        pass
    _append_in_windows(wh, read_order_lines(spark, source_dir))
    return wh.table("fact_orders")


def _append_in_windows(wh: Warehouse, lines: DataFrame) -> None:
    """Append lines in three ingestion windows, the second of which is stopped and repeated."""
    bounds = lines.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if bounds[0] is not None:
        span = bounds[1] - bounds[0]
        first_cut = bounds[0] + span / 3
        second_cut = bounds[0] + 2 * span / 3
        wh.append_facts_incremental(lines, first_cut)
        try:
            wh.append_facts_incremental(lines, second_cut, stop_before_commit=True)
        except LoadStopped:
            pass
        wh.append_facts_incremental(lines, second_cut)
        wh.append_facts_incremental(lines, second_cut)
    wh.append_facts_incremental(lines)


def quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load lines as they arrived, then accept those whose customer or product came later; one row for each of them."""
    warehouse = _fresh_warehouse(spark, "quarantine-replay")
    known = {}
    for name, feed, rule in (("customer", "customer_feed", dims.CUSTOMER_REQUIRED), ("product", "product_feed", dims.PRODUCT_REQUIRED)):
        delivered = read_feed(spark, source_dir, feed)
        warehouse.load_dimension(f"dim_{name}", delivered, 1)
        known[name] = dims.valid_rows(delivered, rule).groupBy(f"{name}_id").agg(F.min("received_at").alias("known_at"))
    warehouse.load_dimension("dim_location", read_feed(spark, source_dir, "ship_locations"), 1)
    warehouse.load_facts(read_order_lines(spark, source_dir), 1, known=known)
    return facts.waiting_times(warehouse.release_quarantine(), known["customer"], known["product"])


def warehouse_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a warehouse in several runs, one of them stopped, merge its files and report their numbers."""
    warehouse = _fresh_warehouse(spark, "compaction")
    feed = read_feed(spark, source_dir, "customer_feed")
    batches = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    warehouse.create()
    if batches[0] is not None:
        warehouse.load_customers_incremental(feed, up_to_batch=batches[0])
        warehouse.load_customers_incremental(feed, up_to_batch=sum(batches) // 2)
    try:
        warehouse.load(source_dir, stop_after="dim_date")
    except LoadStopped:
        pass
    _append_in_windows(warehouse, read_order_lines(spark, source_dir))
    before = {name: warehouse.data_files(name) for name in STEPS}
    warehouse.compact()
    warehouse.remove_leftovers()
    files = spark.createDataFrame([(name, before[name], warehouse.data_files(name)) for name in STEPS], "name string, files_before long, files_after long")
    return warehouse.row_counts().join(files, F.col("table_name") == F.col("name")).drop("name")


def order_lines_withdrawal(spark: SparkSession, source_dir: str, start: dt.datetime = dt.datetime(2023, 11, 1),
                           stop: dt.datetime = dt.datetime(2023, 12, 1)) -> DataFrame:
    """Store a warehouse, then take out what was ingested from ``start`` to before ``stop``; the fact lines that remain."""
    warehouse = _loaded_warehouse(spark, source_dir)
    warehouse.withdraw_lines(read_order_lines(spark, source_dir), start, stop)
    columns = facts.FACT_COLUMNS
    return warehouse.stored("fact_orders", lineage=True).select(*columns[:2], "line_no", *columns[2:])


def sales_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load lines in three parts as they were ingested, and bring the stored summary of daily sales up to date after each."""
    warehouse = _fresh_warehouse(spark, "sales-summary")
    try:
        warehouse.load(source_dir, stop_after="dim_date")
    except LoadStopped:
        pass
    lines = read_order_lines(spark, source_dir)
    first, last = lines.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    for cutoff in [] if first is None else [first + (last - first) / 3, first + (last - first) * 2 / 3, None]:
        warehouse.append_facts_incremental(lines, cutoff)
        warehouse.refresh_sales_summary()
    return warehouse.table("sales_summary")


def customer_data_retention(spark: SparkSession, source_dir: str, limit: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Store a warehouse and blank the personal data of customers who ordered only before ``limit``; dim_customer afterwards."""
    warehouse = _loaded_warehouse(spark, source_dir)
    warehouse.erase_dormant_customers(limit)
    return warehouse.table("dim_customer")


def warehouse_sql_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a warehouse, open it again by its folder, and let SQL read every fact line with its dimensions."""
    stored = _loaded_warehouse(spark, source_dir)
    Warehouse.open(spark, stored.root).create_views()
    return spark.sql("SELECT * FROM star_lines")


# Synthetic stand-in orders.
def synthetic_orders(spark: SparkSession, source_dir: str, n_orders: int = 20_000,
                     first_order_no: int = 1, seed: int = 42,
                     date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Seeded order lines sampled from the dimensions loaded from the feeds."""
    from starmart.operators import synthetic

    s = star(spark, source_dir)
    lines = synthetic.synthetic_orders(
        spark, s.dim_customer, s.dim_product, s.dim_location, n_orders, first_order_no, seed,
        date_range or synthetic.DEFAULT_RANGE, s.small,
    )
    return lines.select(*synthetic.SYNTHETIC_COLUMNS)


def synthetic_star_load(spark: SparkSession, source_dir: str, n_orders: int = 20_000,
                        first_order_no: int = 1, seed: int = 42) -> DataFrame:
    """Load dimensions, append seeded synthetic orders as facts; stored row counts."""
    return _fresh_warehouse(spark, "synthetic").load_synthetic(
        source_dir, n_orders, first_order_no, seed
    )


# Streaming over the order line feed: each job processes everything available
# with a checkpointed query into a new folder and returns the current result.
def _fact_stream(spark: SparkSession, source_dir: str, label: str):
    from starmart.streaming.order_stream import (
        FactStreamWriter, StreamTables, order_line_stream, run_stream, stream_root,
    )

    tables = StreamTables(spark, stream_root(spark, label))
    writer = FactStreamWriter(tables, fixed_dimensions(star(spark, source_dir)))
    run_stream(order_line_stream(spark, feed_path(spark, source_dir, "order_lines")), writer, tables)
    return writer


def fixed_dimensions(s: Star) -> Star:
    """The star with its dimensions materialised once, so every micro-batch sees the same keys."""
    from starmart.session import checkpoint_dir

    checkpoint_dir(s.dim_customer.sparkSession)
    return Star(
        s.dim_customer.checkpoint(eager=True), s.dim_product.checkpoint(eager=True),
        s.dim_location.checkpoint(eager=True), s.dim_date, s.lines, s.classified, s.calendar,
        s.small,
    )


def _dedup_stream(spark: SparkSession, source_dir: str, label: str):
    from starmart.streaming.order_stream import (
        DedupStreamWriter, StreamTables, order_line_stream, run_stream, stream_root,
    )

    tables = StreamTables(spark, stream_root(spark, label))
    writer = DedupStreamWriter(tables)
    run_stream(order_line_stream(spark, feed_path(spark, source_dir, "order_lines")), writer, tables)
    return writer


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines streamed into fact_orders once each, across restarts."""
    return _fact_stream(spark, source_dir, "stream-fact").fact_orders()


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed daily revenue of on-time lines, with lines too late counted."""
    return _fact_stream(spark, source_dir, "stream-daily").daily_revenue()


def stream_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed per-customer orders, lines, revenue and latest arrival."""
    return _fact_stream(spark, source_dir, "stream-customer").customer_spend()


def stream_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each streamed order line forwarded once, as first ingested."""
    return _dedup_stream(spark, source_dir, "stream-dedup").lines()


def stream_ingest_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, first arrivals and repeats per clock hour of ingestion."""
    return _dedup_stream(spark, source_dir, "stream-hourly").hourly_counts()


# Learned analyses.
def return_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each line is returned, from a model fitted on the other orders."""
    from starmart.plans import models

    return models.return_propensity_model(star(spark, source_dir))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of net revenue per category after the history (optionally cut at ``through``)."""
    from starmart.plans import models

    return models.monthly_revenue_forecast(star(spark, source_dir), horizon)


def customer_segments(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """k-means segment of every customer with lines, over standardised features."""
    from starmart.plans import models

    return models.customer_segments(star(spark, source_dir), k)


def product_recommendations(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` products per customer by co-purchase with what the customer bought."""
    from starmart.plans import models

    return models.product_recommendations(star(spark, source_dir), n)


def customer_reorder_model(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Probability that each customer orders again in the 92 days from ``cutoff``, learned from what came before."""
    from starmart.plans import models

    return models.customer_reorder_model(star(spark, source_dir), cutoff)
