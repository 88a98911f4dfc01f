"""Product, category, place and discount analytics over the star.

Products are a catalogue and places a list whose sizes do not grow with the
order history; ranks within a category or region use windows partitioned by
that category or region over one row per product or place. Orderings over
all products (overall rank, cumulative share) use the range-partitioned
running totals, so no window ever runs without a partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import money_out, pct_out, ratio_out
from starmart.operators import facts
from starmart.operators.numbering import number_globally, running_totals_globally
from starmart.plans.aggregates import as_long, order_rollup, over_all
from starmart.session import checkpoint_dir
from starmart.star import Star

PRODUCT_ATTRS = ["product_key", "product_id", "product_name", "category", "unit_cost"]


def product_revenue(star: Star) -> DataFrame:
    """One row per product with lines: attributes, exact revenue and units."""
    per = star.lines.groupBy("product_key").agg(
        F.sum("net_revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    return per.join(star._dim("product", star.dim_product.select(*PRODUCT_ATTRS)), "product_key")


def rank_descending(df: DataFrame, value: str, name: str, tiebreak: str) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly higher ``value``."""
    numbered = number_globally(
        df.select(F.col(tiebreak).alias("_row"), F.col(value).alias("_value")), [F.desc("_value"), "_row"], "_pos"
    )
    first = numbered.groupBy("_value").agg(F.min("_pos").cast(T.IntegerType()).alias(name))
    return df.join(first, F.col(value) == F.col("_value")).drop("_value")


def product_rank_all(star: Star) -> DataFrame:
    """Every product with lines, ranked by net revenue overall and within its category."""
    checkpoint_dir(star.dim_product.sparkSession)
    per = product_revenue(star).checkpoint()  # one row per product, ranked and joined again
    ranked = rank_descending(per, "revenue", "overall_rank", "product_key")
    in_cat = F.rank().over(Window.partitionBy("category").orderBy(F.desc("revenue")))
    return ranked.withColumn("rank_in_category", in_cat.cast(T.IntegerType())).orderBy(
        "overall_rank", "product_key"
    ).select(
        "product_key", "product_id", "product_name", "category",
        money_out("revenue").alias("net_revenue"), as_long("units").alias("units"),
        "overall_rank", "rank_in_category",
    )


def top_products_per_category(star: Star, k: int = 5) -> DataFrame:
    """Products ranked at most ``k`` within their category, ties at the cut included."""
    per = product_revenue(star)
    in_cat = F.rank().over(Window.partitionBy("category").orderBy(F.desc("revenue")))
    ranked = per.withColumn("rank_in_category", in_cat.cast(T.IntegerType()))
    return ranked.filter(F.col("rank_in_category") <= k).orderBy(
        "category", "rank_in_category", "product_key"
    ).select(
        "category", "rank_in_category", "product_key", "product_id", "product_name",
        money_out("revenue").alias("net_revenue"),
    )


def pareto_products(star: Star, threshold: float = 80.0) -> DataFrame:
    """Products making up the first ``threshold`` percent of net revenue, with cumulative share."""
    per = product_revenue(star)
    run = running_totals_globally(per, [F.desc("revenue"), "product_id"], {"cum": "revenue"},
                                  position="position")
    total = run.agg(F.sum("revenue")).scalar()
    before = (F.col("cum") - F.col("revenue")) * 100
    kept = run.filter(before < F.lit(Decimal(str(threshold))) * total)
    return kept.orderBy("position").select(
        "product_key", "product_id", "category", money_out("revenue").alias("net_revenue"),
        as_long("position").alias("position"), pct_out("cum", total, 3).alias("cum_share_pct"),
    )


def return_rate_by_category(star: Star) -> DataFrame:
    """Returned lines and revenue as shares of all lines per category."""
    lines = star.with_product(cols=["product_key", "category"])
    returned = F.col("is_returned") == 1
    agg = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(returned).alias("returned_lines"),
        F.sum(F.when(returned, F.col("net_revenue"))).alias("ret_rev"),
    )
    zero = F.lit(0).cast(T.DecimalType(28, 2))
    return agg.select(
        "category", as_long("total_lines").alias("total_lines"),
        as_long("returned_lines").alias("returned_lines"),
        pct_out("returned_lines", "total_lines", 1).alias("return_rate_pct"),
        money_out(F.coalesce("ret_rev", zero)).alias("returned_revenue"),
    )


def return_rate_by_region(star: Star) -> DataFrame:
    """Line return rate per (ship-to region, year)."""
    lines = star.with_date(star.with_location(cols=["location_key", "region"]),
                           cols=["date_key", "year"])
    agg = lines.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_returned") == 1).alias("returned_lines"),
    )
    return agg.orderBy("region", "year").select(
        "region", "year", as_long("total_lines").alias("total_lines"),
        as_long("returned_lines").alias("returned_lines"),
        pct_out("returned_lines", "total_lines", 1).alias("return_rate_pct"),
    )


def discount_band_summary(star: Star) -> DataFrame:
    """Lines, units, revenue, discount given and profit per discount level."""
    agg = star.lines.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("gross_revenue").alias("gross"),
        F.sum("net_revenue").alias("net"),
        F.sum("profit").alias("profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )
    return agg.orderBy("discount_pct").select(
        "discount_pct", as_long("lines").alias("lines"), as_long("units").alias("units"),
        money_out("gross").alias("gross_revenue"), money_out("net").alias("net_revenue"),
        money_out(F.col("gross") - F.col("net")).alias("discount_given"),
        money_out("profit").alias("profit"), as_long("loss_lines").alias("loss_lines"),
    )


def loss_making_products(star: Star) -> DataFrame:
    """Products whose total profit is negative, with loss lines and mean discount."""
    per = star.lines.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("profit").alias("profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        F.sum("discount_pct").alias("disc_sum"),
        F.count("discount_pct").alias("disc_n"),
    ).filter(F.col("profit") < 0)
    attrs = star._dim("product", star.dim_product.select(
        "product_key", "product_id", "product_name", "unit_cost"))
    return per.join(attrs, "product_key").select(
        "product_key", "product_id", "product_name", "unit_cost", as_long("lines").alias("lines"),
        money_out("profit").alias("profit"), as_long("loss_lines").alias("loss_lines"),
        ratio_out("disc_sum", "disc_n", 1, 100).alias("avg_discount_pct"),
    )


def unsold_products(star: Star) -> DataFrame:
    """Catalogue products that appear on no accepted fact line."""
    sold = star.lines.select("product_key").distinct()
    return star.dim_product.join(sold, "product_key", "left_anti").select(
        "product_key", "product_id", "product_name", "category", "unit_cost"
    )


def price_markup_outliers(fact_orders: DataFrame, products: DataFrame,
                          low: str = "1.15", high: str = "1.40") -> DataFrame:
    """Fact lines priced outside ``low``..``high`` times unit cost (bounds rounded to cents)."""
    costs = products.select("product_key", "unit_cost")
    joined = fact_orders.join(costs, "product_key")
    floor_price = F.round(F.col("unit_cost") * F.lit(Decimal(low)), 2)
    ceiling_price = F.round(F.col("unit_cost") * F.lit(Decimal(high)), 2)
    out = joined.filter((F.col("unit_price") < floor_price) | (F.col("unit_price") > ceiling_price))
    return out.select(
        "order_line_id", "order_id", "product_key", "unit_cost", "unit_price",
        ratio_out("unit_price", "unit_cost", 4).alias("markup"),
    )


def revenue_share_by_category(star: Star) -> DataFrame:
    """Each category's share of net revenue and its profit margin."""
    lines = star.with_product(cols=["product_key", "category"])
    agg = lines.groupBy("category").agg(
        F.sum("net_revenue").alias("net"), F.sum("profit").alias("profit")
    )
    return agg.withColumn("total", over_all("net")).orderBy(F.desc("net"), "category").select(
        "category", money_out("net").alias("net_revenue"),
        pct_out("net", "total", 2).alias("revenue_share_pct"),
        money_out("profit").alias("profit"),
        pct_out("profit", "net", 2).alias("margin_pct"),
    )


def region_revenue(star: Star) -> DataFrame:
    """Lines, orders, net revenue and profit per ship-to region; unmatched places as NULL."""
    lines = star.with_location(cols=["location_key", "region"], how="left")
    agg = order_rollup(lines, ["region"], {"net": "net_revenue", "profit": "profit"},
                       line_count="lines")
    return agg.orderBy("region").select(
        "region", as_long("lines").alias("lines"), as_long("orders").alias("orders"),
        money_out("net").alias("net_revenue"), money_out("profit").alias("profit"),
    )


def place_match_repair(star: Star) -> DataFrame:
    """Fact lines without a place, and the place that their ship-to text means apart from case and outer spaces.

    ``candidates`` counts such places; only a single one gives its
    ``location_key`` and ``region``. Needs a star derived from feeds, as stored
    fact lines don't keep the ship-to text.
    """
    if star.classified is None:
        raise ValueError("stored fact lines have no ship-to text")
    ship_to = ["ship_city", "ship_state", "ship_pincode"]
    lines = facts.with_line_ids(facts.accepted_lines(star.classified, ship_to), rows_bound=star.line_rows)
    folded = [F.lower(F.trim(c)) for c in ("city", "state")]
    places = star.dim_location.groupBy(folded[0].alias("_city"), folded[1].alias("_state"), F.col("pincode").alias("_pincode")).agg(
        F.count(F.lit(1)).alias("places"), F.min("location_key").alias("_key"), F.min("region").alias("_region")
    )
    places = F.broadcast(places) if star.small.get("location") else places
    found = lines.filter(F.col("location_key").isNull()).join(
        places,
        (F.lower(F.trim("ship_city")) == F.col("_city")) & (F.lower(F.trim("ship_state")) == F.col("_state"))
        & F.col("ship_pincode").eqNullSafe(F.col("_pincode")), "left",
    )
    single = F.col("places") == 1
    return found.select(
        "order_line_id", *ship_to, as_long(F.coalesce("places", F.lit(0))).alias("candidates"),
        F.when(single, F.col("_key")).alias("location_key"), F.when(single, F.col("_region")).alias("region"),
    )


def city_rank_in_region(star: Star) -> DataFrame:
    """Ship-to places ranked by net revenue within their region."""
    per = order_rollup(star.lines.filter(F.col("location_key").isNotNull()), ["location_key"],
                       {"net": "net_revenue"})
    places = star._dim("location", star.dim_location.select("location_key", "city", "state",
                                                             "region"))
    joined = per.join(places, "location_key")
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("net")))
    return joined.select(
        "location_key", "city", "state", "region", money_out("net").alias("net_revenue"),
        as_long("orders").alias("orders"), rank.cast(T.IntegerType()).alias("rank_in_region"),
    ).orderBy("region", "rank_in_region", "location_key")


def region_category_subtotals(star: Star) -> DataFrame:
    """Net revenue by region and category with region subtotals and a grand total."""
    lines = star.with_product(star.with_location(cols=["location_key", "region"]),
                              cols=["product_key", "category"])
    per_order = lines.groupBy("order_id", "region", "category").agg(F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net"))
    # An order counts once in each cell, region and grand total, on its first row there.
    order = Window.partitionBy("order_id").orderBy("region", "category")
    within_region = Window.partitionBy("order_id", "region").orderBy("category")
    first = {"orders": F.lit(True), "region_orders": F.row_number().over(within_region) == 1, "all_orders": F.row_number().over(order) == 1}
    marked = per_order.withColumns({name: F.when(F.col("order_id").isNotNull() & is_first, 1).otherwise(0) for name, is_first in first.items()})
    cells = marked.groupBy("region", "category").agg(*(F.sum(name).alias(name) for name in ("lines", "net", *first)))
    gid = F.grouping_id()
    agg = cells.rollup("region", "category").agg(
        gid.alias("gid"), F.sum("lines").alias("lines"), F.sum("net").alias("net"),
        F.when(gid == 0, F.sum("orders")).when(gid == 1, F.sum("region_orders")).otherwise(F.sum("all_orders")).alias("orders"),
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "region").otherwise("total")
    return agg.orderBy("gid", "region", "category").select(
        level.alias("level"), "region", "category", as_long("lines").alias("lines"),
        as_long("orders").alias("orders"), money_out("net").alias("net_revenue"),
    )


def revenue_change_drivers(star: Star) -> DataFrame:
    """Why each category's revenue differs from the year before, in exact amounts that add up to the change.

    Products sold in one of the two years only are new or dropped. For the
    others, volume is the change in units at the earlier gross revenue per
    unit, rounded to cents; discount is what less discounting added; price is
    the rest.
    """
    total, whole = T.DecimalType(28, 2), T.DecimalType(36, 0)
    sold = star.with_date(star.with_product(cols=["product_key", "category"]), ["date_key", "year"])
    yearly = sold.groupBy("product_key", "category", "year").agg(
        F.sum("net_revenue").alias("net"), F.sum("gross_revenue").alias("gross"), F.sum("quantity").alias("units")
    )
    # Each year's sums stand once for the year itself and once as what the next year is compared with.
    sums = F.struct("net", "gross", "units")
    now = yearly.select("product_key", "category", "year", sums.alias("now"))
    before = yearly.select("product_key", "category", (F.col("year") + 1).alias("year"), sums.alias("before"))
    pairs = now.unionByName(before, allowMissingColumns=True).groupBy("product_key", "category", "year").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    years = F.col("year").between(star.calendar[0].year + 1, star.calendar[1].year)
    grown = (F.col("before.gross") * 100).cast(whole) * (F.col("now.units") - F.col("before.units"))
    units = F.abs("before.units")
    # Whole cents, halves away from zero; the division is one of whole numbers, so nothing is rounded twice.
    cents = F.call_function("div", F.abs(grown).cast(whole) * 2 + units, units * 2) * F.signum(grown).cast("int") * F.signum("before.units").cast("int")
    volume = F.when(F.col("before.units") != 0, cents.cast(whole) / 100).otherwise(F.lit(0)).cast(total)
    discount = (F.col("before.gross") - F.col("before.net")) - (F.col("now.gross") - F.col("now.net"))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    effects = pairs.where(years).select(
        "year", "category", F.col("before.net").alias("prev_revenue"), F.col("now.net").alias("revenue"),
        F.when(F.col("before").isNull(), F.col("now.net")).alias("new_products"),
        F.when(F.col("now").isNull(), -F.col("before.net")).alias("dropped_products"),
        F.when(both, volume).alias("volume"),
        F.when(both, F.col("now.net") - F.col("before.net") - volume - discount).alias("price"),
        F.when(both, discount).alias("discount"),
    )
    amounts = effects.columns[2:]
    return effects.groupBy("year", "category").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(total).alias(c) for c in amounts])
