"""Per-product change history. Load data is only ever shuffled by pid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from hemline.functions.measures import comparable, discount_ratio
from hemline.functions.text import norm_key
from hemline.lake import Lake
from hemline.plans.loads import build_load_calendar, product_history_window
from hemline.sources.sinks import replace_table

# Maps each field tracked by the change feed to its bronze source column.
_TRACKED_COLUMNS = {
    "price": "selling_price_num",
    "out_of_stock": "out_of_stock_bool",
    "seller": "seller",
}


def change_feed(loads: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive loads.

    Each row is compared with the previous load to detect additions and changes, and with the
    next load to detect removals.
    """
    history_window = product_history_window()
    state = struct(
        *(col(column).alias(name) for name, column in _TRACKED_COLUMNS.items())
    )
    snapshots = (
        loads.where("pid IS NOT NULL")
        .select("pid", "ingestion_date", state.alias("state"))
        .withColumns(
            {
                "last_state": lag("state").over(history_window),
                "last_seen": lag("ingestion_date").over(history_window),
                "next_seen": lead("ingestion_date").over(history_window),
            }
        )
        .join(build_load_calendar(loads), "ingestion_date")
    )
    events = array(
        when(
            expr(
                "previous_date IS NOT NULL AND last_seen IS DISTINCT FROM previous_date"
            ),
            _build_change_event(
                "added", "previous_date", "ingestion_date", new="state"
            ),
        ),
        when(
            expr("last_seen = previous_date AND last_state <> state"),
            _build_change_event(
                "changed",
                "previous_date",
                "ingestion_date",
                old="last_state",
                new="state",
            ),
        ),
        when(
            expr("next_date IS NOT NULL AND next_seen IS DISTINCT FROM next_date"),
            _build_change_event("removed", "ingestion_date", "next_date", old="state"),
        ),
    )
    changes = snapshots.select("pid", inline(events)).where("change_type IS NOT NULL")
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in _TRACKED_COLUMNS
        for side in ("old", "new")
    )
    return changes.selectExpr(
        "ingestion_date", "pid", "previous_date", "change_type", *value_exprs
    )


def _build_change_event(
    change_type: str,
    previous_date_col: str,
    event_date_col: str,
    old: str = "NULL",
    new: str = "NULL",
) -> Column:
    return struct(
        col(event_date_col).alias("ingestion_date"),
        col(previous_date_col).alias("previous_date"),
        lit(change_type).alias("change_type"),
        expr(old).alias("old"),
        expr(new).alias("new"),
    )


def _runs(loads: DataFrame, *columns: str) -> DataFrame:
    """Collapse each product's consecutive rows with equal ``columns`` into runs (gaps and islands).

    Each run has a ``first_date``, ``last_date`` and ``load_count``, plus the ``next_date`` on which
    the following run starts.
    """
    history_window = product_history_window()
    product_window = Window.partitionBy("pid")
    values = struct(*columns)
    run_starts = (
        loads.where("pid IS NOT NULL")
        .select(
            "pid",
            "ingestion_date",
            *columns,
            values.eqNullSafe(lag(values).over(history_window)).alias("continues"),
            row_number().over(history_window).alias("position"),
            lag("ingestion_date").over(history_window).alias("date_before"),
            (count("*").over(product_window) + 1).alias("end_position"),
            F.max("ingestion_date").over(product_window).alias("end_date"),
        )
        .where("NOT continues")
    )
    next_position = coalesce(lead("position").over(history_window), "end_position")
    return run_starts.select(
        "pid",
        *columns,
        row_number().over(history_window).alias("run"),
        col("ingestion_date").alias("first_date"),
        coalesce(lead("date_before").over(history_window), "end_date").alias(
            "last_date"
        ),
        lead("ingestion_date").over(history_window).alias("next_date"),
        (next_position - col("position")).alias("load_count"),
    )


def price_versions(loads: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 price versions per product, each valid until the next starts."""
    return _runs(loads, "actual_price_num", "selling_price_num").selectExpr(
        "pid",
        "run AS version",
        "actual_price_num",
        "selling_price_num",
        "first_date AS valid_from",
        "next_date AS valid_to",
        "next_date IS NULL AS is_current",
        "load_count",
    )


def build_price_history(lake: Lake) -> DataFrame:
    """Overwrite ``silver/price_history`` with the :func:`price_versions` of all bronze loads."""
    return replace_table(
        price_versions(lake.read_bronze()), lake.path("silver", "price_history")
    )


def stock_outs(loads: DataFrame) -> DataFrame:
    """Return each product's out-of-stock periods, ignoring rows with a null stock flag."""
    runs = _runs(loads.where("out_of_stock_bool IS NOT NULL"), "out_of_stock_bool")
    return runs.where("out_of_stock_bool").selectExpr(
        "pid",
        "first_date",
        "last_date",
        "load_count",
        "next_date AS restock_date",
        "datediff(next_date, first_date) AS days_to_restock",
    )


def lifecycles(loads: DataFrame) -> DataFrame:
    """Summarize each product's date range and its load, seller, price change and stock-out counts.

    Each price is compared with the last non-null price; a null price does not count as a change.
    Three aggregates are joined on pid, which needs no shuffle if the input is bucketed by pid.
    """
    listing_stats = loads.groupBy("pid").agg(
        F.min("ingestion_date").alias("first_ingestion"),
        F.max("ingestion_date").alias("last_ingestion"),
        count("*").alias("load_count"),
        count_distinct(norm_key("seller")).alias("seller_count"),
    )
    preceding_window = product_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    list_price_changed, selling_price_changed = (
        col(price_col) != last(price_col, ignorenulls=True).over(preceding_window)
        for price_col in ("actual_price_num", "selling_price_num")
    )
    change_flags = loads.select(
        "pid", (list_price_changed | selling_price_changed).alias("moved")
    )
    change_counts = change_flags.groupBy("pid").agg(
        count_if("moved").alias("price_changes")
    )
    stock_out_counts = (
        stock_outs(loads).groupBy("pid").agg(count("*").alias("stock_outs"))
    )
    joined = (
        listing_stats.hint("merge")
        .join(change_counts, "pid")
        .join(stock_out_counts.hint("merge"), "pid", "left")
    )
    return joined.fillna({"stock_outs": 0})


def inflated_discounts(
    loads: DataFrame, min_gain: float = 0.05, max_jump: float = 5.0
) -> DataFrame:
    """Find loads where a product's discount increased but its selling price did not decrease.

    The discount ratio must have risen by at least ``min_gain`` since the product was last priced.
    A list price above ``max_jump`` times its previous value is treated as a parsing error.
    """
    priced_listings = loads.where(
        "pid IS NOT NULL AND actual_price_num > 0 AND selling_price_num > 0"
    )
    current_values = {
        "list_price": col("actual_price_num"),
        "price": col("selling_price_num"),
        "discount_ratio": discount_ratio(),
    }
    columns = []
    for name, value in current_values.items():
        previous_value = lag(value).over(product_history_window())
        columns += [previous_value.alias(f"old_{name}"), value.alias(f"new_{name}")]
    discount_gain = expr("new_discount_ratio - greatest(old_discount_ratio, 0)")
    return (
        priced_listings.select("pid", "ingestion_date", "seller", *columns)
        .where("new_price >= old_price")
        .where(col("new_list_price") <= max_jump * col("old_list_price"))
        .where(comparable(discount_gain) >= min_gain)
    )
