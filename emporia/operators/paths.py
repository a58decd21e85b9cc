"""How customers move: between web events, from marketing touches to orders, and up the segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.labels import CUSTOMER_SEGMENTS, channel_type, customer_segment


def clickstream_path_transitions(events: DataFrame) -> DataFrame:
    """Which event follows which within a web session, in how many sessions and after how long.

    '(start)' leads to a session's first event and its last one to '(end)'. Events at the same
    time follow each other by id, then type; versions of an event that differ elsewhere count once."""
    steps = (events.where("session_id IS NOT NULL AND event_at IS NOT NULL")
             .select("session_id", "event_id", "event_at", "event_type").distinct())
    session = Window.partitionBy("session_id").orderBy("event_at", "event_id", "event_type")
    step = F.struct(F.coalesce("event_type", F.lit("(unknown)")).alias("name"), F.unix_micros("event_at").alias("at"))
    steps = steps.select("session_id", step.alias("now"), F.lag(step).over(session).alias("last"),
                         F.lead(step).over(session).isNull().alias("final"))
    seconds = (F.col("now.at") - F.col("last.at")) / 1e6
    moves = steps.select("session_id", F.explode(F.array_compact(F.array(
        F.struct(F.coalesce("last.name", F.lit("(start)")).alias("from_event"), F.col("now.name").alias("to_event"),
                 seconds.alias("seconds")),
        F.when(F.col("final"), F.struct(F.col("now.name").alias("from_event"), F.lit("(end)").alias("to_event"),
                                        F.lit(None).cast("double").alias("seconds")))))).alias("move"))
    per_session = moves.groupBy("session_id", "move.from_event", "move.to_event").agg(
        F.count("*").alias("n"), F.sum("move.seconds").alias("seconds"))
    return per_session.groupBy("from_event", "to_event").agg(
        F.sum("n").alias("transitions"), F.count("*").alias("sessions"),
        (F.sum("seconds") / F.sum("n")).alias("mean_seconds"))


def product_purchase_funnel(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Per product, the sessions that view it, then put it into the cart, then check out with it still in there.

    Each step must follow the one before within ``minutes``; events at the same time are in order. All
    events that can decide about a cart addition lie in its own stretch of ``minutes`` or one next to it,
    so they are also sent there, and even an endless session is looked at stretch by stretch."""
    width = minutes * 60_000_000
    stretch = F.floor(F.col("at") / width)
    kind = F.col("event_type")
    steps = events.where("session_id IS NOT NULL AND event_at IS NOT NULL").where(
        (kind == "checkout") | (F.col("product_id").isNotNull() & kind.isin("page_view", "add_to_cart", "remove_from_cart")))
    steps = steps.select("session_id", F.when(kind != "checkout", F.col("product_id")).alias("product_id"),
                         F.unix_micros("event_at").alias("at"), "event_type")
    steps = steps.withColumn("stretch", F.explode(
        F.when(kind == "add_to_cart", F.array(stretch)).when(kind == "page_view", F.array(stretch, stretch + 1))
        .otherwise(F.array(stretch - 1, stretch))))
    session = Window.partitionBy("session_id", "stretch")
    product = Window.partitionBy("session_id", "stretch", "product_id")
    # Running backwards in time, the smallest time so far is that of the next event.
    steps = (steps.withColumn("paid", F.min(F.when(kind == "checkout", F.col("at"))).over(session.orderBy(F.desc("at"))))
             .withColumn("removed", F.min(F.when(kind == "remove_from_cart", F.col("at"))).over(product.orderBy(F.desc("at"))))
             .withColumn("viewed", F.max(F.when(kind == "page_view", F.col("at"))).over(product.orderBy("at"))))
    carted = (kind == "add_to_cart") & (F.col("at") - F.col("viewed") <= width)
    bought = carted & (F.col("paid") - F.col("at") <= width) & (F.col("removed").isNull() | (F.col("removed") > F.col("paid")))
    per_session = steps.where("product_id IS NOT NULL").groupBy("session_id", "product_id").agg(
        F.max(kind == "page_view").alias("viewed"), F.max(F.coalesce(carted, F.lit(False))).alias("carted"),
        F.max(F.coalesce(bought, F.lit(False))).alias("bought"))
    counts = per_session.where("viewed").groupBy("product_id").agg(
        F.count("*").alias("viewed_sessions"), F.count_if("carted").alias("carted_sessions"),
        F.count_if("bought").alias("checkout_sessions"))
    return counts.select("*", (F.col("carted_sessions") / F.col("viewed_sessions")).alias("cart_rate"),
                         (F.col("checkout_sessions") / F.col("viewed_sessions")).alias("checkout_rate"))


def multi_touch_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue per traffic source, each order shared equally by all earlier sessions of its customer.

    Orders without such a session are credited to a NULL source. Orders never meet single
    sessions: running counts per customer, source and day say how many came before, so an
    account with very many orders and sessions costs no more than their sum."""
    touches = sessions.where("customer_id IS NOT NULL AND traffic_source IS NOT NULL AND session_started_at IS NOT NULL").select(
        "customer_id", F.col("traffic_source").alias("source"), F.col("session_started_at").alias("at"))
    moments = orders.groupBy("customer_id", F.col("ordered_at").alias("at")).agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("amount_after_discount_usd", F.lit(0))).cast("double").alias("revenue"))
    # One row per order moment and source of its customer; touches have no orders.
    lanes = moments.where("at IS NOT NULL").join(touches.select("customer_id", "source").distinct(), "customer_id")
    rows = lanes.withColumn("touch", F.lit(0)).unionByName(
        touches.groupBy("customer_id", "source", "at").agg(F.count("*").alias("touch")), allowMissingColumns=True
    ).withColumn("day", F.to_date("at"))
    lane = ["customer_id", "source"]
    earlier_days = Window.partitionBy(*lane).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*lane, "day").agg(F.sum("touch").alias("touches")).select(
        *lane, "day", F.coalesce(F.sum("touches").over(earlier_days), F.lit(0)).alias("before"))
    # At equal times orders (no touch) come first: a touch must lie strictly before the order.
    same_day = Window.partitionBy(*lane, "day").orderBy("at", "touch")
    seen = (rows.withColumn("today", F.sum("touch").over(same_day)).where("orders IS NOT NULL")
            .join(days, [*lane, "day"]).withColumn("seen", F.col("today") + F.col("before")).where("seen > 0"))
    share = F.col("seen") / F.sum("seen").over(Window.partitionBy("customer_id", "at"))
    credited = seen.select("source", "customer_id", "at", "orders", "revenue", share.alias("share"))
    touched = credited.select("customer_id", "at").distinct()
    rest = moments.join(touched, ["customer_id", "at"], "left_anti").select(
        F.lit(None).cast("string").alias("source"), "orders", "revenue", F.lit(1.0).alias("share"))
    return credited.select(rest.columns).unionByName(rest).groupBy(F.col("source").alias("traffic_source")).agg(
        F.when(F.col("source").isNull(), "Unattributed").otherwise(channel_type("source")).alias("channel_type"),
        F.sum("orders").alias("touched_orders"), F.sum(F.col("orders") * F.col("share")).alias("order_credit"),
        F.sum(F.col("revenue") * F.col("share")).alias("revenue_credit_usd"))


def segment_migration_monthly(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per month, by their frequency segment at its start and at its end.

    Only customers who order in a month are looked at one by one; those who stay follow from
    the size of each segment."""
    known = customers.where("customer_id IS NOT NULL").select("customer_id").distinct()
    first_seen = (orders.where("ordered_at IS NOT NULL").groupBy("customer_id", "order_id").agg(F.min("ordered_at").alias("at"))
                  .join(known, "customer_id", "left_semi"))
    monthly = first_seen.groupBy("customer_id", F.date_format("at", "yyyy-MM").alias("month")).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = (monthly.select("month", customer_segment(so_far - F.col("n")).alias("from_segment"),
                            customer_segment(so_far).alias("to_segment"))
             .groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers")))
    # From here on there are only a few rows a month.
    segments = F.explode(F.array(*map(F.lit, CUSTOMER_SEGMENTS))).alias("segment")
    flow = moves.select("month", F.explode(F.array(
        F.struct(F.col("from_segment").alias("segment"), (-F.col("customers")).alias("change"), F.col("customers").alias("active")),
        F.struct(F.col("to_segment").alias("segment"), F.col("customers").alias("change"), F.lit(0).cast("bigint").alias("active"))
    )).alias("f")).select("month", "f.*")
    flow = flow.unionByName(moves.select("month").distinct().select("month", segments), allowMissingColumns=True)
    flow = flow.groupBy("month", "segment").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("change", "active")])
    earlier = Window.partitionBy("segment").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    at_first = F.when(F.col("segment") == CUSTOMER_SEGMENTS[-1], known.agg(F.count("*")).scalar()).otherwise(0)
    size = at_first + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    still = flow.select("month", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"),
                        (size - F.col("active")).alias("customers"))
    return (moves.unionByName(still).groupBy("month", "from_segment", "to_segment")
            .agg(F.sum("customers").alias("customers")).where("customers > 0"))
