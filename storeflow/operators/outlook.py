"""What is open, what buyers complain about, what will be sold, and what may arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import as_exact
from storeflow.operators.etl import RETURN_STATUSES, main_sellers
from storeflow.operators.joins import heavy_hitters, left_join_split_hot

STAGES = ("placed", "approved", "shipped")
#: A review with this score or less is a complaint.
COMPLAINT_SCORE = 2
#: Weeks that a forecast may average over.
SPANS = (4, 8, 16)
#: Weeks that are forecast at once.
AHEAD = 4


def open_orders_per_day(purchases: DataFrame) -> DataFrame:
    """Open and overdue orders at the end of each day, by stage; three rows a day, also where none is open.

    An order only leaves marks on the days on which it enters or leaves a stage
    or becomes overdue. Their running totals over the calendar are the figures, so the work doesn't grow with how long orders stay open.
    """
    status, delivered = F.col("order_status"), F.to_date("order_delivered_customer_date")
    counted = purchases.where("order_purchase_timestamp is not null").where(~F.coalesce(status.isin(*RETURN_STATUSES), F.lit(False)))
    counted = counted.where(~F.coalesce(status == "delivered", F.lit(False)) | delivered.isNotNull())
    never = F.lit(dt.date(9999, 1, 1))
    days = counted.select(
        F.to_date("order_purchase_timestamp").alias("bought"),
        F.coalesce(F.to_date("order_approved_at"), never).alias("approved"),
        F.coalesce(F.to_date("order_delivered_carrier_date"), never).alias("shipped"),
        F.coalesce(delivered, never).alias("delivered"),
        F.date_add(F.coalesce(F.to_date("order_estimated_delivery_date"), F.lit(dt.date(9998, 1, 1))), 1).alias("overdue"),
    )

    def marks(stage: str, start: Column, end: Column) -> Column:
        def mark(day: Column, orders: int, overdue: int) -> Column:
            return F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(orders).alias("orders"), F.lit(overdue).alias("overdue"))

        late = F.greatest(start, F.col("overdue"))
        found = F.when(start < end, F.array(mark(start, 1, 0), mark(end, -1, 0))).otherwise(F.array())
        return F.concat(found, F.when(late < end, F.array(mark(late, 0, 1), mark(end, 0, -1))).otherwise(F.array()))

    bought, approved, shipped, end = (F.col(c) for c in ("bought", "approved", "shipped", "delivered"))
    every = F.concat(
        marks("placed", bought, F.least(approved, shipped, end)),
        marks("approved", F.greatest(bought, approved), F.least(shipped, end)),
        marks("shipped", F.greatest(bought, shipped), end),
    )
    changes = days.select(F.inline(every)).groupBy("day", "stage").agg(F.sum("orders").alias("orders"), F.sum("overdue").alias("overdue"))
    calendar = days.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = calendar.select("day", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("day")  # a row per day
    totals = calendar.join(changes, ["day", "stage"], "left")
    return totals.select("day", "stage", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("orders", "overdue")))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """How much more often complaints contain a word than other reviews do, for every word in a complaint.

    A word is a run of letters of any script, in lower case; a review contains it once or not at all. Repeated reviews count once.
    """
    told = reviews.where("review_score is not null and review_comment_message is not null").dropDuplicates(["review_id", "order_id"])
    runs = F.filter(F.split("review_comment_message", r"[^\p{L}]+"), lambda w: w != "")
    words = F.array_distinct(F.transform(runs, F.lower))
    told = told.select((F.col("review_score") <= COMPLAINT_SCORE).alias("bad"), words.alias("words"))
    # Every review also contains the empty word, whose counts are those of all reviews.
    rows = told.select("bad", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = rows.groupBy("word").agg(F.count_if("bad").alias("complaints"), F.count_if(~F.col("bad")).alias("others"))
    total = counts.where("word = ''").select(F.col("complaints").alias("C"), F.col("others").alias("O"), F.lit(True).alias("all"))
    found = counts.where("word <> '' and complaints > 0").withColumn("all", F.lit(True)).join(F.broadcast(total), "all")

    def odds(n: str, of: str) -> Column:
        return F.ln((F.col(n) + 0.5) / (F.col(of) - F.col(n) + 0.5))

    return found.select("word", "complaints", "others", (odds("complaints", "C") - odds("others", "O")).alias("log_odds"))


def demand_forecast(fact: DataFrame) -> DataFrame:
    """Weekly demand per category: a forecast for the last four whole weeks, with what was sold, and for the four weeks after.

    A forecast is the mean of the weeks just before. How many of them is decided by what would have
    been best, over all categories, in the four weeks before. Later rows have no part in either.
    """
    monday = F.to_date(F.date_trunc("week", "order_date"))
    weekly = fact.where("order_date is not null").groupBy("category", monday.alias("week")).agg(F.sum(as_exact("qty")).cast("double").alias("qty"), F.max("order_date").alias("latest"))
    # From here on there is a row per category and week, or fewer.
    last = F.date_sub(F.to_date(F.date_trunc("week", F.max("latest").over(Window.partitionBy()))), 7)
    weekly = weekly.withColumn("last", last).withColumn("ago", (F.date_diff("last", "week") / 7).cast("int"))
    series = weekly.groupBy("category", "last").agg(F.map_from_entries(F.collect_list(F.struct("ago", "qty"))).alias("sold"))

    def sold(ago: int) -> Column:
        return F.coalesce(F.try_element_at("sold", F.lit(ago)), F.lit(0.0))

    def mean(span: int, since: int) -> Column:
        return sum((sold(ago) for ago in range(since, since + span)), F.lit(0.0)) / span

    def forecast(since: int) -> Column:
        """From the weeks ``since`` ago and earlier."""

        def missed(span: int) -> Column:
            error = sum((F.abs(sold(ago) - mean(span, since + AHEAD)) for ago in range(since, since + AHEAD)), F.lit(0.0))
            return F.sum(error).over(Window.partitionBy())

        return F.array_min(F.array(*(F.struct(missed(s).alias("error"), F.lit(s).alias("span"), mean(s, since).alias("mean")) for s in SPANS)))["mean"]

    series = series.withColumns({"known": forecast(AHEAD), "coming": forecast(0)})
    weeks = [F.struct(F.lit(-ago).alias("after"), F.col("known").alias("forecast"), sold(ago).alias("actual")) for ago in reversed(range(AHEAD))]
    weeks += [F.struct(F.lit(k + 1).alias("after"), F.col("coming").alias("forecast"), F.lit(None).cast("double").alias("actual")) for k in range(AHEAD)]
    rows = series.select("category", "last", F.inline(F.array(*weeks)))
    return rows.select("category", F.expr("date_add(last, 7 * after)").alias("week_start"), "forecast", "actual")


def late_delivery_risk(purchases: DataFrame, customers: DataFrame, order_lines: DataFrame, sellers: DataFrame, since: dt.date) -> DataFrame:
    """The probability that an order arrives after its estimated day, for purchases from the day ``since`` on.

    A logistic regression learns it from orders delivered before that day. It sees only what is known at purchase: the days
    until the estimated delivery and whether the goods leave the buyer's state.
    """
    people = customers.groupBy("customer_id").agg(F.min("customer_state").alias("_to"))
    states = sellers.groupBy(F.col("seller_id").alias("warehouse_id")).agg(F.min("seller_state").alias("_from"))
    hot = heavy_hitters(order_lines.select(F.col("seller_id").alias("warehouse_id")), "warehouse_id")
    rows = purchases.where("order_purchase_timestamp is not null").join(main_sellers(order_lines), "order_id", "left").join(people, "customer_id", "left")
    rows = rows.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date", "_to", "warehouse_id")
    rows = left_join_split_hot(rows, states, "warehouse_id", hot, spread_by=["order_id"])
    promised, day = F.to_date("order_estimated_delivery_date"), F.lit(since)
    rows = rows.select(
        "order_id",
        (F.to_date("order_purchase_timestamp") >= day).alias("scored"),
        (F.to_date("order_delivered_customer_date") < day).alias("known"),
        (F.to_date("order_delivered_customer_date") > promised).cast("double").alias("late"),
        F.coalesce(F.date_diff(promised, "order_purchase_timestamp"), F.lit(0)).cast("double").alias("days"),
        F.coalesce(F.col("_from") != F.col("_to"), F.lit(True)).cast("double").alias("far"),
    )
    rows = VectorAssembler(inputCols=["days", "far"], outputCol="features").transform(rows)
    lessons = rows.where("known and late is not null").select("features", "late").checkpoint()
    rates = lessons.agg(F.avg("late"), F.count_distinct("late")).first()
    scored = rows.where("scored")
    if rates[1] < 2:  # nothing to tell apart
        return scored.select("order_id", F.lit(float(rates[0] or 0)).alias("late_risk"))
    model = LogisticRegression(labelCol="late", regParam=1e-4).fit(lessons)
    return model.transform(scored).select("order_id", vector_to_array("probability")[1].alias("late_risk"))
