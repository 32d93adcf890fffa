"""How persons come back: repeat purchases over time and distinct buyers of any period.

``purchases`` are cleaned orders with a purchase time, paired with their buyer
rows: ``customer_unique_id``, ``customer_state``, ``order_id`` and
``order_purchase_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sinks import files

PERSON, BOUGHT = "customer_unique_id", "order_purchase_timestamp"
#: Distinct buyers are estimated with a standard error of 0.8%, from at most 16 KB a month.
SKETCH_BITS = 14


def purchases(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with a purchase time and every matching buyer row."""
    bought = clean.where(F.col(BOUGHT).isNotNull()).select("order_id", "customer_id", BOUGHT)
    return bought.join(customers.select("customer_id", PERSON, "customer_state"), "customer_id").where(F.col(PERSON).isNotNull())


def repeat_purchase_survival(bought: DataFrame) -> DataFrame:
    """Chance of having ordered again after so many days, per state (Kaplan-Meier estimate).

    A person belongs to the state of the first purchase. Persons with one order
    count as open until the last purchase date of all, so that recent buyers do
    not look disloyal. Only the first two orders of a person leave a task, so a
    very busy person is no burden. Returns ``customer_state``, ``days``,
    ``at_risk``, ``bought_again`` and ``chance``.
    """
    bought = files.materialize(bought, "purchases")
    state = F.struct(BOUGHT, F.col("customer_state").isNull().alias("unknown"), "customer_state")
    home = bought.groupBy(PERSON).agg(F.min(state).alias("home"))
    nth = F.row_number().over(Window.partitionBy(PERSON).orderBy(BOUGHT, "order_id"))
    two = bought.select(PERSON, "order_id", BOUGHT).distinct().withColumn("nth", nth).where("nth <= 2")
    day = F.to_date(BOUGHT)
    persons = two.groupBy(PERSON).agg(F.min(day).alias("first"), F.max(F.when(F.col("nth") == 2, day)).alias("second")).join(home, PERSON)
    end = F.lit(bought.agg(F.max(day)).first()[0]).cast("date")
    waited = persons.groupBy("home.customer_state", F.datediff(F.coalesce("second", end), "first").alias("days")).agg(
        F.count("*").alias("persons"), F.count("second").alias("bought_again"))
    by_state = Window.partitionBy("customer_state")
    at_risk = waited.withColumn("at_risk", F.sum("persons").over(by_state.orderBy(F.desc("days")))).where("bought_again > 0")
    stayed = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(by_state.orderBy("days"))
    return at_risk.select("customer_state", "days", "at_risk", "bought_again", (1 - stayed).alias("chance"))


def store_monthly_buyers(bought: DataFrame, path: str) -> None:
    """Store a small summary of the distinct buyers of each month in ``bought``; other stored months stay as they are."""
    summaries = bought.groupBy(F.date_format(BOUGHT, "yyyy-MM").alias("month")).agg(F.hll_sketch_agg(PERSON, SKETCH_BITS).alias("buyers"))
    files.write_partitioned(summaries, path, ("month",), dynamic=True)


def distinct_buyers(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buyers (``buyers_approx``) of every range of stored months, ``first_month`` to ``last_month``.

    Reads only the stored summaries. Each range adds one month to a shorter one.
    """
    months = spark.read.schema("buyers binary, month string").parquet(path)
    earlier = F.collect_set("month").over(Window.orderBy("month"))
    ranges = months.select("*", earlier.alias("earlier")).select("month", "buyers", F.explode("earlier").alias("first_month"))
    growing = Window.partitionBy("first_month").orderBy("month")
    return ranges.select("first_month", F.col("month").alias("last_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("buyers").over(growing)).cast("double").alias("buyers_approx"))
