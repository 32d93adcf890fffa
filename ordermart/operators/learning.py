"""Models trained with Spark MLlib: delivery-zone clustering, a comment
sentiment classifier learned from star ratings, and the risk and promise of deliveries."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import text as textfn
from ordermart.session import work_dir
from ordermart.sinks.files import materialize


def delivery_zones(points: DataFrame, key: str, k: int = 8, seed: int = 7,
                   max_iter: int = 1000) -> DataFrame:
    """k-means zones of (latitude, longitude) points, run to a fixed point.

    MLlib's k-means (k-means|| start, distributed Lloyd steps) runs with zero
    tolerance until assignments stop changing; each zone centre reported is
    the exact mean of its points, so every point lies in the zone of its
    nearest centre and every centre is the mean of its zone.
    """
    pts = points.select(key, "latitude", "longitude")
    n = pts.count()
    if n < 2:  # k-means wants two zones at least
        return pts.select(key, F.lit(0).alias("zone"), F.col("latitude").alias("center_lat"), F.col("longitude").alias("center_lng"))
    k = min(k, n)
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="zone").fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the zones still changed after {max_iter} iterations")
    zoned = model.transform(features).select(key, "latitude", "longitude", F.col("zone").cast("int"))
    centers = zoned.groupBy("zone").agg(F.avg("latitude").alias("center_lat"),
                                        F.avg("longitude").alias("center_lng"))
    return zoned.join(F.broadcast(centers), "zone").select(key, "zone", "center_lat", "center_lng")


def train_sentiment_classifier(train: DataFrame, text_col: str, label_col: str,
                               num_features: int = 1 << 14, max_iter: int = 10):
    """Logistic regression over hashed word and word-pair presence features.

    Tokens are lower-cased runs of Unicode letters; unigrams and bigrams are
    hashed into fixed-size binary vectors, so the model size does not grow
    with the vocabulary. Training is a few distributed gradient passes
    (L-BFGS) over the training rows.
    """
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"\p{L}+", gaps=False,
                            toLowercase=True)
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    tf1 = HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=num_features, binary=True)
    tf2 = HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=num_features, binary=True)
    assemble = VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=label_col, maxIter=max_iter, regParam=0.01)
    return _fit(Pipeline(stages=[tokens, bigrams, tf1, tf2, assemble, lr]), train, "sentiment_model")


def _fit(pipeline: Pipeline, train: DataFrame, name: str) -> PipelineModel:
    """Fit a pipeline, and store the model in the shared folder and load it back.

    A fitted logistic model keeps its training summary, which holds the session;
    once the session has gathered metrics with Observation it cannot be
    serialized into tasks. The stored copy has only what prediction needs.
    """
    path = work_dir(train.sparkSession, name)
    pipeline.fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


def review_sentiment_model(reviews: DataFrame, test_suffixes: str = "0123") -> DataFrame:
    """Learn positive (4-5 stars) versus negative (1-2 stars) from usable comments
    and label held-out reviews (review ids ending in one of ``test_suffixes``)."""
    comment = "review_comment_message"
    rows = (reviews.where(textfn.is_usable(comment))
            .where(F.col("review_score").isNotNull() & (F.col("review_score") != 3))
            .distinct()
            .withColumn("label", F.when(F.col("review_score") >= 4, "positive").otherwise("negative"))
            .withColumn("_y", (F.col("review_score") >= 4).cast("double")))
    is_test = F.substring(F.col("review_id"), -1, 1).isin(list(test_suffixes))
    train, test = rows.where(~is_test), rows.where(is_test)
    lowest, highest = train.agg(F.min("_y"), F.max("_y")).first()
    if lowest == highest:  # nothing to tell apart: every comment gets the only label known, if any
        only = 0.5 if highest is None else highest
        return test.select("review_id", "order_id", "label", F.lit("positive" if only >= 0.5 else "negative").alias("predicted"),
                           F.lit(only).alias("probability"))
    model = train_sentiment_classifier(train, comment, "_y")
    scored = model.transform(test)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("review_id", "order_id", "label",
                         F.when(p >= 0.5, "positive").otherwise("negative").alias("predicted"),
                         p.alias("probability"))


def with_purchase_features(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Cleaned orders with what is known at their purchase: ``traits`` (buyer and seller states), ``lines``, ``price``, ``freight``.

    Orders without buyer or lines have fewer traits and zeros. Of several buyer
    or seller records the smallest state counts. Amounts are logarithms.
    """
    buyers = customers.groupBy("customer_id").agg(F.min("customer_state").alias("buyer_state"))
    # Stored, so that Spark can split the lines of a hot seller in the join.
    located = materialize(sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state")), "seller-states")
    baskets = items.join(located, "seller_id", "left").groupBy("order_id").agg(
        F.collect_set(F.concat(F.lit("from "), "seller_state")).alias("origins"), F.count("*").alias("lines"),
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    destination = F.array_compact(F.array(F.concat(F.lit("to "), "buyer_state")))
    return orders.join(buyers, "customer_id", "left").join(baskets, "order_id", "left").select(
        *orders.columns, F.concat(destination, F.coalesce("origins", F.array().cast("array<string>"))).alias("traits"),
        *[F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))).alias(c) for c in ("lines", "price", "freight")])


def _features(*numbers: str) -> list:
    """Pipeline stages that put numbers and traits into one vector."""
    return [HashingTF(inputCol="traits", outputCol="places", numFeatures=1 << 8, binary=True),
            VectorAssembler(inputCols=[*numbers, "lines", "price", "freight", "places"], outputCol="features")]


def late_delivery_risk(clean: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                       test_from: str = "2018-04-01") -> DataFrame:
    """``order_id``, ``late_risk`` and ``was_late`` (null if not delivered) of every order purchased since ``test_from``.

    A logistic regression learns from the delivered orders purchased before that
    day; of an order itself it reads only what is known at the purchase. If all
    earlier orders fared alike, or there are none, every risk is their share of late ones, or 0.
    """
    estimated = clean.where("order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL").select(
        "order_id", "customer_id", "order_purchase_timestamp",
        F.when(F.col("delivery_delay_days").isNotNull(), F.col("is_delayed")).alias("was_late"),
        F.datediff("order_estimated_delivery_date", "order_purchase_timestamp").cast("double").alias("promised_days"))
    orders = materialize(with_purchase_features(estimated, customers, items, sellers), "purchase-features")
    is_test = F.col("order_purchase_timestamp") >= F.lit(test_from).cast("timestamp")
    train = orders.where(~is_test & F.col("was_late").isNotNull()).withColumn("late", F.col("was_late").cast("double"))
    test = orders.where(is_test)
    least, most = train.agg(F.min("late"), F.max("late")).first()
    if least == most:
        return test.select("order_id", F.lit(most or 0.0).alias("late_risk"), "was_late")
    regression = LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.003, elasticNetParam=0.5)
    scored = _fit(Pipeline(stages=[*_features("promised_days"), regression]), train, "late-delivery-model").transform(test)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_risk"), "was_late")


def delivery_promise(clean: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, distances: DataFrame,
                     test_from: str = "2018-04-01", in_time: float = 0.95, settled_days: int = 60) -> DataFrame:
    """``promised_days`` for every order purchased since ``test_from``, beside the ``days_to_deliver`` it took.

    A linear regression on what is known at purchase expects a delivery time.
    The promise adds the margin that ``in_time`` of other past orders kept. Both
    learn only from deliveries made before ``test_from``, of orders purchased at
    least ``settled_days`` earlier: of later ones only the quick are known.
    ``distances`` has ``order_id`` and ``distance_km`` of item lines. Without
    past deliveries ``settled_days`` are promised.
    """
    bought = F.col("order_purchase_timestamp")
    known = clean.where(bought.isNotNull()).select("order_id", "customer_id", bought, "order_delivered_customer_date", "days_to_deliver")
    longest = distances.groupBy("order_id").agg((F.max("distance_km") / 1000).alias("distance"))
    orders = with_purchase_features(known, customers, items, sellers).join(longest, "order_id", "left")
    orders = materialize(orders.fillna({"distance": 0.0}), "purchase-features")
    start = F.lit(test_from).cast("timestamp")
    past = orders.where((bought < start - F.make_dt_interval(F.lit(settled_days))) & (F.col("order_delivered_customer_date") < start)
                        & F.col("days_to_deliver").isNotNull())
    half = F.pmod(F.xxhash64("order_id"), F.lit(2))
    learn, check, test = past.where(half == 0), past.where(half == 1), orders.where(bought >= start)
    if learn.isEmpty() or check.isEmpty():
        return test.select("order_id", F.lit(settled_days).alias("promised_days"), "days_to_deliver")
    regression = LinearRegression(featuresCol="features", labelCol="days_to_deliver", predictionCol="expected", regParam=1.0)
    model = _fit(Pipeline(stages=[*_features("distance"), regression]), learn, "delivery-promise-model")
    margin = model.transform(check).agg(F.percentile(F.col("days_to_deliver") - F.col("expected"), F.lit(in_time))).first()[0]
    promise = F.greatest(F.floor(F.col("expected") + margin), F.lit(0)).cast("int")
    return model.transform(test).select("order_id", promise.alias("promised_days"), "days_to_deliver")
