"""Models over the gold layer, trained and applied with Spark ML.

* ``delivery_delay_classifier``: will an order's delivery take more than
  three days, from shipping mode, carrier, sales region, main category and
  order attributes (logistic regression).
* ``customer_segmentation_clusters``: k-means segments of customers by
  recency, frequency, monetary value and ticket behaviour.
* ``category_demand_forecast``: next months' units and net revenue per
  category from a least-squares trend fitted per category with aggregates.
* ``ticket_severity_classifier``: severity for tickets that lack one, from
  type, the full text of the notes and order context.

Train/test splits hash a stable id, so a row is in the same split on every
run and the held-out rows are never seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import label_missing

TEST_SHARE_PERCENT = 20


def holdout_flag(id_col: str, percent: int = TEST_SHARE_PERCENT) -> F.Column:
    """True for the stable ``percent`` share of ids held out for testing."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < F.lit(percent)


# --- delivery delay ----------------------------------------------------------

DELAY_CATEGORICAL = ("shipping_mode", "carrier_name", "region_name", "category")
DELAY_NUMERIC = ("items", "units", "order_value", "order_month", "order_dow")


def delay_features(sales: DataFrame, regions: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with delivery attributes, order attributes and the delay label."""
    category = products.groupBy("product_id").agg(F.min("category").alias("category"))
    items = sales.filter(F.col("order_id").isNotNull()).join(regions, "seller_id", "left").join(
        category, "product_id", "left"
    )
    main_category = (
        items.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("order_id")
        .agg(F.max(F.struct("_n", F.col("category"))).alias("_c"))
        .select("order_id", F.col("_c.category").alias("category"))
    )
    orders = items.groupBy("order_id").agg(
        F.min("shipping_mode").alias("shipping_mode"),
        F.min("carrier_name").alias("carrier_name"),
        F.min("region_name").alias("region_name"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.sum("total_item_value"), F.lit(0)).cast("double").alias("order_value"),
        F.min("order_date").alias("order_date"),
        F.max("lead_time_days").alias("lead_time_days"),
    )
    return orders.join(main_category, "order_id", "left").select(
        "order_id",
        *[label_missing(c).alias(c) for c in DELAY_CATEGORICAL],
        "items",
        "units",
        "order_value",
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("order_month"),
        F.coalesce(F.dayofweek("order_date"), F.lit(0)).cast("double").alias("order_dow"),
        F.when(F.col("lead_time_days").isNotNull(), (F.col("lead_time_days") > 3).cast("double")).alias("label"),
    )


def _categorical_stages(cols) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], handleInvalid="keep"
    )
    return idx + [enc]


def delay_pipeline() -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in DELAY_CATEGORICAL] + list(DELAY_NUMERIC), outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=_categorical_stages(DELAY_CATEGORICAL) + [assembler, scaler, lr])


def delivery_delay_classifier(features: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on labelled non-held-out orders; score every order.

    Output: order_id, is_test, actual (NULL when the order has no lead time),
    predicted (0/1) and delay_probability.
    """
    data = features.withColumn("is_test", holdout_flag("order_id"))
    train = data.filter(~F.col("is_test") & F.col("label").isNotNull())
    model = delay_pipeline().fit(train)
    scored = model.transform(data)
    return model, scored.select(
        "order_id",
        "is_test",
        F.col("label").cast("int").alias("actual"),
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("delay_probability"),
    )


# --- customer segments ---------------------------------------------------------

SEGMENT_FEATURES = ("recency_days", "frequency", "monetary", "tickets", "critical_tickets")


def customer_features(sales: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and ticket counts per customer with sales."""
    rows = sales.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    as_of = rows.agg(F.max("order_date")).first()[0]
    rfm = rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
        F.count_distinct("order_id").cast("double").alias("frequency"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("monetary"),
    )
    tickets = occurrences.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("ticket_id").cast("double").alias("tickets"),
        F.count_distinct(F.when(F.upper(F.trim("severity")) == "HIGH", F.col("ticket_id"))).cast("double").alias(
            "critical_tickets"
        ),
    )
    return rfm.join(tickets, "customer_id", "left").fillna(0.0, subset=["tickets", "critical_tickets"])


def customer_segmentation_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """k-means over standardised features (Lloyd iterations until the centres settle)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50, tol=1e-6),
        ]
    )
    model = pipeline.fit(features)
    return model, model.transform(features).select(
        "customer_id", *SEGMENT_FEATURES, F.col("segment").cast("int").alias("segment")
    )


# --- category demand forecast ------------------------------------------------------

def monthly_category_history(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and net revenue per (category, month) of live items with an order date."""
    category = products.groupBy("product_id").agg(F.min("category").alias("category"))
    live = sales.filter(F.col("order_date").isNotNull() & (F.col("is_cancelled") == 0))
    return live.join(category, "product_id", "left").groupBy(
        label_missing("category").alias("category"), F.trunc("order_date", "month").alias("month")
    ).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("net_revenue"),
    )


def category_demand_forecast(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend per category, extended ``horizon`` months past the last month.

    A category's series runs from its first sale to the last month of the
    history; months without sales count as 0.  The fit needs only five sums per
    category (n, Σx, Σy, Σxy, Σx²).  Forecasts are floored at 0.
    """
    base = history.agg(F.min("month").alias("m0"), F.max("month").alias("m1")).first()
    x = F.months_between(F.col("month"), F.lit(base["m0"])).cast("double")
    months = history.groupBy("category").agg(F.min("month").alias("_first")).select(
        "category", F.explode(F.sequence("_first", F.lit(base["m1"]), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    series = months.join(history, ["category", "month"], "left").fillna(0, ["units", "net_revenue"])
    sums = series.withColumn("_x", x).groupBy("category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("_x").alias("sx"),
        F.sum(F.col("_x") * F.col("_x")).alias("sxx"),
        F.sum("units").alias("su"),
        F.sum(F.col("_x") * F.col("units")).alias("sxu"),
        F.sum("net_revenue").alias("sr"),
        F.sum(F.col("_x") * F.col("net_revenue")).alias("sxr"),
    )
    det = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")

    def slope(sy: str, sxy: str) -> F.Column:
        return F.when(det != 0, (F.col("n") * F.col(sxy) - F.col("sx") * F.col(sy)) / det).otherwise(F.lit(0.0))

    fit = sums.select(
        "category",
        slope("su", "sxu").alias("b_u"),
        slope("sr", "sxr").alias("b_r"),
        "n",
        "sx",
        "su",
        "sr",
    ).select(
        "category",
        "b_u",
        "b_r",
        ((F.col("su") - F.col("b_u") * F.col("sx")) / F.col("n")).alias("a_u"),
        ((F.col("sr") - F.col("b_r") * F.col("sx")) / F.col("n")).alias("a_r"),
    )
    last_x = F.months_between(F.lit(base["m1"]), F.lit(base["m0"])).cast("int")
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    xf = (last_x + F.col("step")).cast("double")
    return steps.select(
        "category",
        F.add_months(F.lit(base["m1"]), F.col("step")).alias("month"),
        F.greatest(F.lit(0.0), F.col("a_u") + F.col("b_u") * xf).alias("units_forecast"),
        F.greatest(F.lit(0.0), F.col("a_r") + F.col("b_r") * xf).alias("net_revenue_forecast"),
    )


# --- ticket severity -----------------------------------------------------------------

SEVERITY_LEVELS = ("HIGH", "MEDIUM", "LOW")


def ticket_features(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Tickets with cleaned type and severity, full note text and order context."""
    orders = sales.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("order_items"),
        F.coalesce(F.sum("total_item_value"), F.lit(0)).cast("double").alias("order_value"),
        F.coalesce(F.max("lead_time_days"), F.lit(-1)).cast("double").alias("order_lead_days"),
        F.max("is_cancelled").cast("double").alias("order_cancelled"),
    )
    t = tickets.select(
        F.upper(F.trim("ticket_id")).alias("ticket_id"),
        F.upper(F.trim("order_id")).alias("order_id"),
        label_missing(F.upper(F.trim("event_type"))).alias("occurrence_type"),
        F.upper(F.trim("severity")).alias("severity"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
    )
    return t.join(orders, "order_id", "left").fillna(
        0.0, subset=["order_items", "order_value", "order_cancelled"]
    ).fillna(-1.0, subset=["order_lead_days"])


def ticket_severity_classifier(features: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on labelled, non-held-out tickets; predict a severity for every ticket.

    Output: ticket_id, is_test, severity (NULL when missing), predicted_severity
    and its probability.
    """
    labelled = F.col("severity").isin(*SEVERITY_LEVELS)
    data = features.withColumn("is_test", holdout_flag("ticket_id")).withColumn(
        "label",
        F.when(F.col("severity") == "HIGH", 0.0).when(F.col("severity") == "MEDIUM", 1.0).when(
            F.col("severity") == "LOW", 2.0
        ),
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="notes", outputCol="tokens", pattern="[^\\p{L}\\p{N}]+"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="tfidf"),
            *_categorical_stages(["occurrence_type"]),
            VectorAssembler(
                inputCols=["tfidf", "occurrence_type_vec", "order_items", "order_value", "order_lead_days", "order_cancelled"],
                outputCol="raw_features",
            ),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=60, regParam=0.05),
        ]
    )
    train = data.filter(labelled & ~F.col("is_test"))
    model = pipeline.fit(train)
    names = F.array(*[F.lit(s) for s in SEVERITY_LEVELS])
    scored = model.transform(data)
    return model, scored.select(
        "ticket_id",
        "is_test",
        F.when(labelled, F.col("severity")).alias("severity"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_severity"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
