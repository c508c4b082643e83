"""Models learn a planted signal and are scored on held-out rows."""

import random

from pyspark.sql import functions as F

from strata.plans import ml


def test_delay_classifier_learns_mode(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        mode = rnd.choice(["AEREO", "RODOVIARIO", "RETIRADA"])
        late = 1.0 if (mode == "RODOVIARIO") != (rnd.random() < 0.05) else 0.0
        rows.append((f"O{i:06d}", mode, rnd.choice(["X", "Y"]), "S", "CAT", 2, 3.0, 100.0, 5.0, 3.0, late))
    schema = (
        "order_id string, shipping_mode string, carrier_name string, region_name string, category string, "
        "items long, units double, order_value double, order_month double, order_dow double, label double"
    )
    _, scored = ml.delivery_delay_classifier(spark.createDataFrame(rows, schema))
    test = scored.filter("is_test")
    acc = test.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert test.count() > 200 and acc > 0.9


def test_severity_classifier_reads_whole_notes(spark):
    rnd = random.Random(4)
    rows = []
    words = ["caixa", "prazo", "nota", "fiscal", "volume"]
    for i in range(1500):
        sev = rnd.choice(["HIGH", "MEDIUM", "LOW", None])
        cue = {"HIGH": "urgente", "MEDIUM": "atraso", "LOW": "duvida", None: ""}[sev]
        # the cue sits after a long run of filler so only the full text reveals it
        notes = " ".join(rnd.choice(words) for _ in range(300)) + " " + cue
        rows.append((f"T{i:06d}", f"O{i}", "TIPO", sev, notes, 1.0, 10.0, 2.0, 0.0))
    schema = (
        "ticket_id string, order_id string, occurrence_type string, severity string, notes string, "
        "order_items double, order_value double, order_lead_days double, order_cancelled double"
    )
    _, scored = ml.ticket_severity_classifier(spark.createDataFrame(rows, schema))
    test = scored.filter("is_test AND severity IS NOT NULL")
    acc = test.agg(F.avg((F.col("severity") == F.col("predicted_severity")).cast("double"))).first()[0]
    assert acc > 0.9
    assert scored.filter("severity IS NULL AND predicted_severity IS NULL").count() == 0


def test_forecast_matches_least_squares(spark):
    import numpy as np

    months = [f"2025-{m:02d}-01" for m in range(1, 11)]
    rows = [("A", m, 10.0 + 2 * i, 100.0 - 3 * i) for i, m in enumerate(months)]
    rows += [("B", m, 5.0 + (i % 2), 7.0) for i, m in enumerate(months[3:])]
    hist = spark.createDataFrame(rows, "category string, month string, units double, net_revenue double").withColumn(
        "month", F.to_date("month")
    )
    got = {(r.category, str(r.month)): (r.units_forecast, r.net_revenue_forecast) for r in ml.category_demand_forecast(hist, 2).collect()}
    for cat in ("A", "B"):
        xs = np.array([i for i, m in enumerate(months) if any(r[0] == cat and r[1] == m for r in rows)], dtype=float)
        us = np.array([r[2] for r in rows if r[0] == cat])
        rs = np.array([r[3] for r in rows if r[0] == cat])
        bu, au = np.polyfit(xs, us, 1)
        br, ar = np.polyfit(xs, rs, 1)
        for step, month in ((1, "2025-11-01"), (2, "2025-12-01")):
            x = 9 + step
            u, r = got[(cat, month)]
            assert abs(u - max(0.0, au + bu * x)) < 1e-6
            assert abs(r - max(0.0, ar + br * x)) < 1e-6


def test_segments_cover_every_customer(spark):
    rnd = random.Random(9)
    rows = [(f"C{i}", float(rnd.randint(0, 300)), float(rnd.randint(1, 20)), rnd.random() * 1e4, float(rnd.randint(0, 5)), 0.0) for i in range(300)]
    feats = spark.createDataFrame(rows, "customer_id string, recency_days double, frequency double, monetary double, tickets double, critical_tickets double")
    _, seg = ml.customer_segmentation_clusters(feats, k=4)
    assert seg.count() == 300
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
