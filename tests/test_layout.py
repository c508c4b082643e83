"""Clustered files hold the same rows, and a filter on any clustered column skips most of them."""

import random

import pytest
from pyspark.sql import functions as F

from strata.plans.layout import clustered, files_per_filter


@pytest.fixture(scope="module")
def sales(spark):
    rnd = random.Random(2)
    rows = [
        (i, rnd.randrange(700) if i % 50 else None, "V1" if rnd.random() < 0.3 else f"V{rnd.randrange(900):05d}", rnd.choice("abcdefghijklmnop") * 3)
        for i in range(20_000)
    ]
    return spark.createDataFrame(rows, "id long, day int, seller string, product string").repartition(8, "id")


def test_any_filter_skips_most_files(spark, sales, tmp_path):
    columns = ("day", "seller", "product")
    clustered(sales, columns, 20_000).write.parquet(str(tmp_path / "fact"))
    stored = spark.read.parquet(str(tmp_path / "fact"))
    assert sorted(stored.collect(), key=str) == sorted(sales.collect(), key=str)
    report = {r.column_name: r for r in files_per_filter(stored, columns, 20_000).collect()}
    spans = stored.groupBy(F.col("_metadata.file_path")).agg(*[f(c).alias(n + c) for c in columns for n, f in (("a_", F.min), ("z_", F.max))]).collect()
    for column, value in (("day", 350), ("seller", "V00450"), ("seller", "V1"), ("product", "ggg")):
        read = sum(r[f"a_{column}"] is not None and r[f"a_{column}"] <= value <= r[f"z_{column}"] for r in spans)
        assert read <= len(spans) / 2, (column, value, read)
        assert report[column].files == len(spans) >= 60
    assert all(r.share_read < 0.5 for r in report.values())


def test_empty_tables_and_columns_without_values(spark, sales, tmp_path):
    assert clustered(sales.limit(0), ("day", "seller"), 0).count() == 0
    nulls = sales.limit(10).withColumn("day", F.lit(None).cast("int"))
    assert clustered(nulls, ("day", "seller"), 10).count() == 10
