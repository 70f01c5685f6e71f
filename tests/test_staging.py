"""Staging runs, clean snapshots, table replacement and the daily pipeline."""

import datetime as dt

import pytest
from shoplake.plans.fact_load import read_fact
from shoplake.schemas import CUSTOMERS, ENTITIES, PRODUCTS
from shoplake.session import work_dir
from shoplake.sources import storage

HEADERS = {name: e.header for name, e in ENTITIES.items()}
AS_OF = "2025-01-01 00:00:00"


def clean_deliveries(with_null_customer=False):
    # Made-up customers, products, orders, reviews and events for the test.
    events = ["1,1,10,click,2024-01-06 10:00:00", "2,2,10,purchase,2024-01-06T11:00:00Z",
              "4,1,20,view,2024-01-06 13:00:00"]
    if with_null_customer:
        events.append("3,,10,click,2024-01-06 12:00:00")
    return [
        ("customers", 1, 0, [HEADERS["customers"], "1,Ann,Lee,Cluj,RO,555,a@x.io,2024-01-01 10:00:00",
                             "2,Bob,Kay,Berlin,DE,556,,2024-01-02T10:00:00Z"]),
        ("products", 1, 0, [HEADERS["products"], '10,Lamp,"Warm, ""soft"" light",5,Home,19.5,Acme',
                            "20,Pen,Blue,100,Office,1.25,Acme"]),
        ("orders", 1, 0, [HEADERS["orders"], "1,1,10,2024-01-03 10:00:00,delivered,19.5", ""]),
        ("product_reviews", 1, 0, [HEADERS["product_reviews"], "1,1,10,5,2024-01-04 10:00:00,true",
                                   "2,2,10,4,2024-01-05 10:00:00,false", "3,2,20,,2024-01-05 10:00:00,"]),
        ("customer_behaviour", 1, 0, [HEADERS["customer_behaviour"], *events]),
    ]


def quarantined(spark, root, name="customers"):
    rows = storage.read_appended(spark, f"{root}/warehouse/quarantine/{name}").collect()
    return sorted((r.line_id, r.reason, r.column) for r in rows)


def test_uncommitted_appends_are_not_read(spark):
    path = f"{work_dir(spark, 'test-append')}/t"
    storage.create_table(spark, path, CUSTOMERS)
    row = spark.createDataFrame([(1, "a", None, None, None, None, None, None)], CUSTOMERS)
    row.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/load_id=0-stopped")
    assert storage.read_appended(spark, path).count() == 0
    storage.append_table(spark, row, path)
    assert storage.read_appended(spark, path).count() == 1
