"""Delivery status, landing, gapless numbering and key repair."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from landed import landed
from shoplake.operators import cleaning, landing, sequence
from shoplake.plans import ingest

H = "customer_id,first_name,last_name,city,country,phone,email,created_at"


def test_delivery_status(spark):
    # Made-up deliveries for the test, including a drifted header and a malformed line.
    lines = landed(spark, [
        ("customers", 1, 0, [H, "1,a,b,c,d,e,f,2024-01-01 00:00:00", ""]),
        ("customers", 2, 1, ["customer_id,name", "2,x"]),
        ("customers", 2, 2, [H, "3,a,b,c,d,e,f,"]),
        ("customers", 1, 3, [H, "9,a,b,c,d,e,f,g,h"]),
        ("customers", 3, 4, [H, "4,a"]),
    ])
    status = {(r.batch_id, r.landed_at.hour): r for r in landing.deliveries(lines).collect()}
    assert status[(1, 0)].status == "accepted" and status[(1, 0)].blank_lines == 1
    assert status[(2, 1)].status == "header_mismatch"
    assert status[(2, 2)].status == "repeat"
    assert status[(1, 3)].status == "repeat" and status[(1, 3)].malformed_lines == 1
    assert status[(3, 4)].status == "accepted"
    assert {r.batch_id for r in landing.header_mismatches(lines).collect()} == {2}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_sequence_is_gapless_under_any_partitioning(spark, parts):
    rnd = random.Random(parts)
    rows = [(i, rnd.choice(["a", "b"]), rnd.randint(0, 3)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "line_id long, entity string, day int").repartition(parts)
    got = sequence.with_sequence(df, ["entity"], ["day", "line_id"],
                                 [F.col("day"), F.floor(F.col("line_id") / 16)]).collect()
    for entity in ["a", "b"]:
        mine = sorted((r.day, r.line_id, r.row_number) for r in got if r.entity == entity)
        assert [n for _, _, n in mine] == list(range(1, len(mine) + 1))


@pytest.mark.parametrize("keys,expected", [
    (["5", "9", "7"], [5, 9, 7]),
    (["5", "9", "5"], [1, 2, 3]),
    (["", "4", ""], [1, 2, 3]),
    (["abc", "4", "x"], [1, 2, 3]),
])
def test_repair_keys(spark, keys, expected):
    df = spark.createDataFrame([("e", i + 1, [k, "v"]) for i, k in enumerate(keys)],
                               "entity string, position long, fields array<string>")
    df = df.withColumn("key", cleaning.first_field_key())
    got = [r.key_after for r in cleaning.repair_keys(df, ["entity"], "key", "position", "key_after")
           .orderBy("position").collect()]
    assert got == expected


def test_repair_keys_leaves_other_entities(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("b", 1, 7), ("b", 2, 9)],
                               "entity string, position long, key long")
    got = {(r.entity, r.position): r.key_after
           for r in cleaning.repair_keys(df, ["entity"], "key", "position", "key_after").collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("b", 1): 7, ("b", 2): 9}


def _sequential_replay(batches):
    """Stage batch by batch: previous keys then the batch's; renumber all on a repeat."""
    current = []
    for keys in batches:
        current = current + list(keys)
        non_null = [k for k in current if k is not None]
        repeat = len(non_null) != len(set(non_null)) or sum(k is None for k in current) > 1
        if repeat:
            current = list(range(1, len(current) + 1))
    return current


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(-1, 12)), max_size=4), min_size=1, max_size=5))
def test_replay_key_repair_matches_batch_by_batch(spark, batches):
    rows, position = [], 0
    for b, keys in enumerate(batches, start=1):
        for k in keys:
            position += 1
            rows.append((b, position, k))
    if not rows:
        return
    df = spark.createDataFrame(rows, "batch_index int, position long, key long")
    got = [r.key_after for r in cleaning.replay_key_repair(df).orderBy("position").collect()]
    assert got == _sequential_replay(batches)


def test_replay_keys_5_9_5_then_100(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 9), (1, 3, 5), (2, 4, 100)],
                               "batch_index int, position long, key long")
    assert [r.key_after for r in cleaning.replay_key_repair(df).orderBy("position").collect()] == [1, 2, 3, 100]


@pytest.mark.parametrize("name", [
    "read_landed_csv", "malformed_csv_rows", "header_mismatch_batches", "landing_batch_summary",
    "arrival_row_numbers", "repair_keys", "conform_types", "quarantine_bad_rows", "quarantine_trend"])
def test_matches_result_sql(spark, data_root, name):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(ingest, f"{name}_job")(spark, folder), getattr(ingest, f"{name.upper()}_SQL"), folder)


def test_key_repair_replay_on_landed_data(spark, data_root):
    """The replay query over real landed batches equals staging them one at a time."""
    lines = ingest.positioned_kept_lines(ingest.landed_lines(spark, data_dir("sf0.01")))
    kept = lines.where(F.col("entity") == "customers").withColumn("key", cleaning.first_field_key())
    per_batch = {}
    for r in kept.orderBy("position").collect():
        per_batch.setdefault((r.landed_at, r.batch_id), []).append((r.line_id, r.key))
    ordered = [per_batch[k] for k in sorted(per_batch)]
    expected = dict(zip([lid for b in ordered for lid, _ in b],
                        _sequential_replay([[k for _, k in b] for b in ordered])))
    got = {r.line_id: r.customer_id for r in ingest.key_repair_replay_job(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_load_report_and_trend_by_hand(spark):
    # Made-up deliveries: a repeat, another header, and one line of each kind that staging cannot load.
    row = "{},Ann,Lee,Rome,IT,1,a@b.example,2024-01-01 00:00:00"
    lines = landed(spark, [
        ("customers", 1, 1, [H, row.format(1), row.format(2) + ",extra", "", row.format("")]),
        ("customers", 1, 2, [H, row.format(8)]),
        ("customers", 2, 30, [H, "3,Ann,Lee,Rome,IT,1,a@b.example,yesterday", row.format(4)]),
        ("customers", 3, 31, ["id,name", "5,Ann"]),
        ("customers", 4, 55, [H])])
    assert [tuple(r) for r in ingest.staging_load_report(lines).collect()] == [("customers", 5, 3, 1, 1, 4, 1, 1, 1, False)]
    trend = ingest.quarantine_trend(lines).orderBy("landed_day").collect()
    assert [(r.landed_day.day, *r[2:]) for r in trend] == [(1, 3, 1, 1, 0, 2 / 3), (2, 2, 0, 0, 1, 1 / 2), (3, 0, 0, 0, 0, None)]


def test_malformed_lines_are_stored_beside_the_kept_ones(spark, tmp_path):
    lines = landed(spark, [("products", 1, 1, ["header", "1,a", "1,2,3,4,5,6,7,8", "", "2,b"])])
    kept, rejected = ingest.split_malformed(lines, f"{tmp_path}/parsed")
    assert sorted(r.line for r in kept.collect()) == ["1,a", "2,b"]
    assert [(r.line_id, r.field_count, r.width) for r in rejected.collect()] == [(3, 8, 7)]
