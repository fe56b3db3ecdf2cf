"""Phones one typing error apart, and buyers shared by channels, on made-up numbers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlens.plans import buyer_overlap, phone_typos
from orderlens.sources import store


def errors_of(phone):
    """Every text that one typing error makes of a phone."""
    digits, places = "0123456789", range(len(phone))
    return ({phone[:i] + d + phone[i + 1:] for i in places for d in digits} | {phone[:i] + phone[i + 1:] for i in places}
            | {phone[:i] + d + phone[i:] for i in range(len(phone) + 1) for d in digits}
            | {phone[:i] + phone[i + 1] + phone[i] + phone[i + 2:] for i in places[:-1]}) - {phone}


def test_every_typo_is_found(spark):
    rng = random.Random(6)
    phones = {"".join(rng.choice("19") for _ in range(rng.choice([8, 9, 9, 10]))) for _ in range(150)}
    rows = {(rng.randrange(200), phone) for phone in sorted(phones) for _ in range(2)}
    orders = {phone: {order for order, p in rows if p == phone} for phone in phones}
    want = [(a, b, len(orders[a]), len(orders[b]), len(orders[a] & orders[b])) for a in phones for b in errors_of(a) & phones if a < b]
    found = phone_typos.phone_typo_pairs(spark.createDataFrame(sorted(rows), "order_id long, phone string")).collect()
    assert want and sorted(tuple(row) for row in found) == sorted(want)


def test_no_table_of_phones_is_broadcast(spark, monkeypatch):
    plans = []

    def keep(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store.materialize(df, purpose)

    monkeypatch.setattr(phone_typos, "materialize", keep)
    pairs = phone_typos.phone_typo_pairs(spark.createDataFrame([(1, "912345678"), (1, "912345687"), (2, "912345678")], "order_id long, phone string"))
    plans.append(pairs._jdf.queryExecution().executedPlan().toString())
    assert [tuple(row) for row in pairs.collect()] == [("912345678", "912345687", 2, 1, 1)]
    assert sum("SortMergeJoin" in plan for plan in plans) == 3 and not any("Broadcast" in plan for plan in plans)


def test_spelling_of_phones(spark):
    texts = {"0912 345 678": "912345678", "+84912345678": "912345678", "+84 (0)912-345-678": "912345678", "0001234567": None, "12345678901": None,
             "n/a": None, "": None, "9123+45678": None, "84912345678": None}
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", phone_typos.national_number(F.col("t")).alias("n")).collect()
    assert {row.t: row.n for row in rows} == texts


def test_estimates_beyond_the_sketch_size(spark, scratch):
    """200,000 and 100,000 buyers, 50,000 of them shared, on two days each."""
    ids = spark.range(250_000)
    sides = {"Lazada": ids.where("id < 200000"), "Tiktok": ids.where("id >= 150000")}
    days = [(channel, day, buyers.where(F.col("id") % 3 != day)) for channel, buyers in sides.items() for day in (1, 2)]
    for i, (channel, day, buyers) in enumerate(days):
        row = buyers.agg(F.theta_sketch_agg("id", buyer_overlap.SKETCH_BITS).alias("buyers")).select(
            F.lit(dt.date(2024, 1, day)).alias("day"), F.lit(channel).alias("shop_sale"), "buyers")
        rows = row if i == 0 else rows.unionByName(row)
    store.save_parquet(rows, scratch + "/sketches")
    found, = buyer_overlap.channel_buyer_overlap(spark, scratch + "/sketches", dt.date(2024, 1, 1), dt.date(2024, 1, 2)).collect()
    assert (found.channel_a, found.channel_b) == ("Lazada", "Tiktok")
    assert abs(found.buyers_a - 200_000) < 10_000 and abs(found.buyers_b - 100_000) < 5_000 and abs(found.buyers_both - 50_000) < 12_500
    one_day, = buyer_overlap.channel_buyer_overlap(spark, scratch + "/sketches", dt.date(2024, 1, 2), dt.date(2024, 1, 5)).collect()
    assert abs(one_day.buyers_a - 133_333) < 6_700
    assert buyer_overlap.channel_buyer_overlap(spark, scratch + "/sketches", dt.date(2023, 1, 1), dt.date(2023, 1, 2)).collect() == []
