"""Coupons, metrics, documents and the report text on small hand-checked tables."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import d, dec, frame, rows_of, ts
from subtally.operators import coupons as CP
from subtally.operators import metrics as M
from subtally.operators import report as R
from subtally.plans.extract import metrics_at
from subtally.sources.tables import SNAPSHOT_METRICS
from test_churn import STATUS_ROWS
from test_signups import SIGNUP_ROWS

AS_OF = d("2024-03-31")

ACTIVITY = [("SAVE", "a"), ("SAVE", "a"), ("SAVE", "b"), ("VIP", "a"), ("No Coupon Code", "c"),
            ("no coupon code", "d"), ("ORPHAN", "e"), ("GHOST", None), (None, "f")]
RATES = [("SAVE", 10, 4, dec("40.00")), ("VIP", 8, 1, dec("12.50")),
         ("No Coupon Code", 20, 5, dec("25.00")), ("no coupon code", 3, 0, None),
         ("GHOST", 7, 7, dec("100.00")), ("UNUSED", 5, 1, dec("20.00")), (None, 9, 9, dec("100.00"))]
SNAPSHOT = (1000,) + tuple(range(1, 13))

EXPECTED_MESSAGE = "\n".join([
    "Stats for 03/30/2024",
    "•  Lifetime user total: 1000",
    "•  Active snapshot stats :",
    "   ○  Total Active Users: 5",
    "   ○  Total Active Trial Users without a coupon: 20",
    "   ○  Total Active Trial Users with a coupon: 18",
])


def tables(spark, activity=ACTIVITY, rates=RATES, snapshot=(SNAPSHOT,)):
    return {"stats_daily": frame(spark, "stats_daily", list(snapshot)),
            "signup_churn": frame(spark, "signup_churn", STATUS_ROWS),
            "coupon_activity": frame(spark, "coupon_activity", activity),
            "coupon_rates": frame(spark, "coupon_rates", rates),
            "trial_signups": frame(spark, "trial_signups", SIGNUP_ROWS)}


def message_for(metrics):
    return rows_of(R.report_message(R.active_user_summary(metrics)))


def test_coupon_conversion_pairs_counted_codes(spark):
    t = tables(spark)
    got = {r["coupon_code"]: r["coupon_active_subscriptions"] for r in
           rows_of(CP.coupon_conversion(t["coupon_activity"], t["coupon_rates"]))}
    assert got == {"SAVE": 2, "VIP": 1, "No Coupon Code": 1, "no coupon code": 1}
    counts = {r["coupon_code"]: r["coupon_active_subscriptions"] for r in
              rows_of(CP.count_distinct_by_key(t["coupon_activity"]))}
    assert counts == {"SAVE": 2, "VIP": 1, "No Coupon Code": 1, "no coupon code": 1, "ORPHAN": 1, None: 1}


def test_metrics_document_and_report(spark):
    metrics = metrics_at(tables(spark), AS_OF)
    assert metrics.count() == 53
    assert metrics.select("report_date").distinct().collect()[0][0] == d("2024-03-30")
    docs = rows_of(M.metrics_to_documents(metrics))
    body = json.loads(docs[0]["json"])
    assert len(body) == 54 and body["report_date"] == "03/30/2024"
    assert body["SAVE_conversion_rate"] == 40.0 and body["no coupon code_conversion_rate"] is None
    assert message_for(metrics) == [{"report_date": d("2024-03-30"), "message": EXPECTED_MESSAGE}]


def test_roundtrip_keeps_every_value(spark):
    metrics = metrics_at(tables(spark), AS_OF)
    back = M.documents_to_metrics(M.metrics_to_documents(metrics))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, metrics.collect()), key=str)


def test_duplicate_rate_rows_keep_the_greatest(spark):
    rates = RATES + [("SAVE", 11, 2, dec("18.18"))]
    t = tables(spark, rates=rates)
    assert CP.coupon_conversion(t["coupon_activity"], t["coupon_rates"]).where("coupon_code = 'SAVE'").count() == 2
    keys = {r["key"]: r for r in rows_of(metrics_at(t, AS_OF))}
    assert keys["SAVE_total_trials"]["value_long"] == 11
    assert keys["SAVE_total_conversions"]["value_long"] == 2
    assert keys["SAVE_conversion_rate"]["value_double"] == 18.18


def test_snapshot_picks_first_sorted_row_or_none(spark):
    from subtally.operators.snapshot import daily_snapshot
    second = (900,) + SNAPSHOT[1:]
    t = tables(spark, snapshot=(SNAPSHOT, second))
    assert rows_of(daily_snapshot(t["stats_daily"], AS_OF))[0]["total"] == 900
    empty = tables(spark, snapshot=())
    assert daily_snapshot(empty["stats_daily"], AS_OF).count() == 0
    assert metrics_at(empty, AS_OF).count() == 53 - 13


def test_missing_and_null_total(spark):
    metrics = metrics_at(tables(spark), AS_OF)
    absent = metrics.where("key <> 'total'")
    assert message_for(absent)[0]["message"].split("\n")[1] == "•  Lifetime user total: 0"
    nulled = metrics.withColumn("value_long", F.when(F.col("key") == "total", None).otherwise(F.col("value_long")))
    assert message_for(nulled)[0]["message"].split("\n")[1] == "•  Lifetime user total: None"


def test_null_trials_are_skipped(spark):
    rates = [r if r[0] != "VIP" else ("VIP", None, 1, dec("12.50")) for r in RATES]
    summary = rows_of(R.active_user_summary(metrics_at(tables(spark, rates=rates), AS_OF)))[0]
    assert summary["trials_with_coupon"] == 10


def test_code_containing_the_suffix(spark):
    odd = "V_coupon_active_subscriptions_P"   # a made-up code that contains the key suffix
    activity = [(odd if c == "VIP" else c, e) for c, e in ACTIVITY]
    rates = [(odd if r[0] == "VIP" else r[0],) + r[1:] for r in RATES]
    metrics = metrics_at(tables(spark, activity=activity, rates=rates), AS_OF)
    assert message_for(metrics)[0]["message"] == EXPECTED_MESSAGE
    codes = {r["coupon_code"] for r in rows_of(R.filter_key_suffix(metrics))}
    assert odd in codes


def test_key_lookup_and_no_coupon_pick(spark):
    metrics = metrics_at(tables(spark), AS_OF).where("key <> 'SAVE_total_trials'")
    lookup = {r["coupon_code"]: (r["trials_present"], r["total_trials"]) for r in rows_of(R.join_key_lookup(metrics))}
    assert lookup["SAVE"] == (False, None) and lookup["VIP"] == (True, 8)
    pick = rows_of(R.first_matching_coupon(metrics))[0]
    assert pick["no_coupon_code"] == "No Coupon Code" and pick["trials_without_coupon"] == 20


# Made-up payload bodies, one per check, for the import rules.
PAYLOADS = [
    (1, ts("2024-04-01 01:00:00"), '{"report_date": "03/30/2024", "total": 5, "x_conversion_rate": 1.5, "y": null}'),
    (2, ts("2024-04-01 02:00:00"), '{"report_date": "03/30/2024", "total": 7}'),
    (3, ts("2024-04-01 03:00:00"), '{"report_date": "03/3'),
    (4, ts("2024-04-01 04:00:00"), ''),
    (5, ts("2024-04-01 05:00:00"), 'null'),
    (6, ts("2024-04-01 06:00:00"), '[]'),
    (7, ts("2024-04-01 07:00:00"), '{"report_date": "03/30/2024", "total": 1} trailing'),
    (8, ts("2024-04-01 08:00:00"), '{"total": 1}'),
    (9, ts("2024-04-01 09:00:00"), '{"report_date": null, "total": 1}'),
    (10, ts("2024-04-01 10:00:00"), '{"report_date": "2024-03-30", "total": 1}'),
    (11, ts("2024-04-01 11:00:00"), '{"report_date": "02/30/2024", "total": 1}'),
    (12, ts("2024-04-01 12:00:00"), '{"report_date": "03/29/2024", "total": "many"}'),
    (13, ts("2024-04-01 13:00:00"), '{"report_date": "03/29/2024", "total": 1.5}'),
    (14, ts("2024-04-01 14:00:00"), '{"report_date": "03/29/2024", "total": 99999999999999999999}'),
    (15, ts("2024-04-01 15:00:00"), '{"report_date": "03/29/2024", "total": true}'),
    (16, ts("2024-04-01 16:00:00"), '{"report_date": "03/29/2024", "\\u00c9T\\u00c920_total_trials": 3, "a_conversion_rate": 2}'),
]
REASONS = {3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed",
           8: "missing_report_date", 9: "missing_report_date", 10: "bad_report_date",
           11: "bad_report_date", 12: "bad_value", 13: "bad_value", 14: "bad_value", 15: "bad_value"}


def test_payload_checks(spark):
    payloads = frame(spark, "metric_payloads", PAYLOADS)
    got = {r["payload_id"]: r["reason"] for r in rows_of(M.payload_quarantine(payloads))}
    assert got == REASONS
    valid = {r["payload_id"]: (r["valid"], r["report_date"], r["n_keys"]) for r in rows_of(M.read_metrics_json(payloads))}
    assert valid[1] == (True, d("2024-03-30"), 3) and valid[16] == (True, d("2024-03-29"), 2)
    assert valid[7] == (False, None, None)


def test_payload_members_and_latest_document(spark):
    payloads = frame(spark, "metric_payloads", PAYLOADS)
    members = {(r["payload_id"], r["key"]): (r["value_long"], r["value_double"]) for r in
               rows_of(M.metrics_from_documents(payloads))}
    assert members[(1, "x_conversion_rate")] == (None, 1.5)
    assert members[(1, "y")] == (None, None)
    assert members[(16, "ÉTÉ20_total_trials")] == (3, None)
    assert members[(16, "a_conversion_rate")] == (None, 2.0)
    latest = {(r["report_date"], r["key"]): r["value_long"] for r in rows_of(M.metrics_document_upsert(payloads))}
    assert latest == {(d("2024-03-30"), "total"): 7, (d("2024-03-29"), "ÉTÉ20_total_trials"): 3,
                      (d("2024-03-29"), "a_conversion_rate"): None}


def test_rate_check_uses_exact_halves(spark):
    rates = frame(spark, "coupon_rates", [("A", 10, 4, dec("40.00")), ("B", 3, 1, dec("33.33")),
                                          ("C", 3, 1, dec("33.34")), ("D", 0, 0, dec("0.00")),
                                          ("E", 5, 1, None), ("F", 8, 1, dec("12.50")),
                                          ("G", 200, 1, dec("0.51"))])
    got = {r["coupon_code"]: r["agrees"] for r in rows_of(CP.coupon_rate_check(rates))}
    assert got == {"A": True, "B": True, "C": False, "D": None, "E": None, "F": True, "G": False}


def test_day_over_day_changes(spark):
    rows = [(d("2024-03-28"), "total", 10, None), (d("2024-03-30"), "total", 15, None),
            (d("2024-03-30"), "x_conversion_rate", None, 2.5), (d("2024-03-31"), "x_conversion_rate", None, 4.0),
            (d("2024-03-31"), "total", None, None)]
    metrics = spark.createDataFrame(rows, "report_date date, key string, value_long bigint, value_double double")
    got = {(r["report_date"], r["key"]): (r["previous_report_date"], r["change_long"], r["change_double"])
           for r in rows_of(R.metrics_day_over_day(metrics))}
    assert got[(d("2024-03-28"), "total")] == (None, None, None)
    assert got[(d("2024-03-30"), "total")] == (d("2024-03-28"), 5, None)
    assert got[(d("2024-03-31"), "total")] == (d("2024-03-30"), None, None)
    assert got[(d("2024-03-31"), "x_conversion_rate")] == (d("2024-03-30"), None, 1.5)


def test_text_after_a_document_and_year_zero_are_rejected(spark):
    """The bodies are made up for the test."""
    bodies = ['{"report_date":"03/30/2024","total":1}', '{"report_date":"03/30/2024","total":1},0] junk',
              '{"report_date":"12/31/0000","total":1}', '{"report_date":"03/30/2024","total":1},"end":0} junk']
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    reasons = {r["payload_id"]: r["reason"] for r in M.parse_documents(rows).collect()}
    assert reasons == {0: None, 1: "malformed", 2: "bad_report_date", 3: "malformed"}
