"""Usage per segment on a small hand-checked table."""

import pytest

from helpers import d, frame, rows_of
from subtally.operators import usage as U

START, END = d("2024-02-12"), d("2024-03-31")


@pytest.fixture()
def tables(spark):
    members = frame(spark, "segment_members", [("seg-a", 1), ("seg-a", 1), ("seg-a", 2), ("seg-b", 2)])
    cols = ["visitor_id", "page_id", "day", "num_events"]
    pages_ev = frame(spark, "page_events", [
        (1, "p0", d("2024-02-12"), 3), (2, "p0", d("2024-03-31"), 4), (1, "p1", d("2024-02-11"), 9),
        (2, "p2", d("2024-03-01"), 5), (3, "p0", d("2024-03-01"), 7), (1, "p3", d("2024-03-01"), 8)], cols)
    fcols = ["visitor_id", "feature_id", "day", "num_events"]
    feats_ev = frame(spark, "feature_events", [
        (1, "f0", d("2024-03-01"), 2), (1, "f1", d("2024-03-01"), 3), (2, "f2", d("2024-03-02"), 4),
        (2, "f3", d("2024-04-01"), 6), (2, "f4", d("2024-03-01"), 9)], fcols)
    segments = frame(spark, "audience_segments", [("Segment-A", "seg-a"), ("Segment-B", "seg-b")])
    pages = frame(spark, "app_pages", [("Web", "p0"), ("iOS", "p1"), ("Android", "p2")])
    groups = frame(spark, "feature_groups", [("Roleplay", ["f0"]), ("Automation", ["f1", "f2", "f3"])])
    return dict(members=members, pages_ev=pages_ev, feats_ev=feats_ev, segments=segments,
                pages=pages, groups=groups)


def grid(df, a, b, v):
    return {(r[a], r[b]): r[v] for r in rows_of(df)}


def test_page_views_zero_filled(tables):
    t = tables
    got = grid(U.page_views_by_segment(t["pages_ev"], t["members"], t["segments"], t["pages"], START, END),
               "segment", "page", "views")
    assert got == {("Segment-A", "Web"): 7, ("Segment-A", "iOS"): 0, ("Segment-A", "Android"): 5,
                   ("Segment-B", "Web"): 4, ("Segment-B", "iOS"): 0, ("Segment-B", "Android"): 5}


def test_feature_clicks(tables):
    t = tables
    got = grid(U.feature_clicks_by_segment(t["feats_ev"], t["members"], t["segments"], t["groups"],
                                           START, END), "segment", "feature_id", "clicks")
    assert got == {("Segment-A", "f0"): 2, ("Segment-A", "f1"): 3, ("Segment-A", "f2"): 4,
                   ("Segment-A", "f3"): 0, ("Segment-B", "f0"): 0, ("Segment-B", "f1"): 0,
                   ("Segment-B", "f2"): 4, ("Segment-B", "f3"): 0}


def test_group_clicks_count_list_entries(spark, tables):
    t = tables
    got = grid(U.feature_group_clicks(t["feats_ev"], t["members"], t["segments"], t["groups"], START, END),
               "segment", "feature_group", "clicks")
    assert got == {("Segment-A", "Roleplay"): 2, ("Segment-A", "Automation"): 7,
                   ("Segment-B", "Roleplay"): 0, ("Segment-B", "Automation"): 4}
    doubled = frame(spark, "feature_groups", [("Roleplay", ["f0", "f0"]), ("Automation", ["f1", "f2", "f3"])])
    got = grid(U.feature_group_clicks(t["feats_ev"], t["members"], t["segments"], doubled, START, END),
               "segment", "feature_group", "clicks")
    assert got[("Segment-A", "Roleplay")] == 4
    same = grid(U.feature_clicks_by_segment(t["feats_ev"], t["members"], t["segments"], doubled, START, END),
                "segment", "feature_id", "clicks")
    assert same[("Segment-A", "f0")] == 2


def test_daily_sums_to_range(tables):
    t = tables
    daily = rows_of(U.page_views_by_segment(t["pages_ev"], t["members"], t["segments"], t["pages"],
                                            START, END, by_day=True))
    assert len(daily) == 2 * 3 * ((END - START).days + 1)
    totals = {}
    for r in daily:
        totals[(r["segment"], r["page"])] = totals.get((r["segment"], r["page"]), 0) + r["views"]
    assert totals[("Segment-A", "Web")] == 7 and totals[("Segment-B", "Android")] == 5


def test_building_blocks(tables):
    t = tables
    assert U.filter_entity_range(t["pages_ev"], t["pages"], START, END).count() == 4
    joined = rows_of(U.join_segment_members(t["pages_ev"], t["members"], START, END))
    assert sorted((r["segment_id"], r["visitor_id"], r["page_id"]) for r in joined) == [
        ("seg-a", 1, "p0"), ("seg-a", 1, "p3"), ("seg-a", 2, "p0"), ("seg-a", 2, "p2"),
        ("seg-b", 2, "p0"), ("seg-b", 2, "p2")]
    assert U.join_dimension_grid(t["segments"], t["pages"]).count() == 6
    totals = grid(U.sum_events(t["pages_ev"], t["members"]), "segment_id", "page_id", "views")
    assert totals == {("seg-a", "p0"): 7, ("seg-a", "p1"): 9, ("seg-a", "p2"): 5, ("seg-a", "p3"): 8,
                      ("seg-b", "p0"): 4, ("seg-b", "p2"): 5}
    entries = rows_of(U.dimension_table(t["groups"]))
    assert [(r["feature_group"], r["list_position"], r["feature_id"]) for r in
            sorted(entries, key=lambda r: (r["feature_group"], r["list_position"]))] == [
        ("Automation", 1, "f1"), ("Automation", 2, "f2"), ("Automation", 3, "f3"), ("Roleplay", 1, "f0")]


def test_epoch_ms(tables):
    got = {r["day"]: (r["epoch_ms"], r["epoch_ms_text"]) for r in rows_of(U.date_epoch_ms(tables["pages_ev"]))}
    assert got[d("2024-02-12")] == (1707696000000, "1707696000000")


def test_events_are_reduced_before_membership_join(tables):
    from helpers import plan_text
    t = tables
    plan = plan_text(U.page_views_by_segment(t["pages_ev"], t["members"], t["segments"], t["pages"],
                                             START, END))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 4


def test_config_dates_and_json_exports(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from subtally.functions.dates import epoch_ms, parse_config_date
    from subtally.sources.tables import read_table
    got = spark.createDataFrame([("2024-2-12",), ("2024-02-12",), ("2024-2-30",)], "t string").select(
        epoch_ms(parse_config_date(F.col("t"))).alias("ms")).collect()
    assert [r["ms"] for r in got] == [1707696000000, 1707696000000, None]
    rows = [(1, "p0", d("2024-02-12"), 3, 1, None, None, None)]
    frame(spark, "page_events", rows).write.json(os.path.join(scratch, "page_events.json"))
    back = read_table(spark, scratch, "page_events", fmt="json").collect()
    assert [(r["visitor_id"], r["page_id"], r["day"], r["num_events"]) for r in back] == [(1, "p0", d("2024-02-12"), 3)]


def test_member_join_splits_a_busy_visitor(spark):
    # Made-up events: visitor 7 holds most rows, visitor 8 a few, visitor 9 is in no segment.
    rows = [(7, f"p{i % 3}", d("2024-03-01"), i % 5 + 1) for i in range(300)]
    rows += [(8, "p0", d("2024-03-02"), 2), (8, "p1", d("2024-03-02"), 2), (9, "p0", d("2024-03-02"), 1)]
    events = frame(spark, "page_events", rows, ["visitor_id", "page_id", "day", "num_events"])
    members = frame(spark, "segment_members", [("s1", 7), ("s2", 7), ("s2", 7), ("s1", 8)])
    got = sorted(map(tuple, U.join_segment_members(events, members, START, END, spread=16).collect()))
    expected = sorted((seg, v, p, day, n) for v, p, day, n in rows
                      for seg in {"s1": [7, 8], "s2": [7]} if v in {"s1": [7, 8], "s2": [7]}[seg])
    assert got == expected
