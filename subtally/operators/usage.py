"""Product usage per audience segment: page views and feature clicks over a date range.

Inputs are exported daily totals ``(visitor_id, <item>_id, day, num_events)``,
segment membership ``(segment_id, visitor_id)`` and the configured dimensions:
segments ``(segment, segment_id)``, pages ``(page, page_id)`` and feature groups
``(feature_group, feature_ids)``.

A visitor belongs to a segment when membership lists it there; listing it twice
counts once and segments may overlap. Every event row counts, repeats
included. ``start`` and ``end`` are inclusive and compared with ``day``.

Plan shape: events are filtered to the configured items and the range, then
summed per ``(visitor, item[, day])`` *before* meeting membership. The map-side
partial aggregate collapses a visitor with a large share of all rows (a shared
automation account, say) to one row per item and task, so the join on
``visitor_id`` stays balanced. Membership is de-duplicated and restricted to
configured segments. The configured dimensions are a handful of rows; the only
product taken is between them, to lay out the zero-filled result grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import day_lit, epoch_ms, run_dates, to_date


def _in_range(start: dt.date | str, end: dt.date | str) -> Column:
    return F.col("day").between(day_lit(start), day_lit(end))


def dimension_table(groups: DataFrame) -> DataFrame:
    """One row per entry of each group's list.

    Columns: ``feature_group``, ``list_position`` (from 1) and ``feature_id``.
    """
    return groups.select("feature_group", F.posexplode("feature_ids").alias("pos", "feature_id")).select(
        "feature_group", (F.col("pos") + 1).cast("int").alias("list_position"), "feature_id")


def configured_features(groups: DataFrame) -> DataFrame:
    """The distinct feature ids named in any group."""
    return dimension_table(groups).select("feature_id").distinct()


def join_dimension_grid(segments: DataFrame, pages: DataFrame) -> DataFrame:
    """Every configured segment with every configured page (both are configuration lists)."""
    return segments.select("segment", "segment_id").crossJoin(pages.select("page", "page_id"))


def filter_entity_range(events: DataFrame, pages: DataFrame, start: dt.date | str,
                        end: dt.date | str) -> DataFrame:
    """Page events of configured pages with ``start <= day <= end``, all columns, repeats kept."""
    return events.where(_in_range(start, end)).join(
        pages.select("page_id"), "page_id", "left_semi").select(*events.columns)


def members_of(members: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Distinct ``(segment_id, visitor_id)`` pairs, optionally only for the given segments.

    Pairs are shuffled once by ``visitor_id`` and de-duplicated within each
    partition, so a join on ``visitor_id`` reuses that partitioning instead of
    shuffling membership a second time.
    """
    pairs = members.select("segment_id", "visitor_id")
    if segments is not None:
        pairs = pairs.join(segments.select("segment_id"), "segment_id", "left_semi")
    return pairs.repartition("visitor_id").dropDuplicates(["segment_id", "visitor_id"])


def join_segment_members(events: DataFrame, members: DataFrame, start: dt.date | str,
                         end: dt.date | str, spread: int = 64) -> DataFrame:
    """One row per page event in the range and distinct segment listing its visitor.

    Rows cannot be reduced before this join, so visitors holding a large
    share of the events are split explicitly. A visitor is hot when it holds
    more than ``1/spread`` of the range's events, so at most ``spread``
    visitors are hot and that list is safe to broadcast. A hot visitor's
    events are spread over up to ``spread`` buckets by a hash of the row, and
    its membership rows are repeated once per bucket, so no single task
    receives all of its events. Other visitors join on ``visitor_id`` alone.
    """
    in_range = events.where(_in_range(start, end))
    # Bucket by a hash of the exported row's own values, so retries place rows identically.
    row_hash = F.xxhash64(*[c for c in ("page_id", "day", "num_events", "loaded_at") if c in events.columns])
    scoped = in_range.select("visitor_id", "page_id", "day", "num_events", row_hash.alias("row_hash"))
    per_visitor = scoped.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_visitor.agg(F.sum("n")).first()[0] or 0
    hot = per_visitor.where(F.col("n") * spread > F.lit(total)).select(
        "visitor_id", F.ceil(F.col("n") * spread / F.lit(max(total, 1))).cast("int").alias("buckets"))
    hot = F.broadcast(hot)
    buckets = F.coalesce(F.col("buckets"), F.lit(1))
    salted_events = scoped.join(hot, "visitor_id", "left").withColumn(
        "bucket", F.pmod(F.col("row_hash"), buckets))
    salted_members = members_of(members).join(hot, "visitor_id", "left").withColumn(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), (buckets - 1).cast("long"))))
    return (salted_events.join(salted_members.select("segment_id", "visitor_id", "bucket"),
                               ["visitor_id", "bucket"], "inner")
            .select("segment_id", "visitor_id", "page_id", "day", "num_events"))


def segment_item_totals(events: DataFrame, members: DataFrame, item_col: str,
                        items: DataFrame | None = None, segments: DataFrame | None = None,
                        start: dt.date | str | None = None, end: dt.date | str | None = None,
                        by_day: bool = False) -> DataFrame:
    """``sum(num_events)`` per ``(segment_id, item[, day])`` over member visitors; no zero rows.

    ``items`` (one column named ``item_col``) and ``segments`` restrict the
    result to configured ids; ``start``/``end`` restrict the days.
    """
    keys = [item_col] + (["day"] if by_day else [])
    scoped = events
    if start is not None:
        scoped = scoped.where(_in_range(start, end))
    if items is not None:
        scoped = scoped.join(items.select(item_col), item_col, "left_semi")
    per_visitor = scoped.groupBy("visitor_id", *keys).agg(F.sum("num_events").alias("n"))
    return (per_visitor.join(members_of(members, segments), "visitor_id", "inner")
            .groupBy("segment_id", *keys).agg(F.sum("n").alias("n")))


def sum_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Total page views per ``(segment_id, page_id)`` over all days, every segment and page present."""
    return segment_item_totals(events, members, "page_id").select(
        "segment_id", "page_id", F.col("n").cast("long").alias("views"))


def _zero_filled(grid: DataFrame, totals: DataFrame, keys: list[str], out: str) -> DataFrame:
    return grid.join(totals, keys, "left").withColumn(out, F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def _with_days(grid: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    return grid.withColumn("day", F.explode(run_dates(start, end)))


def page_views_by_segment(events: DataFrame, members: DataFrame, segments: DataFrame,
                          pages: DataFrame, start: dt.date | str, end: dt.date | str,
                          by_day: bool = False) -> DataFrame:
    """Views for every configured segment and page (and day when ``by_day``), 0 where none."""
    totals = segment_item_totals(events, members, "page_id", pages, segments, start, end, by_day)
    grid = join_dimension_grid(segments, pages)
    keys = ["segment_id", "page_id"]
    if by_day:
        grid, keys = _with_days(grid, start, end), keys + ["day"]
    cols = ["segment", "page"] + (["day"] if by_day else []) + ["views"]
    return _zero_filled(grid, totals, keys, "views").select(*cols)


def feature_clicks_by_segment(events: DataFrame, members: DataFrame, segments: DataFrame,
                              groups: DataFrame, start: dt.date | str, end: dt.date | str,
                              by_day: bool = False) -> DataFrame:
    """Clicks for every configured segment and each feature id named in any group, 0 where none."""
    features = configured_features(groups)
    totals = segment_item_totals(events, members, "feature_id", features, segments, start, end,
                                 by_day)
    grid = segments.select("segment", "segment_id").crossJoin(features)
    keys = ["segment_id", "feature_id"]
    if by_day:
        grid, keys = _with_days(grid, start, end), keys + ["day"]
    cols = ["segment", "feature_id"] + (["day"] if by_day else []) + ["clicks"]
    return _zero_filled(grid, totals, keys, "clicks").select(*cols)


def feature_group_clicks(events: DataFrame, members: DataFrame, segments: DataFrame,
                         groups: DataFrame, start: dt.date | str, end: dt.date | str,
                         by_day: bool = False) -> DataFrame:
    """Clicks per configured segment and group: the sum over the group's list entries.

    An id listed twice in a list counts twice and an id in two groups counts
    in both, because the sum runs over list entries rather than distinct ids.
    """
    entries = dimension_table(groups).select("feature_group", "feature_id")
    totals = segment_item_totals(events, members, "feature_id", entries.select("feature_id"),
                                 segments, start, end, by_day)
    day = ["day"] if by_day else []
    per_group = (totals.join(entries, "feature_id", "inner")
                 .groupBy("segment_id", "feature_group", *day).agg(F.sum("n").alias("n")))
    grid = segments.select("segment", "segment_id").crossJoin(groups.select("feature_group"))
    keys = ["segment_id", "feature_group"]
    if by_day:
        grid, keys = _with_days(grid, start, end), keys + ["day"]
    return _zero_filled(grid, per_group, keys, "clicks").select(
        "segment", "feature_group", *day, "clicks")


def usage_summary(events_pages: DataFrame, events_features: DataFrame, members: DataFrame,
                  segments: DataFrame, pages: DataFrame, groups: DataFrame,
                  start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Page views and group clicks in one long table ``segment, measure, item, value``."""
    views = page_views_by_segment(events_pages, members, segments, pages, start, end).select(
        "segment", F.lit("views").alias("measure"), F.col("page").alias("item"),
        F.col("views").alias("value"))
    clicks = feature_group_clicks(events_features, members, segments, groups, start, end).select(
        "segment", F.lit("clicks").alias("measure"), F.col("feature_group").alias("item"),
        F.col("clicks").alias("value"))
    return views.unionByName(clicks)


def usage_by_period(page_events: DataFrame, feature_events: DataFrame, members: DataFrame, segments: DataFrame,
                    pages: DataFrame, groups: DataFrame, period: Column, periods: Column) -> DataFrame:
    """The usage summary of many periods from one scan of each event table: ``period`` and its columns.

    ``period`` is the period that a ``day`` belongs to and ``periods`` is a
    constant array of all of them; each has a row for every segment and item. Events
    are summed by day before they are dealt to periods.
    """
    entries = dimension_table(groups).select("feature_group", "feature_id")
    views = segment_item_totals(page_events, members, "page_id", pages, segments, by_day=True).select(
        "segment_id", "day", "n", F.lit("views").alias("measure"), F.col("page_id").alias("item_id"))
    clicks = segment_item_totals(feature_events, members, "feature_id", entries, segments, by_day=True).join(
        entries, "feature_id").select("segment_id", "day", "n", F.lit("clicks").alias("measure"), F.col("feature_group").alias("item_id"))
    totals = views.unionByName(clicks).groupBy("segment_id", "measure", "item_id", period.alias("period")).agg(F.sum("n").alias("n"))
    items = pages.select(F.lit("views").alias("measure"), F.col("page").alias("item"), F.col("page_id").alias("item_id")).unionByName(
        groups.select(F.lit("clicks").alias("measure"), F.col("feature_group").alias("item"), F.col("feature_group").alias("item_id")))
    grid = segments.select("segment", "segment_id").crossJoin(items).withColumn("period", F.explode(periods))
    return _zero_filled(grid, totals, ["segment_id", "measure", "item_id", "period"], "value").select(
        "period", "segment", "measure", "item", "value")


def usage_summary_history(page_events: DataFrame, feature_events: DataFrame, members: DataFrame, segments: DataFrame,
                          pages: DataFrame, groups: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """``usage_summary`` for every seven days counted from ``start``; the last week ends at ``end``."""
    week = F.date_add(day_lit(start), (F.floor(F.datediff("day", day_lit(start)) / 7) * 7).cast("int"))
    weeks = F.filter(run_dates(start, end), lambda d: F.datediff(d, day_lit(start)) % 7 == 0)
    # Days become their week at once, so that visitors are summed by week.
    weekly = [events.where(_in_range(start, end)).withColumn("day", week) for events in (page_events, feature_events)]
    return usage_by_period(*weekly, members, segments, pages, groups, F.col("day"), weeks).withColumnRenamed("period", "week_start")


def usage_until_dates(page_events: DataFrame, feature_events: DataFrame, members: DataFrame, segments: DataFrame,
                      pages: DataFrame, groups: DataFrame, start: dt.date | str, dates: Column) -> DataFrame:
    """``usage_summary`` from ``start`` through each run date ``as_of`` of the constant array ``dates``.

    A day counts for the first run date that it is not after, and running sums
    carry it on to later ones.
    """
    in_reach = (F.col("day") >= day_lit(start)) & (F.col("day") <= F.element_at(dates, -1))
    period = F.get(F.filter(dates, lambda d: d >= F.col("day")), F.lit(0))
    found = usage_by_period(page_events.where(in_reach), feature_events.where(in_reach), members, segments, pages, groups, period, dates)
    upto = Window.partitionBy("segment", "measure", "item").orderBy("period")
    return found.select(F.col("period").alias("as_of"), "segment", "measure", "item", F.sum("value").over(upto).alias("value"))


def usage_restatements(page_events: DataFrame, feature_events: DataFrame, members: DataFrame, segments: DataFrame,
                       pages: DataFrame, groups: DataFrame, start: dt.date | str, dates: Column) -> DataFrame:
    """The usage from ``start`` through each report date of ``dates``: as published the day after, as known now, and the difference.

    An event counts now from its own day on. It was published from the first
    report that was made on or after the day it was loaded. Both are sums up
    to a date, so each event goes to one date for either, and each event table
    is read once.
    """
    loaded = F.col("loaded_at").cast("date")
    seen = {"current": F.col("day"), "published": F.when(loaded.isNotNull(), F.greatest("day", F.date_sub(loaded, 1)))}

    def counted(kind: Column, date: Column) -> Column:
        return F.struct(kind.alias("kind"), date.alias("date"))

    def first_from(day: Column) -> Column:
        return F.get(F.filter(dates, lambda d: d >= day), F.lit(0))

    def all_dates(kind: str) -> Column:
        return F.transform(dates, lambda d: counted(F.lit(kind), d))

    def dealt(events: DataFrame) -> DataFrame:
        first = [counted(F.lit(kind), first_from(day)) for kind, day in seen.items()]
        in_reach = (F.col("day") >= day_lit(start)) & (F.col("day") <= F.element_at(dates, -1))
        return events.where(in_reach).withColumn("day", F.explode(F.array(*first))).where("day.date is not null")

    periods = F.concat(*map(all_dates, seen))
    found = usage_by_period(dealt(page_events), dealt(feature_events), members, segments, pages, groups, F.col("day"), periods)
    per_date = found.groupBy(F.col("period.date").alias("report_date"), "segment", "measure", "item").agg(
        *[F.sum(F.when(F.col("period.kind") == kind, F.col("value"))).alias(kind) for kind in seen])
    upto = Window.partitionBy("segment", "measure", "item").orderBy("report_date")
    return per_date.select("report_date", "segment", "measure", "item", *[F.sum(kind).over(upto).alias(kind) for kind in ("published", "current")]
                           ).withColumn("late", F.col("current") - F.col("published"))


def usage_retention_by_segment(page_events: DataFrame, feature_events: DataFrame, members: DataFrame, segments: DataFrame,
                               start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Of each segment's visitors first seen in a week, how many were seen again in each later week.

    Weeks are seven whole days counted from ``start``. Visitors seen before it
    are never new. Each visitor is reduced to the set of their weeks before
    segments are looked up.
    """
    weeks = ((to_date(end) - to_date(start)).days + 1) // 7
    first_day = day_lit(start)
    days = page_events.select("visitor_id", "day").unionByName(feature_events.select("visitor_id", "day")).where(
        F.col("day") < F.date_add(first_day, 7 * max(weeks, 0)))
    # All days before the start are one week, -1.
    week = F.greatest(F.floor(F.datediff("day", first_day) / 7), F.lit(-1)).cast("int")
    visitors = days.groupBy("visitor_id").agg(F.collect_set(week).alias("weeks")).withColumn("cohort", F.array_min("weeks")).where("cohort >= 0")
    counts = visitors.join(members_of(members, segments), "visitor_id").select(
        "segment_id", "cohort", F.explode("weeks").alias("week")).groupBy("segment_id", "cohort", "week").agg(F.count("*").alias("n"))
    span = segments.sparkSession.range(max(weeks, 0))
    grid = segments.select("segment", "segment_id").crossJoin(span.select(F.col("id").cast("int").alias("cohort"))).withColumn(
        "week", F.explode(F.sequence("cohort", F.lit(weeks - 1))))
    new = F.first("returned").over(Window.partitionBy("segment_id", "cohort").orderBy("week"))
    return _zero_filled(grid, counts, ["segment_id", "cohort", "week"], "returned").select(
        "segment", F.date_add(first_day, F.col("cohort") * 7).alias("cohort_week"), (F.col("week") - F.col("cohort")).alias("weeks_since"),
        new.alias("visitors"), "returned")


def usage_fact(page_events: DataFrame, feature_events: DataFrame) -> DataFrame:
    """Page and feature events as one fact ``kind, visitor_id, item_id, day, num_events, loaded_at``."""
    cols = ["visitor_id", "day", "num_events", "loaded_at"]
    pages = page_events.select(F.lit("page").alias("kind"), F.col("page_id").alias("item_id"), *cols)
    features = feature_events.select(F.lit("feature").alias("kind"),
                                     F.col("feature_id").alias("item_id"), *cols)
    return pages.unionByName(features).select("kind", "visitor_id", "item_id", "day", "num_events",
                                              "loaded_at")


def date_epoch_ms(events: DataFrame) -> DataFrame:
    """Each distinct event day with its UTC midnight in epoch milliseconds, as a number and as text."""
    ms = epoch_ms(F.col("day"))
    return events.select("day").distinct().select("day", ms.alias("epoch_ms"),
                                                  ms.cast("string").alias("epoch_ms_text"))
