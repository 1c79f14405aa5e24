"""Active and returning customers against brute force over all lines."""

import datetime as dt
import math
from collections import defaultdict

import pytest

import brute
from strata.queries import activity


def known(lines):
    return [r for r in lines if r["customer_id"] and r["order_date"]]


def active(lines) -> set:
    by_day = defaultdict(set)
    for r in known(lines):
        by_day[r["order_date"]].add(r["customer_id"])

    def count(day, length):
        return len(set().union(*[by_day.get(day - dt.timedelta(n), ()) for n in range(length + 1)]))

    ever, out = set(), set()
    for day in sorted(by_day):
        ever |= by_day[day]
        out.add((day, *[count(day, n) for n in (30, 180, 365)], len(ever)))
    return out


def returning(lines) -> dict:
    months, sales = defaultdict(set), defaultdict(list)
    for r in known(lines):
        months[r["customer_id"]].add(r["order_date"].replace(day=1))
    for r in known(lines):
        key = min(months[r["customer_id"]]), r["order_date"].replace(day=1)
        sales[key] += [r["sales"]] if r["sales"] is not None and not math.isnan(r["sales"]) else []
    cohorts, out = defaultdict(list), {}
    for m in months.values():
        cohorts[min(m)].append(m)
    for first, month in sales:
        cohort = cohorts[first]
        since = (month.year - first.year) * 12 + month.month - first.month
        total = pytest.approx(math.fsum(sales[first, month]), abs=1e-6) if sales[first, month] else None
        out[first, since] = (len(cohort), sum(month in m for m in cohort), total)
    return out


def check(active_rows, retention_rows, lines):
    for rows, expected in ((active_rows, active(lines)), (retention_rows, returning(lines))):
        found = [tuple(r) for r in rows.collect()]
        assert len(found) == len(expected)
        assert (set(found) if isinstance(expected, set) else {r[:2]: r[2:] for r in found}) == expected


def test_borders_of_windows_and_missing_values(spark):
    start = dt.date(2016, 1, 31)
    # Orders on the last day of a window, the day after it, and on the day on which an earlier one runs out.
    days = [("A", 0), ("A", 0), ("A", 30), ("A", 61), ("A", 427), ("B", 31), ("B", 211), ("B", 392), ("C", 30), ("", 5), (None, 5), ("a", 61), ("D", None)]
    sales = [1.5, None, math.nan, -4.0]
    rows = [(c, None if n is None else start + dt.timedelta(n), sales[i % 4]) for i, (c, n) in enumerate(days)]
    silver = spark.createDataFrame(rows, "customer_id string, order_date date, sales double")
    lines = [dict(zip(silver.columns, r)) for r in rows]
    check(activity.active_by_day(silver), activity.retention(silver), lines)
    none = silver.limit(0)
    assert activity.active_by_day(none).isEmpty() and activity.retention(none).isEmpty()


def test_jobs_cover_all_deliveries(spark, odd):
    check(activity.active_customers(spark, odd), activity.customer_retention(spark, odd), brute.silver(odd))
