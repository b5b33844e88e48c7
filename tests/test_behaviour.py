"""Reports on behaviour over time against brute-force versions over small samples."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from conftest import data_dir, normalized
from paysift import queries
from paysift.operators import arrivals
from paysift.sources.raw import table_path

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def payments(spark, root):
    """De-duplicated payments with a date, as rows."""
    return queries.payments_deduped(spark, root).where("date IS NOT NULL").collect()


def _by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_categories_bought_together(spark, root):
    users = {r["id"] for r in queries.users_clean(spark, root).collect()}
    baskets = defaultdict(set)
    for r in queries.transactions_with_category(spark, root).collect():
        if r["date"] is not None and r["description"] is not None and r["client_id"] in users:
            baskets[r["client_id"], r["date"].astimezone(dt.timezone.utc).date()].add(r["description"])
    single = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b, key=str.encode), 2))
    want = [(a, b, n, n * len(baskets) / single[a] / single[b]) for (a, b), n in pairs.items()]
    found = queries.categories_bought_together(spark, root)
    assert normalized(found.collect()) == normalized(want)
    assert found.columns == ["category_a", "category_b", "baskets", "lift"]


def test_customer_retention_cohorts(spark, root, payments):
    users = {r["id"] for r in queries.users_clean(spark, root).collect()}
    months = defaultdict(set)
    for p in payments:
        if p["client_id"] in users:
            day = p["date"].astimezone(dt.timezone.utc)
            months[p["client_id"]].add(day.year * 12 + day.month - 1)
    size, active = Counter(min(m) for m in months.values()), Counter((min(m), x - min(m)) for m in months.values() for x in m)
    want = [(dt.date(c // 12, c % 12 + 1, 1), after, size[c], n, n / size[c]) for (c, after), n in active.items()]
    found = queries.customer_retention_cohorts(spark, root).collect()
    assert normalized(found) == normalized(want)
    begun = [r for r in found if r["months_after"] == 0]
    assert all(r["retention"] == 1 for r in begun) and sum(r["cohort_customers"] for r in begun) == len(months)


def _late(receipts, dates):
    """The report's rows from (payment id, time of arrival) and dates by payment id."""
    first, days = {}, defaultdict(lambda: ([], [], 0))
    for i, at in sorted((i, at) for i, at in receipts if at is not None and i in dates):
        delays, gaps, n = days[at.astimezone(dt.timezone.utc).date()]
        if i in first:
            gaps.append((at - first[i]) // dt.timedelta(seconds=1))
        else:
            first[i], n = at, n + 1
            if dates[i] is not None:
                delays.append((at - dates[i]) // dt.timedelta(seconds=1))
        days[at.astimezone(dt.timezone.utc).date()] = delays, gaps, n
    return [(day, n, sum(d > 3600 for d in delays), min((d for d in delays if 100 * sum(x <= d for x in delays) >= 99 * len(delays)), default=None),
             max(delays, default=None), len(gaps), max(gaps, default=None)) for day, (delays, gaps, n) in days.items()]


def test_late_arrival_report(spark, root):
    receipts = [tuple(r) for r in spark.read.parquet(table_path(root, "txn_receipts")).select("txn_id", "received_at").collect()]
    dates = {r["id"]: r["date"] for r in queries.payments_deduped(spark, root).collect()}
    assert normalized(queries.late_arrival_report(spark, root).collect()) == normalized(_late(receipts, dates))


def test_late_arrivals_by_hand(spark):
    # Made-up arrivals: equal times, a payment without a date, an unknown payment, a clock that runs ahead, and very many on one day.
    noon = dt.datetime(2019, 1, 1, 12, tzinfo=dt.timezone.utc)
    dates = {1: noon, 2: None, 3: noon + 10 * HOUR, **{100 + i: noon for i in range(150)}}
    receipts = [(1, noon), (1, noon), (1, noon + DAY), (2, noon), (9, noon), (3, noon), (1, None)] + [(100 + i, noon + i * HOUR / 10) for i in range(150)]
    table = arrivals.late_arrival_report(
        spark.createDataFrame(receipts, "txn_id long, received_at timestamp"), spark.createDataFrame(list(dates.items()), "id long, date timestamp"))
    assert normalized(table.collect()) == normalized(_late(receipts, dates))


def _month(when):
    day = when.astimezone(dt.timezone.utc)
    return day.year * 12 + day.month - 1


def test_recurring_payments(spark, root, payments):
    users = {r["id"] for r in queries.users_clean(spark, root).collect()}
    pairs = defaultdict(lambda: defaultdict(list))
    for p in payments:
        if p["client_id"] in users:
            pairs[p["client_id"], p["merchant_id"]][_month(p["date"])].append(p["amount"])
    want = []
    for pair, months in pairs.items():
        for first in (m for m in months if m - 1 not in months):
            last = first
            while last + 1 in months:
                last += 1
            amounts = [a for m in range(first, last + 1) for a in months[m]]
            if last - first >= 5:
                known = [a for a in amounts if a is not None]
                want.append((*pair, *(dt.date(m // 12, m % 12 + 1, 1) for m in (first, last)), last - first + 1, len(amounts), sum(known) if known else None))
    assert normalized(queries.recurring_payments(spark, root).collect()) == normalized(want)


def test_customer_lifetime_summary(spark, root):
    cards = Counter(r["client_id"] for r in queries.cards_clean(spark, root).collect())
    paid = _by(queries.payments_deduped(spark, root).collect(), "client_id")
    want = []
    for user in queries.users_clean(spark, root).collect():
        rows = paid.get(user["id"], [])
        dates, amounts = ([r[c] for r in rows if r[c] is not None] for c in ("date", "amount"))
        refunds = [a for a in amounts if a < 0]
        want.append((*user, cards[user["id"]], len(rows), min(dates, default=None), max(dates, default=None), len(set(map(_month, dates))),
                     sum(amounts) if amounts else None, len(refunds), -sum(refunds)))
    assert normalized(queries.customer_lifetime_summary(spark, root).collect()) == normalized(want)


def test_reconcile_receipts(spark, root):
    receipts = spark.read.parquet(table_path(root, "txn_receipts")).collect()
    stored = Counter(r["id"] for r in queries.clean_transactions(spark, root).select("id").collect())
    received = _by(receipts, "txn_id")
    want = []
    for i in stored.keys() | received.keys():
        times = [r["received_at"] for r in received.get(i, []) if r["received_at"] is not None]
        if len(received.get(i, [])) != stored[i]:
            want.append((i, len(received.get(i, [])), stored[i], min(times, default=None), max(times, default=None)))
    got = queries.reconcile_receipts(spark, root).collect()
    assert normalized(got) == normalized(want)
    assert sum(r["received"] - r["stored"] for r in got) == len(receipts) - sum(stored.values())
