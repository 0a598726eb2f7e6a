"""Payment allocation on hand-worked cases, against SQL and by its laws.  All amounts are made up."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from compare import diff, duck
from histovault.operators import spread
from histovault.plans.settlement import PAYMENT_ALLOCATION, payment_allocation
from staging_builder import ts, write_staging


def bill(day, amount, service="MOBILE", user=1, period="2013-01"):
    return dict(user_id=user, created_at=ts(f"2013-01-{day:02}"), sum=Decimal(amount), service=service, billing_period=period)


def pay(day, amount, number, user=1):
    return dict(user_id=user, pay_date=ts(f"2013-01-{day:02}"), sum=Decimal(amount), pay_doc_num=number)


CASES = {
    "oldest first, in part": ([bill(1, 10, "A"), bill(2, 20, "B")], [pay(3, 15, 1), pay(4, 5, 2)],
                              [("A", 1, 10), ("B", 1, 5), ("B", 2, 5), ("B", None, 10)]),
    "paid before the bill": ([bill(9, 10, "A")], [pay(1, 30, 1)], [("A", 1, 10)]),
    "no payment": ([bill(1, 10, "A")], [], [("A", None, 10)]),
    "a refund takes money in its turn": ([bill(1, 10, "A"), bill(5, 10, "B")], [pay(1, 15, 1), pay(3, -4, 2), pay(6, 4, 3)],
                                         [("A", 1, 10), ("B", 1, 1), ("B", 3, 4), ("B", None, 5)]),
    "a negative line gives money in its turn": ([bill(1, 10, "A"), bill(2, -4, "B"), bill(4, 10, "C")], [pay(1, 3, 1), pay(3, 9, 2)],
                                                [("A", 1, 3), ("A", 2, 3), ("C", 2, 6), ("C", None, 4)]),
    "ties": ([bill(1, 5, "B"), bill(1, 5, "A"), bill(1, -1, "C")], [pay(1, -2, 1), pay(1, 6, 2), pay(1, 3, 3)],
             [("A", 2, 5), ("B", 2, 1), ("B", 3, 3)]),
    "the latest state counts": ([bill(1, 10, "A"), bill(2, 7, "A"), bill(3, 0, "B")], [pay(1, 9, 1), pay(2, 5, 1), pay(2, 9, 2, None)],
                                [("A", 1, 5), ("A", None, 2)]),
}


@pytest.mark.parametrize("busiest", [0, 1000])
def test_hand_worked_cases(spark, tmp_path, monkeypatch, busiest):
    monkeypatch.setattr(spread, "BUSIEST_KEYS", busiest)
    bills, payments, expected = [], [], []
    for user, (billed, paid, rows) in enumerate(CASES.values(), 1):
        bills += [{**b, "user_id": user} for b in billed]
        payments += [{**p, "user_id": p["user_id"] and user, "pay_doc_num": user * 100 + p["pay_doc_num"]} for p in paid]
        expected += [(user, service, number and user * 100 + number, Decimal(amount)) for service, number, amount in rows]
    found = payment_allocation(spark, write_staging(str(tmp_path), stg_billing=bills, stg_payment=payments))
    assert Counter(map(tuple, found.select("user_id", "service", "pay_doc_num", "amount").collect())) == Counter(expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_allocation_matches_sql(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    _, only_spark, only_sql, n_spark, n_sql = diff(payment_allocation(spark, folder), duck(folder), PAYMENT_ALLOCATION)
    assert (only_spark, only_sql) == ([], []) and n_spark == n_sql > 0
