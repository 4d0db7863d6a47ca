"""Price elasticities against a regression with one column per store and week."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tillroll.plans.elasticity import product_price_elasticity, run_product_price_elasticity
from tillroll.sources.tables import RECEIPT_LINES, read_table


def regressions(lines):
    """Per product the number of store-weeks and the elasticity, by least squares over all columns at once."""
    sums = defaultdict(lambda: defaultdict(lambda: [0, Decimal(0)]))
    for r in lines:
        if r.store_id is not None and r.good_name is not None and (r.s_count or 0) > 0 and (r.s_sum or 0) > 0:
            cell = sums[r.good_name][r.store_id, r.sales_date - dt.timedelta(r.sales_date.weekday())]
            cell[0] += r.s_count
            cell[1] += r.s_sum
    for good, cells in sums.items():
        columns = {key: n for n, key in enumerate({("store", s) for s, _ in cells} | {("week", w) for _, w in cells})}
        fixed = np.zeros((len(cells), len(columns)))
        for row, (store, week) in enumerate(cells):
            fixed[row, [columns["store", store], columns["week", week]]] = 1
        logs = np.array([[math.log(amount / units), math.log(units)] for units, amount in cells.values()])
        price, units = (logs - fixed @ np.linalg.lstsq(fixed, logs, rcond=1e-11)[0]).T
        yield good, len(cells), price @ units / (price @ price) if price @ price >= 1e-9 else None


def assert_equal_regressions(found, lines):
    want = {good: (n, value) for good, n, value in regressions(lines)}
    rows = found.collect()
    assert len(rows) == len(want)
    for r in rows:
        n, value = want[r.good_name]
        assert r.n_store_weeks == n
        assert r.elasticity == (value if value is None else pytest.approx(value, rel=1e-6, abs=1e-7))
    return want


def test_equals_a_full_regression(spark, data_dir):
    lines = read_table(spark, data_dir, "receipt_lines").collect()
    assert_equal_regressions(run_product_price_elasticity(spark, data_dir), lines)


def test_recovers_made_up_elasticities_from_groups_of_stores(spark):
    draw, rows, start = random.Random(3), [], dt.date(2023, 12, 25)
    for store in range(12):
        for week in range(20):
            day = start + dt.timedelta(7 * week + draw.randrange(7))
            for good, elasticity in (("tea", -2.0), ("rice", 0.5)):
                if draw.random() < 0.6:
                    price = draw.uniform(1, 3)
                    units = round(1e6 * (1 + store) * (2 + math.sin(week)) * price**elasticity)
                    rows.append((1, day, store, good, units, Decimal(f"{units * price:.2f}"), None))
            # One price everywhere, and prices that only the stores and weeks set.
            rows.append((1, day, store, "salt", 1 + week, Decimal(2 + 2 * week), None))
            rows.append((1, day, store, "milk", 10, Decimal(10 * 2 ** (store % 3 + week % 4)), None))
    rows += [(1, start, 3, "once", 5, Decimal(7), None), (1, start, None, "tea", 5, Decimal(7), None), (1, start, 3, "returned", -1, Decimal(-7), None)]
    sales = spark.createDataFrame(rows, RECEIPT_LINES)
    want = assert_equal_regressions(product_price_elasticity(sales, stores_per_task=3), sales.collect())
    assert want["tea"][1] == pytest.approx(-2, abs=1e-3) and want["rice"][1] == pytest.approx(0.5, abs=1e-3)
    assert [want[good][1] for good in ("salt", "milk", "once")] == [None] * 3 and len(want) == 5
    assert product_price_elasticity(sales.limit(0)).count() == 0
