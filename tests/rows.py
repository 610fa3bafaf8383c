"""Generated landing order rows (made up for the tests) with the dirty cases of real feeds:
re-delivered snapshots, moved purchase days, exact repeats, null keys, blank ids and
unreadable purchase times."""

from __future__ import annotations

import datetime as dt
import random

from layercake.sources import landing

START = dt.date(2017, 5, 1)


def order_rows(n_orders: int = 40, days: int = 6, seed: int = 3) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n_orders):
        oid = f"o{i:03d}" if i % 17 else ""
        cust = None if i % 13 == 5 else f"c{rnd.randrange(12)}"
        day = START + dt.timedelta(days=rnd.randrange(days))
        t = dt.datetime.combine(day, dt.time(rnd.randrange(24), rnd.randrange(60)))
        text = t.strftime("%Y-%m-%d %H:%M:%S") if i % 11 else t.strftime("%Y-%m-%dT%H:%M:%S")
        if i % 19 == 7:
            text = "2017-02-30 00:00:00"
        snaps = 1 + rnd.randrange(3)
        for s in range(snaps):
            status = ["created", "approved", " Shipped", "delivered"][min(s + rnd.randrange(2), 3)]
            seen = dt.datetime.combine(day, dt.time(23)) + dt.timedelta(hours=5 * s + rnd.randrange(3))
            moved = text
            if s == snaps - 1 and i % 7 == 3:
                later = t + dt.timedelta(days=1 + rnd.randrange(2))
                moved = later.strftime("%Y-%m-%d %H:%M:%S")
            row = (oid if i % 23 != 9 else None, cust, status, moved, None, None, None, None,
                   f"landing/orders/f{s}.csv", seen)
            rows.append(row)
            if rnd.random() < 0.15:
                rows.append(row)
    return rows


def orders_frame(spark, **kw):
    return spark.createDataFrame(order_rows(**kw), landing.ORDERS)
