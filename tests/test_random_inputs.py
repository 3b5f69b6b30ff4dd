"""Generated inputs with many NULLs and ties against brute-force Python statements."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from promolake.operators.cleanse import cleanse_promotion_sales, star_join_calendar_store
from promolake.operators.daysplit import weekday_weekend_sales
from promolake.operators.promotions import current_promotions
from tests.fixtures import CALENDAR_DDL, FACT_1997_DDL, STORE_DDL

PROMOTION_DDL = "promotion_id BIGINT, cost DECIMAL(10,4), promotion_name STRING, last_update_date TIMESTAMP_NTZ"


def _maybe(rng, value, p=0.25):
    return None if rng.random() < p else value


def _promotions(rng, n):
    stamps = [dt.datetime(1998, 1, d) for d in (1, 2, 3)]
    return [
        (rng.randint(0, 6), _maybe(rng, D(rng.choice([5, 10, 20]))), _maybe(rng, rng.choice(["a", "b", "B"])),
         _maybe(rng, rng.choice(stamps)))
        for _ in range(n)
    ]


def _key(v):
    return (v is not None, v)


def _current(rows):
    best = {}
    for r in rows:
        rank = (_key(r[3]), _key(r[1]), _key(r[2]))
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_current_versions_match_a_brute_force_choice(spark):
    rng = random.Random(11)
    rows = _promotions(rng, 400)
    got = {r["promotion_id"]: (r["cost"], r["promotion_name"], r["last_update_date"])
           for r in current_promotions(spark.createDataFrame(rows, PROMOTION_DDL)).collect()}
    expected = {k: (v[1], v[2], v[3]) for k, v in _current(rows).items()}
    assert got == expected


def test_day_split_matches_a_brute_force_outer_pairing(spark):
    rng = random.Random(5)
    promotions = _promotions(rng, 30)
    stores = [(s, _maybe(rng, rng.randint(1, 3))) for s in range(1, 7)]
    names = ["Saturday", "Sunday", "Monday", "saturday", "Sunday ", None]
    calendar = [(t, dt.date(1998, 1, 1), rng.choice(names), _maybe(rng, rng.choice(["January", "May"])),
                 _maybe(rng, rng.choice([1997, 1998]), 0.1)) for t in range(1, 9)]
    facts = [(1, rng.randint(0, 10), 1, _maybe(rng, rng.randint(-1, 7), 0.1), rng.randint(1, 8),
              _maybe(rng, D(rng.randint(-5, 50)), 0.15), D(0), D(1), None) for _ in range(600)]

    promotion_df = spark.createDataFrame(promotions, PROMOTION_DDL)
    got = weekday_weekend_sales(star_join_calendar_store(
        cleanse_promotion_sales(promotion_df, spark.createDataFrame(facts, FACT_1997_DDL)),
        spark.createDataFrame(calendar, CALENDAR_DDL), spark.createDataFrame(stores, STORE_DDL)))

    current = {k: v for k, v in _current([p for p in promotions if p[0] > 0]).items()}
    days = {c[0]: c for c in calendar}
    regions = dict(stores)
    halves = {"wd": defaultdict(lambda: None), "we": defaultdict(lambda: None)}
    seen = {"wd": set(), "we": set()}
    for _, time_id, _, promo, store_id, amount, *_ in facts:
        if promo is None or promo <= 0 or promo not in current or time_id not in days or store_id not in regions:
            continue
        _, _, day, month, year = days[time_id]
        if day is None:
            continue
        side = "we" if day in ("Saturday", "Sunday") else "wd"
        key = (promo, regions[store_id], year, month, current[promo][1])
        seen[side].add(key)
        if amount is not None:
            halves[side][key] = (halves[side][key] or 0) + amount
    expected = []
    for key in seen["wd"] | seen["we"]:
        wd, we = halves["wd"][key] or D(0), halves["we"][key] or D(0)
        if any(v is None for v in key):
            # NULL keys never pair, so each half is its own row.
            if key in seen["wd"]:
                expected.append((*key, wd, D(0)))
            if key in seen["we"]:
                expected.append((*key, D(0), we))
        else:
            expected.append((*key, wd, we))

    def norm(rows):
        return sorted((tuple(v.normalize() if isinstance(v, D) else v for v in r) for r in rows),
                      key=lambda t: tuple(_key(v) for v in t))

    assert norm(tuple(r) for r in got.collect()) == norm(expected)
