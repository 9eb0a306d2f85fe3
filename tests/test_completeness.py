import datetime as dt
import random

from ratesignals.operators.completeness import series_gaps
from ratesignals.operators.rates_in_force import attach_rates, rates_in_force

DAY = dt.timedelta(days=1)
MONTHS = {"M": 1, "Q": 3, "A": 12}


def first_day(date, freq):
    return date if freq == "D" else date.replace(month=(date.month - 1) // MONTHS[freq] * MONTHS[freq] + 1, day=1)


def next_period(date, freq):
    return date + DAY if freq == "D" else first_day(date + 31 * MONTHS[freq] * DAY, freq)


def plain_gaps(rows):
    gaps = []
    for series in {(a.upper(), f) for _, f, a, *_ in rows if f in "DMQA"}:
        own = [(d, i, v if s != "M" else None) for i, f, a, s, d, v in rows if (a.upper(), f) == series and d]
        valid = [r for r in own if r[2] is not None]
        covered, delivered = {first_day(r[0], series[1]) for r in valid}, {first_day(r[0], series[1]) for r in own}
        at, gap = min(covered, default=None), []
        while covered and at <= max(covered):
            if at not in covered:
                gap.append(at)
            elif gap:
                before, after = max(r for r in valid if r[0] < gap[0]), min((r for r in valid if r[0] >= at), key=lambda r: (r[0], -r[1]))
                gaps.append((*series, gap[0], gap[-1], len(gap), len(delivered & set(gap)), before[2], after[2]))
                gap = []
            at = next_period(at, series[1])
    return sorted(gaps)


def test_gaps_equal_a_walk_through_all_periods(spark):
    """Made-up rows with repeats, missing values, missing dates and an unknown frequency."""
    draw = random.Random(2)
    rows = []
    for freq, step in (("D", 1), ("M", 20), ("Q", 70), ("A", 300), ("W", 7)):
        for area in ("AA", "aa", "BB"):
            rows += [(freq, area, draw.choice(["A", "A", "M", None]), dt.date(1968, 11, 5) + draw.randrange(60) * step * DAY, draw.choice([1.5, 2.0, 3.25, None])) for _ in range(40)]
    rows += [("D", "CC", "A", None, 1.0), ("D", "DD", "M", dt.date(2020, 1, 1), 1.0)]
    draw.shuffle(rows)
    rows = [(k, *r) for k, r in enumerate(rows)]
    typed = spark.createDataFrame(rows, "record_id long, freq_code string, ref_area_code string, obs_status_code string, period_date date, value double")
    found = sorted(map(tuple, series_gaps(typed).collect()))
    assert found == plain_gaps(rows) and len(found) > 30
    assert series_gaps(typed.limit(0)).count() == 0


def test_rate_in_force_equals_a_search(spark):
    draw = random.Random(4)
    freqs = {"AA": "D", "BB": "M", "CC": "Q", "DD": "A"}
    rates = {(a, dt.date(2020, 1, 1) + draw.randrange(900) * DAY): draw.random() for a in freqs for _ in range(30)}
    records = [(k, draw.choice([*freqs, "??", None]), draw.choice([None, *[dt.date(2019, 9, 1) + draw.randrange(1500) * DAY] * 9])) for k in range(500)]
    expected = {}
    for k, area, date in records:
        known = [d for a, d in rates if a == area and date and (d if freqs[a] == "D" else next_period(first_day(d, freqs[a]), freqs[a]) - DAY) <= date]
        expected[k] = (k, area, date, *((rates[area, max(known)], max(known), (date - max(known)).days) if known else (None,) * 3))
    per_date = spark.createDataFrame([(*key, v) for key, v in rates.items()], "ref_area_code string, period_date date, value double")
    known = rates_in_force(per_date, spark.createDataFrame(list(freqs.items()), "ref_area_code string, freq_code string"))
    table = spark.createDataFrame(records, "id long, ref_area_code string, record_date date")
    assert {r["id"]: tuple(r) for r in attach_rates(table, known).collect()} == expected
    assert attach_rates(table, known.limit(0)).where("policy_rate is null").count() == len(records)
