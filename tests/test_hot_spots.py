"""Crowded areas against a clustering that compares all entries, and the plan of the search for repeats."""

import random

from blotter.plans.hot_spots import crowded_areas, repeat_risk

SCHEMA = "entry_id long, x long, y long"


def clusters(entries, metres, least):
    """Areas of (entry_id, x, y) rows by comparing every two of them."""
    near = {a: {b for b in entries if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= metres**2} for a in entries}
    dense = {a for a in entries if len(near[a]) >= least}
    areas, left = [], set(dense)
    while left:
        area, waiting = set(), [left.pop()]
        while waiting:
            a = waiting.pop()
            area.add(a)
            found = near[a] & left
            left -= found
            waiting += found
        xs, ys = [a[1] for a in area], [a[2] for a in area]
        areas.append((min(area)[0], len(area), len(set().union(*(near[a] for a in area))), min(xs), max(xs), min(ys), max(ys)))
    return sorted(areas)


def test_areas_equal_a_comparison_of_all_entries(spark):
    draw = random.Random(8)
    entries = []
    for _ in range(12):
        x, y = draw.randint(-900, 900), draw.randint(-900, 900)
        entries += [(x + int(draw.gauss(0, 60)), y + int(draw.gauss(0, 60))) for _ in range(draw.randint(5, 45))]
    entries += [(i * 70, 1500) for i in range(30)] * 3 + [(5000, 5000)] * 200  # a chain of corners, and one busy spot
    entries += [(draw.randint(-2000, 2000), draw.randint(-2000, 2000)) for _ in range(150)]
    rows = [(i, *place) for i, place in enumerate(entries)]
    for metres, least in ((100, 10), (100, 4), (37, 5), (1, 3)):
        table = spark.createDataFrame([*rows, (9999, None, 5), (9998, 5, None)], SCHEMA)
        assert sorted(map(tuple, crowded_areas(table, metres, least).collect())) == clusters(rows, metres, least)
    assert crowded_areas(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeats_are_found_without_comparing_all_entries(spark):
    rows = spark.sql("SELECT id AS x, id AS y, timestamp'2024-01-01' AS occurred_at, 'Theft' AS primary_type FROM range(9)")
    plan = repeat_risk(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_copies_of_places_are_not_sent_to_every_executor(spark):
    rows = spark.sql("SELECT id AS entry_id, id AS x, id AS y, timestamp'2024-01-01' + make_dt_interval(int(id)) AS occurred_at, 'Theft' AS primary_type FROM range(90)")
    plan = repeat_risk(rows)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and all("strategy=merge" in line for line in joins)
