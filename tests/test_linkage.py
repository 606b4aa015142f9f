"""Entries made twice are found without labels, and pairs that can't be one incident never are. All names and phones are made up."""

import random
from datetime import datetime, timedelta

import duckdb

from blotter.plans.linkage import double_entries, linked_entries

SCHEMA = "entry_id long, entered_at timestamp, occurred_at timestamp, town string, block string, x long, y long, primary_type string, reporter string, phone string"


def made_up_entries(draw, n):
    """Entries of one town, and every eighth of them again in other words, with its number raised by 10,000."""
    names = [draw.choice("BDFGKLMNPRST") + draw.choice("aeiou") + "".join(draw.choices("lmnrstdk", k=4)) for _ in range(300)]
    rows = []
    for i in range(n):
        at = datetime(2024, 1, 1) + timedelta(minutes=draw.randrange(60 * 24 * 90))
        x, y, kind = draw.randrange(4000), draw.randrange(4000), draw.choice(["Theft", "Battery", "Fraud", "Assault"])
        first, last, phone = draw.choice(names), draw.choice(names), f"000-{draw.randrange(10**7):07d}"
        rows.append((i, at, at, "Town", f"{x // 100} N ST", x, y, kind, f"{first} {last}", phone))
        if i % 8 == 0:
            name = draw.choice([f"{last}, {first}", f"{first[0]}. {last}", f"{first} {last}"])
            again = at + timedelta(minutes=draw.randrange(50))
            rows.append((i + 10_000, at, again, "Town", f"{x // 100} n st ", x + 20, y - 30, kind.upper(), name, draw.choice([phone, phone.replace("-", " "), None])))
    return rows


def test_planted_pairs_are_found_and_little_else(spark):
    rows = made_up_entries(random.Random(4), 2000)
    found = {(r[0], r[1]) for r in linked_entries(spark.createDataFrame(rows, SCHEMA)).collect()}
    planted = {(i, i + 10_000) for i in range(0, 2000, 8)}
    assert len(found & planted) >= 0.95 * len(planted)
    assert len(found - planted) <= 0.05 * len(planted)


ALIKE = """
WITH e AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, regexp_replace(lower(reporter), '[^a-z0-9]', '', 'g') AS name,
                  regexp_replace(lower(primary_type), '[^a-z0-9]', '', 'g') AS kind FROM read_parquet('{}/incident_entries.parquet'))
SELECT DISTINCT a.entry_id, b.entry_id FROM e a JOIN e b ON a.entry_id < b.entry_id AND a.town = b.town AND a.digits = b.digits AND a.name = b.name AND a.kind = b.kind
WHERE a.digits <> '' AND a.name <> '' AND a.kind <> '' AND abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) <= 3600000000
  AND abs(a.x - b.x) <= 50 AND abs(a.y - b.y) <= 50"""


def test_pairs_alike_in_everything_are_always_listed(spark, medium_tables, odd_tables):
    for tables in (medium_tables, odd_tables):
        found = [tuple(r) for r in double_entries(spark, tables).collect()]
        pairs = {(first, second) for first, second, _ in found}
        assert len(pairs) == len(found) and all(first < second and 0.5 <= p <= 1 for first, second, p in found)
        assert set(duckdb.sql(ALIKE.format(tables)).fetchall()) <= pairs


def test_pairs_too_far_apart_and_strangers_are_not_listed(spark):
    at = datetime(2024, 1, 5)
    base = (at, at, "Town", "1 N ST", 0, 0, "Theft", "Mara Lind", "000-1")
    others = [
        (at, at + timedelta(days=1, seconds=1), *base[2:]),
        (*base[:4], 501, *base[5:]),
        (*base[:7], "Tomas Rell", "000-2"),
    ]
    for other in others:
        assert linked_entries(spark.createDataFrame([(1, *base), (2, *other)], SCHEMA)).collect() == []
    twins = linked_entries(spark.createDataFrame([(1, *base), (2, *base), (2, *base)], SCHEMA)).collect()
    assert [(r[0], r[1]) for r in twins] == [(1, 2)]
    assert linked_entries(spark.createDataFrame([], SCHEMA)).collect() == []
