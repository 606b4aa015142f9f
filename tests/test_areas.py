"""Entries on borders, at corners and in notches of an area."""

from blotter.plans.areas import incidents_by_area

BORDERS = "area_id long, border array<struct<x: long, y: long>>"


def totals(spark, places, areas):
    entries = spark.createDataFrame([(x, y, " Theft") for x, y in places], "x long, y long, primary_type string")
    found = incidents_by_area(entries, spark.createDataFrame(areas, BORDERS))
    return {r["area_id"]: r["total"] for r in found.collect()}


def test_borders_belong_to_both_areas_and_notches_to_none(spark):
    west = [(0, 0), (1000, 0), (1000, 2500), (500, 1000), (0, 2500)]  # with a notch from above
    east = [(1000, 2500), (2000, 2500), (2000, 0), (1000, 0)]  # in the other direction
    areas = [(1, west), (2, east), (2, east), (3, west[:2]), (4, None), (5, [*west, None]), (6, [*west, (None, 1)])]
    assert totals(spark, [(1000, 700)], areas) == {1: 1, 2: 1}
    assert totals(spark, [(500, 1000), (0, 0), (0, 2500)], areas) == {1: 3}
    assert totals(spark, [(500, 1001), (500, 2500), (-1, 0), (1, -1), (None, 5)], areas) == {}
    assert totals(spark, [(100, 1000), (900, 1000), (1500, 1000), (1500, 1000)], areas) == {1: 2, 2: 2}
