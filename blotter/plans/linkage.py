"""Incidents that were entered more than once under different ids.

Two entries are compared only if they share a town, lie within a day of each
other and have a phone, a word of the reporter's name or, where one of these
is missing, the type in common. How much each agreement or difference counts
is learned from the table itself: the compared pairs are counted by how they
agree, and expectation maximization splits these counts into pairs of one
incident and pairs of two. No labelled pairs are needed, and the counts stay
few however many pairs there are.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.components import materialized
from blotter.sources.tables import incident_entries

HOUR, DAY = 3600, 86_400
#: Entries are compared within spans of this many days, and with those up to a day from either end.
SPAN = 4 * DAY
#: Pairs further apart than this never record one incident.
FAR_METRES = 500

#: How two entries can agree in each field, best first; null where one of them lacks it.
LEVELS = {"phone": 2, "reporter": 4, "type": 3, "street": 2, "time": 3, "place": 3}
LEARNING_STEPS = 200


def _letters(text: str) -> Column:
    """Letters and digits of a text in lower case, null if it has none."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")
    return F.when(plain != "", plain)


def _words(text: str) -> Column:
    """The words of a name in alphabetical order, without initials."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]", "")
    return F.array_sort(F.array_distinct(F.filter(F.split(plain, r"\s+"), lambda w: F.length(w) > 1)))


def comparable(entries: DataFrame) -> DataFrame:
    """town, at (seconds) and entry: the fields of each entry in the form in which they are compared."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    entry = F.struct(
        F.col("entry_id").alias("id"),
        F.when(digits != "", digits).alias("phone"),
        _letters("reporter").alias("reporter"),
        F.coalesce(_words("reporter"), F.array().cast("array<string>")).alias("words"),
        _letters("primary_type").alias("type"),
        _letters("block").alias("street"),
        F.unix_micros("occurred_at").alias("time"),
        "x",
        "y",
    )
    at = F.unix_seconds(F.coalesce("occurred_at", "entered_at"))
    return entries.where("entry_id IS NOT NULL").select(F.coalesce(_letters("town"), F.lit("")).alias("town"), at.alias("at"), entry.alias("entry"))


def _within(limit: int, *fields: str) -> Column:
    """Whether the entries lie at most this far apart in every field; null if one lacks a field."""
    return reduce(and_, [F.abs(F.col(f"a.{f}") - F.col(f"b.{f}")) <= limit for f in fields])


def _same(field: str) -> Column:
    return F.col(f"a.{field}") == F.col(f"b.{field}")


def compared_pairs(entries: DataFrame) -> DataFrame:
    """first_id, second_id, certain and the level of each field, for every pair that may record one incident."""
    rows = comparable(entries)
    phone = F.when(F.col("entry.phone").isNotNull(), F.array(F.concat(F.lit("phone "), "entry.phone"))).otherwise(F.array().cast("array<string>"))
    known = F.concat(phone, F.transform("entry.words", lambda w: F.concat(F.lit("name "), w)))
    kind = F.array(F.concat(F.lit("type "), F.coalesce("entry.type", F.lit(""))))
    lacking = F.col("entry.phone").isNull() | F.col("entry.reporter").isNull()
    span = F.floor(F.col("at") / SPAN)
    around = F.sequence(F.floor((F.col("at") - DAY) / SPAN), F.floor((F.col("at") + DAY) / SPAN))
    asking = rows.select("town", span.alias("span"), F.explode(F.when(lacking, F.concat(known, kind)).otherwise(known)).alias("shared"), F.col("entry").alias("a"))
    offered = rows.select("town", F.explode(around).alias("span"), F.concat(known, kind).alias("each"), F.col("entry").alias("b"))
    offered = offered.select("town", "span", F.explode("each").alias("shared"), "b")

    met = asking.join(offered, ["town", "span", "shared"]).where(F.col("a.id") != F.col("b.id"))
    apart = (~_within(DAY * 1_000_000, "time")) | (~_within(FAR_METRES, "x")) | (~_within(FAR_METRES, "y"))
    strangers = ~_same("phone") & (F.col("a.reporter").isNotNull() & F.col("b.reporter").isNotNull()) & ~F.arrays_overlap("a.words", "b.words")
    met = met.where(~F.coalesce(apart, F.lit(False)) & ~F.coalesce(strangers, F.lit(False)))

    turned = (F.size("a.words") > 1) & _same("words")
    near_name = F.levenshtein("a.reporter", "b.reporter", 2) >= 0
    near_type = F.levenshtein("a.type", "b.type", 2) >= 0
    levels = {
        "phone": F.when(_same("phone"), 0).when(~_same("phone"), 1),
        "reporter": F.when(_same("reporter") | turned, 0).when(near_name, 1).when(F.arrays_overlap("a.words", "b.words"), 2).when(~_same("reporter"), 3),
        "type": F.when(_same("type"), 0).when(near_type, 1).when(~_same("type"), 2),
        "street": F.when(_same("street"), 0).when(~_same("street"), 1),
        "time": F.when(_within(HOUR * 1_000_000, "time"), 0).when(_within(6 * HOUR * 1_000_000, "time"), 1).when(F.col("a.time").isNotNull() & F.col("b.time").isNotNull(), 2),
        "place": F.when(_within(50, "x", "y"), 0).when(_within(150, "x", "y"), 1).when(_within(FAR_METRES, "x", "y"), 2),
    }
    pair = [F.least("a.id", "b.id").alias("first_id"), F.greatest("a.id", "b.id").alias("second_id")]
    pairs = met.select(F.when(F.col("town") != "", True).otherwise(False).alias("in_town"), *pair, *[level.alias(name) for name, level in levels.items()])
    agreed = [F.coalesce(F.col(name) == 0, F.lit(False)) for name in LEVELS if name != "street"]
    certain = reduce(and_, [F.col("in_town"), *agreed])
    return pairs.select("first_id", "second_id", certain.alias("certain"), *LEVELS).distinct()


def learned_weights(patterns: list[dict], steps: int = LEARNING_STEPS) -> tuple[float, dict[str, list[float]]]:
    """The log odds that a pair records one incident, and what each level of each field adds to them.

    patterns: the level of each field (null: unknown) and n, the number of
    such pairs. Fields count as independent of each other within both kinds
    of pairs; an unknown field adds nothing.
    """
    n = np.array([p["n"] for p in patterns], dtype=float)
    seen = {f: np.array([[p[f] == level for level in range(size)] for p in patterns], dtype=float) for f, size in LEVELS.items()}
    share = 0.1
    one = {f: np.array([0.9] + [0.1 / (size - 1)] * (size - 1)) for f, size in LEVELS.items()}
    two = {f: (n @ seen[f] + 1) / (n @ seen[f] + 1).sum() for f in LEVELS}
    for _ in range(steps):
        odds = np.log(share / (1 - share)) + sum(seen[f] @ np.log(one[f] / two[f]) for f in LEVELS)
        belief = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        share = float(np.clip((n @ belief + 1) / (n.sum() + 2), 1e-6, 1 - 1e-6))
        for found, weight in ((one, n * belief), (two, n * (1 - belief))):
            for f in LEVELS:
                counted = weight @ seen[f] + 0.5
                found[f] = counted / counted.sum()
    return float(np.log(share / (1 - share))), {f: np.log(one[f] / two[f]).tolist() for f in LEVELS}


def linked_entries(entries: DataFrame) -> DataFrame:
    """double_entries for any entries with the columns of incident_entries."""
    pairs = materialized(compared_pairs(entries))
    patterns = [r.asDict() for r in pairs.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).collect()]  # at most one row per combination of levels
    base, weights = learned_weights(patterns) if patterns else (0.0, {f: [0.0] * size for f, size in LEVELS.items()})
    odds = F.lit(base)
    for name, added in weights.items():
        odds = odds + F.coalesce(F.get(F.array(*[F.lit(w) for w in added]), F.col(name)), F.lit(0.0))
    belief = 1 / (1 + F.exp(-odds))
    probability = F.when(F.col("certain"), F.greatest(belief, F.lit(0.5))).otherwise(belief)
    linked = pairs.select("first_id", "second_id", probability.alias("probability")).where("probability >= 0.5")
    return linked.groupBy("first_id", "second_id").agg(F.max("probability").alias("probability"))


def double_entries(spark: SparkSession, source: str) -> DataFrame:
    """first_id, second_id, probability: pairs of entries that record the same incident, more likely than not.

    Pairs over a day or FAR_METRES apart are never listed, nor are those with
    different phones whose reporters share no word. Pairs that agree in town,
    type, reporter, phone, hour and place always are. A missing field excludes no pair.
    """
    return linked_entries(incident_entries(spark, source))
