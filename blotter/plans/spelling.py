"""Families of near spellings among report keys.

Within one report, two keys link when their letter forms are equal, or
when they have the same number of space-separated words and every word
pair (compared by letter form) is equal or one word is a prefix, at least
four letters long, of the other. A letter form keeps only the letters of
the canonical decomposition, so accents drop away. Keys with an empty
letter form link to nothing. Families are the connected components.

Equal letter forms link every key to the smallest key of its form. Keys that
the word rule links begin each of their words with the same four letters, so
keys are grouped by those beginnings. Within a group of such near spellings
each key is held against the others at once, and only the links that join
the families are returned.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.letters import letter_form_udf, word_forms_udf
from blotter.operators.components import connected_components, materialized
from blotter.operators.outcomes import explode_outcomes, outcome_columns, with_line_outcomes
from blotter.operators.aggregates import sum_by
from blotter.plans.csv_reports import csv_report, csv_split_view
from blotter.sources.reports import write_report
from blotter.sources.tables import incident_lines

MIN_PREFIX = 4


def spelling_groups(keys: DataFrame) -> DataFrame:
    """report, key, group, size for a table of distinct (report, key) rows."""
    forms = keys.select(
        "report", "key", letter_form_udf("key").alias("form"), word_forms_udf("key").alias("words")
    ).withColumn("n", F.size("words"))
    forms = materialized(forms)
    linkable = forms.where(F.col("form") != "")

    same_form = linkable.groupBy("report", "form").agg(F.min("key").alias("rep"))
    form_edges = linkable.join(same_form, ["report", "form"]).select(
        "report", F.col("key").alias("src"), F.col("rep").alias("dst")
    )

    word_edges = _word_rule_edges(linkable)
    edges = form_edges.unionByName(word_edges).where(F.col("src") != F.col("dst"))
    vertices = forms.select("report", "key")
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("report", "group").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, ["report", "group"]).select("report", "key", "group", "size")


def _spelling_links(keys: pd.DataFrame) -> pd.DataFrame:
    """src, dst: links that join all keys of a group which the word rule relates, directly or through others."""
    keys = keys.sort_values("key").reset_index(drop=True)
    columns = [np.unique(column, return_inverse=True) for column in zip(*keys["words"], strict=True)]
    family, links = np.arange(len(keys)), []
    waiting = np.ones(len(keys), dtype=bool)
    while len(np.unique(family[waiting])) > 1:
        sizes = np.bincount(family, minlength=len(keys))
        at = np.flatnonzero(waiting)[np.argmin(sizes[family[waiting]])]
        waiting[at] = False
        near = np.ones(len(keys), dtype=bool)
        for words, of_key in columns:
            own = words[of_key[at]]
            near &= np.array([related(own, word) for word in words])[of_key]
        for other in np.flatnonzero(near):
            if family[other] != family[at]:
                links.append((keys["report"][0], keys["key"][at], keys["key"][other]))
                family[family == family[other]] = family[at]
    return pd.DataFrame(links, columns=["report", "src", "dst"])


def related(a: str, b: str) -> bool:
    """Whether two words are equal, or one of at least four letters begins the other."""
    short, long = sorted((a, b), key=len)
    return a == b or (len(short) >= MIN_PREFIX and long.startswith(short))


def _word_rule_edges(forms: DataFrame) -> DataFrame:
    starts = F.transform("words", lambda w: F.substring(w, 1, MIN_PREFIX))
    begun = forms.select("report", "key", "words", starts.alias("starts"))
    several = begun.groupBy("report", "starts").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    grouped = begun.join(several, ["report", "starts"]).groupBy("report", "starts")
    return grouped.applyInPandas(_spelling_links, "report string, src string, dst string")


def key_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """report, key, group, size over the distinct keys of the CSV type and location reports."""
    reports = ["type", "location"]
    view = with_line_outcomes(csv_split_view(incident_lines(spark, source)), reports, csv=True)
    rows = view.select(explode_outcomes(outcome_columns(reports)).alias("o")).select("o.*")
    keys = rows.where(F.col("status") == "counted").select("report", "key").distinct()
    return spelling_groups(keys)


def location_spelling_report(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """key, total: incidents per location with near spellings counted together, under the first key of their family.

    With output, writes sorted key<TAB>total lines to that new folder.
    """
    totals = materialized(csv_report(incident_lines(spark, source), "location"))
    families = spelling_groups(totals.select(F.lit("location").alias("report"), "key"))
    report = sum_by(totals.join(families, "key"), [F.col("group").alias("key")], "total")
    if output:
        write_report(report, output)
    return report


cloudpickle.register_pickle_by_value(sys.modules[__name__])
