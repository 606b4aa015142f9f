"""Row filters, positional projection and ordering on small made-up rows."""

from pyspark.sql import functions as F

from blotter.functions.csv import legacy_fields
from blotter.operators.records import (
    drop_blank_keys,
    drop_blank_lines,
    drop_header_rows,
    drop_malformed_counts,
    drop_short_records,
    order_by_key,
    select_fields,
)
from blotter.sources.text_files import read_counts


def test_select_fields_and_short_records(spark):
    # Made-up export lines for the test.
    df = spark.createDataFrame([("1,C1,01/02/2015,x,x,THEFT",), ("2,C2",)], "value string")
    split = df.select(legacy_fields("value").alias("fields"))
    named = select_fields(split, {"id": 0, "primary_type": 5})
    assert [tuple(r) for r in named.collect()] == [("1", "THEFT"), ("2", None)]
    assert drop_short_records(named, "primary_type").count() == 1


def test_line_and_row_filters(spark):
    lines = spark.createDataFrame([("",), ("\t　",), ("ID,Case",), ("id,case",), ("1,C1",)], "value string")
    kept = drop_blank_lines(lines)
    assert kept.count() == 3
    with_id = kept.select(F.split("value", ",")[0].alias("id"))
    assert sorted(r["id"] for r in drop_header_rows(with_id).collect()) == ["1", "id"]


def test_key_and_count_filters(spark):
    df = spark.createDataFrame([(" theft", 1), ("\t", 2), ("theft ", None)], "key string, n bigint")
    assert sorted(r["key"] for r in drop_blank_keys(df).collect()) == ["theft", "theft "]
    assert drop_malformed_counts(df).count() == 2


def test_order_by_key_in_one_file(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "key string").repartition(3)
    ordered = order_by_key(df, one_file=True)
    assert ordered.rdd.getNumPartitions() == 1
    assert [r["key"] for r in ordered.collect()] == ["a", "b", "c"]


def test_read_counts_from_text(spark, tmp_path):
    folder = tmp_path / "saved"
    folder.mkdir()
    # Made-up saved result lines for the test.
    (folder / "part-00000").write_text("theft\t2\n theft\t007\nno tab\nbattery\t1.5\n\n", encoding="utf-8")
    (folder / "part-00001").write_text("arson\t+5\ntheft\t-1\n", encoding="utf-8")
    rows = sorted((r["key"], r["n"]) for r in read_counts(spark, str(folder)).collect())
    assert rows == [("arson", 5), ("theft", -1), ("theft", 2), ("theft", 7)]
