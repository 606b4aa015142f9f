"""Readers for the incident tables stored as Parquet.

Each table is one Parquet dataset named NAME.parquet inside a source folder.
Reads are lazy: Catalyst prunes the columns and pushes the filters of the
query into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_LINES = "incident_lines"
INCIDENT_RECORDS = "incident_records"
COUNT_LINES = "count_lines"
INCIDENT_ENTRIES = "incident_entries"
LANDING_LOG = "landing_log"
PATROL_AREAS = "patrol_areas"


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def incident_lines(spark: SparkSession, source: str) -> DataFrame:
    """Raw lines of landed export files: file_name, line_no, landed_at, value."""
    return read_table(spark, source, INCIDENT_LINES)


def incident_records(spark: SparkSession, source: str) -> DataFrame:
    """Incidents already loaded into 21 named text columns plus loaded_at."""
    return read_table(spark, source, INCIDENT_RECORDS)


def count_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of saved key<TAB>count result files: file_name, value."""
    return read_table(spark, source, COUNT_LINES)


def incident_entries(spark: SparkSession, source: str) -> DataFrame:
    """Incidents as typed in at the desks: entry_id, times, town, block, x and y in metres, primary_type, reporter, phone."""
    return read_table(spark, source, INCIDENT_ENTRIES)


def landing_log(spark: SparkSession, source: str) -> DataFrame:
    """What the sender says it sent: file_name, sent_at, lines."""
    return read_table(spark, source, LANDING_LOG)


def patrol_areas(spark: SparkSession, source: str) -> DataFrame:
    """Borders of the patrol areas: area_id, town, border (corners in order, each x and y in metres)."""
    return read_table(spark, source, PATROL_AREAS)
