"""The jobs: one function per query, taking a Spark session and the folder holding the tables."""
