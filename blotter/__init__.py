"""blotter: batch and streaming incident report jobs on Spark.

Subpackages: functions (Column expressions), operators (DataFrame steps),
sources (readers and writers), plans (one function per job) and streaming
(Structured Streaming jobs). See the README for the list of jobs.
"""

__version__ = "0.1.0"
