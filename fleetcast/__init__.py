"""fleetcast: predictive-maintenance analytics for turbofan fleet telemetry on Apache Spark.

The package turns per-engine sensor histories into remaining-useful-life labels,
failure probabilities, maintenance buckets and health scores; builds dashboard
tables for BI tools; prepares rolling features and leak-free splits; and trains
and applies a ridge regression that predicts remaining life.  Every step is a
lazy DataFrame transformation so it runs unchanged from a laptop to a cluster.

Layout
------
functions   column expressions and channel naming rules
sources     readers and writers: reading feed, raw text files, model tables, CSV
operators   DataFrame -> DataFrame building blocks (labels, health, rolling, ...)
plans       end-to-end jobs over a folder of tables, one function per job
streaming   Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
