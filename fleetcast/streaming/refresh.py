"""Incremental refresh of the stored fleet dashboard extract.

Each run reads the feed rows that arrived after the last recorded position
(and up to an optional bound), adds them to the curated readings, and
recomputes the extract of every engine those rows touch.  A late row or a
correction changes an engine's remaining life, baseline and health on every
row, so touched engines are recomputed whole and stored as a new version;
untouched engines keep their stored rows.

How far a run came is noted after its extract is written.  A run that stops
half-way is simply repeated by the next one under the same batch: what it
appends again counts once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetcast.functions.channels import ENGINE
from fleetcast.plans.extract import dashboard_metrics
from fleetcast.session import fresh_output_dir
from fleetcast.sources.feed import latest_blocked, read_feed
from fleetcast.streaming.feed import FEED_SCHEMA
from fleetcast.streaming.jobs import current_readings, latest_version, readings_path
from fleetcast.streaming.store import append_batch, last_batch, read_batches

# How far each increment has read the feed.
STEP_SCHEMA = StructType([StructField("until", TimestampType())])


def _extract_schema(spark: SparkSession, data_dir: str):
    empty = read_feed(spark, data_dir, split="train").limit(0)
    return dashboard_metrics(latest_blocked(empty)).schema


def refresh_dashboard(spark: SparkSession, data_dir: str, root: str, until: datetime | None = None) -> int:
    """Process feed arrivals after the stored position (up to ``until``); return rows added."""
    schema = _extract_schema(spark, data_dir)
    base = root.rstrip("/")
    steps = read_batches(spark, f"{base}/steps", STEP_SCHEMA)
    done = steps.agg(F.max("until")).first()[0]
    arrivals = read_feed(spark, data_dir, split="train")
    if done is not None:
        arrivals = arrivals.filter(F.col("ingested_at") > F.lit(done))
    if until is not None:
        arrivals = arrivals.filter(F.col("ingested_at") <= F.lit(until))
    summary = arrivals.agg(F.max("ingested_at").alias("mark"), F.count(F.lit(1)).alias("rows")).first()
    if not summary["rows"]:
        return 0
    batch = last_batch(steps) + 1
    append_batch(arrivals, readings_path(base, "dashboard"), batch, FEED_SCHEMA)
    with current_readings(spark, base, "dashboard", arrivals) as current:
        append_batch(dashboard_metrics(current), f"{base}/extract", batch, schema)
    append_batch(spark.createDataFrame([(summary["mark"],)], STEP_SCHEMA), f"{base}/steps", batch, STEP_SCHEMA)
    return int(summary["rows"])


def read_dashboard(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The stored extract: for every engine, the rows of its latest recomputation."""
    schema = _extract_schema(spark, data_dir)
    rows = read_batches(spark, f"{root.rstrip('/')}/extract", schema)
    return latest_version(rows, ENGINE).select(*schema.fieldNames())


def incremental_dashboard_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                                  runs: int = 4) -> DataFrame:
    """Bring a stored extract up to date in ``runs`` arrival-ordered increments.

    The increments end at quantiles of the arrival time, then one last run
    takes everything left.  Returns the stored extract after the last run.
    """
    target = root or fresh_output_dir(spark, "incremental_dashboard_refresh")
    arrivals = read_feed(spark, data_dir, split="train").select("ingested_at")
    probs = [i / runs for i in range(1, runs)]
    seconds = arrivals.select(F.unix_micros("ingested_at").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    for cut in seconds:
        bound = spark.range(1).select(F.timestamp_micros(F.lit(int(cut))).alias("b")).first()["b"]
        refresh_dashboard(spark, data_dir, target, bound)
    refresh_dashboard(spark, data_dir, target)
    return read_dashboard(spark, data_dir, target)
