"""Planning jobs: what a fleet's running engines will need, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, ENGINE
from fleetcast.operators.blocks import REMAINING, balanced_sum, global_row_number
from fleetcast.operators.ridge import RidgeModel, prediction
from fleetcast.operators.scaling import fill_missing
from fleetcast.sources.feed import curated_readings, read_feed
from fleetcast.sources.modeltable import deployed_model_rows, to_model

SUBSET_LIFE = ["subset", "cycle"]

# Engines of one hangar lane that are planned together.
LANE_BLOCK = 65_536


def fleet_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of engines that survive past each cycle at which one failed, per subset.

    Product-limit estimate: training engines failed at their last cycle, test engines
    were still running at theirs and count as survivors up to it.  Only each engine's
    largest cycle leaves the scan; the running sums pass over one row per subset and
    length of life.
    """
    lives = read_feed(spark, data_dir).groupBy(*ENGINE).agg(F.max("cycle").alias("cycle"))
    ended = lives.groupBy(*SUBSET_LIFE).agg(F.count(F.lit(1)).alias("_ended"), F.count_if(F.col("split") == "train").alias("failures"))
    by_life = Window.partitionBy("subset").orderBy("cycle")
    onwards = by_life.rowsBetween(0, Window.unboundedFollowing)
    counted = ended.withColumn("at_risk", F.sum("_ended").over(onwards)).where("failures > 0")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(by_life.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(*SUBSET_LIFE, "at_risk", "failures", survival.alias("survival"))


def latest_features(readings: DataFrame, window: int) -> DataFrame:
    """Channels and rolling features of every engine at its highest cycle, one row each.

    ``readings`` are curated readings with block positions.  Only the last ``window`` rows
    of every block can count, so little more than that is read into the one aggregate.
    """
    last_first = Window.partitionBy(*ENGINE).orderBy(F.desc("cycle"))
    tail = readings.where(F.col(REMAINING) < window).withColumn("_back", F.row_number().over(last_first)).where(F.col("_back") <= window)
    features = []
    for c in CHANNELS:
        features += [
            F.max_by(c, "cycle").alias(c),
            F.avg(c).alias(f"{c}_roll_mean_{window}"),
            F.coalesce(F.stddev_pop(c), F.lit(0.0)).alias(f"{c}_roll_std_{window}"),
        ]
    return tail.groupBy(*ENGINE).agg(F.max("cycle").alias("cycle"), *features)


def _latest(spark: SparkSession, data_dir: str, model_id: int, split: str) -> tuple[RidgeModel, DataFrame]:
    """The deployed model, and its features for every engine of the split at its highest cycle."""
    model = to_model(deployed_model_rows(spark, data_dir, model_id))
    return model, latest_features(curated_readings(spark, data_dir, split=split, positions=True), model.rolling_window)


def channel_contribution(model: RidgeModel, channel: str) -> Column:
    """What a channel, its rolling mean and its rolling std add to the prediction."""
    names = [channel, f"{channel}_roll_mean_{model.rolling_window}", f"{channel}_roll_std_{model.rolling_window}"]
    terms = [
        F.lit(float(model.coef[k])) * (fill_missing(f) - F.lit(float(model.x_mean[k]))) / F.lit(float(model.x_std[k]))
        for k, f in enumerate(model.features)
        if f in names
    ]
    return balanced_sum(terms)


def prediction_drivers(spark: SparkSession, data_dir: str, model_id: int = 1001, split: str = "test") -> DataFrame:
    """How many cycles each channel adds to or takes from an engine's latest prediction.

    One row per engine and channel.  The intercept plus an engine's contributions is its
    ``pred_rul``; ``driver_rank`` 1 shortens the predicted life most.
    """
    model, latest = _latest(spark, data_dir, model_id, split)
    parts = [
        F.struct(F.round(channel_contribution(model, c), 6).alias("rounded"), F.lit(k).alias("place"), F.lit(c).alias("channel"),
                 channel_contribution(model, c).alias("contribution"))
        for k, c in enumerate(CHANNELS)
    ]
    ranked = latest.select(*ENGINE, "cycle", prediction(model, latest).alias("pred_rul"), F.posexplode(F.sort_array(F.array(*parts))))
    rank = (F.col("pos") + 1).cast("int").alias("driver_rank")
    return ranked.select(*ENGINE, "cycle", "pred_rul", "col.channel", "col.contribution", rank)


def pull_in_times(due: DataFrame, capacity: int, order: list[str], lane_block: int = LANE_BLOCK) -> DataFrame:
    """Add ``pull_in``: the latest slot for each row of ``due`` that delays no other one.

    Slots count from 0 and take ``capacity`` rows each.  In the order of ``due_in`` (then
    ``order``), every ``capacity``-th row shares a lane and lane mates need slots of their
    own: each one comes at least one slot before the next, and none before its place in the
    lane.  The smallest bound of all later lane mates is a running minimum, taken in blocks
    and carried over between them, so a lane may be of any length.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    placed = global_row_number(due, ["due_in", *order], "_place").withColumn("_place", F.col("_place") - 1)
    placed = placed.withColumns({"_lane": F.col("_place") % capacity, "_slot": F.expr(f"_place div {int(capacity)}")})
    placed = placed.withColumns({"_slack": F.col("due_in") - F.col("_slot"), "_part": F.expr(f"_slot div {int(lane_block)}")})
    later_parts = Window.partitionBy("_lane").orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_lane", "_part").agg(F.min("_slack").alias("_least"))
    carried = parts.select("_lane", "_part", F.min("_least").over(later_parts).alias("_carried"))
    onwards = Window.partitionBy("_lane", "_part").orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, 0)
    slack = F.least(F.min("_slack").over(onwards), "_carried")
    planned = placed.join(carried, ["_lane", "_part"]).withColumn("pull_in", F.greatest(F.col("_slot"), F.col("_slot") + slack))
    return planned.drop("_place", "_lane", "_slot", "_slack", "_part", "_carried")


def maintenance_plan(spark: SparkSession, data_dir: str, model_id: int = 1001, capacity: int = 3) -> DataFrame:
    """A hangar slot for every running engine: before its predicted failure, as late as possible.

    At most ``capacity`` engines share a cycle.  No plan has less total lateness; ``late``
    marks engines that cannot be taken in before their predicted failure.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    model, latest = _latest(spark, data_dir, model_id, "test")
    due_in = F.greatest(F.floor(F.round(prediction(model, latest), 6)), F.lit(0)).cast("long")
    due = latest.select("subset", "unit", "cycle", due_in.alias("due_in"))
    planned = pull_in_times(due, capacity, ["subset", "unit"])
    return planned.select("subset", "unit", "cycle", "due_in", "pull_in", (F.col("pull_in") > F.col("due_in")).alias("late"))
