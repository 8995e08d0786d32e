"""Live tables built from the frame header stream: hourly throughput and simulation run sessions."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trajmill.functions.bitsets import bit_mask, word_index
from trajmill.functions.geometry import has_valid_box
from trajmill.functions.numeric import MICROS_PER_MINUTE, floor_time
from trajmill.keys import SYSTEM
from trajmill.sinks.change_tables import SystemTable, UpsertTable
from trajmill.streaming.live_table import LiveTable

SESSION_GAP_MINUTES = 30

HOUR_SCHEMA = "target string, hour_start timestamp, n_frames bigint, n_systems bigint, n_bad_box bigint"
SESSION_SCHEMA = (
    "target string, hit string, started_at timestamp, ended_at timestamp, n_frames bigint, "
    "first_frame bigint, last_frame bigint"
)
HOUR_BITSET_SCHEMA = "target string, hit string, hour_start timestamp, word bigint, bits bigint, bad_box_bits bigint"
SLOT_SCHEMA = f"{SESSION_SCHEMA}, slot timestamp, word bigint"


def hourly_throughput(frames: DataFrame, folder: str, n_buckets: int) -> LiveTable:
    """Count frames written, distinct systems and frames with an invalid box per target and UTC hour.

    State stores the frames of each system and hour as bitsets. Counts are recomputed for each updated hour.
    """
    spark = frames.sparkSession
    hour_keys = ["target", "hour_start"]
    bucket_options = {"n_buckets": n_buckets, "bucket_by": hour_keys}
    bitset_table = UpsertTable(
        spark,
        f"{folder}/frame_sets",
        HOUR_BITSET_SCHEMA,
        [*hour_keys, "hit", "word"],
        **bucket_options,
    )
    hourly_table = UpsertTable(
        spark, f"{folder}/hours", HOUR_SCHEMA, hour_keys, **bucket_options
    )
    updates = _group_by_interval(frames, 60, "hour_start").agg(
        F.bit_or(bit_mask("frame")).alias("bits"),
        F.bit_or(F.when(has_valid_box(), 0).otherwise(bit_mask("frame"))).alias(
            "bad_box_bits"
        ),
    )

    def compute_hourly_counts(bitsets: DataFrame) -> DataFrame:
        return bitsets.groupBy(*hour_keys).agg(
            F.sum(F.bit_count("bits")).alias("n_frames"),
            F.count_distinct("hit").alias("n_systems"),
            F.sum(F.bit_count("bad_box_bits")).alias("n_bad_box"),
        )

    return LiveTable.from_partials(
        updates, folder, bitset_table, compute_hourly_counts, hourly_table
    )


def run_sessions(
    frames: DataFrame,
    folder: str,
    n_buckets: int,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> LiveTable:
    """Group each system's frames into sessions in which consecutive frames are at most ``gap_minutes`` apart.

    Spark's session windows need a watermark to emit changes and would shuffle all of a system's frames to one
    task. Instead, frames are pre-aggregated into time slots of ``gap_minutes``, so a slot never spans two
    sessions. Each updated system's sessions are rebuilt from its few slots, so a late frame can merge two sessions.
    """
    spark = frames.sparkSession
    slot_table = UpsertTable(
        spark,
        f"{folder}/slots",
        SLOT_SCHEMA,
        [*SYSTEM, "slot", "word"],
        n_buckets=n_buckets,
    )
    session_table = SystemTable(spark, f"{folder}/sessions", SESSION_SCHEMA, n_buckets)
    updates = _group_by_interval(frames, gap_minutes, "slot").agg(
        F.min("written_at").alias("started_at"),
        F.max("written_at").alias("ended_at"),
        F.bit_count(F.bit_or(bit_mask("frame"))).alias("n_frames"),
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
    )

    def sessionize(slots: DataFrame) -> DataFrame:
        slot_window = Window.partitionBy(*SYSTEM).orderBy("slot")
        gap_micros = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(slot_window)
        )
        flagged_slots = _merge_sessions(slots, "slot").withColumn(
            "is_restart", gap_micros > gap_minutes * MICROS_PER_MINUTE
        )
        return _merge_sessions(
            flagged_slots.withColumn(
                "session", F.count_if("is_restart").over(slot_window)
            ),
            "session",
        )

    return LiveTable.from_partials(
        updates, folder, slot_table, sessionize, session_table
    )


def _group_by_interval(
    frames: DataFrame, minutes: int, interval_col: str
) -> GroupedData:
    return frames.groupBy(
        *SYSTEM,
        floor_time("written_at", minutes).alias(interval_col),
        word_index("frame").alias("word"),
    )


def _merge_sessions(partial_sessions: DataFrame, group_col: str) -> DataFrame:
    return partial_sessions.groupBy(*SYSTEM, group_col).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_frames").alias("n_frames"),
        F.min("first_frame").alias("first_frame"),
        F.max("last_frame").alias("last_frame"),
    )
