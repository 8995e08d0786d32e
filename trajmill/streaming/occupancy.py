"""Live contact occupancy per residue, computed from frames and fingerprint cells that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.functions.bitsets import highest_set_bit
from trajmill.keys import FRAME, SYSTEM
from trajmill.operators.occupancy import (
    filter_to_listed_frames,
    count_frames,
    frame_sets,
    bitset_cardinality,
)
from trajmill.sinks.change_tables import SystemTable, UpsertTable
from trajmill.streaming.live_table import LiveTable

BITSET_SCHEMA = "target string, hit string, residue string, word bigint, bits bigint"
SCHEMA = "target string, hit string, residue string, n_present bigint, n_frames bigint, occupancy double, last_frame bigint"


def residue_occupancy(
    cells: DataFrame, frames: DataFrame, folder: str, n_buckets: int
) -> LiveTable:
    """Track, per system and residue, the fraction of received frames in which the residue has any interaction.

    A stream-stream join would retain every row indefinitely. Instead, state stores one bit per frame and
    residue, plus one per received frame (keyed by a null residue). Setting a bit is idempotent, and the join
    becomes a bitset intersection that is recomputed for each updated system.
    """
    spark = cells.sparkSession
    bitset_table = UpsertTable(
        spark,
        f"{folder}/frame_sets",
        BITSET_SCHEMA,
        [*SYSTEM, "residue", "word"],
        n_buckets=n_buckets,
    )
    occupancy_table = SystemTable(spark, f"{folder}/occupancy", SCHEMA, n_buckets)
    frame_events = cells.select(*FRAME, "residue").unionByName(
        frames.select(*FRAME), allowMissingColumns=True
    )
    return LiveTable.from_partials(
        frame_sets(frame_events, "residue"),
        folder,
        bitset_table,
        _compute_occupancy,
        occupancy_table,
    )


def _compute_occupancy(sets: DataFrame) -> DataFrame:
    received_frames = sets.filter(F.isnull("residue")).drop("residue")
    return (
        filter_to_listed_frames(sets.filter(F.isnotnull("residue")), received_frames)
        .groupBy(*SYSTEM, "residue")
        .agg(
            bitset_cardinality().alias("n_present"),
            F.max(highest_set_bit(F.col("word"), F.col("bits"))).alias("last_frame"),
        )
        .join(count_frames(received_frames), SYSTEM)
        .withColumn("occupancy", F.col("n_present") / F.col("n_frames"))
    )
