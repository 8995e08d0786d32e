"""Build trajectories for a single small system from hand-written coordinates."""

from tests.support.tables import timestamp_at, make_spark_table
from trajmill.operators.trajectories import Trajectories

HIT = ("T", "Hit1")


def trajectories(spark, atoms, frames, edge):
    headers = [
        (*HIT, frame, 10.0 * frame, edge, edge, edge, timestamp_at(frame))
        for frame in range(len(frames))
    ]
    positions = [
        (*HIT, frame, atom_id, *map(float, xyz))
        for frame, coords in enumerate(frames)
        for atom_id, xyz in enumerate(coords, 1)
    ]
    tables = {
        "topology_atoms": atoms,
        "traj_frames": headers,
        "atom_positions": positions,
    }
    return Trajectories(
        *[make_spark_table(spark, name, rows) for name, rows in tables.items()]
    )
