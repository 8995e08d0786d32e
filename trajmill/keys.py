"""Key columns shared by all tables.

A *system* is one ligand (``hit``) simulated with one protein (``target``). Frame and atom numbers
are unique only within a system.
"""

SYSTEM = ["target", "hit"]
FRAME = [*SYSTEM, "frame"]
ATOM = [*SYSTEM, "atom_id"]
FILE = [*SYSTEM, "file_name"]

# Frame key for atom positions. The frame number comes first so that sorts do fewer string comparisons. Including
# ``stretch``, the frame range the atoms may be partitioned by, lets windows and aggregations avoid a shuffle.
PARTITIONED_FRAME = ["frame", *SYSTEM, "stretch"]

XYZ = ["x", "y", "z"]
BOX = ["lx", "ly", "lz"]
