"""Generate a small campaign covering the data quality issues that the input tables may contain.

All data is synthetic, and its files, logs and numeric values are deliberately corrupted.
"""

import math
import random
from pathlib import Path

import numpy as np

from tests.support.tables import timestamp_at, write_tables
from trajmill.layout import MARKER_FILES, RESULT_FOLDERS

NAN, INF = math.nan, math.inf

# (frame count, box edge length) for each system with coordinates. One box is smaller than twice any cutoff.
TRAJECTORIES = {
    ("T1", "Hit1"): (150, 2.0),
    ("T1", "Hit2 复算"): (14, 0.6),
    ("T1", "Hit3%2F:a=b"): (9, 3.1),
    ("T1", "Apo1"): (8, 2.0),
    ("T2", "Hit1"): (12, 1.3),
    ("T2", "Hit4"): (1, 2.0),
    ("T2", "Hit5"): (2, 2.0),
    ("T2", "hit6"): (6, 2.0),
    ("T2", "Hit7"): (5, 2.0),
    ("T9", "Hit1"): (5, 2.0),
}
SYSTEMS = [
    *TRAJECTORIES,
    *[(target, f"Hit{n}") for target in ("T1", "T2") for n in range(10, 32)],
]
INPUTS = [
    "md.tpr",
    "md.xtc",
    "md_center.xtc",
    "md_fit.xtc",
    "index.ndx",
    "topol.top",
    "frame_0.pdb",
]

RULES = [
    ("VdWContact", "heavy", "heavy", 0.34, None),
    ("HBDonor", "donor", "acceptor", 0.35, 100.0),
    ("HBAcceptor", "acceptor", "donor", 0.35, 100.0),
    ('Pi, "stacked"', "ring", "heavy", 0.55, None),
]


def write_edge_case_campaign(folder: Path, seed: int) -> Path:
    rng = random.Random(seed)
    atoms = []
    frames = []
    positions = []
    setup_files = []
    for system in SYSTEMS:
        topology = _make_topology(system)
        atoms += [] if system == ("T2", "Hit7") else topology
        headers = _make_frame_headers(system, rng)
        frames += [header for header in headers if header[2] != 7]
        positions += (
            _make_positions(topology, headers, rng) if system in TRAJECTORIES else []
        )
        setup_files += _make_setup_files(system, topology, rng)
    tables = {
        "campaign_targets": [
            ("T1", False),
            ("T1", None),
            ("T2", True),
            ("T2", False),
            ("T3", None),
        ],
        "file_listing": _make_file_listing(rng),
        "setup_files": setup_files,
        "xvg_files": [
            row for system in SYSTEMS for row in _make_series_files(system, rng)
        ],
        "decomp_files": [
            row
            for system in SYSTEMS
            for row in _make_file_versions(system, _make_decomposition_lines, rng)
        ],
        "traj_frames": frames,
        "atom_positions": positions + positions[:1] * 600,
        "fingerprint_cells": [
            row
            for system in SYSTEMS[:-2]
            for row in _make_fingerprint_cells(system, rng)
        ],
        "energy_terms": [
            row for system in SYSTEMS[:-9] for row in _make_energies(system, rng)
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(
        folder,
        **tables,
        interaction_rules=RULES,
        topology_atoms=atoms,
        solver_logs=_make_solver_logs(rng),
    )


def _n_frames(system):
    return TRAJECTORIES[system][0] if system in TRAJECTORIES else 21


def _make_topology(system):
    residue = [
        ("N", ["heavy", "donor"]),
        ("H", []),
        ("CA", ["heavy"]),
        ("C", None),
        ("O", ["heavy", "acceptor"]),
    ]
    ligand = [
        ("N1", ["heavy", "donor", "acceptor"]),
        ("H", []),
        ("H", None),
        ("O1", ["acceptor"]),
        ("RC", ["ring"]),
    ]
    residues = [
        ("ALA", 1, "A", 1, residue),
        ("PTR", 2, "A", 1, residue),
        ("SER", 3, "A", 1, residue),
    ]
    residues += [("ALA", 1, "" if system[0] == "T2" else "B", 2, residue)]
    if not system[1].startswith("Apo"):
        residues += [("MOL", 4, "L", 3, ligand), ("MOL", 5, None, 4, ligand)]
    residues += [
        ("SOL", 6, None, 5, [("N", ["heavy", "donor", "acceptor"]), ("H", [])])
    ]
    rows, parent_atom_id = [], None
    for resname, resid, chain, mol_id, atoms in residues:
        for name, roles in atoms:
            atom_id = 3 * len(rows) + 1
            parent_atom_id = parent_atom_id if name == "H" else atom_id
            mass = {"H": 1.0, "RC": 0.0, "C": NAN}.get(name, 14.0)
            bonded_to = parent_atom_id if name == "H" else None
            rows.append(
                (
                    *system,
                    atom_id,
                    name,
                    resname,
                    resid,
                    chain,
                    mol_id,
                    mass,
                    roles,
                    bonded_to,
                )
            )
    return rows


def _make_frame_headers(system, rng):
    box_edge = TRAJECTORIES.get(system, (0, 2.0))[1]
    rows, minutes = [], rng.randrange(3000)
    for frame in range(_n_frames(system)):
        minutes += rng.choice([0, 1, 10, 29, 30, 30 + 1 / 60e6, 31, 400, -45])
        box = [
            {9: None, 10: 0.0, 70: NAN, 71: INF}.get(frame, box_edge),
            box_edge * 1.1,
            box_edge * rng.uniform(1, 1.02),
        ]
        rows.append(
            (
                *system,
                frame,
                NAN if frame == 11 else 10.0 * (frame % 40) - 15,
                *box,
                timestamp_at(minutes),
            )
        )
    return rows


def _make_positions(topology, headers, rng):
    np_rng = np.random.default_rng(rng.randrange(2**32))
    base_coords = np.cumsum(np_rng.normal(0, 0.06, (len(topology), 3)), axis=0)
    is_ligand = np.array([atom[4] == "MOL" for atom in topology])
    rows = []
    for target, hit, frame, _, _, ly, lz, _ in headers:
        coords = (
            base_coords
            + np_rng.normal(0, 0.03, base_coords.shape)
            + 0.95 * is_ligand[:, None] * (frame % 25 > 17)
        )
        rotation = np.linalg.qr(np_rng.normal(size=(3, 3))).Q
        coords = (
            coords @ (rotation * np.linalg.det(rotation)) + np_rng.uniform(0, 9, 3)
        ) % [ly / 1.1, ly, lz]
        coords = (coords + [0, ly * (frame % 3 - 1), 0]).tolist()
        coords[2][1] = {12: None, 13: NAN, 64: -INF}.get(frame, coords[2][1])
        frame_atoms = topology[:-1] if frame == 20 else [] if frame == 33 else topology
        rows += [
            (target, hit, frame, atom[2], *xyz)
            for atom, xyz in zip(frame_atoms, coords)
        ]
        rows += [
            (target, hit, frame, unknown_atom_id, 0.0, None, 0.0)
            for unknown_atom_id in (2, 999)
            if frame % 4 == 0
        ]
    return rows


def _text(lines, rng):
    return "".join(
        line + rng.choice(["\n"] * 8 + ["\r\n", "\r"]) for line in lines
    ) + rng.choice(["", "", "7"])


def _make_file_versions(key, make_lines, rng):
    """Return rows for one to three versions of a file, any of which may be unreadable (null content) or empty."""
    contents = [
        rng.choice([None, ""] + [_text(make_lines(rng), rng)] * 12)
        for _ in range(rng.randint(1, 3))
    ]
    return [
        (*key, timestamp_at(minutes), content)
        for minutes, content in enumerate(contents)
    ]


def _random_number_token(rng, stddev=1.0):
    edge_cases = [
        "nan",
        "-NaN",
        "+inf",
        "-Infinity",
        "1e1",
        ".5",
        "2.",
        "-0.0",
        "1E-2",
        "1e999",
    ]
    return (
        rng.choice(edge_cases) if rng.random() < 0.03 else f"{rng.gauss(0, stddev):.2f}"
    )


def _make_series_files(system, rng):
    skipped_lines = ["# note", "@ title", "", "   ", "7", "#1 2", "\x0b", "1 2", "1 2"]
    malformed_lines = [
        " # note",
        "1.0d 2",
        "0x1p3 1",
        "1 2f",
        "1_0 2",
        "١ 2",
        "1e 2",
        "infinit 1",
        ". 1",
        "1 2\u0085",
    ]

    def make_series_factory(step, make_value):
        def make_lines(rng):
            lines = []
            for i in range(rng.choice([0, 1, 3, 5, 40, 600])):
                time = step * (rng.randrange(i + 1) if rng.random() < 0.05 else i)
                lines.append(
                    rng.choice(
                        [
                            f"{time:.2f} {make_value()}",
                            f" \t{time:e}\x0c{make_value()} x ",
                        ]
                    )
                )
                lines += [rng.choice(skipped_lines)] * (rng.random() < 0.05) + [
                    rng.choice(malformed_lines)
                ] * (rng.random() < 0.003)
            return lines

        return make_lines

    factories = {
        "total_hbonds.xvg": make_series_factory(
            0.1,
            lambda: rng.choice(["0", "0", "0", "1", "3", _random_number_token(rng)]),
        ),
        "pc1.xvg": make_series_factory(10, lambda: _random_number_token(rng, 4)),
        "pc2.xvg": make_series_factory(
            10, lambda: "1" if system[1] == "Hit10" else _random_number_token(rng, 4)
        ),
        "rmsf_calpha.xvg": make_series_factory(0.5, lambda: _random_number_token(rng)),
        "rmsf_protein.xvg": make_series_factory(1, lambda: _random_number_token(rng)),
    }
    return [
        row
        for name, factory in factories.items()
        if rng.random() < 0.8
        for row in _make_file_versions((*system, name), factory, rng)
    ]


def _make_decomposition_lines(rng):
    labels = [
        "R:A:TYR:7",
        "R:A:GLY:8",
        "R:B:GLY:8",
        "HIS12",
        "L:B:MOL:1",
        "x:mol",
        "A:B",
        ":",
        "",
        'R:"q":1',
        "R:丝:2",
    ]
    headers = [
        "Residue,EEL,,,TOTAL,,",
        " Residue ,\tTOTAL,,,TOTAL,,",
        "Residue,A,,,B,,,TOTAL,,",
        "residue,TOTAL",
    ]
    lines = ["Total Energy Decomposition:", headers[0], "R:A:TYR:7,1,1,1,1,1,1"]
    for block in rng.sample(
        ["Complex:", " DELTAS:\t", "DELTAS:", "Ligand:", "deltas:"], 3
    ):
        lines.append(block)
        for section in rng.sample(["Total", "Total", "Sidechain"], 2):
            lines += [
                f"{section} Energy Decomposition:",
                rng.choice(headers),
                ",Avg.,1,2,3,4,5",
            ]
            for _ in range(rng.choice([0, 1, 12, 12])):
                fields = [
                    rng.choice(["-1.5", " 2 ", "1d"] + [_random_number_token(rng)] * 12)
                    for _ in range(rng.choice([2, 6, 9]))
                ]
                lines.append(
                    rng.choice(
                        [",".join([rng.choice(labels), *fields])] * 30
                        + headers[:2]
                        + ["DELTAS:"]
                    )
                )
            lines += rng.choice([[""], [" \t"], []])
    return lines


def _make_setup_files(system, topology, rng):
    def make_index_lines(rng):
        protein = [atom for atom in topology if atom[4] in ("ALA", "SER")]
        ligand = [atom for atom in topology if atom[4] == "MOL"]
        backbone = [atom for atom in protein if atom[3] in ("N", "CA", "C")]
        groups = {
            1: protein,
            3: backbone[1::3],
            4: backbone,
            13: ligand,
            20: protein + ligand,
        }
        groups |= {
            ("T2", "Hit1"): {1: protein + ligand, 4: backbone + ligand[:1]},
            ("T2", "hit6"): {4: backbone[:2]},
        }.get(system, {})
        lines = ["1 2 before any header"]
        for group_no in range(22 if system in TRAJECTORIES else rng.choice([5, 22])):
            ids = " ".join(f"{atom[2]:03d}" for atom in groups.get(group_no, []))
            lines += [
                rng.choice(["[ Group 1 ]", "\t[a]b] ", "[]", "[ 蛋白 ]"]),
                ids,
                ids,
            ]
            lines += (
                rng.choice(
                    [[], [], ["[ open", "+4 4.0 x4 ４ 1234567890123456789", "5000"]]
                )
                if ids
                else []
            )
        return lines

    def make_pdb_lines(rng):
        def make_atom_record():
            record_type = rng.choice(["ATOM  ", "HETATM", " ATOM "])
            resname = rng.choice(["ALA", "SER", "GLY", "MOL", "ala"])
            resid = rng.choice(["   1", "   3", "  +3", "-12 ", "****", " 1 2", " 840"])
            return f"{record_type}    1  Cα  {resname} {rng.choice('A ')}{resid}{rng.choice(['A  0.0', '   0.0', ''])}"

        return [
            rng.choice([make_atom_record()] * 25 + ["ENDMDL", "ATOM"])
            for _ in range(15)
        ]

    def make_topology_lines(rng):
        choices = [
            "[ dihedrals ]",
            " [atoms] ; 4",
            "[ bonds",
            "1 2 3 5 4",
            "1\t2 3 5\t4 ",
            "1 2 3 14",
            "4",
            " 4",
            "",
        ]
        return rng.choices([*choices, "1 2 3 ; 4", "键 4"], k=20)

    index_versions = [
        (*system, "index.ndx", timestamp_at(9), _text(make_index_lines(rng), rng))
    ] * (system in TRAJECTORIES)
    factories = {
        "index.ndx": make_index_lines,
        "topol.top": make_topology_lines,
        "frame_0.pdb": make_pdb_lines,
    }
    factories |= {
        rng.choice(
            ["frame.pdb", "frame_1.pdb", "Frame.pdb", "frame.pdb.bak"]
        ): make_pdb_lines
    }
    return index_versions + [
        row
        for name, factory in factories.items()
        for row in _make_file_versions((*system, name), factory, rng)
    ]


def _make_file_listing(rng):
    paths = [
        ("T1/Hit99", False),
        ("T1/Hit98/md.tpr", False),
        ("T1/Hit97", True),
        ("T1", True),
        ("T1/Hit1/Hit2", True),
    ]
    for system in SYSTEMS:
        folder, is_simulated = "/".join(system), system in TRAJECTORIES
        paths += [
            (folder, True),
            (f"{folder}/old/md.tpr", False),
            (f"{folder}/MD.TPR", False),
        ]
        paths += [
            (f"{folder}/{name}", not is_simulated and rng.random() < 0.1)
            for name in INPUTS
        ]
        for job, marker in MARKER_FILES.items():
            result_folder = f"{RESULT_FOLDERS[job]}/{folder}"
            is_finished = system == ("T2", "Hit5") or (
                not is_simulated and rng.random() < 0.5
            )
            paths += [(result_folder, True)] * (rng.random() < 0.6) + [
                (f"{result_folder}/{marker}", not is_finished)
            ]
    scanned_paths = paths + rng.sample(paths, 200)
    return [
        (path, is_dir, rng.choice([None, 0, 5, 70]), timestamp_at(rng.randrange(4)))
        for path, is_dir in scanned_paths
    ]


def _make_fingerprint_cells(system, rng):
    features = [
        (residue, rule[0])
        for residue in ("ALA1.A", "ALA1.B", "SER3", "丝9.A.x")
        for rule in RULES
    ]
    frequent_features = rng.sample(features[:11], rng.choice([1, 2, 7, 8, 8, 9, 10]))
    return [
        (*system, frame, ligand, *feature)
        for frame in range(_n_frames(system) + 2)
        for feature in features
        for ligand in ("MOL4.L", "MOL5")
        if frame % 5 != 3
        and rng.random() < (0.35 if feature in frequent_features else 0.02)
    ]


def _make_energies(system, rng):
    rows = []
    for frame in range(0, _n_frames(system), rng.choice([1, 2])):
        terms = ["EEL", "VDWAALS", "TOTAL"] + ["EPB"] * (
            system == ("T1", "Hit1") and frame > 20
        )
        for term in terms:
            for component in ["complex", "receptor", "ligand", "Complex"]:
                for version in range(rng.choice([0] + [1] * 30 + [3] * 4)):
                    energy = rng.choice(
                        [None, NAN, INF, 98765.43] + [round(rng.gauss(-20, 5), 2)] * 300
                    )
                    rows.append(
                        (
                            *system,
                            frame,
                            component,
                            term,
                            NAN if system[1] == "Hit11" else energy,
                            timestamp_at(version),
                        )
                    )
    return rows


def _make_solver_logs(rng):
    lines = [
        None,
        b"",
        b" \t\r\n",
        b"  ok \n",
        "完成　 ".encode(),
        "失败 ".encode("gbk"),
        b"a\xff\x81 b\x81",
    ]
    lines += [b"\xed\xa0\x80", b"\xc0\xaf", "�".encode(), b"x" + b" " * 5000 + b"y"]
    return [
        (
            log_id,
            *rng.choice(SYSTEMS),
            rng.choice(list(MARKER_FILES)),
            timestamp_at(rng.randrange(2)),
            rng.choice(lines),
        )
        for log_id in range(400)
    ]
