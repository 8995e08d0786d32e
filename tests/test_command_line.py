"""Test settings, the CLI, and reading campaigns from a directory tree. All input files are synthetic."""

from pathlib import Path

import pytest

from tests.support.tables import collect_sorted_tuples
from trajmill import cli, storage
from trajmill.campaign import Campaign
from trajmill.settings import ConfigurationError, Settings

DECOMPOSITION_HEADER = "DELTAS:\nTotal Energy Decomposition:\nResidue,TOTAL,,\n"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def root(tmp_path) -> Path:
    residue_lines = "".join(
        f"R:A:GLY:{n},{energy},0,0.5\n"
        for n, energy in enumerate([3, -1, -7, 0, 9, -2, 8, 1])
    )
    files = {
        "KIN/Lig1/md.tpr": b"",
        "KIN/Lig1/md_fit.xtc": b"x",
        "KIN/Lig1/index.ndx": b"[ System ]\n1\n",
        "KIN/Lig2 复算/md.tpr": b"x",
        "HBonds/KIN/Lig1/failed.log": b"",
        "MMPBSACal/KIN/Lig1/FINAL_DECOMP_MMPBSA.dat": f"{DECOMPOSITION_HEADER}{residue_lines}L:B:UNK:1,-9,0,0".encode(),
        "MMPBSACal/KIN/Lig2 复算/FINAL_DECOMP_MMPBSA.dat": f"{DECOMPOSITION_HEADER}R:A:TYR:5,-1,0,0.25".encode(),
        "MMPBSACal/KIN/Lig3/FINAL_DECOMP_MMPBSA.dat": b"\xff\xfe not text",
        "MMPBSACal/KIN/old_Lig4/FINAL_DECOMP_MMPBSA.dat": f"{DECOMPOSITION_HEADER}{residue_lines}".encode(),
        "RMSF/KIN/Lig1/rmsf_calpha.xvg": b"@ title\n2 0.25\n1 nan\n",
        "RMSF/KIN/Lig1/rmsf_protein.xvg": b"1 0.5\n",
        "RMSF/KIN/Lig1/rmsf_backbone.xvg": b"",
    }
    for name, content in files.items():
        path = tmp_path / "campaign" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "campaign"


def run(job: str, root: Path) -> int:
    options = [
        "--root",
        str(root),
        "--output",
        str(root),
        "--hit-prefix",
        "Lig",
        "--ligand-name",
        "UNK",
    ]
    return cli.main(["run", job, *options, "--targets", "KIN", "ABSENT"])


def test_residue_ranking_reads_directory_tree_and_overwrites_output_on_rerun(
    root, capsys
):
    output_dir = root / "ResidueRanking/csv"

    def read_residue_column(table):
        (path,) = output_dir.glob(f"table={table}/target=KIN/hit=Lig1/*.csv")
        return [line.partition(",")[0] for line in path.read_text().splitlines()]

    assert run("residue-ranking", root) == 0
    assert (
        "3 found, 2 computed, 0 skipped, 0 blocked, 1 failed" in capsys.readouterr().out
    )
    assert read_residue_column("all_residues") == [
        "residue",
        *[f"GLY{n}" for n in range(8)],
    ]
    assert read_residue_column("top_residues") == [
        "residue",
        *[f"GLY{n}" for n in (2, 5, 1, 3, 7, 0)],
    ]
    assert (output_dir / "strongest_residues.csv").read_text(
        encoding="utf-8"
    ).splitlines() == [
        "target,hit,strongest_residue,energy,std_error",
        "KIN,Lig1,GLY2,-7.0,0.5",
        "KIN,Lig2 复算,TYR5,-1.0,0.25",
    ]

    for path in root.glob("MMPBSACal/KIN/*/*.dat"):
        path.write_text(f"{DECOMPOSITION_HEADER}L:B:UNK:1,-9,0,0")
    assert run("residue-ranking", root) == 0
    assert not any(output_dir.rglob("*.csv"))


def test_export_rmsf_writes_csv_next_to_source_files(root):
    assert run("export-rmsf", root) == 0
    assert {
        path.name: path.read_text() for path in root.glob("RMSF/KIN/Lig1/*.csv")
    } == {
        "Lig1_RMSF_calpha.csv": "residue_no,rmsf\n2.0,0.25\n1.0,NaN\n",
        "Lig1_RMSF_protein.csv": "residue_no,rmsf\n1.0,0.5\n",
    }


def test_file_listing_includes_directories_and_empty_files(spark, root):
    campaign = Campaign(
        spark, Settings(root=str(root), targets=["KIN"], hit_prefix="Lig")
    )
    assert collect_sorted_tuples(
        campaign.job_states("hbonds"), "hit", "state", "missing"
    ) == [
        ("Lig1", "failed", ""),
        ("Lig2 复算", "blocked", "index.ndx,md_fit.xtc"),
    ]
    assert collect_sorted_tuples(
        campaign.table("setup_files"), "file_name", "content"
    ) == [("index.ndx", "[ System ]\n1\n")]


def test_reads_only_in_scope_files_and_directories(spark, root, tmp_path, monkeypatch):
    excluded_files = [
        "RMSF/OTHER/Lig1/rmsf_calpha.xvg",
        "RMSF/KIN/Apo/rmsf_calpha.xvg",
        "FEL/KIN/Lig1/pc1.xvg",
    ]
    for name in [*excluded_files, "MMPBSACal/OTHER/Lig1/FINAL_DECOMP_MMPBSA.dat"]:
        storage.write_text(str(root / name), "1 2")
    original_read_text = storage.read_text
    access_log = tmp_path / "opened.txt"

    def spy_read_text(location):
        with access_log.open("a", encoding="utf-8") as log_file:
            print(Path(location).relative_to(root), file=log_file)
        return original_read_text(location)

    monkeypatch.setattr(storage, "read_text", spy_read_text)
    assert run("export-rmsf", root) == run("residue-ranking", root) == 0

    expected_paths = [
        *root.glob("RMSF/KIN/Lig1/*.xvg"),
        *root.glob("MMPBSACal/KIN/Lig*/*.dat"),
    ]
    assert {
        root / name for name in access_log.read_text(encoding="utf-8").splitlines()
    } == set(expected_paths)
    campaign = Campaign(
        spark, Settings(root=str(root), targets=["KIN"], hit_prefix="Lig")
    )
    assert (
        campaign.scoped()
        .table("file_listing")
        .filter("path RLIKE 'OTHER|Apo|old_'")
        .isEmpty()
    )


def test_missing_config_file_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["run", "campaign", "--config", str(tmp_path / "absent.toml")]) == 2
    assert "Configuration file not found" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "hit_prefx = 'Lig'",
        "rmsf_groups = [2]",
        "targets = 'KIN'",
        "waves = 0",
        "waves =",
    ],
)
def test_rejects_invalid_settings(tmp_path, line):
    (tmp_path / "campaign.toml").write_text(f"tables = 'somewhere'\n{line}")
    with pytest.raises(ConfigurationError):
        Settings.load(str(tmp_path / "campaign.toml"))


def test_settings_round_trip_and_example_config_matches_defaults(tmp_path):
    settings = Settings(
        tables='C:\\data "新"',
        targets=["A", "B"],
        rmsf_groups=[3],
        occupancy_threshold=0.2,
    )
    (tmp_path / "campaign.toml").write_text(settings.to_toml(), encoding="utf-8")
    assert Settings.load(str(tmp_path / "campaign.toml")) == settings
    example = Settings.load(str(Path(__file__).parents[1] / "campaign.example.toml"))
    assert (
        example.to_toml()
        == Settings(tables=example.tables, output=example.output).to_toml()
    )
