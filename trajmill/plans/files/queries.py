"""Parse series, decomposition, structure, index and topology files into tables, using each file's latest version."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.jobs import ingest
from trajmill.operators import selections
from trajmill.sources import index_groups, pdb, xvg


def xvg_series_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first two numbers of each data line in every series file, up to the file's first malformed line."""
    return xvg.read_series(Campaign.from_tables(spark, data_dir).table("xvg_files"))


def xvg_series_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series file's points, malformed lines and data after the first error. Store valid and malformed lines."""
    return ingest.salvage_series(Campaign.from_tables(spark, data_dir))


def decomp_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each decomposition file yields residues, with the reason if not. Quarantine unparseable lines."""
    return ingest.audit_decompositions(Campaign.from_tables(spark, data_dir))


def pdb_residue_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protein residues in each system's structure file, in order and with the file's residue numbering."""
    return pdb.read_residue_sequence(
        Campaign.from_tables(spark, data_dir).table("setup_files")
    )


def index_groups_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atoms of every numbered group in each system's index file."""
    return index_groups.read_groups(
        Campaign.from_tables(spark, data_dir).table("setup_files")
    )


def index_group_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that groups 1, 3, 4, 13 and 20 match the protein, C-alpha atoms, backbone, ligand and complex."""
    campaign = Campaign.from_tables(spark, data_dir)
    atoms = campaign.table("topology_atoms")
    setup_files = campaign.table("setup_files")
    return selections.check_groups(
        atoms,
        setup_files,
        campaign.settings.ligand_name,
        campaign.settings.protein_names,
    )


def residue_renumber_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each topology residue label to the corresponding label in the structure file."""
    return Campaign.from_tables(spark, data_dir).renumbering()
