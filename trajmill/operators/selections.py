"""Atom group selection and residue numbering across the topology, index file and structure file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions import chemistry
from trajmill.functions.bitsets import bit_mask, word_index
from trajmill.keys import ATOM, SYSTEM
from trajmill.sources import pdb
from trajmill.sources.index_groups import read_groups

LOCAL_RESIDUE_KEYS = ["mol_id", "resid", "resname"]
RESIDUE_KEYS = [*SYSTEM, *LOCAL_RESIDUE_KEYS]


def with_group_flags(
    atoms: DataFrame, setup_files: DataFrame, **flags: int
) -> DataFrame:
    """Add a boolean column for each ``name=group_no`` argument, true for the atoms in that index group."""
    return atoms.join(_read_group_memberships(setup_files, flags), ATOM, "left").fillna(
        False, list(flags)
    )


def with_fit_groups(
    atoms: DataFrame, setup_files: DataFrame, protein_names: Sequence[str] | None = None
) -> DataFrame:
    """Add the flags ``in_complex``, ``in_protein``, ``in_calpha`` and ``in_backbone`` from the index file.

    ``is_indexed`` is true if the file defines both the complex and the backbone. If ``protein_names`` is given,
    missing groups are derived from the topology, and a missing complex is the union of the other three groups.
    """
    selections = {
        f"in_{name}": group_no for group_no, name in chemistry.SELECTION_NAMES.items()
    }
    flags = selections | {"in_complex": chemistry.COMPLEX_GROUP}
    word = word_index("atom_id")
    is_member = {
        flag: (F.col("bits")[flag].bitwiseAND(bit_mask("atom_id")) != 0).eqNullSafe(
            True
        )
        for flag in flags
    }
    flagged_atoms = (
        atoms.filter(F.isnotnull("mol_id"))
        .join(
            _read_group_bitsets(setup_files, flags).hint("shuffle_hash"), SYSTEM, "left"
        )
        .withColumn(
            "bits", F.try_element_at(F.try_element_at("pages", word_index(word)), word)
        )
        .withColumns(is_member)
        .drop("pages", "bits")
    )

    def with_fallback(flag: str, fallback: Column) -> Column:
        return F.when(F.col("listed")[flag], F.col(flag)).otherwise(fallback)

    if protein_names is not None:
        expected = _expected_members(chemistry.LIGAND_NAME, protein_names)
        flagged_atoms = flagged_atoms.withColumns(
            {
                flag: with_fallback(flag, expected[group_no])
                for flag, group_no in selections.items()
            }
        )
        flagged_atoms = flagged_atoms.withColumn(
            "in_complex", with_fallback("in_complex", F.greatest(*selections))
        )
    is_indexed = (F.col("listed.in_complex") & F.col("listed.in_backbone")).eqNullSafe(
        True
    )
    return flagged_atoms.withColumn("is_indexed", is_indexed).drop("listed")


def select_whole_molecules(atoms: DataFrame, condition: Column) -> DataFrame:
    """Select every molecule with an atom matching ``condition``. Making a molecule whole requires all its atoms."""
    molecule_window = Window.partitionBy(*SYSTEM, "mol_id")
    return (
        atoms.withColumn("needed", F.bool_or(condition).over(molecule_window))
        .filter("needed")
        .drop("needed")
    )


def select_solute_atoms(
    atoms: DataFrame,
    setup_files: DataFrame,
    matches_name: Column,
    group_numbers: Sequence[int],
) -> DataFrame:
    """Select molecules with an atom that ``matches_name`` or is in one of the groups, plus their bonded hydrogens."""
    flags = {f"in_{group_no}": group_no for group_no in group_numbers}
    solute = select_whole_molecules(
        with_group_flags(atoms, setup_files, **flags), F.greatest(matches_name, *flags)
    )
    solute_ids = solute.select(*SYSTEM, F.col("atom_id").alias("carrier"))
    candidates = atoms.select(
        *ATOM, F.explode(F.array("atom_id", "bonded_to")).alias("carrier")
    )
    return (
        candidates.join(solute_ids, [*SYSTEM, "carrier"], "left_semi")
        .select(*ATOM)
        .distinct()
    )


def find_systems_with_groups(setup_files: DataFrame, *group_numbers: int) -> DataFrame:
    """Return the systems whose index file lists atoms for all of the given groups."""
    group_counts = (
        read_groups(setup_files, group_numbers)
        .groupBy(*SYSTEM)
        .agg(F.count_distinct("group_no").alias("n"))
    )
    return group_counts.filter(F.col("n") == len(set(group_numbers))).select(*SYSTEM)


def check_groups(
    atoms: DataFrame,
    setup_files: DataFrame,
    ligand_name: str,
    protein_names: Sequence[str],
) -> DataFrame:
    """Validate the five index groups used by the analyses against the membership expected from the topology."""
    rules = _expected_members(ligand_name, protein_names)
    expectations = [
        F.struct(F.lit(group_no).alias("group_no"), rule.alias("expected"))
        for group_no, rule in rules.items()
    ]
    expected_members = atoms.select(*ATOM, F.inline(F.array(*expectations)))
    listed_members = read_groups(setup_files, rules).select(
        *ATOM, "group_no", F.lit(True).alias("listed")
    )
    is_expected = F.col("expected").eqNullSafe(True)
    is_listed = F.isnotnull("listed")
    return (
        expected_members.join(listed_members, [*ATOM, "group_no"], "full")
        .groupBy(*SYSTEM, "group_no")
        .agg(
            F.count("expected").alias("n_atoms"),
            F.count("listed").alias("n_members"),
            F.count_if(is_expected & ~is_listed).alias("n_missing"),
            F.count_if(is_listed & ~is_expected).alias("n_extra"),
        )
        .filter(F.col("n_atoms") > 0)
        .withColumn(
            "is_valid",
            (F.col("n_members") > 0) & (F.col("n_missing") + F.col("n_extra") == 0),
        )
        .drop("n_atoms")
    )


def paired_residues(
    atoms: DataFrame, setup_files: DataFrame, protein_names: Sequence[str]
) -> DataFrame:
    """Left-join the topology's protein residues to the structure's residues on their sequence ``ordinal``.

    Topologies number every chain from 1, while papers cite the structure's numbering.
    """
    ordinal = F.row_number().over(Window.partitionBy(*SYSTEM).orderBy(F.min("atom_id")))
    topology = (
        atoms.filter(chemistry.is_protein(protein_names))
        .groupBy(*RESIDUE_KEYS)
        .agg(ordinal.alias("ordinal"))
    )
    structure = pdb.read_residue_sequence(setup_files, protein_names).select(
        *SYSTEM,
        "ordinal",
        chemistry.residue_label().alias("structure_label"),
        F.col("resname").alias("structure_name"),
    )
    return topology.join(structure.hint("merge"), [*SYSTEM, "ordinal"], "left")


def build_renumber_map(residue_pairs: DataFrame) -> DataFrame:
    """Map topology labels to structure labels. If several chains share a label, keep the last residue."""
    pair = F.struct(
        "structure_label",
        "ordinal",
        (F.col("resname") == F.col("structure_name")).alias("same_name"),
    )
    return (
        residue_pairs.filter(F.isnotnull("structure_label"))
        .groupBy(*SYSTEM, chemistry.residue_label().alias("topology_label"))
        .agg(F.max_by(pair, "ordinal").alias("pair"))
        .select(*SYSTEM, "topology_label", "pair.*")
    )


def compare_selections(
    default_pairs: DataFrame, wide_pairs: DataFrame, contact_frames: DataFrame
) -> DataFrame:
    """Compare two :func:`paired_residues` results, showing the residues that the wider selection adds or relabels."""
    default_pairs = default_pairs.select(
        *RESIDUE_KEYS,
        F.lit(False).alias("is_added"),
        F.col("structure_label").alias("default_label"),
    )
    return (
        wide_pairs.join(default_pairs.hint("merge"), RESIDUE_KEYS, "left")
        .join(contact_frames, RESIDUE_KEYS, "left")
        .select(
            *RESIDUE_KEYS,
            "is_added",
            F.col("structure_label").alias("wide_label"),
            "default_label",
            "n_contact_frames",
        )
        .fillna({"is_added": True, "n_contact_frames": 0})
    )


def _read_group_memberships(setup_files: DataFrame, flags: dict[str, int]) -> DataFrame:
    memberships = [
        F.bool_or(F.col("group_no") == group_no).alias(flag)
        for flag, group_no in flags.items()
    ]
    # Force a sort-merge join: the planner uses the compressed file size and would broadcast every atom of a campaign.
    return (
        read_groups(setup_files, flags.values())
        .groupBy(*ATOM)
        .agg(*memberships)
        .hint("merge")
    )


def _read_group_bitsets(setup_files: DataFrame, flags: dict[str, int]) -> DataFrame:
    """Return one row per system with its groups as bitsets. ``listed`` flags groups with any atom id, known or not.

    Map lookups in Spark are linear scans, so the bitset words are split into ``pages``.
    """

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    mask = bit_mask("atom_id")
    bits = [
        F.bit_or(F.when(F.col("group_no") == group_no, mask)).alias(flag)
        for flag, group_no in flags.items()
    ]
    listed_flags = F.struct(*[(F.sum(flag) > 0).alias(flag) for flag in flags])
    return (
        read_groups(setup_files, flags.values())
        .groupBy(*SYSTEM, word_index("atom_id").alias("word"))
        .agg(F.struct(*bits).alias("bits"))
        .groupBy(*SYSTEM, word_index("word").alias("page"))
        .agg(
            collect_map("word", "bits").alias("words"),
            *[F.count(F.col("bits")[flag]).alias(flag) for flag in flags],
        )
        .groupBy(*SYSTEM)
        .agg(collect_map("page", "words").alias("pages"), listed_flags.alias("listed"))
    )


def _expected_members(
    ligand_name: str, protein_names: Sequence[str]
) -> dict[int, Column]:
    is_protein = chemistry.is_protein(protein_names)
    is_ligand = chemistry.is_ligand(ligand_name)
    return {
        chemistry.PROTEIN_GROUP: is_protein,
        chemistry.CALPHA_GROUP: is_protein & (F.col("atom_name") == "CA"),
        chemistry.BACKBONE_GROUP: is_protein & F.col("atom_name").isin("N", "CA", "C"),
        chemistry.LIGAND_GROUP: is_ligand,
        chemistry.COMPLEX_GROUP: is_protein | is_ligand,
    }
