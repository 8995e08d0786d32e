"""Parser for fixed-width structure files (``.pdb``), which hold the protein's authoritative residue numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.chemistry import AMINO_ACIDS, is_protein
from trajmill.functions.text import LINE_START, split_lines, text_before
from trajmill.keys import FILE, SYSTEM
from trajmill.layout import STRUCTURE_FILES, name_matches
from trajmill.sources.text_files import explode_lines

# Start column (1-based) and width of each residue field in an ATOM or HETATM record.
RESIDUE_FIELDS = {
    "resname": (18, 3),
    "chain": (22, 1),
    "resid": (23, 4),
    "insertion_code": (27, 1),
}


def read_residue_sequence(
    setup_files: DataFrame, protein_names: Sequence[str] = AMINO_ACIDS
) -> DataFrame:
    """Return the protein residues of each system's first structure file, numbered (``ordinal``) in file order.

    Only the first model is read. Records with an unparseable residue number are skipped.
    """
    file_window = Window.partitionBy(*SYSTEM).orderBy(
        "file_name", F.desc("modified_at")
    )
    selected_files = (
        setup_files.filter(name_matches(F.col("file_name"), STRUCTURE_FILES))
        .withColumn("choice", F.row_number().over(file_window))
        .filter(F.col("choice") == 1)
    )
    records = (
        explode_lines(
            selected_files,
            FILE,
            split_lines(text_before("content", f"{LINE_START}END")),
        )
        .filter(F.col("line").startswith("ATOM") | F.col("line").startswith("HETATM"))
        .withColumns(
            {
                name: F.trim(F.substring("line", *span))
                for name, span in RESIDUE_FIELDS.items()
            }
        )
        .filter(is_protein(protein_names) & F.col("resid").rlike(r"\A[+-]?\d+\z"))
        .withColumn("resid", F.col("resid").try_cast("int"))
    )
    residues = records.groupBy(*FILE, *RESIDUE_FIELDS).agg(
        F.min("line_no").alias("first_line")
    )
    ordinal = F.row_number().over(Window.partitionBy(*SYSTEM).orderBy("first_line"))
    return residues.select(
        *SYSTEM, ordinal.alias("ordinal"), "file_name", *RESIDUE_FIELDS
    )
