"""Campaign settings and their TOML serialization."""

import dataclasses
import json
import tomllib
from collections.abc import Sequence

from trajmill import storage
from trajmill.functions import chemistry


class ConfigurationError(ValueError):
    """Raised when the configuration is missing or invalid."""


@dataclasses.dataclass(frozen=True)
class Settings:
    """Data locations and analysis parameters for a campaign.

    Attributes:
        tables: Directory with one ``<table>.parquet`` file or directory per campaign table.
        root: Root of the campaign's directory tree. If given, the file listing and all text files are
            read from it instead of from ``tables``.
        output: Base directory for job outputs. It may be the same as ``root``.
        targets: Targets to analyse; by default those in the ``campaign_targets`` table.
        repair_targets: Targets whose topologies need the torsion repair; by default those flagged in
            ``campaign_targets``, or none if ``targets`` is given.
        hit_prefix: Only ligand directories whose name starts with this prefix are analysed.
        ligand_name: Residue name of the ligand.
        protein_names: Residue names that count as protein; by default the twenty standard amino acids.
        receptor_group: Index group of the receptor, for hydrogen bonds.
        ligand_group: Index group of the ligand, for hydrogen bonds.
        rmsf_groups: Index groups to compute RMSF profiles for, chosen from 1, 3 and 4.
        occupancy_threshold: A residue is reported if its summed occupancy exceeds this value.
        temperature: Temperature of the free-energy landscapes, in kelvin.
        waves: Number of batches in which resumable jobs process their systems. An interruption loses at
            most one batch, but each batch rescans the inputs unless they are partitioned by system.
        files_per_batch: Maximum number of Parquet files that a live table ingests per micro-batch.
        table_buckets: Number of buckets in a new live table. A micro-batch reads and compacts only the
            affected buckets, so increase this for larger campaigns.
    """

    tables: str | None = None
    root: str | None = None
    output: str | None = None
    targets: Sequence[str] | None = None
    repair_targets: Sequence[str] | None = None
    hit_prefix: str = "Hit"
    ligand_name: str = chemistry.LIGAND_NAME
    protein_names: Sequence[str] = chemistry.AMINO_ACIDS
    receptor_group: int = chemistry.PROTEIN_GROUP
    ligand_group: int = chemistry.LIGAND_GROUP
    rmsf_groups: Sequence[int] = tuple(chemistry.SELECTION_NAMES)
    occupancy_threshold: float = 0.15
    temperature: float = 300.0
    waves: int = 1
    files_per_batch: int = 1000
    table_buckets: int = 16

    def __post_init__(self) -> None:
        if not (self.tables or self.root):
            raise ConfigurationError(
                "Name the campaign's 'tables' folder, its 'root' folder or both."
            )
        if not self.tables and self.targets is None:
            raise ConfigurationError(
                "Without a 'tables' folder, 'targets' must be listed."
            )
        if any(
            isinstance(names, str)
            for names in (self.targets, self.repair_targets, self.protein_names)
        ):
            raise ConfigurationError(
                "'targets', 'repair_targets' and 'protein_names' must be lists of names."
            )
        if not self.rmsf_groups or not set(self.rmsf_groups) <= set(
            chemistry.SELECTION_NAMES
        ):
            raise ConfigurationError(
                f"'rmsf_groups' must be chosen from {list(chemistry.SELECTION_NAMES)}."
            )
        if (
            min(self.waves, self.files_per_batch, self.table_buckets, self.temperature)
            <= 0
        ):
            raise ConfigurationError(
                "'waves', 'files_per_batch', 'table_buckets' and 'temperature' must be positive."
            )
        # Normalize lists to tuples so that settings loaded from TOML compare equal to those built in code.
        for name, value in vars(self).items():
            if isinstance(value, list):
                object.__setattr__(self, name, tuple(value))

    @classmethod
    def load(cls, path: str, **overrides) -> "Settings":
        """Load settings from a TOML file whose keys are the attribute names. ``overrides`` take precedence."""
        if not storage.exists(path):
            raise ConfigurationError(f"Configuration file not found: {path}")
        try:
            values = tomllib.loads(storage.read_text(path))
        except tomllib.TOMLDecodeError as error:
            raise ConfigurationError(f"{path} is not valid TOML: {error}") from error
        unknown_keys = sorted(
            set(values) - {field.name for field in dataclasses.fields(cls)}
        )
        if unknown_keys:
            raise ConfigurationError(
                f"{path} has unknown settings: {', '.join(unknown_keys)}"
            )
        return cls(**values | overrides)

    def to_toml(self) -> str:
        """Serialize the settings to TOML that :meth:`load` can read."""
        values = {
            name: value
            for name, value in dataclasses.asdict(self).items()
            if value is not None
        }
        return "".join(
            f"{name} = {json.dumps(value, ensure_ascii=False)}\n"
            for name, value in values.items()
        )
