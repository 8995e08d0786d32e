"""Data access layer for a single campaign and its settings."""

import copy
from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajmill import storage
from trajmill.functions import chemistry
from trajmill.keys import SYSTEM
from trajmill.layout import INDEX_FILE, PROJECTION_FILES, STRUCTURE_FILES, name_matches
from trajmill.operators import inventory
from trajmill.operators.selections import (
    paired_residues,
    build_renumber_map,
    select_solute_atoms,
)
from trajmill.operators.series import combine_projections
from trajmill.operators.superposition import Fit, build_reference_structures
from trajmill.operators.trajectories import Trajectories
from trajmill.scratch import materialize, new_folder
from trajmill.settings import ConfigurationError, Settings
from trajmill.skew import fits_broadcast, skew_join
from trajmill.sources import folder_tree, xvg
from trajmill.sources.schemas import SCHEMAS


class Campaign:
    """Provides access to a campaign's input tables, configured systems and output folder."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self._keep: Callable[[DataFrame], DataFrame] = lambda df: df
        self._is_scoped = False
        self._tree_listings: dict[bool, DataFrame] = {}
        self._shared_fit: Fit | None = None
        # Both values are computed lazily, cached and shared across all views.
        self._target_flags = cache(self._read_target_flags)
        self._fresh_output = cache(partial(new_folder, spark, "output"))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **settings) -> "Campaign":
        """Create a campaign from the Parquet tables in ``data_dir``, passing keyword arguments to :class:`Settings`."""
        return cls(spark, Settings(tables=str(data_dir), **settings))

    def table(self, name: str, *file_names: str) -> DataFrame:
        """Read a table defined in ``SCHEMAS``, preferring the folder tree if it is configured and provides the table.

        Text file tables can be filtered by ``file_names``, which support the ``*`` wildcard. When reading from the
        folder tree, files excluded by this view are never opened.
        """

        def apply_filters(df: DataFrame) -> DataFrame:
            return self._keep(
                df.filter(name_matches(F.col("file_name"), *file_names))
                if file_names
                else df
            )

        if self.settings.root and name == "file_listing":
            return self._tree_listing()
        if self.settings.root and name in folder_tree.TEXT_TABLES:
            return folder_tree.read_text_table(
                self._tree_listing(), self.settings.root, name, apply_filters
            )
        table_df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._tables_folder(name)}/{name}.parquet"
        )
        return apply_filters(table_df) if "hit" in table_df.columns else table_df

    def index_files(self) -> DataFrame:
        """Return the rows of ``setup_files`` that define atom groups."""
        return self.table("setup_files", INDEX_FILE)

    def stream(self, name: str, folder: str | None = None) -> DataFrame:
        """Read a Parquet table as a file stream. ``folder`` defaults to the configured tables folder."""
        folder = folder or self._tables_folder(name)
        path = f"{folder}/{name}.parquet"
        # Raise maxFileAge: by default, Spark ignores new files modified more than a week before the latest file.
        options = {
            "maxFilesPerTrigger": self.settings.files_per_batch,
            "maxFileAge": "36500d",
        }
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(
            f"{folder}/{{{name}.parquet}}" if storage.is_file(path) else path
        )

    @property
    def output(self) -> str:
        """The configured output folder, defaulting to a new folder under the shared checkpoint folder."""
        return (
            storage.to_absolute_location(self.settings.output)
            if self.settings.output
            else self._fresh_output()
        )

    @property
    def targets(self) -> list[str]:
        """The sorted, deduplicated targets to analyse."""
        return sorted(
            set(
                self._target_flags()
                if self.settings.targets is None
                else self.settings.targets
            )
        )

    @property
    def repair_targets(self) -> list[str]:
        """The targets whose topologies need the torsion repair."""
        if self.settings.repair_targets is None and self.settings.targets is None:
            return sorted(
                target
                for target, is_flagged in self._target_flags().items()
                if is_flagged
            )
        return sorted(set(self.settings.repair_targets or ()))

    @property
    def hbond_groups(self) -> tuple[int, int]:
        """The receptor and ligand index groups used for hydrogen bond detection."""
        return self.settings.receptor_group, self.settings.ligand_group

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter to the configured targets and hits. The predicate is pushed down and prunes partitions."""
        return df.filter(
            F.col("target").isin(self.targets)
            & F.col("hit").startswith(self.settings.hit_prefix)
        )

    def entries(self) -> DataFrame:
        """Return the files and folders that belong to in-scope systems."""
        return self.in_scope(
            folder_tree.select_system_entries(self.scoped().table("file_listing"))
        )

    def job_states(self, *jobs: str) -> DataFrame:
        """Return the readiness and progress of each in-scope system for the given jobs."""
        return inventory.job_states(self.entries(), jobs)

    def renumbering(self) -> DataFrame:
        """Return the mapping from topology residue labels to structure residue labels."""
        return build_renumber_map(self.paired_residues(self.settings.protein_names))

    def paired_residues(self, protein_names: Sequence[str]) -> DataFrame:
        """Match the topology residues named in ``protein_names`` to their counterparts in the structure file."""
        return paired_residues(
            self.table("topology_atoms"),
            self.table("setup_files", STRUCTURE_FILES),
            protein_names,
        )

    def stored_series(self, *file_names: str) -> DataFrame:
        """Read the finite data points from the given series files written by previous runs."""
        return xvg.read_finite_series(self.table("xvg_files", *file_names))

    def stored_projections(self) -> DataFrame:
        """Read the (``pc1``, ``pc2``) points from the projection files written by previous runs."""
        return combine_projections(self.stored_series(*PROJECTION_FILES.values()))

    @cached_property
    def trajectories(self) -> Trajectories:
        """The trajectory coordinates, validated once and reused by all analyses on this instance."""
        return Trajectories(
            *map(self.table, ["topology_atoms", "traj_frames", "atom_positions"])
        )

    def fit(self, stored: bool = False) -> Fit:
        """Superpose all valid frames on their references. Missing index groups are derived from the topology."""
        if self._shared_fit:
            return self._shared_fit
        reference_df = build_reference_structures(
            self.trajectories, self.index_files(), self.settings.protein_names
        )
        fit = Fit.of(self.trajectories, reference_df)
        return fit._replace(frames=materialize(fit.frames)) if stored else fit

    def view(
        self, system_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> "Campaign":
        """Return a view filtered by system. It reuses this campaign's cached results without adding to them."""
        view = copy.copy(self)
        view._keep = lambda df: system_filter(self._keep(df))
        view._tree_listings = dict(self._tree_listings)
        view._shared_fit = self._shared_fit and Fit(
            *map(system_filter, self._shared_fit)
        )
        if "trajectories" in vars(self):
            view.trajectories = self.trajectories.narrowed(system_filter)
        return view

    def scoped(self) -> "Campaign":
        """Return a view of the configured targets and hits. Folder tree scans only visit their folders."""
        if self._is_scoped:
            return self
        view = self.view(self.in_scope)
        view._is_scoped = True
        return view

    def only(self, systems_df: DataFrame, n_systems: int | None = None) -> "Campaign":
        """Return a view restricted to the materialized ``systems_df``. Pass ``n_systems`` to avoid a count."""
        systems_df = systems_df.select(*SYSTEM)
        if fits_broadcast(systems_df.count() if n_systems is None else n_systems):
            return self.view(
                lambda df: df.join(F.broadcast(systems_df), SYSTEM, "left_semi")
            )
        return self.view(
            lambda df: skew_join(
                df, systems_df, SYSTEM, df.drop(*SYSTEM).columns[:1], "left_semi"
            )
        )

    def sharing_positions(self) -> "Campaign":
        """Return a view that validates raw positions once and materializes the atoms needed by any analysis."""
        is_solute = chemistry.is_protein(
            self.settings.protein_names
        ) | chemistry.is_ligand(self.settings.ligand_name)
        groups = [
            *chemistry.SELECTION_NAMES,
            chemistry.COMPLEX_GROUP,
            *self.hbond_groups,
        ]
        view = self.view()
        required_atoms_df = select_solute_atoms(
            view.trajectories.atoms, self.index_files(), is_solute, groups
        )
        view.trajectories = view.trajectories.reduced_to(required_atoms_df)
        return view

    def sharing_fit(self) -> "Campaign":
        """Return a view with the :meth:`fit` result materialized for reuse across analyses."""
        view = self.view()
        view._shared_fit = view.fit(stored=True)
        return view

    def _tables_folder(self, table_name: str) -> str:
        if not self.settings.tables:
            raise ConfigurationError(
                f"The table '{table_name}' is needed, but no 'tables' folder is configured."
            )
        return self.settings.tables

    def _tree_listing(self) -> DataFrame:
        if self._is_scoped not in self._tree_listings:
            scope = (
                folder_tree.ScanScope(self.targets, self.settings.hit_prefix)
                if self._is_scoped
                else None
            )
            self._tree_listings[self._is_scoped] = folder_tree.scan(
                self.spark, self.settings.root, scope
            )
        return self._tree_listings[self._is_scoped]

    def _read_target_flags(self) -> dict[str, bool]:
        """Collect the small target config table (one row per protein). A target is flagged if any of its rows is."""
        flags: dict[str, bool] = {}
        for target, fix_topology in self.table("campaign_targets").collect():
            flags[target] = flags.get(target, False) or bool(fix_topology)
        return flags
