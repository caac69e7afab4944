"""Versioned tables with atomic commits.

A plain Spark overwrite deletes the old rows before the new ones exist. Here each write goes to a new folder
and is then published by a small numbered commit file that references it. Readers resolve data through commit
files only, so they never see a failed or in-progress write. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake import folders
from firmlake.functions.aggregates import total_bytes
from firmlake.operators.lookup import sort_partitions_by_key, prefilter_by_keys
from firmlake.operators.skew import balanced_join, equi_join, fits_broadcast
from firmlake.scratch import MaterializedFrame, write_measured

TOMBSTONE_COLUMN = "_removed"

_LAYER_COLUMN = "_layer"
_TOP_LAYER_COLUMN = "_top_layer"


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version: a base data folder and the patches that override its rows by key."""

    folder: str
    schema: dict
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    run_id: str | None = None
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    patched_key_bytes: int = 0

    def folders(self) -> list[str]:
        return [self.folder, *self.patches]


@dataclass(frozen=True)
class Table:
    """A versioned table stored at a path.

    Upserts and deletes are stored as merge-on-read patches. Exceeding ``max_patches`` triggers compaction, which
    merges the newest patches, or rewrites the whole table if the patches exceed ``max_patch_share`` of the base size.
    """

    spark: SparkSession
    path: str
    max_patches: int = 8
    max_patch_share: float = 0.25
    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 if there are no commits."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._commit_path(version))

        # Commit numbers are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        upper_bound = next(1 << power for power in count() if is_missing(1 << power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def run_id(self) -> str | None:
        """Return the run id passed to ``replace`` for the current version, if any."""
        return self._load().run_id if self.exists() else None

    def stamp(self, version: int | None = None) -> str:
        """Return a version identifier that stays unique even if the table is recreated at the same path."""
        return self._load(version).folders()[-1]

    def read_stamped(self, stamp: str) -> DataFrame | None:
        """Read the version identified by ``stamp``, or return None if this table has no such version."""
        version = int(stamp.removeprefix("v").partition("-")[0])
        return (
            self.read(version)
            if version <= self.version() and self.stamp(version) == stamp
            else None
        )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List the folders not referenced by the last ``keep_versions`` versions, without deleting them."""
        latest = self.version()
        retained_versions = range(
            max(1, latest - max(1, keep_versions) + 1), latest + 1
        )
        referenced = {
            folder
            for version in retained_versions
            for folder in self._load(version).folders()
        }
        candidates = (
            name
            for name in folders.list_names(self.spark, self.path)
            if "v" < name < f"v{latest + 1:010d}"
        )
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def discard_own_history(self) -> list[str]:
        """Delete the folders written by this instance that the current version does not reference.

        Versions that use them become unreadable. Expired folders from other writers are kept and returned.
        """
        for folder in self._own_folders - set(self._load().folders()):
            file_system, hadoop_path = folders.resolve_path(
                self.spark, f"{self.path}/{folder}"
            )
            if file_system.exists(hadoop_path) and not file_system.delete(
                hadoop_path, True
            ):
                raise OSError(f"Cannot remove {hadoop_path}")
            self._own_folders.remove(folder)
        return self.expired_folders(keep_versions=1)

    def files_folder(self) -> str:
        """Return the current version's data folder, for readers that do not use the commit log."""
        commit = self._load()
        if commit.patches:
            raise ValueError(
                f"{self.path} has been patched, so its rows are not in one folder"
            )
        return f"{self.path}/{commit.folder}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later writes do not affect the DataFrame."""
        return self._rows(self._load(version))

    def read_keys(self, keys: MaterializedFrame) -> DataFrame:
        """Read the current rows that match ``keys`` on all or some of the table's key columns.

        Small key sets are pushed down to the scan, which skips most of a table written with ``sort_partitions_by_key``.
        """
        commit = self._load()
        key_columns = keys.frame.columns
        if commit.patches and not set(key_columns) <= set(commit.key):
            raise ValueError(
                f"{key_columns} is no part of {commit.key}, the key of {self.path}"
            )
        layers = (
            _union_patches(self._base(commit), self._patches(commit))
            if commit.patches
            else self._base(commit)
        )
        layers = prefilter_by_keys(layers, keys, key_columns[0])
        matched = balanced_join(layers, keys, key_columns, "semi", null_safe=True)
        return (
            _drop_tombstones(
                self._top_layers(
                    commit, matched, layers.where(F.col(_LAYER_COLUMN) > 0)
                )
            )
            if commit.patches
            else matched
        )

    def replace(
        self,
        frame: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        run_id: str | None = None,
    ) -> "Table":
        """Overwrite the table, creating a new version."""
        version = self.version()
        commit = _Commit(
            self._new_folder(version),
            frame.schema.jsonValue(),
            file_format,
            dict(options or {}),
            run_id,
        )
        frame.write.save(f"{self.path}/{commit.folder}", file_format, **commit.options)
        return self._publish(commit, version)

    def replace_keys(
        self, upserts: DataFrame, key: Sequence[str], removed: DataFrame | None = None
    ) -> "Table":
        """Replace all rows for each key in ``upserts`` and delete keys found only in ``removed``, keeping the rest."""
        changes = upserts.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*key, F.lit(True).alias(TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        return self.patch(changes, key)

    def patch(self, changes: DataFrame, key: Sequence[str]) -> "Table":
        """Replace all rows for each key in ``changes`` with its new rows where ``TOMBSTONE_COLUMN`` is false.

        Key matching is null-safe and the operation is idempotent. Only the changes are written, so the cost
        scales with the size of the update rather than the size of the table.
        """
        previous_version = self.version()
        commit = self._load(previous_version)
        if commit.patches and commit.key != list(key):
            raise ValueError(
                f"{self.path} is being updated by {commit.key}, not by {list(key)}"
            )
        expected_types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(commit.schema)
        }
        actual_types = dict(changes.drop(TOMBSTONE_COLUMN).dtypes)
        if actual_types != expected_types:
            raise ValueError(f"{self.path} holds {expected_types}, not {actual_types}")

        folder = self._new_folder(previous_version)
        metrics = write_measured(
            changes,
            f"{self.path}/{folder}",
            key_bytes=total_bytes(changes.select(*key).schema),
        )

        patches = [*commit.patches, folder]
        key_bytes = commit.patched_key_bytes + metrics["key_bytes"]
        new_commit = replace(
            commit,
            run_id=None,
            key=list(key),
            patches=patches,
            patched_key_bytes=key_bytes,
        )
        if len(patches) > self.max_patches:
            return self._compact(new_commit, previous_version)
        return self._publish(new_commit, previous_version)

    def _compact(self, commit: _Commit, previous_version: int) -> "Table":
        base_bytes, *sizes = (
            folders.get_size_bytes(self.spark, f"{self.path}/{folder}")
            for folder in commit.folders()
        )
        if sum(sizes) > self.max_patch_share * base_bytes:
            return self.replace(
                sort_partitions_by_key(self._rows(commit), commit.key[0]),
                commit.file_format,
                commit.options,
            )
        # Skip patches larger than all later ones combined, so a row is rewritten only when its patch can double.
        n_kept = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            max(0, len(sizes) - 2),
        )
        newest = self._patches(commit).where(F.col(_LAYER_COLUMN) > n_kept)
        folder = self._new_folder(previous_version)
        self._top_layers(commit, newest, newest).hint("rebalance").write.parquet(
            f"{self.path}/{folder}"
        )
        return self._publish(
            replace(commit, patches=[*commit.patches[:n_kept], folder]),
            previous_version,
        )

    def _rows(self, commit: _Commit) -> DataFrame:
        if not commit.patches:
            return self._base(commit)
        patches = self._patches(commit)
        return _drop_tombstones(
            self._top_layers(
                commit, _union_patches(self._base(commit), patches), patches
            )
        )

    def _base(self, commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        return self.spark.read.load(
            f"{self.path}/{commit.folder}", commit.file_format, schema, **commit.options
        )

    def _patches(self, commit: _Commit) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(commit.schema).add(TOMBSTONE_COLUMN, "boolean")
        )
        layers = [
            reader.parquet(f"{self.path}/{folder}").withColumn(
                _LAYER_COLUMN, F.lit(layer)
            )
            for layer, folder in enumerate(commit.patches, start=1)
        ]
        return reduce(DataFrame.unionByName, layers)

    def _top_layers(
        self, commit: _Commit, layers: DataFrame, patches: DataFrame
    ) -> DataFrame:
        """Return each key's rows from the latest layer that contains the key."""
        latest_layers = patches.groupBy(*commit.key).agg(
            F.max(_LAYER_COLUMN).alias(_TOP_LAYER_COLUMN)
        )
        if fits_broadcast(self.spark, commit.patched_key_bytes):
            joined = equi_join(
                layers, F.broadcast(latest_layers), commit.key, "left", null_safe=True
            )
        else:
            joined = balanced_join(
                layers, latest_layers, commit.key, "left", null_safe=True
            )
        return joined.where(
            F.col(_LAYER_COLUMN) == F.coalesce(_TOP_LAYER_COLUMN, F.lit(0))
        ).drop(_LAYER_COLUMN, _TOP_LAYER_COLUMN)

    def _load(self, version: int | None = None) -> _Commit:
        version = self.version() if version is None else version
        if version == 0:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return _Commit(
            **json.loads(folders.read_text(self.spark, self._commit_path(version)))
        )

    def _publish(self, commit: _Commit, previous_version: int) -> "Table":
        temp_path = f"{self.path}/_commits/.{uuid.uuid4().hex}"
        folders.write_text(self.spark, temp_path, json.dumps(asdict(commit)))
        folders.move(self.spark, temp_path, self._commit_path(previous_version + 1))
        return self

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _new_folder(self, previous_version: int) -> str:
        folder = f"v{previous_version + 1:010d}-{uuid.uuid4().hex[:8]}"
        self._own_folders.add(folder)
        return folder


def _union_patches(base: DataFrame, patches: DataFrame) -> DataFrame:
    return base.withColumns(
        {TOMBSTONE_COLUMN: F.lit(False), _LAYER_COLUMN: F.lit(0)}
    ).unionByName(patches)


def _drop_tombstones(frame: DataFrame) -> DataFrame:
    return frame.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
