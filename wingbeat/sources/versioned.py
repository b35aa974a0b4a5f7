"""Versioned tables with atomic commits, so an interrupted job cannot corrupt them.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses the existing rows.
Each write therefore goes to a hidden staging folder, along with a manifest of the table's folders,
and is committed by renaming the staging folder to ``version=N``. Readers use the latest manifest.

Folders no longer in the manifest are then removed from the table, so that a plain Parquet reader
sees the same rows. Folders written by this run are deleted. Those from earlier runs are moved to
``_retired``, which the library never cleans up. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wingbeat.sources import filesystem

_VERSION_PREFIX = "version="
_MANIFEST_FILE = "_manifest.json"
_RETIRED_MARKER = "_retired"
_WRITTEN_BY_THIS_RUN: set[str] = set()

# Values of the partition column, or None for the whole table.
Partitions = Sequence[int | str] | None


class IdempotencyKey(NamedTuple):
    """Identifies a write by ``source`` and sequence ``number`` so it is applied only once."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: str | None = None
    # Maps each data folder to its compaction level (how many times its rows were compacted).
    folders: dict[str, int] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)
    # Maps folders that may still need cleanup to the first version that no longer used them.
    superseded: dict[str, int] = field(default_factory=dict)

    def in_use(self) -> set[str]:
        version_folders = [f"{_VERSION_PREFIX}{self.version}"] if self.version else []
        return {
            *version_folders,
            *self.folders,
            *map(_get_version_folder, self.folders),
        }


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by one integer column.

    A writer retains ``history`` previous versions for in-progress reads. A table that retains
    history must always be read through this class.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    history: int = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest().schema is not None

    def holds(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the write identified by ``idempotency_key`` is already committed."""
        return (
            self._manifest().deliveries.get(idempotency_key.source, -1)
            >= idempotency_key.number
        )

    def sources(self) -> set[str]:
        """Return the sources of all committed idempotency keys."""
        return set(self._manifest().deliveries)

    def n_folders(self, partitions: Partitions = None) -> int:
        """Return the number of data folders in the table or in the given ``partitions``."""
        return len(self._folders_of(self._manifest(), partitions))

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current version, optionally limited to the given ``partitions``."""
        manifest = self._manifest()
        return self._load(manifest, self._folders_of(manifest, partitions))

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        manifest = self._manifest()
        version_folder = f"{_VERSION_PREFIX}{manifest.version}"
        return self._load(
            manifest,
            [f for f in manifest.folders if _get_version_folder(f) == version_folder],
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self._publish(
            self._new_draft(), self._manifest(), _Manifest(schema=schema.json())
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self.create(schema)

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with ``df``, discarding existing rows and idempotency keys."""
        manifest = self._manifest()
        manifest.deliveries.clear()
        self._commit(df, manifest, manifest.folders, idempotency_key)

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append ``df``, unless ``idempotency_key`` is already committed."""
        if idempotency_key is None or not self.holds(idempotency_key):
            self._commit(df, self._manifest(), [], idempotency_key)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
        partitions: Partitions = None,
    ) -> None:
        """Rewrite the table with ``transform``, unless ``idempotency_key`` is already committed.

        If ``partitions`` is given, other partitions are neither read nor rewritten.
        """
        if idempotency_key is None or not self.holds(idempotency_key):
            manifest = self._manifest()
            folders = self._folders_of(manifest, partitions)
            self._commit(
                transform(self._load(manifest, folders)),
                manifest,
                folders,
                idempotency_key,
            )

    def compact(self, max_folders: int = 32) -> None:
        """Merge a partition's folders when more than ``max_folders`` share a compaction level.

        This skips large, older folders and limits write amplification to a few rewrites per row.
        """
        manifest = self._manifest()
        tiers = {
            name: (name.partition("/")[2], level)
            for name, level in manifest.folders.items()
        }
        tier_sizes = Counter(tiers.values())
        if to_compact := [
            name for name in tiers if tier_sizes[tiers[name]] > max_folders
        ]:
            partition_cols = [self.partition_by] if self.partition_by else []
            df = self._load(manifest, to_compact).hint("rebalance", *partition_cols)
            compaction_level = 1 + max(manifest.folders[name] for name in to_compact)
            self._commit(df, manifest, to_compact, None, compaction_level)

    def retired_folders(self) -> list[str]:
        """List unused folders from earlier runs, for a retention job to delete."""
        retired_dir = f"{self.path}/{_RETIRED_MARKER}"
        return [
            f"{retired_dir}/{name}"
            for name in filesystem.list_names(self.spark, retired_dir)
        ]

    def _folders_of(self, manifest: _Manifest, partitions: Partitions) -> list[str]:
        if partitions is None:
            return list(manifest.folders)
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
        return [name for name in manifest.folders if name.endswith(suffixes)]

    def _load(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(json.loads(manifest.schema))
        reader = self.spark.read.format(self.file_format).schema(schema)
        paths = [f"{self.path}/{name}" for name in folders]
        return reader.load(paths, basePath=self.path).selectExpr(*schema.names)

    def _versions(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.path)
        return sorted(
            int(name[len(_VERSION_PREFIX) :])
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _manifest(self) -> _Manifest:
        for version in reversed(self._versions()):
            path = f"{self.path}/{_VERSION_PREFIX}{version}/{_MANIFEST_FILE}"
            if filesystem.exists(self.spark, path):
                return _Manifest(
                    **json.loads(filesystem.read_text_file(self.spark, path))
                )
        return _Manifest()

    def _new_draft(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _commit(
        self,
        df: DataFrame,
        previous: _Manifest,
        replaced_folders: Collection[str],
        idempotency_key: IdempotencyKey | None,
        compaction_level: int = 0,
    ) -> None:
        """Stage ``df`` and commit it in place of ``replaced_folders``."""
        staging_dir = self._new_draft()
        df.write.save(staging_dir, self.file_format, "errorifexists", self.partition_by)
        added_paths = [""]
        if self.partition_by is not None:
            names = filesystem.list_names(self.spark, staging_dir)
            added_paths = [
                f"/{name}" for name in names if name.startswith(f"{self.partition_by}=")
            ]
        base = _Manifest(
            schema=df.schema.json(),
            folders={
                name: previous.folders[name]
                for name in sorted(previous.folders.keys() - replaced_folders)
            },
            deliveries=previous.deliveries
            | dict([idempotency_key] if idempotency_key else []),
        )
        self._publish(staging_dir, previous, base, added_paths, compaction_level)

    def _publish(
        self,
        staging_dir: str,
        previous: _Manifest,
        base: _Manifest,
        added_paths: Sequence[str] = (),
        compaction_level: int = 0,
    ) -> None:
        """Publish ``staging_dir`` as the next version, extending ``base`` with ``added_paths``."""
        version = max(self._versions(), default=0) + 1
        folders = base.folders | {
            f"{_VERSION_PREFIX}{version}{name}": compaction_level
            for name in added_paths
        }
        manifest = _Manifest(version, base.schema, folders, base.deliveries)
        manifest.superseded.update(
            dict.fromkeys(previous.in_use() - manifest.in_use(), version)
        )
        manifest.superseded.update(
            (name, v) for name, v in previous.superseded.items() if self._has(name)
        )
        filesystem.publish_note(
            self.spark, f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        version_dir = f"{self.path}/{_VERSION_PREFIX}{version}"
        filesystem.rename(self.spark, staging_dir, version_dir)
        _WRITTEN_BY_THIS_RUN.update(version_dir + name for name in ("", *added_paths))

        for name, superseded_version in sorted(manifest.superseded.items()):
            if version - superseded_version >= self.history:
                self._take_out(name)

    def _has(self, name: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{name}")

    def _take_out(self, name: str) -> None:
        path = f"{self.path}/{name}"
        if path in _WRITTEN_BY_THIS_RUN:
            filesystem.delete(self.spark, path)
            _WRITTEN_BY_THIS_RUN.remove(path)
        elif self._has(name):
            filesystem.make_folder(self.spark, f"{self.path}/{_RETIRED_MARKER}")
            filesystem.rename(
                self.spark,
                path,
                f"{self.path}/{_RETIRED_MARKER}/{name.replace('/', ',')}",
            )


def _get_version_folder(name: str) -> str:
    return name.partition("/")[0]
