"""A Parquet table with atomic, idempotent upserts and appends.

Each change writes only its new or updated rows, to a separate directory::

    <table>/<version>-<random>/part=<partition>/*.parquet

A small manifest tracks each partition's directories and the committed changes, so opening the
table requires no file listing. The manifest is written last and alternates between two files, so
a partial write leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.operators.execution import cached, empty_frame
from dustvane.sources.files import FileStore, escape_glob_path

# Idempotency key: a strictly increasing micro-batch ID, or a name. ``None`` is never recorded.
ChangeId = int | str | None
# Reduces rows to one per key, preserving the columns. Must be safe to reapply to its own output.
CombineFn = Callable[[DataFrame], DataFrame]

FAN_IN = 8
# Directories of appended rows are compacted until they reach this size.
_FULL_FOLDER_BYTES = 2**30


@dataclass(frozen=True)
class _Manifest:
    """Table metadata. Each partition directory has a tier: its compaction count, or -1 if full."""

    version: int = 0
    last_batch: int = -1
    names: list[str] = field(default_factory=list)
    partitions: dict[str, dict[str, int]] = field(default_factory=dict)
    summary: dict = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        return {folder for tiers in self.partitions.values() for folder in tiers}


class VersionedTable:
    """A snapshot of the table at ``path``, plus any changes committed through this instance.

    Superseded directories are retained for ``grace_versions`` more commits for in-flight readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, grace_versions: int = 20
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._grace_versions = grace_versions
        self._store = FileStore(spark, path)
        self._manifest = max(map(self._read_manifest, (0, 1)), key=lambda m: m.version)
        self._written_here: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    @property
    def changes(self) -> tuple[str, ...]:
        """The named changes committed so far, oldest first."""
        return tuple(self._manifest.names)

    @property
    def summary(self) -> dict:
        """The most recently committed summary metadata."""
        return self._manifest.summary

    def holds(self, change_id: ChangeId) -> bool:
        if isinstance(change_id, int):
            return change_id <= self._manifest.last_batch
        return change_id in self._manifest.names

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        available = self._manifest.partitions
        selected = available if partitions is None else partitions
        return self._rows_in(
            [folder for name in selected for folder in available.get(name, ())]
        )

    def merge(
        self,
        change_id: ChangeId,
        rows: DataFrame,
        partition_col: Column,
        combine: CombineFn,
        combine_first: bool = True,
    ) -> bool:
        """Upsert ``rows`` unless the change is already committed. Return whether it was applied.

        ``partition_col`` must be derived from the key and have low cardinality, such as a date.
        With ``combine_first``, rows are pre-aggregated before being cached and merged with existing
        rows. This adds a shuffle, so it is only worthwhile when many rows share a key.
        """
        if self.holds(change_id):
            return False
        with cached(combine(rows) if combine_first else rows) as updates:
            partition_values = updates.select(partition_col.cast("string")).distinct()
            affected_partitions = [name for (name,) in partition_values.collect()]
            merged = combine(self.read(affected_partitions).unionByName(updates))
            return self.write(
                change_id, merged, partition_col, emptied=affected_partitions
            )

    def append(
        self, change_id: ChangeId, rows: DataFrame, combine: CombineFn | None = None
    ) -> bool:
        """Append ``rows`` unless the change is already committed. Return whether it was applied.

        If new rows supersede earlier ones, ``combine`` deduplicates them during compaction.
        Readers must also apply it to remove any remaining stale rows (merge-on-read).
        """
        return self.write(change_id, rows, F.lit("all"), combine=combine)

    def write(
        self,
        change_id: ChangeId,
        rows: DataFrame,
        partition_col: Column,
        emptied: Collection[str] = (),
        combine: CombineFn | None = None,
        summary: dict | None = None,
    ) -> bool:
        """Truncate the ``emptied`` partitions and append ``rows`` in one atomic, idempotent commit.

        Partition names must contain only letters, digits and hyphens.
        """
        if self.holds(change_id):
            return False
        old_manifest = self._manifest
        partitions = {
            name: tiers
            for name, tiers in old_manifest.partitions.items()
            if name not in emptied
        }
        for name, folder in self._store_rows(rows, partition_col).items():
            partitions[name] = self._compacted(
                name, partitions.get(name, {}) | {folder: 0}, combine
            )
        new_manifest = replace(
            old_manifest,
            version=old_manifest.version + 1,
            last_batch=(
                change_id if isinstance(change_id, int) else old_manifest.last_batch
            ),
            names=(
                [*old_manifest.names, change_id]
                if isinstance(change_id, str)
                else old_manifest.names
            ),
            partitions=partitions,
            summary=summary or old_manifest.summary,
        )
        self._store.write_text(
            self._manifest_path(new_manifest.version), json.dumps(asdict(new_manifest))
        )
        self._manifest = new_manifest
        self._retire()
        return True

    def unused_folders(self) -> list[str]:
        """List directories orphaned by past runs or failed writes. Delete only if no job writes."""
        version_dirs = self._store.names_in(self._path)
        all_dirs = {
            f"{version_dir}/{part_dir}"
            for version_dir in version_dirs
            for part_dir in self._store.names_in(f"{self._path}/{version_dir}")
        }
        return [
            f"{self._path}/{folder}"
            for folder in sorted(all_dirs - self._manifest.folders)
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/_manifest-{version % 2}.json"

    def _read_manifest(self, slot: int) -> _Manifest:
        try:
            return _Manifest(
                **json.loads(self._store.read_text(self._manifest_path(slot)))
            )
        except (FileNotFoundError, EOFError, json.JSONDecodeError):
            return _Manifest()

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_frame(self._spark, self._schema)
        paths = [escape_glob_path(f"{self._path}/{folder}") for folder in folders]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _store_rows(self, rows: DataFrame, partition_col: Column) -> dict[str, str]:
        """Write uncommitted data files and return the directory of each partition."""
        version_dir = f"{self._manifest.version + 1:012d}-{uuid.uuid4().hex[:12]}"
        with_partition = rows.withColumn("part", partition_col.cast("string"))
        with_partition.write.partitionBy("part").parquet(f"{self._path}/{version_dir}")
        part_dirs = self._store.names_in(f"{self._path}/{version_dir}")
        if not part_dirs:
            self._store.discard_own(f"{self._path}/{version_dir}")
        self._written_here.update(f"{version_dir}/{part_dir}" for part_dir in part_dirs)
        return {
            part_dir.removeprefix("part="): f"{version_dir}/{part_dir}"
            for part_dir in part_dirs
        }

    def _compacted(
        self, name: str, tiers: dict[str, int], combine: CombineFn | None
    ) -> dict[str, int]:
        """Compact every ``FAN_IN`` directories in a tier into one directory in the next tier.

        This keeps read and write amplification logarithmic in the number of changes committed
        to the table.
        """
        tier = 0
        while (
            len(to_compact := [folder for folder in tiers if tiers[folder] == tier])
            >= FAN_IN
        ):
            rows = (
                combine(self._rows_in(to_compact))
                if combine
                else self._rows_in(to_compact)
            )
            tiers, tier = {
                folder: tiers[folder] for folder in tiers if folder not in to_compact
            }, tier + 1
            for folder in self._store_rows(rows, F.lit(name)).values():
                is_full = (
                    not combine
                    and self._store.size_of(f"{self._path}/{folder}")
                    >= _FULL_FOLDER_BYTES
                )
                tiers[folder] = -1 if is_full else tier
        return tiers

    def _retire(self) -> None:
        """Delete expired directories to limit storage growth, but only those this instance wrote."""
        self._replaced.append(self._written_here - self._manifest.folders)
        self._written_here -= self._replaced[-1]
        if len(self._replaced) > self._grace_versions:
            for folder in self._replaced.popleft():
                version_path = f"{self._path}/{folder.partition('/')[0]}"
                is_last = len(self._store.names_in(version_path)) == 1
                self._store.discard_own(
                    version_path if is_last else f"{self._path}/{folder}"
                )
