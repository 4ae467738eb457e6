"""A versioned Parquet table with atomic commits.

Data files are immutable. Each version is a small JSON manifest that lists its folders and files.
The manifest is written last, so a job that fails mid-write leaves the previous version readable.
A commit carries unchanged parts forward. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.sources.storage import ManagedFolder, Storage, base_name, join, literal

_MANIFEST = "_version.json"


@dataclass(frozen=True)
class Version:
    """A table snapshot. `parts` are paths relative to the root; `note` is writer-defined metadata."""

    number: int
    schema: StructType
    parts: tuple[str, ...]
    note: dict


class VersionedTable:
    """A table whose versions are stored under `root`, in folders prefixed by version number."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._spark = spark
        self._storage = Storage(spark)
        self._written: dict[int, ManagedFolder] = {}
        self._known: dict[int, str] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._manifests())

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the latest. Raise `FileNotFoundError` if there are none."""
        manifests = self._manifests()
        if not manifests:
            raise FileNotFoundError(f"no table has been written at {self.root}")
        version_number = max(manifests) if version_number is None else version_number
        manifest = json.loads(self._storage.read_text(manifests[version_number]))
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            version_number, schema, tuple(manifest["parts"]), manifest["note"]
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Later commits do not affect the result."""
        version = version or self.version()
        return self.read_parts(version.parts, version.schema)

    def read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read a subset of the table's folders or files."""
        if not parts:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_columns).limit(0)
        paths = [literal(join(self.root, part)) for part in parts]
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def files(self, version: Version) -> list[str]:
        """List a version's parts, expanding each top-level folder into its data files."""
        files = [part for part in version.parts if "/" in part]
        for folder in set(version.parts).difference(files):
            names = self._storage.data_files(join(self.root, folder))
            files += [join(folder, name) for name in names]
        return sorted(files)

    def create(self, schema: StructType, **note: object) -> Version:
        """Commit an empty version."""
        version_number, folder = self._next_folder()
        return self._publish(Version(version_number, schema, (), note), folder)

    def commit(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (),
        folders: Mapping[str, Column] | None = None,
        **note: object,
    ) -> Version:
        """Commit a version with the existing parts in `keep`, followed by a new folder of `rows`.

        `folders` maps partition column names to expressions. Each top-level partition is a part.
        """
        version_number, folder = self._next_folder()
        rows.withColumns(folders or {}).write.partitionBy(*folders or ()).parquet(
            folder.path
        )
        parts = [folder.name]
        if folders:
            partition_paths = self._storage.matching(folder.path, "*=*")
            parts = [join(folder.name, base_name(path)) for path in partition_paths]
        return self._publish(
            Version(version_number, rows.schema, (*keep, *parts), note), folder
        )

    def expire_before(self, cutoff: Version) -> None:
        """Delete older versions and partitions that this instance wrote, unless `cutoff` uses them."""
        referenced_folders = {part.partition("/")[0] for part in cutoff.parts}
        for version_number, folder in list(self._written.items()):
            if version_number < cutoff.number and folder.name not in referenced_folders:
                self._written.pop(version_number).discard()
            elif version_number < cutoff.number:
                for partition_name in map(
                    base_name, self._storage.matching(folder.path, "*=*")
                ):
                    if join(folder.name, partition_name) not in cutoff.parts:
                        folder.discard(partition_name)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders that the latest `keep_versions` versions do not need, for external cleanup.

        Data written by an earlier run is never deleted here, since it may still have readers.
        """
        retained_versions = sorted(self._manifests())[-keep_versions:]
        referenced_folders = {
            part.partition("/")[0]
            for n in retained_versions
            for part in self.version(n).parts
        }
        folders = (
            self._storage.matching(self.root, "[0-9]*") if retained_versions else []
        )
        older_folders = (
            path for path in folders if _number(path) < retained_versions[0]
        )
        return [
            path for path in older_folders if base_name(path) not in referenced_folders
        ]

    def _manifests(self) -> dict[int, str]:
        """Return manifest paths by version. After one full listing, probe only for the next version."""
        if self._known and not self._storage.exists(self._known[max(self._known)]):
            self._known = {}
        while True:
            prefix = f"{max(self._known) + 1:010d}" if self._known else "[0-9]"
            paths = self._storage.matching(self.root, f"{prefix}*/{_MANIFEST}")
            if not paths:
                return self._known
            self._known |= {
                _number(path.removesuffix(_MANIFEST)): path for path in paths
            }

    def _next_folder(self) -> tuple[int, ManagedFolder]:
        version_number = max(self._manifests(), default=-1) + 1
        return version_number, ManagedFolder(
            self._storage, self.root, f"{version_number:010d}"
        )

    def _publish(self, version: Version, folder: ManagedFolder) -> Version:
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": version.parts,
            "note": version.note,
        }
        self._storage.create_text(join(folder.path, _MANIFEST), json.dumps(manifest))
        self._written[version.number] = folder
        return version


def _number(folder: str) -> int:
    return int(base_name(folder).partition("-")[0])
