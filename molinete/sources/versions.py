"""Version tracking for single-writer tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from molinete.sources import files

_VERSION_PREFIX = "version="
_CONTENTS = "_CONTENTS"
_LATEST_VERSION_FILE = "_LATEST"


@dataclass(frozen=True)
class VersionStore:
    """Stores each version in its own folder and commits it with a manifest of the table's contents.

    Data files are never modified in place, so an interrupted write leaves the table unchanged.
    """

    spark: SparkSession
    table_folder: str

    def folder(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self.table_folder}/{_VERSION_PREFIX}{version}"

    def numbers(self) -> list[int]:
        """List all versions that have a folder, including uncommitted ones."""
        return files.list_numeric_suffixes(
            self.spark, self.table_folder, _VERSION_PREFIX
        )

    def commit(self, version: int, **manifest: object) -> None:
        """Write a version's manifest and mark it as latest. Its data must already be written."""
        files.write_json_record(
            self.spark, f"{self.folder(version)}/{_CONTENTS}", manifest
        )
        files.write_json_record(
            self.spark,
            f"{self.table_folder}/{_LATEST_VERSION_FILE}",
            {"version": version},
        )

    def latest(self) -> tuple[int, dict]:
        """Return the current version and its manifest, or `(-1, {})` if there is none.

        Falls back to listing versions only if the pointer file is missing or invalid.
        """
        pointer = files.read_json_record(
            self.spark, f"{self.table_folder}/{_LATEST_VERSION_FILE}"
        )
        if pointer and (manifest := self._contents(pointer["version"])):
            return pointer["version"], manifest
        for version in reversed(self.numbers()):
            if manifest := self._contents(version):
                return version, manifest
        return -1, {}

    def _contents(self, version: int) -> dict:
        return files.read_json_record(self.spark, f"{self.folder(version)}/{_CONTENTS}")
