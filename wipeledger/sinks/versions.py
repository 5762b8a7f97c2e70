"""Atomic, versioned publishing of Spark output.

Each write goes to a new `version=...` directory and is committed by a numbered manifest in
`_versions`. If a run fails before the commit, readers continue to see the previous snapshot.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from enum import Enum, auto

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wipeledger.sinks.files import HadoopFileSystem

VERSION = "version"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class WriteMode(Enum):
    """Whether a new version overwrites all data, overwrites matching partitions, or appends."""

    REPLACE = auto()
    REPLACE_PARTITIONS = auto()
    ADD = auto()


class VersionedFolder:
    """An output directory that retains earlier versions. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)

    def newest_note(self) -> dict:
        """Return the latest committed manifest; `parts` lists the active directories, oldest first."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._note_path(number))

        # Manifest numbers are contiguous, so binary search avoids listing the many manifests a stream creates.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            json.loads(self._files.read_text(self._note_path(latest)))
            if latest
            else {"number": 0, "parts": []}
        )

    def current_paths(self, partitions: Collection | None = None) -> list[str]:
        """Return the active directories, oldest first, optionally filtered by date or numeric partition values."""
        partition_values = {
            NULL_PARTITION if value is None else str(value)
            for value in partitions or ()
        }
        parts = self.newest_note()["parts"]
        return [
            f"{self.path}/{part}"
            for part in parts
            if partitions is None or part.rpartition("=")[2] in partition_values
        ]

    def superseded_paths(self) -> list[str]:
        """Return superseded and orphaned directories that a retention policy may delete."""
        manifest = self.newest_note()
        first_prefix = _part_prefix(1)
        next_prefix = _part_prefix(manifest["number"] + 1)
        versions = [
            name
            for name in self._files.names_in(self.path)
            if first_prefix < name < next_prefix
        ]
        parts = {
            part
            for version in versions
            for part in self._parts_of(version) or [version]
        }
        return [
            f"{self.path}/{part}" for part in sorted(parts - set(manifest["parts"]))
        ]

    def publish(
        self,
        write: Callable[[str], None],
        *,
        mode: WriteMode = WriteMode.REPLACE,
        slot: str = "",
        **metadata,
    ) -> None:
        """Call `write` with a new version directory, then commit that version.

        A write with a `slot` name replaces the previous write to that slot, even in `ADD` mode.
        `metadata` is stored in the manifest and carried over to later manifests.
        """
        previous = self.newest_note()
        number = previous["number"] + 1
        version = _part_prefix(number) + uuid.uuid4().hex[:8]
        write(f"{self.path}/{version}")
        new_parts = self._parts_of(version)
        slots = previous.get("slots", {})
        replaced_partitions = {
            part.partition("/")[2]
            for part in new_parts
            if mode is WriteMode.REPLACE_PARTITIONS
        }
        retained_parts = [
            part
            for part in previous["parts"]
            if part != slots.get(slot)
            and part.partition("/")[2] not in replaced_partitions
        ]
        manifest = (
            previous
            | metadata
            | {
                "number": number,
                "parts": (
                    new_parts
                    if mode is WriteMode.REPLACE
                    else retained_parts + new_parts
                ),
            }
        )
        if slot:
            manifest["slots"] = slots | {slot: version}
        self._files.create_text(self._note_path(number), json.dumps(manifest))
        log.info("Published %s/%s", self.path, version)

    def _parts_of(self, version: str) -> list[str]:
        """List a version's partition directories, or the version itself if unpartitioned and non-empty."""
        names = [
            name
            for name in self._files.names_in(f"{self.path}/{version}")
            if name != "_SUCCESS"
        ]
        return [f"{version}/{name}" for name in names if "=" in name] or [
            version
        ] * bool(names)

    def _note_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def compute_checksum(*columns: Column | str) -> Column:
    """Return an aggregate checksum that is independent of row order and partitioning."""
    return (
        F.zeroifnull(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")))
        .cast("string")
        .alias("checksum")
    )


def _part_prefix(number: int) -> str:
    return f"{VERSION}={number:010d}-"
