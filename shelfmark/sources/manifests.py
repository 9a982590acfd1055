"""Versioned JSON manifests that identify the current data in a folder.

Writers write data to new subfolders and then publish the next manifest, so a job's output becomes visible
atomically and replacing data never requires deleting it. Each folder supports one writer at a time.
Concurrent writers are detected unless they publish at the same instant.
"""

from __future__ import annotations

import json

from shelfmark.errors import ConcurrentCommit
from shelfmark.sources.locations import Location, unique_name


def latest_version(folder: Location) -> int:
    """Return the latest manifest version, or 0 if there are no manifests."""
    return max(
        (int(name.removesuffix(".json")) for name in folder.data_files()), default=0
    )


def read_manifest(folder: Location, version: int) -> dict:
    return json.loads(_manifest_path(folder, version).read_bytes())


def publish_manifest(folder: Location, version: int, manifest: dict) -> None:
    target = _manifest_path(folder, version)
    if target.exists():
        raise ConcurrentCommit(
            f"{target.url} was published by another writer; run the job again"
        )
    temp_file = folder.make_folder() / unique_name("_draft")
    temp_file.write_bytes(json.dumps(manifest, ensure_ascii=False, indent=1).encode())
    temp_file.move_to(target)


def _manifest_path(folder: Location, version: int) -> Location:
    return folder / f"{version:010d}.json"
