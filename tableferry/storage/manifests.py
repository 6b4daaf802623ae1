"""Versioned JSON manifests that track the committed data."""

import json
from bisect import bisect_left
from typing import Any, NamedTuple

from tableferry.storage.folders import Folder


class Manifest(NamedTuple):
    """A committed snapshot. Version 0 has no content and means nothing has been committed yet."""

    version: int
    content: dict[str, Any]


def read_latest_manifest(folder: Folder) -> Manifest:
    """Read the latest manifest, using exponential search since versions are contiguous."""
    manifest_dir = folder / "_manifests"
    upper_bound = 1
    while manifest_dir.exists(_manifest_file_name(upper_bound)):
        upper_bound *= 2
    candidates = range(upper_bound // 2 + 1, upper_bound)
    version = upper_bound // 2 + bisect_left(
        candidates, True, key=lambda v: not manifest_dir.exists(_manifest_file_name(v))
    )
    return Manifest(
        version,
        (
            json.loads(manifest_dir.read_text(_manifest_file_name(version)))
            if version
            else {}
        ),
    )


def publish_manifest(
    folder: Folder, previous: Manifest, content: dict[str, Any]
) -> Manifest:
    """Commit the version after ``previous``; fail if a concurrent run has already committed it."""
    version = previous.version + 1
    (folder / "_manifests").add_text(_manifest_file_name(version), json.dumps(content))
    return Manifest(version, content)


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
