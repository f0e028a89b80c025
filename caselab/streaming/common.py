"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import re


def file_stream_path(path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as it is; a single table file (``x/trips.parquet``)
    is turned into a glob that matches exactly that name, since a file
    stream lists a folder or a glob, not a lone file.
    """
    path = path.rstrip("/")
    head, _, name = path.rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    escaped = re.sub(r"([\[\]{}*?])", r"\\\1", name)
    return f"{head}/{escaped[:-1]}[{escaped[-1]}]"
