"""Binary files in shared storage, opened inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path there; plain paths and ``file:`` URIs are local mounts."""
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
