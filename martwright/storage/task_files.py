"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

import sys

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI in the format of ``Location.qualified``."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    authority, slash, path = remainder.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + slash + path


def open_file(uri: str):
    """Open a file for random-access reading."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)
