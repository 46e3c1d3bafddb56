"""Opening files from inside a task, which has no session to reach them through."""

import sys
from urllib.parse import unquote

from pyarrow import fs
from pyspark import cloudpickle

# Sent along with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a location as Hadoop writes it, and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + unquote(rest).lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
