"""Read and write individual files by exact name, which Spark's writers don't support.

Paths use the same format as in Spark, and any file system supported by Arrow can be used.
"""

import os
import posixpath
import re
from uuid import uuid4

from pyarrow import fs

_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and its path within that file system."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", location, re.DOTALL)
    if remote_match is None:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:/*", "/", location))
    scheme, authority, path = remote_match.groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return filesystem, root.rstrip("/") + path


class Folder:
    """The files under a base location, addressed by relative path."""

    def __init__(self, location: str):
        self._filesystem, self._path = open_filesystem(location)
        self.is_object_store = self._filesystem.type_name in _OBJECT_STORE_TYPES

    def has_file(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._filesystem.get_file_info(f"{self._path}/{name}").is_file

    def read(self, name: str) -> bytes | None:
        """Return the file's content, or None if it doesn't exist. Other errors are raised."""
        try:
            with self._filesystem.open_input_file(f"{self._path}/{name}") as source:
                return source.read()
        except OSError:
            if self.has_file(name):
                raise
            return None

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite a file atomically, so that readers never see a partial write."""
        target = f"{self._path}/{name}"
        if self.is_object_store:
            self._put(target, content)
            return
        parent_dir = posixpath.dirname(target)
        temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
        self._filesystem.create_dir(parent_dir)
        self._put(temp_path, content)
        self._filesystem.move(temp_path, target)

    def move(self, name: str, new_name: str, target: "Folder") -> None:
        """Move a file to `new_name` under `target`. Do nothing if the source file is missing."""
        if not self.has_file(name):
            return
        if not self.is_object_store:
            self._filesystem.create_dir(posixpath.dirname(f"{target._path}/{new_name}"))
        self._filesystem.move(f"{self._path}/{name}", f"{target._path}/{new_name}")

    def entries(
        self, subdir: str = "", recursive: bool = False
    ) -> dict[str, fs.FileInfo]:
        """List a subdirectory, keyed by path relative to this folder, excluding temporary files."""
        selector = fs.FileSelector(
            f"{self._path}/{subdir}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        return {
            entry.path[len(self._path) + 1 :]: entry
            for entry in self._filesystem.get_file_info(selector)
            if not re.fullmatch(r"\.\w{32}\.draft", entry.base_name)
        }

    def _put(self, path: str, content: bytes) -> None:
        with self._filesystem.open_output_stream(path, compression=None) as sink:
            sink.write(content)
