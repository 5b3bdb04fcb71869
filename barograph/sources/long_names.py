"""Aliases for names that exceed file system length limits.

A long name is stored under an alias, a tilde followed by its SHA-256, and a small lookup file named
after the alias holds the original. Object stores have no per-segment limit, so they use no aliases.
"""

import re
from hashlib import sha256

from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.sources.files import Folder

# Maximum length of a file or directory name on common file systems.
MAX_NAME_BYTES = 255

ALIAS_PATTERN = "~[0-9a-f]{64}"
_NAMES_FOLDER = ".long-names"


def make_alias(name: str) -> str:
    """Return the alias that replaces a name in storage paths."""
    return "~" + sha256(name.encode()).hexdigest()


def alias_column(name: Column) -> Column:
    """Return the column expression equivalent of `make_alias`."""
    return F.concat(F.lit("~"), F.sha2(name, 256))


class LongNameRegistry:
    """Maps the aliases used under a location to their original names."""

    def __init__(self, location: str):
        self._folder = Folder(f"{location}/{_NAMES_FOLDER}")

    def record(self, name: str) -> None:
        """Register a name's alias. Call this before storing anything under the alias."""
        self._folder.write(make_alias(name), name.encode())

    def resolve(self, text: str) -> str:
        """Replace every registered alias in `text` with its original name."""
        return re.sub(
            ALIAS_PATTERN,
            lambda m: (self._folder.read(m[0]) or m[0].encode()).decode(),
            text,
        )


class KeyedFolder:
    """Files addressed by key, as in an object store, with no limit on key segment length."""

    def __init__(self, location: str):
        self._folder = Folder(location)
        self._names = LongNameRegistry(location)

    def read(self, key: str) -> bytes | None:
        """Return the content at `key`, or None if it doesn't exist."""
        return self._folder.read(self._stored(key))

    def write(self, key: str, content: bytes) -> None:
        """Atomically create or overwrite the content at `key`."""
        self._folder.write(self._stored(key, record=True), content)

    def entries(
        self, prefix: str = "", recursive: bool = False
    ) -> dict[str, fs.FileInfo]:
        """List the entries under a directory prefix, indexed by full key with aliases resolved."""
        listing = self._folder.entries(self._stored(prefix), recursive)
        return {
            self._names.resolve(name): entry
            for name, entry in listing.items()
            if name.partition("/")[0] != _NAMES_FOLDER
        }

    def _stored(self, key: str, record: bool = False) -> str:
        if self._folder.is_object_store:
            return key
        segments = key.split("/")
        for index, segment in enumerate(segments):
            stem = segment.removesuffix(".json")
            if len(segment.encode()) > MAX_NAME_BYTES or re.search(
                ALIAS_PATTERN, segment
            ):
                segments[index] = make_alias(stem) + segment[len(stem) :]
                if record:
                    self._names.record(stem)
        return "/".join(segments)
