"""Numbered revision directories for rewritten data.

Jobs never modify or delete stored files. A rewrite goes to a new directory and becomes visible only
once its commit marker exists, so a failure at any point leaves the previous state intact.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from barograph.sources.files import Folder

_COMMIT_MARKER = "_COMMITTED"


class TableRevisions:
    """The revisions of one table. Their directory starts with an underscore, so scans skip it."""

    def __init__(self, table_path: str):
        self.path = f"{table_path}/_revisions"
        self._folder = Folder(self.path)

    def committed(self) -> Iterator[str]:
        """Yield the names of the committed revisions, newest first."""
        for name in sorted(self._names(), reverse=True):
            if self._folder.has_file(f"{name}/{_COMMIT_MARKER}"):
                yield name

    @contextmanager
    def begin(self) -> Iterator[str]:
        """Yield the name of a new revision, and commit it if the block exits without an error."""
        name = f"{max(map(int, self._names()), default=0) + 1:09d}"
        yield name
        self._folder.write(f"{name}/{_COMMIT_MARKER}", b"")

    def _names(self) -> list[str]:
        return [name for name in self._folder.entries() if name.isdigit()]
