"""All-or-nothing commits to a folder of data files.

Spark's overwrite mode clears a folder before writing, so a failed job loses the existing data. This module
stages new files next to the target folder and moves them in once they are complete. The files they
replace are moved out and kept as a backup:

    orders/                        the target, a plain folder compatible with any reader
    _orders.loads/_staging/        files being written
    _orders.loads/_pending.json    manifest of moves for the in-progress commit
    _orders.loads/_commits/ID      manifest of moves for each completed commit
    _orders.loads/_replaced/ID/    backup of the files replaced by that commit

An interrupted commit is rolled back, either immediately or by the next run. Until then this library refuses to
read the folder, but external readers may see a partial batch. Writers acquire a lease first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JJavaError

from tideload.errors import CommitUnderway
from tideload.storage import Location

_PARALLEL_MOVES = 16
_PENDING_FILE = "_pending.json"


@contextmanager
def settled(pattern: Location) -> Iterator[None]:
    """Raise `CommitUnderway` if the block overlaps a commit to any target that the path or glob reads from."""
    counts_before = _commit_counts(pattern)
    yield
    if _commit_counts(pattern) != counts_before:
        raise CommitUnderway(
            f"{pattern} was changed while it was being listed; read it again"
        )


def _commit_counts(pattern: Location) -> dict[str, int]:
    commit_dirs, counts = [], {}
    while pattern.name:
        # The reader may not have permission to list parent folders.
        with suppress(Py4JJavaError):
            commit_dirs += _get_commit_dir(pattern).expanded()
        pattern = pattern.parent
    for commit_dir in commit_dirs:
        if (commit_dir / _PENDING_FILE).exists():
            folder = commit_dir.sibling(commit_dir.name[1:].removesuffix(".loads"))
            raise CommitUnderway(
                f"{folder} is being changed; if that job has died, its next run repairs it"
            )
        if (commit_dir / "_commits").exists():
            counts[commit_dir.uri] = (commit_dir / "_commits").file_count()
    return counts


def _get_commit_dir(folder: Location) -> Location:
    return folder.sibling(f"_{folder.name}.loads")


class FolderCommits:
    """Manages staging, commits and rollbacks for a single folder."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._home = _get_commit_dir(folder)
        self._pending = self._home / _PENDING_FILE

    def staging(self) -> AbstractContextManager[Location]:
        """Provide a staging folder on the same file system, deleted with its contents on exit."""
        return (self._home / "_staging").temporary_folder()

    def has(self, commit_id: str) -> bool:
        """Return whether a commit with this ID has completed."""
        return (self._home / "_commits" / commit_id).exists()

    def replaced_versions(self) -> list[Location]:
        """Return the backup folders of completed commits, newest first."""
        commit_times = (self._home / "_commits").modification_times("*")
        backups = [
            folder
            for folder in (self._home / "_replaced").glob("*")
            if folder.name in commit_times
        ]
        return sorted(backups, key=lambda folder: -commit_times[folder.name])

    def replace_folder(
        self, staging_dir: Location, commit_id: str | None = None
    ) -> None:
        """Replace the folder with `staging_dir` in two renames, regardless of the number of files."""
        commit_id = commit_id or uuid.uuid4().hex
        outgoing = (
            {self.folder.uri: self._replaced(commit_id).uri}
            if self.folder.exists()
            else {}
        )
        self._commit(commit_id, outgoing, {staging_dir.uri: self.folder.uri})

    def exchange_files(
        self,
        staging_dir: Location,
        added: Sequence[str],
        removed: Sequence[str],
        commit_id: str | None = None,
    ) -> None:
        """Move `removed` files out of the folder and `added` files in from `staging_dir`. Paths are relative."""
        commit_id = commit_id or uuid.uuid4().hex
        outgoing = {
            (self.folder / name).uri: (self._replaced(commit_id) / name).uri
            for name in removed
        }
        self._commit(
            commit_id,
            outgoing,
            {(staging_dir / name).uri: (self.folder / name).uri for name in added},
        )

    def undo_unfinished(self) -> None:
        """Roll back the incomplete commit, if any. Idempotent."""
        if not self._pending.exists():
            return
        moves = json.loads(self._pending.read_bytes())
        resolve = self.folder.at
        for staged_uri, target_uri in moves["incoming"].items():
            is_original = (
                target_uri in moves["outgoing"]
                and not resolve(moves["outgoing"][target_uri]).exists()
            )
            if resolve(target_uri).exists() and not is_original:
                resolve(target_uri).move_to(resolve(f"{staged_uri}.undone"))
        for target_uri, backup_uri in moves["outgoing"].items():
            if not resolve(target_uri).exists():
                resolve(backup_uri).move_to(resolve(target_uri))
        self._pending.move_to(self._home / "_undone" / uuid.uuid4().hex)

    def _replaced(self, commit_id: str) -> Location:
        return self._home / "_replaced" / commit_id

    def _commit(
        self, commit_id: str, outgoing: Mapping[str, str], incoming: Mapping[str, str]
    ) -> None:
        self._pending.write_bytes(
            json.dumps({"outgoing": outgoing, "incoming": incoming}).encode()
        )
        try:
            self._move(outgoing)
            self._move(incoming)
            self._pending.move_to(self._home / "_commits" / commit_id)
        except Exception:
            self.undo_unfinished()
            raise

    def _move(self, moves: Mapping[str, str]) -> None:
        def move(source_uri: str) -> None:
            self.folder.at(source_uri).move_to(self.folder.at(moves[source_uri]))

        if len(moves) <= _PARALLEL_MOVES:
            for source_uri in moves:
                move(source_uri)
        else:
            with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
                list(pool.map(move, moves))
