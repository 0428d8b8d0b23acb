"""Commit protocol that writes to a staging directory, then moves the output into place.

An in-place Parquet overwrite leaves the table unreadable if the job fails, and a plain append is
not idempotent. Each job therefore stages its output in `_writes/<id>/new` and commits by placing
a small manifest of moves in `_pending`. If the job fails before that point, no table has changed.
If it fails afterwards, the next job completes the moves.

Nothing is deleted. Replaced data is archived in `_writes/<id>/old`.
"""

from __future__ import annotations

import json
import threading
import uuid

from tillhouse.sources.folders import Folder

_PENDING_DIR = "_pending"
_move_lock = threading.RLock()


class StagingArea:
    """One job's staged output. Paths are relative to the lakehouse and start with a table name."""

    def __init__(self, root: Folder) -> None:
        self.name = uuid.uuid4().hex
        self.folder = root.subfolder(f"_writes/{self.name}/new")
        self.tables: set[str] = set()
        self._root = root
        self._moves: list[tuple[str, str]] = []

    def retire(self, path: str) -> None:
        """Mark an existing file or directory to be moved out of its table on commit."""
        self.tables.add(path.partition("/")[0])
        self._moves.append((path, f"_writes/{self.name}/old/{path}"))

    def add(self, path: str) -> None:
        """Mark a file or directory in `folder` to be moved to the same lakehouse path on commit."""
        self.tables.add(path.partition("/")[0])
        self._moves.append((f"_writes/{self.name}/new/{path}", path))

    def publish(self) -> None:
        """Commit the staged moves, failing if a concurrent writer has created a target path."""
        if not self._moves:
            return
        source_paths = {source for source, _ in self._moves}
        for _, target in self._moves:
            if target not in source_paths and self._root.has(target):
                raise FileExistsError(f"{target} was written while this job ran.")
        manifest_path = f"_writes/{self.name}/moves.json"
        manifest = {"tables": sorted(self.tables), "moves": self._moves}
        self._root.write_bytes(manifest_path, json.dumps(manifest).encode())
        with _move_lock:
            self._root.move(manifest_path, f"{_PENDING_DIR}/{self.name}")
            apply_pending_moves(self._root, min(self.tables))


def apply_pending_moves(root: Folder, table_name: str) -> None:
    """Complete any pending commits that involve the table, skipping moves already applied."""
    with _move_lock:
        for write_id in (
            root.subfolder(_PENDING_DIR).names() if root.has(_PENDING_DIR) else []
        ):
            manifest = json.loads(root.read_text(f"{_PENDING_DIR}/{write_id}"))
            if table_name in manifest["tables"]:
                for source, target in manifest["moves"]:
                    if not root.has(target):
                        root.move(source, target)
                root.move(
                    f"{_PENDING_DIR}/{write_id}", f"_writes/{write_id}/moves.json"
                )
