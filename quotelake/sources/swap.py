"""Replace table files with staged files in idempotent steps that can resume after a failure."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from quotelake.sources.files import Location


@dataclass(frozen=True)
class FileSwap:
    """Replaces the `retired` files and directories under `table` with the data in `staging`.

    Files are only moved, so no row is written twice. Retired files are archived in a sibling
    directory with the suffix `.replaced`, which allows a rewrite to be rolled back.
    """

    table: Location
    staging: Location
    retired: Sequence[str]

    @classmethod
    def pending_for(cls, table: Location) -> FileSwap | None:
        """Return the swap that was committed but not fully applied, if any."""
        staging_root = table.beside("staging")
        for staging in (staging_root / name for name in staging_root.names()):
            manifest = (staging / "_READY").note()
            if manifest and not (staging / "_APPLIED").exists():
                already_archived = (staging / "_RETIRED").exists()
                return cls(
                    table, staging, [] if already_archived else json.loads(manifest)
                )
        return None

    @property
    def rows(self) -> Location:
        """The directory of staged files not yet moved, with the same layout as the table."""
        return self.staging / "rows"

    def decide(self) -> None:
        """Commit the swap. Readers now see the new rows, and the next writer completes it."""
        (self.staging / "_READY").mark(json.dumps(list(self.retired)))

    def complete(self) -> None:
        """Archive the retired files and move the staged files into the table."""
        archive = self.table.beside("replaced") / self.staging.name
        for path in self.retired:
            if (self.table / path).exists():
                (self.table / path).move_to(archive / path)
        (self.staging / "_RETIRED").mark()
        if self.rows.exists():
            _merge(self.rows, self.table)
        (self.staging / "_APPLIED").mark()


def _merge(source: Location, target: Location) -> None:
    if not target.exists():
        source.move_to(target)
    elif source.is_folder():
        for name in source.names():
            _merge(source / name, target / name)
