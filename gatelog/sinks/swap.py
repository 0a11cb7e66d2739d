"""Crash-safe folder replacement using staged writes and a rename journal.

Spark's dynamic partition overwrite deletes a partition before moving the new one in, so a crash
between the two loses data that an additive merge cannot recompute. Here the new folders are fully
staged first, and the rename plan is journaled before it is applied. The next writer completes an
interrupted plan. Until then, readers use the plan to resolve folder locations without renaming
anything. Superseded folders are kept under `_swaps`.

Requires a single writer per output and a file system with atomic folder renames.
"""

import json
import uuid
from collections.abc import Mapping

from gatelog.files import Folder

JOURNAL_DIR = "_swaps"


class FolderSwap:
    """A single journaled replacement of subfolders under `folder`.

    A `name` lets a retry detect that the swap was already committed. Outputs that write different
    subfolders of the same folder each use their own `journal`.
    """

    def __init__(
        self, folder: Folder, name: str | None = None, journal: str = JOURNAL_DIR
    ):
        attempt_id = uuid.uuid4().hex
        self._folder = folder
        self._journal = journal
        self._name = name or attempt_id
        self._home = f"{journal}/attempts/{attempt_id}"
        self.staging = Folder(folder.spark, folder.path(f"{self._home}/new"))

    def publish(self, staged_by_target: Mapping[str, str | None]) -> None:
        """Move each staged folder to its target; targets mapped to None are only archived."""
        complete_pending_swap(self._folder, self._journal)
        plan = {"name": self._name, "home": self._home, "targets": staged_by_target}
        self._folder.write_text(f"{self._home}/plan.json", json.dumps(plan))
        self._folder.move(f"{self._home}/plan.json", f"{self._journal}/pending.json")
        complete_pending_swap(self._folder, self._journal)


def get_pending_targets(
    folder: Folder, journal: str = JOURNAL_DIR
) -> dict[str, str | None]:
    """Map an interrupted swap's pending targets to their staged paths, or None for removals."""
    plan = _read_pending_plan(folder, journal)
    targets = plan["targets"] if plan else {}
    staged = {
        target: path and f"{plan['home']}/new/{path}"
        for target, path in targets.items()
    }
    return {
        target: path
        for target, path in staged.items()
        if not path or folder.exists(path)
    }


def complete_pending_swap(folder: Folder, journal: str = JOURNAL_DIR) -> None:
    """Apply any outstanding renames from the journal. This operation is idempotent."""
    plan = _read_pending_plan(folder, journal)
    if not plan:
        return
    for target, staged_path in get_pending_targets(folder, journal).items():
        if folder.exists(target):
            folder.move(target, f"{plan['home']}/old/{target}")
        if staged_path:
            folder.move(staged_path, target)
    folder.move(f"{journal}/pending.json", f"{journal}/done/{plan['name']}.json")


def was_published(folder: Folder, name: str) -> bool:
    """Return whether the named swap was committed, even if some renames are still pending."""
    plan = _read_pending_plan(folder, JOURNAL_DIR)
    return plan.get("name") == name or folder.exists(f"{JOURNAL_DIR}/done/{name}.json")


def _read_pending_plan(folder: Folder, journal: str) -> dict:
    plan_path = f"{journal}/pending.json"
    return json.loads(folder.read_text(plan_path)) if folder.exists(plan_path) else {}
