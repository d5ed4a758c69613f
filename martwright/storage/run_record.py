"""A persistent record of the tables a refresh has completed, so that a resumed run can skip them.

::

    <root>/_refreshes/<n>/runs/<run>.json       one per run, recording its source
    <root>/_refreshes/<n>/steps/<table>.json    written only after the table is fully written
    <root>/_refreshes/<n>/complete.json         written after the last table is published
"""

from collections.abc import Callable
from dataclasses import asdict, replace

from martwright.storage.files import Location
from martwright.storage.warehouse import StoredTable, Warehouse

WRITTEN_IN_RUN = "written_in_run"

# Takes a table name and a function that writes the table, and returns the written table.
StepRunner = Callable[[str, Callable[[], StoredTable]], StoredTable]


def always_run(name: str, write: Callable[[], StoredTable]) -> StoredTable:
    """Run the step unconditionally. This is the ``StepRunner`` for jobs that do not track progress."""
    return write()


class RunRecord:
    """Tracks one run of a refresh. With ``resume``, the run continues the latest refresh if it is incomplete."""

    def __init__(self, warehouse: Warehouse, source: str, *, resume: bool):
        refreshes_dir = Location(warehouse.spark, f"{warehouse.root}/_refreshes")
        latest_id = max(map(int, refreshes_dir.names()), default=0)
        is_incomplete = (
            latest_id and not (refreshes_dir / f"{latest_id:09}/complete.json").exists()
        )
        self._folder = (
            refreshes_dir
            / f"{latest_id if resume and is_incomplete else latest_id + 1:09}"
        )

        runs_dir = self._folder / "runs"
        previous_runs = runs_dir.names()
        run_metadata = {"source": Location(warehouse.spark, source).qualified()}
        if (
            previous_runs
            and (first_run := (runs_dir / previous_runs[0]).read_json()) != run_metadata
        ):
            raise ValueError(
                f"the unfinished refresh reads {first_run['source']}; it cannot go on from {source}"
            )
        self.run = len(previous_runs) + 1
        (runs_dir / f"{self.run:04}.json").create_json(run_metadata)

    def step(self, name: str, write: Callable[[], StoredTable]) -> StoredTable:
        """Return the table if a previous run completed it; otherwise call ``write`` and record the result."""
        step_file = self._folder / f"steps/{name}.json"
        if step_file.exists():
            return StoredTable(**step_file.read_json())
        table = write()
        table = replace(table, notes={**table.notes, WRITTEN_IN_RUN: self.run})
        step_file.create_json(asdict(table))
        return table

    def finished_tables(self) -> list[StoredTable]:
        """Return the tables recorded as complete, each tagged with the run that wrote it."""
        steps_dir = self._folder / "steps"
        return [
            StoredTable(**(steps_dir / name).read_json()) for name in steps_dir.names()
        ]

    def complete(self) -> None:
        """Mark the refresh as complete, so that the next one starts from scratch."""
        (self._folder / "complete.json").create_json({"runs": self.run})
