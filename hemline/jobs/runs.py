"""Stage each run's load of a date separately, so that it can be published and rolled back.

A run's folder is ``history/loads/<date>/<number>``. The load is staged there as ``loaded`` and then
swapped with the date's bronze partition, which is backed up there as ``replaced``. The presence of
these two folders therefore tracks the progress of a run or its rollback.
"""

from dataclasses import dataclass
from datetime import date

from hemline.lake import BY_LOAD, Lake
from hemline.runtime import DataError
from hemline.sources.filesystem import (
    exists,
    list_entry_names,
    make_folder,
    move,
    partition_folder,
)


@dataclass(frozen=True)
class LoadRun:
    """A run that loads ``day``. ``number`` is its 1-based sequence number for that date."""

    lake: Lake
    day: date
    number: int

    @classmethod
    def all_of(cls, lake: Lake, day: date) -> list["LoadRun"]:
        """Return all runs for a date, oldest first."""
        names = list_entry_names(lake.spark, lake.history("loads", day.isoformat()))
        return [cls(lake, day, number) for number in sorted(map(int, names))]

    @classmethod
    def next_of(cls, lake: Lake, day: date) -> "LoadRun":
        return cls(
            lake, day, max((run.number for run in cls.all_of(lake, day)), default=0) + 1
        )

    @classmethod
    def named(cls, lake: Lake, name: str) -> "LoadRun":
        """Look up a run by its :attr:`name`, such as ``2024-03-04.2``."""
        runs = {
            run.name: run
            for run in cls.all_of(lake, date.fromisoformat(name.split(".")[0]))
        }
        if name not in runs:
            raise DataError(
                f"there is no run {name}; that date has {', '.join(runs) or 'none'}"
            )
        return runs[name]

    @property
    def name(self) -> str:
        return f"{self.day}.{self.number}"

    @property
    def loaded(self) -> str:
        """The staging path, which holds the run's rows before publishing and after a rollback."""
        return self._path("loaded")

    @property
    def in_force(self) -> bool:
        """Whether any of the run's changes to bronze are still applied."""
        return not self._has("loaded") or self._has("replaced")

    @property
    def replaced_a_withheld_load(self) -> bool:
        """Whether the run replaced a load that had not been promoted to silver."""
        return self._has("withheld")

    def publish(self) -> None:
        """Move the staged rows into the date's bronze partition, backing up any existing load."""
        spark = self.lake.spark
        if exists(spark, self._in_bronze):
            silver_partition = partition_folder(self.lake.silver, *BY_LOAD, self.day)
            if exists(spark, self.lake.silver) and not exists(spark, silver_partition):
                make_folder(spark, self._path("withheld"))
            move(spark, self._in_bronze, self._path("replaced"))
        move(spark, self.loaded, self._in_bronze)

    def withdraw(self) -> None:
        """Roll back :meth:`publish`, undoing only the steps that are still applied."""
        if not self._has("loaded"):
            if not exists(self.lake.spark, self._in_bronze):
                raise DataError(f"the load of run {self.name} is no longer in bronze")
            move(self.lake.spark, self._in_bronze, self.loaded)
        if self._has("replaced"):
            move(self.lake.spark, self._path("replaced"), self._in_bronze)

    @property
    def _in_bronze(self) -> str:
        return partition_folder(self.lake.writable_bronze, *BY_LOAD, self.day)

    def _path(self, part: str) -> str:
        return self.lake.history("loads", self.day.isoformat(), str(self.number), part)

    def _has(self, part: str) -> bool:
        return exists(self.lake.spark, self._path(part))
