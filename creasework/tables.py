"""A mapping of table name to DataFrame whose tables are planned on first use.

Planning some tables runs a small job first (reading the repair rules, writing the
map of changed names), so a job that only needs the fact table should not pay for
the player tables. Each factory runs at most once per mapping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame


class LazyTables(Mapping):
    """``repaired``, if given, repairs a column of player names of those tables that hold names as staged."""

    def __init__(self, factories: dict[str, Callable[[], DataFrame]], repaired: Callable[[str], Column] | None = None):
        self._factories = dict(factories)
        self.repaired = repaired
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)
