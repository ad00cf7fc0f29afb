"""A mapping whose values are built on first access.

Runs describe many tables, but a given job reads only a few of them; each
table's plan is built only when something asks for it, and then once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Generic, TypeVar

V = TypeVar("V")


class LazyMap(Mapping[str, V], Generic[V]):
    def __init__(self, factories: Mapping[str, Callable[[], V]] | None = None):
        self._factories: dict[str, Callable[[], V]] = dict(factories or {})
        self._values: dict[str, V] = {}

    def define(self, name: str, factory: Callable[[], V]) -> None:
        self._factories[name] = factory
        self._values.pop(name, None)

    def __setitem__(self, name: str, value: V) -> None:
        self._factories[name] = lambda: value
        self._values[name] = value

    def __getitem__(self, name: str) -> V:
        if name not in self._values:
            if name not in self._factories:
                raise KeyError(name)
            self._values[name] = self._factories[name]()
        return self._values[name]

    def __contains__(self, name: object) -> bool:
        return name in self._factories

    def __iter__(self) -> Iterator[str]:
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)

    def transform(self, change: Callable[[str, V], V]) -> None:
        """Pass every value not built yet through change when it is built."""
        for name, factory in list(self._factories.items()):
            if name not in self._values:
                self._factories[name] = lambda n=name, f=factory: change(n, f())
