"""What was worked out for a word, remembered while the word keeps coming."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Generic, TypeVar

K = TypeVar("K", bound=Hashable)
T = TypeVar("T")


class WordMemory(Generic[K, T]):
    """Looks words up and works out only new ones.

    Once ``limit`` words are held, they become the earlier ones and a new set begins; words that come again move over.
    So frequent words stay, rare ones go, and never more than two such sets are held (a text with more words of its own
    makes its set as large).
    """

    def __init__(self, work_out: Callable[[list[K]], Iterable[T]], limit: int) -> None:
        self.work_out, self.limit = work_out, limit
        self.recent: dict[K, T] = {}
        self.earlier: dict[K, T] = {}

    def of(self, words: list[K]) -> Iterator[T]:
        """The value of every word, in order."""
        missing = set(words).difference(self.recent)
        if missing and len(self.recent) + len(missing) > self.limit:
            self.earlier, self.recent = self.recent, {}
            missing = set(words)
        if missing:
            new = [w for w in missing if w not in self.earlier]
            self.recent.update((w, self.earlier[w]) for w in missing.difference(new))
            self.recent.update(zip(new, self.work_out(new), strict=True))
        return map(self.recent.__getitem__, words)
