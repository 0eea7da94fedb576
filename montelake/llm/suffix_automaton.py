"""A suffix automaton over words: every sequence of some texts, in space linear in their words."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Tells how long a match with the added texts ends at each word of another text."""

    def __init__(self) -> None:
        self.following: list[dict[Hashable, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def _state(self, length: int, link: int, following: dict[Hashable, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.following.append(following)
        return len(self.length) - 1

    def add(self, words: Sequence[Hashable]) -> None:
        """Add a text. The object behind its last word equals no word, so no match runs on into the next text."""
        following, link, length = self.following, self.link, self.length
        for word in (*words, object()):
            new, at = self._state(length[self.last] + 1, 0, {}), self.last
            while at >= 0 and word not in following[at]:
                following[at][word] = new
                at = link[at]
            if at >= 0:
                known = following[at][word]
                if length[known] > length[at] + 1:
                    # longer sequences end there too: the shorter ones get a state of their own
                    longer, known = known, self._state(length[at] + 1, link[known], following[known].copy())
                    link[longer] = known
                    while at >= 0 and following[at].get(word) == longer:
                        following[at][word] = known
                        at = link[at]
                link[new] = known
            self.last = new

    def matches(self, words: Sequence[Hashable]) -> list[int]:
        """For each word, the length of the longest added sequence that ends with it."""
        at, matched, found = 0, 0, []
        for word in words:
            while at and word not in self.following[at]:
                at = self.link[at]
                matched = self.length[at]
            if word in self.following[at]:
                at = self.following[at][word]
                matched += 1
            found.append(matched)
        return found
