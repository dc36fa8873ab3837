"""A generalised suffix automaton (Blumer et al., 1985) over sequences of word ids."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word-level substring of the items, using space linear in their total length.

    Each item is a tuple of label, words and window width: the number of consecutive words required for a
    match. A state represents the substrings with the same end positions in the items. The longest has
    ``length`` words, and the suffix ``link`` points to the state of the longest suffix with more end positions.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Item labels for the windows that each state represents, keyed by state and then window width.
        self._windows: dict[int, dict[int, list]] = {}
        for item in items:
            self._mark_windows(*item)

        # The nearest state along the suffix links that represents a window, or the start state if there is none.
        self._suffix_window = [0] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__):
            link = self._link[state]
            self._suffix_window[state] = (
                link if link in self._windows else self._suffix_window[link]
            )

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning if necessary."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self._next[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self._length[state] + 1, 0, {})
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _mark_windows(self, label: Hashable, words: Sequence[int], width: int) -> None:
        state = 0
        for prefix_length, word in enumerate(words, 1):
            state = self._next[state][word]
            while self._length[self._link[state]] >= width:
                state = self._link[state]
            if prefix_length >= width:
                labels = self._windows.setdefault(state, {}).setdefault(width, [])
                if labels[-1:] != [label]:
                    labels.append(label)

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and the length of the longest item substring ending at that word."""
        state = match_length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                match_length = self._length[state]
            state = self._next[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, list]]:
        """Yield the start, exclusive end and item labels of every window that occurs in ``words``."""
        for end, (state, match_length) in enumerate(self.longest_matches(words), 1):
            while state:
                for width, labels in self._windows.get(state, {}).items():
                    if width <= match_length:
                        yield end - width, end, labels
                state = self._suffix_window[state]
