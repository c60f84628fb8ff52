"""A generalised suffix automaton over the words of test items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

UNKNOWN_WORD_ID = -1


class SuffixAutomaton:
    """Recognises every contiguous word sequence of any item (Blumer et al., 1985).

    Words are non-negative integer ids. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter. The automaton has fewer than two states per input word.
    """

    def __init__(self, items: Sequence[tuple[str | None, Sequence[int]]], window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._append(state, word)
        self._mark_windows(items, window)

    def scan(self, words: Iterable[int]) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Scan a text and return its longest match length, the matched window spans and their item ids."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        windows = self.windows
        spans, matched_windows = [], set()
        state = length = max_length = 0
        for end, word in enumerate(words, 1):
            if word == UNKNOWN_WORD_ID:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if length > max_length:
                max_length = length
            for size, window_state in windows[state]:
                if size <= length:
                    spans.append((end - size, end))
                    matched_windows.add((size, window_state))
        return (
            max_length,
            spans,
            set().union(*(self.items[window] for window in matched_windows)),
        )

    def _append(self, last: int, word: int) -> int:
        """Extend the automaton by one word from state ``last`` and return the resulting state."""
        if word in self.moves[last]:
            return self._split(last, word)
        state = self._add_state({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._split(last, word)
        return state

    def _split(self, source: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``source`` plus ``word``, cloning if needed."""
        target = self.moves[source][word]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.links[source]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _mark_windows(
        self, items: Sequence[tuple[str | None, Sequence[int]]], window: int
    ) -> None:
        """Index windows by (size, state) and record the windows that can end at each state."""
        self.items: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item_id, words in items:
            size = min(window, len(words))
            for state in self._window_states(words, size):
                self.items[size, state] |= {item_id} - {None}
        self.windows: list[tuple[tuple[int, int], ...]] = [()] * len(self.moves)
        for size, state in self.items:
            self.windows[state] += ((size, state),)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self.windows[state] += self.windows[self.links[state]]

    def _window_states(self, words: Sequence[int], size: int) -> Iterator[int]:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if end >= size:
                yield state
