"""A generalised suffix automaton over word sequences (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """Index of all substrings (consecutive words) of several sequences, along with their end positions."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, start=1):
                state = self._extend(state, word)
                prefixes.append((state, sequence_index, end))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_index, end in prefixes:
            while state > 0:
                self._ends[state].append((sequence_index, end))
                state = self._links[state]

    def matching_statistics(
        self, words: Sequence[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match at each ``end``, if at least ``min_length`` words."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        vocabulary = transitions[0]
        state = length = 0
        for end, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each ``(sequence, end)`` to the length of the match's longest suffix there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for position in self._ends[state]:
                match_lengths.setdefault(position, length)
            state = self._links[state]
            length = self._lengths[state]
        return match_lengths

    def _add_state(self, length: int, link: int, transitions: dict) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``last`` followed by ``word``, creating it if needed."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state(self._lengths[last] + 1, 0, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, source: int, word: Hashable) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self._moves[source][word]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add_state(
            self._lengths[source] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._links[source]
        return clone
