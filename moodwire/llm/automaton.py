"""A generalised suffix automaton that recognises every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """The construction of Blumer et al. (1985), restarted at the root for each sequence.

    A state represents substrings with the same set of end positions. For each state, ``longest`` holds
    the length of its longest substring, ``links`` its suffix link and ``moves`` its transitions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each token, yield the state and length of the longest suffix found in any indexed sequence."""
        transitions = self.moves
        suffix_links = self.links
        max_lengths = self.longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def shortened(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of a match, which must be at least that long."""
        while self.longest[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._solid_target(last, token)
        new_state = self._add({}, 0, self.longest[last] + 1)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Follow a transition, cloning the target state if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
