"""A generalised suffix automaton that recognises every substring (contiguous run of words) of its input sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT, NOWHERE = 0, -1


class SuffixAutomaton:
    """A suffix automaton over word ids, with at most twice as many states as input words.

    Each state is a class of substrings with the same end positions. `longest[s]` is the length of a state's longest
    substring, and `link[s]` is its suffix link: the state of the longest suffix with more end positions. Transitions
    are stored in flat sorted arrays to keep the broadcast small.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.longest = array("i", [0])
        self.link = array("i", [NOWHERE])
        edges: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(edges, state, word)
        self._first_edge = array("i", accumulate(map(len, edges), initial=0))
        self._words = array(
            "i", (word for out_edges in edges for word in sorted(out_edges))
        )
        self._targets = array(
            "i", (out_edges[word] for out_edges in edges for word in sorted(out_edges))
        )

    def _add_state(
        self,
        edges: list[dict[int, int]],
        longest: int,
        link: int,
        out_edges: dict[int, int],
    ) -> int:
        self.longest.append(longest)
        self.link.append(link)
        edges.append(out_edges)
        return len(edges) - 1

    def _exact_target(self, edges: list[dict[int, int]], state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            edges, self.longest[state] + 1, self.link[target], dict(edges[target])
        )
        self.link[target] = clone
        while state != NOWHERE and edges[state].get(word) == target:
            edges[state][word], state = clone, self.link[state]
        return clone

    def _extend(self, edges: list[dict[int, int]], state: int, word: int) -> int:
        if word in edges[state]:
            return self._exact_target(edges, state, word)
        new_state = self._add_state(edges, self.longest[state] + 1, ROOT, {})
        while state != NOWHERE and word not in edges[state]:
            edges[state][word], state = new_state, self.link[state]
        if state != NOWHERE:
            self.link[new_state] = self._exact_target(edges, state, word)
        return new_state

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        first_edge = self._first_edge
        labels = self._words
        state = ROOT
        length = 0
        for word in words:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(labels, word, first_edge[state], end)
                if edge < end and labels[edge] == word:
                    state, length = self._targets[edge], length + 1
                    break
                if state == ROOT:
                    break
                state = self.link[state]
                length = self.longest[state]
            yield state, length

    def windows(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each window of `width` words. `sequence` must be one of the automaton's inputs."""
        state = ROOT
        for count, word in enumerate(sequence, 1):
            state = self._targets[
                bisect_left(
                    self._words,
                    word,
                    self._first_edge[state],
                    self._first_edge[state + 1],
                )
            ]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if count >= width:
                yield state
