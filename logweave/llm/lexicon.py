"""Search words for the terms of a lexicon, misspelled ones included.

The lexicon is a trie.  A term is a whole word or, if it ends in OPEN, the beginning of words.  A state of
the automaton is the set of trie nodes that the letters read so far can lead to, each with the edits spent:
the Levenshtein automata of all terms, run over the trie at once.  States are found when a word first
needs them and kept, so most words leave the trie after a few steps.
"""

from __future__ import annotations

from typing import NamedTuple

OPEN = "*"

#: Whole words of at least so many letters may be misspelled by one edit.  Short words and beginnings
#: have too many neighbours that mean something else.
LEAST_MISSPELLED = 5

#: States kept at most; beyond that they are found anew.
MOST_STATES = 200_000


class Found(NamedTuple):
    term: str
    edits: int


class State:
    """Trie nodes with the edits spent, the steps known so far, and the terms that are whole or begun here."""

    __slots__ = ("begun", "nodes", "steps", "whole")

    def __init__(self, nodes: frozenset[tuple[int, int]], ends: dict[int, str]):
        self.nodes, self.steps = nodes, {}
        here = sorted((edits, ends[node]) for node, edits in nodes if node in ends)
        self.begun = next((Found(term, 0) for edits, term in here if term.endswith(OPEN) and not edits), None)
        self.whole = next((Found(term, edits) for edits, term in here if not term.endswith(OPEN)), None)


class Automaton:
    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        #: Nodes that lead to a term that may be misspelled.
        self.lenient: set[int] = set()
        for term in terms:
            word, node, path = term.removesuffix(OPEN), 0, [0]
            for letter in word:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                path.append(node)
            # Whole words end in nodes of their own, so that a word and a beginning may be spelled alike.
            if term == word:
                self.children.append({})
                node = self.children[node].setdefault("", len(self.children) - 1)
                if len(word) >= LEAST_MISSPELLED:
                    self.lenient.update((*path, node))
            self.ends[node] = term
        self.states: dict[frozenset[tuple[int, int]], State] = {}
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> State:
        """The state of some nodes and of those reached if the word lacks a letter of the term, or ends here."""
        reached = nodes | {(child, 1) for node, edits in nodes if not edits
                           for letter, child in self.children[node].items() if letter and child in self.lenient}
        ended = {(self.children[node][""], edits) for node, edits in reached if "" in self.children[node]}
        key = frozenset(reached | {(node, edits) for node, edits in ended if not edits or node in self.lenient})
        if len(self.states) > MOST_STATES:
            self.states.clear()
        return self.states.setdefault(key, State(key, self.ends))

    def _step(self, state: State, letter: str) -> State:
        found = set()
        for node, edits in state.nodes:
            child = self.children[node].get(letter)
            if child is not None and (not edits or child in self.lenient):
                found.add((child, edits))
            if not edits and node in self.lenient and node not in self.ends:
                found.add((node, 1))
                found.update((other, 1) for name, other in self.children[node].items() if name and other in self.lenient)
        return self._state(found)

    def find(self, word: str) -> Found | None:
        """The term that a word is or begins with, or else is one edit away from; whole words come first."""
        state, begun = self.start, None
        for letter in word:
            after = state.steps.get(letter)
            if after is None:
                after = state.steps[letter] = self._step(state, letter)
            if not after.nodes:
                return begun
            state, begun = after, after.begun or begun
        whole = state.whole
        return whole if whole and (not whole.edits or not begun) else begun
