"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie and intersected with a Levenshtein automaton (Schulz and Mihov, "Fast
String Correction with Levenshtein Automata", 2002), giving an NFA whose states are (trie node, edit
count) pairs. The DFA is built lazily as words are matched, so matching costs one dictionary lookup
per character, and most words are rejected after three or four characters.
"""

from dataclasses import dataclass
from typing import NamedTuple

STEM_WILDCARD = "*"
_DEAD_STATE = 0


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms and stems allow no edits, as they would otherwise match too many words.
    """
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase ``terms`` to match, and an allowlist of ``benign`` words that never match.

    A term that ends in ``*`` is a stem: it matches every word with that prefix.
    """

    terms: frozenset[str]
    benign: frozenset[str] = frozenset()


class Match(NamedTuple):
    """The closest term to a word, with its edit distance."""

    edits: int
    term: str


class Matcher:
    """A lazy DFA for one lexicon. States are cached on use, so reuse one instance per task."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._benign = lexicon.benign
        # Per trie node: children, terms ending at the node, and the subtree's maximum edit budget.
        self._children: list[dict[str, int]] = [{}]
        self._terms: list[list[str]] = [[]]
        self._budgets = [0]
        for term in sorted(lexicon.terms):
            self._insert(term)
        # Per DFA state: trie nodes with their edit counts, cached transitions, and the best match.
        self._numbers: dict[frozenset, int] = {}
        self._states: list[dict[int, int]] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[Match | None] = []
        self._number({})
        self._start = self._number(self._with_deletions([(0, 0)]))

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit budget, if any, breaking ties alphabetically."""
        state, transitions = self._start, self._moves
        for char in word:
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = transitions[state][char] = self._number(
                    self._step(state, char)
                )
            if next_state == _DEAD_STATE:
                return None
            state = next_state
        return None if word in self._benign else self._matches[state]

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term.removesuffix(STEM_WILDCARD):
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._terms.append([])
                self._budgets.append(0)
        if term.endswith(STEM_WILDCARD):
            # A stem ends with an epsilon transition to a dedicated node that consumes any suffix.
            path.append(len(self._children))
            self._children[path[-2]][""] = path[-1]
            self._children.append({"": path[-1]})
            self._terms.append([])
            self._budgets.append(0)
        self._terms[path[-1]].append(term)
        for node in path:
            self._budgets[node] = max(self._budgets[node], allowed_edits(term))

    def _step(self, state: int, char: str) -> dict[int, int]:
        successors = []
        for node, edits in self._states[state].items():
            children = self._children[node]
            successors.append((node, edits + (children.get("") != node)))
            successors += [
                (child, edits + (edge != char))
                for edge, child in children.items()
                if edge
            ]
        return self._with_deletions(successors)

    def _with_deletions(self, stack: list[tuple[int, int]]) -> dict[int, int]:
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                children = self._children[node].items()
                stack += [(child, edits + bool(edge)) for edge, child in children]
        return min_edits

    def _number(self, node_edits: dict[int, int]) -> int:
        state_id = self._numbers.setdefault(
            frozenset(node_edits.items()), len(self._states)
        )
        if state_id == len(self._states):
            candidates = (
                Match(node_edits[node], term)
                for node in node_edits
                for term in self._terms[node]
            )
            valid_matches = (
                match
                for match in candidates
                if match.edits <= allowed_edits(match.term)
            )
            self._states.append(node_edits)
            self._moves.append({})
            self._matches.append(min(valid_matches, default=None))
        return state_id
