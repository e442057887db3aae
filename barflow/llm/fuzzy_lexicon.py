"""Words that equal a term of a lexicon or are a misspelling of one."""

from __future__ import annotations

# States and words that are remembered before they are worked out again.
REMEMBERED = 100_000

DEAD = -1


class FuzzyLexicon:
    """Levenshtein automata of all terms at once, intersected with the trie of the terms.

    A state is the set of trie nodes that the letters so far can lead to, each with the least edits it takes. States are
    worked out when a word first needs them, so that looking up a word is one step per letter, and most words are given
    up after a few. Terms shorter than ``exact_below`` letters match only themselves. With ``swaps``, two neighbours that
    changed places are one edit. ``known`` are words of their own, which are no misspellings.
    """

    def __init__(
        self,
        terms: list[str],
        max_edits: int = 1,
        exact_below: int = 4,
        swaps: bool = False,
        known: frozenset[str] = frozenset(),
    ):
        self.max_edits, self.exact_below, self.swaps = max_edits, exact_below, swaps
        self.known = known.difference(terms)
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = term
        self._start()

    def _start(self) -> None:
        self.words: dict[str, tuple[str, int] | None] = {}
        self.states: dict[frozenset, int] = {}
        self.nodes: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepted: list[tuple[str, int] | None] = []
        self._state({(0, ""): 0})

    def _state(self, reached: dict[tuple[int, str], int]) -> int:
        """The number of the state with these nodes and those that skipping letters of a term adds.

        A node with a letter is reached only if that letter comes next: it changed places with the one before.
        """
        waiting = [place for place in reached if not place[1]]
        while waiting:
            place = waiting.pop()
            if (edits := reached[place] + 1) <= self.max_edits:
                for child in self.children[place[0]].values():
                    if edits < reached.get((child, ""), edits + 1):
                        reached[child, ""] = edits
                        waiting.append((child, ""))
        if not reached:
            return DEAD
        nodes = frozenset(reached.items())
        if nodes not in self.states:
            self.states[nodes] = len(self.nodes)
            self.nodes.append(nodes)
            self.moves.append({})
            found = [(edits, self.terms[node]) for (node, awaited), edits in nodes if self.terms[node] and not awaited]
            found = [(edits, term) for edits, term in found if not edits or len(term) >= self.exact_below]
            self.accepted.append(min(found)[::-1] if found else None)
        return self.states[nodes]

    def _move(self, state: int, letter: str) -> int:
        """The state after one more letter: it may be the next of a term, replace it, swap with it, or be one too many."""
        reached: dict[tuple[int, str], int] = {}
        for (node, awaited), edits in self.nodes[state]:
            if awaited:
                steps = [((node, ""), edits)] if letter == awaited else []
            else:
                steps = [((child, ""), edits + (letter != expected)) for expected, child in self.children[node].items()]
                steps.append(((node, ""), edits + 1))
            if self.swaps and not awaited and edits < self.max_edits:
                for expected, child in self.children[node].items():
                    if expected != letter and letter in self.children[child]:
                        steps.append(((self.children[child][letter], expected), edits + 1))
            for after, total in steps:
                if total <= self.max_edits and total < reached.get(after, total + 1):
                    reached[after] = total
        self.moves[state][letter] = following = self._state(reached)
        return following

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its edits, or None."""
        if word in self.words:
            return self.words[word]
        if len(self.words) > REMEMBERED or len(self.nodes) > REMEMBERED:
            self._start()
        state = DEAD if word in self.known else 0
        for letter in word if state != DEAD else "":
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state == DEAD:
                break
        self.words[word] = found = None if state == DEAD else self.accepted[state]
        return found
