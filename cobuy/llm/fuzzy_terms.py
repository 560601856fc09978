"""A Levenshtein automaton run against a trie of terms, compiled into one table.

The trie's nodes, each with the number of errors made so far, are the states of
a nondeterministic automaton that accepts every term and every string within
one edit of it. Subset construction turns it into a table, by which numpy takes
all words of a slice one character further at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Term(NamedTuple):
    text: str
    stem: bool  # any word that starts with the text matches


class TermMatcher:
    """Finds the term that a word equals, starts with (stems), or is one edit away from.

    Only whole terms of at least ``fuzzy_length`` characters match with an edit.
    An exact match is preferred to a near one, then the term listed first.
    """

    def __init__(self, terms: list[Term], fuzzy_length: int = 5):
        self.terms, self.fuzzy_length = terms, fuzzy_length
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        stems: dict[int, int] = {}
        fuzzy = [False]
        for number, term in enumerate(terms):
            node, may = 0, not term.stem and len(term.text) >= fuzzy_length
            fuzzy[0] |= may
            for char in term.text:
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][char]
                fuzzy[node] |= may
            (stems if term.stem else ends).setdefault(node, number)
        self._compile(children, ends, stems, fuzzy)

    def _compile(self, children, ends, stems, fuzzy):
        alphabet = sorted({c for node in children for c in node})
        self.classes = np.zeros(0x110000, np.int16)
        self.classes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.longest = max((len(t.text) for t in self.terms), default=0) + 1

        def closed(states):  # a skipped character of the term costs an edit and no input
            return frozenset(states | {(child, 1) for node, errors in states if not errors
                                       for child in children[node].values() if fuzzy[child]})

        def step(states, char):
            out = set()
            for node, errors in states:
                if char in children[node]:
                    out.add((children[node][char], errors))
                if not errors and fuzzy[node]:
                    out.add((node, 1))
                    out.update((child, 1) for child in children[node].values() if fuzzy[child])
            return closed({s for s in out if not s[1] or fuzzy[s[0]]})

        def result(states):
            exact = [ends[n] for n, errors in states if not errors and n in ends]
            near = [ends[n] for n, errors in states if errors and n in ends and len(self.terms[ends[n]].text) >= self.fuzzy_length]
            return (min(exact), 0) if exact else (min(near), 1) if near else (-1, 0)

        first = closed({(0, 0)})
        numbers, order, table, found = {first: 0}, [first], [], []
        stem_rows: dict[int, int] = {}
        for states in order:  # grows while it is read
            if isinstance(states, int):  # a stem has matched; whatever follows changes nothing
                table.append([numbers[states]] * (len(alphabet) + 1))
                found.append((states, 0))
                continue
            row = []
            for char in ["", *alphabet]:
                after = step(states, char)
                stem = [stems[n] for n, errors in after if not errors and n in stems]
                target = min(stem) if stem else after
                if target not in numbers:
                    numbers[target] = len(order)
                    order.append(target)
                row.append(numbers[target])
            table.append(row)
            found.append(result(states))
        self.table = np.array(table, np.int32)
        self.found = np.array(found, np.int32).reshape(-1, 2)
        self.absorbing = np.array([isinstance(s, int) for s in order])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of its term (-1: none) and the edits made (0 or 1)."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        chars = np.frombuffer("".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        state = np.zeros(len(words), np.int32)
        for i in range(self.longest + 1):
            going = np.flatnonzero(lengths > i)
            state[going] = self.table[state[going], self.classes[chars[starts[going] + i]]]
        found = self.found[state]
        found[(lengths > self.longest + 1) & ~self.absorbing[state]] = (-1, 0)
        return found[:, 0], found[:, 1]
