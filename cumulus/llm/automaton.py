"""One deterministic automaton for many byte patterns.

Patterns are parsed by Python's own regular-expression parser, joined into
one nondeterministic automaton, made deterministic by subset construction
and minimised. A match may start at any byte. Supported are literals, sets,
groups, alternatives, greedy repeats and `(?i:...)`.
"""

from __future__ import annotations

import re._constants as op
import re._parser
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """next_state[state, byte]; state 0 means that no match is under way.

    States from `accepting` on end a match of the patterns whose bits are
    set in `patterns[state - accepting]`.
    """

    next_state: np.ndarray
    accepting: int
    patterns: tuple[int, ...]


class _Nfa:
    def __init__(self):
        self.empty: list[list[int]] = []
        self.edge: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.edge.append(None)
        return len(self.edge) - 1

    def add(self, items, at: int, fold: bool) -> int:
        """Append parsed items after state `at`; returns the state reached at their end."""
        for kind, arg in items:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.edge[at] = byte_set([(kind, arg)] if kind == op.LITERAL else arg, fold), end
                at = end
            elif kind == op.SUBPATTERN:
                at = self.add(arg[3], at, fold or bool(arg[1] & re.IGNORECASE))
            elif kind == op.BRANCH:
                end = self.state()
                for choice in arg[1]:
                    start = self.state()
                    self.empty[at].append(start)
                    self.empty[self.add(choice, start, fold)].append(end)
                at = end
            elif kind == op.MAX_REPEAT:
                low, high, inner = arg
                for _ in range(low):
                    at = self.add(inner, at, fold)
                end = self.state()
                if high == op.MAXREPEAT:
                    loop, start = self.state(), self.state()
                    self.empty[at].append(loop)
                    self.empty[loop] += [start, end]
                    self.empty[self.add(inner, start, fold)].append(loop)
                else:
                    for _ in range(high - low):
                        start = self.state()
                        self.empty[at] += [start, end]
                        at = self.add(inner, start, fold)
                    self.empty[at].append(end)
                at = end
            else:
                raise ValueError(f"unsupported pattern element: {kind}")
        return at


def byte_set(items, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    negate = False
    for kind, arg in items:
        if kind == op.NEGATE:
            negate = True
        elif kind == op.LITERAL:
            found.add(arg)
        elif kind == op.RANGE:
            found.update(range(arg[0], arg[1] + 1))
        else:
            raise ValueError(f"unsupported set element: {kind}")
    if fold:
        found |= {ord(f(chr(b))) for b in found if b < 128 for f in (str.upper, str.lower)}
    return frozenset(range(256)) - found if negate else frozenset(found)


def compile_patterns(patterns: list[bytes]) -> Automaton:
    """The minimal automaton that finds where matches of any of the patterns end."""
    nfa, start, ends = _Nfa(), [], {}
    for i, pattern in enumerate(patterns):
        start.append(nfa.state())
        ends[nfa.add(re._parser.parse(pattern), start[-1], False)] = i

    def closure(state: int) -> int:
        """The states reachable without input that matter, as bits of a number."""
        found, todo = {state}, [state]
        while todo:
            for s in nfa.empty[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return sum(1 << s for s in found if nfa.edge[s] or s in ends)

    # Bytes that no edge tells apart share a column.
    sets = sorted({e[0] for e in nfa.edge if e}, key=sorted)
    classes: dict[tuple, int] = {}
    column = [classes.setdefault(tuple(b in s for s in sets), len(classes)) for b in range(256)]
    sample = [column.index(c) for c in range(len(classes))]

    begin = sum(closure(s) for s in start)
    moves = {s: (closure(e[1]), [c for c, byte in enumerate(sample) if byte in e[0]]) for s, e in enumerate(nfa.edge) if e}
    subsets, rows = {begin: 0}, []
    todo = [begin]
    for subset in todo:  # grows while it is read
        after = [begin] * len(sample)
        while subset:
            s = subset.bit_length() - 1
            subset ^= 1 << s
            if s in moves:
                for c in moves[s][1]:
                    after[c] |= moves[s][0]
        for states in after:
            if states not in subsets:
                subsets[states] = len(subsets)
                todo.append(states)
        rows.append([subsets[states] for states in after])

    table = np.array(rows)
    accepts = np.array([sum(1 << i for s, i in ends.items() if subset >> s & 1) for subset in subsets])
    return minimised(table, accepts, np.array(column))


def minimised(table: np.ndarray, accepts: np.ndarray, column: np.ndarray) -> Automaton:
    """Merge states that no input tells apart; put the start first and accepting states last.

    The start keeps a state of its own, as reaching it means that nothing is under way.
    """
    block = np.unique(np.stack([accepts, np.arange(len(accepts)) == 0]), axis=1, return_inverse=True)[1].ravel()
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    first = np.unique(block, return_index=True)[1]
    order = first[np.lexsort((first, accepts[first] > 0))]  # state 0 was found first, so it stays first
    number = np.empty(len(order), int)
    number[block[order]] = np.arange(len(order))
    accepting = int((accepts[order] == 0).sum())
    return Automaton(number[block[table[order]]][:, column].astype(np.min_scalar_type(len(order))), accepting,
                     tuple(int(a) for a in accepts[order][accepting:]))
