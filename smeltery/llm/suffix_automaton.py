"""A generalized suffix automaton over words (Blumer et al., 1985).

It accepts every contiguous word sequence in a set of items, using at most two states per word.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """An automaton stored as parallel lists indexed by state. State 0 is the empty match."""

    moves: list[dict[bytes, int]]
    # Suffix links: the state of the longest suffix not represented by this state.
    links: list[int]
    # Length of the longest word sequence represented by the state.
    depths: list[int]
    # Minimum length at which a match in this state ends with an indexed window (inf if none).
    alarms: list[float]
    # Item IDs by window length, for each state that represents a window.
    windows: dict[int, dict[int, set[str]]]


def build(items: Sequence[tuple[str, list[bytes], int]]) -> SuffixAutomaton:
    """Build an automaton from (item ID, words, window length) tuples."""
    automaton = SuffixAutomaton([{}], [-1], [0], [], {})
    for _, words, _ in items:
        state = 0
        for word in words:
            state = _extend(automaton, state, word)

    transitions, links, depths, min_match_lengths, windows = automaton
    for item_id, words, width in items:
        state = 0
        for prefix_length, word in enumerate(words, start=1):
            state = transitions[state][word]
            while depths[links[state]] >= width:
                state = links[state]
            if prefix_length >= width:
                windows.setdefault(state, {}).setdefault(width, set()).add(item_id)

    min_match_lengths += [inf] * len(transitions)
    for state in sorted(range(1, len(transitions)), key=depths.__getitem__):
        min_match_lengths[state] = min(
            [min_match_lengths[links[state]], *windows.get(state, ())]
        )
    return automaton


def find_occurrences(
    automaton: SuffixAutomaton, words: Iterable[bytes]
) -> Iterator[tuple[int, int, set]]:
    """Stream words through the automaton, yielding (start, end, item IDs) per matched window."""
    transitions, links, depths, min_match_lengths, windows = automaton
    state = match_length = 0
    for end, word in enumerate(words, start=1):
        while (next_state := transitions[state].get(word)) is None and state:
            state = links[state]
            match_length = depths[state]
        if next_state is None:
            continue
        state = suffix = next_state
        match_length += 1
        while match_length >= min_match_lengths[suffix]:
            for width, item_ids in windows.get(suffix, {}).items():
                if width <= match_length:
                    yield end - width, end, item_ids
            suffix = links[suffix]


def _add_state(
    automaton: SuffixAutomaton, transitions: dict[bytes, int], link: int, depth: int
) -> int:
    automaton.moves.append(transitions)
    automaton.links.append(link)
    automaton.depths.append(depth)
    return len(automaton.moves) - 1


def _extend(automaton: SuffixAutomaton, state: int, word: bytes) -> int:
    """Append a word to the item prefix ending at ``state`` and return the resulting state."""
    transitions, links, depths, *_ = automaton
    if word in transitions[state]:
        return _get_or_clone_target(automaton, state, word)
    new_state = _add_state(automaton, {}, 0, depths[state] + 1)
    while state >= 0 and word not in transitions[state]:
        transitions[state][word] = new_state
        state = links[state]
    if state >= 0:
        links[new_state] = _get_or_clone_target(automaton, state, word)
    return new_state


def _get_or_clone_target(automaton: SuffixAutomaton, state: int, word: bytes) -> int:
    """Return the transition target for ``word``, cloning it if it also covers longer sequences."""
    transitions, links, depths, *_ = automaton
    target = transitions[state][word]
    if depths[target] == depths[state] + 1:
        return target
    links[target] = _add_state(
        automaton, dict(transitions[target]), links[target], depths[state] + 1
    )
    while state >= 0 and transitions[state].get(word) == target:
        transitions[state][word] = links[target]
        state = links[state]
    return links[target]
