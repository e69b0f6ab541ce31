"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Words with a common prefix share states, and each id is emitted on the earliest arc that determines
it. The remaining outputs are then often identical, so words with a common suffix share states too.
The automaton is a single array of 32-bit integers that is searched in place, so all processes on a
node memory-map the same file.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from ladinglab.llm.arrays import Ragged

# An arc label is either a byte or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257
_NO_KEY = 2**31 - 1


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer mapping exactly the given words to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build(words: list[bytes], depth: int) -> tuple[int, tuple[int, ...]]:
        """Return the state and common output prefix for `words` sharing the first `depth` bytes."""
        branches = []
        for label, group in groupby(
            words, lambda word: word[depth] if word[depth:] else _END_LABEL
        ):
            group = list(group)
            child = (
                (0, tuple(lexicon[group[0]]))
                if label == _END_LABEL
                else build(group, depth + 1)
            )
            branches.append((label, *child))
        output_prefix = commonprefix([ids for _, _, ids in branches]) if depth else ()
        arcs = tuple(
            (label, state, ids[len(output_prefix) :])
            for label, state, ids in sorted(branches)
        )
        return states.setdefault(arcs, len(states)), output_prefix

    start_state, _ = build(sorted(lexicon), 0)
    keys, targets, offsets, outputs = [], [], [0], []
    for state, arcs in enumerate(states):
        for label, target, ids in arcs:
            keys.append(state * _NUM_LABELS + label)
            targets.append(target)
            outputs.extend(ids)
            offsets.append(len(outputs))
    header = [start_state, len(states), len(keys)]
    return np.array(
        [*header, *keys, _NO_KEY, *targets, *offsets, *outputs], "<i4"
    ).tobytes()


class Transducer:
    """A compiled transducer backed by a memory-mapped file."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, "<i4", mode="r"))
        self.start, self.n_states, n_arcs = data[:3].tolist()
        section_ends = np.cumsum([n_arcs + 1, n_arcs, n_arcs + 1])
        self._keys, self._targets, offsets, outputs = np.split(data[3:], section_ends)
        self._outputs = Ragged(outputs, offsets)

    def look_up(self, words: Ragged) -> Ragged:
        """Return each byte-encoded word's token ids, or an empty row if it is not in the lexicon."""
        labels = np.insert(words.values.astype(np.int32), words.offsets[1:], _END_LABEL)
        active = np.arange(len(words))
        cursors = words.offsets[:-1] + active
        states = np.full(len(words), self.start, np.int32)
        accepted = np.zeros(len(words), bool)
        word_indices = [active[:0]]
        arc_indices = [active[:0]]
        while len(active):
            keys = states * _NUM_LABELS + labels[cursors]
            arcs = np.searchsorted(self._keys, keys)
            matched = self._keys[arcs] == keys
            at_end = labels[cursors] == _END_LABEL
            word_indices.append(active[matched])
            arc_indices.append(arcs[matched])
            accepted[active[matched & at_end]] = True
            pending = matched & ~at_end
            active = active[pending]
            cursors = cursors[pending] + 1
            states = self._targets[arcs[pending]]

        word_indices = np.concatenate(word_indices)
        arc_indices = np.concatenate(arc_indices)
        accepted_mask = accepted[word_indices]
        paths = Ragged.from_owners(
            word_indices[accepted_mask], arc_indices[accepted_mask], len(words)
        )
        return paths.substitute(self._outputs)
