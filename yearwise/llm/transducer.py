"""A byte-pair encoding (BPE) vocabulary as a deterministic transducer from characters to token counts.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding
of that pair's text. So at every character, exactly one piece ends that can follow the last piece
of the preceding text. A state holds that piece and the partial matches of longer ones. A transition
emits the change in the token count, which is negative when a long piece replaces several short ones.

The full state space would not fit in memory, and a corpus visits little of it. Transitions are
therefore determinised lazily and stored in a fixed-size cache.
"""

import numpy as np

START = 0
# Prime, so that in periodic text the chunks start at every phase and their state maps converge quickly.
CHUNK = 127

_WARM_UP = 16
_SLOT_BITS = 22
_MAX_STATES = 250_000
_UNKNOWN = -1


class Transducer:
    """Counts tokens using a vocabulary built by ``token_counts.compile_vocabulary``.

    Symbol 0 separates texts, 1 to 4 are characters encoded as that many byte tokens, and the others
    are the vocabulary's ``alphabet``.
    """

    def __init__(self, vocabulary: dict):
        self._vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers, self._followers = [], {}, {}
        self._keys = np.full(1 << _SLOT_BITS, _UNKNOWN)
        self._moves = np.zeros(1 << _SLOT_BITS, np.int32)
        self._number((None,))

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _may_follow(self, piece: int | None) -> int:
        """Return a bitmask of the pieces that do not merge with part of ``piece`` before both are complete."""
        if piece not in self._followers:
            vocabulary = self._vocabulary
            piece_ids, parts, lifetimes = vocabulary["left_edges"]
            merge_ranks = np.full(
                len(vocabulary["pieces"]), np.iinfo(np.int32).max, np.int32
            )
            for part, start_rank, end_rank in (
                () if piece is None else vocabulary["right_edges"][piece]
            ):
                right_parts, ranks, ready_ranks = vocabulary["merges"][
                    :, slice(*vocabulary["merge_bounds"][part])
                ]
                np.minimum.at(
                    merge_ranks,
                    right_parts[ready_ranks < end_rank],
                    np.maximum(ranks[ready_ranks < end_rank], start_rank),
                )
            allowed = np.ones(len(merge_ranks), bool)
            allowed[piece_ids[merge_ranks.take(parts) <= lifetimes]] = False
            self._followers[piece] = int.from_bytes(
                np.packbits(allowed, bitorder="little"), "little"
            )
        return self._followers[piece]

    def _determinise(self, key: int) -> int:
        """Return a transition's target state, packed with its token count delta in the low byte."""
        vocabulary = self._vocabulary
        state_id, symbol = divmod(key, len(vocabulary["alphabet"]))
        character = vocabulary["alphabet"][symbol]
        ranges = vocabulary["ranges"]
        if not character:
            return START << 8 | symbol
        last_piece, *partial_matches = self._states[state_id]
        next_matches = []
        # Each partial match holds a prefix, a bitmask of candidate pieces, and the relative token count before it.
        for prefix, candidates, offset in (
            *partial_matches,
            ("", self._may_follow(last_piece), 0),
        ):
            if prefix_range := ranges.get(prefix + character):
                text, first_piece, size = prefix_range
                candidates = candidates >> (first_piece - ranges[prefix][1]) & (
                    (1 << size) - 1
                )
                if candidates & 1 and vocabulary["pieces"][first_piece] == text:
                    last_piece, emitted, candidates = (
                        first_piece,
                        offset + 1,
                        candidates - 1,
                    )
                if candidates:
                    next_matches.append((text, candidates, offset))
        target = self._number(
            (
                last_piece,
                *[
                    (text, mask, offset - emitted)
                    for text, mask, offset in next_matches
                ],
            )
        )
        return target << 8 | emitted & 0xFF

    def _run(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each column of symbols from its own start state, and return the end states and emissions."""
        emitted = np.empty(columns.shape, np.int8)
        alphabet_size = np.int64(len(self._vocabulary["alphabet"]))
        for step, symbols in enumerate(columns):
            keys = states * alphabet_size + symbols
            slots = (keys * 0x2545F4914F6CDD1D) >> (64 - _SLOT_BITS)
            transitions = self._moves.take(slots)
            misses = (self._keys.take(slots) != keys).nonzero()[0]
            if len(misses):
                uncached_keys, inverse = np.unique(keys[misses], return_inverse=True)
                transitions[misses] = np.array(
                    [self._determinise(key) for key in uncached_keys.tolist()]
                )[inverse]
                self._keys[slots[misses]], self._moves[slots[misses]] = (
                    keys[misses],
                    transitions[misses],
                )
            states, emitted[step] = transitions >> 8, transitions.astype(np.int8)
        return states, emitted

    def _chunk_maps(
        self, state: int, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entry states, exit states and emissions of all chunks, one layer per candidate entry state.

        The first entry state is predicted from the preceding symbols. Any exit state that the next
        chunk has not yet been run from then becomes another entry state, until a fixed point is reached.
        """
        num_chunks = chunks.shape[1]
        predicted_states, _ = self._run(
            np.full(num_chunks - 1, START), chunks[-_WARM_UP:, :-1]
        )
        pending = np.append(state, predicted_states)
        entries = []
        exits = []
        emissions = []
        while len(active_chunks := np.flatnonzero(pending != _UNKNOWN)):
            entries.append(pending)
            exits.append(np.full(num_chunks, _UNKNOWN))
            emissions.append(np.zeros((num_chunks, CHUNK), np.int8))
            exits[-1][active_chunks], emitted = self._run(
                pending[active_chunks], chunks.take(active_chunks, axis=1)
            )
            emissions[-1][active_chunks] = emitted.T
            pending = np.append(_UNKNOWN, exits[-1][:-1])
            pending[(np.array(entries) == pending).any(axis=0)] = _UNKNOWN
        return np.array(entries), np.array(exits), np.array(emissions)

    def scan(
        self, state: int, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Scan a multiple of ``CHUNK`` symbols; return the end state and cumulative token counts at ``positions``."""
        if len(self._states) > _MAX_STATES:
            saved_state = self._states[state]
            self._forget()
            state = self._number(saved_state)
        entries, exits, emissions = self._chunk_maps(
            state, symbols.reshape(-1, CHUNK).T.copy()
        )
        chunk_ids = np.arange(entries.shape[1])

        # Parallel prefix scan: each pass doubles the number of chunks that a chunk's map covers.
        next_layer = (exits[:, None] == np.roll(entries, -1, axis=1)).argmax(axis=1)
        totals, stride = emissions.sum(axis=2), 1
        while stride < len(chunk_ids):
            indices = next_layer[:, :-stride], chunk_ids[stride:]
            totals[:, stride:], next_layer[:, stride:] = (
                totals[:, :-stride] + totals[indices],
                next_layer[indices],
            )
            stride *= 2

        layers = np.append(0, next_layer[0, :-1])
        token_offsets = np.append(0, totals[0, :-1])
        chunk, step = np.divmod(positions, CHUNK)
        tokens_in_chunk = emissions[layers[chunk], chunk].sum(
            axis=1, where=np.arange(CHUNK) <= step[:, None]
        )
        return int(exits[layers[-1], -1]), token_offsets[chunk] + tokens_in_chunk
