"""Build a shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and its permuted
longest common prefix (PLCP) array (Kärkkäinen, Manzini and Puglisi, 2009).

An induction pass reads slots that it has just written, which makes it hard to vectorise. However,
all slots before the next unfilled one are final, so the pass processes that range in one step.
"""

import numpy as np

from yearwise.llm.batches import sliding_uint64, run_starts

_UNFILLED = -1


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Insert the suffixes at the heads of their symbols' buckets, preserving their order."""
    sort_order = symbols.astype(np.min_scalar_type(len(heads) - 1)).argsort(
        kind="stable"
    )
    symbols = symbols.take(sort_order)
    starts = run_starts(symbols)
    buckets = symbols[starts]
    sizes = np.concatenate([starts[1:], [len(symbols)]]) - starts
    sa[(heads[buckets] - starts).repeat(sizes) + np.arange(len(sort_order))] = (
        suffixes.take(sort_order)
    )
    heads[buckets] += sizes


def _induction_pass(
    sa: np.ndarray, heads: np.ndarray, text: np.ndarray, is_target_type: np.ndarray
) -> None:
    """Scan ``sa``, appending each suffix's predecessor to its bucket if it has the target type (L or S)."""
    prev_symbols = np.concatenate(
        [[-1], np.where(is_target_type, text, -1)], dtype=np.int32
    )
    offset = step = 0
    while offset < len(sa):
        lookahead = sa[offset : offset + 2 * step + 1024]
        step = int((lookahead == _UNFILLED).argmax()) or len(lookahead)
        symbols = prev_symbols.take(lookahead[:step])
        selected = (symbols >= 0).nonzero()[0]
        if len(selected):
            _append_to_buckets(sa, heads, symbols[selected], lookahead[selected] - 1)
        offset += step


def _induce(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""
    sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
    ends = np.cumsum(sizes)
    heads = ends[::2] - sizes[::2]
    tails = len(text) - ends[1::2]
    is_s_slot = (np.arange(len(sizes)) % 2 == 1).repeat(sizes)
    # Suffix 0 has no predecessor, so it is a safe placeholder for the slots that the first pass skips.
    sa = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    _append_to_buckets(
        sa[::-1], tails.copy(), text[lms_suffixes[::-1]], lms_suffixes[::-1]
    )
    _induction_pass(sa, heads, text, ~is_s_type)
    sa[1:][is_s_slot[1:]] = _UNFILLED
    _induction_pass(sa[::-1], tails, text, is_s_type)
    return sa


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of substrings given in sorted order."""
    differs = np.concatenate([[True], lengths[1:] != lengths[:-1]])
    tied, offset = np.flatnonzero(~differs), 0
    while len(tied):
        mismatch = text[starts[tied] + offset] != text[starts[tied - 1] + offset]
        differs[tied[mismatch]] = True
        offset += 1
        tied = tied[~mismatch & (lengths[tied] > offset)]
    return np.cumsum(differs, dtype=np.int32) - 1


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must have at least two symbols and end in a unique zero sentinel."""
    runs = run_starts(text)
    is_s_type = np.append(np.diff(text[runs]) > 0, True).repeat(
        np.diff(runs, append=len(text))
    )
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))

    lms_order = lms_indices.take(_induce(text, is_s_type, lms_starts))
    lms_order = lms_order[lms_order >= 0]
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    reduced_text = np.empty(len(lms_starts), np.int32)
    reduced_text[lms_order] = _rank_substrings(
        text, lms_starts[lms_order], lengths[lms_order]
    )
    if reduced_text.max() + 1 < len(reduced_text):
        lms_order = _sort_suffixes(reduced_text)
    return _induce(text, is_s_type, lms_starts[lms_order])


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes in lexicographic byte order."""
    if not data:
        return np.empty(0, np.int32)
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its predecessor in the suffix array ``sa``.

    If both suffixes follow the same byte, the length is one less than at the previous position. Only
    the remaining (irreducible) pairs are compared, eight bytes at a time.
    """
    size = len(data)
    byte_values = np.frombuffer(data, np.uint8)
    chunks = sliding_uint64(data)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[sa] = np.concatenate([[size], sa[:-1]])
    irreducible = (byte_values.take(prev_suffix - 1) != np.roll(byte_values, 1)) | (
        prev_suffix == 0
    )
    irreducible[:1] = True

    match_ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(irreducible).astype(np.int32)
    pos, prev_pos = starts, prev_suffix[starts]
    while len(starts):
        diff_bits = chunks[pos] ^ chunks[prev_pos]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(pos, prev_pos),
        )
        match_ends[starts] = pos + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
