"""Count the tokens of a SentencePiece byte-pair encoding (BPE) model without materializing them.

The vocabulary is compiled once and broadcast. Tasks split their texts into short chunks, run all
chunks through the transducer in parallel and compose the results, so no shuffle is needed.
"""

import bisect
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from yearwise.llm.batches import slice_by_bytes
from yearwise.llm.corpus import text_bytes
from yearwise.llm.transducer import CHUNK, START, Transducer

SPACE = "\u2581"

_NEVER = 1 << 30
_SCAN_SYMBOLS = CHUNK << 14
_PROBES = [
    "  Two  spaces, ﬁne Ａ\tß\n",
    "unbelievable tokenisations 1234",
    "<s>\U0001f9ff\u0378</s>",
    "a" * 70,
]

# The successive parts at one end of a piece, with the ranks of the merges that create and consume each.
Edge = list[tuple[str, int, int]]


def _boundary_parts(piece: str, ranks: Mapping[str, int]) -> tuple[Edge, Edge] | None:
    """Return a piece's successive first and last parts during merging, or None if it is unreachable."""
    parts, last_rank = list(piece), -1
    left_parts = [(parts[0], -1)]
    right_parts = [(parts[-1], -1)]
    while len(parts) > 1:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], _NEVER), i)
            for i in range(len(parts) - 1)
        )
        if rank == _NEVER:
            return None
        if rank < last_rank:
            raise ValueError(
                f"Not a byte-pair vocabulary: {piece!r} ranks before one of its parts"
            )
        parts[i : i + 2], last_rank = [parts[i] + parts[i + 1]], rank
        if i == 0:
            left_parts.append((parts[0], rank))
        if i == len(parts) - 1:
            right_parts.append((parts[-1], rank))
    return tuple(
        [
            (part, start_rank, end_rank)
            for (part, start_rank), (_, end_rank) in zip(
                edge, [*edge[1:], ("", _NEVER)]
            )
        ]
        for edge in (left_parts, right_parts)
    )


def compile_vocabulary(model_path: str) -> dict:
    """Build the lookup tables from which a ``Transducer`` derives its transitions, as plain values.

    The model must use BPE with byte fallback and must not normalize its input.
    Raises ``ValueError`` for any other model.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        n
        for n in range(model.get_piece_size())
        if not any(check(n) for check in special_checks)
    ]
    score_ranks = np.unique(
        [-model.get_score(n) for n in regular_ids], return_inverse=True
    )[1]
    ranks = dict(zip(model.id_to_piece(regular_ids), score_ranks.tolist()))
    edges = {
        piece: boundaries
        for piece in sorted(ranks)
        if (boundaries := _boundary_parts(piece, ranks))
    }
    pieces = list(edges)
    ids = {piece: n for n, piece in enumerate(pieces)}
    start_ranks = {piece: left_parts[-1][1] for piece, (left_parts, _) in edges.items()}

    merges = sorted(
        (ids[left], ids[right], ranks[piece], max(ranks[piece], start_ranks[right]))
        for piece in ranks
        for left, right in (
            (piece[:split], piece[split:]) for split in range(1, len(piece))
        )
        if left in ids and right in ids
    )
    merges = np.array(merges, np.int32).T
    bounds = np.searchsorted(merges[0], np.arange(len(pieces) + 1)).tolist()
    left_edges = [
        (ids[piece], ids[part], end_rank)
        for piece in pieces
        for part, _, end_rank in edges[piece][0]
    ]
    ranges = {}
    for prefix in {
        piece[:split] for piece in pieces for split in range(len(piece) + 1)
    }:
        start = bisect.bisect_left(pieces, prefix)
        ranges[prefix] = (
            prefix,
            start,
            bisect.bisect_right(pieces, prefix + "\U0010ffff") - start,
        )
    vocabulary = {
        "pieces": pieces,
        "alphabet": [""] * 5 + [piece for piece in pieces if len(piece) == 1],
        # Pieces that share a prefix are contiguous: (prefix, start index, count).
        "ranges": ranges,
        # Sorted by left part: the right part, the merge rank, and the earliest rank at which it can apply.
        "merges": merges[1:].copy(),
        "merge_bounds": list(zip(bounds, bounds[1:])),
        "left_edges": np.array(left_edges, np.int32).T.copy(),
        "right_edges": [
            [(ids[part], *rank_range) for part, *rank_range in edges[piece][1]]
            for piece in pieces
        ],
    }
    if TokenCounter(vocabulary).count(_PROBES).tolist() != [
        len(model.encode(text)) for text in _PROBES
    ]:
        raise ValueError(
            f"{model_path} is not an unnormalised byte-pair model with byte fallback"
        )
    return vocabulary


class TokenCounter:
    """Counts tokens by feeding texts to a transducer as one stream of symbols."""

    def __init__(self, vocabulary: dict):
        self._transducer = Transducer(vocabulary)
        self._symbols = np.arange(1, 5, dtype=np.int32).repeat(
            np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        )
        for symbol, character in enumerate(vocabulary["alphabet"]):
            if character:
                self._symbols[ord(character)] = symbol
        self._symbols[ord(" ")] = self._symbols[ord(SPACE)]

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Requires at least one text."""
        # The model prepends a space to every non-empty text. The last position is reserved for the separator.
        texts = [f" {text} " if text else " " for text in texts]
        ends = np.cumsum([len(text) for text in texts]) - 1
        symbols = np.zeros((ends[-1] // CHUNK + 1) * CHUNK, np.int32)
        symbols[: ends[-1] + 1] = self._symbols.take(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        )
        symbols[ends] = 0
        state, total, cumulative_counts = START, 0, []
        for start in range(0, len(symbols), _SCAN_SYMBOLS):
            block = symbols[start : start + _SCAN_SYMBOLS]
            end_offsets = ends[(ends >= start) & (ends < start + len(block))] - start
            state, counts = self._transducer.scan(
                state, block, np.append(end_offsets, len(block) - 1)
            )
            cumulative_counts.append(total + counts[:-1])
            total += counts[-1]
        return np.diff(np.concatenate(cumulative_counts), prepend=0)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` excluding BOS and EOS tokens.

    Only the driver needs access to ``model_path``. Strings such as ``<s>`` are treated as plain text.
    Null or empty text has zero tokens. Rows are counted independently, regardless of their IDs.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": compile_vocabulary(model_path)}
    )

    @arrow_udf("long")
    def token_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so caching the counter here preserves its transitions.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = TokenCounter(broadcast.value["vocabulary"])
        for column in columns:
            for row_slice in slice_by_bytes(column, 2_000_000):
                texts = [
                    text.decode(errors="replace")
                    for text in column[row_slice].to_pylist()
                ]
                yield pa.array(broadcast.value["counter"].count(texts))

    return docs.withColumn("n_tokens", token_count(text_bytes()))
