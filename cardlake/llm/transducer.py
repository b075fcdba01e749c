"""Compile a SentencePiece model into weighted finite-state transducers.

A text is composed with three transducers. Its token ids are the output of the shortest path in the
tropical semiring, where costs are summed along a path and the minimum is selected:

- the normaliser rewrites characters and spaces, and has exactly one path per text;
- the lexicon is a trie that emits a piece at its cost, or a fallback byte costlier than any piece;
- the merge filter, used only for BPE models, tracks the previous piece.

BPE piece scores are merge priorities and are not additive. However, a sequence is the BPE result
if and only if no adjacent pair would be merged differently in isolation. The filter assigns
infinite cost to all other arcs, so the shortest path matches the model's segmentation.

User-defined pieces, such as chat markers, bypass normalisation. Unigram models give each a very
low-cost arc; BPE models extract them by leftmost-longest match before applying any merges.
"""

import re
from array import array
from collections import defaultdict
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardlake.llm.piece_model import PieceType, SentencePieceModel
from cardlake.llm.words import concat_strings, lengths_to_offsets
from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

SPACE_MARKER = "▁"

# The merge filter clears its cache of pair costs when it reaches this size.
_MAX_CACHE_SIZE = 400_000
# Sentinel piece id for a fallback arc, which resets the filter to its start state.
_FALLBACK = -1
# This byte never occurs in UTF-8, so no arc consumes it.
_STOP_BYTE = 0xFF
# A vectorized step costs as much as this many scalar steps, however few segments are active.
_STRAGGLER_THRESHOLD = 32
_UNKNOWN_PENALTY = 10.0
_USER_DEFINED_COST = 0.1
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _compile_user_defined_pattern(model: SentencePieceModel) -> re.Pattern[bytes]:
    """Compile a longest-match regex for user-defined pieces; it never matches if there are none."""
    texts = [
        piece.text.encode()
        for piece in model.pieces
        if piece.kind == PieceType.USER_DEFINED
    ]
    return re.compile(
        b"|".join(map(re.escape, sorted(texts, key=len, reverse=True))) or b"(?!)"
    )


class Normaliser:
    """Apply the model's character map (a double-array trie with outputs) and whitespace rules."""

    def __init__(self, model: SentencePieceModel):
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = array("I", model.character_map[4:trie_end])
        self._outputs = model.character_map[trie_end:]
        self._prefix = SPACE_MARKER * model.add_dummy_prefix
        self._squeeze = model.remove_extra_spaces
        self._spared = _compile_user_defined_pattern(model)

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self._units:
            words = text.split(" ")
            normalised = {word: self._rewritten(word.encode()) for word in set(words)}
            text = " ".join(map(normalised.get, words))
        if self._squeeze:
            return (
                self._prefix + SPACE_MARKER.join(filter(None, text.split(" ")))
            ).rstrip(SPACE_MARKER)
        return self._prefix + text.replace(" ", SPACE_MARKER)

    def _children(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def _rewritten(self, word: bytes) -> str:
        """Apply the longest matching rule at each position, leaving unmatched bytes unchanged."""
        result, start = bytearray(), 0
        while start < len(word):
            if user_defined_match := self._spared.match(word, start):
                result += user_defined_match[0]
                start = user_defined_match.end()
                continue
            node = 0
            end = start + 1
            output = word[start : start + 1]
            for pos in range(start, len(word)):
                node = self._children(node) ^ word[pos]
                if not word[pos] or self._units[node] & 0x800000FF != word[pos]:
                    break
                if self._units[node] & 0x100:
                    offset = self._units[self._children(node)] & 0x7FFFFFFF
                    end = pos + 1
                    output = self._outputs[offset : self._outputs.index(0, offset)]
            result += output
            start = end
        return result.decode()


class MergeFilter(dict):
    """Lazily computed cache of the cost, zero or infinite, of each (previous, next) piece pair."""

    def __init__(self, model: SentencePieceModel):
        self._texts = [piece.text for piece in model.pieces]
        self._priorities = {
            p.text: p.score for p in model.pieces if p.kind == PieceType.NORMAL
        }
        self._histories = {}

    def cost(self, prev_id: int, next_id: int) -> float:
        return self[prev_id * len(self._texts) + next_id]

    def costs(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        indices, pair_keys = pd.factorize(
            prev_ids.astype(np.int64) * len(self._texts) + next_ids
        )
        return np.fromiter(
            map(self.__getitem__, pair_keys.tolist()), float, len(pair_keys)
        )[indices]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge priority) before each merge that builds `piece`."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][2] > -inf:
                priorities = [
                    self._priorities.get(a + b, -inf) for a, b in pairwise(symbols)
                ] or [-inf]
                pos = priorities.index(max(priorities))
                steps.append((symbols[0], symbols[-1], priorities[pos]))
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            self._histories[piece] = steps
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories in priority order and check that no merge crosses the boundary."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, last, left_priority), (first, _, right_priority) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_priority = self._priorities.get(last + first, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                first, _, right_priority = next(right_steps)
            elif left_priority > -inf:
                _, last, left_priority = next(left_steps)
            else:
                return True

    def __missing__(self, pair_key: int) -> float:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        prev_id, next_id = divmod(pair_key, len(self._texts))
        left = self._texts[prev_id]
        right = self._texts[next_id]
        is_reachable = self._history(right)[-1][0] == right
        is_allowed = is_reachable and (
            prev_id == _FALLBACK or self._stay_apart(left, right)
        )
        return self.setdefault(pair_key, 0.0 if is_allowed else inf)


class Lexicon:
    """A double-array trie over the bytes of each piece, with start state 0.

    A byte transitions from `state` to `target = bases[state] + byte` if `sources[target] == state`.
    `outputs` holds the id of the piece ending at each state, or a negative value if there is none.
    """

    def __init__(self, ids: dict[bytes, int]):
        labels = defaultdict(set)
        for piece in ids:
            for size in range(len(piece)):
                labels[piece[:size]].add(piece[size])
        states, bases, next_free = {b"": 0}, {}, 256
        for prefix, next_bytes in labels.items():
            base = bases[states[prefix]] = next_free - min(next_bytes)
            states.update((prefix + bytes([byte]), base + byte) for byte in next_bytes)
            next_free = base + max(next_bytes) + 1

        def to_dense_array(values: dict[int, int], default: int) -> np.ndarray:
            dense = np.full(next_free + 256, default, np.int32)
            dense[list(values)] = list(values.values())
            return dense

        self.bases = to_dense_array(bases, 0)
        self.sources = to_dense_array(
            {state: states[key[:-1]] for key, state in states.items() if key}, -1
        )
        self.outputs = to_dense_array(
            {states[piece]: piece_id for piece, piece_id in ids.items()}, -1
        )


class Encoder:
    """Encode texts as lists of token ids."""

    def __init__(self, model: SentencePieceModel):
        ids_by_kind = defaultdict(dict)
        for piece_id, (text, _, kind) in enumerate(model.pieces):
            ids_by_kind[kind][text.encode()] = piece_id
        [self._unknown_id] = ids_by_kind[PieceType.UNKNOWN].values()
        byte_names = (b"<0x%02X>" % byte for byte in range(256))
        self._byte_ids = np.int32(
            [ids_by_kind[PieceType.BYTE].get(n, self._unknown_id) for n in byte_names]
        )
        self._normalise = Normaliser(model)
        user_defined = ids_by_kind[PieceType.USER_DEFINED]
        frozen_pieces, low_cost_pieces = (
            (user_defined, {}) if model.is_bpe else ({}, user_defined)
        )
        self._frozen = _compile_user_defined_pattern(model) if frozen_pieces else None
        self._frozen_texts = pa.array(list(frozen_pieces), pa.string())
        self._frozen_paths = pa.array(
            [[n] for n in frozen_pieces.values()], pa.list_(pa.int32())
        )
        arcs = ids_by_kind[PieceType.NORMAL] | low_cost_pieces
        self._lexicon = Lexicon(arcs)
        self._filter = MergeFilter(model) if model.is_bpe else None

        # The last entry of each array, indexed by `_FALLBACK`, describes the fallback arc.
        costs = [0.0 if model.is_bpe else -piece.score for piece in model.pieces]
        self._costs = np.array([*costs, max(costs) + _UNKNOWN_PENALTY])
        self._costs[list(low_cost_pieces.values())] = _USER_DEFINED_COST
        self._sizes = np.array(
            [*(len(piece.text.encode()) for piece in model.pieces), 1]
        )
        self._in_a_piece = np.zeros((256, 256), bool)
        self._in_a_piece[:, 0x80:0xC0] = True
        for pair in {pair for piece in arcs for pair in pairwise(piece)}:
            self._in_a_piece[pair] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Split `texts` into segments and encode each distinct segment only once.

        Splits fall between bytes that are never adjacent in a piece, where every path has a boundary.
        """
        normalised = pa.array(
            [self._normalise(text.as_py()) for text in texts], pa.string()
        )
        data, offsets = concat_strings(normalised, "")
        boundaries = self._cuts(data, offsets)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        segments = segments.dictionary_encode()

        paths = self._shortest_paths(segments.dictionary)
        if self._frozen:
            frozen_indices = pc.index_in(segments.dictionary, self._frozen_texts)
            paths = pc.coalesce(self._frozen_paths.take(frozen_indices), paths)
        paths = paths.take(segments.indices)
        ids = paths.values.to_numpy()
        token_offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        # Without byte fallback, consecutive unknown bytes collapse into a single unknown piece.
        unknown_positions = np.flatnonzero(ids == self._unknown_id)
        duplicate_positions = np.setdiff1d(
            unknown_positions[ids[unknown_positions - 1] == self._unknown_id],
            token_offsets,
        )
        token_offsets = (
            token_offsets - np.searchsorted(duplicate_positions, token_offsets)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, np.delete(ids, duplicate_positions)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return all segment boundaries, giving each unmergeable piece its own segment."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._in_a_piece[data[:-1], data[1:]]
        is_boundary[offsets] = True
        if self._frozen:
            for text_bounds in pairwise(offsets.tolist()):
                for start, end in map(
                    re.Match.span, self._frozen.finditer(data.data, *text_bounds)
                ):
                    is_boundary[start:end] = False
                    is_boundary[start] = is_boundary[end] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _shortest_paths(self, segments: pa.Array) -> pa.Array:
        """Return the token ids on each segment's shortest path by backtracking from its end."""
        data, offsets = concat_strings(segments, "")
        data = np.insert(data, offsets[1:], _STOP_BYTE)
        offsets = offsets + np.arange(len(offsets))
        best_arcs = self._best_arcs(data, offsets)
        on_path = np.zeros(len(data), bool)
        positions = offsets[1:] - 1
        starts = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._sizes[best_arcs[positions]]
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
        ends = np.flatnonzero(on_path)
        pieces = best_arcs[ends]
        ids = np.where(pieces == _FALLBACK, self._byte_ids[data[ends - 1]], pieces)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets).astype(np.int32), ids
        )

    def _best_arcs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass, returning the last piece of the best path to each position.

        The composition is vectorized across segments and advances one byte per step. The filter
        allows only one such path to reach a position, so that piece is also the filter state.
        """
        lexicon = self._lexicon
        lengths = np.diff(offsets) - 1
        distances = np.full(len(data), inf)
        best_arcs = np.full(len(data), _FALLBACK, np.int32)
        distances[offsets[:-1]] = 0
        stragglers, longest_first = np.split(
            np.argsort(-lengths), [_STRAGGLER_THRESHOLD]
        )
        for segment in stragglers:
            span = slice(offsets[segment], offsets[segment + 1])
            self._relax_alone(
                data[span].data, distances[span].data, best_arcs[span].data
            )

        starts = offsets[longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        states = positions = np.zeros(0, np.int64)
        for step, num_active in enumerate(active_counts.tolist()):
            frontier = starts[:num_active] + step
            states = np.concatenate([states, 0 * frontier])
            positions = np.concatenate([positions, frontier])
            targets = lexicon.bases[states] + data[positions]
            has_arc = np.flatnonzero(lexicon.sources[targets] == states)
            states = targets[has_arc]
            positions = positions[has_arc] + 1

            is_final = np.flatnonzero(lexicon.outputs[states] >= 0)
            # Reverse the order so the longest piece is assigned last and wins ties.
            pieces = lexicon.outputs[states[is_final]][::-1]
            ends = positions[is_final][::-1]
            origins = ends - self._sizes[pieces]
            path_costs = distances[origins] + self._costs[pieces]
            if self._filter is not None:
                path_costs += self._filter.costs(best_arcs[origins], pieces)
            distances[frontier + 1] = distances[frontier] + self._costs[_FALLBACK]
            np.minimum.at(distances, ends, path_costs)
            is_best = path_costs == distances[ends]
            best_arcs[ends[is_best]] = pieces[is_best]
        return best_arcs

    def _relax_alone(
        self, data: memoryview, distances: memoryview, best_arcs: memoryview
    ) -> None:
        """Run the forward pass on one segment, so a long run of one character cannot stall the batch."""
        lexicon = self._lexicon
        costs = self._costs.data
        merge_filter = self._filter
        bases = lexicon.bases.data
        sources = lexicon.sources.data
        outputs = lexicon.outputs.data
        for origin in range(len(data) - 1):
            state, pos = 0, origin
            while sources[target := bases[state] + data[pos]] == state:
                state = target
                pos = pos + 1
                piece = outputs[target]
                if (
                    piece >= 0
                    and (path_cost := distances[origin] + costs[piece]) < distances[pos]
                ):
                    if merge_filter is None or not merge_filter.cost(
                        best_arcs[origin], piece
                    ):
                        distances[pos], best_arcs[pos] = path_cost, piece
            if (path_cost := distances[origin] + costs[_FALLBACK]) < distances[
                origin + 1
            ]:
                distances[origin + 1], best_arcs[origin + 1] = path_cost, _FALLBACK


class Decoder:
    """Decode lists of token ids to texts using the inverted lexicon, which has a single path."""

    def __init__(self, model: SentencePieceModel):
        def get_surface(text: str, kind: PieceType) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([int(text[1:-1], 16)])
            special_surfaces = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(kind, text.replace(SPACE_MARKER, " ")).encode()

        self._surfaces = pa.array(
            [get_surface(text, kind) for text, _, kind in model.pieces]
        )
        self._kinds = np.int8([piece.kind for piece in model.pieces])
        strip_prefix = model.add_dummy_prefix or model.remove_extra_spaces
        self._prefixed = (
            np.array([piece.text[0] == SPACE_MARKER for piece in model.pieces])
            & strip_prefix
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = np.int32(np.argmax(self._kinds == PieceType.UNKNOWN))
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, unknown_id)
        offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        encoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        non_control = np.flatnonzero(self._kinds[ids] != PieceType.CONTROL)
        has_prefix = np.append(self._prefixed[ids[non_control]], False)[
            np.searchsorted(non_control, offsets)
        ]
        texts = [
            _decode_utf8(data[skip:])
            for data, skip in zip(encoded.to_pylist(), has_prefix.tolist())
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
