"""Load a SentencePiece vocabulary and segment words into its pieces with Viterbi search.

The best segmentation of a word's first n characters does not depend on the characters that follow.
Words are therefore processed in sorted order, which is a depth-first traversal of their trie, and
the forward table is reused for the prefix that a word shares with the previous one.

For a unigram model, the best segmentation has the highest total score. BPE scores are merge ranks,
which are not additive. The BPE segmentation is the only one in which every pair of adjacent pieces
is reproduced by running the merges on their concatenation, so for BPE models the search allows only
those transitions.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, pairwise

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and model types of the SentencePiece model file format.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10
_STATE_CACHE_SIZE = 1 << 17
_PAIR_CACHE_SIZE = 1 << 20

# A forward table entry: the score and last piece of the best segmentation up to this position.
Cell = tuple[float, str]


class PieceModel:
    """The vocabulary of a SentencePiece model, with the word boundary marker replaced by a space.

    User-defined symbols are treated as normal pieces.
    """

    def __init__(self, model_proto: bytes):
        self.processor = model = SentencePieceProcessor(model_proto=model_proto)
        model_type = _parse_model_type(model_proto)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        self.ids = {
            model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " "): i
            for i in normal_ids
        }
        byte_piece_ids = filter(model.is_byte, piece_ids)
        self.byte_ids = {
            int(model.id_to_piece(i).strip("<>"), 16): i for i in byte_piece_ids
        }
        self._scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in self.ids for end in range(len(piece) + 1)
        }
        self._extend = self._likeliest if model_type == _UNIGRAM else self._mergeable
        self._advance = lru_cache(_STATE_CACHE_SIZE)(self._match)
        self._can_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tested = count(1)

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece IDs of each word.

        Input order does not affect the IDs, but sorted input maximises prefix reuse.
        """
        advance, extend = self._advance, self._extend
        prev_word, states, table = "", [""], [(0.0, "")]
        for word in words:
            prefix_length = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], table[prefix_length + 1 :]
            state = states[-1]
            for char in word[prefix_length:]:
                state, candidates = advance(state + char)
                states.append(state)
                table.append(extend(table, candidates))
            yield self._trace_back(table)
            prev_word = word

    def _match(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a prefix of a piece, and all suffixes that are pieces.

        The last character counts as a piece even if it is out of vocabulary.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        next_state = next(suffix for suffix in suffixes if suffix in self._prefixes)
        return next_state, tuple(
            suffix for suffix in suffixes if suffix in self.ids or len(suffix) == 1
        )

    def _likeliest(self, table: list[Cell], candidates: tuple[str, ...]) -> Cell:
        best = (-math.inf, "")
        for piece in candidates:
            score = table[-len(piece)][0] + self._scores.get(piece, self._unknown_score)
            if score > best[0]:
                best = score, piece
        return best

    def _mergeable(self, table: list[Cell], candidates: tuple[str, ...]) -> Cell:
        for piece in candidates[:-1]:
            prev_piece = table[-len(piece)][1]
            is_valid_pair = self._can_follow[piece].get(prev_piece)
            if is_valid_pair is None:
                if next(self._pairs_tested) % _PAIR_CACHE_SIZE == 0:
                    self._can_follow.clear()
                is_valid_pair = self._can_follow[piece][prev_piece] = (
                    self._survives_merging(prev_piece, piece)
                )
            if is_valid_pair:
                return 0.0, piece
        return 0.0, candidates[-1]

    def _survives_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        get_rank = self._scores.get
        no_merge = -math.inf
        ranks = [get_rank(a + b, no_merge) for a, b in pairwise(symbols)]
        while (best_rank := max(ranks, default=no_merge)) > no_merge:
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(symbols[i] + symbols[i + 1], no_merge)
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, table: list[Cell]) -> list[int]:
        ids, end, vocab = [], len(table) - 1, self.ids
        while end:
            piece = table[end][1]
            end -= len(piece)
            if piece in vocab:
                ids.append(vocab[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self.processor.unk_id()]:
                ids.append(self.processor.unk_id())
        ids.reverse()
        return ids


def _parse_model_type(model_proto: bytes) -> int:
    trainer_spec = b"".join(
        value
        for field, value in _iter_protobuf_fields(model_proto)
        if field == _TRAINER_SPEC
    )
    return dict(_iter_protobuf_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protocol buffer message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            yield field, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
