"""Encode texts as SentencePiece token IDs and decode them, without a shuffle.

Each task splits a batch of texts at word boundaries, tokenizes each distinct word once, and maps
the IDs back with Arrow. The SentencePiece library only loads the model and normalizes the text.
"""

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.llm import arrays
from claque.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from claque.llm.tasks import batch_slices, with_computed_columns
from claque.plans.tasks import Columns

_DEFAULT_MODEL = "piece_bpe_32k.model"
_BYTES_PER_BATCH = 6 << 20
_TEXTS_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 17
_ID_LIST_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, also adding ``round_trips`` if ``verify`` is set.

    ``round_trips`` is true if decoding reproduces the text. It is false only where the model is
    lossy: normalization, unknown characters, or a literal word boundary marker decoded as a space.
    The model file defaults to the one in ``TOKENIZER_DIR`` and is sent to the executors.

    Null text gives null IDs and empty text gives an empty list; both round-trip. Rows are
    processed independently.
    """
    content = _read_model(model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _load_codec(content)
        ids = codec.encode(texts)
        if not verify:
            return [ids]
        decoded = [
            codec.decode(ids[chunk])
            for chunk in batch_slices(ids, _IDS_PER_BATCH, len(ids))
        ]
        return ids, pc.equal(pa.concat_arrays(decoded), texts).fill_null(True)

    return with_computed_columns(
        docs,
        encode_batch,
        "ids array<int>, round_trips boolean" if verify else "ids array<int>",
        F.make_valid_utf8("text"),
        slice_size=_BYTES_PER_BATCH,
        slice_rows=_TEXTS_PER_BATCH,
    )


def decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    Null ``ids`` give null text. Control tokens are dropped, a null or out-of-range ID decodes as
    the unknown token, and invalid UTF-8 bytes become replacement characters.
    """
    content = _read_model(model_path)
    return with_computed_columns(
        docs,
        lambda ids: [_load_codec(content).decode(ids)],
        "text string",
        F.col("ids"),
    )


class Codec:
    """Encodes and decodes whole Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model, processor = model, model.processor
        self._can_cut = _build_boundary_table(model)
        surfaces = [
            processor.decode([n]).encode() for n in range(processor.get_piece_size())
        ]
        self._drops_space = np.zeros(len(surfaces), bool)
        for piece, piece_id in model.ids.items():
            self._drops_space[piece_id] = surfaces[piece_id] != piece.encode()
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in model.byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        # A model that trims whitespace drops all leading boundary markers, not just the one it added.
        self._trimmed_id = -1 if processor.normalize("  ") else model.ids.get(" ", -1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        normalize = self._model.processor.normalize
        normalized = [
            normalize(text or "").replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = arrays.split_at_offsets(data, boundaries).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_vocab = words.dictionary.take(order).cast(pa.large_string()).to_pylist()
        encoded_vocab = pa.array(
            self._model.encode_sorted(sorted_vocab), _ID_LIST_TYPE, size=len(order)
        )
        ids_by_word = encoded_vocab.take(np.argsort(order)[words.indices])
        id_offsets = ids_by_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            id_offsets, ids_by_word.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(is_known, ids, self._model.processor.unk_id())
        data, piece_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            arrays.lengths_to_offsets(arrays.list_lengths(id_lists))
        ]
        starts, stops = offsets[:-1].copy(), offsets[1:]
        rows = np.flatnonzero(starts < stops)
        while len(rows):
            leading_ids = ids[np.searchsorted(piece_offsets, starts[rows], "right") - 1]
            starts[rows] += self._drops_space[leading_ids]
            rows = rows[
                (leading_ids == self._trimmed_id) & (starts[rows] < stops[rows])
            ]
        texts = [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip(starts, stops)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _build_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs where text can be split without breaking a piece.

    Splits are allowed before a word boundary marker and, if the model has byte fallback (so
    unknown characters are not merged), on either side of a newline.
    """
    can_split = np.zeros((256, 256), bool)
    can_split[:, ord(" ")] = " " in model.ids
    can_split[:, ord("\n")] = can_split[ord("\n"), :] = bool(model.byte_ids)
    for piece in model.ids:
        for pair in pairwise(piece.encode()):
            can_split[pair] = False
    return can_split


def _read_model(path: str | None) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)).read_bytes()


@lru_cache(2)
def _load_codec(content: bytes) -> Codec:
    return Codec(PieceModel(content))
