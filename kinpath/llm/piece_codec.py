"""Encode texts to token ids and decode them, matching the output of the SentencePiece library."""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kinpath.llm.merge_rounds import Encoded, BpeMerges
from kinpath.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from kinpath.llm.words import (
    SLICE_BYTES,
    as_bytes,
    sizes_to_bounds,
    split_bytes,
    join_bytes,
    slice_by_bytes,
)

_ID_DTYPE = np.dtype(np.int32)
_NUM_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    *,
    add_begin: bool = False,
    add_end: bool = True
) -> DataFrame:
    """Tokenise each row's full ``text`` into an ``ids`` column, optionally adding BOS and EOS ids.

    Null and empty texts produce only the requested BOS and EOS ids. Out-of-vocabulary characters
    use byte fallback, and each invalid UTF-8 byte is read as U+FFFD. On ties, the leftmost pair is
    merged first. Each result depends only on the row's text, so document ids and duplicate rows have
    no effect. Requires no shuffle and takes linear time in the text length, even for one long word.
    """
    prefix_ids = (
        [model.ids_of(PieceType.CONTROL)[model.begin_piece]] if add_begin else []
    )
    suffix_ids = [model.ids_of(PieceType.CONTROL)[model.end_piece]] if add_end else []

    @arrow_udf("ARRAY<INT>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch)
        ):
            encoder = encoder or PieceEncoder(model)
            ids, bounds = _add_special_ids(
                *encoder.encode(texts), prefix_ids, suffix_ids
            )
            yield pa.ListArray.from_arrays(bounds.astype(np.int32), ids)

    return documents.withColumn("ids", encode("text"))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids`` into a ``decoded`` text column.

    Null and empty arrays decode to an empty string, and control ids produce no output. Null and
    out-of-range ids map to the unknown piece. Each byte id that is not part of a valid character
    becomes U+FFFD. Encoded text round-trips, except that the space marker U+2581 becomes a space.
    """

    @arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for batch in batches:
            decoder = decoder or PieceDecoder(model)
            row_starts = sizes_to_bounds(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )[:-1]
            chunk_starts = np.flatnonzero(
                np.diff(row_starts * _ID_DTYPE.itemsize // SLICE_BYTES, prepend=-1)
            )
            for start, stop in pairwise([*chunk_starts, len(batch)]):
                yield pa.array(decoder.decode(batch[start:stop]), pa.string())

    return df.withColumn("decoded", decode("ids"))


def _add_special_ids(
    ids: np.ndarray, bounds: np.ndarray, prefix_ids: list[int], suffix_ids: list[int]
) -> Encoded:
    """Insert ``prefix_ids`` before and ``suffix_ids`` after the token ids of each text."""
    special_ids = prefix_ids + suffix_ids
    n_texts = len(bounds) - 1
    positions = np.column_stack([bounds[:-1], bounds[1:]]).repeat(
        [len(prefix_ids), len(suffix_ids)], axis=1
    )
    output_ids = np.insert(ids, positions.ravel(), np.tile(special_ids, n_texts))
    return output_ids, bounds + len(special_ids) * np.arange(n_texts + 1)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceEncoder:
    """Splits texts into words and applies BPE merges once per distinct word.

    A word boundary falls between two characters that are never adjacent in a piece, since no merge
    can join them. In most vocabularies this splits before a space, and it also keeps words short in
    scripts without spaces.
    """

    def __init__(self, model: PieceModel) -> None:
        ids = model.ids_of(PieceType.NORMAL)
        self._prefix = " " if model.adds_prefix else ""
        self._merges = BpeMerges(ids, model.scores)
        self._byte_ids = np.array(model.byte_ids(), _ID_DTYPE)

        char_ids = {
            piece: piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._ids = np.full(_NUM_CODE_POINTS, -1, _ID_DTYPE)
        self._ids[_code_points("".join(char_ids))] = list(char_ids.values())
        self._ids[ord(" ")] = char_ids[SPACE_MARK]

        bigrams = {pair for piece in ids for pair in pairwise(piece)}
        bigram_ids = np.array(
            [[ids[a], ids[b]] for a, b in bigrams], _ID_DTYPE
        ).reshape(-1, 2)
        # Characters that occur in a bigram are indexed from 1; all others map to 0.
        mergeable_ids = np.unique(bigram_ids)
        self._number = np.zeros(len(model.pieces), np.int32)
        self._number[mergeable_ids] = np.arange(len(mergeable_ids)) + 1
        self._may_join = np.zeros((len(mergeable_ids) + 1,) * 2, bool)
        self._may_join[tuple(self._number[bigram_ids].T)] = True

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        symbols, text_bounds = self._symbols(texts)
        char_indices = self._number[symbols]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[char_indices[:-1], char_indices[1:]]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = split_bytes(
            symbols, word_bounds * _ID_DTYPE.itemsize
        ).dictionary_encode()
        ids, bounds = self._merges.apply(*_unpack_ids(words.dictionary))
        ids, bounds = _unpack_ids(
            split_bytes(ids, bounds * _ID_DTYPE.itemsize).take(words.indices)
        )
        return ids, bounds[np.searchsorted(word_bounds, text_bounds)]

    def _symbols(self, texts: pa.Array) -> Encoded:
        """Map each character to its id, falling back to byte ids if it is out of vocabulary."""
        prefixed = [
            self._prefix + _decode_utf8(raw) if raw else "" for raw in as_bytes(texts)
        ]
        code_points = _code_points("".join(prefixed))
        text_bounds = sizes_to_bounds(list(map(len, prefixed)))
        symbols = self._ids[code_points]
        oov_indices = np.flatnonzero(symbols < 0)
        oov_bytes = np.frombuffer(
            code_points[oov_indices].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        insert_at = oov_indices.repeat(
            np.searchsorted(
                _UTF8_WIDTH_THRESHOLDS, code_points[oov_indices], side="right"
            )
        )
        symbols = np.insert(symbols, insert_at, -1)
        symbols[symbols < 0] = self._byte_ids[oov_bytes]
        return symbols, text_bounds + np.searchsorted(insert_at, text_bounds)


def _unpack_ids(words: pa.Array) -> Encoded:
    data, bounds = join_bytes(words)
    return data.view(_ID_DTYPE), bounds // _ID_DTYPE.itemsize


class PieceDecoder:
    """Decodes token ids with a single vectorised lookup of their bytes."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        self._kinds = np.array(model.kinds)
        # A text's first piece uses the second half of the lookup table, which omits the prefix space.
        leading_surfaces = (
            [s.removeprefix(b" ") for s in surfaces]
            if model.adds_prefix
            else list(surfaces)
        )
        overrides = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids())
        }
        overrides |= dict.fromkeys(model.ids_of(PieceType.CONTROL).values(), b"")
        overrides[self._unknown] = model.unknown_surface.encode()
        for piece_id, surface in overrides.items():
            surfaces[piece_id] = leading_surfaces[piece_id] = surface
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> list[str]:
        bounds = sizes_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._unknown
        ).astype(np.int64)
        piece_types = self._kinds[ids]

        non_control_indices = np.append(
            np.flatnonzero(piece_types != PieceType.CONTROL), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, bounds[:-1])
        ]
        ids[first_indices[first_indices < bounds[1:]]] += len(self._kinds)
        surfaces = self._surfaces.take(ids)
        data, byte_bounds = join_bytes(surfaces)
        texts = list(
            map(_decode_utf8, as_bytes(split_bytes(data, byte_bounds[bounds])))
        )

        # Bytes separated by a control id must not combine into one character.
        split_points = np.flatnonzero(
            (piece_types[:-1] == PieceType.CONTROL)
            & (piece_types[1:] == PieceType.BYTE)
        )
        for text_index in np.unique(
            np.searchsorted(bounds, split_points, side="right") - 1
        ):
            text_surfaces = as_bytes(
                surfaces[bounds[text_index] : bounds[text_index + 1]]
            )
            texts[text_index] = "".join(
                _decode_utf8(b"".join(run)) for _, run in groupby(text_surfaces, bool)
            )
        return texts
