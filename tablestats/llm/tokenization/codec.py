"""Tokenize and detokenize DataFrame columns, each in a single pass with no shuffle."""

import hashlib
import re
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, make_valid_utf8

from tablestats.functions import as_column
from tablestats.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths,
    map_column,
    sizes_to_offsets,
)
from tablestats.llm.expressions import null_to_empty
from tablestats.llm.tokenization.backtracking import BacktrackingEncoder
from tablestats.llm.tokenization.vocabulary import SPACE_MARK, Vocabulary

# Limits for the per-task cache of encoded segments. The cache is cleared when it is full.
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_BYTES = 48

_INVALID_BYTE = re.compile("[\udc80-\udcff]")


class Codec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily within each task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._cache: dict[bytes, bytes] = {}

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self.vocabulary.scores)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: the second starts a character and no piece contains the pair."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self.vocabulary.ids for pair in pairwise(piece.encode())
        }:
            separable[pair] = False
        return separable.ravel()

    def _packed_ids(self, segment: bytes) -> bytes:
        piece_ids = self.vocabulary.ids
        byte_ids = self.vocabulary.byte_ids
        ids = []
        for piece in self._encoder.encode(segment.decode()):
            ids += (
                [piece_ids[piece]]
                if piece in piece_ids
                else [byte_ids[byte] for byte in piece.encode()]
            )
        packed = struct.pack(f"{len(ids)}i", *ids)
        if len(self._cache) >= MAX_CACHED_SEGMENTS:
            self._cache.clear()
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self._cache[segment] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs, wrapped in BOS and EOS.

        Texts are split at boundaries no piece can span, mostly into words, and each distinct segment is encoded once.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.vocabulary.leading_space:
            texts = pc.if_else(
                lengths(texts) > 0, pc.binary_replace_slice(texts, 0, 0, " "), texts
            )
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = unflatten_bytes(data, segment_offsets).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._cache.get(seg) or self._packed_ids(seg) for seg in distinct],
            pa.large_binary(),
        )
        packed, packed_offsets = flatten_bytes(encoded.take(segments.indices))
        row_offsets = (
            packed_offsets[np.searchsorted(segment_offsets, text_offsets)] // 4
        )

        bos_eos_ids = np.tile(
            [self.vocabulary.begin_id, self.vocabulary.end_id], len(texts)
        )
        ids = np.insert(
            packed.view(np.int32), np.repeat(row_offsets, 2)[1:-1], bos_eos_ids
        )
        return pa.LargeListArray.from_arrays(
            row_offsets + 2 * np.arange(len(row_offsets)), ids
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes for every token ID, followed by the variants used at the start of a text."""
        initial_surfaces = list(self.vocabulary.surfaces)
        for token_id in (
            self.vocabulary.ids.values() if self.vocabulary.leading_space else []
        ):
            initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
        return pa.array(self.vocabulary.surfaces + initial_surfaces, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text. Each byte token outside a valid UTF-8 sequence becomes U+FFFD."""
        vocab_size = len(self.vocabulary.surfaces)
        byte_ids = self.vocabulary.byte_ids
        ids = id_lists.flatten().fill_null(-1).to_numpy().copy()
        row_offsets = sizes_to_offsets(lengths(id_lists))
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
        is_control = (lengths(self._surfaces) == 0)[ids]
        # A multi-byte character cannot span a control token, so invalidate any continuation byte that follows one.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        ids[after_control[np.isin(ids[after_control], byte_ids[0x80:0xC0])]] = byte_ids[
            0xFF
        ]
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, row_offsets[:-1])
        ]
        ids[first_indices[first_indices < row_offsets[1:]]] += vocab_size

        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = unflatten_bytes(data, byte_offsets[row_offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in texts.to_pylist()
            )
            return pa.array([_INVALID_BYTE.sub("\ufffd", text) for text in escaped])


def _checksums(id_lists: pa.Array) -> list[str]:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return [
        hashlib.sha256(ids[start:end]).hexdigest()
        for start, end in pairwise(sizes_to_offsets(lengths(id_lists)))
    ]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns plus token `ids` and `ids_sha256`, their checksum as little-endian 32-bit integers.

    Null or empty text encodes to just BOS and EOS. With `round_trip`, the same pass also decodes the IDs into
    `decoded`, which is the text as a model will see it.
    """
    codec = Codec(vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, _checksums(ids), *([codec.decode(ids)] if round_trip else [])]

    schema = "ids array<int>, ids_sha256 string" + (
        ", decoded string" if round_trip else ""
    )
    return map_column(
        docs, make_valid_utf8(null_to_empty(text)), encode_batch, schema, keep
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns plus the `decoded` text.

    Null arrays and null IDs produce no text. An ID outside the vocabulary raises an error.
    """
    codec = Codec(vocabulary)
    id_lists = array_compact(as_column(ids).cast("array<int>"))
    return map_column(
        df, id_lists, lambda batch: [codec.decode(batch)], "decoded string", keep
    )
