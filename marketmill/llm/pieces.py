"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

SentencePiece marks each space with U+2581. When no piece has that marker after another character, no piece can span
the start of a marked word, so a text's token ids are the concatenated ids of its chunks. Each distinct chunk is
tokenized once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from marketmill.llm.documents import doc_id, map_texts, text
from marketmill.llm.tokenizer_files import read_tokenizer
from marketmill.llm.word_table import TABLE_BYTES, ArrayTransform, build_word_lookup
from marketmill.llm.words import (
    to_list_array,
    split_at_offsets,
    list_lengths,
    counts_to_offsets,
    utf8_bytes,
)

DEFAULT_MODEL_PATH = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Detects normalization rules using outer and repeated spaces, a tab, a capital, a ligature and a combining accent.
_PROBE_TEXT = " A  \ufb01\te\u0301 "

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


class Chunker:
    """Splits texts before each run of spaces and before each newline, and tokenizes the chunks."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) or "\n" in piece
            for piece in pieces
        ):
            raise ValueError(
                "Pieces of this model cross white space, so its chunks can't be segmented one by one"
            )
        if model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
            " ", SPACE_MARKER
        ) or model.unk_id() in model.encode("\n"):
            raise ValueError(
                "Only models with byte fallback that add a leading space and change nothing else fit"
            )
        self._model = model

    @staticmethod
    def chunks(texts: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.binary_join_element_wise("", normalized, " "),
        )
        data, offsets = utf8_bytes(prefixed)
        is_space = data == ord(" ")
        is_boundary = np.append(
            (is_space & ~np.roll(is_space, 1)) | (data == ord("\n")), True
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return to_list_array(
            np.searchsorted(chunk_offsets, offsets),
            split_at_offsets(data, chunk_offsets),
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token ids. A prepended newline, which never merges, absorbs the model's leading space."""
        n_prefix_tokens = len(self._model.encode("\n"))
        encoded = self._model.encode(
            [f"\n{chunk}" for chunk in chunks.to_pylist()], num_threads=1
        )
        return pa.array(
            [ids[n_prefix_tokens:] for ids in encoded], pa.list_(pa.int32())
        )


def encode(
    docs: DataFrame,
    model_path: str = DEFAULT_MODEL_PATH,
    begin: bool = False,
    end: bool = True,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, matching SentencePiece's encoding of the full text.

    ``begin`` and ``end`` add the model's BOS and EOS ids. ``table_bytes`` limits the shared chunk lookup table and
    doesn't affect the result. Null text is treated as empty, null and duplicate document ids pass through, other
    columns are ignored, and empty input returns an empty result.
    """
    encode_texts = _build_encoder(
        docs, _load_model(model_path), begin, end, table_bytes
    )
    return map_texts(
        docs.select(doc_id(), text()),
        _ENCODED_SCHEMA,
        lambda batch: (batch["doc_id"], encode_texts(batch["text"])),
    )


def decode(encoded: DataFrame, model_path: str = DEFAULT_MODEL_PATH) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    The result is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    return encoded.withColumn(
        "decoded", arrow_udf(_build_decoder(_load_model(model_path)), "string")("ids")
    )


def round_trip(docs: DataFrame, model_path: str = DEFAULT_MODEL_PATH) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    model = _load_model(model_path)
    encode_texts = _build_encoder(
        docs, model, begin=False, end=True, table_bytes=TABLE_BYTES
    )
    decode_batch = _build_decoder(model)

    def encode_and_decode(batch: pa.RecordBatch) -> tuple:
        ids = encode_texts(batch["text"])
        return batch["doc_id"], ids, decode_batch(ids)

    return map_texts(
        docs.select(doc_id(), text()),
        f"{_ENCODED_SCHEMA}, decoded string",
        encode_and_decode,
    )


def _load_model(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer(model_path))


def _build_encoder(
    docs: DataFrame,
    model: SentencePieceProcessor,
    begin: bool,
    end: bool,
    table_bytes: int,
) -> ArrayTransform:
    """Build a chunk lookup table from ``docs`` and return an encoder that concatenates each text's chunk token ids."""
    chunker = Chunker(model)
    bos_id = model.bos_id()
    eos_id = model.eos_id()
    lookup_token_ids = build_word_lookup(
        docs,
        lambda texts: Chunker.chunks(texts).values,
        chunker.segment,
        "array<int>",
        table_bytes,
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        chunks = Chunker.chunks(texts)
        encoded_chunks = lookup_token_ids(chunks.flatten())
        ids = encoded_chunks.flatten().to_numpy()
        offsets = counts_to_offsets(list_lengths(encoded_chunks))[
            counts_to_offsets(list_lengths(chunks))
        ]
        if begin:
            ids = np.insert(ids, offsets[:-1], bos_id)
            offsets = offsets + np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(offsets, ids)

    return encode_texts


def _build_decoder(model: SentencePieceProcessor) -> ArrayTransform:
    vocab_size = model.vocab_size()

    def decode_ids(ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        id_array = ids.to_numpy()
        if len(id_array) == 0:
            return ""
        return (
            model.decode(id_array.tolist())
            if 0 <= id_array.min() and id_array.max() < vocab_size
            else None
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array([decode_ids(ids.values) for ids in id_lists], pa.string())

    return decode_batch
