"""Count tokens without tokenizing: run a transducer on independent text chunks and combine them with a prefix scan.

A chunk's entry state is not known in advance, so each chunk is reduced to a *state map* from every entry state to the
exit state and the number of tokens emitted. State map composition is associative, so a prefix scan over a text's
chunks gives the cumulative token count at the end of each chunk. The last value is the total. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from marketmill.llm.documents import doc_id, map_texts, text
from marketmill.llm.tokenizer_files import read_tokenizer
from marketmill.llm.transducer import Transducer
from marketmill.llm.words import (
    to_list_array,
    split_at_offsets,
    list_lengths,
    counts_to_offsets,
    concat_ranges,
    utf8_bytes,
)

DEFAULT_TOKENIZER_PATH = "word_bpe_49k.json"
CHUNK_BYTES = 4096


class StateMap(NamedTuple):
    """Closed-form representation of a chunk's effect on any entry state.

    Whitespace resets the transducer, so only the ``head`` (up to and including the first space) depends on the entry
    state. The remainder emits ``emitted`` tokens and ends in state ``exit``. If the chunk has no space, ``head`` is
    the entire chunk and ``exit`` is ``None``.
    """

    head: str
    emitted: int
    exit: int | None


def prefix_scan(items: Sequence, positions: np.ndarray, compose: Callable) -> list:
    """Compute a segmented inclusive scan, where ``positions`` holds each item's zero-based index within its segment.

    Uses the Hillis-Steele algorithm: compositions within a pass are independent, and each pass doubles the stride.
    """
    scanned, stride = list(items), 1
    while active_indices := np.flatnonzero(positions >= stride).tolist():
        for index, composed in zip(
            active_indices,
            [
                compose(scanned[index - stride], scanned[index])
                for index in active_indices
            ],
        ):
            scanned[index] = composed
        stride *= 2
    return scanned


class TokenCounter:
    """Counts tokens for batches of texts within a single task."""

    def __init__(self, transducer: Transducer, chunk_bytes: int) -> None:
        self._machine = transducer
        self._chunk_bytes = chunk_bytes

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. A special token counts as one and terminates the preceding word."""
        self._machine.trim()
        texts, n_special = texts.cast(pa.string()), 0
        if special_pattern := "|".join(
            map(re.escape, sorted(self._machine.special_tokens, key=len, reverse=True))
        ):
            n_special = pc.count_substring_regex(texts, special_pattern).to_numpy()
            texts = pc.replace_substring_regex(texts, special_pattern, " ")
        # Pad both ends with a space so the text's state map has no tokens in its head and none left pending.
        chunks = self._chunks(pc.binary_join_element_wise("", texts, "", " "))
        n_chunks = list_lengths(chunks)
        scanned = prefix_scan(
            self._state_maps(chunks.flatten()),
            concat_ranges(0, n_chunks),
            self._compose,
        )
        return (
            np.array(
                [
                    scanned[last_index].emitted
                    for last_index in counts_to_offsets(n_chunks)[1:] - 1
                ],
                np.int64,
            )
            + n_special
        )

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split at fixed byte intervals, advancing to the next ASCII character, a safe boundary for normalization."""
        data, offsets = utf8_bytes(texts)
        n_chunks = -(-np.diff(offsets) // self._chunk_bytes)
        target_offsets = (
            np.repeat(offsets[:-1], n_chunks)
            + concat_ranges(0, n_chunks) * self._chunk_bytes
        )
        ascii_offsets = np.flatnonzero(data < 128)
        chunk_offsets = np.append(
            np.unique(ascii_offsets[np.searchsorted(ascii_offsets, target_offsets)]),
            len(data),
        )
        return to_list_array(
            np.searchsorted(chunk_offsets, offsets),
            split_at_offsets(data, chunk_offsets),
        )

    def _state_maps(self, chunks: pa.Array) -> list[StateMap]:
        transducer = self._machine
        chunk_words = pc.ascii_split_whitespace(chunks)
        words = chunk_words.flatten()
        offsets = counts_to_offsets(list_lengths(chunk_words))
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1

        # A word between two spaces begins and ends in the start state, so each distinct word is only processed once.
        is_interior = np.ones(len(words), bool)
        is_interior[first_indices] = is_interior[last_indices] = False
        encoded = words.filter(is_interior).dictionary_encode()
        _, token_counts = transducer.run_all(
            pc.binary_join_element_wise(
                transducer.normalize(encoded.dictionary), "", " "
            )
        )
        interior_counts = np.diff(
            counts_to_offsets(token_counts[encoded.indices.to_numpy()])[
                counts_to_offsets(is_interior)[offsets]
            ]
        )

        heads = transducer.normalize(words.take(first_indices)).to_pylist()
        exit_states, tail_counts = transducer.run_all(
            transducer.normalize(
                pc.if_else(first_indices < last_indices, words.take(last_indices), "")
            )
        )
        emitted_counts = (interior_counts + tail_counts).tolist()
        return [
            (
                StateMap(f"{head} ", emitted, state)
                if has_space
                else StateMap(head, 0, None)
            )
            for head, emitted, state, has_space in zip(
                heads,
                emitted_counts,
                exit_states.tolist(),
                first_indices < last_indices,
            )
        ]

    def _compose(self, first: StateMap, second: StateMap) -> StateMap:
        if first.exit is None:
            return StateMap(first.head + second.head, second.emitted, second.exit)
        state, n_boundary_tokens = self._machine.run(first.exit, second.head)
        emitted = first.emitted + n_boundary_tokens + second.emitted
        return StateMap(
            first.head, emitted, state if second.exit is None else second.exit
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str = DEFAULT_TOKENIZER_PATH,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row in ``docs``.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens, and do not depend on ``chunk_bytes``.
    Null text is treated as empty, null and duplicate ids pass through, other columns are ignored, and empty input
    produces an empty result.
    """
    counter = TokenCounter(Transducer(read_tokenizer(tokenizer_path)), chunk_bytes)
    texts_df = docs.select(doc_id(), text()).withColumn("n_bytes", octet_length("text"))
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_texts(
        texts_df,
        schema,
        lambda batch: (batch["doc_id"], batch["n_bytes"], counter.count(batch["text"])),
    )
