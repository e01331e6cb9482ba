"""Compile a word-level byte-pair encoding (BPE) tokenizer into a deterministic transducer that counts tokens.

A state holds the kind of word being read and the trailing bytes whose tokenization can still change. A transition
consumes one character and emits the number of tokens it finalizes. The full state machine is finite but very large,
so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketmill.llm.words import counts_to_offsets, utf8_bytes

# Supported pre-tokenization pattern: an English contraction, letters, one digit, or other non-whitespace characters.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

# Tokenizer configuration that the transducer reproduces.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# To bound memory use, a task clears its transition cache once it exceeds this many entries.
MAX_TRANSITIONS = 400_000

# State ids are assigned in discovery order. The start state represents the position between words.
START_STATE = 0

_CHARACTERS, _STATES = 0x110000, 2**32

# Too few words exceed this length to benefit from vectorization, so any remaining characters use a scalar loop.
_VECTORIZED_STEPS = 64


class Transducer:
    """Token-counting transducer for a ``tokenizers`` JSON file. Expects normalized text without special tokens."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _SPLITTERS
            or model["type"] != "BPE"
            or model.get("dropout")
            or model.get("ignore_merges")
            or any(
                token["normalized"] or token["single_word"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                "Only lower-casing, word-level byte-pair tokenizers can be compiled"
            )
        self.special_tokens = [token["content"] for token in config["added_tokens"]]
        self._word_end = model["end_of_word_suffix"] or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self._token_starts = {
            token[:end] for token in model["vocab"] for end in range(1, len(token) + 1)
        }
        # Unicode tables differ between libraries, so use the tokenizer's own to normalize and classify characters.
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._reset()

    def _reset(self) -> None:
        self._characters: dict[str, tuple[str, str]] = {}
        self._segmented: dict[str, tuple[int, ...]] = {}
        self._meanings, self._numbers = [("space", "")], {("space", ""): START_STATE}
        self._transitions: dict[int, int] = {}

    def trim(self) -> None:
        """Clear the caches if they have grown too large, invalidating all state ids except :data:`START_STATE`."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._reset()

    def normalize(self, texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts))
        normalized = map(
            self._unicode.normalizer.normalize_str,
            texts.filter(is_non_ascii).to_numpy(zero_copy_only=False),
        )
        return pc.replace_with_mask(
            pc.ascii_lower(texts), is_non_ascii, pa.array(normalized, texts.type)
        )

    def run(self, state: int, text: str) -> tuple[int, int]:
        """Consume ``text`` and return the final state and token count. A space always resets to :data:`START_STATE`."""
        total = 0
        for character in text:
            emitted, state = divmod(
                self._follow(state * _CHARACTERS + ord(character)), _STATES
            )
            total += emitted
        return state, total

    def run_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run many texts from the start state. This is the vectorized equivalent of :meth:`run`."""
        lengths = pc.utf8_length(texts).to_numpy()
        code_points = np.frombuffer(
            utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        states = np.full(len(texts), START_STATE)
        totals = np.zeros(len(texts), np.int64)
        offsets = counts_to_offsets(lengths)
        active_rows = np.arange(len(texts))
        for step in range(min(lengths.max(initial=0), _VECTORIZED_STEPS)):
            active_rows = active_rows[lengths[active_rows] > step]
            edges = (
                states[active_rows] * _CHARACTERS
                + code_points[offsets[active_rows] + step]
            )
            unique_edges, edge_indices = np.unique(edges, return_inverse=True)
            transitions = np.fromiter(
                map(self._follow, unique_edges.tolist()), np.int64
            )
            emitted, states[active_rows] = np.divmod(transitions[edge_indices], _STATES)
            totals[active_rows] += emitted
        for row in np.flatnonzero(lengths > _VECTORIZED_STEPS):
            states[row], emitted = self.run(
                int(states[row]), texts[row].as_py()[_VECTORIZED_STEPS:]
            )
            totals[row] += emitted
        return states, totals

    def _follow(self, edge: int) -> int:
        """Map a packed (state, character) key to a packed (token count, next state), compiling it on a cache miss."""
        transition = self._transitions.get(edge)
        if transition is None:
            next_state, emitted = self._compile(
                edge // _CHARACTERS, chr(edge % _CHARACTERS)
            )
            transition = self._transitions[edge] = emitted * _STATES + next_state
        return transition

    def _state(self, word_kind: str, pending: str) -> int:
        state_id = self._numbers.setdefault((word_kind, pending), len(self._meanings))
        if state_id == len(self._meanings):
            self._meanings.append((word_kind, pending))
        return state_id

    def _compile(self, state: int, character: str) -> tuple[int, int]:
        word_kind, pending = self._meanings[state]
        char_kind, symbols = self._classify(character)
        if word_kind == "contraction":
            prefix = pending + character
            if prefix in CONTRACTIONS:
                return START_STATE, self._count_last(prefix)
            if any(contraction.startswith(prefix) for contraction in CONTRACTIONS):
                return self._state(word_kind, prefix), 0
            return self.run(self._state("other", prefix[0]), prefix[1:])
        if char_kind == word_kind != "space":
            return self._emit_certain(char_kind, pending + symbols)
        if state != START_STATE and character == " ":
            return START_STATE, self._count_last(pending)
        if state != START_STATE:
            return self.run(state, f" {character}")
        if character == "'":
            return self._state("contraction", character), 0
        if char_kind in ("space", "digit"):
            return START_STATE, self._count_last(symbols)
        return self._emit_certain(char_kind, symbols)

    def _classify(self, character: str) -> tuple[str, str]:
        """Return a character's kind, inferred from how the pre-tokenizer groups it, and its byte-level symbols."""
        if character not in self._characters:
            pre_tokenize = self._unicode.pre_tokenizer.pre_tokenize_str
            symbols = "".join(word for word, _ in pre_tokenize(character))
            matching_kinds = [
                kind
                for kind, probe in (("letter", "a"), ("other", "!"))
                if len(pre_tokenize(probe + character)) == 1
            ]
            self._characters[character] = (
                [*matching_kinds, "digit"][0] if symbols else "space",
                symbols,
            )
        return self._characters[character]

    def _emit_certain(self, word_kind: str, pending: str) -> tuple[int, int]:
        """Emit the leading tokens shared by every possible continuation of the word.

        The token covering the last byte must start at a suffix of ``pending`` that is a prefix of some vocabulary
        token. Text before a token boundary is segmented independently of what follows.
        """
        starts = [
            start
            for start in range(len(pending))
            if pending[start:] in self._token_starts
        ]
        finalized_lengths = (
            commonprefix([self._token_sizes(pending[:start]) for start in starts])
            if starts[0]
            else ()
        )
        return self._state(word_kind, pending[sum(finalized_lengths) :]), len(
            finalized_lengths
        )

    def _token_sizes(self, prefix: str) -> tuple[int, ...]:
        if prefix not in self._segmented:
            self._segmented[prefix] = tuple(map(len, self._merge(list(prefix))))
        return self._segmented[prefix]

    def _count_last(self, pending: str) -> int:
        """Count the tokens in the pending bytes at the end of a word."""
        return (
            len(self._merge([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merge(self, tokens: list[str]) -> list[str]:
        """Apply BPE by repeatedly merging the leftmost pair with the lowest rank."""
        no_merge_rank = len(self._ranks)
        while (
            min_rank := min(
                ranks := [
                    self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)
                ]
                or [no_merge_rank]
            )
        ) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens
