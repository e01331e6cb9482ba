"""Parse CSV files into records in parallel, with support for multiline quoted fields.

Spark can split a text file at any line, but a task can't know whether its first line starts inside a quoted field. The
first pass therefore scans each split under both assumptions and returns only the end states, including any partial
record. Chaining these resolves the start state of every split. The second pass then parses the records without a
shuffle: only records that cross a split boundary are transferred. Single-split files skip the first pass.

A record ends at LF or CRLF outside quotes, and a quote opens a quoted field only at the start of the field.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from marketmill.sources.scratch import create_literal_df

SPLIT_BYTES = 64 * 2**20

# Fail the job on records over this size, so that an unclosed quote can't consume the rest of the file.
MAX_RECORD_BYTES = 16 * 2**20

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{_INSIDE_QUOTES}"|[^,"][^,]*+|)'
_ENDS_INSIDE_QUOTES = rf'^(?:{FIELD_PATTERN},)*+"{_INSIDE_QUOTES}\z'

Split = tuple[int, int]

# Maps each split to the fields of its two possible end states: starting outside quotes, then starting inside.
SplitEndStates = dict[Split, Sequence]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class _ParserState:
    """Parser state within a file: the quote state, the partial record, and whether any record has been completed.

    The partial record, ``unfinished``, becomes ``None`` once it exceeds the size limit.
    """

    in_quotes: bool = False
    unfinished: bytes | None = b""
    past_header: bool = False

    def advance(self, lines: pa.RecordBatch, max_bytes: int) -> pa.Array:
        """Consume ``lines`` and return the completed records. Records over ``max_bytes`` are returned as null."""
        opens_quote, stays_open = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "stays_open")
        )
        # Each line either resets the quote state to a fixed value, preserves it, or toggles it.
        toggles = np.cumsum(np.append(False, opens_quote & ~stays_open))
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_open, np.arange(1, len(lines) + 1), 0)
        )
        ends_in_quotes = np.append(self.in_quotes, opens_quote)[last_reset] ^ (
            (toggles[1:] - toggles[last_reset]) % 2 == 1
        )

        carryover = pa.array([self.unfinished] * self.in_quotes, pa.large_binary())
        fragments = pa.concat_arrays([carryover, lines["text"].cast(carryover.type)])
        offsets = np.concatenate(
            [
                [0],
                np.flatnonzero(~ends_in_quotes) + 1 + len(carryover),
                [len(fragments)],
            ]
        )
        records = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, fragments),
            pa.scalar(b"\n", carryover.type),
        )
        records = pc.if_else(
            pc.greater(pc.binary_length(records), max_bytes), None, records
        )
        self.in_quotes, self.unfinished = bool(ends_in_quotes[-1]), records[-1].as_py()
        self.past_header |= len(records) > 1
        return records[:-1]


def read_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    max_file_bytes: int,
    split_bytes: int,
    max_record_bytes: int,
) -> DataFrame:
    """Read the non-empty records of the files at ``path`` into a single ``record`` column.

    Every file must start with ``header`` and be no larger than ``max_file_bytes``.
    """
    # Split boundaries normally depend on the current number of executors. Both passes must see the same splits, so
    # read the files through a separate session with a fixed split size.
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    read_session.conf.set("spark.sql.files.minPartitionNum", 1)
    read_session.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = read_session.read.text(path, lineSep="\n")

    def annotate_lines(df: DataFrame) -> DataFrame:
        annotated_df = df.selectExpr(
            "xxhash64(_metadata.file_name) AS file",
            "_metadata.file_block_start AS start",
            "binary(value) AS text",
            f"""contains(value, '"') AND value RLIKE r'{_ENDS_INSIDE_QUOTES}' AS opens""",
            f"""NOT contains(value, '"') OR '"' || value RLIKE r'{_ENDS_INSIDE_QUOTES}' AS stays_open""",
        )
        return create_literal_df(spark, [], annotated_df.schema).union(annotated_df)

    start_states = {}
    if max_file_bytes > split_bytes:
        start_states = _beginnings(
            annotate_lines(text_df.filter(f"_metadata.file_size > {split_bytes}")),
            path,
            max_record_bytes,
        )
    parse_records = partial(
        _records,
        beginnings=start_states,
        header=list(header),
        path=path,
        max_bytes=max_record_bytes,
    )
    return (
        annotate_lines(text_df)
        .mapInArrow(parse_records, "record binary")
        .selectExpr("string(record) AS record")
    )


def _beginnings(
    lines_df: DataFrame, path: str, max_bytes: int
) -> dict[Split, _ParserState]:
    """Compute the parser state at the start of each split in ``lines_df``.

    A split without quotes might lie entirely inside one quoted field. Its text is collected only if that is confirmed.
    """

    def collect_end_states(df: DataFrame, whole_splits: bool) -> SplitEndStates:
        state_schema = (
            "struct<in_quotes: boolean, unfinished: binary, past_header: boolean>"
        )
        scan_splits = partial(
            _scan_end_states, max_bytes=max_bytes, whole_splits=whole_splits
        )
        rows = df.mapInArrow(
            scan_splits, f"file long, start long, endings array<{state_schema}>"
        ).collect()
        return {(file, start): states for file, start, states in rows}

    end_states = collect_end_states(lines_df, whole_splits=False)
    if enclosed_splits := [
        f"({file}L, {start}L)"
        for file, start in _find_enclosed_splits(end_states, path, max_bytes)
    ]:
        end_states |= collect_end_states(
            lines_df.filter(f"(file, start) IN ({', '.join(enclosed_splits)})"),
            whole_splits=True,
        )
    return _resolve_start_states(end_states, path, max_bytes)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.RecordBatch]]]:
    """Group a task's lines by input split, since one task may read several splits."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_boundary = (np.diff(batch["file"].to_numpy()) != 0) | (
            np.diff(batch["start"].to_numpy()) != 0
        )
        return (
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            )
        )

    chunks = (
        chunk for batch in batches if len(batch) for chunk in slice_by_split(batch)
    )
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    )


def _scan_end_states(
    batches: Iterable[pa.RecordBatch], max_bytes: int, whole_splits: bool
) -> Iterator[pa.RecordBatch]:
    """Yield two end states per split: one assuming it starts outside quotes, and one assuming it starts inside.

    The text of a split that lies entirely inside one record is included only if ``whole_splits`` is set.
    """
    for (file, start), chunks in _group_by_split(batches):
        states = [_ParserState(in_quotes) for in_quotes in (False, True)]
        for chunk in chunks:
            for state in states:
                state.advance(chunk, max_bytes)
        if not (whole_splits or states[True].past_header):
            states[True].unfinished = None
        state_type = pa.struct(
            {
                "in_quotes": pa.bool_(),
                "unfinished": pa.binary(),
                "past_header": pa.bool_(),
            }
        )
        end_states = pa.array([[vars(state) for state in states]], pa.list_(state_type))
        yield pa.record_batch({"file": [file], "start": [start], "endings": end_states})


def _find_enclosed_splits(
    end_states: SplitEndStates, path: str, max_bytes: int
) -> Iterator[Split]:
    """Yield splits in which no record starts or ends. A field spanning too many fails before its text is collected."""
    for _, splits in groupby(sorted(end_states), itemgetter(0)):
        in_quotes, enclosed_start = False, None
        for file, start in splits:
            ends_in_quotes, _, has_record_end = end_states[file, start][in_quotes]
            enclosed_start = (
                (enclosed_start or start) if in_quotes and not has_record_end else None
            )
            if enclosed_start:
                if start - enclosed_start > max_bytes:
                    raise _unclosed_quote_error(path, max_bytes)
                yield file, start
            in_quotes = ends_in_quotes
        if in_quotes:
            raise _unclosed_quote_error(path, max_bytes)


def _resolve_start_states(
    end_states: SplitEndStates, path: str, max_bytes: int
) -> dict[Split, _ParserState]:
    """Derive each split's start state from the end states of the preceding splits in the same file."""
    start_states = {}
    for _, splits in groupby(sorted(end_states), itemgetter(0)):
        state = _ParserState()
        for split in splits:
            start_states[split] = state
            in_quotes, partial_record, has_record_end = end_states[split][
                state.in_quotes
            ]
            # No separator is needed: text that continues the previous split's record already starts with the newline.
            if partial_record is not None and state.in_quotes and not has_record_end:
                partial_record = state.unfinished + partial_record
            if partial_record is None or len(partial_record) > max_bytes:
                raise _unclosed_quote_error(path, max_bytes)
            state = _ParserState(
                in_quotes, bytes(partial_record), state.past_header or has_record_end
            )
    return start_states


def _records(
    batches: Iterable[pa.RecordBatch],
    beginnings: Mapping[Split, _ParserState],
    header: list,
    path: str,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        state = replace(beginnings.get(split, _ParserState()))
        for chunk in chunks:
            n_headers = int(not state.past_header)
            records = state.advance(chunk, max_bytes)
            if records.null_count or state.unfinished is None:
                raise _unclosed_quote_error(path, max_bytes)
            records = pc.if_else(
                pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
            )
            for actual_header in records[:n_headers].to_pylist():
                if next(csv.reader([actual_header.decode(errors="replace")])) != header:
                    raise ValueError(
                        f"A part of {path} has another header: {actual_header!r}"
                    )
            yield pa.record_batch(
                {
                    "record": records[n_headers:].filter(
                        pc.not_equal(records[n_headers:], b"")
                    )
                }
            )
        if state.in_quotes and split not in beginnings:
            raise _unclosed_quote_error(path, max_bytes)


def _unclosed_quote_error(path: str, max_bytes: int) -> ValueError:
    return ValueError(
        f"Malformed CSV in {path}: a quote is never closed, or a record has over {max_bytes} bytes"
    )
