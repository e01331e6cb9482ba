"""Lossless CSV reading and writing.

The dialect is RFC 4180: UTF-8, comma-delimited, with a header row and doubled quotes inside quoted fields. A table is
a single file or a folder of part files.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline
from pyspark.sql.types import StringType, StructField, StructType

from marketmill.sources.csv_records import (
    FIELD_PATTERN,
    MAX_RECORD_BYTES,
    SPLIT_BYTES,
    read_records,
)
from marketmill.sources.filesystem import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_BYTES = 2**16


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of part files. Reading them in file name order preserves the row order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


class CsvTable:
    """A CSV table stored as the file or folder ``name`` in ``folder``. The constructor reads only the header."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        parent = Folder(spark, folder)
        self.spark = spark
        self.path = parent / name
        if not parent.has(name):
            raise FileNotFoundError(f"Missing CSV table: {self.path}")
        sizes = parent.data_files(name)
        if not any(sizes.values()):
            raise ValueError(f"No header in {self.path}")
        self._largest_file = max(sizes.values())
        header_chunk = parent.first_bytes(
            max(sizes, key=sizes.get), _HEADER_BYTES
        ).decode("utf-8-sig", errors="ignore")
        self.columns: list[str] = next(
            csv.reader(io.StringIO(header_chunk, newline=""))
        )

    def read(self, schema: str) -> DataFrame:
        """Read the output of :func:`write_csv` with the given schema. Only unquoted empty fields are read as null."""
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue="\0", enforceSchema=False
        )
        return reader.schema(schema).csv(self.path, mode="FAILFAST")

    def read_as_text(
        self, split_bytes: int = SPLIT_BYTES, max_record_bytes: int = MAX_RECORD_BYTES
    ) -> DataFrame:
        """Read all columns as strings, in input splits of ``split_bytes``. The split size doesn't affect the result.

        Empty fields are read as null and empty lines are skipped. The job fails on a wrong field count, text after a
        closing quote, an unclosed quote, a record over ``max_record_bytes``, or a part file with a different header.
        """
        schema = StructType(
            [StructField(column, StringType()) for column in self.columns]
        )
        has_valid_quotes = f"""NOT contains(record, '"') OR record RLIKE r'^(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\\z'"""
        validated_record = expr(
            f"if({has_valid_quotes}, record, raise_error('Malformed quotes in CSV record: ' || left(record, 200)))"
        )
        fields = from_csv(
            validated_record, schema.toDDL(), {"escape": '"', "mode": "FAILFAST"}
        )
        records_df = read_records(
            self.spark,
            self.path,
            self.columns,
            self._largest_file,
            split_bytes,
            max_record_bytes,
        )
        return records_df.select(inline(array(fields)))
