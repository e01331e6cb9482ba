"""CSV round-trip tests using synthetic values designed to hit parser edge cases."""

import gzip
import random
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketmill.sources.csv_files import CsvTable, write_csv
from marketmill.sources.scratch import create_literal_df
from tests.compare import assert_same_rows
from tests.rows import to_csv_text

SINGLE_LINE_VALUES = [
    "007",
    " padded ",
    "\ttab",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\",
    '\\"',
    "ótimo 😀",
    "#1",
    "NULL",
    " ",
]
MULTILINE_VALUES = [
    "a\nb",
    "a\r\nb",
    "lone\rreturn",
    "\n",
    "\r\n",
    '"\n"\n',
    "gap\n\n\nafter",
    "long\n" * 400,
]
BOM = "\N{BYTE ORDER MARK}"
WHOLE, SPLIT, TINY = 2**30, 1500, 5
EXPECTED_ERRORS = (PySparkException, Py4JJavaError, ValueError)


def make_random_rows(values, n_rows=300):
    rng = random.Random(5)
    return [
        tuple(rng.choice([*values, None]) for _ in range(3)) for _ in range(n_rows)
    ] + [(None, None, None)] * 2


def read(spark, base_dir, split_bytes, *parts, **read_options):
    (base_dir / "t.csv").mkdir()
    for part_index, text in enumerate(parts):
        (base_dir / "t.csv" / f"{part_index}.csv").write_text(
            text, encoding="utf-8", newline=""
        )
    return (
        CsvTable(spark, str(base_dir), "t.csv")
        .read_as_text(split_bytes, **read_options)
        .collect()
    )


@pytest.mark.parametrize("split_bytes", [WHOLE, SPLIT])
@pytest.mark.parametrize(("mark", "line_end"), [("", "\n"), (BOM, "\r\n")])
@pytest.mark.parametrize(
    "texts",
    [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES],
    ids=["one line", "many lines"],
)
def test_read_as_text_preserves_values(
    spark, tmp_path, texts, mark, line_end, split_bytes
):
    rows = make_random_rows(texts)
    text = mark + to_csv_text(["a", "b,c", "d"], *rows, line_end=line_end) + line_end
    (tmp_path / "t.csv").write_text(text, encoding="utf-8", newline="")
    result_df = CsvTable(spark, str(tmp_path), "t.csv").read_as_text(split_bytes)
    assert result_df.dtypes == [("a", "string"), ("b,c", "string"), ("d", "string")]
    assert_same_rows(result_df.collect(), rows)


@pytest.mark.parametrize("split_bytes", [WHOLE, SPLIT])
def test_reads_directory_of_part_files(spark, tmp_path, split_bytes):
    rows = make_random_rows(SINGLE_LINE_VALUES + MULTILINE_VALUES, 60)
    write_csv(
        create_literal_df(spark, rows, "a string, b string, c string").repartition(3),
        f"{tmp_path}/t.csv",
    )
    assert_same_rows(
        CsvTable(spark, str(tmp_path), "t.csv").read_as_text(split_bytes).collect(),
        rows,
    )


def test_typed_read_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [("", None), (None, 1.5e-9), (' "a"\r\n', -0.0)]
    schema = "text string, number double"
    write_csv(create_literal_df(spark, rows, schema), f"{tmp_path}/t.csv")
    assert_same_rows(
        CsvTable(spark, str(tmp_path), "t.csv").read(schema).collect(), rows
    )


def test_reads_gzip_compressed_export(spark, tmp_path):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b'a,b\r\n01,""\r\n'))
    assert CsvTable(spark, str(tmp_path), "t.csv.gz").read_as_text().collect() == [
        ("01", None)
    ]


@pytest.mark.parametrize("split_bytes", [WHOLE, TINY])
@pytest.mark.parametrize(
    ("parts", "rows"),
    [
        (
            ['id,c\n1,tv 12" wide\n2,13"\n3,"a\n"\n'],
            [("1", 'tv 12" wide'), ("2", '13"'), ("3", "a\n")],
        ),
        (
            ['id,c\n1,a\r\n2,"x\ny"\n3,lone\rreturn'],
            [("1", "a"), ("2", "x\ny"), ("3", "lone\rreturn")],
        ),
        (['c\n \n\n""\nx\n'], [(" ",), (None,), ("x",)]),
        (
            ['"a\n",b\n1,"x\ny"\n', f'{BOM}"a\n",b\r\n2,z\r\n', ""],
            [("1", "x\ny"), ("2", "z")],
        ),
    ],
    ids=["quote inside a field", "mixed line ends", "one column", "unlike parts"],
)
def test_result_is_independent_of_split_size(spark, tmp_path, parts, rows, split_bytes):
    assert_same_rows(read(spark, tmp_path, split_bytes, *parts), rows)


@pytest.mark.parametrize("split_bytes", [WHOLE, TINY])
@pytest.mark.parametrize("record", ["1", '1,"2\n",3', '1,"2"x', '1,"never closed\n2,b'])
def test_malformed_record_raises(spark, tmp_path, record, split_bytes):
    with pytest.raises(EXPECTED_ERRORS, match="(?i)malformed"):
        read(spark, tmp_path, split_bytes, f"a,b\n{record}\n")


@pytest.mark.parametrize("split_bytes", [WHOLE, SPLIT])
def test_oversized_record_from_stray_quotes_raises(spark, tmp_path, split_bytes):
    text = 'a,b\n1,"stray\n' + "2,plain\n" * 1000 + '3,another"\n'
    with pytest.raises(EXPECTED_ERRORS, match="over 2000 bytes"):
        read(spark, tmp_path, split_bytes, text, max_record_bytes=2000)


@pytest.mark.parametrize("first_value", ["plain", '"never closed'])
def test_record_boundary_detection_does_not_collect_full_splits(
    spark, tmp_path, monkeypatch, first_value
):
    dataframe_cls = type(spark.range(0))
    collected = []

    def collect_spy(df, original_collect=dataframe_cls.collect):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    (tmp_path / "t.csv").write_text(
        f"a,b\n1,{first_value}\n" + "2,filler\n" * 1500, encoding="utf-8"
    )
    with suppress(ValueError):
        CsvTable(spark, str(tmp_path), "t.csv").read_as_text(SPLIT)
    assert collected and repr(collected).count("filler") <= SPLIT // len("2,filler\n")


@pytest.mark.parametrize("split_bytes", [WHOLE, TINY])
@pytest.mark.parametrize("mark", ["", BOM])
def test_header_mismatch_between_part_files_raises(spark, tmp_path, mark, split_bytes):
    with pytest.raises(EXPECTED_ERRORS, match="another header"):
        read(spark, tmp_path, split_bytes, f'{mark}a,b\n1,"2\n"\n', f"{mark}b,a\n1,2\n")
