"""Test the CSV and JSON column expressions against Python's parsers. All malformed input is synthetic."""

import csv
import io
import itertools
import json
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from cardloom.functions import json_text
from cardloom.functions.csv_text import (
    csv_record,
    plain_fields,
    split_raw_cells,
    unquote,
)
from cardloom.functions.text import as_integer
from cardloom.operators.inference import with_inferred_types
from tests.awkward_bank import TEXTS
from tests.support import make_df

TEXT = "text"


def evaluate(spark, column_fn, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select(TEXT, column_fn(F.col(TEXT))).collect())


def cell_values(line):
    return transform(split_raw_cells(line), unquote)


def parse_csv_strictly(line):
    """Return the parsed cells, or None if no valid quoting of them reproduces the line."""
    cells = next(csv.reader([line]), None) or [""]
    quoting_variants = [
        ['"' + cell.replace('"', '""') + '"'] + [cell] * (not {'"', ","} & set(cell))
        for cell in cells
    ]
    return (
        cells if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_csv_parsing_matches_strict_parser_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    assert evaluate(spark, cell_values, lines) == {
        line: parse_csv_strictly(line) for line in lines
    }


def test_long_cell_is_parsed_without_truncation(spark):
    line = '1,"' + 'a,""' * 100_000 + '"'
    assert evaluate(spark, cell_values, [line])[line] == ["1", 'a,"' * 100_000]


def test_plain_fields_drops_only_trailing_empty_fields(spark):
    expected = {
        "a,,b,,": ["a", "", "b"],
        ",,": [],
        '"a,b"': ['"a', 'b"'],
        ",a, ": ["", "a", " "],
    }
    assert evaluate(spark, plain_fields, expected) == expected


def test_csv_record_uses_minimal_quoting(spark):
    def format_with_csv_writer(value):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value, 1])
        return buffer.getvalue().removesuffix("\r\n")

    records = evaluate(spark, lambda col: csv_record([col, lit(1)]), TEXTS)
    assert records == {text: format_with_csv_writer(text) for text in TEXTS}


def test_as_integer_accepts_only_ascii_digits(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["", " 1", "1\n", "-1", "+1", "1.0", "٣", "1" * 19]
    )
    assert evaluate(spark, as_integer, expected) == expected


def test_single_nonconforming_value_widens_inferred_type(spark):
    rows = [
        ("1", "1", "1", None),
        ("-2", "2.5e3", "n/a", None),
        (None, None, "3", None),
    ]
    typed_df = with_inferred_types(
        make_df(spark, "a string, b string, c string, d string", rows)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]


def test_json_validation_matches_python_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(5)
    valid_json = '{"a": [1, -0.50, 2e3, true, null, {"b": "x\\"\\u00e9,}"}], "": {}}'
    texts = {
        valid_json,
        "",
        "1,2",
        '1,"end"',
        "1]",
        "{a: 1}",
        "{1: 1}",
        "{'a': 1}",
        "NaN",
        "01",
        '"a\tb"',
        "[1,]",
        " 5 ",
    }
    for _ in range(1500):
        pos = rng.randrange(len(valid_json))
        texts.add(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0e.-n'])
            + valid_json[pos + rng.randrange(2) :]
        )
    actual = evaluate(spark, lambda col: json_text.parse(col).isNotNull(), texts)
    assert actual == {text: is_valid(text) for text in texts}


def test_json_scalars_preserve_original_formatting(spark):
    def extract_target(col):
        return json_text.scalar_text(
            json_text.extract_fields(json_text.parse(col), "t")["t"]
        )

    values = {
        "1.50": "1.50",
        "1E2": "1E2",
        "true": "true",
        '" \\u00e9\\n"': " é\n",
        '"null"': "null",
        '"{}"': "{}",
    }
    values |= {
        "null": None,
        "{}": None,
        "[1]": None,
        '1, "t": null': None,
        '1, "T": 2': "1",
    }
    expected = {f'{{"t": {raw_json}}}': value for raw_json, value in values.items()}
    assert evaluate(spark, extract_target, expected) == expected
