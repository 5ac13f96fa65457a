"""Unit tests for the column cleaning expressions. The names and malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from starwright.functions import csv_text, dates, numbers, text
from starwright.operators.frames import normalize_columns
from tests.support import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def apply_to_values(function, values, data_type="string"):
        df = create_df(session, f"cell {data_type}", [(value,) for value in values])
        return dict(df.select("cell", function(F.col("cell"))).collect())

    return apply_to_values


CASES = {
    text.proper_name: {
        " mary-ANN o'neil ": "Mary-ann O'neil",
        "ÉLODIE  anne": "Élodie  Anne",
        "\tbo": "\tbo",
        "li\xa0wei": "Li\xa0wei",
        "": "",
        None: None,
    },
    text.upper_code: {" m ": "M", "\tf": "\tF", "  ": "", None: None},
    text.initial: {" female": "F", "élan": "É", " ": "", None: None},
    text.without_spaces: {" S T ": "ST", "a\tb": "a\tb", None: None},
    text.category_code: {
        "KT-PN-M001": "KT_PN",
        " KT-PN-1": " KT_P",
        "K-": "K_",
        None: None,
    },
    text.non_empty: {"": None, " ": " ", None: None},
    numbers.trailing_number: {
        "NAS00011000": 11000,
        "A1B22": 22,
        "B-5": 5,
        "0" * 30 + "7": 7,
        f"A{2**63 - 1}": 2**63 - 1,
        f"A{2**63}": None,
        "A12 ": None,
        "A12\n": None,
        "A٣": None,
        "": None,
        None: None,
    },
    numbers.truth_value: {
        **dict.fromkeys(["true", "T", " yes ", "Y", "1", "\ttrue"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys(["maybe", "2", "", None]),
    },
    dates.text_date: {
        "2024-02-29": date(2024, 2, 29),
        " 2022-1-5\t": date(2022, 1, 5),
        "2022-03-04T05:06": date(2022, 3, 4),
        "2022-03-04 late": date(2022, 3, 4),
        "2021-7": date(2021, 7, 1),
        "2020": date(2020, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "20230101", "01/02/2020", "0000-01-01", "today", "", None]
        ),
    },
    csv_text.header_line: {"\ufeffa,b\r\n1,2": "a,b", "a": "a", "\nb": "", "": None},
    csv_text.data_lines: {
        "h\r\n1\r\n\r\n2": ["1", "2"],
        "h\n \n": [],
        "h": [],
        "h\n,\n": [","],
    },
    csv_text.split_cells: {
        "a,,b,": ["a", "", "b", ""],
        '"1,5",x,""': ["1,5", "x", ""],
        ',"a,b"': ["", "a,b"],
        "": [""],
    },
    csv_text.column_name: {" CST Key\t": "cst key", "\xa0ID": "id", " ": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_expressions_return_expected_values(evaluate, function):
    assert evaluate(function, CASES[function]) == CASES[function]


def test_integer_date_parsing_matches_python_date(evaluate):
    def expected_date(number):
        try:
            parsed_date = date(number // 10000, number // 100 % 100, number % 100)
        except (TypeError, ValueError):
            return None
        return parsed_date if len(str(number)) == 8 else None

    years = (999, 1000, 1900, 2000, 2023, 2024, 9999)
    values = [
        y * 10000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    values += [None, 0, -20240101, 2024, 20249901, 100000101, 2**31 - 1, -(2**31)]
    assert evaluate(dates.number_date, values, "int") == {
        value: expected_date(value) for value in values
    }


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            "int",
            {
                "+7": 7,
                "-007": -7,
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "n/a": None,
            },
        ),
        ("bigint", {"2147483648": 2**31, str(2**63): None}),
        (
            "double",
            {
                ".5": 0.5,
                "2.": 2.0,
                "-1e2": -100.0,
                "1,5": None,
                "NaN": None,
                "1d": None,
            },
        ),
    ],
)
def test_parse_strict_number(evaluate, kind, expected):
    assert (
        evaluate(lambda col: numbers.parse_strict_number(col, kind), expected)
        == expected
    )


def test_parse_integer_trims_whitespace_and_truncates_fractions(evaluate):
    expected = {
        " 12 ": 12,
        "3.9": 3,
        "-3.9": -3,
        "3000000000": None,
        "#ERR": None,
        "": None,
    }
    assert evaluate(lambda col: numbers.parse_integer(col, "int"), expected) == expected


def test_infers_narrowest_type(evaluate):
    expected = {
        "-2147483648": "int",
        "2147483648": "bigint",
        "9" * 20: "double",
        "1e3": "double",
        "2024-02-29": "date",
        "2024-02-29T23:59:59": "timestamp",
        "FALSE": "boolean",
        **dict.fromkeys(
            [" 1", "2023-02-29", "2024-1-1", "2024-01-01 24:00:00", None], "string"
        ),
    }

    def infer_type(col):
        return csv_text.infer_narrowest_type(csv_text.compatible_type_mask(col))

    assert evaluate(infer_type, expected) == expected


def test_utc_conversions_ignore_session_time_zone(shuffling):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    instant = dates.from_utc_ntz(dates.timestamp_ntz_literal(dst_gap_timestamp))
    result = (
        shuffling.range(1)
        .select(unix_micros(instant), dates.to_utc_ntz(instant))
        .first()
    )
    assert tuple(result) == (1710037800000001, dst_gap_timestamp)


def test_normalizes_column_names_and_raises_on_collision(spark):
    df = spark.range(1).select("id", "id")
    assert normalize_columns(df.toDF("\ufeffID ", " Sub Cat")).columns == [
        "id",
        "sub cat",
    ]
    with pytest.raises(ValueError, match="collide.*id"):
        normalize_columns(df.toDF("ID", " id"))
