"""Test column expressions against hand-computed values. All addresses are synthetic."""

import csv
import random
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, transform

from bankfolio.functions import addresses, balances, csv_text, text
from bankfolio.operators.records import (
    with_leniently_parsed_address,
    with_parsed_address,
)
from tests.tables import create_df

MALFORMED = (None, None, None, None)
MAX_LONG = 2**63 - 1


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value, in order."""

    def evaluate(expression, values, data_type="string") -> list:
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate


def run_parser(spark, parser, inputs) -> dict:
    rows = parser(
        create_df(spark, [(address,) for address in inputs], "address string")
    ).collect()
    return {row.address: tuple(row[1:]) for row in rows}


def test_basic_address_parsing(spark):
    expected = {
        "12, Elm Road, Leeds, United Kingdom": (
            12,
            "Elm Road",
            "Leeds",
            "United Kingdom",
        ),
        "+007, Elm Road, Leeds, UK": (7, "Elm Road", "Leeds", "UK"),
        "1, Flat 2, Elm Road, Road Town, BVI": (1, "Flat 2", "Elm Road", "Road Town"),
        "1, , Leeds, UK": (1, "", "Leeds", "UK"),
        "1, Elm Road, Leeds,  UK ": (1, "Elm Road", "Leeds", " UK "),
        "1, Elm Road, Leeds, , UK": (1, "Elm Road", "Leeds", ""),
        "1, Elm Road, Leeds, ": MALFORMED,
        "1, Elm Road, Leeds, , ": MALFORMED,
        "1,Elm Road,Leeds,UK": MALFORMED,
        "12 Elm Road, Leeds, UK": MALFORMED,
        "5A, Elm Road, Leeds, UK": MALFORMED,
        " 5, Elm Road, Leeds, UK": MALFORMED,
        "2147483648, Elm Road, Leeds, UK": MALFORMED,
        None: MALFORMED,
    }
    assert run_parser(spark, with_parsed_address, expected) == expected


def test_address_parser_matches_python_reference_on_random_input(spark):
    def parse(address: str) -> tuple:
        tokens = address.split(", ")
        while tokens and not tokens[-1]:
            tokens.pop()
        if len(tokens) < 4 or not tokens[0].removeprefix("-").isdigit():
            return MALFORMED
        return (int(tokens[0]), *tokens[1:4])

    rng = random.Random(5)
    fragments = [", "] * 8 + ["7", "7", "-", ",", " ", "\n", "é"]
    inputs = {
        rng.choice(["", "7, "]) + "".join(rng.choices(fragments, k=rng.randrange(10)))
        for _ in range(20_000)
    }
    assert run_parser(spark, with_parsed_address, inputs) == {
        raw: parse(raw) for raw in inputs
    }


def test_lenient_address_parsing(spark):
    expected = {
        "12 Elm Row, Town, Land": (12, "Elm Row", "Town", "Land"),
        "Flat 3,12A,Elm Row,Town,Land": (12, "Elm Row", "Town", "Land"),
        "No. 4, Elm Row, , Land, X1": (4, "Elm Row", None, "Land"),
        "Flat 3A, Elm Row": (3, "Elm Row", None, None),
        "2147483648  Elm Row": (None, "Elm Row", None, None),
        "suite 1": MALFORMED,
        None: MALFORMED,
    }
    assert run_parser(spark, with_leniently_parsed_address, expected) == expected


def test_address_keys_ignore_case_spaces_and_commas_only(apply):
    keys = apply(
        addresses.address_key,
        ["1, Élm row", "1ÉLM,,ROW ", "1. Elm-Row", "unknown", None],
    )
    assert keys == ["1ÉLMROW", "1ÉLMROW", "1.ELM-ROW", None, None]


def test_country_flag_requires_full_name_match(apply):
    cases = [
        (["british VIRGIN islands"], True),
        (["BRİTıſH Virgin Islands"], True),
        ([None, addresses.BVI, addresses.BVI], True),
        (["US Virgin Islands", "BVI"], False),
        ([addresses.BVI + " ", addresses.BVI + "\n"], False),
        (["Canada", None], False),
        ([], False),
        (None, False),
    ]
    arrays, expected = zip(*cases)

    def is_flagged(countries):
        return text.any_equals_ignore_case(countries, addresses.BVI)

    assert apply(is_flagged, arrays, "array<string>") == list(expected)


def test_country_name_is_not_treated_as_regex(apply):
    def matches(country):
        return text.equals_ignore_case(country, "St. Élie (North)")

    assert apply(matches, ["ST. éLIE (north)", "Stx Élie North"]) == [True, False]


def test_balances_parse_as_64_bit_integers(apply):
    valid = {"0": 0, "+007": 7, "\t-5 \r\n": -5, str(MAX_LONG): MAX_LONG}
    invalid = ["12.00", "1e5", "1,204", "٣٤٠", "- 5", "5\x1f", str(MAX_LONG + 1)]
    missing = [None, "", " \t"]
    assert apply(balances.parse_balance, valid) == list(valid.values())
    assert set(apply(balances.parse_balance, invalid + missing)) == {None}
    assert set(apply(balances.balance_status, invalid)) == {"invalid"}
    assert set(apply(balances.balance_status, missing)) == {"missing"}


def test_array_total_allows_partial_sums_beyond_64_bits(apply):
    arrays = [[MAX_LONG, 5, -6], [], [1, None]]
    assert apply(balances.array_total, arrays, "array<bigint>") == [
        MAX_LONG - 1,
        0,
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_array_total_raises_on_overflow(apply, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="exceeds 64 bits"):
        apply(balances.array_total, [[MAX_LONG, 1]], "array<bigint>")


def csv_values(line):
    return transform(csv_text.split_csv_line(line), csv_text.field_value)


def test_csv_parsing_strips_only_quoting(apply):
    # The lines that map to None are intentionally malformed.
    expected = {
        " a,,b ": [" a", None, "b "],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        'a"b,c': None,
        '"a"b,c': None,
        '"a,b': None,
    }
    assert apply(csv_values, expected) == list(expected.values())


def test_csv_parsing_matches_csv_module_on_all_short_lines(apply):
    def parse_line(line: str) -> list | None:
        """Return the parsed values, or None if no valid quoting of them reproduces the line."""
        (values,) = csv.reader([line])
        field_encodings = [
            [
                '"' + value.replace('"', '""') + '"',
                *([] if {*value} & {*',"'} else [value]),
            ]
            for value in values
        ]
        is_well_formed = line in map(",".join, product(*field_encodings))
        return [value or None for value in values] if is_well_formed else None

    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    assert apply(csv_values, lines) == [parse_line(line) for line in lines]


def test_csv_lines_end_at_line_feeds_only(apply):
    content = "\ufeff\r\nid\r\na\rb\n\nc\r"
    assert apply(csv_text.file_lines, [content]) == [["", "id", "a\rb", "", "c\r"]]
    assert apply(csv_text.header_line, [content, "\ufeff\n"]) == ["id", ""]
