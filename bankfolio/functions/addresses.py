"""Parsing and validation of addresses in the format `number, road, city, country`.

Tokens are separated by exactly a comma and a space and are never trimmed; trailing empty tokens
are dropped. An address is well formed if it has at least four tokens and the first is a 32-bit
integer. Tokens after the fourth are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    instr,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from bankfolio.functions.text import equals_ignore_case, null_if_empty

BVI = "British Virgin Islands"
SEPARATOR = ", "
TOKEN_POSITIONS = {"number": 0, "road": 1, "city": 2, "country": 3}

_INTEGER = r"\A[+-]?[0-9]++\z"
_TRAILING_SEPARATORS = r"(?<!, )(?:, )++\z"
_INTEGER_AND_THREE_TOKENS = r"(?s)\A[+-]?[0-9]++, (?>.*?, ){2}(?!(?:, )*+\z)"
_UNIT = r"(?i)\A(?:flat|suite) [0-9]+\z"


def address_tokens(address: Column) -> Column:
    """Split an address into tokens, dropping trailing empty ones."""
    stripped = regexp_replace(address, _TRAILING_SEPARATORS, "")
    return when(stripped == "", array()).otherwise(split(stripped, SEPARATOR))


def parse_house_number(token: Column) -> Column:
    """Parse optionally signed ASCII digits as an int; null for anything else, including padding."""
    return when(token.rlike(_INTEGER), token.try_cast("int"))


def extract_token(address: Column, field: str) -> Column:
    """Extract the token for `field`, which must be present. Cheaper than a full split."""
    prefix = substring_index(address, SEPARATOR, TOKEN_POSITIONS[field] + 1)
    return substring_index(prefix, SEPARATOR, -1)


def house_number(address: Column) -> Column:
    """Return the house number, or null if the address is malformed."""
    number = extract_token(address, "number").try_cast("int")
    return when(address.rlike(_INTEGER_AND_THREE_TOKENS), number)


def is_well_formed(address: Column) -> Column:
    """Check whether the address matches the expected format; false for null."""
    return house_number(address).isNotNull()


def location_fields(address: Column, number: Column) -> dict[str, Column]:
    """Extract road, city and country; all null if `number`, from `house_number`, is null."""
    return {
        field: when(number.isNotNull(), extract_token(address, field))
        for field in ("road", "city", "country")
    }


def is_in_country(address: Column, country: str = BVI) -> Column:
    """Check whether the address is well formed and in `country`, ignoring case; never null."""
    return equals_ignore_case(
        extract_token(address, "country"), country
    ) & is_well_formed(address)


def parse_outcome(tokens: Column) -> Column:
    """Return the parse status of `address_tokens`: "ok", "extra_tokens" or a rejection reason."""
    first_token = get(tokens, 0)
    return (
        when(tokens.isNull(), "missing")
        .when(size(tokens) < len(TOKEN_POSITIONS), "too_few_tokens")
        .when(~first_token.rlike(_INTEGER), "bad_number")
        .when(parse_house_number(first_token).isNull(), "number_out_of_range")
        .when(size(tokens) > len(TOKEN_POSITIONS), "extra_tokens")
        .otherwise("ok")
    )


def address_key(address: Column) -> Column:
    """Build a match key by uppercasing the address and removing spaces and commas.

    Text without a digit is treated as a placeholder, like "no fixed address", and gets a null key.
    """
    stripped = replace(replace(address, lit(" ")), lit(","))
    return when(address.rlike("[0-9]"), upper(stripped))


def comma_tokens(address: Column) -> Column:
    """Split an address on commas and trim each token."""
    return transform(split(address, ","), lambda token: trim(token))


def is_unit(token: Column) -> Column:
    """Check whether a token is a unit designator such as "Flat 2"."""
    return token.rlike(_UNIT)


def lenient_tokens(address: Column) -> Column:
    """Return the `comma_tokens` of an address, excluding flat and suite designators."""
    return F.filter(comma_tokens(address), lambda token: ~is_unit(token))


def extract_first_number(text: Column) -> Column:
    """Extract the first run of ASCII digits as an int, e.g. 12 from "No. 12A"; null on overflow."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def lenient_fields(tokens: Column) -> dict[str, Column]:
    """Extract the address fields from `lenient_tokens`. Number and road may share a token."""
    first_token = get(tokens, 0)
    includes_road = first_token.rlike(r"\A[0-9][^ ]*+ ")
    road_index = when(includes_road, 0).otherwise(1)
    after_number = trim(substr(first_token, instr(first_token, " ")))
    return {
        "number": extract_first_number(first_token),
        "road": null_if_empty(
            when(includes_road, after_number).otherwise(get(tokens, 1))
        ),
        "city": null_if_empty(get(tokens, road_index + 1)),
        "country": null_if_empty(get(tokens, road_index + 2)),
    }
