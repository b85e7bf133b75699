"""Extract sizes, brands and town numbers from free-text labels such as ``Roll 6p 250g ABC 17``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by any Unicode whitespace. Nine digits always fit in an int.
_SPACE = r"\p{IsWhite_Space}"
_TOKEN = r"\P{IsWhite_Space}+"
_NUMBER = r"([0-9]{1,9})"

# A size or piece count must be surrounded by whitespace; a town number must be the first token.
WEIGHT_PATTERN = rf"{_SPACE}{_NUMBER}([Kk]*g){_SPACE}"
PIECES_PATTERN = rf"{_SPACE}{_NUMBER}p{_SPACE}"
TOWN_PATTERN = rf"\A{_SPACE}*{_NUMBER}(?:{_SPACE}|\z)"
KILOGRAM_UNITS = ("Kg", "kg")


def replace_ml_with_grams(name: Column | str) -> Column:
    """Replace every ``ml`` with ``g``, so that volumes are parsed as weights."""
    return F.replace(name, F.lit("ml"), F.lit("g"))


def extract_weight_grams(name: Column | str) -> Column:
    """Extract the first weight from a product name, in grams; null if there is none."""
    amount = F.regexp_extract(name, WEIGHT_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(name, WEIGHT_PATTERN, 2)
    return amount * F.when(unit.isin(*KILOGRAM_UNITS), 1000).otherwise(1)


def extract_piece_count(name: Column | str) -> Column:
    """Extract the first piece count from a product name; null if there is none."""
    return F.regexp_extract(name, PIECES_PATTERN, 1).try_cast("int")


def extract_brand_code(name: Column | str) -> Column:
    """Extract the token before the trailing product number; null if the name has fewer than two tokens."""
    return F.try_element_at(F.regexp_extract_all(name, F.lit(_TOKEN), 0), F.lit(-2))


def extract_town_number(town: Column | str) -> Column:
    """Extract the leading number from a town label; null if the first token is not a number."""
    return F.regexp_extract(town, TOWN_PATTERN, 1).try_cast("int")
