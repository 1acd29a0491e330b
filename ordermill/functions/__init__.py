"""Column expressions used across the layers; all are built-in Spark functions."""

from ordermill.functions.dates import parse_day_first_date, order_year
from ordermill.functions.keys import has_length, lacks_length
from ordermill.functions.money import from_cents, round_cents, to_cents
from ordermill.functions.text import clean_name

__all__ = [
    "clean_name",
    "from_cents",
    "has_length",
    "lacks_length",
    "order_year",
    "parse_day_first_date",
    "round_cents",
    "to_cents",
]
