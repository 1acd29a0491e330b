"""Customer name cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned customer name may keep: ASCII letters and the ASCII apostrophe.
NAME_DROP_PATTERN = "[^'A-Za-z]+"


def clean_name(name: Column | str) -> Column:
    """Delete every character other than A-Z, a-z and the apostrophe; case is kept.

    Spaces, digits, punctuation, accented letters, emoji and other scripts vanish, so
    ``Zoë O'Neil!`` becomes ``ZoO'Neil``. A name without any kept character becomes the
    empty string; NULL stays NULL.
    """
    return F.regexp_replace(F.col(name) if isinstance(name, str) else name, NAME_DROP_PATTERN, "")
