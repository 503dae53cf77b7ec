"""Text columns: tokens, character stripping and money amounts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(text: Column | str) -> Column:
    """Text before the first space; a leading space gives '' and text without one is kept."""
    return F.substring_index(_col(text), " ", 1)


def strip_characters(text: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    if not chars:
        return _col(text)
    return F.regexp_replace(_col(text), "[" + re.escape(chars) + "]", "")


def parse_money(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Amount in text such as '$ 1200' or 'EUR 50': drop '$' and ASCII letters, trim, read a decimal.

    Anything that is then not a plain number (empty, thousands separators) gives NULL; there is
    no currency conversion.
    """
    rest = F.trim(F.regexp_replace(_col(text), "[$A-Za-z]", ""))
    plain = rest.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.when(plain, rest.try_cast(f"decimal({precision},{scale})"))


def pascal_case(name: str) -> str:
    """``date_of_birth`` -> ``DateOfBirth``: capitalise each underscore-separated word."""
    return "".join(part.capitalize() for part in name.split("_"))
