"""Name-part expressions.

Every function takes a SQL expression (such as a quoted column name) and
returns a built-in Spark expression, so no Python runs per row and the
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_COLUMNS = ("first_name", "middle_name", "last_name", "full_name", "gender")
NAME_PARTS = ("first_name", "middle_name", "last_name")


def q(name: str) -> str:
    """A column name quoted for SQL."""
    return f"`{name}`"


def clean_name_part_sql(e: str) -> str:
    """Lower-case a part longer than one character; '' for initials and nulls.

    Length counts Unicode code points, so spaces, dots and combining marks
    count.  Nothing is trimmed or normalized: ``'J.'`` becomes ``'j.'``.
    """
    return f"CASE WHEN char_length({e}) > 1 THEN lower({e}) ELSE '' END"


def build_full_name_sql(first: str, middle: str, last: str) -> str:
    """Join cleaned parts with spaces, collapsing double spaces in one pass.

    ``replace`` scans left to right without overlap, so three spaces become
    two; nothing is trimmed (``('', '', 'cd')`` gives ``' cd'``).
    """
    parts = ", ".join(clean_name_part_sql(x) for x in (first, middle, last))
    return f"replace(concat_ws(' ', {parts}), '  ', ' ')"


def title_case_sql(e: str) -> str:
    """Upper-case a letter at the start or after any non-letter, lower the rest.

    The text is cut after every non-letter (space, hyphen, apostrophe, digit,
    combining mark); each piece then holds at most one trailing non-letter,
    so ``initcap`` of the piece capitalizes exactly its first letter.
    """
    return f"array_join(transform(split({e}, '(?<=\\\\P{{L}})', -1), piece -> initcap(piece)), '')"


def form_encode_sql(e: str) -> str:
    """HTML-form encoding of UTF-8 bytes: keeps letters, digits and ``_.-~``,
    writes space as ``+`` and every other byte as upper-case ``%XX``."""
    return f"replace(replace(url_encode({e}), '*', '%2A'), '%7E', '~')"


def path_encode_sql(e: str) -> str:
    """Like :func:`form_encode_sql` but spaces become ``%20`` (for URL paths)."""
    return f"replace({form_encode_sql(e)}, '+', '%20')"


def clean_name_part(e: str) -> Column:
    return F.expr(clean_name_part_sql(e))


def build_full_name(first: str, middle: str, last: str) -> Column:
    return F.expr(build_full_name_sql(first, middle, last))


def title_case(e: str) -> Column:
    return F.expr(title_case_sql(e))


def form_encode(e: str) -> Column:
    return F.expr(form_encode_sql(e))


def path_encode(e: str) -> Column:
    return F.expr(path_encode_sql(e))
