"""Column expressions for direction, text, district and floor rules.

All are built from native Spark expressions, so they run inside whole-stage
code generation and push no row through Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import COUNT_COLUMNS, DIRECTION_KO, DIRECTIONS_KO, DISTRICTS, OTHER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive lookup; a value outside ``mapping`` (or NULL) gives NULL."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, value) if expr is None else expr.when(c == key, value)
    return expr


def translate_direction(c: Column | str = "direction",
                        mapping: Mapping[str, str] = DIRECTION_KO) -> Column:
    """Feed-A compass code to the Korean direction name; anything else NULL."""
    return lookup(c, mapping)


def validate_direction(c: Column | str = "direction",
                       names: Iterable[str] = DIRECTIONS_KO) -> Column:
    """A direction outside the eight Korean names becomes ''; NULL stays NULL."""
    c = _col(c)
    return F.when(~c.isin(*names), F.lit("")).otherwise(c)


def sanitize_title(c: Column | str = "title") -> Column:
    """Commas become '.', then line feeds become '. ' (keeps the CSV serving load safe)."""
    return F.replace(F.replace(_col(c), F.lit(","), F.lit(".")), F.lit("\n"), F.lit(". "))


def sanitize_address(c: Column | str = "address") -> Column:
    """Commas in an address become spaces."""
    return F.replace(_col(c), F.lit(","), F.lit(" "))


def assign_district(c: Column | str = "address", names: Iterable[str] = DISTRICTS,
                    other: str = OTHER) -> Column:
    """First district in list order that the address contains, else ``other``.

    List order wins over position in the text, so '중구 강남구' is 강남구.
    """
    c = _col(c)
    expr = None
    for name in names:
        cond = c.contains(name)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(other)


# Digits only, at least one, and nothing after them (\z also rejects a final line feed).
_ALL_DIGITS = r"^[0-9]+\z"


def is_relative_floor(c: Column | str = "floor") -> Column:
    """True for floors that state a level instead of a number (low, middle, high)."""
    c = _col(c)
    return c.contains("고") | c.contains("중") | c.contains("저")


def label_floor(c: Column | str = "floor") -> Column:
    """Dashboard floor label: semi-basement, 'N층' for bare numbers, rooftop room."""
    c = _col(c)
    return (F.when(c.contains("반지층"), F.lit("반지하"))
            .when(c.rlike(_ALL_DIGITS), F.concat(c, F.lit("층")))
            .when(c == "옥탑", F.lit("옥탑방"))
            .otherwise(c))


def floor_level(c: Column | str = "floor") -> Column:
    """Model floor level: 옥탑, 반지하, 저 (1-2), 중 (3-14), 고 (15+), 기타 or NULL.

    Floors that already state a level, and a NULL floor, give 기타; a number
    below 1 or text that is not an integer gives NULL.
    """
    c = _col(c)
    number_text = F.when(c.endswith("층"), F.replace(c, F.lit("층"), F.lit(""))).otherwise(c)
    n = number_text.try_cast("int")
    by_number = (F.when(n.between(1, 2), F.lit("저"))
                 .when(n.between(3, 14), F.lit("중"))
                 .when(n >= 15, F.lit("고")))
    return (F.when(c.isNull(), F.lit(OTHER))
            .when(c.contains("옥탑"), F.lit("옥탑"))
            .when(c.contains("반지"), F.lit("반지하"))
            .when(is_relative_floor(c), F.lit(OTHER))
            .otherwise(by_number))


def facility_count(columns: Iterable[str] = COUNT_COLUMNS) -> Column:
    """How many facility kinds are present (count at least 1); NULL counts as absent."""
    total = None
    for name in columns:
        term = F.when(F.col(name) >= 1, 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("short")


def all_facilities_present(columns: Iterable[str] = COUNT_COLUMNS) -> Column:
    """True when every facility count is above 0; a NULL count fails."""
    cond = None
    for name in columns:
        term = F.coalesce(F.col(name) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return cond
