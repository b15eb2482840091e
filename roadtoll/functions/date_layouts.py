"""Parsers for the date formats used by reporting offices."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.functions.calendar import parse_date
from roadtoll.functions.text import is_full_match, trim_whitespace

# Three-letter English month abbreviations.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_SLASH_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}"


def _month_from_name(name: Column) -> Column:
    return F.array_position(F.lit(list(MONTH_NAMES)), F.lower(name))


def _make_year_last_parser(
    pattern: str,
    separator: str,
    month_at: int,
    month: Callable[[Column], Column] = lambda number: number,
) -> Callable[[Column], Column]:
    def parse(value: Column) -> Column:
        text = trim_whitespace(value.cast("string"))
        fields = F.split(text, separator)
        ymd_text = F.concat_ws(
            "-",
            F.get(fields, 2),
            month(F.get(fields, month_at)),
            F.get(fields, 1 - month_at),
        )
        return F.when(is_full_match(text, pattern), ymd_text.try_cast("date"))

    return parse


# Maps each date format name to its parser. Parsers return null for invalid dates.
DATE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "ymd": parse_date,
    "dmy": _make_year_last_parser(_SLASH_DATE_PATTERN, "/", month_at=1),
    "mdy": _make_year_last_parser(_SLASH_DATE_PATTERN, "/", month_at=0),
    "d-mon-y": _make_year_last_parser(
        rf"\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN}", "-", month_at=1, month=_month_from_name
    ),
}


def parse_date_with_layout(
    text: Column, layout: Column, layouts: Iterable[str] = DATE_PARSERS
) -> Column:
    """Parse a date using the format named in the ``layout`` column. Null if that format is not in ``layouts``."""
    return F.coalesce(
        *[F.when(layout == name, DATE_PARSERS[name](text)) for name in layouts]
    )
