"""Expressions that parse dates and numbers from manually entered cells without raising errors."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    regexp_extract,
    when,
)

from rollbook.functions.text import matches


class DateOrder(StrEnum):
    """Order of date components in a spreadsheet: 2025-12-02, 12/2/2025 or 2.12.2025."""

    YMD = "ymd"
    MDY = "mdy"
    DMY = "dmy"


def iso_date(cell: Column | str) -> Column:
    """Parse a strict year-month-day date with optional zero-padding, or return null."""
    date_str = regexp_extract(cell, r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", 0)
    return when(date_str != "", date_str.try_cast("date"))


def normalize_date_order(cell: Column, order: DateOrder) -> Column:
    """Reformat a date as year-month-day, keeping any trailing time. Other text is unchanged."""
    if order == DateOrder.YMD:
        return cell
    pattern = r"\A([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})((?: [0-9:.]+)?)\z"
    parts = {
        name: regexp_extract(cell, pattern, i)
        for i, name in enumerate([*order, "time"], 1)
    }
    parsed_date = iso_date(concat_ws("-", parts["y"], parts["m"], parts["d"]))
    return coalesce(concat(parsed_date.cast("string"), parts["time"]), cell)


def is_integer(cell: Column | str) -> Column:
    """Check whether the cell is a plain integer of any length."""
    return matches(cell, "-?[0-9]+")


def is_blank(cell: Column | str) -> Column:
    """Check whether the cell is null, empty or only ASCII whitespace."""
    return isnull(cell) | matches(cell, r"\s*")


def typed(cell: Column, data_type: str) -> Column:
    """Cast the cell to the Spark type `data_type`, returning null if it is blank or invalid.

    A plain cast would reject `7.0` as an integer and parse a serial date such as `45993` as a year.
    """
    if data_type == "date":
        return iso_date(cell)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return whole_number(cell).try_cast(data_type)
    pattern = (
        r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]"
        if data_type.startswith("timestamp")
        else r"(?s)."
    )
    return when(cell.rlike(pattern), cell.try_cast(data_type))


def is_unparseable(cell: str, data_type: str) -> Column:
    """Check whether the cell is non-blank but `typed` cannot cast it to `data_type`."""
    return typed(col(cell), data_type).isNull() & ~is_blank(cell)


def whole_number(cell: Column | str) -> Column:
    """Parse a cell such as `7`, ` 007 ` or `7.0` as a bigint; null if invalid or out of range."""
    digits = regexp_extract(cell, r"\A\s*([+-]?[0-9]+)(?:\.0+)?\s*\z", 1)
    return when(digits != "", digits.try_cast("bigint"))


def is_at_most_zero(cell: Column | str) -> Column:
    """Check whether the cell is a decimal number <= 0, using a regex to support any precision."""
    return matches(cell, r"\s*(?:-[0-9]+(?:\.[0-9]+)?|\+?0+(?:\.0+)?)\s*")


def is_above_one(cell: Column | str) -> Column:
    """Check whether the cell is a decimal number > 1, using a regex to support any precision."""
    two_or_more = r"(?:[2-9]|[1-9][0-9]+)(?:\.[0-9]+)?"
    between_one_and_two = r"1\.0*[1-9][0-9]*"
    return matches(cell, rf"\s*\+?0*(?:{two_or_more}|{between_one_and_two})\s*")
