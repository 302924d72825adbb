"""Parse numeric strings from the feeds and format numbers for reports.

Each function takes a column name. Non-numeric text yields null, never an error or NaN.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A signed decimal without an exponent, the number format used by both feeds.
DECIMAL_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"
_FULL_DECIMAL_PATTERN = rf"\A{DECIMAL_PATTERN}\z"

NumberParser = Callable[[str], Column]


def printed_number(column: str) -> Column:
    """Extract the first number in the string, treating spaces and commas as thousands separators.

    ``'1 234.50(c)'`` yields 1234.5 and ``'3,25'`` yields 325.
    """
    return _matched(f"replace(replace(`{column}`, ' '), ',')", DECIMAL_PATTERN)


def decimal_comma_number(column: str) -> Column:
    """Parse the entire string as a number, treating a comma as the decimal separator.

    ``'3,25'`` yields 3.25 and ``'10.00(c)'`` yields null.
    """
    return _matched(
        f"replace(replace(`{column}`, ' '), ',', '.')", _FULL_DECIMAL_PATTERN
    )


def plain_number(column: str) -> Column:
    """Parse the entire trimmed string as a number. Dashes, words and separators yield null."""
    return _matched(f"trim(`{column}`)", _FULL_DECIMAL_PATTERN)


def format_two_decimals(column: str) -> Column:
    """Format a double's exact value to two decimal places, rounding half to even: 2.675 yields ``'2.67'``.

    The JVM formats a double's shortest decimal representation, which loses the cents from 1e13 upwards. Within the
    bigint range, the integer and fractional parts are therefore formatted separately. Larger values have no fraction.
    """
    value = f"`{column}`"
    cents = f"CAST(format_number({value} % 1, '0.00') AS DECIMAL(3, 2))"
    return expr(
        f"CASE WHEN abs({value}) BETWEEN 1e12 AND 9e18 THEN CAST(CAST({value} AS BIGINT) + {cents} AS STRING) "
        f"WHEN abs({value}) > 9e18 AND abs({value}) < double('inf') "
        f"THEN concat(if({value} < 0, '-', ''), {_format_large_double(f'abs({value})')}, '.00') "
        f"ELSE format_number({value}, '0.00') END"
    )


def _format_large_double(value: str) -> str:
    """Build SQL for a large double's decimal digits by repeatedly doubling its significand in 18 limbs of 18 digits."""
    base = 10**18
    exponent = f"(int(log2({value})) - 54)"
    significand = (
        f"array_append(array_repeat(0L, 17), bigint({value} / pow(2, {exponent})))"
    )
    doubled = f"transform(groups, (part, i) -> 2 * part % {base} + coalesce(2 * get(groups, i + 1) DIV {base}, 0))"
    limbs = f"aggregate(sequence(1, {exponent}), {significand}, (groups, turn) -> {doubled})"
    return f"trim(LEADING '0' FROM array_join(transform({limbs}, part -> lpad(string(part), 18, '0')), ''))"


def _matched(text_expr: str, pattern: str) -> Column:
    return expr(f"CAST(regexp_substr({text_expr}, r'{pattern}') AS DOUBLE)")
