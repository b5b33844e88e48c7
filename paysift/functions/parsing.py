"""Text-to-number rules shared by every table.

All rules are built from Spark built-ins (regexp_extract, try_cast) so they
stay inside whole-stage codegen and give the same answer whether ANSI mode
is on or off: a value that does not parse is NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, white space allowed around them.
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

# An optional sign, then digits with an optional fraction, or a bare fraction.
_DECIMAL_TEXT = r"^\s*([+-]?)(\d+(?:\.\d*)?|\.\d+)\s*$"

# Exact money after '$' and ',' are removed: sign, digits, up to two decimals.
_EXACT_MONEY_TEXT = r"^\s*([+-]?\d+(?:\.\d{1,2})?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digits of the whole part, leading zeros dropped, and the sign before them.
_SIGN = r"^\s*([+-]?)"
_WHOLE_DIGITS = r"^\s*[+-]?0*(\d*)"

# Significant digits that always fit each type, and the count that may fit.
_SAFE_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}


def _whole_to_integral(c: Column, valid: Column, dtype: str) -> Column:
    """The signed whole part of `c` as `dtype` where `valid`, else NULL.

    Each piece of text is extracted once and referenced a bounded number of
    times, and only text known to be digits is cast: values that always fit
    use a plain cast, and only those one digit longer take the checked
    cast, so no common value goes through a failing cast.
    """
    sign = F.regexp_extract(c, _SIGN, 1)
    digits = F.regexp_extract(c, _WHOLE_DIGITS, 1)
    text = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    n = F.length(digits)
    safe = _SAFE_DIGITS[dtype]
    return (F.when(~valid, F.lit(None).cast(dtype))
            .when(n <= safe, text.cast(dtype))
            .when(n == safe + 1, text.try_cast(dtype)))


def integer_text(c: Column | str, dtype: str = "int") -> Column:
    """Strict integer typing used when a text column is declared integer.

    ' +5 ' gives 5 and '007' gives 7; '36.84', '31245.0', letters, empty
    text and values outside the target type give NULL.
    """
    c = _col(c)
    return _whole_to_integral(c, c.rlike(_INTEGER_TEXT), dtype)


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Signed whole part of decimal text, cut toward zero, as a 32-bit int or another integer type.

    '14.57' gives 14, '-77.99' gives -77, '.5' gives 0 and ' 12 ' gives 12;
    '1,200', '1e3', letters, empty text and out-of-range values give NULL.
    """
    c = _col(c)
    return _whole_to_integral(c, c.rlike(_DECIMAL_TEXT), dtype)


def money_whole_dollars(c: Column | str) -> Column:
    """Money text to whole dollars: drop every '$', then `whole_number`.

    '$67.87' gives 67, '$-12.50' gives -12, '$ 45000' gives 45000;
    '$1,171.46', 'unknown', empty text and NULL give NULL.
    """
    return whole_number(F.translate(_col(c), "$", ""))


def money_exact(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Money text to an exact decimal, accepting thousands separators.

    '$1,171.46' gives 1171.46 and ' $12.50 ' gives 12.50; text with more
    than two decimals, letters, empty text and NULL give NULL.
    """
    cleaned = F.translate(_col(c), "$,", "")
    value = F.regexp_extract(cleaned, _EXACT_MONEY_TEXT, 1)
    fits = F.length(F.regexp_replace(value, r"^[+-]?0*|\.\d*$", "")) <= precision - scale
    return F.when(cleaned.rlike(_EXACT_MONEY_TEXT) & fits, value.cast(f"decimal({precision},{scale})"))


def split_part_number(c: Column | str, index: int, sep: str = "/") -> Column:
    """Part `index` (0-based) of text split at `sep`, read by `whole_number`.

    A missing part gives NULL: '2024' has no part 1.
    """
    return whole_number(F.get(F.split(_col(c), sep), index))
