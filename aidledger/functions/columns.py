"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Missing values follow the rules of the source statistics:
``null`` and ``""`` are both "blank" where a rule says so, a failed pattern
test is ``False`` rather than ``null``, and arithmetic that cannot be done
(division by zero, text that is not a number) gives ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null or empty text."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def fill_blank(c: str | Column, fallback: Column) -> Column:
    """The value, or ``fallback`` where it is null or empty."""
    c = col(c)
    return F.when(is_blank(c), fallback).otherwise(c)


def matches(c: str | Column, pattern: str, ignore_case: bool = False) -> Column:
    """Unanchored regular-expression test; a missing value gives False."""
    p = f"(?i){pattern}" if ignore_case else pattern
    return F.coalesce(col(c).rlike(p), F.lit(False))


def contains_text(c: str | Column, text: str) -> Column:
    """Literal substring test; a missing value gives False."""
    return F.coalesce(col(c).contains(text), F.lit(False))


def not_true(c: Column) -> Column:
    """Negation that treats an unknown (null) condition as False first."""
    return ~F.coalesce(c, F.lit(False))


def parse_number(c: str | Column) -> Column:
    """Text such as ``"1,234.5"`` or ``" 345 "`` as a double.

    Thousands commas are removed and spaces trimmed; ``n/a``, ``--``, blanks
    and anything else that is not a number become null.
    """
    cleaned = F.trim(F.regexp_replace(col(c).cast("string"), ",", ""))
    return F.when(cleaned == "", F.lit(None).cast("double")).otherwise(cleaned.try_cast("double"))


def collapse_multi_value(c: str | Column, sep: str = "; ", mixed: str = "Other") -> Column:
    """A ``"; "``-joined value becomes its common part, or ``mixed`` if parts differ."""
    c = col(c)
    parts = F.array_distinct(F.split(c, sep))
    return F.when(
        contains_text(c, ";"),
        F.when(F.size(parts) == 1, F.get(parts, 0)).otherwise(F.lit(mixed)),
    ).otherwise(c)


def first_field(array_col: str | Column, field: str) -> Column:
    """A field of an array's first record, or null for an empty or null array."""
    return F.get(col(array_col), 0).getField(field)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, null when either is null or b is zero."""
    return F.try_divide(col(a), col(b))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 for a group with no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def recode(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    c = col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def map_exact(c: str | Column, mapping: dict[str, str]) -> Column:
    """Look a whole value up in ``mapping``; values not found give null."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, col(c))


def nullify_tokens(df, tokens=("NULL", "n/a", "--"), columns=None):
    """Turn placeholder text (``NULL``, ``n/a``, ``--``) into null in string columns."""
    from pyspark.sql.types import StringType

    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(~F.col(c).isin(list(tokens)), F.col(c)) for c in names})


def flatten_details(df, column: str = "report_details", prefix: str | None = None, sep: str = "; ",
                    keep_places: bool = False):
    """Each field of an array of records becomes a column of ``sep``-joined values.

    ``report_details`` gives ``report_details_organization``,
    ``report_details_reporter_type`` and so on; the array column is dropped.
    An empty array gives ``""``, a null array null. With ``keep_places`` a missing field
    counts as empty text instead of being left out, so that the n-th values of all columns
    belong together, and a null array gives ``""``.
    """
    from pyspark.sql.types import ArrayType, StructType

    dtype = df.schema[column].dataType
    if not (isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)):
        raise ValueError(f"{column} is not an array of records")
    prefix = f"{column}_" if prefix is None else prefix

    def joined(name: str) -> Column:
        values = F.transform(F.col(column), lambda x: x.getField(name).cast("string"))
        return F.coalesce(F.array_join(values, sep, ""), F.lit("")) if keep_places else F.array_join(values, sep)

    fields = {f"{prefix}{f.name}": joined(f.name) for f in dtype.elementType.fields}
    return df.withColumns(fields).drop(column)
