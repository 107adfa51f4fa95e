"""Column expressions and per-image kernels shared by the operators."""

from trialframe.functions.columns import (
    col,
    finite_or_null,
    is_usable,
    lenient_date,
    nan_to_null,
    plain_number,
    row_total,
    seeded_hash,
    usable_double,
)

__all__ = [
    "col",
    "finite_or_null",
    "is_usable",
    "lenient_date",
    "nan_to_null",
    "plain_number",
    "row_total",
    "seeded_hash",
    "usable_double",
]
