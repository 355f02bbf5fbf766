"""Bank-specific column functions that field definitions reference by name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    repeat,
    reverse,
    right,
    split,
    transform,
    translate,
    when,
)


def passes_luhn(text: Column) -> Column:
    """Return whether ``text`` is two or more digits ending in a valid Luhn check digit, or null for null input."""

    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(text), ""), compute_luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10)
    return when(text.rlike(r"\A\d{2,}\z"), checksum == 0).when(text.isNotNull(), False)


def mask_all_but(text: Column, kept: int) -> Column:
    """Mask all but the last ``kept`` characters of ``text`` with asterisks."""
    return concat(repeat(lit("*"), length(text) - kept), right(text, lit(kept)))


SITE_FUNCTIONS = {"passes_luhn": passes_luhn, "mask_all_but": mask_all_but}
