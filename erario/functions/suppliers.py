"""Supplier tax ids: CNPJ for companies and CPF for individuals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    forall,
    lit,
    pmod,
    regexp_replace,
    sequence,
    substring,
    when,
)

from erario.schema import SUPPLIER_ID

CNPJ_LENGTH = 14
CPF_LENGTH = 11


def has_supplier() -> Column:
    """Check whether the expense has a non-null, non-empty supplier tax id."""
    return col(SUPPLIER_ID) != ""


def extract_digits(tax_id: Column | str) -> Column:
    """Strip all characters except 0-9 from a tax id, preserving leading zeros."""
    return regexp_replace(tax_id, "[^0-9]+", "")


def classify_tax_id(digits: Column) -> Column:
    """Classify a tax id by length as ``cnpj`` (company), ``cpf`` (individual) or ``other``."""
    length = F.length(digits)
    return (
        when(length == CNPJ_LENGTH, "cnpj")
        .when(length == CPF_LENGTH, "cpf")
        .otherwise("other")
    )


def tax_id_is_valid(digits: Column) -> Column:
    """Validate both modulo-11 check digits. Ids made of a single repeated digit are placeholders and are invalid."""
    length = F.length(digits)
    return (
        when(~length.isin(CNPJ_LENGTH, CPF_LENGTH) | digits.rlike(r"^(.)\1*$"), False)
        .when(
            length == CNPJ_LENGTH,
            _has_valid_check_digits(digits, CNPJ_LENGTH, highest_weight=9),
        )
        .otherwise(_has_valid_check_digits(digits, CPF_LENGTH, highest_weight=11))
    )


def _has_valid_check_digits(digits: Column, length: int, highest_weight: int) -> Column:
    def get_digit(position: Column) -> Column:
        return F.ascii(substring(digits, position, 1)) - ord("0")

    def is_valid_check_digit(position: Column) -> Column:
        weighted_sum = aggregate(
            sequence(lit(1), position - 1),
            lit(0),
            lambda acc, offset: acc
            + get_digit(position - offset) * (2 + (offset - 1) % (highest_weight - 1)),
        )
        # The check digit is 11 minus the remainder, with 10 and 11 mapped to 0.
        return pmod(-weighted_sum, lit(11)) % 10 == get_digit(position)

    return forall(lit([length - 1, length]), is_valid_check_digit)
