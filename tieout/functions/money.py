"""Amount and sign helpers. Banks report debits as negative; the books store a separate type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schemas import CREDIT, DEBIT, MONEY, TOTAL

AMOUNT_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to cents; null if invalid or too big."""
    return F.when(text.rlike(rf"\A{AMOUNT_PATTERN}\z"), text.try_cast(MONEY))


def type_from_sign(amount: Column) -> Column:
    """Return DEBIT for a negative amount and CREDIT otherwise, including for zero and null."""
    return F.when(amount < 0, DEBIT).otherwise(CREDIT)


def signed_amount(amount: Column, transaction_type: Column) -> Column:
    """Apply the bank sign convention: negate the amount if its type is exactly DEBIT."""
    return F.when(transaction_type == DEBIT, -amount).otherwise(amount)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def sum_or_zero(amount: Column) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def magnitude_bucket(amount: Column) -> Column:
    """Bucket the absolute amount in steps of half an order of magnitude; null for zero."""
    return F.floor(2 * F.log10(F.abs(amount)))


def roundness(amount: Column) -> Column:
    """Classify the amount as whole 'thousands', whole 'units' or having 'cents'."""
    cents = to_cents(amount)
    return (
        F.when(cents % 100_000 == 0, "thousands")
        .when(cents % 100 == 0, "units")
        .when(cents.isNotNull(), "cents")
    )
