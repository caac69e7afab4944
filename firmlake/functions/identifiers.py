"""Company keys and 14-digit registration numbers (an 8-digit key, a 4-digit branch number and 2 check digits)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_DIGITS = 8
REGISTRATION_DIGITS = 14


def repair_key(key: Column) -> Column:
    """Trim a key and left-pad it with zeros. Return null unless the trimmed key is one to eight digits."""
    digits = F.trim(key)
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{KEY_DIGITS}}}\z"), F.lpad(digits, KEY_DIGITS, "0")
    )


def registration_key(document: Column) -> Column:
    """Extract the company key from a registration number. Return null unless the input is exactly 14 digits."""
    return F.when(
        document.rlike(rf"\A[0-9]{{{REGISTRATION_DIGITS}}}\z"),
        document.substr(1, KEY_DIGITS),
    )


def has_valid_check_digits(document: Column) -> Column:
    """Verify both modulo-11 check digits of a 14-digit registration number."""
    digits = [
        F.ascii(document.substr(index + 1, 1)) - ord("0")
        for index in range(REGISTRATION_DIGITS)
    ]
    return (digits[-2] == _compute_check_digit(digits[:-2])) & (
        digits[-1] == _compute_check_digit(digits[:-1])
    )


def _compute_check_digit(digits: list[Column]) -> Column:
    """Compute a modulo-11 check digit, with weights cycling from 2 to 9 starting at the rightmost digit."""
    remainder = (
        sum(digit * (2 + index % 8) for index, digit in enumerate(reversed(digits)))
        % 11
    )
    return F.when(remainder < 2, 0).otherwise(11 - remainder)
