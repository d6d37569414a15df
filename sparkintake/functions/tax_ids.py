"""Validation of Brazilian tax ids: CPF for individuals and CNPJ for companies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkintake.functions.text import map_lookup

# Tax id length by person type, and the punctuation excluded from that length.
LENGTHS = {"PF": 11, "PJ": 14}
PUNCTUATION = "./-"

# Checksum weights for the digits preceding a check digit, from right to left.
WEIGHTS = {
    "PF": [2, 3, 4, 5, 6, 7, 8, 9, 10, 11],
    "PJ": [2, 3, 4, 5, 6, 7, 8, 9, 2, 3, 4, 5, 6],
}


def strip_tax_id_punctuation(cell: Column) -> Column:
    for char in PUNCTUATION:
        cell = F.replace(cell, F.lit(char))
    return cell


def matches_person_type(cell: Column, person_type: Column) -> Column:
    """Check that a tax id has the expected length for its person type. A null type allows either length."""
    inferred_type = map_lookup(
        {length: code for code, length in LENGTHS.items()},
        F.length(strip_tax_id_punctuation(cell)),
    )
    return F.when(person_type.isNull(), inferred_type.isNotNull()).otherwise(
        inferred_type.eqNullSafe(person_type)
    )


def has_valid_check_digits(digits: Column) -> Column:
    """Validate the last two digits of an 11- or 14-digit id, each a modulo-11 checksum of all preceding digits."""

    def validate_checksums(weights: list[int]) -> Column:
        place_weights = F.lit(
            [[10**place, weight] for place, weight in enumerate(weights, 1)]
        )

        def has_valid_last_digit(number: Column) -> Column:
            weighted_sum = F.aggregate(
                place_weights,
                F.lit(0).cast("bigint"),
                lambda acc, pair: acc + F.floor(number / pair[0]) % 10 * pair[1],
            )
            return number % 10 == weighted_sum * 10 % 11 % 10

        numeric_id = digits.try_cast("bigint")
        return F.forall(
            F.array(numeric_id, F.floor(numeric_id / 10)), has_valid_last_digit
        )

    return F.when(
        F.length(digits) == LENGTHS["PJ"], validate_checksums(WEIGHTS["PJ"])
    ).otherwise(validate_checksums(WEIGHTS["PF"]))
