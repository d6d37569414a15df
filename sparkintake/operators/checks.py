"""Cell-level validation checks, and the config that registers them by rule name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.functions import tax_ids, values
from sparkintake.operators.slots import SlotAccess


@dataclass(frozen=True, eq=False)
class Cell:
    """The input to a check: a non-blank ``value``, its rule's ``parameter``, and access to the rest of the row."""

    value: Column
    rule: Column
    rulebook: Rulebook
    slots: SlotAccess
    neighbours_read: set[int]

    @property
    def parameter(self) -> Column:
        return self.rule["parameter"]

    def neighbour(self, slot: int) -> Column:
        """Return another cell of the same row, or null if the file does not provide that slot."""
        self.neighbours_read.add(slot)
        return self.slots.cell(F.lit(slot))


# A check returns an error code, or null if the cell is valid.
Check = Callable[[Cell], Column]


@dataclass(frozen=True)
class Rulebook:
    """The checks available to a run, and their thresholds.

    A date is valid if it is after ``date_floor`` and less than a month after ``run_day``.
    """

    run_day: date
    date_floor: date = date(2022, 1, 1)
    person_type_slot: int = 29
    custom_checks: tuple[tuple[str, Check], ...] = ()

    def __post_init__(self):
        if self.date_floor > self.run_day:
            raise ValueError(
                f"the date floor {self.date_floor} lies after the run day {self.run_day}"
            )

    @property
    def checks(self) -> dict[str, Check]:
        return {**BUILT_IN_CHECKS, **dict(self.custom_checks)}

    def register(self, rule_name: str, check: Check) -> Rulebook:
        """Return a copy of this config with ``check`` registered under ``rule_name``."""
        if rule_name in self.checks or rule_name in words.SETTINGS:
            raise ValueError(f"the rule name {rule_name!r} is taken")
        return replace(self, custom_checks=(*self.custom_checks, (rule_name, check)))


def _accept_any_value(cell: Cell) -> Column:
    return F.lit(None).cast("string")


def _date_error_code(parsed_date: Column, config: Rulebook) -> Column:
    start_inclusive = F.unix_date(F.date_add(F.lit(config.date_floor), 1))
    end_exclusive = F.unix_date(F.add_months(F.lit(config.run_day), 1))
    # A single bucket lookup parses the cell once; chained comparisons would reparse it for each branch.
    bucket = F.width_bucket(
        F.unix_date(parsed_date), start_inclusive, end_exclusive, 1
    ).cast("int")
    return F.get(
        F.lit(["DATE_TOO_OLD", None, "DATE_IN_FUTURE", "DATE_FORMAT"]),
        F.coalesce(bucket, F.lit(3)),
    )


def _check_type(cell: Cell) -> Column:
    value = cell.value
    data_type = cell.parameter
    max_length = cell.rule["max_length"]
    return (
        F.when(
            max_length.isNotNull(),
            F.when(F.length(value) > max_length, "TEXT_TOO_LONG"),
        )
        .when(
            data_type == words.DECIMAL_TYPE,
            F.when(values.decimal_value(value).isNull(), "NOT_DECIMAL"),
        )
        .when(
            data_type == words.INTEGER_TYPE,
            F.when(values.integer_value(value).isNull(), "NOT_INTEGER"),
        )
        .when(
            data_type == words.DATE_TYPE,
            _date_error_code(values.date_value(value), cell.rulebook),
        )
        .when(
            data_type == words.TIMESTAMP_TYPE,
            _date_error_code(values.timestamp_day(value), cell.rulebook),
        )
    )


def _check_domain(cell: Cell) -> Column:
    allowed = cell.rule["allowed"]
    return F.when(
        allowed.isNotNull() & F.try_element_at(allowed, cell.value).isNull(),
        "NOT_IN_DOMAIN",
    )


def _check_tax_id(cell: Cell) -> Column:
    return F.when(
        ~tax_ids.matches_person_type(
            cell.value, cell.neighbour(cell.rulebook.person_type_slot)
        ),
        "BAD_TAX_ID",
    )


BUILT_IN_CHECKS: dict[str, Check] = {
    words.TYPE_RULE: _check_type,
    words.DOMAIN_RULE: _check_domain,
    words.TAX_ID_RULE: _check_tax_id,
    words.REQUIRED_RULE: _accept_any_value,
}


def tax_id_digits(cell: Cell) -> Column:
    """Validate the digits and checksum of a tax id that has a valid length. Opt in via ``Rulebook.register``."""
    digits = tax_ids.strip_tax_id_punctuation(cell.value)
    error_code = (
        F.when(digits.rlike("[^0-9]"), "NOT_DIGITS")
        .when(digits.rlike(r"^([0-9])\1*\z"), "SAME_DIGITS")
        .when(~tax_ids.has_valid_check_digits(digits), "BAD_CHECK_DIGIT")
    )
    return F.when(F.length(digits).isin(*tax_ids.LENGTHS.values()), error_code)
