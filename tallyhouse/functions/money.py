"""Tax and gross calculations. All arithmetic is decimal because audits test for exact equality."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.columns import ColumnOrName, as_column

# Flat tax rate and the corresponding net-to-gross factor.
TAX_RATE = Decimal("0.10")
GROSS_FACTOR = Decimal("1.10")


@dataclass(frozen=True)
class GrossRule:
    """A net-to-gross factor with per-country overrides."""

    factor: Decimal = GROSS_FACTOR
    by_country: Mapping[str, Decimal] = field(default_factory=dict)

    def factor_for(self, country: ColumnOrName) -> Column:
        """Return the country's factor, or the default for null and unlisted countries."""
        factor = lit(self.factor)
        for country_code, override in self.by_country.items():
            factor = when(as_column(country) == country_code, lit(override)).otherwise(
                factor
            )
        return factor


# The correct rule, plus two fault-injection rules that the gross audit must detect.
FLAT_GROSS = GrossRule()
US_FAULT = GrossRule(by_country={"US": Decimal("1.15")})
GENERAL_FAULT = GrossRule(Decimal("1.12"))


def tax_amount(amount: ColumnOrName, rate: Decimal = TAX_RATE) -> Column:
    """Compute tax on a net amount, rounded to the cent with ties away from zero."""
    return F.round(as_column(amount) * lit(rate), 2).cast("decimal(12,2)")


def gross_amount(
    amount: ColumnOrName, factor: Decimal | Column = GROSS_FACTOR
) -> Column:
    """Compute gross to the nearest cent directly from the net amount, not from the rounded tax."""
    return F.round(as_column(amount) * lit(factor), 2).cast("decimal(14,2)")


def gross_by_country(
    amount: ColumnOrName, country: ColumnOrName, rule: GrossRule
) -> Column:
    """Compute gross from a net amount using the rule's factor for the country."""
    return gross_amount(amount, rule.factor_for(country))


def expected_gross(
    line_amount: ColumnOrName = "line_item_amount", tax: ColumnOrName = "tax_amount"
) -> Column:
    """Return a fact row's expected gross: line amount plus tax."""
    return as_column(line_amount) + as_column(tax)


def gross_error() -> Column:
    """Return a fact row's stored gross minus its expected gross."""
    return col("gross_amount") - expected_gross()


def is_gross_mismatch() -> Column:
    """Return true if stored and expected gross differ. Null inputs give null, treated as a pass."""
    return col("gross_amount") != expected_gross()
