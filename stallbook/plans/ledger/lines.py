"""Predicates and amount expressions for settlement lines."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stallbook.defaults import LOAN_KEYWORDS, RETURN, SALE
from stallbook.functions.amounts import or_zero, sum_money
from stallbook.functions.text import contains_any
from stallbook.sources.inputs import read_input

# Charges withheld from a payout, and fees billed separately.
WITHHELD = ("delivery_rub", "penalty", "deduction")
FEES = ("storage_fee", "acceptance")


def read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily ledger lines that have a non-null report date."""
    return read_input(spark, data_dir, "daily_ledger").filter(
        col("date_from").isNotNull()
    )


def is_sale() -> Column:
    """Check whether a line settles a sale."""
    return col("doc_type_name") == SALE


def is_return() -> Column:
    """Check whether a line settles a return."""
    return col("doc_type_name") == RETURN


def is_loan(keywords: Iterable[str] = LOAN_KEYWORDS) -> Column:
    """Check whether a line's reason contains a loan keyword."""
    return contains_any("bonus_type_name", keywords)


def is_loan_repayment() -> Column:
    """Apply `is_loan`, skipping the keyword search for the many lines whose deduction is exactly zero."""
    return ~col("deduction").eqNullSafe(0) & is_loan()


def has_product() -> Column:
    """Check whether a line references a product. Other lines have a null or zero product ID."""
    return col("nm_id") != 0


def signed_amount(amount_col: str) -> Column:
    """Return an amount's contribution to net sales: unchanged for a sale, negated for a return, otherwise 0."""
    return (
        when(is_sale(), or_zero(amount_col))
        .when(is_return(), -or_zero(amount_col))
        .otherwise(0)
    )


def total_charges(columns: Iterable[str]) -> Column:
    """Sum a line's charge columns, treating nulls as 0."""
    first, *rest = map(or_zero, columns)
    return sum(rest, first)


def net_payout() -> Column:
    """Return a line's net contribution to the payout, treating nulls as 0."""
    return signed_amount("ppvz_for_pay") - total_charges(WITHHELD)


def payable_terms() -> dict[str, Column]:
    """Return aggregate expressions for sales proceeds, followed by each amount subtracted from them."""
    return {
        "sales_pay": sum_money("ppvz_for_pay", is_sale()),
        "returns_pay": sum_money("ppvz_for_pay", is_return()),
        **{charge: sum_money(charge) for charge in WITHHELD},
    }


def total_payable() -> Column:
    """Return an aggregate expression for sales proceeds minus returns and withheld charges.

    Unlike a sum of `net_payout`, the result is null if a column is entirely null, since the amount is then unknown.
    """
    return reduce(operator.sub, payable_terms().values())


def loan_repayments() -> Column:
    """Return an aggregate expression that sums the deductions for loan repayments."""
    return sum_money("deduction", is_loan_repayment())
