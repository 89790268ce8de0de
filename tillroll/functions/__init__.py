"""Column expressions: invoice-time parsing, money, recency and churn labels.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark SQL
functions, so it runs inside whole-stage code generation with no Python UDF.
"""

from tillroll.functions.money import (
    currency_text,
    exact_line_amount,
    line_amount,
    money_sum,
    money_value,
    round_half_even,
)
from tillroll.functions.labels import churn_label, exact_label_is
from tillroll.functions.timeparse import (
    INVOICE_TIME_FORMATS,
    invalid_time_text,
    ntz_literal,
    parse_invoice_time,
    require_valid_time,
    whole_days_between,
)

__all__ = [
    "INVOICE_TIME_FORMATS",
    "churn_label",
    "currency_text",
    "exact_label_is",
    "exact_line_amount",
    "invalid_time_text",
    "line_amount",
    "money_sum",
    "money_value",
    "ntz_literal",
    "parse_invoice_time",
    "require_valid_time",
    "round_half_even",
    "whole_days_between",
]
