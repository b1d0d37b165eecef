"""Column expressions shared by the operators."""

from ludometrics.functions.columns import (
    MONEY,
    as_double_money,
    date_text,
    event_param_int,
    hash13,
    money,
    money_sum,
    ratio,
    session_id,
    utc_date,
)

__all__ = [
    "MONEY",
    "as_double_money",
    "date_text",
    "event_param_int",
    "hash13",
    "money",
    "money_sum",
    "ratio",
    "session_id",
    "utc_date",
]
