"""Tests for number, date, CSV field and file name formatting, and for schema conformance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_text
from tallyhouse.functions.money import money_text
from tallyhouse.functions.rows import create_literal_df
from tallyhouse.functions.text import (
    csv_field,
    csv_value,
    percent_decode,
    percent_encode,
)
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.schemas import (
    AMOUNT_TYPE,
    CHARGE_TYPE,
    ERROR_LOG,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    Field,
)
from tests.support import values


def apply_to_values(spark, column_fn, inputs, data_type=STRING_TYPE):
    df = create_literal_df(
        spark, [Field("value", data_type)], [[value] for value in inputs]
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_money_text_strips_only_insignificant_zeros(spark):
    cases = {
        "100.00": "100",
        "10.50": "10.5",
        "100.05": "100.05",
        "0.50": ".5",
        "-0.50": "-.5",
        "0.01": ".01",
        "0.00": "0",
        "-10.00": "-10",
        "999999999999999999.99": "999999999999999999.99",
        None: None,
    }
    assert apply_to_values(spark, money_text, cases, AMOUNT_TYPE) == list(
        cases.values()
    )


def test_date_text_omits_time(spark):
    timestamps = ["2024-01-05 23:59:59", "2017-10-15 00:00:00", None]
    assert apply_to_values(spark, date_text, timestamps, TIMESTAMP_TYPE) == [
        "05-JAN-24",
        "15-OCT-17",
        None,
    ]


def test_csv_fields_are_quoted_only_when_required(spark):
    cases = {
        " a ": " a ",
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        "\r": '"\r"',
        None: None,
    }
    assert apply_to_values(spark, csv_field, cases) == list(cases.values())
    assert apply_to_values(spark, csv_value, cases.values()) == list(cases)


def test_percent_encoding_preserves_only_ascii_alphanumerics_and_spaces(spark):
    cases = {
        "Ab 1": "Ab 1",
        "../x": "%2E%2E%2Fx",
        "é+%_*-~": "%C3%A9%2B%25%5F%2A%2D%7E",
    }
    assert apply_to_values(spark, percent_encode, cases) == list(cases.values())
    assert apply_to_values(spark, percent_decode, [*cases.values(), "100%"]) == [
        *cases,
        "100%",
    ]


def test_money_strings_are_rounded_half_up_or_rejected(spark):
    raw_fees = ["1.005", "-1.005", "9999999999.995", "n/a", "", None]
    df = create_literal_df(
        spark, [Field("fee", STRING_TYPE)], [[fee] for fee in raw_fees]
    )
    assert [
        tuple(row)
        for row in conform_to_schema(df, [Field("fee", CHARGE_TYPE)]).collect()
    ] == [
        (Decimal("1.01"), None),
        (Decimal("-1.01"), None),
        (None, "fee"),
        (None, "fee"),
        (None, None),
        (None, None),
    ]


def test_default_fills_missing_column_but_not_null_value(spark):
    null_status_df = create_literal_df(
        spark,
        [Field("module_name", STRING_TYPE), Field("status", STRING_TYPE)],
        [["job", None]],
    )
    assert values(conform_to_schema(null_status_df, ERROR_LOG), "status") == [None]
    assert values(
        conform_to_schema(null_status_df.drop("status"), ERROR_LOG), "status"
    ) == ["A"]
