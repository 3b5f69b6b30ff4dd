"""Amount text, rounding and high-water mark expressions."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from promolake.functions import amount_from_text, format_mark, is_valid_amount, parse_mark, whole_number


# Amount texts made up for the test, malformed ones included on purpose.
@pytest.mark.parametrize(
    "text, value",
    [
        ("14.2400", D("14.24")), (" 14.24 ", D("14.24")), ("+5", D(5)), ("-0012.50", D("-12.5")),
        ("999999.9999", D("999999.9999")), ("1.23450", D("1.2345")), ("0", D(0)),
        ("1000000", None), ("1.23456", None), ("", None), ("   ", None), ("n/a", None),
        ("12,5000", None), ("#VALUE!", None), ("1.2.3", None), ("--", None), (".5", None),
        ("5.", None), ("1e3", None), ("\t5", None), (None, None),
    ],
)
def test_amount_from_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "t STRING")
    got = df.select(amount_from_text("t").alias("v"), is_valid_amount("t").alias("ok")).first()
    assert got["v"] == value
    if text is None:
        assert got["ok"] is None
    else:
        assert got["ok"] == (value is not None)


def test_whole_number_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(D("2.5"),), (D("-2.5"),), (D("2.4999"),), (None,)], "x DECIMAL(10,4)")
    assert [r[0] for r in df.select(whole_number("x")).collect()] == [D(3), D(-3), D(2), None]


def test_mark_text_round_trip_keeps_microseconds(spark):
    df = spark.createDataFrame(
        [("1998-06-30 17:45:12.250031",), ("1998-06-30 00:00:00",), ("1998-06-30 00:00:00.5",), (None,)],
        "m STRING",
    )
    out = df.select(format_mark(parse_mark("m")).alias("t")).collect()
    assert [r["t"] for r in out] == [
        "1998-06-30 17:45:12.250031", "1998-06-30 00:00:00.000000", "1998-06-30 00:00:00.500000", None,
    ]


@pytest.mark.parametrize("bad", ["1998-06-30", "30/06/1998 00:00:00", "1998-06-30 00:00:00.1234567", "yesterday"])
def test_unreadable_mark_is_an_error(spark, bad):
    df = spark.createDataFrame([(bad,)], "m STRING")
    with pytest.raises(Exception):
        df.select(parse_mark(F.col("m"))).collect()


def _expected_amount(text):
    """Brute-force statement of the amount rule with Python's decimal module."""
    import re
    from decimal import Decimal, InvalidOperation

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    if value != value.quantize(Decimal("0.0001")) or abs(value) >= Decimal(10) ** 6:
        return None
    return value


def test_amount_rule_matches_a_brute_force_statement(spark):
    import random

    rng = random.Random(7)
    alphabet = "0123456789" * 3 + "+-. ,e"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += [f"{rng.choice(['', '+', '-'])}{'0' * rng.randint(0, 3)}{rng.randint(0, 10 ** rng.randint(1, 8))}"
              f".{rng.randint(0, 10 ** rng.randint(1, 7))}{'0' * rng.randint(0, 3)}" for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r["i"]: r["v"] for r in df.select("i", amount_from_text("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected_amount(t), t


def test_impossible_mark_date_is_an_error_without_ansi(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("1998-02-30 00:00:00",)], "m STRING")
        with pytest.raises(Exception):
            df.select(parse_mark("m")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
