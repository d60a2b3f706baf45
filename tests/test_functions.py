"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.contracts import column
from ledgerline.functions.bins import age_group, price_tier, sentiment
from ledgerline.functions.dates import parse_iso_date
from ledgerline.functions.hashing import draw_int, uniform_draw
from ledgerline.functions.masking import mask_email, mask_name, mask_phone, masker_for
from ledgerline.functions.numeric import exact_mean, exact_sum, r2
from ledgerline.operators.conform import coerce
from pyspark.sql import types as T


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_r2_rounds_half_to_even_on_the_binary_value(spark):
    df = one_col(spark, [0.125, 2.675, 1.015, 2.665, None], "double")
    got = [r[0] for r in df.select(r2(F.col("v"))).collect()]
    assert got == [0.12, 2.68, 1.01, 2.66, None]


def test_exact_sum_does_not_depend_on_order(spark):
    values = [0.1] * 10 + [0.2] * 10 + [None]
    a = one_col(spark, values, "double").repartition(3)
    b = one_col(spark, list(reversed(values)), "double").repartition(5)
    sa = a.agg(exact_sum(F.col("v")), exact_mean(F.col("v"))).first()
    sb = b.agg(exact_sum(F.col("v")), exact_mean(F.col("v"))).first()
    assert sa == sb
    assert sa[0] == 3.0
    assert sa[1] == pytest.approx(0.15)


def test_mask_name(spark):
    df = one_col(spark, ["Ada King", "Ada  King", " Ada King ", "", "Émile Zola", None], "string")
    got = [r[0] for r in df.select(mask_name(F.col("v"))).collect()]
    assert got == ["A*** K***", "A*** K***", "A*** K***", "", "É*** Z***", None]


def test_mask_email_hashes_the_local_part_only(spark):
    values = ["ada.king@example.com", "a@b@c", "noat", "Ada.King@Example.com", None]
    got = [r[0] for r in one_col(spark, values, "string").select(mask_email(F.col("v"))).collect()]
    assert got[:3] == ["cb0adf9cff0e@example.com", "ca978112ca1b@b@c", "2b2904c559e3@"]
    want = hashlib.sha256(b"Ada.King").hexdigest()[:12] + "@Example.com"
    assert got[3] == want
    assert got[4] is None


def test_mask_phone(spark):
    values = ["+91 70000 00001", "7000000001", "", "  ", None]
    got = [r[0] for r in one_col(spark, values, "string").select(mask_phone(F.col("v"))).collect()]
    assert got == ["+91 XXXXX XXXXX", "XXXXX", "", "", None]


def test_unknown_pii_type_is_an_error():
    with pytest.raises(ValueError):
        masker_for("ssn")


def test_bins_are_right_closed_and_null_outside(spark):
    amounts = one_col(spark, [0.0, 500.0, 500.01, 2000.0, 10000.0, 10000.01, -5.0, None], "double")
    got = [r[0] for r in amounts.select(price_tier(F.col("v"))).collect()]
    assert got == [None, "Budget", "Mid-Range", "Mid-Range", "Premium", "Luxury", None, None]
    ages = one_col(spark, [17, 25, 26, 65, 66, 0, None], "bigint")
    got = [r[0] for r in ages.select(age_group(F.col("v"))).collect()]
    assert got == ["18-25", "18-25", "26-35", "46-65", None, None, None]
    scores = one_col(spark, [0, 1, 2, 3, 4, 5, 6, None], "bigint")
    got = [r[0] for r in scores.select(sentiment(F.col("v"))).collect()]
    assert got == [None, "Negative", "Negative", "Neutral", "Positive", "Positive", None, None]


def test_draw_matches_published_example(spark):
    df = one_col(spark, ["7"], "string")
    row = df.select(draw_int(F.col("v"), "x", 42), uniform_draw(F.col("v"), "x", 42)).first()
    assert row[0] == 1644105554
    assert row[1] == 1644105554 / 2**32


def test_strict_dates(spark):
    values = ["2024-02-28", "2024-02-28 13:45:00", "2024-02-30", "28/02/2024", "2024", "N/A",
              "2024-02-28 25:00:00", " 2024-02-28", None]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_iso_date(F.col("v"))).collect()]
    d = dt.date(2024, 2, 28)
    assert got == [d, d, None, None, None, None, None, None, None]


def test_coerce_integers_booleans(spark):
    ints = one_col(spark, ["46", "46.0", "1.5", "x", None], "string")
    target = column("v", "integer").dataType
    got = [r[0] for r in ints.select(coerce(F.col("v"), T.StringType(), target)).collect()]
    assert got == [46, 46, None, None, None]
    doubles = one_col(spark, [46.0, 1.5, float("nan"), None], "double")
    got = [r[0] for r in doubles.select(coerce(F.col("v"), T.DoubleType(), target)).collect()]
    assert got == [46, None, None, None]
    bools = one_col(spark, ["True", " false ", "1", "0", "yes", "no", None], "string")
    target = column("v", "boolean").dataType
    got = [r[0] for r in bools.select(coerce(F.col("v"), T.StringType(), target)).collect()]
    assert got == [True, False, True, False, None, None, None]
