from datetime import date

import pytest

from rollbook.functions import forms, numbers, text


def assert_maps(spark, function, cases: dict, schema="value string"):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = spark.createDataFrame(inputs, schema)
    results = [row[0] for row in df.select(function(*df.columns)).collect()]
    assert dict(zip(cases, results)) == cases


def test_trim_removes_only_ascii_whitespace(spark):
    assert_maps(
        spark,
        text.trimmed,
        {" \t\n\r\f\va b\v ": "a b", " a": " a", " ": "", None: None},
    )


def test_capitalises_only_first_character(spark):
    cases = {
        "U/S NORTH (old)": "U/s north (old)",
        "éCOLE Ö": "École ö",
        " HINDI": " hindi",
        "🙂AB": "🙂ab",
        "": "",
    }
    assert_maps(spark, text.capitalised, cases | {None: None})


def test_title_case_treats_punctuation_as_word_boundary(spark):
    cases = {
        "U/S NORTH (old)": "U/S North (Old)",
        "2ND ward": "2nd Ward",
        "zi'ÉDA": "Zi'Éda",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_cased, cases)


def test_display_default_replaces_only_null(spark):
    assert_maps(
        spark, text.displayed, {None: "-", "": "", "Pvt. Unaided": "Pvt. unaided"}
    )


def test_percent_rounds_half_up_exactly(spark):
    cases = {
        (1, 32): 3.13,
        (23, 160): 14.38,
        (0, 7): 0.0,
        (3, 2): 150.0,
        (1, 0): None,
        (10**12, 3 * 10**12): 33.33,
    }
    assert_maps(spark, numbers.percent, cases, "part bigint, whole bigint")


def test_visit_date_parses_valid_dates_and_returns_null_otherwise(spark):
    valid_dates = {
        "1/2/49": date(2049, 2, 1),
        "1-2-50": date(1950, 2, 1),
        "\t29/02-2024 ": date(2024, 2, 29),
        "29/2/00": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    }
    invalid_dates = [
        "31/02/2011",
        "29/02/1900",
        "1/2/011",
        "1/2/0000",
        "0/1/2020",
        "12/25/2022",
        "2022-01-02",
        "1.2.22",
    ]
    assert_maps(
        spark,
        forms.visit_date,
        valid_dates | dict.fromkeys([*invalid_dates, "१/2/22", "1/2/22 x", "", None]),
    )


def test_cleaning_preserves_spaces_and_converts_only_empty_input_to_null(spark):
    assert_maps(
        spark, forms.cleaned, {"": None, "\r\n": "", "\t a \n": " a ", None: None}
    )


def test_validates_email_format(spark):
    # These addresses are synthetic test data.
    cases = {
        "a.b+c@example.org": True,
        "a@example.ORG": True,
        "a@example.org\n": False,
        "a@example.museum": False,
    }
    assert_maps(
        spark,
        lambda value: forms.matches(value, forms.EMAIL_PATTERN),
        cases | {"a@b": False, None: False},
    )


def test_validates_photo_names_by_last_extension(spark):
    cases = {
        "a.b.jpg": True,
        "x.GIF": True,
        "x.jpg.pdf": False,
        "x.tif": False,
        "jpg": False,
    }
    assert_maps(
        spark, lambda value: forms.matches(value, forms.PHOTO_NAME_PATTERN), cases
    )
