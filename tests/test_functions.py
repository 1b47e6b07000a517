"""Example-based and property-based tests for column expressions."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import geography, parsing, text
from starsift.functions.labels import deterministic_uniform
from tests.support import evaluate

CASES = {
    parsing.parse_id: {
        "007": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "+1": None,
        "1\n": None,
    },
    parsing.parse_rating: {"5": 5.0, "3.25": 3.25, "10": None, "4.": None, "NaN": None},
    parsing.parse_label: {"-1": -1, "1": 1, "+1": None, "0": None, "11": None},
    parsing.parse_day: {
        "2014-1-5": date(2014, 1, 5),
        "2016-02-29": date(2016, 2, 29),
        "2014-02-29": None,
        "0000-01-01": None,
        "2014": None,
        "2014-01-05T00": None,
    },
    parsing.parse_leading_day: {
        "2018-07-01 07:22:00": date(2018, 7, 1),
        "2018-07-019\nx": date(2018, 7, 1),
        "2018-7-1": None,
        " 2018-07-01": None,
    },
    parsing.parse_income: {
        " 48000 ": 48000,
        "51200.75": 51200,
        "-3.9": -3,
        "(X)": None,
        "250,000+": None,
        "1234567890": None,
        "\t1": None,
    },
    parsing.price_range: {
        "2": 2,
        " 2 ": 2,
        "+3": 3,
        "2.5": 0,
        "None": 0,
        "": 0,
        None: 0,
    },
    geography.state_code: {
        "Wake County, North Carolina": "nc",
        "X,  OHIO , USA": "oh",
        "Baldwin County, Alabama": None,
        "Ohio": None,
        None: None,
    },
    geography.county_first_word: {
        "La Paz County, Arizona": "la",
        "Cook,Illinois": "cook",
    },
    geography.county_full_name: {
        "La Paz County, Arizona": "la paz",
        " County Line COUNTY , Ohio": "county line",
        "Carson City, Nevada": "carson city",
    },
    text.clean_text: {"Don't go!\nCafé, 5*": "Dont goCaf, 5", "": "", None: None},
    text.tokenize: {" A  b\nc, d ": ["a", "bc,", "d"], " \t": [], None: []},
    text.tokenize_words: {"Good,food , OK": ["good", "food", "ok"], ",": [], None: []},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function):
    cases = CASES[function]
    assert evaluate(spark, function("value"), cases) == list(cases.values())


def test_keep_breaks_splits_words_on_newlines_and_tabs(spark):
    words = text.tokenize_words("value", lowercase=False, keep_breaks=True)
    assert evaluate(spark, words, ["Go\nnow\tor\xa0never"]) == [
        ["Go", "now", "ornever"]
    ]


def test_income_band_floors_positive_and_negative_incomes(spark):
    band = geography.income_band(F.col("value").cast("int"))
    assert evaluate(spark, band, ["59999", "60000", "-1", None]) == [
        50000,
        60000,
        -10000,
        None,
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aZ9 ,\t\n'éK"), min_size=30, max_size=30))
def test_column_and_sql_tokenizers_match_python_reference(spark, texts):
    cleaned_texts = [
        "".join(c for c in t if c.isascii() and (c.isalnum() or c in " ,"))
        for t in texts
    ]
    expected = [re.findall("[^ ]+", cleaned.lower()) for cleaned in cleaned_texts]
    assert evaluate(spark, text.tokenize("value"), texts) == expected
    assert evaluate(spark, F.expr(text.tokenize_sql("value")), texts) == expected


def test_deterministic_uniform_is_uniform_and_independent_across_seeds(spark):
    first_draw = deterministic_uniform("id", 100)
    second_draw = deterministic_uniform("id", 101)
    n_sampled, n_overlap = (
        spark.range(40_000)
        .agg(
            F.count_if(first_draw < 0.1),
            F.count_if((first_draw < 0.1) & (second_draw < 0.1)),
        )
        .first()
    )
    assert abs(n_sampled - 4000) < 300
    assert abs(n_overlap - 400) < 100
