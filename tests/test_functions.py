"""Tests for column expressions, using hand-computed cases and pure-Python reference implementations."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from formwide.functions import names, text, values
from tests import brute_force
from tests.awkward_study import DETAIL_VALUES, TEXT_VALUES
from tests.support import evaluate


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict) -> None:
        assert (
            dict(
                zip(expected, evaluate(spark, column_fn(F.col("text")), list(expected)))
            )
            == expected
        )

    return assert_outputs


def test_vowels_are_dropped_in_one_pass(check):
    check(
        names.drop_vowels,
        {"faire": "fir", "util": "utl", "a_eau": "a_eu", "ÉtAge": "ÉtAg", "😀a": "😀"},
    )


def test_names_of_57_or_more_characters_are_shortened(check):
    phrase = "comportement_avec_partenaires_statut"
    expected = {
        "ba" * 28: "ba" * 28,
        "ba" * 28 + "b": "b" * 29,
        phrase: phrase,
        phrase + "_" * 21: "cps" + "_" * 21,
    }
    check(lambda name: names.shorten_name(name, names.NamingRules()), expected)
    rules = names.NamingRules(max_length=16, abbreviations={"symptome": "sy"})
    check(
        lambda name: names.shorten_name(name, rules),
        {"symptome": "symptome", "symptome_toux": "sy_tux"},
    )


def test_date_columns_are_detected_by_name_unless_overridden(check):
    overrides = {"last_update": False, "born": True}
    check(
        lambda name: names.is_date(name, overrides),
        {"DATE_x": True, "update": True, "daté": False, **overrides},
    )


def test_only_underscore_and_percent_are_wildcards(check):
    expected = {
        "A_B": True,
        "a%c": True,
        "": True,
        "a.b\\": True,
        "a\\_": False,
        "à": False,
        "b": False,
        None: None,
    }
    check(lambda prefix: names.matches_like_prefix(F.lit("a.b\\c"), prefix), expected)


def test_name_stem_strips_detail_suffix_then_option_code(check):
    check(
        names.name_stem,
        {
            "a__12_pr": "a",
            "a_pr__1": "a_pr",
            "a__1__2": "a__1",
            "a___1": "a_",
            "a__": "a__",
        },
    )


def test_clean_text(check):
    unchanged = ["a (note)", "12:30", "a (pr", "a (PR)", " a "]
    cleaned = {
        "Autre (Préciser) :": "Autre",
        "a;b": "a|b",
        "a:\n": r"a:\n",
        "a::": "a:",
        "a\\\t": r"a\\\t",
    }
    check(text.clean_text, cleaned | dict(zip(unchanged, unchanged)))


def test_clean_text_matches_reference_implementation(spark):
    rng = Random(1)
    fragments = ["(pr", "(Pr", "(", ")", " ", " ", ":", ";", "a", "\n", "\\"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    assert evaluate(spark, text.clean_text(F.col("text")), texts) == list(
        map(brute_force.clean, texts)
    )


def test_clean_text_handles_long_runs_of_spaces_and_unclosed_prompts(spark):
    texts = [" " * 1_000_000 + "(", "(pr " * 250_000, ": " * 500_000 + "a"]
    assert (
        evaluate(spark, text.clean_text(F.col("text")) == F.col("text"), texts)
        == [True] * 3
    )


def test_control_character_escaping_round_trips(spark):
    texts = [*TEXT_VALUES, r"\\n", "\\\n", r"\/", r"\\/"]
    assert (
        evaluate(
            spark, text.unescape_controls(text.escape_controls(F.col("text"))), texts
        )
        == texts
    )


def test_conversion_to_latin1(check):
    check(
        text.to_latin1,
        {
            "cœur": "coeur",
            "d’un…": "d'un...",
            "été": "été",
            "5 €": "5 EUR",
            "漢😀e\u0301": "??e?",
        },
    )
    check(text.count_unconvertible, {"cœur?": 0, "漢😀e\u0301": 3})


def test_normalize_text_matches_unicodedata(spark):
    texts = [*TEXT_VALUES, *DETAIL_VALUES, "ﬁ½Łİ한"]
    assert evaluate(spark, text.normalize_text(F.col("text")), texts) == [
        brute_force.fold(item or "") for item in texts
    ]


def test_date_parsing_and_formatting(check):
    invalid = dict.fromkeys(
        [
            "",
            "0000-00-00",
            "2020-02-30",
            "2020",
            "2020-3-7",
            "1582-12-31",
            "2020-03-07 10:00",
        ]
    )
    check(values.parse_date, {" 2020-02-29 ": date(2020, 2, 29), **invalid})
    check(values.date_status, {" ": "blank", "2020-02-29": "valid", "hier": "invalid"})
    check(
        lambda col: values.parse_date(col, "dd/MM/yyyy"),
        {"07/03/2020": date(2020, 3, 7), "31/02/2020": None},
    )
    check(
        lambda col: values.format_date9(values.parse_date(col)),
        {"2020-03-07": "07-MAR-20"},
    )


def test_number_parsing(check):
    max_precision_value = "123456789012345.123456789012345"
    invalid = dict.fromkeys(["1e3", "NaN", "<5", "+4", "5.", "1" * 16, "7\n", "７"])
    check(
        values.parse_number,
        {
            " -1,5 ": Decimal("-1.5"),
            "007": 7,
            max_precision_value: Decimal(max_precision_value),
            **invalid,
        },
    )
