"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from specloom import DEFAULT_RULES, MatchRules
from specloom.functions import matching, numbers, parameters, text, times
from specloom.functions.csv_lines import split_fields
from specloom.functions.strict_json import parse_strict
from specloom.operators.frames import create_small_dataframe
from specloom.schema import SEARCH_HITS_TYPE
from tests.support import records


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(
            spark, list(enumerate(values)), f"place int, value {data_type}"
        )
        return [
            row["result"]
            for row in records(df.orderBy("place").select(expression.alias("result")))
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip("value"),
        {
            "\u3000\xa0 a\tb \n": "a\tb",
            "\u200ba": "\u200ba",
            "à": "à",
            "\x85": "",
            None: None,
        },
    )


def test_whitespace_matches_unicode_definition(evaluate):
    characters = [chr(code) for code in range(0x3100)]
    flags = evaluate(col("value").rlike(r"\p{IsWhite_Space}"), characters)
    assert {character for character, flag in zip(characters, flags) if flag} == set(
        text.WHITE_SPACE
    )


def test_normalize_query_terms_ignores_case_order_and_duplicates(check):
    check(
        text.normalize_query_terms("value"),
        {"B a\u3000b": "a b", " \t": "", None: None},
    )


def test_words_preserves_version_numbers(check):
    check(
        text.words("value"),
        {"Éclarne\u20114.5 (β).": ["éclarne", "4.5", "β"], None: []},
    )


def test_parse_double(check):
    valid = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "-INF": -math.inf,
        "+Infinity\t": math.inf,
    }
    invalid = [
        "1,000",
        "1d",
        "2f",
        "0x1p3",
        "NaN",
        "",
        ".",
        "1e",
        "１２",
        "\xa012",
        "1 2",
        "ınf",
        None,
    ]
    check(numbers.parse_double(col("value")), valid | dict.fromkeys(invalid))


def test_parse_long_is_exact(check):
    valid = {
        "\v12.0\f": 12,
        "+1e3": 1000,
        "1200E-2": 12,
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 50 + "7." + "0" * 50: 7,
    }
    invalid = [
        "1.5",
        "1201e-2",
        "1." + "0" * 40 + "1",
        "9223372036854775808",
        "1e19",
        "1e999999999",
        "1e-999999999",
        "inf",
    ]
    check(numbers.parse_long(col("value")), valid | dict.fromkeys(invalid))


def test_bucketing_is_exact_at_boundaries(check):
    check(
        numbers.power_of_two_floor("value"),
        {1: 1, 4095: 2048, 4096: 4096, 2**62 - 1: 2**61},
        "bigint",
    )
    check(
        numbers.floor_to_step("value", 0.5),
        {0.49: 0.0, 0.5: 0.5, -0.01: -0.5, 1e300: 1e300},
        "double",
    )


def test_split_fields(check):
    valid = {
        "a, b ,": ["a", " b ", ""],
        '"a,""b""",""': ['a,"b"', ""],
        "a\\,b": ["a\\", "b"],
    }
    check(
        split_fields(col("value")),
        valid | dict.fromkeys(['"open', 'a"b', '"a" ,b', ' "a"', '"a"""b"']),
    )


def test_split_fields_round_trips_csv_writer_output(evaluate):
    rng = Random(0)
    rows = [
        [
            "".join(rng.choices('a," \\🦉', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(300)
    ]
    rows += [['x"' * 50_000], ['"'] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert evaluate(split_fields(col("value")), buffer.getvalue().splitlines()) == rows


def test_strict_json_accepts_exactly_one_valid_object(check):
    invalid = [
        '{"n":1} x',
        '{"n":1}]',
        '{"n":1},2',
        "{'n':1}",
        '{"n":NaN}',
        '{"n":01}',
        '{"n":1,}',
        '{"s":"a\tb"}',
        '{"s":"a',
    ]
    non_objects = ['[{"n":1}]', '"{}"', "null", "", None]
    valid = {
        ' {"n": 1, "s": "a\\u00e9\\"", "x": {"n": 2}}\n': {"n": 1, "s": 'aé"'},
        '{"n": "1", "s": 1}': {"n": None, "s": None},
        '{"n": 1.0, "s": ""}': {"n": None, "s": ""},
        '{"n": 9223372036854775808, "S": "a"}': {"n": None, "s": None},
        '{"n": 1, "n": "x", "s": 1, "s": "~"}': {"n": None, "s": "~"},
    }
    check(
        parse_strict(col("value"), "struct<n:bigint,s:string>"),
        valid | dict.fromkeys(invalid + non_objects),
    )


def test_strict_json_nulls_only_elements_with_mismatched_types(check):
    array_cases = {
        '[{"n":1}, 2, "{\\"n\\":3}", null]': [{"n": 1}, None, None, None],
        "[]": [],
        '{"n":1}': None,
    }
    check(parse_strict(col("value"), "array<struct<n:bigint>>"), array_cases)
    map_entries = [{"key": "a.b/c", "value": 1}, {"key": "a.b/c", "value": None}]
    check(
        parse_strict(col("value"), "map<string,bigint>"),
        {'{"a.b/c": 1, "a.b/c": []}': map_entries},
    )


def test_closed_providers_match_full_name_and_namespaces_match_substring(check):
    check(
        matching.is_excluded("value", DEFAULT_RULES),
        {" OpenAI ": True, "Google DeepMind": False, None: False},
    )
    prefixes = {
        "Mistral Meta": ["meta-llama/"],
        "Metaflow": ["meta-llama/"],
        "Acme": [],
        None: [],
    }
    check(matching.get_namespace_prefixes("value", DEFAULT_RULES), prefixes)


def test_build_search_query(check):
    queries = {
        " LLAMA-3\n": "llama-3",
        "Llama-3.1": "Llama-3.1 Acme",
        "CodeLlama-7": "CodeLlama-7 Acme",
        None: "Acme",
    }
    check(matching.build_search_query("value", lit(" Acme"), DEFAULT_RULES), queries)


def test_empty_match_rules(check):
    rules = MatchRules(closed_providers=(), namespaces=())
    check(matching.is_excluded("value", rules), {"openai": False})
    check(matching.get_namespace_prefixes("value", rules), {"meta": []})


def test_select_best_candidate(evaluate):
    def make_hit(repo, downloads=None, likes=None, all_time_downloads=None):
        return {
            "id": repo,
            "likes": likes,
            "downloads": downloads,
            "downloadsAllTime": all_time_downloads,
        }

    hits_by_expected_id = {
        "downloads": [make_hit("a", 1, 9, 9), make_hit("downloads", 2)],
        "likes": [make_hit("a", 1, 1, 9), make_hit("likes", 1, 2)],
        "all_time": [make_hit("a", 1, 1), make_hit("all_time", 1, 1, 1)],
        "earlier": [make_hit("earlier"), make_hit("z", 0, 0, 0)],
        "stripped": [
            make_hit(" ", 9),
            make_hit(None, 9),
            None,
            make_hit("\tstripped ", 1),
        ],
        None: [],
    }
    eligible_hits = matching.filter_eligible_hits(
        col("value"), array().cast("array<string>"), lit("")
    )
    assert evaluate(
        matching.select_best_candidate(eligible_hits),
        hits_by_expected_id.values(),
        SEARCH_HITS_TYPE,
    ) == list(hits_by_expected_id)


def test_limit_parsing_is_consistent_for_parameters_and_columns(check):
    limits = {"007": 7, " +25\n": 25, "5000": 2000, "9" * 5000: 2000, "0" * 40 + "3": 3}
    limits |= dict.fromkeys(
        [None, "", "0", "-1", "abc", "2.5", "1e2", "1_0", "٣", "+-3"], 200
    )
    check(parameters.parse_limit_column("value"), limits)
    assert {
        value: parameters.parse_limit_parameter(value) for value in limits
    } == limits


def test_day_and_hour_truncation_use_utc(check):
    end_of_hour = datetime(2025, 3, 9, 0, 59, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    check(
        times.utc_day("value"),
        {end_of_hour: date(2025, 3, 9), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    hours = {
        timestamp: timestamp.replace(minute=0, second=0)
        for timestamp in (end_of_hour, before_epoch)
    }
    check(times.utc_hour("value"), hours, "timestamp")
