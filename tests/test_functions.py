"""Edge-case tests for the column functions. The mis-encoded prices are synthetic test data."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfstar.functions import money, numbers, text, urls
from shelfstar.functions.maps import map_from_arrays_keep_last
from tests.support.rows import create_df

# Examples from RFC 3986, section 5.4, all resolved against the same base URL.
RFC_BASE_URL = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def evaluate(spark, function, types, cases):
    """Apply a column function to each key of ``cases`` and return the results by key.

    Each key is a single argument or a tuple of arguments.
    """
    ddl = ", ".join(f"a{index} {data_type}" for index, data_type in enumerate(types))
    df = create_df(spark, ddl, [case if len(types) > 1 else (case,) for case in cases])
    results = df.select(function(*map(F.col, df.columns))).collect()
    return {case: value for case, (value,) in zip(cases, results, strict=True)}


def test_resolve_url_follows_rfc_3986(spark):
    cases = {(RFC_BASE_URL, link): target for link, target in RFC_EXAMPLES.items()} | {
        ("http://a", "g"): "http://a/g",
        ("http://a?x/y", "g"): "http://a/g",
        ("http://a/b//c#f", "é f//g"): "http://a/b//é f//g",
        ("http://a/b", "https://z/x/../y"): "https://z/y",
        ("http://a/b", "//[bad"): "http://[bad",
        ("x", "../g"): "g",
        (None, "../g"): "../g",
        ("http://a/", None): None,
    }
    assert evaluate(spark, urls.resolve_url, ["string", "string"], cases) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            urls.host_of,
            {"http://A:80/x://y": "A:80", "a://b": "b", "a/b": "a/b", "a:///": ""},
        ),
        (
            text.strip_text,
            {"\n\xa0 a b\N{IDEOGRAPHIC SPACE}\t": "a b", " ": "", None: None},
        ),
        (text.strip_mojibake, {"Â\xa0Â£5Â": "£5", "£5": "£5"}),
        (text.trigrams, {" AB\t\nc ": ["ab ", "b c"], "aaaa": ["aaa"], "ab": []}),
        (
            text.trigrams,
            {"\N{BLUE BOOK}abc": ["abc", "\N{BLUE BOOK}ab"], "\N{BLUE BOOK}a": []},
        ),
        (
            numbers.first_integer,
            {"In stock (22 of 3)": 22, "-4": 4, "none": None, "2147483648": None},
        ),
        (
            numbers.int_or_default,
            {"+7": 7, "-7": -7, "3.0": 0, "7\n": 0, "2147483648": 0, None: 0},
        ),
        (
            numbers.coerce_count,
            {" 7.9 ": 7, "-7.9": -7, "1e2": 100, "7d": 0, "3e9": 0, None: 0},
        ),
        (
            numbers.parse_decimal,
            {".5": 0.5, "5.": 5.0, ".": None, "NaN": None, "1_0": None},
        ),
    ],
)
def test_unary_string_functions(spark, function, cases):
    assert evaluate(spark, function, ["string"], cases) == cases


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    cases = {(1, 2): 1, (-1, 2): -1, (5, 2): 3, (1, 3): 0, (-2, 3): -1, (0, 9): 0}
    assert (
        evaluate(spark, numbers.rounded_quotient, ["bigint", "bigint"], cases) == cases
    )


def test_to_money_rounds_half_away_from_zero_despite_float_error(spark):
    expected_strings = {
        2.675: "2.68",
        2.6749999999: "2.68",
        2.674999: "2.67",
        -0.005: "-0.01",
    }
    cases = {amount: Decimal(digits) for amount, digits in expected_strings.items()}
    cases |= {99999999.995: None, 1e300: None, None: None}
    assert evaluate(spark, money.to_money, ["double"], cases) == cases


def test_round_binary_matches_python_round(spark):
    cents_df = spark.range(-1000, 100_000, numPartitions=1)
    pounds = (
        cents_df.select(money.round_binary(F.col("id") / 100 * 0.75))
        .toArrow()[0]
        .to_pylist()
    )
    assert pounds == [round(amount / 100 * 0.75, 2) for amount in range(-1000, 100_000)]


def test_stable_mean_is_independent_of_row_order(spark):
    rng = Random(1)
    amounts_df = create_df(
        spark, "amount double", [(rng.randrange(10**6) / 100,) for _ in range(5000)]
    )
    mean = money.stable_mean(F.col("amount"))
    assert len({amounts_df.repartition(n).agg(mean).first()[0] for n in (1, 3, 7)}) == 1


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1:b", ""),
        ("a", "b"),
        ("-1", None),
    ]
    digests_df = create_df(spark, "x string, y string", pairs * 2).select(
        text.fingerprint("x", "y")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_duplicate_map_key_keeps_last_value(spark):
    map_col = map_from_arrays_keep_last(F.lit(["a", "b", "a"]), F.lit([1, 2, 3]))
    assert spark.range(1).select(map_col).first()[0] == {"a": 3, "b": 2}
