"""Unit tests for the column expressions. The malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, map_from_entries

from hemline.functions import details, measures, parsing, text
from tests.compare import records
from tests.handmade import utc


def first_details_text(cell):
    return details.details_text(details.parse_first_details(cell))


def merged_details_text(cell):
    return details.details_text(map_from_entries(details.parse_merged_details(cell)))


def fully_trimmed_key(cell):
    return text.norm_key(cell, all_white_space=True)


def crawl_day(cell):
    return parsing.utc_date(parsing.crawl_time(cell))


def crawl_hour(cell):
    return parsing.utc_hour(parsing.crawl_time(cell))


def rounded(cell):
    return measures.round_to_two_decimals(col(cell).cast("double"))


EXPECTED_BY_FUNCTION = {
    parsing.lenient_number: {
        "2,999": 2999.0,
        "₹1,24,999.50": 124999.5,
        "Rs. 1,299": 0.1299,
        "1e5": 15.0,
        "-5": 5.0,
        "5.": 5.0,
        **dict.fromkeys([".", "", "1.2.3", "N/A", "１２３", None]),
    },
    parsing.strict_number: {
        "Rs. 1,299": 1299.0,
        "-5": -5.0,
        "- 5": 5.0,
        "2e3": 2.0,
        "99 - 799": 99.0,
        "1.2.3": 1.2,
        **dict.fromkeys(["N/A", "", None]),
    },
    parsing.percent: {
        "69% off": 69.0,
        "Up to 57.5 % OFF": 57.5,
        "Buy 2: 10% off, then 5% more": 10.0,
        "v1.2.3%": 2.3,
        **dict.fromkeys(["Save 200", "none", "%", None]),
    },
    parsing.flag: {
        "TRUE": True,
        "y": True,
        "1": True,
        " true ": False,
        "": False,
        None: None,
    },
    parsing.crawl_time: {
        "10/02/2021, 20:11:51": utc(2021, 2, 10, 20, 11, 51),
        "29/02/2024, 00:00:00": utc(2024, 2, 29),
        **dict.fromkeys(
            ["1/2/2021, 2:11:51", "30/02/2024, 10:00:00", "10/02/2021, 24:00:00"]
        ),
        **dict.fromkeys(
            ["10/02/2021, 20:11:60", "10/02/0000, 20:11:51", "10/02/2021, 20:11:51\n"]
        ),
        **dict.fromkeys(["nope", None]),
    },
    crawl_day: {
        "10/02/2021, 23:59:59": date(2021, 2, 10),
        "31/12/1969, 23:00:00": date(1969, 12, 31),
    },
    crawl_hour: {"10/02/2021, 23:45:00": utc(2021, 2, 10, 23), None: None},
    text.norm_key: {
        "  ÉLITE ": "élite",
        "\tAcme \xa0": "\tacme \xa0",
        " ": "",
        None: None,
    },
    fully_trimmed_key: {"\tAc me \xa0": "ac me", " \n": ""},
    text.match_key: {" Élite & Co.\u200b 2": "éliteco2", "&": ""},
    text.words: {
        "Tee, TEE for Men's 2": ["tee", "for", "men", "s", "2"],
        "!": [],
        None: [],
    },
    text.is_blank: {None: True, "": True, "  ": True, "\t": False, "a": False},
    text.strip_invisible: {
        "a\x00b\u200bc\ufeff\ufffd\td\né\x85": "abc\td\né",
        " \xa0\r\U0001f9f5": " \xa0\r\U0001f9f5",
        "\x7f": "",
        None: None,
    },
    first_details_text: {
        '[{"a":"1"},{"b":"2"}]': "a=1",
        '{"b":"2","a":"1"}': "a=1|b=2",
        "\n[{'a':'1'}]": "a=1",
        '{"a":{"x":1},"n":null,"k":3}': 'a={"x":1}|k=3|n',
        '{"a":"1","b":"0","a":"2"}': "a=2|b=0",
        '{"a b":"1","a":"2"}': "a=2|a b=1",
        '{"a":1} x': "a=1",
        "{}": "",
        **dict.fromkeys(
            ["[]", "[1,2]", '[null,{"a":"1"}]', '[{"a":"1"},3]', '{"a":"1","b":']
        ),
        **dict.fromkeys(["garbage", "", " ", None]),
    },
    merged_details_text: {
        '[{"a":"1"},{"b":"2"},{"a":"9"}]': "a=9|b=2",
        '[{"a":"1"},{"a":null},{"":"x"}]': "=x|a",
        "[]": "",
        "[1]": None,
    },
    rounded: {
        "2.675": 2.68,
        "0.125": 0.13,
        "-0.125": -0.13,
        "57.124999999999996": 57.13,
    },
}


@pytest.mark.parametrize(
    "function", EXPECTED_BY_FUNCTION, ids=lambda function: function.__name__
)
def test_column_expression_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(cell,) for cell in EXPECTED_BY_FUNCTION[function]], "cell string"
    )
    results = records(input_df.select("cell", function("cell").alias("result")))
    assert {row["cell"]: row["result"] for row in results} == EXPECTED_BY_FUNCTION[
        function
    ]


def test_discount_ratio_is_null_without_a_list_price(spark):
    prices = [(1000.0, 750.0), (100.0, 150.0), (0.0, 1.0), (None, 1.0), (1.0, None)]
    prices_df = spark.createDataFrame(
        prices, "actual_price_num double, selling_price_num double"
    )
    ratios = [row[0] for row in prices_df.select(measures.discount_ratio()).collect()]
    assert ratios == [0.25, -0.5, None, None, None]


def test_fingerprints_distinguish_rows_with_identical_concatenation(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
    ]
    df = spark.createDataFrame(rows * 2, "one string, other string")
    assert df.select(text.fingerprint(df.columns)).distinct().count() == len(rows)


def test_compact_keys_have_bounded_length_and_depend_on_full_text(spark):
    texts = ["", "a", "x" * 63, "x" * 64, "x" * 50_000, "x" * 49_999 + "y"]
    df = spark.createDataFrame([(cell,) for cell in texts], "cell string")
    keys = {row[0] for row in df.select(text.compact_key("cell")).collect()}
    assert len(keys) == len(texts) and max(map(len, keys)) == 64
