"""Fuzz the parsers against pure-Python references using randomly corrupted synthetic values."""

import random
import re

import pytest
from pyspark.sql.functions import map_entries, map_from_entries, sort_array

from hemline.functions import details, parsing
from tests import plain_python
from tests.compare import records
from tests.handmade import EDGE_CASE_VALUES


def generate_corrupted_values(
    column: str, alphabet: str, count: int = 8_000
) -> list[str]:
    rng = random.Random(14)
    values = set()
    for _ in range(count):
        cell = rng.choice(EDGE_CASE_VALUES[column])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(cell))
            cell = (
                cell[:pos]
                + rng.choice(["", *alphabet])
                + cell[pos + rng.randint(0, 1) :]
            )
        values.add(cell)
    return sorted(values)


def percent(text):
    match = re.search(r"([0-9]+(\.[0-9]+)?)\s*%", text)
    return match and float(match[1])


def first_entries(text):
    objects = plain_python.parse_detail_objects(text)
    return sorted(objects[0].items()) if objects else None


def merged_entries(text):
    if plain_python.parse_detail_objects(text) is not None:
        return sorted(plain_python.merged_details(text).items())


def sorted_first_details(cell):
    return map_from_entries(sort_array(map_entries(details.parse_first_details(cell))))


def sorted_merged_details(cell):
    return map_from_entries(sort_array(details.parse_merged_details(cell)))


# (Spark parser, reference implementation, column to corrupt, characters to inject)
PARSER_CASES = [
    (parsing.lenient_number, plain_python.number, "selling_price", "0159.,-e dfx"),
    (parsing.percent, percent, "discount", "059.,% \t\xa0"),
    (parsing.crawl_time, plain_python.instant, "crawled_at", "123469/:, +-Z"),
    (sorted_first_details, first_entries, "product_details", '{}[]",: x\n'),
    (sorted_merged_details, merged_entries, "product_details", '{}[]",: x\n'),
]


@pytest.mark.parametrize(
    ("parser", "plain", "column", "alphabet"),
    PARSER_CASES,
    ids=[case[0].__name__ for case in PARSER_CASES],
)
def test_parser_matches_reference_on_corrupted_values(
    spark, parser, plain, column, alphabet
):
    input_df = spark.createDataFrame(
        [(cell,) for cell in generate_corrupted_values(column, alphabet)], "cell string"
    )
    results = records(input_df.select("cell", parser("cell").alias("result")))
    assert [row for row in results if row["result"] != plain(row["cell"])] == []
