"""Test column expressions on hand-picked values. The malformed strings are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, lit, transform, when

from shelfscore.functions import csv_text, nested, numbers, sketches, text
from shelfscore.functions.income import income_bracket
from shelfscore.session import create_local_frame
from tests.support import NAN


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, data_type, cases):
        df = create_local_frame(
            spark, [[value] for value, _ in cases], f"x {data_type}"
        )
        results = [row[0] for row in df.select(column_fn(col("x"))).collect()]
        assert list(zip([value for value, _ in cases], results)) == cases

    return assert_cases


def test_vote_pair(check):
    max_bigint = 2**63 - 1
    valid_cases = [("[2, 13]", (2, 13)), ("[2,13]", (2, 13)), (" [ 07 ,  3 ] ", (7, 3))]
    malformed = [
        None,
        "",
        "n/a",
        "[4]",
        "[1, 2, 3]",
        "[-1, 2]",
        "[1.0, 2]",
        "[1, 2",
        "[1,\t2]",
    ]
    malformed += [
        "[1, 2]\n",
        "[١, 2]",
        f"[1, {max_bigint + 1}]",
        f"[{max_bigint + 1}, 1]",
    ]
    cases = [
        *valid_cases,
        (f"[0, {max_bigint}]", (0, max_bigint)),
        *[(value, None) for value in malformed],
    ]
    check(text.vote_pair, "string", cases)


def test_review_year(check):
    malformed = [
        None,
        "",
        "209",
        "n/a",
        "2009 ",
        "2009\n",
        "2009-01-02",
        "x+209",
        "٢٠٠٩",
    ]
    cases = [
        ("09 13, 2009", 2009),
        ("123456", 3456),
        *[(value, None) for value in malformed],
    ]
    check(text.review_year, "string", cases)


def test_tokenize(check):
    titles = [
        "A  b ",
        "",
        " ",
        "Tab\tand Space!",
        "CRÈME ЛЮКС 特大 🎁",
        "İSTANBUL ΟΔΟΣ",
        "É I",
    ]
    check(
        text.tokenize,
        "string",
        [(None, None), *[(t, t.lower().split(" ")) for t in titles]],
    )


def test_first_category(check):
    empty = [None, [], [None], [[]], [[None]], [["", "Art"]], [[], ["Toys"]]]
    cases = [
        ([["Books ", "Art"], ["Toys"]], "Books "),
        *[(value, None) for value in empty],
    ]
    check(nested.first_category, "array<array<string>>", cases)


def test_first_map_entry_follows_storage_order(check):
    maps = [None, [], [("z", 9), ("a", 2)], [("z", None), ("a", 2)]]
    check(
        nested.first_map_key, "map<string,int>", list(zip(maps, [None, None, "z", "z"]))
    )
    check(
        nested.first_map_value,
        "map<string,int>",
        list(zip(maps, [None, None, 9, None])),
    )


def test_related_count_distinguishes_empty_array_from_null(check):
    absent = [None, [("also_bought", ["a"])], [("also_viewed", None)]]
    present = [([("also_viewed", [])], 0), ([("also_viewed", ["a", None, "a"])], 3)]
    check(
        nested.related_count,
        "map<string,array<string>>",
        present + [(m, None) for m in absent],
    )


def test_income_brackets_include_their_upper_bound(check):
    cases = [(-5.0, "0-10k"), (1e4, "0-10k"), (10_000.01, "11k-30k"), (1e6, "301k-1M")]
    check(
        income_bracket,
        "double",
        [*cases, (1e6 + 1, "1.1M+"), (None, "1.1M+"), (NAN, "1.1M+")],
    )
    check(
        lambda x: income_bracket(x, None), "double", [*cases, (None, None), (NAN, None)]
    )


def test_round_half_even_fill_missing_and_logistic(check):
    check(
        numbers.round_half_even, "double", [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01)]
    )
    check(
        lambda x: numbers.fill_missing(x, 2.5),
        "double",
        [(0.0, 0.0), (None, 2.5), (NAN, 2.5)],
    )
    check(lambda x: numbers.fill_missing(x, 2.5), "int", [(1, 1.0), (None, 2.5)])
    check(lambda x: numbers.fill_missing(x, None), "double", [(NAN, None)])
    check(
        numbers.logistic, "double", [(0.0, 0.5), (-1e4, 0.0), (1e4, 1.0), (None, None)]
    )


def test_digitize_uses_unrounded_bin_edges(check):
    edges = numbers.bin_edges(lit(0.0), lit(1.0), 10)
    cases = [(-1.0, 0), (0.0, 1), (0.3, 3), (0.1 * 3, 4), (1.0, 11), (None, None)]
    check(lambda x: numbers.digitize(x, edges), "double", cases)


def test_strict_numeric_parsing(check):
    malformed = [
        None,
        "five",
        " 4",
        "4 ",
        "4\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
    ]
    doubles = [("4", 4.0), ("-.5", -0.5), ("+5.", 5.0), ("1E-2", 0.01)]
    check(
        csv_text.parse_double,
        "string",
        doubles + [(value, None) for value in malformed],
    )
    integers = [("+7", 7), (str(-(2**63)), -(2**63)), (str(2**63), None)]
    check(csv_text.parse_bigint, "string", [*integers, ("7.0", None), (" 7", None)])
    classes = [
        (None, "empty"),
        ("-" + "9" * 18, "integer"),
        ("9" * 19, "decimal"),
        ("1e", "other"),
    ]
    check(csv_text.value_class, "string", classes)


def test_is_valid_record_accepts_only_well_formed_lines(check):
    accepted = ["a,b,c", ",,", '"a,b","""",""', 'a\\,"b\\",c']
    rejected = [
        "",
        "a,b",
        "a,b,c,",
        'a,b,"c',
        'a,b"x,c',
        'a,"b"x,c',
        'a, "b",c',
        'a,"b\\"",c',
    ]
    cases = [(line, line in accepted) for line in accepted + rejected]
    check(lambda line: csv_text.is_valid_record(line, 3), "string", cases)


def test_csv_fields_round_trip(check):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,,""\\ \r\n\0é🎁', k=rng.randrange(5)))
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    records.append(['"' * 60_000, 'long, "text" ' * 20_000, "", "x" * 200_000])
    cases = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        cases.append((buffer.getvalue(), [field or None for field in record]))

    def parse_fields(line):
        unquoted = transform(csv_text.split_raw_fields(line), csv_text.unquote)
        return when(csv_text.is_valid_record(line, 4), unquoted)

    check(parse_fields, "string", cases)


def test_column_names_with_dots_and_backticks(spark):
    df = spark.range(1).select(lit(1).alias("1.1M+"), lit(2).alias("a`b"))
    assert df.select(numbers.named("1.1M+") + numbers.named("a`b")).first()[0] == 3


@pytest.mark.parametrize("n", [0, 40, 30_000])
def test_distinct_estimate_ignores_order_duplicates_nulls_and_partitioning(spark, n):
    def estimate(df):
        return df.agg(
            sketches.estimate_distinct_count(sketches.distinct_sketch(df.id))
        ).first()[0]

    unique_df = spark.range(n, numPartitions=1)
    duplicated_df = (
        spark.range(n - 1, -1, -1).union(unique_df).union(unique_df.select(lit(None)))
    )
    assert estimate(unique_df) == pytest.approx(n, rel=0.03)
    assert (
        estimate(unique_df)
        == estimate(duplicated_df.coalesce(1))
        == estimate(duplicated_df.repartition(5))
    )
