"""Example-based tests for column functions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit

from skillsift.functions import parsing, predicates, stamps, text
from tests.builders import make_df


def assert_function_cases(spark, data_type, func, cases):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    results = [row[0] for row in input_df.select(func(col("value"))).collect()]
    assert list(zip((value for value, _ in cases), results)) == cases


def test_html_to_text(spark):
    cases = [
        ("<p>Hello</p><p>world</p>", "Hello world"),
        ("Py<b>thon</b>", "Py thon"),
        ("a &amp; b", "a &amp; b"),
        ("<script>x=1</script>ok", "x=1 ok"),
        ("1 < 2 and 3 > 2", "1 2"),
        ("a <> b", "a <> b"),
        ("a<br\n/>b", "a b"),
        ("a\nb", "a\nb"),
        ("a\n\x0bb", "a b"),
        ("a\xa0\xa0b", "a\xa0\xa0b"),
        ("\na", "\na"),
        ("<br>", ""),
        (None, None),
    ]
    assert_function_cases(spark, "STRING", text.html_to_text, cases)


def test_html_to_text_preserves_unmatched_brackets_in_linear_time(spark):
    unmatched_brackets = "1 < " * 250_000 + "2"
    assert_function_cases(
        spark,
        "STRING",
        text.html_to_text,
        [(f"<p>é🙂</p>{unmatched_brackets}", f"é🙂 {unmatched_brackets}")],
    )


def test_list_joining_and_normalization(spark):
    join_cases = [(["a", None, "", "b"], "a |  | b"), ([], ""), (None, "")]
    assert_function_cases(spark, "ARRAY<STRING>", text.join_list, join_cases)
    normalization_cases = [
        ([" SQL", "sql ", None, " ", "Ü\t"], ["sql", "ü\t"]),
        (None, []),
    ]
    assert_function_cases(spark, "ARRAY<STRING>", text.folded_set, normalization_cases)


def test_parse_salary(spark):
    valid_cases = [("5e4", 50000.0), (" -1.5 ", -1.5), ("+.5", 0.5), ("0", 0.0)]
    invalid_values = ["", "50k", "50,000", "NaN", "Infinity", "5d", "0x10", "1\n", None]
    assert_function_cases(
        spark,
        "STRING",
        parsing.parse_salary,
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_parse_posted_date_ignores_time_and_utc_offset(spark):
    valid_values = [
        "2026-03-01T23:30:00.000Z",
        "2026-03-01T23:30:00-05:00",
        "2026-03-01",
    ]
    invalid_values = ["soon", "2026-02-30", "2026-03", "2026", "14/01/2026", "", None]
    cases = [(value, date(2026, 3, 1)) for value in valid_values] + [
        (value, None) for value in invalid_values
    ]
    assert_function_cases(spark, "STRING", parsing.parse_posted_date, cases)


@pytest.mark.parametrize("parse", [parsing.parse_salary, parsing.parse_posted_date])
def test_strict_parsing_accepts_null_and_rejects_malformed_values(spark, parse):
    assert_function_cases(
        spark, "STRING", lambda value: parse(value, strict=True), [(None, None)]
    )
    with pytest.raises(PySparkException, match="Unreadable .*'soon'"):
        assert_function_cases(
            spark, "STRING", lambda value: parse(value, strict=True), [("soon", None)]
        )


def test_lookback_window_bounds_are_inclusive(spark):
    today = date(2026, 3, 31)
    expected_by_age = {-1: False, 0: True, 121: True, 122: False}
    cases = [
        (today - timedelta(age), expected) for age, expected in expected_by_age.items()
    ] + [(None, False)]
    assert_function_cases(
        spark, "DATE", lambda day: predicates.is_recent(day, lit(today), 121), cases
    )


def test_array_predicates_never_return_null(spark):
    cases = [(["NL", None], True), (["nl", None], False), ([], False), (None, False)]
    assert_function_cases(
        spark, "ARRAY<STRING>", lambda codes: predicates.in_country(codes, "NL"), cases
    )
    allowed = array(lit("NL"), lit(None))
    assert_function_cases(
        spark,
        "ARRAY<STRING>",
        lambda values: predicates.has_commitment(values, allowed),
        cases,
    )
    assert_function_cases(
        spark, "ARRAY<STRING>", predicates.has_tools, [([None], True), *cases[2:]]
    )


def test_run_timestamps_are_utc(spark):
    amsterdam_time = datetime(2026, 3, 1, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    assert stamps.run_stamp(amsterdam_time) == "20260228_233000"
    assert_function_cases(
        spark, "STRING", stamps.fetch_day, [("20260228_233000", date(2026, 2, 28))]
    )


def test_file_names_are_unique_safe_and_sort_by_chunk_number(spark):
    phrases = [
        "a b",
        "a_b",
        "A B",
        "a/b",
        "a:b",
        "../b",
        "a b~000000002",
        "é" * 300,
        "x" * 300,
    ]
    chunks_df = make_df(
        spark, "phrase STRING, no INT", [(p, n) for p in phrases for n in (0, 2, 10)]
    )
    name_col = stamps.batch_file_name(lit("20260301_080000"), col("phrase"), col("no"))
    names, chunk_numbers = zip(
        *chunks_df.select(name_col, stamps.parse_chunk_number(name_col)).collect()
    )
    assert names[0] == "20260301_080000_a_b.json"
    assert list(names[:3]) == sorted(names[:3])
    assert len({name.lower() for name in names}) == len(names)
    assert all(len(name.encode()) < 256 and not set(name) & set("/:") for name in names)
    assert chunk_numbers == (0, 2, 10) * len(phrases)
