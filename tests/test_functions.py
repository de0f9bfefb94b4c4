"""Tests for column expressions. The malformed timestamps and payloads are synthetic."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartlake.functions import json_text, quoting, sketching, times
from cartlake.schemas import PAYLOAD, make_schema, select_fields
from cartlake.session import materialize
from tests.builders import quote_csv_field, create_df, parse_naive_utc, parse_utc
from tests.compare import collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None)
quote_heavy_strings = st.lists(
    st.text(alphabet='"; \taé😀', max_size=10), min_size=40, max_size=80
)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_parses_iso_timestamps_as_utc(spark):
    expected = parse_naive_utc("2024-03-01 10:00:00")
    iso_variants = [
        "2024-03-01 10:00:00",
        " 2024-03-01T10:00:00Z\t",
        "2024-03-01T07:00:00-03:00",
        "2024-03-01T13:00:00.000+0300",
        "2024-03-01 10:00",
        "2024-03-01T11:00+01",
    ]
    extra_cases = {
        "2024-03-01": parse_naive_utc("2024-03-01"),
        "2024-03-01 10:00:00.25": expected + timedelta(seconds=0.25),
    }
    assert_function_outputs(
        spark, times.to_event_time, dict.fromkeys(iso_variants, expected) | extra_cases
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2024",
        "2024-03",
        "10:00:00",
        "01/03/2024 10:00",
        "2024-02-30",
        "2024-03-01 25:00:00",
    ]
    assert_function_outputs(
        spark,
        times.to_event_time,
        dict.fromkeys([*texts, "1709287200000", "2024-03-01 10:00:00 sharp"]),
    )


def test_strict_parsing_raises_on_invalid_timestamp_but_allows_null(spark):
    def parse_strict(text):
        return times.to_event_time(text, on_error="raise")

    assert_function_outputs(
        spark, parse_strict, {None: None, "2024-03-01": parse_naive_utc("2024-03-01")}
    )
    with pytest.raises(Exception, match="unreadable event time: 01/03/2024"):
        apply_column_function(spark, parse_strict, ["01/03/2024"])
    with pytest.raises(ValueError, match="on_error"):
        times.to_event_time(col("value"), on_error="skip")


def test_truncates_timestamps_in_utc_including_before_epoch(spark):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("2025-01-31 23:30:00"),
    ]
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 1, 31),
    ]
    assert apply_column_function(spark, times.utc_month, timestamps, "timestamp") == [
        date(1969, 12, 1),
        date(2025, 1, 1),
    ]
    assert apply_column_function(spark, times.utc_hour, timestamps, "timestamp") == [
        parse_naive_utc("1969-12-31 23"),
        parse_naive_utc("2025-01-31 23"),
    ]


def test_week_starts_on_monday(spark):
    def get_weekday_name(day):
        return times.period_name(times.calendar_part(day, "weekday"), "weekday")

    assert_function_outputs(
        spark,
        get_weekday_name,
        {date(2024, 1, 1): "Monday", date(2024, 1, 7): "Sunday", None: None},
        "date",
    )


@few_examples
@given(texts=quote_heavy_strings)
def test_clean_payload_trims_spaces_then_strips_and_unescapes_quotes(spark, texts):
    expected = [
        text.strip(" ").removeprefix('"').removesuffix('"').replace('""', '"')
        for text in texts
    ]
    assert apply_column_function(spark, quoting.clean_payload, texts) == expected


@few_examples
@given(
    objects=st.lists(
        st.dictionaries(st.text(max_size=4), st.text(max_size=6) | st.integers()),
        min_size=10,
    )
)
def test_clean_payload_reverses_csv_quoting(spark, objects):
    texts = [json.dumps(value, ensure_ascii=False) for value in objects]
    assert (
        apply_column_function(
            spark,
            quoting.clean_payload,
            [f" {quote_csv_field(text)} " for text in texts],
        )
        == texts
    )


@few_examples
@given(lines=quote_heavy_strings)
def test_splits_fields_only_on_unquoted_delimiters(spark, lines):
    def split_line(line):
        delimiter_positions = [
            index
            for index, character in enumerate(line)
            if character == ";" and line[:index].count('"') % 2 == 0
        ]
        fields = [
            line[start + 1 : end]
            for start, end in zip(
                [-1, *delimiter_positions],
                [*delimiter_positions, len(line)],
                strict=True,
            )
        ]
        return [
            field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
            for field in fields
        ]

    expected = [split_line(line) for line in lines]
    assert (
        apply_column_function(
            spark, lambda line: quoting.split_fields(line, ";"), lines
        )
        == expected
    )
    assert apply_column_function(
        spark, lambda line: quoting.field_count(line, ";"), lines
    ) == [len(fields) for fields in expected]


def test_field_count_handles_very_long_line(spark):
    line = "a;" + '"x;y"z' * 200_000 + ";b"
    assert apply_column_function(
        spark, lambda text: quoting.field_count(text, ";"), [line]
    ) == [3]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    def parse(text):
        return json_text.parse_payload(
            text, select_fields(PAYLOAD, "device", "age", "monthly_income_k")
        )

    def make_expected(device=None, age=None, income=None):
        return {
            "device": device,
            "age": age,
            "monthly_income_k": income and Decimal(income),
        }

    assert_function_outputs(
        spark,
        parse,
        {
            '{"age": "3", "device": "a"}': make_expected("a"),
            '{"age": 3.0, "device": ""}': make_expected(""),
            '{"age": 3000000000, "device": [1]}': make_expected("[1]"),
            '{"age": {"age": 1}, "monthly_income_k": "2.5"}': make_expected(
                income="2.50"
            ),
            '{"Age": 1, "monthly_income_k": 1.005}': make_expected(income="1.01"),
            '{"monthly_income_k": false, "age": -4}': make_expected(age=-4),
            '\t{"device": "\\u00e9"} ': make_expected("é"),
            "{}": make_expected(),
        },
    )


def test_is_object_accepts_only_a_single_well_formed_json_object(spark):
    non_objects = [None, "", "null", "1", '"a"', "[]", "[{}]"]
    malformed = [
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        "{}]",
    ]
    assert_function_outputs(
        spark,
        json_text.is_object,
        dict.fromkeys(non_objects + malformed, False)
        | {"{}": True, '{"unread": 5}': True},
    )


def test_object_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(1)
    tokens = [*'{}[],:" ', '"x":', "1", "null", "],[", '{"_end_of_text":0}']
    texts = ['{"age":1}],"x":[1', '{"age":1}],"closed":true} junk']
    texts += ['{"age":1},{"_end_of_text":0}]', '{"_end_of_text":""}']
    for _ in range(4000):
        text = list('{"age":1,"os":{"a":[2,"]"]}}')
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            text[index : index + rng.randint(0, 2)] = rng.choices(
                tokens, k=rng.randint(0, 2)
            )
        texts.append("".join(text))

    def is_valid_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    text = col("text")
    validity_cols = json_text.is_object(text), json_text.parse_payload(text).isNotNull()
    for text, *actual in collect_rows(
        create_df(spark, zip(texts), "text string").select(text, *validity_cols)
    ):
        assert actual == [is_valid_json_object(text)] * 2, text


def test_flat_schema_parses_without_envelope_and_matches_nested_schema(spark):
    rng = random.Random(2)
    tokens = [*'{}[],:" \\é', '"age":', "1.5", "null", '"_passed_over":"x",']
    texts = [
        None,
        "",
        "{}",
        "{} ",
        "{}}",
        "{} x}",
        '{"os":"}"}',
        '{"os":"a}',
        '[{"age":1}',
        "null}",
        '{"age":[1}',
    ]
    for _ in range(4000):
        text = list('{"age":1,"os":"a","other":2,"monthly_income_k":"2.5"}')
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(text))
            text[index : index + rng.randint(0, 2)] = rng.choices(
                tokens, k=rng.randint(0, 2)
            )
        texts.append("".join(text))
    df = materialize(create_df(spark, zip(texts), "text string"))
    text = col("text")
    nested_schema = StructType([*PAYLOAD, *make_schema(inner=PAYLOAD)])
    flat_df = df.select(text, json_text.parse_object(text, PAYLOAD).alias("parsed"))
    assert collect_rows(flat_df) == collect_rows(
        df.select(text, json_text.parse_object(text, nested_schema).dropFields("inner"))
    )
    assert (
        "from_json(StructField(product_id"
        in flat_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quantile_sketch_rejects_unachievable_rank_error(spark):
    with pytest.raises(ValueError, match="rank error"):
        sketching.quantile_sketch(col("x"), 1e-6)


def test_object_keys_are_top_level_and_unescaped(spark):
    assert_function_outputs(
        spark,
        json_text.object_keys,
        {'{"a": null, "\\u0041": {"b": 1}}': ["a", "A"], '{"a": 1} x': None},
    )
