"""Edge-case tests for column expressions. All email addresses and malformed cells are synthetic."""

import csv
import io
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from rollbook.functions import cells, clock, logs, text
from rollbook.functions import csv as csv_text
from rollbook.policy import Policy
from rollbook.sources.feed import header_to_column_name

CASES = {
    text.mailbox_name: {
        "a@b@c": "a",
        "@a@b": "@a",
        "@a": "",
        "abc": "",
        "": "",
        "𠮷\n@x": "𠮷\n",
    },
    text.mail_domain: {"a@b@ X.Éd\t": "x.Éd", "nomail": "", "a@": ""},
    text.file_tag: {
        "f_1202.csv": "1202",
        "a_b_c.d.csv": "b_c.d",
        "f_.csv": "",
        "a.b_c": "",
    },
    text.base_name: {"my_dir/f_1.csv": "f_1.csv", "f.csv": "f.csv"},
    cells.iso_date: {
        "2025-12-02": date(2025, 12, 2),
        "2025-1-2": date(2025, 1, 2),
        **dict.fromkeys(
            ["", "soon", "2025", "2025-02-30", "12/02/2025", " 2025-1-2", None]
        ),
    },
    cells.is_integer: {
        "2027": True,
        "-1": True,
        "9" * 40: True,
        "2027.0": False,
        "7\n": False,
    },
    cells.is_blank: {None: True, " \t": True, "\xa0": False},
    cells.whole_number: {
        " 007\t": 7,
        "+7.00": 7,
        "7.5": None,
        "7.": None,
        str(2**63): None,
    },
    cells.is_at_most_zero: {
        "0": True,
        "-2": True,
        "0." + "0" * 400 + "1": False,
        "No": False,
    },
    cells.is_above_one: {
        "1": False,
        "01.0": False,
        "1." + "0" * 40 + "1": True,
        " 10": True,
    },
    logs.logged_codes: {"A_B(x_Y, OK); _C_D E_": ["A_B", "E_"], "": []},
}


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(df.select("value", expression(col("value"))).collect())


@pytest.mark.parametrize(
    "expression", CASES, ids=lambda expression: expression.__name__
)
def test_expression_edge_cases(spark, expression):
    assert evaluate(spark, expression, CASES[expression]) == CASES[expression]


def test_text_normalization(spark):
    expected = {
        "\tAB c\x0b": "ab c",
        "E\N{COMBINING ACUTE ACCENT}": "\xe9",
        "ΟΣ": "ος",
        None: None,
    }
    df = spark.createDataFrame(pa.table({"value": list(expected)}))
    assert dict(text.with_normalized_text(df, {"loose": "value"}).collect()) == expected


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("date", {"45993": None, "2025": None, "2025-12-2": date(2025, 12, 2)}),
        (
            "timestamp_ntz",
            {"45993": None, "2025-12-2 9:05": datetime(2025, 12, 2, 9, 5)},
        ),
        ("bigint", {"7.0": 7, " 007": 7, "7.5": None, "": None}),
    ],
)
def test_cells_are_cast_using_import_rules(spark, kind, values):
    assert evaluate(spark, lambda cell: cells.typed(cell, kind), values) == values


def test_detects_alumni_addresses(spark):
    matching = ["a.b.wg19@u.test", "a.b.wG19@biz.u.test", "a.b.wg19@notu.test"]
    non_matching = [
        "a.b.Wg19@u.test",
        "a.b-c.wg19@u.test",
        "a.b.wg19@x.y.u.test",
        "a.b.wg19@u-test",
    ]
    policy = Policy(alumni_domain="u.test")
    actual = evaluate(
        spark,
        lambda email: text.is_alumni_address(email, policy),
        matching + non_matching,
    )
    assert actual == dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)


def test_templates_expand_known_placeholders_once(spark):
    rendered = text.render("value{value} {other} $1", ["value"])
    actual = evaluate(spark, lambda _: rendered, ["{value}"])
    assert actual == {"{value}": "value{value} {other} $1"}


def test_clock_functions_ignore_dst_gap(spark):
    def build_hour_and_seconds(value):
        timestamp = value.cast("timestamp_ntz")
        midnight = lit("2025-03-09").cast("timestamp_ntz")
        return struct(
            clock.hour_start(timestamp), clock.elapsed_seconds(midnight, timestamp)
        )

    (actual,) = evaluate(
        spark, build_hour_and_seconds, ["2025-03-09 02:30:00.9"]
    ).values()
    assert tuple(actual) == (datetime(2025, 3, 9, 2), 9000)


def parse(text_column):
    return transform(csv_text.records(text_column), csv_text.fields)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\r\n \\𠮷', max_size=6), min_size=1, max_size=4),
        max_size=20,
    )
)
def test_csv_round_trip_preserves_records(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert list(evaluate(spark, parse, [buffer.getvalue()]).values()) == [records]


def test_parses_csv_with_unbalanced_quotes_and_large_fields(spark):
    large_field = 'x"\n' * 200_000
    expected = {
        'O"Neil,b\nc,"open\nd': [['O"Neil', "b"], ["c", '"open'], ["d"]],
        '"' + large_field.replace('"', '""') + '",b': [[large_field, "b"]],
    }
    assert evaluate(spark, parse, expected) == expected


def test_distinct_headers_map_to_distinct_column_names():
    headers = [
        "CAMPUS",
        "Campus",
        "CAMPUS ",
        "NUMBER",
        "ROW ID",
        "label",
        "",
        "?",
        "A B",
        "A_B",
    ]
    columns = [header_to_column_name(header) for header in headers]
    assert len(set(columns)) == len(headers)
    assert columns[0] == "campus"
    assert not {"number", "row_id", "label"} & set(columns)


@pytest.mark.parametrize(
    "setting", [{"profile": "new"}, {"identity": ()}, {"wording": {"X": ""}}]
)
def test_policy_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Policy(**setting)
