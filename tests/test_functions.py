"""Compare column functions with plain Python equivalents. Malformed IDs and dates are synthetic."""

import re
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from simtally.functions.dates import feed_date, hour_start, show_date
from simtally.functions.ids import check_digit_verdict, clean_id, drop_last_char
from simtally.functions.measures import as_count, percent_change
from simtally.functions.text import (
    WHITE_SPACE,
    canonical_label,
    canonical_name,
    category_or_unknown,
    matches_label,
)
from simtally.operators.conform import (
    MissingColumnError,
    conform_columns,
    find_column,
    find_column_in_row,
)
from tests.support import session_conf

CHARACTERS = WHITE_SPACE + "0000899Ff'\"-_.’\u200b\0Öß８😀tlsvca"
TEXTS = st.lists(st.text(CHARACTERS, max_size=8), min_size=40, max_size=80)
batch_test_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@batch_test_settings
@given(TEXTS)
@example(["0 0'12A0", "000", "89\xa001", "89-01", "8901\n", "8901F", WHITE_SPACE])
def test_clean_id(spark, ids):
    expected = [re.sub(r"""['"\s]""", "", raw_id).lstrip("0").lower() for raw_id in ids]
    assert apply_column_function(spark, clean_id, [*ids, None]) == [*expected, None]
    assert apply_column_function(spark, clean_id, expected) == expected


def test_clean_id_accepts_numbers(spark):
    assert apply_column_function(spark, clean_id, [8901, 0], "long") == ["8901", ""]


@batch_test_settings
@given(TEXTS)
@example(
    ["Tls_v-cas", "-tls\xa0 vcas\n", "TLS.VCAS", "TLS–VCAS", "TLSVCAS2", "XTLSVCAS", ""]
)
def test_label_normalization_and_matching(spark, names):
    expected = [canonical_name(name) for name in names]
    assert apply_column_function(spark, canonical_label, [*names, None]) == [
        *expected,
        None,
    ]
    for label in ("tls vcas", names[-1]):
        actual = apply_column_function(
            spark, lambda col: matches_label(col, label), [*names, None]
        )
        assert actual == [*(name == canonical_name(label) for name in expected), False]


@batch_test_settings
@given(TEXTS)
def test_categories_are_trimmed_and_only_null_is_unknown(spark, names):
    expected = [*(name.strip() for name in names), "Unknown"]
    assert apply_column_function(spark, category_or_unknown, [*names, None]) == expected


def test_drop_last_char_counts_code_points(spark):
    assert apply_column_function(
        spark, drop_last_char, ["891", "8😀", "8", "", None]
    ) == ["89", "8", "", "", None]


def test_check_digit_verdict(spark):
    expected = {
        "8999911000000000003": "valid",
        "8999911000000000003f": "valid",
        "8999911000000000004": "invalid",
        "89999110000000000030": "invalid",
        "8999911000000000003ff": "malformed",
        "18": "malformed",
        None: "malformed",
    }
    assert apply_column_function(spark, check_digit_verdict, expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_feed_date_parses_only_supported_formats(spark, ansi):
    valid = {
        "2025-03-01": date(2025, 3, 1),
        "2025-03-09 02:30:00": date(2025, 3, 9),
        "2025-03-01 23:59:59": date(2025, 3, 1),
        "03/04/2025": date(2025, 3, 4),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "pending",
        "45717",
        "2025",
        "2025-3-1",
        "2025-02-30",
        "2/29/2025",
        "13/1/2025",
        "0/1/2025",
        "3/1/25",
        " 2025-03-01",
        "2025-03-01 ",
        "2025-03-01\n",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00",
        "2025-03-01T10:00:00",
        "01.03.2025",
        "２０２５-03-01",
        "0000-01-01",
    ]
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, feed_date, valid) == list(valid.values())
        assert apply_column_function(spark, feed_date, invalid) == [None] * len(invalid)


def test_date_and_hour_functions_ignore_session_time_zone(spark):
    assert apply_column_function(
        spark, show_date, [date(2025, 3, 9), None], "date"
    ) == ["09-03-2025", None]
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 15)
    assert apply_column_function(
        spark, hour_start, [dst_gap_time], "timestamp_ntz"
    ) == [datetime(2025, 3, 9, 2)]


def test_as_count(spark):
    assert apply_column_function(spark, as_count, ["12", "-3", "", "n/a", None]) == [
        12,
        -3,
        0,
        0,
        0,
    ]


def test_percent_change_rounds_doubles_half_to_even(spark):
    pairs = [
        (delta, prior)
        for prior in (32, 160, 4000, 999_999)
        for delta in range(-160, 160)
    ]
    pairs += [(-3869, 4000), (5, 0), (0, 0)]
    actual = apply_column_function(
        spark, lambda pair: percent_change(pair[0], pair[1]), pairs, "array<long>"
    )
    assert actual == [
        np.round(delta / prior * 100, 2) if prior else 0 for delta, prior in pairs
    ]
    assert actual[-3] == -96.72
    assert "-0.0" not in map(str, actual)


@pytest.mark.parametrize(
    "headings, expected",
    [
        (["sim no", "Icc-Id"], 1),
        (["Icc-Id", "sim no"], 0),
        (["SIM_NO", "sim\xa0no", "x"], 1),
        (["msisdn", "ICC.ID"], None),
    ],
)
def test_column_names_and_header_rows_resolve_to_same_index(spark, headings, expected):
    aliases = ("ICCID", "SIM_NO")
    assert find_column(headings, aliases) == expected
    header_rows = [dict(enumerate(headings))]
    actual = apply_column_function(
        spark,
        lambda cells: find_column_in_row(cells, aliases),
        header_rows,
        "map<int, string>",
    )
    assert actual == [expected]


def test_conform_columns_handles_ambiguous_names_and_reports_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["iccid", "ICCID", "a.b`", "Row Id"])
    conformed_df = conform_columns(
        df, {"id": ["icc id"]}, optional=["row_id", "absent"]
    )
    assert conformed_df.first().asDict() == {"id": 2, "row_id": 4}
    with pytest.raises(
        MissingColumnError, match="feed lacks the column GA_DATE or DATE"
    ):
        conform_columns(df, {"date": ["GA_DATE", "DATE"]}, table_name="feed")
