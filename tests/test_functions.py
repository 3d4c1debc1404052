"""Hand-written test cases for the column functions. The malformed markup and IDs are synthetic."""

import base64
import time
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drainfeed.functions import assets, identifiers, markup, text, times
from tests.support import hex_uuid, uuid

BASE64_UUID = base64.b64encode(bytes.fromhex(hex_uuid(7))).decode()

CASES = {
    markup.clean_decode_first: {
        "<script>a</script>b": "b",
        "<!doctype html><HEAD>\n<title>t</title></head>a<br>b": "ab",
        "&lt;p&gt;12&quot; &amp;lt; 13&#39;": "12\" &lt; 13'",
        "<style>never closed <b>x": "never closed x",
        "<> <b> 1 < 2": "<> 1 < 2",
        "<p>&nbsp;</p>": None,
        None: None,
    },
    markup.clean_thoroughly: {"&amp;lt;b&amp;gt;x": "x", "&amp;amp;lt;b": "&lt;b"},
    markup.clean_tags_first: {
        "<script>a</script>b": "a b",
        "&amp;lt;b&amp;gt;x": "x",
        "a\v\f<p\n>b <c": "a b <c",
    },
    markup.clean_escaped: {
        "&lt;p&gt;a&lt;strong&gt;<b>&amp;": "a&lt;strong&gt;<b>&",
        "&lt;SCRIPT&gt;a\n&lt;/script&gt;b&lt;script&gt;c": "b&lt;script&gt;c",
    },
    identifiers.canonical_uuid: {
        hex_uuid(7): uuid(7),
        uuid(7): uuid(7),
        f" {uuid(7)}": f" {hex_uuid(7)}".lower(),
        "--": None,
    },
    identifiers.match_key: {f" {uuid(7)} ": hex_uuid(7), " - ": None, "a\t": "A\t"},
    identifiers.uuid_bytes: {
        uuid(7): bytes.fromhex(hex_uuid(7)),
        f"{hex_uuid(7)}\n": None,
        "g" * 32: None,
    },
    identifiers.decode_staged_uuid: {
        **dict.fromkeys(
            [hex_uuid(7), f"\t{uuid(7).upper()} ", BASE64_UUID, BASE64_UUID[:22]],
            uuid(7),
        ),
        **{
            "abc=": "abc=",
            "ab=": None,
            "abcde": None,
            " ": None,
            "A" * 100_000: "A" * 100_000,
        },
    },
    assets.pipe_reference: {
        "PIP77": "77",
        "cbl9": "9",
        "PIPPIP1": "PIP1",
        "PIP": None,
        "Z1": "Z1",
    },
    assets.lateral_reference: {
        "AB-12-3": "AB-12",
        "-12": "-12",
        "--1": "-",
        "A12": "A12",
        "A-": "A",
    },
    assets.before_last_hyphen: {"AB-12-3": "AB-12", "-12": None},
    text.normalize_space: {" a\t\r\n b\tc\fd ": "a b c\fd", None: ""},
    text.base64_text: {"é" * 100: base64.b64encode(("é" * 100).encode()).decode()},
    text.plain_decimal: {
        200.0: "200",
        0.5: "0.5",
        -0.0: "0",
        1.25e-7: "0.000000125",
        -1.5e10: "-15000000000",
    },
    times.iso_offset_date_time: {
        "2024-01-02": "2024-01-02T00:00:00Z",
        "2024-01-02 03:04": "2024-01-02T03:04:00Z",
        "2024-01-02t03:04:10.500+02:00": "2024-01-02T03:04:10.5+02:00",
        "2024-01-02T03:04:10.000-00:00": "2024-01-02T03:04:10Z",
        **dict.fromkeys(
            [
                "2024",
                "2024-02-30",
                "2024-01-02 03:04Z",
                "2024-01-02T03:04+18:01",
                "",
                None,
            ]
        ),
    },
}


def apply(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply(spark, function, CASES[function]) == list(CASES[function].values())


def test_unclosed_markup_is_cleaned_in_linear_time_without_losing_text(spark):
    texts = ["<" * 1_000_000, "<head" * 200_000, "<style>x" * 200_000]
    start_time = time.monotonic()
    assert apply(spark, markup.clean_decode_first, texts) == [*texts[:2], "x" * 200_000]
    assert time.monotonic() - start_time < 60


def test_gmt_to_local_handles_daylight_saving(spark):
    gmt_times = [
        "2025-03-09 08:59",
        "2025-03-09 09:00",
        "2025-11-02 07:30",
        "2025-11-02 08:30",
        None,
    ]
    local_times = apply(
        spark,
        lambda value: times.gmt_to_local(value.cast("timestamp_ntz"), "America/Denver"),
        gmt_times,
    )
    assert local_times == [
        datetime(2025, 3, 9, 1, 59),
        datetime(2025, 3, 9, 3),
        *[datetime(2025, 11, 2, 1, 30)] * 2,
        None,
    ]


def test_floor_div_rounds_negative_values_down(spark):
    assert apply(
        spark, lambda value: times.floor_div(value, 1000), [1999, -1, -1000, -1001]
    ) == [1, -1, -1, -2]
