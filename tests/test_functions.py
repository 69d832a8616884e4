"""Tests for column functions on boundary and malformed values."""

from datetime import date, datetime
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import array, col, transform

from oncostage import schemas
from oncostage.errors import InputError
from oncostage.functions import parsing, stages, tnm
from oncostage.functions.collections import descending, running_sum
from oncostage.functions.dates import resolve_start_date, resolve_end_date, wall_clock
from oncostage.functions.matches import (
    MatchContextExtractor,
    find_all,
    find_start_positions,
)
from oncostage.functions.text import WHITE_SPACE, fold_case, normalize
from tests.brute_force import stages as plain
from tests.brute_force.mentions import WHITESPACE
from tests.brute_force.notation import CATEGORIES
from tests.rows import make_df

CASES = {
    normalize: {"a\xa0\t b\r\nﬁ\xadﬂ ": "a b\n\nfifl ", "a \xad b": "a b", None: ""},
    fold_case: {"İÉ🗹Œ": "ié🗹œ"},
    stages.count_label: {
        "Stage IIA (Mx)": "Stage IIA",
        "stade\xa03": "Stage III",
        "stage AJCC IIB": "Stage IIB",
        **dict.fromkeys(
            ["AJCC stage II", "2A", "Stage IVA", "stage stage I", "null", None],
            "UNKNOWN",
        ),
    },
    parsing.text_cell: {" a ": "a", "NaT": None, "\t": None, "nullity": "nullity"},
    parsing.flag_cell: {
        "Oui": True,
        "1": True,
        "non": False,
        "N": False,
        "maybe": None,
    },
    parsing.date_cell: {
        **dict.fromkeys(
            ["20210320", "2021-03-20", "2021-03-20 23:59:59"], date(2021, 3, 20)
        ),
        **dict.fromkeys(
            ["20210231", "2021-0320", "2021-03-20 24:00:00", "00000101", "20/03/2021"]
        ),
    },
    parsing.integer_cell: {
        "2.9": 2,
        "-2.99999999999999999999": -2,
        "2." + "9" * 27: 2,
        "2147483647." + "9" * 27: 2**31 - 1,
        "-." + "9" * 40: 0,
        "0" * 40 + "129" + "9" * 40 + "E-41": 12,
        "+.0012e+04": 12,
        "1e2": 100,
        "5.": 5,
        "-2147483648.9": -(2**31),
        "1e-999999999": 0,
        **dict.fromkeys(
            ["2147483648", "1e999999999", "inf", "abc", "1f", "1_0", "12,5", "."]
        ),
    },
    parsing.list_cell: {
        **dict.fromkeys(['["a", " b ", ""]', "a; b", "a,b", "a | b"], ["a", "b"]),
        "[]": [],
        ";": None,
        "[1, 2]": ["1", "2"],
        '["a"]]': ['["a"]]'],
    },
}


def apply_column_function(spark, function, values, data_type=schemas.STRING):
    df = make_df(
        spark,
        [{"value": value} for value in values],
        schemas.build_schema(value=data_type),
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("function", CASES)
def test_column_function_returns_expected_values(spark, function):
    assert (
        dict(
            zip(
                CASES[function], apply_column_function(spark, function, CASES[function])
            )
        )
        == CASES[function]
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (stages.general_stage, plain.general),
        (stages.breast_stage, plain.breast),
        (stages.melanoma_stage, plain.melanoma),
    ],
)
def test_stage_tables_match_brute_force_for_all_tnm_combinations(
    spark, table, expected
):
    edge_cases = [None, "", "2", "yp T 1c", "pN1 mi", "n0(sn)", "n3x", "M", "cM1"]
    triples = product(
        *(
            [axis + category for category in CATEGORIES[axis]] + edge_cases
            for axis in "tnm"
        )
    )
    schema = schemas.build_schema(**dict.fromkeys("tnm", schemas.STRING))
    df = make_df(spark, [dict(zip("tnm", triple)) for triple in triples], schema)
    staged_rows = df.select(
        *"tnm", table(*(stages.normalize_category(axis, axis) for axis in "tnm"))
    ).collect()
    assert [row for row in staged_rows if row[3] != expected(*row[:3])] == []


def test_whitespace_matches_unicode_definition():
    assert sorted(WHITE_SPACE) == sorted(WHITESPACE)


def test_descending_reverses_code_point_order(spark):
    texts = ["", "1", "10", "2", "a", "é", "\uffee", "🗹"]
    sort_keys = apply_column_function(spark, descending, texts)
    assert sort_keys == sorted(set(sort_keys), reverse=True)


def test_running_sum(spark):
    arrays = [list(range(size)) for size in (0, 1, 2, 3, 8, 9, 1_000)]
    assert apply_column_function(
        spark, running_sum, arrays, schemas.ArrayType(schemas.INT)
    ) == [list(accumulate(a)) for a in arrays]


def test_positions_and_windows_count_code_points(spark):
    text = "ab🗹🗹🗹ab-ab"
    extractor = MatchContextExtractor(3)

    def extract_contexts(value):
        return transform(
            extractor.excerpts(value, "ab"),
            lambda e: array(extractor.lead(e, 2), extractor.window(e, 3, 1)),
        )

    assert apply_column_function(
        spark, lambda value: find_start_positions(value, "ab"), [text]
    ) == [[1, 6, 9, 11]]
    unpadded = [
        [context.strip("\x01") for context in pair]
        for pair in apply_column_function(spark, extract_contexts, [text])[0]
    ]
    assert unpadded == [["", "ab🗹"], ["🗹🗹", "🗹🗹🗹ab-"], ["b-", "ab-ab"]]


@pytest.mark.parametrize(
    ("form", "axes"),
    [(tnm.STANDALONE_TOKEN, "tnm"), (tnm.STRICT_FORM, "t")],
    ids=["token", "strict"],
)
def test_axis_anchored_pattern_finds_same_matches_as_original(spark, form, axes):
    fragments = [
        "yp",
        "cpyra",
        "T1mi",
        "tIs",
        "ti",
        "N0",
        "m1a",
        "m",
        " ",
        " (IRM",
        "é",
        "𐐀",
    ]
    texts = spark.createDataFrame(
        [("".join(parts),) for parts in product(fragments, repeat=4)], "text string"
    )
    matches = texts.select(
        find_all("text", tnm.axis_anchored_pattern(form, axes), 1),
        find_all("text", form),
    ).collect()
    assert [anchored for anchored, _ in matches] == [
        original for _, original in matches
    ]
    assert any(anchored for anchored, _ in matches)


def test_run_time_stays_in_utc_regardless_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = map(
        datetime.fromisoformat, ("2021-03-14T02:30", "2021-03-14T03:30+01:00")
    )
    assert (
        spark.range(1).select(*map(wall_clock, timestamps)).first()
        == (datetime(2021, 3, 14, 2, 30),) * 2
    )


def test_date_bounds():
    assert (resolve_start_date(2020), resolve_end_date(" 2020 ")) == (
        date(2020, 1, 1),
        date(2020, 12, 31),
    )
    assert (
        resolve_start_date("2021-03-04")
        == resolve_end_date(datetime(2021, 3, 4, 5))
        == date(2021, 3, 4)
    )
    assert resolve_start_date("Today") == resolve_end_date("now") == date.today()
    with pytest.raises(InputError):
        resolve_start_date("soon")
