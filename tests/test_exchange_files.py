"""Tests for cohort JSON, results CSV and catalog table I/O, including synthetic malformed files."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from oncostage import schemas
from oncostage.operators.cohorts import (
    define_invasive_breast_cohort,
    resolve_cohort_list,
)
from oncostage.operators.results import deduplicate_by_last_line
from oncostage.plans.cohorts import export_cohort
from oncostage.sources.cohort_json import read_cohort_records
from oncostage.sources.results_csv import read_results_csv, write_results_csv
from oncostage.sources.tables import read_diagnoses
from tests.comparing import collect_by_key
from tests.rows import diagnosis, make_df

RESULTS_SCHEMA = schemas.StructType(
    [
        *schemas.build_schema(ipp=schemas.STRING, date_key=schemas.STRING),
        *schemas.RESULT,
    ]
)
EDGE_CASE_CELLS = [
    'a "quoted", comma',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    " é🗹 ",
    "",
    '"',
    "#",
]


def read_csv_files(output_dir):
    paths = sorted(Path(output_dir, "v000001").glob("*.csv"))
    return [
        list(csv.reader(path.read_bytes().decode().splitlines(keepends=True)))
        for path in paths
    ]


def test_results_csv_is_sorted_standard_csv_and_round_trips(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reason_by_ipp = {
        f"#0{number}" if number < 2 else f"00{number}": cell
        for number, cell in enumerate(EDGE_CASE_CELLS)
    }
    common_fields = {
        "date_key": "20210231",
        "treatment_keywords": ["a", "b"],
        "chemo_detected": False,
        "grade_sbr": 2,
    }
    results = make_df(
        spark,
        [
            common_fields | {"ipp": ipp, "reason": reason_by_ipp[ipp]}
            for ipp in reversed(reason_by_ipp)
        ],
        RESULTS_SCHEMA,
    )
    write_results_csv(results, str(tmp_path))

    files = read_csv_files(tmp_path)
    assert len(files) > 1 and all(
        file[0] == schemas.RESULTS_CSV.names for file in files
    )
    written_rows = [dict(zip(file[0], line)) for file in files for line in file[1:]]
    assert [(row["ipp"], row["reason"]) for row in written_rows] == list(
        reason_by_ipp.items()
    )
    serialized_fields = {
        "document_date": "20210231",
        "treatment_keywords": "a | b",
        "chemo_detected": "no",
        "stage": "null",
    }
    assert serialized_fields.items() <= written_rows[0].items()
    reloaded_df = (
        read_results_csv(spark, str(tmp_path)).orderBy("line_no").drop("line_no")
    )
    assert [row.asDict() for row in reloaded_df.collect()] == written_rows


def test_empty_results_still_have_a_header(spark, tmp_path):
    write_results_csv(make_df(spark, [], RESULTS_SCHEMA), str(tmp_path))
    assert read_csv_files(tmp_path) == [[schemas.RESULTS_CSV.names]]
    assert read_results_csv(spark, str(tmp_path)).count() == 0


def test_external_csv_files_are_read_by_column_name_in_file_order(spark, tmp_path):
    (tmp_path / "b é.csv").write_bytes(
        b"\xef\xbb\xbfstage,extra,ipp\r\n" + b"III,x,3\r\n" * 50 + b"IV\r\n"
    )
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfstage,extra,ipp\r\nI,x,1\r\n"I\nI",x,2\r\n'
    )
    rows = (
        read_results_csv(spark, str(tmp_path))
        .orderBy("line_no")
        .select("ipp", "stage", "t")
        .collect()
    )
    assert rows == [
        ("1", "I", None),
        ("2", "I\nI", None),
        *[("3", "III", None)] * 50,
        ("", "IV", None),
    ]


def test_large_csv_or_json_file_spans_partitions_and_keeps_last_record_per_patient(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines = [(str(number % 7), str(number)) for number in range(3_000)]
    (tmp_path / "a.csv").write_text("\n".join(["ipp,t", *map(",".join, lines)]))
    (tmp_path / "a é.json").write_text(
        "\n".join(json.dumps({"ipp": ipp, "organe": value}) for ipp, value in lines)
    )
    csv_df = read_results_csv(spark, str(tmp_path / "a.csv"))
    json_df = read_cohort_records(spark, str(tmp_path / "a é.json"))
    assert all(
        df.select(spark_partition_id()).distinct().count() > 4
        for df in (csv_df, json_df)
    )
    assert dict(deduplicate_by_last_line(csv_df).select("ipp", "t").collect()) == dict(
        lines
    )
    assert dict(resolve_cohort_list(json_df).select("ipp", "organ").collect()) == dict(
        lines
    )


def test_zero_byte_csv_file_has_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert read_results_csv(spark, str(tmp_path / "empty.csv")).collect() == []


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ipp,stage\n1,I\n")
    (tmp_path / "b.csv").write_text("stage,ipp\nII,2\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_results_csv(spark, str(tmp_path)).collect()


def test_cohort_list_accepts_all_formats_and_keeps_last_record_per_patient(
    spark, tmp_path
):
    documents = [
        {"ipp_list": ["1", "4"]},
        {
            "ipp_records": [
                {"ipp": "2", "organe": "sein"},
                {"ipp": 1, "organe": "sein"},
                {"ipp": " "},
                {"ipp": "2"},
            ]
        },
        [
            {"ipp": "3", "organe": "sein"},
            {"ipp": " 1", "organe": "prostate"},
            {"ipp": "3", "organe": "peau"},
        ],
        [],
    ]
    for number, document in enumerate(documents):
        (tmp_path / f"{number}.json").write_text(json.dumps(document, indent=1))
    (tmp_path / "lines.json").write_text(
        '{"ipp": "5"}\r\n\r\n{"ipp": "5", "organe": "sein"}\r\n', "utf-8-sig"
    )
    organs = resolve_cohort_list(read_cohort_records(spark, str(tmp_path))).select(
        "ipp", "organ"
    )
    assert dict(organs.collect()) == {
        "1": "PROSTATE",
        "2": None,
        "3": "PEAU",
        "4": None,
        "5": "SEIN",
    }


@pytest.mark.parametrize(
    "text",
    [
        '{"ipp_records": [{"ipp": "1"}',
        '{"ipp": "1"} {"ipp": "2"}',
        '{"ipp_records": 1}',
    ],
)
def test_malformed_cohort_list_is_rejected(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(PySparkException, match="malformed JSON"):
        read_cohort_records(spark, str(tmp_path)).collect()


def test_exported_cohort_can_be_read_as_cohort_list(spark, tmp_path):
    rows = [
        diagnosis(1, "007", "2016-05-04"),
        diagnosis(2, "007", "2014-01-01"),
        diagnosis(3, "8", "2017-01-01"),
    ]
    export_cohort(
        make_df(spark, rows, schemas.DIAGNOSES),
        define_invasive_breast_cohort(end=2016),
        str(tmp_path),
    )
    cohort_by_ipp = collect_by_key(
        resolve_cohort_list(read_cohort_records(spark, str(tmp_path))), "ipp"
    )
    assert [
        (ipp, row["organ"], row["diagnosis_date"]) for ipp, row in cohort_by_ipp.items()
    ] == [("007", "SEIN", date(2016, 5, 4))]
    assert spark.read.json(str(tmp_path / "v000001" / "ipp_list")).collect() == [
        ("007",)
    ]


def test_registry_from_catalog_table_is_cast_to_declared_schema(spark):
    registry = make_df(spark, [diagnosis(1, "7")], schemas.DIAGNOSES)
    cast_columns = {
        "ipp_ocr": registry.ipp_ocr.cast("int"),
        "date_prelevement": registry.date_prelevement.cast("date"),
    }
    registry.withColumns(
        {**cast_columns, "unused": registry.code_cim}
    ).createOrReplaceTempView("registry")
    assert read_diagnoses(spark, "table:registry").collect() == registry.collect()
