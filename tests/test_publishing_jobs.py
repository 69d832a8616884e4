"""Tests for how the count and patient jobs update their target tables, using synthetic patients and reports."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from oncostage import schemas
from oncostage.errors import TargetError
from oncostage.operators.cohorts import define_invasive_breast_cohort
from oncostage.plans.cohorts import build_working_set
from oncostage.plans.extraction import ExtractionOptions
from oncostage.plans.lobular_counts import CountPeriod, load_counts, refresh_counts
from oncostage.plans.patient_table import PatientRefresh, load_patients
from oncostage.sources.published import Table
from oncostage.sources.results_csv import read_results_csv
from tests.awkward import STORED_PATIENT_SCHEMA
from tests.comparing import collect_by_key, nonzero_counts
from tests.rows import diagnosis, make_df, report

PERIOD = CountPeriod(2020, "2021-06-30")
RUN_TIME = datetime(2021, 7, 1, 12)
LOBULAR = report(
    "1",
    "20210320",
    "pathology",
    "Carcinome lobulaire infiltrant du sein. pT2 pN1a M0. Curage.",
)
DUCTAL_REPORT = report(
    "2", "20210320", "pathology", "Carcinome canalaire infiltrant du sein. pT1c pN0 M0."
)


@pytest.fixture
def registry(spark):
    return make_df(
        spark,
        [diagnosis(number, str(number)) for number in (1, 2, 3)],
        schemas.DIAGNOSES,
    )


@pytest.fixture
def counts(spark, tmp_path):
    table = Table(spark, str(tmp_path / "counts"))
    table.replace(
        spark.sql(
            "SELECT 1999 AS annee, 'ALL' AS stage, 7 AS cancer_lobulaire_count, now() AS last_update"
        )
    )
    return table


@pytest.fixture
def patients(spark, tmp_path):
    table = Table(spark, str(tmp_path / "patients"))
    rows = [
        {"ipp": ipp, "stage": "old", "er_percent": 50, "review_note": "checked"}
        for ipp in ("1", "9")
    ]
    table.replace(make_df(spark, rows, STORED_PATIENT_SCHEMA))
    return table


@pytest.fixture
def write_csv(tmp_path):
    def write(text):
        (tmp_path / "results.csv").write_text(text)
        return str(tmp_path / "results.csv")

    return write


def test_count_refresh_replaces_table_and_is_idempotent(
    spark, vocabulary, registry, counts, tmp_path
):
    results_path = str(tmp_path / "results")
    for _ in range(2):
        refresh_counts(
            registry,
            make_df(spark, [LOBULAR, DUCTAL_REPORT]),
            vocabulary,
            counts,
            results_path,
            PERIOD,
        )
        assert counts.read().columns == ["annee", "stage", "cancer_lobulaire_count"]
        assert counts.read().count() == 2 * 16
        assert nonzero_counts(counts.read()) == {
            (2021, "ALL"): 1,
            (2021, "Stage IIB"): 1,
        }
        assert read_results_csv(spark, results_path).select(
            "ipp", "stage"
        ).collect() == [("1", "Stage IIB")]


def test_count_refresh_writes_zeros_without_a_lobular_patient(
    spark, vocabulary, registry, counts, tmp_path
):
    refresh_counts(
        registry,
        make_df(spark, [DUCTAL_REPORT]),
        vocabulary,
        counts,
        str(tmp_path / "results"),
        PERIOD,
    )
    assert (counts.read().count(), nonzero_counts(counts.read())) == (32, {})


def test_empty_input_leaves_counts_unchanged(
    spark, vocabulary, registry, counts, tmp_path, write_csv
):
    for result in (
        refresh_counts(
            registry,
            make_df(spark, []),
            vocabulary,
            counts,
            str(tmp_path / "results"),
            PERIOD,
        ),
        load_counts(
            write_csv("ipp,histology_type\nIPP,x\n nan,LOBULAR\n,LOBULAR\n"),
            registry,
            counts,
            PERIOD,
        ),
    ):
        assert (result.count(), nonzero_counts(result)) == (32, {})
    assert nonzero_counts(counts.read()) == {(1999, "ALL"): 7}


def test_count_load_without_a_histology_column_writes_zeros(
    registry, counts, write_csv
):
    load_counts(write_csv("ipp,stage\n1,Stage I\n"), registry, counts, PERIOD)
    assert (counts.read().count(), nonzero_counts(counts.read())) == (32, {})


def test_patient_load_upserts_nulls_and_preserves_other_rows_and_columns(
    registry, patients, write_csv
):
    results_path = write_csv(
        "ipp,stage,treatment_keywords\n1,4,x\n1,stade 2,a | b\n2,,\n8,3,\n"
    )
    first_load, second_load = (
        collect_by_key(
            load_patients(results_path, registry, patients, run_time=RUN_TIME), "ipp"
        )
        for _ in range(2)
    )
    columns = (
        "stage",
        "er_percent",
        "treatment_keywords",
        "last_update",
        "review_note",
    )
    assert {
        ipp: [row[name] for name in columns] for ipp, row in first_load.items()
    } == {
        "1": ["Stage II", None, ["a", "b"], RUN_TIME, "checked"],
        "2": [None, None, None, RUN_TIME, None],
        "9": ["old", 50, None, None, "checked"],
    }
    assert second_load == first_load


def test_patient_load_without_updates_writes_nothing(registry, patients, write_csv):
    load_patients(write_csv("ipp,stage\n8,3\n"), registry, patients)
    assert patients.versions() == ["v000001"]


def test_incompatible_target_schema_is_rejected_with_all_mismatches_listed(
    spark, vocabulary, registry, patients, write_csv, tmp_path
):
    patients.replace(
        patients.read().drop("her2_status").withColumn("grade_sbr", lit("2"))
    )
    expected_message = "grade_sbr is string but must be int; her2_status is missing"
    with pytest.raises(TargetError, match=expected_message):
        load_patients(write_csv("ipp\n1\n"), registry, patients)
    with pytest.raises(TargetError, match=expected_message):
        PatientRefresh(registry, make_df(spark, [LOBULAR]), vocabulary).run(
            patients, str(tmp_path / "out")
        )
    assert patients.versions() == ["v000001", "v000002"]
    assert not (tmp_path / "out").exists()


def test_second_incremental_refresh_is_a_no_op(spark, vocabulary, registry, patients):
    options = ExtractionOptions(run_time=RUN_TIME)
    refresh = PatientRefresh(
        registry, make_df(spark, [LOBULAR, DUCTAL_REPORT]), vocabulary, options=options
    )
    refreshed_df = refresh.run_incremental(patients).select(
        "ipp", "due_reason", "treatment_keywords"
    )
    assert sorted(refreshed_df.collect()) == [
        ("1", "diagnosis_changed", ["curage"]),
        ("2", "new_patient", None),
    ]
    assert refresh.run_incremental(patients).isEmpty()
    assert patients.versions() == ["v000001", "v000002"]


def test_working_set_is_replaced_unless_the_cohort_is_empty(spark, registry, tmp_path):
    target = Table(spark, str(tmp_path))
    build_working_set(
        registry, make_df(spark, [LOBULAR]), define_invasive_breast_cohort(), target
    )
    build_working_set(
        registry,
        make_df(spark, [DUCTAL_REPORT]),
        define_invasive_breast_cohort(),
        target,
    )
    assert build_working_set(
        registry, make_df(spark, [LOBULAR]), define_invasive_breast_cohort(2030), target
    ).isEmpty()
    assert (
        target.read().drop("ipp").collect() == make_df(spark, [DUCTAL_REPORT]).collect()
    )
