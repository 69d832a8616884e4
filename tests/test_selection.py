"""Test baseline selection and profiles on synthetic patient histories with enough ties to exercise every tie-breaker."""

import random
from collections import defaultdict
from datetime import date

import pytest

from oncostage import schemas
from oncostage.operators import baselines, profiles
from oncostage.operators.skew import Salting
from oncostage.plans.extraction import (
    ExtractionOptions,
    StagedReports,
    summarize_patients,
)
from tests.brute_force import markers
from tests.brute_force.archive import group_by_patient
from tests.brute_force.mentions import TermMatcher
from tests.brute_force.patient import RUN_TIME
from tests.brute_force.report import Report
from tests.comparing import assert_rows_equal
from tests.rows import KIND_LABELS, make_df

NUM_PATIENTS = 20_000
TERMS = TermMatcher([("breast", "sein", "both")])

# Covers the diagnosis date, days 90 and 91 after it, an invalid date, the missing-date sentinel, and a key sorting after it.
DATE_KEYS = ["20210301"] * 6 + [
    "20210305",
    "20210530",
    "20210531",
    "20201201",
    "20210231",
    "99999999",
    "inconnue",
]
CONTEXTS = "pathologic clinical unknown explicit_stage breast_pathological_ptnm breslow_fallback post_treatment".split()
HISTOLOGIES = ["NST", "LOBULAR", "MIXED_NST_LOBULAR", "IN_SITU"]

STAGED_SCHEMA = schemas.StructType(
    [
        *schemas.build_schema(
            **dict.fromkeys(
                ("ipp", "metadata_file", "date_key", "organ"), schemas.STRING
            )
        ),
        *schemas.build_schema(
            diagnosis_date=schemas.DATE,
            day_offset=schemas.INT,
            mentions_breast=schemas.BOOLEAN,
        ),
        *schemas.RESULT,
    ]
)


def _random_biomarker(rng, field):
    scales = [
        labels
        for name, labels in {**markers.ORDINAL_SCALES, "histology": HISTOLOGIES}.items()
        if name in field
    ]
    return (
        rng.choice(scales[0] if scales else [1, 9, 10]) if rng.random() < 0.3 else None
    )


def _generate_patient_history(rng, ipp):
    cohort = {
        ipp: (
            rng.choice(["SEIN", "MELANOME", None, None]),
            rng.choice([date(2021, 3, 1)] * 3 + [None]),
        )
    }
    contexts = rng.sample(CONTEXTS, 2)
    treatment = rng.choice(["surgery", "surgery", "chemo", "radiotherapy", "none"])
    t_categories = rng.choice([["t1", "t2", "t4b", "tx", None], ["tx", None]])
    for report_index in range(rng.randint(1, 7)):
        fields = {
            "metadata_file": f"{ipp}_{report_index}.json.txt",
            "start_date": rng.choice(DATE_KEYS),
        }
        report = Report(
            defaultdict(lambda: None, fields, pdf_present=True, text="sein"),
            TERMS,
            cohort,
        )
        report.kind = rng.choice([*KIND_LABELS, "pathology"])
        report.biomarkers = {
            field: _random_biomarker(rng, field) for field in markers.BIOMARKER_FIELDS
        }
        finding = {
            "tnm_context": rng.choice(contexts),
            "t": rng.choice(t_categories),
            "n": rng.choice(["n0", "n0", "n1", "nx", None]),
            "m": rng.choice(["m0", "mx", None]),
            "stage": rng.choice(
                ["Stage I", "Stage IIA", "Stage IIA (Mx)", "Stage IIB", None]
            ),
            f"{treatment}_detected": rng.random() < 0.4,
        }
        if rng.random() < 0.04:
            finding |= {
                "tnm_context": "metastatic_clinical",
                "m": "m1",
                "stage": "Stage IV",
                "metastasis_detected": True,
            }
        report.staged = report.unstaged | {"status": "stage_found"} | finding
        yield report


@pytest.fixture(scope="module")
def reports():
    rng = random.Random(1)
    return [
        report
        for patient_id in range(NUM_PATIENTS)
        for report in _generate_patient_history(rng, str(patient_id))
    ]


@pytest.fixture(scope="module")
def patients(reports):
    return group_by_patient(reports)


@pytest.fixture(scope="module")
def histories(spark, reports):
    rows = [
        report.staged
        | report.biomarkers
        | {
            "organ": report.organ,
            "diagnosis_date": report.diagnosis_date,
            "day_offset": report.offset,
        }
        | {"mentions_breast": True, "treatment_keywords": []}
        for report in reports
    ]
    salting = Salting(salts={str(patient_id): 3 for patient_id in range(500)})
    tiered_df = profiles.assign_tiers(
        profiles.add_populated_fields_mask(make_df(spark, rows, STAGED_SCHEMA))
    )
    return StagedReports(tiered_df, salting).histories()


@pytest.mark.parametrize(
    ("rules", "choose"),
    [
        (baselines.breast_rules, "breast"),
        (baselines.melanoma_rules, "melanoma"),
        (baselines.treatment_rules, "by_treatment"),
        (baselines.general_rules, "general"),
        (baselines.latest_strategy, "latest"),
        (baselines.highest_strategy, "highest"),
    ],
)
def test_selection_rules_match_brute_force(histories, patients, rules, choose):
    selected_df = histories.choose(rules()).select(
        "metadata_file", "selection_reason", "t", "n", "m", "stage", "status"
    )
    assert_rows_equal(
        selected_df,
        filter(None, (getattr(patient, choose)() for patient in patients.values())),
    )


def test_patient_summaries_with_profiles_and_sources_match_brute_force(
    histories, patients
):
    results_df = histories.with_source_lists(
        summarize_patients(histories, ExtractionOptions(run_time=RUN_TIME))
    )
    expected = [
        patient.result() | {"passed_gate": bool(patient.evidence)}
        for patient in patients.values()
    ]
    assert_rows_equal(
        results_df, expected, ignore=("tnm_raw", "reason", "treatment_keywords")
    )
