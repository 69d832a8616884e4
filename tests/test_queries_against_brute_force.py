"""Tests that text-processing queries match the brute-force reference implementation."""

import pytest

from oncostage.queries import (
    biomarkers,
    evidence,
    landing,
    patients,
    publishing,
    reports,
    staging,
    studies,
)
from oncostage.queries.catalogue import discover_queries
from tests.brute_force.archive import Archive
from tests.comparing import assert_rows_equal

# Explanatory columns whose wording the brute-force implementation does not reproduce.
FREE_TEXT_COLUMNS = ("tnm_raw", "reason")

QUERIES = [
    *discover_queries(biomarkers, evidence, patients, staging),
    landing.decode_sidecars,
    landing.extract_pdf_text,
    landing.landed_reports,
    landing.ingest_landing_folder,
    landing.extract_folder_to_csv,
    landing.export_cohort_files,
    landing.recover_unread_reports,
    landing.selection_audit,
    publishing.lobular_counts_refresh,
    publishing.patient_stage_refresh,
    publishing.incremental_patient_refresh,
    publishing.refresh_change_log,
    publishing.review_worklist,
    reports.report_kind,
    reports.report_label_filter,
    studies.lobular_funnel,
    studies.registry_stage_concordance,
    studies.morphology_concordance,
    studies.metastasis_free_curve,
]

END_TO_END_QUERIES = [
    evidence.term_mentions,
    staging.stage_reports,
    patients.stage_patients,
    landing.extract_folder_to_csv,
    publishing.lobular_counts_refresh,
    publishing.patient_stage_refresh,
]


@pytest.fixture(scope="module")
def sample(medium_dir):
    return Archive(medium_dir)


def assert_matches_brute_force(spark, query, archive):
    expected = archive.expected(query.__name__)
    assert expected
    assert_rows_equal(query(spark, archive.folder), expected, ignore=FREE_TEXT_COLUMNS)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_brute_force_on_edge_case_data(spark, awkward, query):
    assert_matches_brute_force(spark, query, awkward)


@pytest.mark.parametrize("query", END_TO_END_QUERIES)
def test_matches_brute_force_on_sample_data(spark, sample, query):
    assert_matches_brute_force(spark, query, sample)


@pytest.mark.parametrize(
    ("query", "column", "outcomes"),
    [
        ("stage_patients", "selection_reason", 21),
        ("stage_reports", "tnm_context", 11),
        ("stage_reports", "status", 6),
        ("metastasis_mentions", "veto", 8),
        ("melanoma_spread", "ldh_status", 3),
        ("melanoma_spread", "m_subtype", 5),
        ("her2_classification", "her2_qualification_project", 5),
    ],
)
def test_edge_case_data_covers_every_outcome(awkward, query, column, outcomes):
    assert len({row[column] for row in awkward.expected(query)}) == outcomes
