"""Extraction pipeline that turns raw reports into one stage per report and one result per patient.

    scan -> text rules -> cohort join -> rule cascade -> materialised history -> patient facts -> single aggregation

Report text is searched once and dropped before the cohort join. All text rules run in the scan task,
and logic that depends on the patient's organ is resolved after the join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, length, lit

from oncostage import schemas
from oncostage.errors import InputError
from oncostage.functions.dates import wall_clock
from oncostage.functions.text import null_string
from oncostage.operators import corpus, evidence, finds, profiles, tnm
from oncostage.operators.baselines import STRATEGIES
from oncostage.operators.biomarkers import (
    HISTOLOGY_CONCEPTS,
    read_biomarkers,
    read_histology,
)
from oncostage.operators.cascade import apply_cascade
from oncostage.operators.histories import (
    is_lobular_evidence,
    aggregate_by_patient,
    report_counts,
)
from oncostage.operators.reports import (
    HISTORY_ORDER,
    PATHOLOGY,
    attach_cohort,
    classify_reports,
    identify_reports,
    is_kind,
    filter_known_patients,
    pdf_file,
)
from oncostage.operators.rows import built_once, filter_without_recompute, pack_struct
from oncostage.operators.selection import REPORT_FIELDS, SelectionStrategy
from oncostage.operators.skew import Salting, prefilter
from oncostage.session import checkpoint, stored
from oncostage.vocabulary import Vocabulary

_COHORT_COLUMNS = ("ipp", "organ", "diagnosis_date", "day_offset")
_STAGED_COLUMNS = (*_COHORT_COLUMNS, *HISTORY_ORDER, *REPORT_FIELDS, "match_count")
_BIOMARKER_COLUMNS = (*schemas.BIOMARKERS.names, "offered_fields")
_PROFILE_COLUMNS = ("ipp", "document_kind", *HISTORY_ORDER, "tier", *_BIOMARKER_COLUMNS)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, matching `last_update`."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class ExtractionOptions:
    """Options for aggregating a patient's reports into a single result.

    `strategy` is `baseline`, `latest` or `highest`. `require_lobular` keeps only patients with a lobular
    pathology report. `list_sources` populates `breast_anapath_sources`, the only column whose size grows with
    a patient's report count; `profiles.list_profile_sources` returns the same data as one row per report.
    """

    strategy: str = "baseline"
    require_lobular: bool = False
    list_sources: bool = True
    run_time: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise InputError(
                f"strategy must be one of {', '.join(STRATEGIES)}, not {self.strategy!r}"
            )


@built_once
def prepare_reports(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the document kind, normalised text and concept tags that the text rules need to identified reports."""
    return corpus.tag_concepts(
        corpus.normalize_texts(classify_reports(reports, vocabulary)), vocabulary
    )


@built_once
def read_evidence(
    texts: DataFrame, vocabulary: Vocabulary, *, skip_excluded: bool = False
) -> DataFrame:
    """Add organ, treatment, lymph node and metastasis evidence columns to prepared reports.

    With `skip_excluded`, the text of reports excluded from the cascade is cleared after organ tagging.
    """
    texts = evidence.tag_organs(texts, vocabulary)
    texts = corpus.clear_texts_where(texts, col("excluded")) if skip_excluded else texts
    for step in (
        evidence.tag_treatments,
        evidence.tag_nodes,
        evidence.tag_metastasis,
        evidence.tag_melanoma_spread,
    ):
        texts = step(texts, vocabulary)
    return texts


@built_once
def read_finds(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add all candidate staging findings for the rule cascade. Requires the output of `read_evidence`."""
    return (
        texts.transform(tnm.find_tnm_tokens)
        .transform(tnm.find_tnm_matches)
        .transform(tnm.find_tnm_candidates)
        .transform(tnm.rank_tnm_candidates)
        .transform(finds.find_breast_ptnm)
        .transform(finds.find_stated_stage, vocabulary)
        .transform(finds.find_in_situ, vocabulary)
        .transform(finds.find_breslow, vocabulary)
        .transform(finds.find_melanoma_t)
        .transform(finds.find_prostate_t)
        .transform(finds.find_assembled_tnm)
    )


def settle_evidence(reports: DataFrame) -> DataFrame:
    """Resolve each report's organ and metastasis status. Requires the evidence and cohort columns."""
    return evidence.resolve_metastasis(evidence.resolve_organ(reports))


@built_once
def settle_stage(reports: DataFrame) -> DataFrame:
    """Apply the rule cascade and assign each report a tier. Requires the finding and cohort columns."""
    return (
        reports.transform(settle_evidence)
        .transform(tnm.settle_best_tnm)
        .transform(tnm.complete_best_tnm)
        .transform(apply_cascade)
        .transform(profiles.assign_tiers)
    )


def find_lobular_evidence(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the identified reports that qualify a patient as lobular. Only pathology reports are searched."""
    pathology = filter_without_recompute(
        classify_reports(filter_known_patients(reports), vocabulary), is_kind(PATHOLOGY)
    )
    histology_vocabulary = vocabulary.restricted_to(*HISTOLOGY_CONCEPTS)
    texts = corpus.tag_concepts(
        corpus.normalize_readable_texts(pathology), histology_vocabulary
    )
    return filter_without_recompute(
        read_histology(texts, histology_vocabulary), is_lobular_evidence()
    )


def find_lobular_patients(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the distinct `ipp` values of the reports matched by `find_lobular_evidence`."""
    return find_lobular_evidence(reports, vocabulary).select("ipp").distinct()


@dataclass(frozen=True)
class StagedReports:
    """One narrow row per report, plus the salting used to avoid skew when joining on patient ID."""

    rows: DataFrame
    salting: Salting

    def histories(self) -> StagedReports:
        """Filter to known patients and materialise their reports so that selection can scan them more than once."""
        return StagedReports(
            stored(filter_known_patients(self.rows), "histories"), self.salting
        )

    def with_source_lists(self, patients: DataFrame) -> DataFrame:
        """Populate `breast_anapath_sources`. `patients` must include `pathology_fields` and is scanned twice."""
        sources = profiles.list_profile_sources(self.rows, patients, self.salting)
        return profiles.with_source_lists(
            patients.drop("breast_anapath_sources", "pathology_fields"), sources
        )

    def choose(
        self,
        strategy: SelectionStrategy,
        extra_aggs: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Apply `strategy`. Strategies that use patient facts scan the reports twice, so call `histories` first."""
        return strategy.choose(self.rows, self.salting, extra_aggs)


def stage_reports(
    reports: DataFrame,
    cohort_list: DataFrame,
    vocabulary: Vocabulary,
    *,
    members_only: bool = False,
    biomarkers: bool = False,
    details: bool = False,
) -> StagedReports:
    """Derive a stage, its explanation and optionally biomarkers for each report in a batch or streaming DataFrame.

    `cohort_list` has one row per patient with `ipp`, `organ` and `diagnosis_date`. Reports outside the cohort are
    also staged unless `members_only` is set, in which case most are filtered out before the text search.
    `details` adds columns for manual review: `pdf_file`, `visit`, `text_length` and `all_tnm_matches`.
    """
    identified = identify_reports(reports)
    if members_only:
        identified = prefilter(identified, cohort_list)
    salting = Salting.measure(identified)

    texts = prepare_reports(identified, vocabulary)
    columns = list(_STAGED_COLUMNS)
    if biomarkers:
        texts = pack_struct(
            profiles.add_populated_fields_mask(read_biomarkers(texts, vocabulary)),
            "biomarkers",
            _BIOMARKER_COLUMNS,
        )
        columns += ["tier", "biomarkers.*"]
    texts = read_finds(
        read_evidence(texts, vocabulary, skip_excluded=not details), vocabulary
    )
    if details:
        texts = texts.withColumns(
            {
                "text_length": length("text"),
                "all_tnm_matches": col("tnm_candidates.raw"),
            }
        )
        columns += ["pdf_file", "visit", "text_length", "all_tnm_matches"]
    staged = settle_stage(
        attach_cohort(texts, cohort_list, salting, members_only=members_only)
    )
    return StagedReports(staged.select(*columns), salting)


def summarize_patients(
    histories: StagedReports,
    options: ExtractionOptions,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate `histories`, which must include biomarkers, to one row per patient, leaving the source list null.

    The output columns are `ipp`, the `schemas.RESULT` fields, the selected report's `date_key`, `passed_gate`,
    `pathology_fields` and the aggregates in `extra_aggs`. Flags and keywords come from the selected report only.
    """
    summary_aggs = {
        "passed_gate": bool_or(is_lobular_evidence()),
        **profiles.pathology_fields_mask(),
        **(extra_aggs or {}),
    }
    count_aggs = {name: count.cast("int") for name, count in report_counts().items()}
    selected = histories.choose(
        STRATEGIES[options.strategy](),
        count_aggs | profiles.tiered_biomarkers() | summary_aggs,
    )
    metadata_columns = {
        "source_pdf": pdf_file(),
        "last_update": wall_clock(options.run_time),
        "stage_confidence": lit("high"),
        "breast_anapath_sources": null_string(),
    }
    patients = profiles.reconcile_profiles(selected).withColumns(metadata_columns)
    return patients.select("ipp", *schemas.RESULT.names, "date_key", *summary_aggs)


@dataclass(frozen=True)
class PatientResults:
    """The materialised, bounded-size `rows` from `summarize_patients` and the `histories` they were derived from."""

    rows: DataFrame
    histories: StagedReports
    options: ExtractionOptions

    def complete(self) -> DataFrame:
        """Return the rows, with source lists if `options.list_sources` is set. Use only when writing output."""
        return (
            self.histories.with_source_lists(self.rows)
            if self.options.list_sources
            else self.rows
        )


def extract_results(
    reports: DataFrame,
    cohort_list: DataFrame,
    vocabulary: Vocabulary,
    options: ExtractionOptions,
    *,
    members_only: bool = False,
) -> PatientResults:
    """Extract a stage, its explanation, report counts and a breast biomarker profile for each patient with reports.

    With `options.require_lobular`, a cheap first pass filters out non-lobular patients before the staging rules run.
    """
    if options.require_lobular:
        cohort_list = checkpoint(
            filter_lobular_cohort(
                reports, cohort_list, vocabulary, members_only=members_only
            )
        )
        members_only = True
    histories = stage_reports(
        reports, cohort_list, vocabulary, members_only=members_only, biomarkers=True
    ).histories()
    return PatientResults(
        stored(summarize_patients(histories, options), "results"), histories, options
    )


def filter_lobular_cohort(
    reports: DataFrame,
    cohort_list: DataFrame,
    vocabulary: Vocabulary,
    *,
    members_only: bool,
) -> DataFrame:
    """Return the cohort list of patients with lobular evidence. With `members_only`, only cohort reports are searched."""
    identified = identify_reports(reports)
    candidates = prefilter(identified, cohort_list) if members_only else identified
    return find_lobular_patients(candidates, vocabulary).join(
        cohort_list, "ipp", "inner" if members_only else "left"
    )


def stage_patients(
    reports: DataFrame,
    cohort_list: DataFrame,
    vocabulary: Vocabulary,
    options: ExtractionOptions | None = None,
    *,
    members_only: bool = False,
) -> DataFrame:
    """Run `extract_results` and return its rows, including source lists if enabled."""
    options = options or ExtractionOptions()
    return extract_results(
        reports, cohort_list, vocabulary, options, members_only=members_only
    ).complete()


def build_biomarker_histories(
    reports: DataFrame, cohort_list: DataFrame, vocabulary: Vocabulary
) -> StagedReports:
    """Build report histories with only the columns needed for biomarker profiles, skipping the staging rules."""
    identified = filter_known_patients(identify_reports(reports))
    salting = Salting.measure(identified)
    texts = read_biomarkers(
        evidence.tag_organs(prepare_reports(identified, vocabulary), vocabulary),
        vocabulary,
    )
    tiered = profiles.assign_tiers(
        attach_cohort(profiles.add_populated_fields_mask(texts), cohort_list, salting)
    )
    return StagedReports(tiered.select(*_PROFILE_COLUMNS), salting).histories()


def profile_patients(
    reports: DataFrame, cohort_list: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each patient's biomarker profile at diagnosis, with its list of source reports."""
    histories = build_biomarker_histories(reports, cohort_list, vocabulary)
    aggregated = aggregate_by_patient(
        histories.rows, profiles.tiered_biomarkers() | profiles.pathology_fields_mask()
    )
    return histories.with_source_lists(profiles.reconcile_profiles(aggregated))
