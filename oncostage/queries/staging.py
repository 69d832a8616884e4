"""Report staging queries, covering each individual rule and the full rule cascade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from oncostage.operators import evidence, finds, tnm
from oncostage.operators.reports import sequence_reports
from oncostage.operators.results import join_keywords
from oncostage.operators.rows import unnest
from oncostage.operators.summaries import summarize_staging_yield
from oncostage.queries.inputs import QueryInputs
from oncostage.session import stored

_STAGE_COLUMNS = ("t", "n", "m", "stage")


def _explode_records(
    reports: DataFrame, records: Column | str, *fields: str
) -> DataFrame:
    return unnest(reports, "metadata_file", records).select("metadata_file", *fields)


def _found(reports: DataFrame, finding_col: Column | str, *fields: str) -> DataFrame:
    return _explode_records(reports, array(finding_col), *fields)


def _null_if_metastatic(finding_col: str) -> Column:
    return when(~col("metastasis_detected"), col(finding_col))


def _with_best_tnm(data: QueryInputs, *, positions: bool) -> DataFrame:
    candidates = tnm.find_tnm_candidates(
        tnm.find_tnm_matches(data.with_evidence(), positions=positions)
    )
    return tnm.settle_best_tnm(data.settled(tnm.rank_tnm_candidates(candidates)))


def tnm_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every standalone T, N or M token."""
    return tnm.list_tnm_tokens(QueryInputs(spark, data_dir).texts())


def tnm_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every TNM expression, falling back to the loose pattern for texts with no strict match."""
    matches = tnm.find_tnm_matches(QueryInputs(spark, data_dir).texts(), positions=True)
    return _explode_records(
        matches, "tnm_matches", "start_pos", "raw", "t", "n", "m", "prefixes"
    )


def tnm_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's distinct TNM triples with their context and general stage."""
    data = QueryInputs(spark, data_dir)
    tagged = evidence.tag_nodes(
        evidence.tag_organs(data.tagged(), data.vocabulary), data.vocabulary
    )
    candidates = tnm.find_tnm_candidates(tnm.find_tnm_matches(tagged, positions=True))
    return _explode_records(
        candidates,
        "tnm_candidates",
        "start_pos",
        "raw",
        "t",
        "n",
        "m",
        "tnm_context",
        "stage",
    )


def best_tnm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked TNM triple for each report."""
    reports = _with_best_tnm(QueryInputs(spark, data_dir), positions=True)
    return _found(
        reports,
        "best_tnm",
        "start_pos",
        "raw",
        "t",
        "n",
        "m",
        "tnm_context",
        "stage",
        "candidate_count",
    )


def complete_tnm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's best triple, restaged for breast or completed for prostate."""
    reports = tnm.complete_best_tnm(
        _with_best_tnm(QueryInputs(spark, data_dir), positions=False)
    )
    return _found(
        reports, "complete_tnm", "t", "n", "m", "tnm_context", "stage", "assumed"
    )


def breast_ptnm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's pathological TNM and stage it with the breast staging table."""
    return _found(
        finds.find_breast_ptnm(QueryInputs(spark, data_dir).texts()),
        "breast_ptnm",
        *_STAGE_COLUMNS,
        "inferred",
    )


def stated_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cancer stage from reports that state it explicitly."""
    data = QueryInputs(spark, data_dir)
    return _found(
        finds.find_stated_stage(data.texts(), data.vocabulary),
        "stated_stage",
        "start_pos",
        "stage",
    )


def in_situ_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pathology reports of in-situ carcinoma without invasion."""
    data = QueryInputs(spark, data_dir)
    return _found(
        finds.find_in_situ(data.tagged(), data.vocabulary),
        "in_situ",
        "basis",
        "t",
        "stage",
    )


def breslow_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage melanoma reports from their maximum Breslow thickness and ulceration status."""
    data = QueryInputs(spark, data_dir)
    reports = finds.find_breslow(
        evidence.tag_nodes(data.tagged(), data.vocabulary), data.vocabulary
    )
    return _found(reports, "breslow", "thickness_mm", "ulceration", *_STAGE_COLUMNS)


def melanoma_t_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage non-metastatic melanoma reports from an explicit T category."""
    data = QueryInputs(spark, data_dir)
    reports = data.settled(
        finds.find_melanoma_t(tnm.find_tnm_tokens(data.with_evidence()))
    )
    return _found(reports, _null_if_metastatic("melanoma_t"), *_STAGE_COLUMNS)


def prostate_t_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage prostate reports without metastasis or positive nodes from the T category alone."""
    data = QueryInputs(spark, data_dir)
    reports = data.settled(
        finds.find_prostate_t(tnm.find_tnm_tokens(data.with_evidence()))
    )
    return _found(reports, _null_if_metastatic("prostate_t"), *_STAGE_COLUMNS)


def assembled_tnm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble TNM triples from separate T, N and M tokens within a report."""
    reports = finds.find_assembled_tnm(
        tnm.find_tnm_tokens(QueryInputs(spark, data_dir).texts())
    )
    return _found(reports, "assembled_tnm", *_STAGE_COLUMNS)


def stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staging result and its rationale per report, including excluded and unreadable reports."""
    staged = stored(join_keywords(QueryInputs(spark, data_dir).staged().rows), "staged")
    return sequence_reports(staged).select(
        "metadata_file",
        "ipp",
        "date_key",
        "document_date",
        "doc_seq",
        "document_kind",
        "status",
        "tnm_context",
        *_STAGE_COLUMNS,
        "match_count",
        "treatment_detected",
        "treatment_keywords",
        "surgery_detected",
        "chemo_detected",
        "radiotherapy_detected",
        "metastasis_detected",
        "tnm_raw",
        "reason",
    )


def extraction_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count excluded, unreadable, no-TNM and staged reports by year and document kind."""
    return summarize_staging_yield(QueryInputs(spark, data_dir).staged().rows)
