"""Tests for physical plan properties that affect scalability, such as shuffles and column pruning."""

import re

import pytest

from oncostage import session
from oncostage.plans import extraction
from oncostage.queries import evidence, landing, publishing, reports, staging
from oncostage.queries.inputs import QueryInputs
from oncostage.sources.published import Table


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


@pytest.fixture(autouse=True)
def large_archive(monkeypatch):
    """Skip the initial repartition to match how a large archive is read."""
    monkeypatch.setattr(QueryInputs, "reports", property(lambda inputs: inputs.archive))


def test_staging_scans_for_terms_once_in_the_jvm_and_never_shuffles_text(
    spark, small_dir, plan_of
):
    plan = plan_of(QueryInputs(spark, small_dir).staged().rows)
    assert "Python" not in plan
    assert plan.count("[^a-z](?<!") == 1
    assert "ipp" in get_shuffled_columns(plan)
    assert not {
        "text",
        "folded",
        "concepts",
        "tnm_tokens",
        "tnm_candidates",
    } & get_shuffled_columns(plan)


@pytest.mark.parametrize(
    "query",
    [
        evidence.term_mentions,
        evidence.metastasis_mentions,
        evidence.melanoma_spread,
        staging.tnm_candidates,
    ],
)
def test_match_queries_scan_text_once_without_shuffle(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("[^a-z](?<!") == 1


def test_mentions_are_extracted_only_in_generate_node(spark, small_dir, plan_of):
    nodes = re.split(r"\n\(\d+\) ", plan_of(evidence.term_mentions(spark, small_dir)))
    assert [node.split()[0] for node in nodes if "(?iu)" in node] == ["Generate"]


@pytest.mark.parametrize(
    "query",
    [reports.report_kind, reports.diagnosis_windows, reports.approx_patient_counts],
)
def test_metadata_queries_prune_text_column(spark, small_dir, plan_of, query):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(query(spark, small_dir)))
    assert read_schemas and not any("text:" in schema for schema in read_schemas)


def test_each_sidecar_is_validated_once(spark, small_dir, plan_of):
    validation_count = plan_of(landing.decode_sidecars(spark, small_dir)).count(
        '"seal"'
    )
    assert (
        plan_of(landing.landed_reports(spark, small_dir)).count('"seal"')
        == validation_count
        == 1
    )


def test_lobular_filter_scans_only_cohort_reports_and_histology_terms(
    spark, small_dir, plan_of
):
    inputs = QueryInputs(spark, small_dir)
    plan = plan_of(
        extraction.filter_lobular_cohort(
            inputs.reports, inputs.cohort_list, inputs.vocabulary, members_only=True
        )
    )
    plan_details = plan[plan.index("(1) Scan") :]
    assert plan_details.index("Join type: LeftSemi") < plan_details.index("[^a-z](?<!")
    assert "lobular" in plan_details and "melanoma" not in plan_details


def test_text_is_not_shuffled_when_cohort_filter_is_saturated(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("oncostage.operators.skew.FILTER_WORDS", 1)
    inputs = QueryInputs(spark, small_dir)
    staged_df = extraction.stage_reports(
        inputs.reports, inputs.cohort_list, inputs.vocabulary, members_only=True
    ).rows
    assert not {"text", "folded"} & get_shuffled_columns(plan_of(staged_df))
    assert staged_df.join(inputs.cohort_list, "ipp", "left_anti").isEmpty()


@pytest.mark.parametrize(
    "job", [publishing.lobular_counts_refresh, publishing.patient_stage_refresh]
)
def test_source_lists_are_excluded_from_intermediate_results_and_counts(
    spark, small_dir, plan_of, monkeypatch, job
):
    plans = []

    def capture_plans(target, attr_name, df_arg_index):
        def wrapper(*args):
            plans.append(plan_of(args[df_arg_index]))
            return original(*args)

        original = getattr(target, attr_name)
        monkeypatch.setattr(target, attr_name, wrapper)

    capture_plans(session, "spill", 0)
    capture_plans(type(spark.range(0)), "checkpoint", 0)
    capture_plans(Table, "replace", 1)
    job(spark, small_dir)
    assert plans and not any("collect_list" in plan for plan in plans)
    assert sum(len(re.findall("Location: .*/histories-", plan)) for plan in plans) == 2
