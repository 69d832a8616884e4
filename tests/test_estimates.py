"""Tests that approximate aggregates stay within error bounds and models beat a baseline on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import islice, product
from statistics import mean
from string import ascii_lowercase

from pyspark.sql.functions import col, crc32

from oncostage import schemas
from oncostage.functions.stages import UNKNOWN, count_label
from oncostage.learning import lobular_patients, missing_stages, report_kinds
from oncostage.learning.models import load_model
from oncostage.operators.cohorts import define_invasive_breast_cohort, select_cohort
from oncostage.operators.reports import identify_reports
from oncostage.queries import reports, studies
from oncostage.queries.inputs import QueryInputs
from oncostage.session import checkpoint
from tests.comparing import assert_rows_equal, collect_by_key
from tests.rows import diagnosis, make_df, report


def test_approx_patient_counts_are_within_five_percent(spark, awkward):
    groups = defaultdict(list)
    for entry in (entry for entry in awkward.reports if entry.ipp):
        for group_key in product(
            [str(entry.date.year) if entry.date else "UNKNOWN", "ALL"],
            [entry.kind, "ALL"],
        ):
            groups[group_key].append(entry.ipp)
    rows = reports.approx_patient_counts(spark, awkward.folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group_key, len(ids)) for group_key, ids in groups.items()
    )
    for row in rows:
        exact_count = len(set(groups[row[:2]]))
        assert abs(row.approx_patients - exact_count) <= max(2, 0.05 * exact_count)


def test_timing_quantiles_are_within_one_percent_rank_error(spark, awkward):
    offsets = defaultdict(list)
    for entry in (entry for entry in awkward.reports if entry.offset is not None):
        offsets[entry.kind].append(entry.offset)
    rows = reports.approx_report_timing(spark, awkward.folder).collect()
    assert {row.document_kind: row.report_count for row in rows} == {
        kind: len(days) for kind, days in offsets.items()
    }
    for row in rows:
        days = sorted(offsets[row.document_kind])
        tolerance = 0.01 * len(days) + 1
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[2:]):
            assert value in days
            assert (
                bisect_left(days, value) + 1 - tolerance
                <= quantile * len(days)
                <= bisect_right(days, value) + tolerance
            )


def test_kind_classifier_beats_baseline_and_saved_model_reproduces_predictions(
    spark, medium_dir, vocabulary, tmp_path
):
    reports_df = QueryInputs(spark, medium_dir).reports
    rows = report_kinds.train_kind_classifier(
        reports_df, vocabulary, str(tmp_path), 2024
    ).collect()
    held_out = [row for row in rows if row.split == "test"]
    baseline_accuracy = max(Counter(row.label_kind for row in held_out).values()) / len(
        held_out
    )
    assert len(held_out) >= 200
    assert (
        mean(row.predicted_kind == row.label_kind for row in held_out)
        >= baseline_accuracy + 0.2
    )
    assert {row.predicted_kind for row in rows} == {
        "rcp",
        "pathology",
        "radiology",
        "consultation",
    }
    predictions_df = report_kinds.predict_kinds(
        reports_df, load_model(spark, str(tmp_path))
    )
    assert_rows_equal(predictions_df.select("metadata_file", "predicted_kind"), rows)


def test_lobular_patients_rank_higher_and_saved_model_reproduces_scores(
    spark, medium_dir, tmp_path
):
    inputs = QueryInputs(spark, medium_dir)
    cohort = select_cohort(inputs.diagnoses, define_invasive_breast_cohort())
    rows = lobular_patients.train_lobular_classifier(
        cohort, inputs.reports, str(tmp_path), 2023
    ).collect()
    held_out = [row for row in rows if row.split == "test"]
    pos_scores, neg_scores = (
        [row.lobular_score for row in held_out if row.label is label]
        for label in (True, False)
    )
    assert all(0 <= row.lobular_score <= 1 for row in rows)
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos, neg in product(pos_scores, neg_scores)
        )
        >= 0.65
    )
    words = lobular_patients.extract_patient_words(identify_reports(inputs.reports))
    rescored_df = lobular_patients.score_patients(
        words, load_model(spark, str(tmp_path))
    )
    assert_rows_equal(rescored_df.join(cohort, "ipp", "left_semi"), rows)


def test_learns_discriminative_word_among_thousands_of_more_frequent_words(
    spark, tmp_path
):
    # Synthetic patients whose reports differ by one word.
    common_text = " ".join(
        map("".join, islice(product(ascii_lowercase, repeat=3), 5_100))
    )
    histologies = {
        0: ("lobulaire", "8520/3"),
        1: ("canalaire", "8500/3"),
        2: ("canalaire", "8500/3"),
    }
    days = ["2021-03-01"] * 200 + ["2024-03-01"] * 80
    registry = [
        diagnosis(n, str(n), day, code_morphologique=histologies[n % 3][1])
        for n, day in enumerate(days)
    ]
    reports_df = make_df(
        spark,
        [
            report(str(n), "20210320", "rcp", f"{common_text} {histologies[n % 3][0]}")
            for n in range(len(days))
        ],
    )
    cohort = select_cohort(
        make_df(spark, registry, schemas.DIAGNOSES), define_invasive_breast_cohort()
    )
    rows = lobular_patients.train_lobular_classifier(
        cohort, reports_df, str(tmp_path), 2023
    ).collect()
    held_out = [row for row in rows if row.split == "test"]
    pos_scores, neg_scores = (
        [row.lobular_score for row in held_out if row.label is label]
        for label in (True, False)
    )
    assert min(pos_scores) > max(neg_scores)
    words = lobular_patients.extract_patient_words(identify_reports(reports_df))
    assert_rows_equal(
        lobular_patients.score_patients(words, load_model(spark, str(tmp_path))), rows
    )


def test_model_is_saved_when_all_words_are_unique(spark, tmp_path):
    reports_df = make_df(
        spark,
        [
            report("1", "20210320", "rcp", "lobulaire"),
            report("2", "20210320", "rcp", "canalaire"),
        ],
    )
    registry = [
        diagnosis(1, "1", code_morphologique="8520/3"),
        diagnosis(2, "2", code_morphologique="8500/3"),
    ]
    cohort = select_cohort(
        make_df(spark, registry, schemas.DIAGNOSES), define_invasive_breast_cohort()
    )
    scores = collect_by_key(
        lobular_patients.train_lobular_classifier(
            cohort, reports_df, str(tmp_path), 2023
        ),
        "ipp",
    )
    assert scores["1"]["lobular_score"] > scores["2"]["lobular_score"]
    assert load_model(spark, str(tmp_path))


def test_assigns_split_to_readable_reports_and_same_kind_to_identical_texts(
    spark, awkward
):
    def get_expected_split(entry):
        return (
            "unlabelled"
            if entry.kind == "other"
            else "train" if entry.row["received_at"].year < 2024 else "test"
        )

    rows = collect_by_key(
        studies.learn_report_kind(spark, awkward.folder), "metadata_file"
    )
    assert {file: (row["label_kind"], row["split"]) for file, row in rows.items()} == {
        entry.file: (entry.kind, get_expected_split(entry))
        for entry in awkward.readable
    }
    predictions = {
        (entry.text.text, rows[entry.file]["predicted_kind"])
        for entry in awkward.readable
    }
    assert len(predictions) == len(dict(predictions)) and all(
        kind for _, kind in predictions
    )


def test_assigns_label_and_split_to_cohort_patients_with_readable_reports(
    spark, awkward
):
    expected = []
    for member in awkward.invasive:
        digits = "".join(filter(str.isdigit, member["code_morphologique"] or ""))
        label = digits.startswith(("8520", "8522")) if digits else None
        split = (
            "unlabelled"
            if label is None
            else "train" if member["day"].year < 2023 else "test"
        )
        if member["patient"] and any(
            entry.readable for entry in member["patient"].history
        ):
            expected.append({"ipp": member["ipp"], "label": label, "split": split})
    assert_rows_equal(
        studies.learn_lobular_patients(spark, awkward.folder),
        expected,
        ignore=["lobular_score"],
    )


def test_models_handle_single_class_or_empty_training_set(spark, vocabulary, tmp_path):
    reports_df = make_df(
        spark,
        [
            report(str(n), "20210320", "rcp", "avis du comité" if n else None)
            for n in range(8)
        ],
    )
    registry = [diagnosis(n, str(n), code_morphologique="8500/3") for n in range(8)]
    cohort = select_cohort(
        make_df(spark, registry, schemas.DIAGNOSES), define_invasive_breast_cohort()
    )
    for test_start_year, expected_kind, expected_score in (
        (2024, "rcp", 0),
        (2000, None, 0.5),
    ):
        kinds = report_kinds.train_kind_classifier(
            reports_df, vocabulary, str(tmp_path / "kinds"), test_start_year
        )
        scores = lobular_patients.train_lobular_classifier(
            cohort, reports_df, str(tmp_path / "lobular"), test_start_year
        )
        assert [row.predicted_kind for row in kinds.collect()] == [expected_kind] * 8
        assert [row.lobular_score for row in scores.collect()] == [expected_score] * 8


def test_imputation_beats_majority_class_baseline_on_held_out_patients(
    spark, medium_dir
):
    results = (
        QueryInputs(spark, medium_dir)
        .study()
        .results({"terms": missing_stages.collect_stage_hints()})
    )
    labelled_df = results.select("ipp", "terms", count_label("stage").alias("stage"))
    staged_df = checkpoint(labelled_df.where(col("stage") != UNKNOWN))
    is_held_out = crc32("ipp") % 3 == 0
    rows = missing_stages.predict_stages(
        staged_df.where(~is_held_out), staged_df.where(is_held_out)
    ).collect()
    baseline_accuracy = max(Counter(row.stage for row in rows).values()) / len(rows)
    assert (
        mean(row.imputed_stage == row.stage for row in rows) >= baseline_accuracy + 0.1
    )


def test_imputation_reassigns_exactly_the_patients_with_unknown_stage(spark, awkward):
    unknown_stage_ids = {
        member["ipp"]
        for member in awkward.invasive
        if member["counted"] and member["label"] == UNKNOWN
    }
    imputed = studies.impute_missing_stage(spark, awkward.folder).collect()
    assert unknown_stage_ids and sorted(row.ipp for row in imputed) == sorted(
        unknown_stage_ids
    )
    assert all(
        row.imputed_stage.startswith("Stage ") and 0 < row.probability <= 1
        for row in imputed
    )

    count_deltas = Counter((row.annee, row.imputed_stage) for row in imputed)
    count_deltas.subtract((row.annee, UNKNOWN) for row in imputed)
    expected = [
        record
        | {
            "imputed_count": record["cancer_lobulaire_count"]
            + count_deltas[record["annee"], record["stage"]]
        }
        for record in awkward.lobular_counts_refresh()
    ]
    assert_rows_equal(studies.imputed_lobular_counts(spark, awkward.folder), expected)
