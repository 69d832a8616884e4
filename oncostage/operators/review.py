"""Find discrepancies between patient results and their source reports, for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, struct, when

from oncostage.functions.collections import struct_of
from oncostage.functions.stages import normalize_stage
from oncostage.operators.cascade import is_staged_before_treatment
from oncostage.operators.histories import first_report
from oncostage.operators.reports import HISTORY_ORDER, in_biomarker_window
from oncostage.operators.rows import alias_columns
from oncostage.operators.skew import Salting


def list_discrepancies(
    reports: DataFrame, patients: DataFrame, fields: Sequence[str], salting: Salting
) -> DataFrame:
    """Return one row per patient and string field where a report's value differs from the `patient_value`.

    Only non-null values from staged reports within 90 days of diagnosis are compared. Stages are normalized,
    and only pre-treatment stages count. Each row has the number of matching (`agreeing`) and mismatching
    (`dissenting`) reports, and identifies the first mismatching report and its `report_value`.
    """
    stage = when(is_staged_before_treatment(), normalize_stage("stage"))
    in_window = (
        reports.where(in_biomarker_window())
        .withColumn("stage", stage)
        .select("ipp", *HISTORY_ORDER, *fields)
    )
    results = patients.withColumn("stage", normalize_stage("stage")).select(
        "ipp", struct(*fields).alias("held")
    )
    pairs = (
        struct_of(
            field_name=name, patient_value=col("held")[name], report_value=col(name)
        )
        for name in fields
    )
    is_match = col("report_value").eqNullSafe(col("patient_value"))
    counts = {"agreeing": count_if(is_match), "dissenting": count_if(~is_match)}
    return (
        salting.join(in_window, results, "inner")
        .select("ipp", *HISTORY_ORDER, inline(array(*pairs)))
        .dropna(subset="report_value")
        .groupBy("ipp", "field_name", "patient_value")
        .agg(
            *alias_columns(counts),
            first_report(~is_match, "report_value").alias("first"),
        )
        .where(col("dissenting") > 0)
        .select(
            "ipp",
            "field_name",
            "patient_value",
            *counts,
            "first.metadata_file",
            "first.report_value",
        )
    )
