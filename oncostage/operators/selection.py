"""Select one staged report per patient using a prioritized list of rules.

Per-patient aggregates, such as the date of first surgery, are joined back to the reports so that every
rule is a row-level predicate. Each report is ranked by the first rule it matches, and a single `min`
over those ranks selects the report, so no task has to hold a patient's full history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, struct, when

from oncostage.functions.collections import case_when, struct_of
from oncostage.functions.stages import StageTable
from oncostage.operators.cascade import FLAGS
from oncostage.operators.histories import aggregate_by_patient
from oncostage.operators.reports import HISTORY_ORDER
from oncostage.operators.skew import Salting

# Fields copied from the selected report to the patient result, in addition to the `HISTORY_ORDER` columns.
REPORT_FIELDS = (
    "document_date",
    "document_kind",
    "status",
    "tnm_context",
    "t",
    "n",
    "m",
    "stage",
    "tnm_raw",
    "reason",
    "treatment_keywords",
    *FLAGS,
)


@dataclass(frozen=True)
class SelectionRule:
    """A rule for selecting a report.

    Selects the first report matching `applies`, sorted ascending by the string columns in `order`, then by
    history order. If `gives` names a per-patient aggregate, the report it holds is selected instead. The
    selected fields are overridden by `changes`, and the stage is then recomputed with `restage`.
    """

    reason: str
    applies: Column
    order: Sequence[Column] = ()
    gives: str | None = None
    changes: Mapping[str, Column | str | None] = field(default_factory=dict)
    restage: StageTable | None = None


@dataclass(frozen=True)
class SelectionStrategy:
    """Rules in order of precedence, and the per-patient aggregates that they refer to by name."""

    rules: Sequence[SelectionRule]
    facts: Mapping[str, Column] = field(default_factory=dict)

    def or_else(self, fallback: SelectionStrategy) -> SelectionStrategy:
        """Return a strategy that tries these rules first, then those of `fallback`."""
        return SelectionStrategy(
            [*self.rules, *fallback.rules], {**self.facts, **fallback.facts}
        )

    def choose(
        self,
        reports: DataFrame,
        salting: Salting,
        extra_aggs: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the selected report's fields and the `selection_reason` for each patient matched by a rule.

        `extra_aggs` are computed in the same pass. If there are `facts`, `reports` is read
        twice, so it should come from a checkpoint or a table.
        """
        rank = case_when(
            (rule.applies, struct_of(rule=i, order=array(*rule.order)))
            for i, rule in enumerate(self.rules)
        )
        ranked = salting.with_group_facts(reports, self.facts).withColumn("_rank", rank)
        replacements = {
            i: col(rule.gives) for i, rule in enumerate(self.rules) if rule.gives
        }
        report = _value_for_rule(
            col("_rank.rule"), replacements, struct(*HISTORY_ORDER, *REPORT_FIELDS)
        )
        best = F.min(
            when(
                isnotnull("_rank"),
                struct("_rank", *HISTORY_ORDER, report.alias("report")),
            )
        )
        selected = aggregate_by_patient(
            ranked, {"_choice": best, **(extra_aggs or {})}
        ).where(isnotnull("_choice"))
        return self._revise(
            selected.select("*", "_choice.report.*"), col("_choice._rank.rule")
        ).drop("_choice")

    def _revise(self, selected: DataFrame, rule_index: Column) -> DataFrame:
        rules = dict(enumerate(self.rules))
        updates = {
            "selection_reason": _value_for_rule(
                rule_index, {i: rule.reason for i, rule in rules.items()}
            )
        }
        for name in REPORT_FIELDS:
            if overrides := {
                i: rule.changes[name]
                for i, rule in rules.items()
                if name in rule.changes
            }:
                updates[name] = _value_for_rule(rule_index, overrides, col(name))
        restage_branches = []
        for table in dict.fromkeys(rule.restage for rule in self.rules if rule.restage):
            rule_indices = [i for i, rule in rules.items() if rule.restage is table]
            restage_branches.append(
                (rule_index.isin(rule_indices), table(col("t"), col("n"), col("m")))
            )
        return selected.withColumns(updates).withColumn(
            "stage", case_when(restage_branches, col("stage"))
        )


def _value_for_rule(
    rule_index: Column, values: Mapping[int, object], default: object = None
) -> Column:
    return case_when([(rule_index == i, value) for i, value in values.items()], default)
