"""Test synthetic reports and patients against manually derived results, including counterintuitive ones."""

from datetime import date

import pytest

from oncostage import schemas
from oncostage.plans.extraction import ExtractionOptions, stage_patients, stage_reports
from tests.comparing import collect_by_key
from tests.rows import make_df, report

PTNM = "pathology", "Carcinome lobulaire infiltrant du sein. pT2 pN1a M0."
PTNM_WITHOUT_M = "pathology", "Sein gauche : pT1c pN0."
CLINICAL_TNM = "consultation", "Cancer du sein cT2 N0."
POST_TREATMENT_TNM = "pathology", "Sein : ypT1a ypN0 M0."
LIVER_METASTASIS = "radiology", "Cancer du sein avec métastases hépatiques."
NEGATED_METASTASIS = "consultation", "Cancer du sein. Pas de métastase hépatique."
EXPLICIT_STAGE = "consultation", "Cancer du sein de stade IIB."
BRESLOW = "pathology", "Mélanome ulcéré, Breslow 2,5 mm. Scanner normal."
PET_SCAN = "radiology", "Mélanome. PET scan normal."
NODAL_MELANOMA = "radiology", "Mélanome, Breslow 3 mm, envahissement ganglionnaire."
SCATTERED_TNM = "other", "Bilan M0. Ganglions N1. Tumeur T2."
BARE_M = "other", "Lésion T2 N0 mais bilan en cours."


def _make_negated_report(distance):
    return "other", "sans" + "." * (distance - 4) + "métastase"


# Case name -> (organ, report, expected "t n m stage"). A dash represents null.
REPORT_CASES = {
    "breast pTNM": ("SEIN", PTNM, "t2 n1a m0 IIB"),
    "the breast table needs an M": ("SEIN", PTNM_WITHOUT_M, "t1c n0 mx -"),
    "a lone pT is N0 M0": (
        "SEIN",
        ("pathology", "Sein droit, lésion classée pT1b, puis N1."),
        "t1b n0 m0 IA",
    ),
    "an unknown M is marked": ("SEIN", CLINICAL_TNM, "t2 n0 mx IIA (Mx)"),
    "after treatment": ("SEIN", POST_TREATMENT_TNM, "t1a n0 m0 IA"),
    "distant metastasis": ("SEIN", LIVER_METASTASIS, "- - m1 IV"),
    "negated metastasis": ("SEIN", NEGATED_METASTASIS, "- - - -"),
    "a regional node": (
        "SEIN",
        ("rcp", "Cancer du sein, métastase ganglionnaire axillaire."),
        "- - - -",
    ),
    "an unrelated negation cancels": (
        "SEIN",
        ("radiology", f"Patiente non fumeuse. {LIVER_METASTASIS[1]}"),
        "- - - -",
    ),
    "a negation just in reach": (None, _make_negated_report(180), "- - - -"),
    "a negation just out of reach": (None, _make_negated_report(181), "- - m1 IV"),
    "a cut word becomes a negation": (
        None,
        ("other", "pay" + _make_negated_report(180)[1]),
        "- - - -",
    ),
    "a finding at the end of a long text": (
        None,
        ("other", "mot 🗹 " * 200_000 + "cT3 N2 M0"),
        "t3 n2 m0 IIIA",
    ),
    "a stated stage": ("SEIN", EXPLICIT_STAGE, "- - - IIB"),
    "a stage of something else": (
        "SEIN",
        ("consultation", "Cancer du sein, ptose mammaire stade 2."),
        "- - - -",
    ),
    "in situ is stage I": (
        "SEIN",
        ("pathology", "Carcinome canalaire in situ du sein."),
        "tis - - I",
    ),
    "ulcerated melanoma": ("MELANOME", BRESLOW, "t3b n0 m0 IIB"),
    "an implied decimal point": (
        "MELANOME",
        ("pathology", "Mélanome, Breslow 08 mm."),
        "t1 nx mx -",
    ),
    "naming a PET scan confirms spread": ("MELANOME", PET_SCAN, "- - m1 IV"),
    "radiology counts as imaging": (
        "MELANOME",
        ("radiology", "Mélanome classé T2b."),
        "t2b n0 m0 IIA",
    ),
    "node-positive melanoma": ("MELANOME", NODAL_MELANOMA, "t3 n1 m0 IIIB"),
    "the MRI T of a prostate": (
        "PROSTATE",
        ("radiology", "Prostate : T4 au toucher, T3a IRM."),
        "t3a n0 m0 IIB",
    ),
    "scattered tokens": (None, SCATTERED_TNM, "t2 n1 m0 IIB"),
    "the loose form": (
        None,
        ("other", "Tumeur T1 puis T2 IRM, ganglions N1, bilan M0."),
        "t2 n1 m0 IIB",
    ),
    "a bare M": (None, BARE_M, "t2 n0 m -"),
    "a bare M is completed for prostate": ("PROSTATE", BARE_M, "t2 n0 m0 IIA"),
}

# Report text -> expected non-null biomarker values, in column order.
BIOMARKER_CASES = {
    "Carcinome lobulaire infiltrant, grade II (3,2,1).": ["LOBULAR", 2, 3, 2, 1],
    "RE 90 % intensité forte. RP 5 % intensité faible.": [
        90,
        "+++",
        "POSITIVE",
        5,
        "+",
        "NEGATIVE",
        "POSITIVE",
    ],
    "RE 9 %. RP 9 %.": [9, "NEGATIVE", 9, "NEGATIVE", "NEGATIVE"],
    "RE négatif, RP 10 %.": [10, "POSITIVE", 10, "POSITIVE", "POSITIVE"],
    "HER2 score 1+.": ["1+", "NEGATIVE", "LOW"],
    "HER2 score 2+, FISH non amplifié.": ["2+", "NOT_AMPLIFIED", "NEGATIVE", "LOW"],
    "HER2 score 2+, FISH amplifié.": ["2+", "AMPLIFIED", "POSITIVE", "POSITIVE"],
    "HER2 score 0.": ["0", "NEGATIVE", "HER2_NULL"],
    "HER2 score 0, ultralow.": ["0", "ULTRALOW"],
    "Profil triple négatif. PD-L1 CPS < 10.": ["NEGATIVE", "NEGATIVE", 10, "POSITIVE"],
    "PD-L1 CPS 99999999999": ["POSITIVE"],
    "RE+ RP+ HER2+": [],
    "CCI et CLI.": ["MIXED_NST_LOBULAR"],
}

# Case name -> (organ, reports keyed by MMDD in 2021, expected stage, expected reason). All diagnosis dates are 2021-03-01.
PATIENT_CASES = {
    "Mx becomes M0": (
        "SEIN",
        {"0320": PTNM_WITHOUT_M},
        "IA",
        "breast_first_ptnm_within_3m_post_diag",
    ),
    "pTNM beats spread": (
        "SEIN",
        {"0310": LIVER_METASTASIS, "0320": PTNM},
        "IIB",
        "breast_first_ptnm_within_3m_post_diag",
    ),
    "spread alone": (
        "SEIN",
        {"0310": LIVER_METASTASIS},
        "IV",
        "breast_window_m1_priority",
    ),
    "day 90": ("SEIN", {"0530": PTNM}, "IIB", "breast_first_ptnm_within_3m_post_diag"),
    "day 91": ("SEIN", {"0531": PTNM}, "IIB", "breast_window_ptnm_recent"),
    "day 62 erases": (
        "SEIN",
        {"0305": CLINICAL_TNM, "0502": NEGATED_METASTASIS},
        "-",
        "breast_window_recent_tnm_cs_rcp",
    ),
    "day 63 doesn't": (
        "SEIN",
        {"0305": CLINICAL_TNM, "0503": NEGATED_METASTASIS},
        "IIA",
        "breast_window_recent_tnm_cs_rcp",
    ),
    "M1 is overwritten": (
        "SEIN",
        {"0305": ("rcp", "Sein cT2 N1 M1.")},
        "IIB",
        "breast_window_recent_tnm_cs_rcp",
    ),
    "a stated stage is lost": (
        "SEIN",
        {"0305": EXPLICIT_STAGE},
        "-",
        "breast_fallback",
    ),
    "a treated breast": ("SEIN", {"0305": POST_TREATMENT_TNM}, "IA", "breast_fallback"),
    "clear imaging": (
        "MELANOME",
        {"0305": BRESLOW},
        "IIB",
        "melanoma_breslow_plus90d_imaging_n0m0",
    ),
    "later nodes": (
        "MELANOME",
        {"0305": BRESLOW, "0401": NODAL_MELANOMA},
        "IIIB",
        "melanoma_breslow_plus90d_nodal_positive",
    ),
    "later spread": (
        "MELANOME",
        {"0305": BRESLOW, "0401": PET_SCAN},
        "IV",
        "melanoma_breslow_plus90d_metastatic",
    ),
    "31 February": (
        "MELANOME",
        {"0231": BRESLOW},
        "-",
        "melanoma_breslow_plus90d_nxmx_no_imaging",
    ),
    "before spread": (
        None,
        {"0305": SCATTERED_TNM, "0601": LIVER_METASTASIS},
        "IIB",
        "pre_metastatic_baseline_priority",
    ),
    "a plain TNM": (
        None,
        {"0305": SCATTERED_TNM},
        "IIB",
        "structured_tnm_first_chronological",
    ),
    "only treated": (
        None,
        {"0305": POST_TREATMENT_TNM},
        "-",
        "post_treatment_only_stage_excluded",
    ),
    "nothing": (None, {"0305": NEGATED_METASTASIS}, "-", "no_valid_stage_found"),
}


def _make_cohort_df(spark, cases):
    rows = [
        {"ipp": name, "organ": case[0], "diagnosis_date": date(2021, 3, 1)}
        for name, case in cases.items()
    ]
    return make_df(
        spark,
        rows,
        schemas.build_schema(
            ipp=schemas.STRING, organ=schemas.STRING, diagnosis_date=schemas.DATE
        ),
    )


def _format_value(value):
    return (value or "-").removeprefix("Stage ")


@pytest.fixture(scope="module")
def staged(spark, vocabulary):
    rows = [
        report(name, "20210305", *content)
        for name, (_, content, _) in REPORT_CASES.items()
    ]
    rows += [report(text, "20210305", "pathology", text) for text in BIOMARKER_CASES]
    rows = [row | {"metadata_file": f"{i}.json.txt"} for i, row in enumerate(rows)]
    staged_reports = stage_reports(
        make_df(spark, rows),
        _make_cohort_df(spark, REPORT_CASES),
        vocabulary,
        biomarkers=True,
    )
    return collect_by_key(staged_reports.rows, "ipp")


def _run_patient_staging(spark, vocabulary, **options):
    rows = [
        report(name, f"2021{day}", *content)
        for name, case in PATIENT_CASES.items()
        for day, content in case[1].items()
    ]
    cohort_df = _make_cohort_df(spark, PATIENT_CASES)
    return collect_by_key(
        stage_patients(
            make_df(spark, rows), cohort_df, vocabulary, ExtractionOptions(**options)
        ),
        "ipp",
    )


@pytest.fixture(scope="module")
def baselines(spark, vocabulary):
    return _run_patient_staging(spark, vocabulary)


@pytest.mark.parametrize("name", REPORT_CASES)
def test_extracts_tnm_and_stage(staged, name):
    assert (
        " ".join(
            _format_value(staged[name][field]) for field in ("t", "n", "m", "stage")
        )
        == REPORT_CASES[name][2]
    )


def test_every_report_has_reason_and_only_matches_have_raw_tnm(staged):
    assert all(
        row["reason"] and bool(row["tnm_raw"]) == (row["match_count"] > 0)
        for row in staged.values()
    )
    assert staged["breast pTNM"]["tnm_raw"] == "pT2 pN1a M0"


@pytest.mark.parametrize("text", BIOMARKER_CASES)
def test_extracts_biomarkers(staged, text):
    values = [staged[text][field] for field in schemas.BIOMARKERS.names]
    assert [value for value in values if value is not None] == BIOMARKER_CASES[text]


@pytest.mark.parametrize("name", PATIENT_CASES)
def test_selects_baseline_stage(baselines, name):
    assert (
        _format_value(baselines[name]["stage"]),
        baselines[name]["selection_reason"],
    ) == PATIENT_CASES[name][2:]


@pytest.mark.parametrize(
    ("strategy", "stage"), [("latest", "Stage IIB"), ("highest", "Stage IV")]
)
def test_latest_and_highest_strategies_with_lobular_filter(
    spark, vocabulary, strategy, stage
):
    results = _run_patient_staging(
        spark, vocabulary, strategy=strategy, require_lobular=True, list_sources=False
    )
    assert set(results) == {"pTNM beats spread", "day 90", "day 91"}
    assert results["pTNM beats spread"]["stage"] == stage
    assert results["day 90"]["breast_anapath_sources"] is None
