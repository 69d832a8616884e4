"""Generate a synthetic edge-case dataset for the rules, with deliberately nonsensical text and corrupt files.

Texts concatenate terms, tokens and numbers with gaps just inside and outside the rules' context windows,
using mixed case and unusual whitespace. The data is skewed: one patient has a third of the reports.
"""

import json
import random
import shutil
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql.types import StructField, StructType

from oncostage import schemas
from tests.brute_force.notation import CATEGORIES
from tests.rows import KIND_LABELS, write_parquet

STORED_PATIENT_SCHEMA = StructType(
    [*schemas.PATIENT_TABLE, StructField("review_note", schemas.STRING)]
)

SKEWED_ID = "999999999"
DIAGNOSIS_DAY = date(2021, 3, 1)
DIAGNOSIS_DATE_COLUMNS = ("date_diag_tkc", "date_diag_dcc")
STATUS_FIELDS = [field for field in schemas.RESULT.names if "status" in field]

# Each group lists concepts and fragment generators (prefixed with a colon) that the rules evaluate together.
MELANOMA_CONCEPT_GROUPS = [
    "melanoma melanoma far_node spread hedge benign surveillance past sentinel satellite node_negation",
    "melanoma melanoma spread ldh ldh ldh ldh_high ldh_normal site_m1a site_m1b site_m1c site_m1d",
    ":breslow :breslow imaging imaging ulcer_absent ulcer_present node_positive",
    "melanoma melanoma :token :token imaging satellite node_suspect",
]
CONCEPT_GROUPS = [
    *MELANOMA_CONCEPT_GROUPS,
    "metastasis metastasis negation local_negation regional_node distant_site no_other_site breast_distant",
    "metastasis board_diagnostic board_surgical board_metastatic service_menu service_menu form_label :board",
    "metastasis secondary_location :elision :elision node_metastasis breast_node_area breast",
    "prostate prostate :token :token :tnm node_suspect node_positive node_negation",
    ":tnm :tnm :tnm surgery chemo radiotherapy treatment",
    ":tnm surgery chemo",
    ":token",
    ":scattered chemo",
    "breast :ptnm :ptnm :tnm lobular",
    ":stage :stage oncology oncology stage_veto",
    "ductal_in_situ in_situ no_invasion invasion carcinoma_in_situ in_situ_only invasive",
    "breast breast nst lobular lobular mucinous tubular papillary other_specified carcinoma_in_situ",
    "breast :grade :grade grade :triple :triple",
    "breast er pr :percent :percent :intensity er_positive er_negative pr_positive pr_negative hr_positive hr_negative",
    "her2 her2 :score :score :ish ish ish_amplified ish_not_amplified",
    "her2_positive her2_negative her2_low her2_ultralow her2_null triple_negative :score",
    "breast pdl1 :cps :cps",
]
# One template per rule distance limit. `~` is replaced with gaps of each length up to and just beyond that limit.
DISTANCE_LIMIT_CASES = [
    ("pas d'x~métastase", 180),
    ("non~métastase", 180),
    ("métastase~non", 120),
    ("hémopathies hémopathies~métastase", 420),
    ("métastase~hémopathies hémopathies", 420),
    ("rcp sein diagnostique~rcp sein post chirurgical~rcp sein métastatique", 160),
    ("métastase pas d'x~localisation secondaire", 40),
    ("métastase localisation secondaire~pas d'x", 40),
    (f"métastase hépatique{'.' * 200}sein métastase ganglionnaire~axillaire", 80),
    ("sans~envahissement ganglionnaire", 120),
    ("sans~ganglion suspect", 120),
    ("ganglion suspect~envahissement ganglionnaire", 120),
    ("envahissement ganglionnaire~ganglion suspect", 80),
    ("mélanome sans~hilaire", 160),
    ("mélanome douteux~hilaire", 220),
    ("mélanome hilaire~douteux", 220),
    ("mélanome douteux~pet scan", 200),
    ("mélanome pet scan~douteux", 100),
    ("mélanome ldh~élevé", 40),
    ("cancer~stade II", 80),
    ("stade II~cancer", 80),
    ("T2~N0 et M0", 120),
    ("T2 et N0~M0", 80),
    ("grade sbr~(1,2,3)", 80),
    ("RE~10 %", 120),
    ("RP~intensité forte", 140),
    ("HER2~score 3+", 180),
    ("HER2~FISH~amplifié", 160),
    ("PD-L1~CPS 10", 120),
]
SEPARATORS = [" "] * 12 + [
    "",
    ", ",
    ". ",
    "\n",
    "\r\n",
    "\t ",
    "\xa0",
    "\u202f",
    "-",
    "_",
    "(",
]
SEPARATORS += ["²", "\u0301", "𝐀", "🗹", "İ "]
MRI_SUFFIXES = [" IRM", " (irm)", "\\irm2", " " + "-" * 12 + "irm"]
STAGE_NUMERALS = "0 2 4 5 I IIB IIIC IV IVA".split()
GRADES = ["I", "III", "2", "4"]
INTENSITIES = "0 + ++++ faible modérée forte".split()
WINDOW_SIZES = [40, 80, 100, 120, 140, 160, 180, 200, 220, 420]
DAY_OFFSETS = [-400, -91, -90, -63, -62, -1, 0, 0, 0, 5, 5, 30, 62, 63, 90, 91, 400]
EDGE_CASE_DATES = [
    None,
    "",
    "20210231",
    "99999999",
    "inconnue",
    " 20210305",
    "2021",
    "00000101",
    "2021-03-05",
    "é🗹20210305",
]
EDGE_CASE_LABELS = [
    None,
    "",
    "HL7",
    " hl7\t",
    "Dossier  ANESTHÉSIE",
    "Ordonnance",
    "testé",
    "ZHC.FICHES",
    "zhcxrdv",
]
EDGE_CASE_LABELS += ["cytologie"]
EDGE_CASE_CELLS = [
    None,
    "",
    " NaN ",
    "null",
    "NaT",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    "\xa0é\t",
    "\\",
    '"',
    "#1",
]
CELLS_BY_TYPE = {
    schemas.BOOLEAN: ["Oui", "NO", "1", "0", " y", "maybe", "1.0"],
    schemas.INT: "2 2.9 -0.9 +.5e1 1e2 1e400 1e-400 2147483647.5 2147483648 1d 0x1 ٣".split(),
    schemas.DATE: [
        "20210320",
        "2021-03-20",
        "2021-03-20 10:00:00",
        "2021-03-20 25:00:00",
        "20210231",
        "2021-3-2",
    ],
    schemas.STRING_ARRAY: [
        "a | b",
        "b;a,b",
        ";",
        "[]",
        '[" a ", ""]',
        '["a"] x',
        "['a']",
        '["a,b", "é"]',
        '"a"',
    ],
}
STAGES = [
    "Stage IIA",
    "Stage IIA (Mx)",
    " stade 3",
    "stage AJCC iib",
    "AJCC stage II",
    "2A",
    "Stage IVA",
    "ALL",
    "0",
]


def _has_melanoma(ipp):
    return (ipp or "").endswith(("7", "8"))


class _EdgeCaseGenerator:
    def __init__(self, seed, terms, patients):
        self.random = random.Random(seed)
        self.ids = [f"{index:05d}" for index in range(patients)] + [
            "é1",
            "🗹",
            "￮",
            "A",
            "a",
        ]
        self.terms = defaultdict(list)
        for row in terms:
            self.terms[row["concept"]].append(row["term"])

    def one(self, *options):
        return self.random.choice(options)

    def rarely(self, rare_value, default, probability=0.15):
        return rare_value if self.random.random() < probability else default

    def term(self, concept):
        return self.one(*self.terms[concept]).replace(
            " ", self.rarely(self.one("\n", "  ", "\xa0\t"), " ")
        )

    def token(self, axis=None):
        axis = axis or self.one(*"ttnm")
        common_categories = {"t": "1234", "n": "001x", "m": "000x"}[axis]
        category = self.rarely(
            self.one(*CATEGORIES[axis]), self.one(*common_categories), 0.4
        )
        rare_prefix = self.one("yp", "r", "y ", "ycai", "pppcc")
        return (
            self.one("", "", "", "", "c", "c", "p", "p", rare_prefix) + axis + category
        )

    def item(self, name):
        def pick_whitespace():
            return self.one("", " ", " ", "\n")

        def pick_separator():
            return self.one("", " ", " ", "/", " , ", "\n-", " ;; ")

        thickness = self.one(
            "0,5", "0.79", "08", "075", "1", "1,01", "2", "3", "4", "4.5", "00", "1.2.3"
        )
        generators = {
            ":token": lambda: self.token() + self.rarely(self.one(*MRI_SUFFIXES), ""),
            ":tnm": lambda: pick_separator().join(
                [
                    self.token("t"),
                    self.token("n"),
                    self.one(self.token("m"), "mais", ""),
                ]
            ),
            ":scattered": lambda: " et ".join(map(self.token, "mnt")),
            ":ptnm": lambda: pick_separator().join(
                pick_whitespace().join(["p", axis, self.one(*CATEGORIES[axis])])
                for axis in self.one("t", "tn", "tnm")
            ),
            ":stage": lambda: pick_whitespace().join(
                [self.one("stade", "stage ajcc"), self.one(*STAGE_NUMERALS)]
            ),
            ":breslow": lambda: self.one(
                pick_whitespace().join(
                    ["Breslow", self.one("", "de", ":"), thickness, "mm"]
                ),
                f"{thickness} mm d'épaisseur selon Breslow",
            ),
            ":grade": lambda: pick_whitespace().join(
                [
                    self.term(self.one("grade", "grade_eponym")),
                    self.one("", "de", "de grade"),
                    self.one(*GRADES),
                ]
            ),
            ":triple": lambda: "("
            + self.one(",", " , ").join(self.one(*"1231234") for _ in range(3))
            + ")",
            ":percent": lambda: self.one("0", "9", "10", "05", "100", "101", "12,5")
            + pick_whitespace()
            + "%",
            ":intensity": lambda: self.one("intensité ", "intensite:")
            + self.one(*INTENSITIES),
            ":score": lambda: self.one("", "score ", "score")
            + self.one("0", "1+", "2+", "2+", "3+", "05/03", "2"),
            ":ish": lambda: f"{self.term('ish')} {self.term(self.one('ish_amplified', 'ish_not_amplified'))}",
            ":cps": lambda: self.term("cps")
            + self.one("", " < ", "≥", " <= ")
            + self.one("9", "010", "2147483648"),
            ":board": lambda: " ".join(
                map(
                    self.term,
                    ("board_diagnostic", "board_surgical", "board_metastatic"),
                )
            ),
            ":elision": lambda: "pas d'autre",
        }
        return generators[name]() if name in generators else self.term(name)

    def text(self, ipp=None):
        names = self.one(
            *(MELANOMA_CONCEPT_GROUPS if _has_melanoma(ipp) else CONCEPT_GROUPS)
        ).split()
        names += self.rarely(self.one(*CONCEPT_GROUPS).split(), [])
        fragments = []
        for _ in range(self.one(0, 2, 3, 4, 5, 6, 8)):
            padding_length = self.one(*WINDOW_SIZES) - self.one(
                1, 2, 3, self.random.randrange(25)
            )
            padding = (
                " "
                + "".join(self.one(*"zzzz.🗹") for _ in range(padding_length))
                + self.one(" ", " ", "z")
            )
            fragment = self.item(self.one(*names))
            fragments.append(
                self.rarely(fragment.upper(), fragment.replace("fi", "ﬁ\xad"))
            )
            fragments.append(self.rarely(padding, self.one(*SEPARATORS), 0.25))
        return "".join(fragments[:-1])

    def ipp(self):
        valid_id = self.one(*self.ids)
        return self.rarely(
            self.one(None, "", " ", f"\xa0{valid_id}\t", SKEWED_ID), valid_id, 0.06
        )

    def day(self):
        valid_date = DIAGNOSIS_DAY + timedelta(self.one(*DAY_OFFSETS))
        return self.rarely(
            self.one(*EDGE_CASE_DATES, "20181231", "20190101", "20191231", "20200101"),
            f"{valid_date:%Y%m%d}1200",
        )

    def moment(self):
        return datetime(2021, 3, 31) + timedelta(hours=self.one(-1, 0, 0, 23, 24, 900))

    def report(self, index):
        ipp = self.rarely(SKEWED_ID, self.ipp(), 1 / 3)
        date_suffix = self.rarely(
            self.one(
                "_20210231",
                "_19990101",
                "_20210301_20210401",
                "_21000101_7",
                "_20211301",
            ),
            "",
        )
        filename_id = self.rarely(self.ipp(), ipp, 0.03) or ""
        row = {
            "metadata_file": f"{filename_id}_cr{index}{date_suffix}.json.txt",
            "patient_ipp": ipp,
        }
        row |= {
            "top_ipp": self.rarely(self.ipp(), None, 0.03),
            "visit_number": self.one(None, "", "V1"),
        }
        row |= {
            field: self.day() for field in ("start_date", "create_date", "update_date")
        }
        row |= {
            field: self.rarely(self.one(*EDGE_CASE_LABELS), None)
            for field in ("format_com_desc", "prescription_desc")
        }
        row |= {
            "type_description": self.rarely(
                self.one(*EDGE_CASE_LABELS), self.one("Biopsie", *KIND_LABELS.values())
            )
        }
        row |= {"pdf_present": self.rarely(False, True, 0.03)}
        row |= {"extract_error": self.rarely(self.one("", "bad"), None, 0.03)}
        return row | {
            "text": self.rarely(None, self.text(ipp), 0.02),
            "received_at": self.moment(),
        }

    def sidecar(self, row):
        document = defaultdict(dict)
        for column, key in schemas.SIDECAR_KEYS.items():
            parent, _, name = key.rpartition(".")
            (document[parent] if parent else document)[name] = row.get(column)
        document["Episode"]["NumeroEpisode"] = self.one(None, 12, 10**25, 'E\\"\n')
        document["Document"]["FileName"] = self.one("cœur.pdf", "é\x81.pdf", "€.pdf")
        text = json.dumps(
            document, ensure_ascii=self.rarely(True, False), indent=self.one(None, 1)
        )
        malformed = [
            "",
            "null",
            f"[{text}]",
            text[:-3],
            text + "}",
            text + "]",
            f"{text},{text}",
        ]
        malformed += ["{'IPP': '1'}", '{"a":NaN}']
        text = self.rarely(
            self.one(*malformed, "{}", f" \n{text}\r\n", f"\xa0{text}"), text
        )
        encoding = self.one(
            "utf-8", "utf-8-sig", "cp1252", "latin-1", self.rarely("utf-16", "utf-8")
        )
        return text.encode(encoding, "replace")

    def pdf(self, row):
        native = self.rarely(
            self.one(None, [], [None, " "], ["z" * 39 + "\xa0"], ["z" * 38 + "ﬁ"]),
            [row["text"], "z"],
        )
        ocr = self.one(None, [], [None], [None, None], ["\xad"], [self.text()])
        name = row["metadata_file"].removesuffix("json.txt") + self.rarely(
            "PDF", "pdf", 0.1
        )
        return {
            "file_path": name,
            "native_pages": native,
            "ocr_pages": ocr,
            "read_error": row["extract_error"],
        }

    def diagnosis(self, index):
        boundary_dates = [
            "2014-12-31T23:59",
            "2015-01-01",
            "2019-12-31",
            "2020-01-01",
            "2025-12-31T23:59",
            "2026-01-01",
        ]
        sampled_at = self.rarely(
            self.one(None, *boundary_dates),
            self.one("2021-03-01", "2021-03-01T08:00"),
            0.25,
        )
        return {
            "diagnostic_id": index,
            "ipp_ocr": self.ipp(),
            "date_prelevement": sampled_at and datetime.fromisoformat(sampled_at),
            "code_cim": self.one("C50.9", "C50", "\tc501\xa0", "D05.1", "C5", None),
            "libelle_cim": self.one(*EDGE_CASE_CELLS),
            "code_morphologique": self.one(
                "8520/3", "M-8522/3", "85003", "18520", "?", None
            ),
            "tnm_code": self.rarely(None, self.item(":tnm").upper()),
            "stage_date": self.one(None, self.moment()),
            "date_diagnostic_created_at": self.one(None, self.moment()),
        }

    def cohort_record(self, index):
        ipp = self.ipp()
        organ = self.one("SEIN", " sein", "melanome", "PROSTATE", "Mélanome", "", None)
        organ = "MELANOME" if _has_melanoma(ipp) else organ
        dates = {
            field: self.rarely(self.one(*EDGE_CASE_DATES), "2021-03-01 08:00")
            for field in DIAGNOSIS_DATE_COLUMNS
        }
        return {
            "record_no": 7 * index - 50,
            "ipp": ipp,
            "organe": organ,
            "code_cim": self.one(*EDGE_CASE_CELLS),
        } | dates

    def labelled(self):
        statuses = {
            field: self.one(" positive", "NEGATIVE", "?", None)
            for field in STATUS_FIELDS
        }
        histology = self.one("LOBULAR", "mixed_nst_lobular", "NST", None)
        return statuses | {
            "stage": self.rarely(self.one(None, " "), self.one(*STAGES)),
            "histology_type": histology,
        }

    def result_row(self, index):
        cells = {
            field.name: self.one(
                *CELLS_BY_TYPE.get(field.dataType, []) * 2, *EDGE_CASE_CELLS
            )
            for field in schemas.RESULT
        }
        cells |= self.labelled()
        return cells | {
            "line_no": 3 * index,
            "ipp": self.rarely(self.one(" IPP", "nan"), self.ipp(), 0.05),
        }

    def stored_patient(self, ipp):
        edge_case_tokens = (None, "", "2", "m", "n0(sn)", "tis x")
        row = {
            axis: self.rarely(self.one(*edge_case_tokens), self.token(axis).upper())
            for axis in "tnm"
        }
        row |= {
            field: self.one(None, DIAGNOSIS_DAY, DIAGNOSIS_DAY)
            for field in DIAGNOSIS_DATE_COLUMNS
        }
        row |= {
            "last_update": self.one(None, self.moment()),
            "treatment_keywords": self.one(None, [], ["a", " b"]),
        }
        row |= self.labelled()
        return row | {
            "ipp": self.rarely(f" {ipp}", ipp, 0.05),
            "review_note": self.one(None, "checked"),
        }


def write_edge_case_dataset(output_dir, terms_path, seed=1, num_reports=6_000):
    """Write all input tables to `output_dir` as Parquet, using the vocabulary at `terms_path`."""
    generator = _EdgeCaseGenerator(
        seed, pq.read_table(terms_path).to_pylist(), patients=num_reports // 5
    )
    archive = [generator.report(index) for index in range(num_reports)]
    for template, limit in DISTANCE_LIMIT_CASES:
        for gap in range(limit - 28, limit + 2):
            overrides = {
                "text": template.replace("~", "🗹".ljust(gap, ".")),
                "pdf_present": True,
                "extract_error": None,
            }
            archive.append(generator.report(-len(archive)) | overrides)
    landed = archive[: num_reports // 40] + [
        generator.report(num_reports + index) for index in range(num_reports // 8)
    ]
    diagnoses = [generator.diagnosis(index) for index in range(num_reports // 3)]

    def pick_sidecar_path(name):
        return generator.rarely(
            generator.one(f"old/{name}", f"{name}.tmp", f"{name}\n"), name, 0.05
        )

    sidecars = [
        {
            "file_path": pick_sidecar_path(row["metadata_file"]),
            "content": generator.sidecar(row),
        }
        for row in landed
    ]
    tables = {
        "reports": (archive, schemas.REPORTS),
        "diagnoses": (diagnoses + diagnoses[::9] + diagnoses[::27], schemas.DIAGNOSES),
        "sidecar_files": (
            [file | {"modified_at": generator.moment()} for file in sidecars],
            schemas.SIDECAR_FILES,
        ),
        "pdf_files": (
            [
                generator.pdf(row) | {"modified_at": generator.moment()}
                for row in landed
            ],
            schemas.PDF_FILES,
        ),
        "cohort_records": (
            [generator.cohort_record(index) for index in range(num_reports // 4)],
            schemas.COHORT_RECORDS,
        ),
        "result_rows": (
            [generator.result_row(index) for index in range(num_reports // 6)],
            schemas.RESULT_ROWS,
        ),
        "stored_patients": (
            [generator.stored_patient(ipp) for ipp in generator.ids[::2]],
            STORED_PATIENT_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            generator.random.sample(rows, len(rows)),
            schema,
        )
    shutil.copyfile(terms_path, output_dir / "clinical_terms.parquet")
    return str(output_dir)
