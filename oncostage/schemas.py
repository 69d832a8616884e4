"""Explicit schemas for every table that the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


def _build_string_schema(*names: str) -> StructType:
    return build_schema(**dict.fromkeys(names, STRING))


DIAGNOSES = build_schema(
    diagnostic_id=LONG,
    ipp_ocr=STRING,
    date_prelevement=TIMESTAMP_NTZ,
    code_cim=STRING,
    libelle_cim=STRING,
    code_morphologique=STRING,
    tnm_code=STRING,
    cancer_type=STRING,
    cancer_site=STRING,
    stage_date=TIMESTAMP_NTZ,
    date_diagnostic_created_at=TIMESTAMP_NTZ,
)

COHORT_RECORDS = build_schema(
    record_no=LONG,
    ipp=STRING,
    organe=STRING,
    code_cim=STRING,
    date_diag_tkc=STRING,
    date_diag_dcc=STRING,
)

SIDECAR = build_schema(
    IPP=STRING,
    Patient=_build_string_schema("IPP"),
    Episode=_build_string_schema("StartDate", "VisitNumber", "NumeroEpisode"),
    Document=_build_string_schema(
        "FileName",
        "PDFDocumentName",
        "TypeDescription",
        "FormatComDesc",
        "PrescriptionDesc",
        "CreateDate",
        "UpdateDate",
    ),
)

# Maps each report column to its source key in the sidecar.
SIDECAR_KEYS = {
    "patient_ipp": "Patient.IPP",
    "top_ipp": "IPP",
    "start_date": "Episode.StartDate",
    "visit_number": "Episode.VisitNumber",
    "numero_episode": "Episode.NumeroEpisode",
    "file_name": "Document.FileName",
    "pdf_document_name": "Document.PDFDocumentName",
    "type_description": "Document.TypeDescription",
    "format_com_desc": "Document.FormatComDesc",
    "prescription_desc": "Document.PrescriptionDesc",
    "create_date": "Document.CreateDate",
    "update_date": "Document.UpdateDate",
}

REPORTS = _concat_schemas(
    _build_string_schema("metadata_file", *SIDECAR_KEYS),
    build_schema(
        pdf_present=BOOLEAN,
        extract_error=STRING,
        text=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
)

FILE_LISTING = build_schema(file_path=STRING, modified_at=TIMESTAMP_NTZ)

SIDECAR_FILES = build_schema(
    file_path=STRING, content=BINARY, modified_at=TIMESTAMP_NTZ
)

PDF_PAGES = build_schema(
    native_pages=STRING_ARRAY, ocr_pages=STRING_ARRAY, read_error=STRING
)

PDF_FILES = _concat_schemas(
    build_schema(file_path=STRING), PDF_PAGES, build_schema(modified_at=TIMESTAMP_NTZ)
)

CLINICAL_TERMS = _build_string_schema("concept", "term", "edges")

BIOMARKERS = build_schema(
    histology_type=STRING,
    grade_sbr=INT,
    sbr_tubule_score=INT,
    sbr_nuclear_score=INT,
    sbr_mitotic_score=INT,
    er_percent=INT,
    er_intensity=STRING,
    er_status=STRING,
    pr_percent=INT,
    pr_intensity=STRING,
    pr_status=STRING,
    hormone_receptor_status_project=STRING,
    her2_ihc_score=STRING,
    her2_ish_result=STRING,
    her2_status=STRING,
    her2_qualification_project=STRING,
    pdl1_cps_value=INT,
    pdl1_cps_status_project=STRING,
)

# Per-patient extraction result: the selected report, report counts and biomarkers.
RESULT = _concat_schemas(
    _build_string_schema("stage", "tnm_raw", "t", "n", "m"),
    build_schema(document_date=DATE),
    _build_string_schema(
        "source_pdf",
        "status",
        "reason",
        "selection_reason",
        "document_kind",
        "tnm_context",
    ),
    build_schema(
        treatment_detected=BOOLEAN,
        treatment_keywords=STRING_ARRAY,
        surgery_detected=BOOLEAN,
        chemo_detected=BOOLEAN,
        radiotherapy_detected=BOOLEAN,
        metastasis_detected=BOOLEAN,
        documents_seen=INT,
        documents_with_stage=INT,
        last_update=TIMESTAMP_NTZ,
        stage_confidence=STRING,
    ),
    BIOMARKERS,
    build_schema(breast_anapath_sources=STRING),
)

RESULTS_CSV = _build_string_schema("ipp", *RESULT.names)

RESULT_ROWS = _concat_schemas(build_schema(line_no=LONG), RESULTS_CSV)

PATIENT_DIAGNOSIS = build_schema(
    ipp=STRING, organe=STRING, code_cim=STRING, date_diag_tkc=DATE, date_diag_dcc=DATE
)

PATIENT_TABLE = _concat_schemas(PATIENT_DIAGNOSIS, RESULT)
