"""Helpers for building small synthetic rows and tables in tests."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from oncostage import schemas

KIND_LABELS = {
    "pathology": "Biopsie",
    "consultation": "Consultation",
    "rcp": "Fiche RCP",
    "radiology": "Scanner",
    "other": "Courrier",
}


def report(ipp, date_str, kind, text, file_number=1, **fields):
    """Build a readable report row for a `kind` in `KIND_LABELS`, with `date_str` (YYYYMMDD) in its file name."""
    return {
        "metadata_file": f"{ipp}_cr_{date_str}_{file_number}.json.txt",
        "patient_ipp": ipp,
        "type_description": KIND_LABELS[kind],
        "pdf_present": True,
        "text": text,
        "received_at": datetime(2021, 6, 1),
        **fields,
    }


def diagnosis(diagnosis_id, ipp, date_str="2021-03-01", icd_code="C50.9", **fields):
    sampled_at = date_str and datetime.fromisoformat(date_str)
    return {
        "diagnostic_id": diagnosis_id,
        "ipp_ocr": ipp,
        "date_prelevement": sampled_at,
        "code_cim": icd_code,
        **fields,
    }


def make_arrow_table(rows, schema):
    """Build an Arrow table from `rows` using a Spark `schema`, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.REPORTS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def pdf(*pages):
    """Build a fake PDF with one page per text. Only `pdf_pages` can parse it."""
    return "%PDF{}%EOF".format("\f".join(pages)).encode()


def pdf_pages(content):
    if not (content.startswith(b"%PDF") and content.endswith(b"%EOF")):
        raise ValueError("not a whole PDF file")
    return content[4:-4].decode().split("\f")
