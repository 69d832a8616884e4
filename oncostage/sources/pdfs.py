"""PDF text extraction on executors, using a caller-supplied decoder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, pandas_udf, when

from oncostage import schemas
from oncostage.operators.landing import is_likely_scanned, concat_pages

_TEXT_LAYER_SCHEMA = schemas.build_schema(
    native_pages=schemas.STRING_ARRAY, read_error=schemas.STRING
)
_OCR_SCHEMA = schemas.build_schema(
    ocr_pages=schemas.STRING_ARRAY, ocr_error=schemas.STRING
)


@dataclass(frozen=True)
class PdfDecoder:
    """Functions that extract per-page text from PDF bytes: `text_layer` for embedded text and `ocr` for scans.

    `ocr` returns the exception in place of the text for any page that fails.
    """

    text_layer: Callable[[bytes], list[str]]
    ocr: Callable[[bytes], list[str | Exception]]


def decode_pdfs(
    files: DataFrame,
    decoder: PdfDecoder,
    source_col: str = "content",
    load_bytes: Callable[..., bytes] = bytes,
) -> DataFrame:
    """Replace `source_col` with `native_pages`, `read_error`, `ocr_pages` and `ocr_error`.

    `source_col` holds the PDF bytes or a value, such as a path, that `load_bytes` resolves to them. Null input
    yields nulls. OCR runs only on scanned PDFs. A bad file never fails the job: decoding failures are recorded
    in `read_error`, and OCR failures in `ocr_error`, with the text layer and remaining pages preserved.
    """

    def extract_text_layer(source: object) -> tuple[list[str] | None, str | None]:
        if pd.isna(source):
            return None, None
        try:
            return [
                _sanitize_utf8(page) for page in decoder.text_layer(load_bytes(source))
            ], None
        except Exception as error:
            return None, format_error(error)

    def run_ocr(source: object) -> tuple[list[str] | None, str | None]:
        if pd.isna(source):
            return None, None
        try:
            pages = dict(enumerate(decoder.ocr(load_bytes(source)), 1))
        except Exception as error:
            return None, format_error(error)
        errors = [
            f"page {page_no}: {format_error(page)}"
            for page_no, page in pages.items()
            if isinstance(page, Exception)
        ]
        texts = [
            _sanitize_utf8(page)
            for page in pages.values()
            if page and not isinstance(page, Exception)
        ]
        return texts, "; ".join(errors) or None

    @pandas_udf(_TEXT_LAYER_SCHEMA)
    def text_layer_udf(sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(extract_text_layer, sources),
            columns=_TEXT_LAYER_SCHEMA.names,
            dtype=object,
        )

    @pandas_udf(_OCR_SCHEMA)
    def ocr_udf(sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(run_ocr, sources), columns=_OCR_SCHEMA.names, dtype=object
        )

    needs_ocr = isnull("read_error") & is_likely_scanned(concat_pages("native_pages"))
    return (
        files.withColumn("_layer", text_layer_udf(source_col))
        .select("*", "_layer.*")
        .withColumn("_ocr", ocr_udf(when(needs_ocr, col(source_col))))
        .select("*", "_ocr.*")
        .drop("_layer", "_ocr", source_col)
    )


def format_error(error: Exception) -> str:
    """Format an exception as `<type>: <message>` for an error column."""
    return _sanitize_utf8(f"{type(error).__name__}: {error}")


def _sanitize_utf8(text: str | None) -> str:
    """Replace lone surrogates, which broken fonts can produce and UTF-8 can't encode."""
    return (text or "").encode(errors="replace").decode()
