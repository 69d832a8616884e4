"""Adapters for the optional PDF libraries (PyMuPDF, pypdf) and Tesseract OCR."""

from __future__ import annotations

import io
import shutil
import subprocess

from oncostage.sources.pdfs import PdfDecoder

try:
    import pymupdf
except ImportError:
    pymupdf = None

try:
    import pypdf
except ImportError:
    pypdf = None

# Pages are rendered at this zoom factor, and OCR treats each as a single block of French and English text.
OCR_ZOOM = 2.5
OCR_COMMAND = ("tesseract", "stdin", "stdout", "-l", "fra+eng", "--psm", "6")
OCR_SECONDS_PER_PAGE = 600


def installed_decoder() -> PdfDecoder | None:
    """Return a decoder that uses PyMuPDF with pypdf as a fallback, or None if neither is installed."""
    return PdfDecoder(read_text_layer, recognize_pages) if pymupdf or pypdf else None


def read_text_layer(content: bytes) -> list[str]:
    """Extract the embedded text of each page."""
    if pymupdf:
        with pymupdf.open(stream=content, filetype="pdf") as document:
            return [page.get_text() for page in document]
    return [page.extract_text() for page in pypdf.PdfReader(io.BytesIO(content)).pages]


def recognize_pages(content: bytes) -> list[str | Exception]:
    """Run OCR on each page, returning its text or the exception if that page failed."""
    if not (pymupdf and shutil.which(OCR_COMMAND[0])):
        raise RuntimeError("OCR needs PyMuPDF and Tesseract")
    with pymupdf.open(stream=content, filetype="pdf") as document:
        return [_ocr_page(page) for page in document]


def _ocr_page(page: pymupdf.Page) -> str | Exception:
    try:
        image = page.get_pixmap(matrix=pymupdf.Matrix(OCR_ZOOM, OCR_ZOOM)).tobytes(
            "png"
        )
        result = subprocess.run(
            OCR_COMMAND,
            input=image,
            capture_output=True,
            timeout=OCR_SECONDS_PER_PAGE,
            check=True,
        )
    except Exception as error:
        return error
    return result.stdout.decode(errors="replace")
