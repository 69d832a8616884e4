"""Decoding made-up PDFs, some of them deliberately corrupt. PyMuPDF and Tesseract are replaced by stand-ins."""

import sys
from contextlib import nullcontext
from subprocess import CalledProcessError, TimeoutExpired
from types import SimpleNamespace

import pytest

from oncostage import schemas
from oncostage.sources import pdf_tools
from oncostage.sources.pdfs import PdfDecoder, decode_pdfs
from tests.rows import make_df, pdf, pdf_pages


def test_decodes_binary_column_and_keeps_text_layer_when_ocr_fails(spark):
    def failing_ocr(content):
        raise OSError("no OCR here")

    contents = {"short": pdf("trop court"), "junk": b"junk", "absent": None}
    rows = [
        {"file_path": name, "content": content} for name, content in contents.items()
    ]
    decoded_df = decode_pdfs(
        make_df(spark, rows, schemas.SIDECAR_FILES), PdfDecoder(pdf_pages, failing_ocr)
    )
    assert sorted(
        decoded_df.select("file_path", *schemas.PDF_PAGES.names, "ocr_error").collect()
    ) == [
        ("absent", None, None, None, None),
        ("junk", None, None, "ValueError: not a whole PDF file", None),
        ("short", ["trop court"], None, None, "OSError: no OCR here"),
    ]


def test_reports_failed_page_and_keeps_other_pages(spark):
    files = make_df(spark, [{"content": pdf("")}], schemas.SIDECAR_FILES)
    decoded_df = decode_pdfs(
        files,
        PdfDecoder(
            pdf_pages, lambda content: ["une", TimeoutError("slow"), "", "deux"]
        ),
    )
    assert decoded_df.select("ocr_pages", "ocr_error").first() == (
        ["une", "deux"],
        "page 2: TimeoutError: slow",
    )


def test_lone_surrogate_in_page_text_is_replaced(spark):
    files = make_df(spark, [{"content": b"any"}], schemas.SIDECAR_FILES)
    decoded_df = decode_pdfs(
        files, PdfDecoder(lambda content: ["a\ud800b", None], lambda content: [])
    )
    assert decoded_df.first().native_pages == ["a?b", ""]


def test_each_page_is_rendered_and_sent_to_separate_ocr_process(monkeypatch):
    def make_fake_page(image):
        def get_pixmap(matrix):
            return SimpleNamespace(
                tobytes=lambda image_format: f"{image} {matrix} {image_format}".encode()
            )

        return SimpleNamespace(get_text=lambda: "", get_pixmap=get_pixmap)

    pages = [
        make_fake_page("une"),
        make_fake_page("blurred"),
        make_fake_page("huge"),
        make_fake_page("deux"),
    ]
    fake_pymupdf = SimpleNamespace(
        open=lambda stream, filetype: nullcontext(pages), Matrix=lambda x, y: x
    )
    ocr_script = "import sys, time; image = sys.stdin.read(); time.sleep(60 * ('huge' in image)); "
    ocr_script += "print(image, end=''); sys.exit('blurred' in image)"
    monkeypatch.setattr(pdf_tools, "pymupdf", fake_pymupdf)
    monkeypatch.setattr(pdf_tools, "OCR_COMMAND", (sys.executable, "-c", ocr_script))
    monkeypatch.setattr(pdf_tools, "OCR_SECONDS_PER_PAGE", 2)
    decoder = pdf_tools.installed_decoder()
    assert decoder.text_layer(b"scan") == [""] * 4
    first_page, process_error, timeout_error, last_page = decoder.ocr(b"scan")
    assert (first_page, last_page) == ("une 2.5 png", "deux 2.5 png")
    assert (type(process_error), type(timeout_error)) == (
        CalledProcessError,
        TimeoutExpired,
    )

    monkeypatch.setattr(pdf_tools, "OCR_COMMAND", ("no-such-program",))
    with pytest.raises(RuntimeError, match="needs PyMuPDF and Tesseract"):
        decoder.ocr(b"scan")
