import pytest

from oncostage.errors import InputError
from oncostage.llm.license_templates import LICENSE_NOTICES, TEMPLATES, LicenseTemplate
from oncostage.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
)

MIT_NOTICE = next(notice.wording for notice in LICENSE_NOTICES if notice.label == "mit")


def collect_license_spans(spark, *texts, **options):
    rows = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.label, span.start, span.end, round(span.similarity, 2))
            for span in row.spans
        ]
        for row in rows
    ]


def test_every_template_matches_its_own_text(spark):
    spans_per_doc = collect_license_spans(
        spark,
        *(
            f"{generate_text(1, 7)}\n{template.wording.upper()}"
            for template in TEMPLATES
        ),
    )
    for template, spans in zip(TEMPLATES, spans_per_doc, strict=True):
        assert (template.label, 7, 1.0) in [
            (label, start, similarity) for label, start, _, similarity in spans
        ]


def test_key_phrases_match_all_exact_occurrences_only(spark):
    assert collect_license_spans(
        spark, "CC-BY, cc by", "cc cc by by", "all the rights reserved", "écc by", "cc"
    ) == [
        [("cc-by", 0, 2, 1.0), ("cc-by", 2, 4, 1.0)],
        [("cc-by", 1, 3, 1.0)],
        [],
        [],
        [],
    ]


def test_edited_notices_merge_across_alignment_diagonals(spark):
    with_insertion = MIT_NOTICE.replace("any person", "any natural or legal person")
    with_deletion = MIT_NOTICE.replace("associated ", "")
    assert collect_license_spans(
        spark, with_insertion, with_deletion, f"{MIT_NOTICE} {MIT_NOTICE}"
    ) == [
        [("mit", 0, 32, 0.91)],
        [("mit", 0, 28, 0.97)],
        [("mit", 0, 29, 1.0), ("mit", 29, 58, 1.0)],
    ]


def test_fragments_and_reordered_words_fail_verification(spark):
    words = MIT_NOTICE.split()
    fragment = " ".join(words[:15])
    reordered = " ".join(words[15:] + words[:15])
    with_gap = " ".join([*words[:15], generate_text(1, 40), *words[15:]])
    assert collect_license_spans(spark, fragment, reordered, with_gap) == [[], [], []]


def test_supports_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("internal", "Confidential"),
        LicenseTemplate("house", "do not share this text"),
    ]
    spans_per_doc = collect_license_spans(
        spark,
        "Confidential: do not share this text",
        templates=custom_templates,
        gram_size=4,
    )
    assert spans_per_doc == [[("internal", 0, 1, 1.0), ("house", 1, 6, 1.0)]]
    with pytest.raises(InputError):
        collect_license_spans(
            spark, "text", templates=[LicenseTemplate("empty", "...")]
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 30_000)} all rights reserved"),
        *[(None, "cc by")] * 2,
    ]
    result_df = scan_licenses(make_documents_df(spark, rows))
    results = result_df.collect()
    assert len(results) == len(set(rows))
    spans = {
        (row.doc_id, row.n_words, span.start) for row in results for span in row.spans
    }
    assert spans == {(1, 30_003, 30_000), (None, 2, 0)}
    assert {row.n_words for row in results if row.doc_id in (101, 102, 103)} == {0}
    assert not uses_python_udf(result_df)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
