"""Test that single-pass term matching agrees with a per-term search for arbitrary vocabularies."""

import random
from collections import Counter

import pytest

from oncostage import schemas
from oncostage.errors import InputError
from oncostage.operators.corpus import (
    list_mentions,
    normalize_readable_texts,
    tag_concepts,
)
from oncostage.vocabulary import Vocabulary
from tests.brute_force.mentions import TermMatcher, Text
from tests.brute_force.report import normalize_text
from tests.comparing import assert_rows_equal
from tests.rows import make_df, report


@pytest.mark.parametrize(
    ("alphabet", "edges"),
    [("ab é", ["both", "start"]), ("aab +.]^&", ["both", "both", "start", "none"])],
)
def test_random_vocabulary_with_prefixes_and_overlaps_matches_brute_force(
    spark, alphabet, edges
):
    rng = random.Random(alphabet)

    def random_string(chars, max_length):
        return "".join(rng.choices(chars, k=rng.randint(1, max_length)))

    terms = {
        (f"c{rng.randrange(12)}", " ".join(random_string(alphabet, 5).split()) or "a")
        for _ in range(60)
    }
    entries = [(concept, term, rng.choice(edges)) for concept, term in sorted(terms)]
    rows = [
        report(
            "1",
            "20210101",
            "other",
            random_string(alphabet * 3 + "AÉ\n_²𝐀🗹\u0301", 20),
            n,
        )
        for n in range(1_500)
    ]
    vocabulary = Vocabulary(entries)
    reference_matcher = TermMatcher(entries)
    texts = {
        row["metadata_file"]: Text(reference_matcher, normalize_text(row["text"]))
        for row in rows
    }
    tagged_df = tag_concepts(normalize_readable_texts(make_df(spark, rows)), vocabulary)

    concepts = vocabulary.concepts
    expected_flags = [
        {"metadata_file": file} | {c: text.has(c) for c in concepts}
        for file, text in texts.items()
    ]
    assert_rows_equal(
        tagged_df.select(
            "metadata_file", *(vocabulary.holds(c).alias(c) for c in concepts)
        ),
        expected_flags,
    )
    expected_mentions = [
        {
            "metadata_file": file,
            "concept": concept,
            "start_pos": start + 1,
            "mention": text.text[start:end],
        }
        for file, text in texts.items()
        for concept in concepts
        for start, end in text.mentions(concept)
    ]
    assert_rows_equal(list_mentions(tagged_df, vocabulary), expected_mentions)


def test_mentions_in_null_empty_and_duplicate_reports(spark):
    vocabulary = Vocabulary(
        [
            ("breast", "sein", "both"),
            ("Négation", "pas de", "both"),
            ("é", "ein", "none"),
        ]
    )
    # The report texts are synthetic.
    texts = [None, "", "rien", "𝐀 Pas\nde SEIN, sein"]
    rows = [report("1", "20210101", "other", text, i) for i, text in enumerate(texts)]
    reports_df = make_df(spark, [*rows, rows[-1], rows[-1] | {"metadata_file": None}])
    actual = list_mentions(
        tag_concepts(normalize_readable_texts(reports_df), vocabulary), vocabulary
    ).collect()
    whole_word_mentions = [
        ("Négation", 3, "Pas\nde"),
        ("breast", 10, "SEIN"),
        ("breast", 16, "sein"),
    ]
    expected_mentions = [*whole_word_mentions, ("é", 11, "EIN"), ("é", 17, "ein")]
    files = [rows[-1]["metadata_file"], rows[-1]["metadata_file"], None]
    assert Counter(map(tuple, actual)) == Counter(
        (file, *mention) for file in files for mention in expected_mentions
    )


def test_empty_vocabulary_matches_nothing_and_warns(spark):
    vocabulary = Vocabulary([])
    tagged_df = tag_concepts(
        normalize_readable_texts(
            make_df(spark, [report("1", "20210101", "other", "sein")])
        ),
        vocabulary,
    )
    assert list_mentions(tagged_df, vocabulary).collect() == []
    with pytest.warns(UserWarning, match="no term for 'breast'"):
        flags_df = tagged_df.select(
            vocabulary.holds("breast"), vocabulary.found_in(tagged_df.folded, "breast")
        )
    assert flags_df.first() == (False, False)


@pytest.mark.parametrize("entry", [("breast", " ", "both"), ("breast", "sein", "end")])
def test_invalid_term_raises_input_error(entry):
    with pytest.raises(InputError, match="breast"):
        Vocabulary([entry])


def test_oversized_vocabulary_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("oncostage.vocabulary.MAX_TERMS", 2)
    terms_df = make_df(
        spark,
        [{"concept": "c", "term": term, "edges": "both"} for term in "abc"],
        schemas.CLINICAL_TERMS,
    )
    with pytest.raises(InputError, match="more than 2 terms"):
        Vocabulary.from_table(terms_df)
