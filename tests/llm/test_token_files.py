import random
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from oncostage.llm import token_files, tokenizing
from oncostage.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from oncostage.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    normalize_rows,
)

EOS_TOKEN_ID = 2


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_on_full_texts(name, wordwise, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 2_000)
    rng = random.Random(1)
    fragments = [
        *"aJÉßİΣ7.,.,'!  \n\t\x0b\x1c\x85\xa0̌😀",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(resolve_tokenizer_path(name), EOS_TOKEN_ID)
    assert encoder._is_wordwise == wordwise
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_000)
        ]
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


@pytest.mark.parametrize("length", [1, 7, 500])
def test_documents_round_trip_across_batch_and_sequence_boundaries(
    tokenizer, encode, length, monkeypatch
):
    monkeypatch.setattr(token_files, "BATCH_BYTES", 100)
    texts = [generate_text(i, i % 30) for i in range(60)]
    batch = pa.record_batch({"doc_id": range(60), "text": texts})
    sequences = token_files._pack_sequences(
        [batch], Encoder(tokenizer, EOS_TOKEN_ID), length
    )
    unpacked = pa.Table.from_batches(token_files._unpack_documents(sequences, 0))
    token_lists = [
        np.frombuffer(ids, "<u4").tolist() for ids in unpacked["ids"].to_pylist()
    ]
    assert token_lists == [[*encode(text), EOS_TOKEN_ID] for text in texts]


def test_round_trip_and_random_access(spark, tmp_path, tokenizer, encode):
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i, i)) for i in reversed(range(40)))]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_documents_df(spark, rows),
        output_dir,
        tokenizer,
        EOS_TOKEN_ID,
        sequence_length=64,
    )
    # Simulate a partial shard file left by a task whose executor was lost.
    (tmp_path / "token files" / "shards" / "0000000-lost.arrows").write_bytes(
        b"cut short"
    )

    results = read_token_files(spark, output_dir).orderBy("start").collect()
    token_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in results]
    expected = [(doc_id, [*encode(text), EOS_TOKEN_ID]) for doc_id, text in rows]
    assert normalize_rows(
        zip((row.doc_id for row in results), token_lists)
    ) == normalize_rows(expected)
    assert [row.doc_id for row in results] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in results] == np.cumsum([0, *map(len, token_lists)])[
        :-1
    ].tolist()

    token_stream = []
    manifest = read_manifest(spark, output_dir).orderBy("shard").collect()
    assert len(manifest) > 1
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        shard = TokenShard(unquote(urlparse(entry.uri).path))
        sequences = [shard[i] for i in range(len(shard))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert (entry.first_token, entry.n_sequences) == (len(token_stream), len(shard))
        assert {(len(ids), len(mask)) for ids, mask in sequences} == {(64, 64)}
        token_stream += [
            token for ids, mask in sequences for token in ids[mask.to_pylist()].tolist()
        ]
    assert token_stream == sum(token_lists, [])


def test_handles_empty_input(spark, tmp_path, tokenizer):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer, EOS_TOKEN_ID
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
