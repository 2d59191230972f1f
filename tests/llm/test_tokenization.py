import hashlib
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tablestats.llm.jobs import token_report
from tablestats.llm.tokenization.backtracking import BacktrackingEncoder
from tablestats.llm.tokenization.codec import Codec, decode_ids, encode_texts
from tablestats.llm.tokenization.vocabulary import DEFAULT_MODEL, read_vocabulary
from tests.helpers import create_df, load
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    generate_fuzz_strings,
    write_corpus,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_report_matches_sentencepiece(spark, sample_dir, tmp_path, library):
    texts = [
        None,
        "",
        " ",
        "▁x",
        "<s> <0x41>",
        prose(0, 400_000),
        "a" * 50_001,
        *load(sample_dir, "documents").text,
    ]
    for row, text in zip(
        collect_sorted_by_id(token_report(spark, write_corpus(tmp_path, texts))),
        texts,
        strict=True,
    ):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), library.decode(ids).encode())
        ]
        assert row[1:] == (len(ids), *digests)


def test_encode_matches_sentencepiece_on_edge_cases(library, vocabulary):
    texts = generate_fuzz_strings(
        [*"ab ▁\n\t\r\x00=-.é\u0301語🧿\ufffd\ufeff", "   ", " " * 17, "the", "ing"],
        3000,
    )
    texts += generate_fuzz_strings(list(vocabulary.ids), 3000, 8) + [
        char * n + "x" for char in " -=*" for n in range(70)
    ]
    assert Codec(vocabulary).encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


def test_decode_matches_sentencepiece_on_random_ids(library, vocabulary):
    rng = random.Random(0)
    id_pool = [0, 1, 2, *library.encode("  é the 🧿\n"), vocabulary.ids[" "]]
    id_pool += [vocabulary.byte_ids[byte] for byte in " é語".encode()]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(5000)]
    decoded = Codec(vocabulary).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]
    with pytest.raises(ValueError, match="between 0 and"):
        Codec(vocabulary).decode(pa.array([[len(vocabulary.surfaces)]]))


def reference_bpe_merge(text, scores):
    pieces = list(text)
    while merge_candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(pieces))
        if a + b in scores
    ]:
        _, index = min(merge_candidates)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


def test_backtracking_matches_reference_bpe_with_tied_and_unreachable_pieces():
    rng = random.Random(0)
    candidate_pieces = [
        "".join(letters)
        for length in range(2, 6)
        for letters in itertools.product("ab", repeat=length)
    ]
    for _ in range(60):
        scores = {"a": 0, "b": 0} | {
            piece: rng.randint(1, 5) for piece in rng.sample(candidate_pieces, 30)
        }
        encoder = BacktrackingEncoder(scores)
        for text in generate_fuzz_strings("aaabbbc", 40):
            assert encoder.encode(text) == reference_bpe_merge(text, scores)


def test_encode_decode_round_trip(spark, vocabulary):
    encoded_df = encode_texts(documents(spark, ["  two\n語 🧿", "", None]), vocabulary)
    assert [
        row.decoded for row in collect_sorted_by_id(decode_ids(encoded_df, vocabulary))
    ] == ["  two\n語 🧿", "", ""]
    missing_ids_df = create_df(spark, [(None,), ([None],), ([],)], "ids array<bigint>")
    assert [
        row.decoded for row in decode_ids(missing_ids_df, vocabulary).collect()
    ] == [""] * 3


def test_rejects_non_bpe_model(model_file, tmp_path):
    model = ModelProto.FromString(model_file.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not of the merge type"):
        read_vocabulary(str(tmp_path / "other.model"))
