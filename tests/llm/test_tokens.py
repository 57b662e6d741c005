import gc
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.llm import packing
from parcelflow.llm.byte_bpe import Encoder, Utf8Stream, decode, encode_documents
from parcelflow.llm.packing import assign, pack_documents
from parcelflow.llm.vocabulary import SPLIT

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
#: Invented texts with unusual white space, scripts and an end mark.
ODD = [None, "", " ", "a  b \n \n c", "\n ", "end \n", "x\x1cy !\x1c!", "\xa0 \xa0x", "I'm, you'll  'sfoo\n\n  bar\t\tq",
       "日本語 123456789 ١٢٣", "🎉🎉 á", "<|endoftext|> after", "long " * 3000, "ab" * 4000]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(RANKS)


@pytest.fixture(scope="module")
def expected(encoder):
    return tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=encoder.transducer.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\tabethinrs'")), max_size=60))
def test_ids_equal_the_common_encoder_and_decode_back(encoder, expected, text):
    ids = encoder.encode(text)
    assert ids == expected.encode_ordinary(text)
    assert "".join(decode(ids, encoder.transducer.tokens, step=3)) == text


@settings(max_examples=200, deadline=None)
@given(data=st.binary(max_size=30), cuts=st.lists(st.integers(0, 30), max_size=6))
def test_utf8_stream_does_not_depend_on_cuts(data, cuts):
    stream, places = Utf8Stream(), [0, *sorted(min(c, len(data)) for c in cuts), len(data)]
    text = "".join(stream.feed(data[a:b]) for a, b in zip(places, places[1:])) + stream.close()
    assert text == data.decode("utf-8", "replace")


def test_encode_documents(spark, expected):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")
    found = {r.doc_id: r.ids for r in encode_documents(spark, docs, RANKS).collect()}
    assert found == {i: expected.encode_ordinary(t or "") for i, t in enumerate(ODD)}


def test_packed_pieces_give_every_document_back(spark):
    from tokenizers import Tokenizer

    rows = [(i % 60, t, "clash") for i, t in enumerate(ODD * 5)]
    docs = spark.createDataFrame([(i, t, x) for i, (_, t, x) in enumerate(rows)], "doc_id long, text string, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(spark, docs, FOLDER, with_ids=True).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids) > 0
    for i, (_, text, _) in enumerate(rows):
        found = sorted(pieces[i], key=lambda p: p.start)
        ids = [x for p in found for x in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in found} == {len(ids)}
        assert [p.start for p in found] == list(np.cumsum([0, *(p.length for p in found)])[:-1])
    for found in sequences.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == list(np.cumsum([0, *(p.length for p in found)])[:-1])
        total = sum(p.length for p in found)
        assert total == 2048 or total & (total - 1) == 0


def test_sequences_have_similar_attention_cost():
    rng = np.random.default_rng(1)
    spent = defaultdict(float)
    for _, _, length, sequence, _ in assign(rng.integers(10, 900, 4000).tolist()):
        spent[sequence] += length * length
    full = list(spent.values())[:-11]
    assert np.std(full) < 0.35 * np.mean(full)


def test_no_documents_no_pieces(spark):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0


def test_packing_leaves_no_encoder_in_the_processes(spark):
    docs = spark.range(16 * packing.PIECES * 2).selectExpr("id as doc_id", "concat('some words ', id) as text").repartition(16)
    assert {r.doc_id for r in pack_documents(spark, docs, FOLDER).collect()} == set(range(16 * packing.PIECES * 2))

    def count(batches):
        for _ in batches:
            yield pa.record_batch({"encoders": [sum(isinstance(x, packing.Encoder) for x in gc.get_objects())]})

    left = spark.range(0, 64, 1, 64).mapInArrow(count, "encoders long").collect()
    assert len(left) == 64 and not any(r.encoders for r in left)
