import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelflow.llm import records
from parcelflow.llm.records import WordEncoder, read_record, read_records, write_records

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello World", "", None, "  a \n\n b\t c\r\n", "it's   They'LL 12345 -- ok!!", "Straße ΟΔΟΣ Σ é ́x é 漢字 😀",
         "x y z w \x1c q\x85", "stop<|endoftext|>here <|startoftext|>", "long " * 20_000, "a" * 5000]


def write(spark, tmp_path, rows):
    folder = f"file://{tmp_path}/records"
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tokens int").repartition(4)
    return folder, write_records(docs, folder, TOKENIZER)


def test_files_hold_what_the_tokenizer_says(spark, tmp_path):
    ids = random.Random(2).sample(range(1000), len(TEXTS))
    folder, manifest = write(spark, tmp_path, [*zip(ids, TEXTS), (None, "no id")])
    got = sorted(read_records(manifest, folder).collect())
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for row, (doc_id, text) in zip(got, sorted(zip(ids, TEXTS)), strict=True):
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(tokens)), text
        assert zlib.crc32(row.ids) == zlib.crc32(tokens.tobytes()), text
        start += len(tokens)
    file = manifest.where("docs > 0").first().asDict()
    for position in range(file["docs"]):
        doc_id, tokens = read_record(folder, file, position)
        assert tokens.astype("<u4").tobytes() == next(r.ids for r in got if r.doc_id == doc_id)


def test_words_are_learnt_once_whatever_signs_follow(monkeypatch):
    encoder, tokenizer = WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = ["one, one. one!", "one two\none", "", "don't one,"]

    def encoded():
        return [np.frombuffer(ids, encoder.ids.dtype).tolist() for ids in encoder.encode(pa.array(texts))]

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded() == expected
    assert sorted(encoder.known.to_pylist()) == ["", "!", ",", ".", "don't", "one", "two"]
    monkeypatch.setattr(records, "_WORDS_KEPT", 2)
    monkeypatch.setattr(records, "_TEXT_BYTES", 10)
    assert encoded() == expected and encoded() == expected


def test_many_texts_take_little_memory():
    encoder, texts = WordEncoder(TOKENIZER), pa.array(["one two three four " * 5_000] * 80)
    tracemalloc.start()
    try:
        assert len({ids for ids in encoder.encode(texts)}) == 1
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def test_damage_is_noticed(spark, tmp_path):
    folder, manifest = write(spark, tmp_path, [(1, "one two three")])
    file = manifest.where("docs > 0").first().asDict()
    with open(file["data"], "r+b") as data:
        data.seek(14)
        data.write(b"\xff")
    with pytest.raises(ValueError, match="damaged"):
        read_record(folder, file, 0)


def test_empty_table(spark, tmp_path):
    folder, manifest = write(spark, tmp_path, [])
    assert read_records(manifest, folder).collect() == []
