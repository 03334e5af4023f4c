import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm.language import Pieces, predict_languages, word_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

def training():
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def test_sums_all_segmentations():
    pieces = ["^", "a", "b", "ab", "^a", "bab", "^abab", "aé"]
    chances = np.random.default_rng(0).random((len(pieces) + 1, 3))
    words = ["abab", "b", "aéx", "ab" * 30, "xyz"]
    got = word_scores(words, Pieces(pieces), chances)
    for word, scores in zip(words, got):
        word = f"^{word}"
        if len(word) < 10:
            total = 0
            for cuts in itertools.product([0, 1], repeat=len(word) - 1):
                ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
                parts = [word[a:b] for a, b in zip([0, *ends], ends)]
                if all(p in pieces or len(p) == 1 for p in parts):
                    total += np.prod([chances[pieces.index(p) if p in pieces else -1] for p in parts], axis=0)
            assert np.exp(scores) == pytest.approx(total)
        assert np.isfinite(scores).all()


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = predict_languages(docs, training(), VOCABULARY).join(docs.where(~training()), "doc_id").where("lang IS NOT NULL")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1.0), (2, "der Hund und die Katze", "de", 1.0), (3, None, "en", None), (4, "", "en", 1.0),
            (5, "123 ² -- \n", "de", 1.0), (6, "und " * 50_000, None, 1.0), (7, "漢" * 3000, None, 1.0), (7, "the", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = [tuple(r) for r in predict_languages(docs, F.lit(True), VOCABULARY).collect()]
    assert {(i, p) for i, p, _ in got if i != 7} == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de")}
    assert len(got) == 8 and all(0 <= s <= 1 for _, _, s in got)
    assert {p for _, p, _ in (tuple(r) for r in predict_languages(docs, F.lit(False), VOCABULARY).collect())} == {"und"}
    assert predict_languages(docs.limit(0), F.lit(True), VOCABULARY).collect() == []
