"""Token sequences as length-delimited binary records, with an index for reads in any order.

A data file is a row of records: the byte length of the sequence (8 bytes), a masked checksum
of that length (4), the token ids, and a masked checksum of these (4), all little-endian.
Masking keeps a checksum from looking like the checksum of data that holds checksums.  The
index file beside it has 32 bytes a record: document id, offset in the data file, tokens
before it in the file, and its number of tokens.

Tasks write their own files under names never used before, and only files that a finished
task reports enter the manifest, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import sys
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("start", "<i8"), ("tokens", "<i8")])
_WORDS_KEPT = 200_000  # most words beyond the frequent ones never come again
_TOGETHER = 5_000  # new words encoded in one go
_TEXT_BYTES = 2_000_000  # text encoded at once, or one document
_SIGNS = ".,;:!?*#$%&"
MANIFEST = "part int, data string, index string, docs long, tokens long, id_bytes int"


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return b"".join((length, masked_checksum(length), data, masked_checksum(data)))


def read_frame(stream) -> bytes:
    """The next record's bytes; fails if a checksum does not match."""
    head = stream.read(12)
    data = stream.read(int.from_bytes(head[:8], "little") + 4)
    if head[8:] != masked_checksum(head[:8]) or data[-4:] != masked_checksum(data[:-4]):
        raise ValueError("damaged record")
    return data[:-4]


def _joined(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    at = np.repeat(starts - np.cumsum(counts) + counts, counts)
    return values[at + np.arange(len(at))]


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never span a blank or line feed
    and whose last token of a word ends in ``</w>``.

    Such texts can be encoded a word at a time, and words recur: each is encoded once and
    then looked up.  Signs after the letters of a word, but for an apostrophe, are looked up
    on their own.  New words of letters are encoded many at a time and told apart by the ends.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, f"<u{self.id_bytes}")  # of all known words
        self.starts = self.counts = np.zeros(0, np.int64)  # of each word's ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.ids.dtype)

    def _learn(self, new: pa.Array) -> None:
        letters = pc.utf8_is_alpha(new).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])
        words, found, counts = new.take(pa.array(order)).to_pylist(), [self.ids], []
        together = int(letters.sum())
        for first in range(0, together, _TOGETHER):
            run = words[first : min(first + _TOGETHER, together)]
            ids = self._ids(" ".join(run))
            own = np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
            if len(own) != len(run):
                each = [self._ids(word) for word in run]
                ids, own = np.concatenate(each), [len(e) for e in each]
            found.append(ids)
            counts.extend(own)
        each = [self._ids(word) for word in words[together:]]
        counts = np.array([*counts, *map(len, each)], np.int64)
        back = np.argsort(order)
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(counts) - counts)[back]])
        self.counts = np.concatenate([self.counts, counts[back]])
        self.ids = np.concatenate([*found, *each])
        self.known = pa.concat_arrays([self.known, new])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Positions of these different words among the known ones."""
        at = pc.index_in(words, self.known)
        if len(self.known) > _WORDS_KEPT:  # only those in use stay
            used = at.drop_null().to_numpy()
            self.known, self.counts = self.known.take(pa.array(used)), self.counts[used]
            self.ids = _joined(self.ids, self.starts[used], self.counts)
            self.starts = np.cumsum(self.counts) - self.counts
            at = pc.index_in(words, self.known)
        new, before = at.is_null(), len(self.known)
        at = at.fill_null(0).to_numpy().astype(np.int64)
        if len(at) and pc.any(new).as_py():
            self._learn(words.filter(new))
            at[new.to_numpy(zero_copy_only=False)] = np.arange(before, len(self.known))
        return at

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text."""
        texts = texts.cast(pa.large_string())
        ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(ends, before + _TEXT_BYTES, "right")))
            split = pc.split_pattern(pc.replace_substring(texts.slice(first, after - first), "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            stems = pc.utf8_rtrim(words.dictionary, characters=_SIGNS)
            plain = pc.utf8_is_alpha(stems)
            tails = pc.if_else(plain, pc.replace_substring_regex(words.dictionary, f"^[^{_SIGNS}]+", ""), "")
            parts = pa.concat_arrays([pc.if_else(plain, stems, words.dictionary), tails]).dictionary_encode()
            at = self._look_up(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
            of_word = self.counts[at].reshape(-1, 2).sum(axis=1)
            ids = _joined(self.ids, self.starts[at], self.counts[at])
            order = words.indices.to_numpy()
            data = _joined(ids, (np.cumsum(of_word) - of_word)[order], of_word[order]).tobytes()
            cuts = np.concatenate([[0], np.cumsum(of_word[order])])[split.offsets.to_numpy()] * self.id_bytes
            for a, b in pairwise(cuts.tolist()):
                yield data[a:b]
            first = after


def _encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this worker process, which keeps the words it knows from task to task.

    Tasks bring their own copy of this module, so the encoder is held where modules are.
    """
    kept = sys.modules.setdefault("parcelflow_kept_encoders", ModuleType("parcelflow_kept_encoders")).__dict__
    if tokenizer not in kept:
        kept[tokenizer] = WordEncoder(tokenizer)
    return kept[tokenizer]


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encoder, rows, offset, tokens = _encoder(tokenizer), [], 0, 0
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{root}/{uuid.uuid4().hex}"
    end = end_id.to_bytes(encoder.id_bytes, "little")
    with store.open_output_stream(f"{name}.records") as out:
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                record = frame(ids + end)
                out.write(record)
                count = len(ids) // encoder.id_bytes + 1
                rows.append((doc_id, offset, tokens, count))
                offset, tokens = offset + len(record), tokens + count
    pa.default_memory_pool().release_unused()  # this process stays, idle or at other work
    with store.open_output_stream(f"{name}.index") as out:
        out.write(np.array(rows, _INDEX).tobytes())
    values = (TaskContext.get().partitionId(), f"{name}.records", f"{name}.index", len(rows), tokens, encoder.id_bytes)
    kinds = (pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32())
    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)],
                                     ["part", "data", "index", "docs", "tokens", "id_bytes"])


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id, text``) into record files below ``folder``.

    ``folder`` is new and shared by all executors; ``tokenizer`` is the path of a tokenizer
    file.  Each sequence ends in ``end_id``.  Documents stand in ascending doc_id, equal ones
    in the order of their text; a null text is empty; rows without a doc_id are left out;
    other columns are ignored.  Returns the manifest, one row a file, also stored there.
    """
    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id), MANIFEST)
     .write.mode("errorifexists").parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)

    def batch(rows: np.ndarray, before: int, ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_id"]), pa.array(rows["start"] + before), pa.array(rows["tokens"]), pa.array(ids, pa.binary())],
            ["doc_id", "start", "n_tokens", "ids"])

    for files in batches:
        for file in files.to_pylist():
            with store.open_input_stream(file["index"]) as stream:
                index = np.frombuffer(stream.read(), _INDEX)
            with store.open_input_stream(file["data"], buffer_size=1 << 20) as stream:
                first, ids, held = 0, [], 0
                for i in range(len(index)):
                    ids.append(np.frombuffer(read_frame(stream), f"<u{file['id_bytes']}").astype("<u4").tobytes())
                    held += len(ids[-1])
                    if held > 8_000_000 or i + 1 == len(index):
                        yield batch(index[first : i + 1], file["before"], ids)
                        first, ids, held = i + 1, [], 0


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every record: ``start`` counts the tokens of all
    records before it, ``ids`` holds its token ids as little-endian 32-bit integers."""
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    files = manifest.where("docs > 0").withColumn("before", before)
    return (files.repartition(max(manifest.count(), 1), "data").mapInArrow(partial(_read, folder=folder),
                                                 "doc_id long, start long, n_tokens long, ids binary"))


def read_record(folder: str, file: dict, position: int) -> tuple[int, np.ndarray]:
    """One record by its position in a file of the manifest, without reading the others."""
    store, _ = fs.FileSystem.from_uri(folder)
    with store.open_input_file(file["index"]) as index:
        row = np.frombuffer(index.read_at(_INDEX.itemsize, position * _INDEX.itemsize), _INDEX)[0]
    with store.open_input_file(file["data"]) as data:
        data.seek(int(row["offset"]))
        return int(row["doc_id"]), np.frombuffer(read_frame(data), f"<u{file['id_bytes']}")
