"""Token ids of a corpus in compact binary files with access to single documents.

A folder holds numbered ``.tok`` files and the table ``files``.  All files
share one zstandard dictionary, trained on the id arrays of some documents,
so that even a short document compresses well by itself.  A file is

    magic "TOKS0001" | SHA-256 of the dictionary, 32 bytes | dictionary length, 8 bytes | dictionary
    one zstandard frame a document: its ids, little-endian, 2 bytes each if all fit, else 4
    index: document id, frame offset, number of ids (3 x 8 bytes a document)
    number of documents, index offset, bytes an id (3 x 8 bytes)

with little-endian integers.  Documents stand in ascending order, in each file
and from file to file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.llm.storage import with_row_id
from callmart.llm.tokens import no_cycle_search, pack, text_encoder, tokenizer_path
from callmart.session import scratch_path

MAGIC = b"TOKS0001"
DICTIONARY_BYTES = 32_768
TRAINING_TEXTS = 1_000  # about so many short documents train the dictionary, which affects sizes only
TRAINING_CHARS = 4_000

_INDEX = np.dtype([("doc", "<i8"), ("offset", "<i8"), ("tokens", "<i8")])


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a folder on shared storage, given as a path or URI."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _narrow(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(ids: list[bytes]) -> bytes:
    """A dictionary for serialised id arrays; the arrays' own bytes if there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[:DICTIONARY_BYTES]


def _writer(folder: str, tokenizer: str, end_ids: tuple[int, ...], dictionary: bytes, width: int):
    head = MAGIC + hashlib.sha256(dictionary).digest() + np.int64(len(dictionary)).astype("<i8").tobytes() + dictionary
    end = pack(end_ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        first = next(iter(batches), None)
        if first is None:
            return
        encoder = text_encoder(tokenizer)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary \
            else zstandard.ZstdCompressor(level=3)
        task = TaskContext.get()
        # an attempt has its own name: a lost or repeated one leaves a file that the table does not list
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tok"
        system, inner = open_folder(folder)
        index: list[tuple[int, int, int]] = []
        with system.open_output_stream(f"{inner}/{name}") as out:
            out.write(head)
            at = len(head)
            for batch in chain([first], batches):
                for doc, text in zip(batch["_id"].to_pylist(), batch["_text"], strict=True):
                    with no_cycle_search():
                        ids = encoder.encode(text.as_py() or "") + end
                    frame = packer.compress(_narrow(ids, width))
                    out.write(frame)
                    index.append((doc, at, len(ids) // 4))
                    at += len(frame)
            out.write(np.array(index, _INDEX).tobytes() + np.array([len(index), at, width], "<i8").tobytes())
        yield pa.record_batch([pa.array([name]), pa.array([index[0][0]]), pa.array([len(index)]),
                               pa.array([sum(n for _, _, n in index)])], ["file", "first", "documents", "tokens"])
    return run


class TokenFile:
    """Random access to one file: the index is read once, then a frame a document."""

    def __init__(self, folder: str, name: str):
        system, inner = open_folder(folder)
        self.source = system.open_input_file(f"{inner}/{name}")
        size = self.source.size()
        count, at, self.width = np.frombuffer(self.source.read_at(24, size - 24), "<i8").tolist()
        self.index = np.frombuffer(self.source.read_at(count * _INDEX.itemsize, at), _INDEX)
        self.ends = np.append(self.index["offset"][1:], at)
        head = self.source.read_at(48, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{name} is no token file")
        dictionary = self.source.read_at(int.from_bytes(head[40:48], "little"), 48)
        if hashlib.sha256(dictionary).digest() != head[8:40]:
            raise ValueError(f"the dictionary of {name} is damaged")
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary \
            else zstandard.ZstdDecompressor()

    def ids(self, frame: bytes) -> bytes:
        found = self.unpacker.decompress(frame)
        return found if self.width == 4 else np.frombuffer(found, "<u2").astype("<u4").tobytes()

    def document(self, doc: int) -> np.ndarray:
        """The ids of one document."""
        k = int(np.searchsorted(self.index["doc"], doc))
        if k == len(self.index) or self.index["doc"][k] != doc:
            raise KeyError(doc)
        start = int(self.index["offset"][k])
        return np.frombuffer(self.ids(self.source.read_at(int(self.ends[k]) - start, start)), "<u4")

    def batches(self, size: int = 4 << 20) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """``(index rows, ids)`` of all documents, read in runs of about ``size`` bytes."""
        k = 0
        while k < len(self.index):
            start = int(self.index["offset"][k])
            last = max(k + 1, int(np.searchsorted(self.ends, start + size, "right")))
            block = self.source.read_at(int(self.ends[last - 1]) - start, start)
            rows = self.index[k:last]
            yield rows, [self.ids(block[a - start:b - start])
                         for a, b in zip(rows["offset"].tolist(), self.ends[k:last].tolist(), strict=True)]
            k = last


def _reader(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                for rows, ids in TokenFile(folder, name).batches():
                    tokens = rows["tokens"].astype(np.int64)
                    starts = start + np.cumsum(tokens) - tokens
                    start += int(tokens.sum())
                    yield pa.record_batch([pa.array(rows["doc"].astype(np.int64)), pa.array(starts), pa.array(tokens),
                                           pa.array(ids, pa.binary())], ["doc", "start", "n_tokens", "ids"])
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_ids: tuple[int, ...] = (), id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode all texts and write them to ``folder``, in ascending order of their ids.

    A NULL text is empty.  Rows whose id is NULL or repeated are stored under
    their number in the order of ids and contents instead.
    """
    path = tokenizer_path(tokenizer)
    encoder = text_encoder(path)
    width = 2 if encoder.library.get_vocab_size() <= 1 << 16 and max(end_ids, default=0) < 1 << 16 else 4
    rows = with_row_id(docs, id_col).select("_id", F.col(text_col).alias("_text"))
    share = min(1.0, TRAINING_TEXTS / max(1, rows.count()))
    sample = (rows.where(F.length("_text").between(1, TRAINING_CHARS)).select("_text").sample(share, seed=1)
              .limit(2 * TRAINING_TEXTS).collect())
    dictionary = train_dictionary([_narrow(encoder.encode(r[0]) + pack(end_ids), width) for r in sample])
    system, inner = open_folder(folder)
    system.create_dir(inner, recursive=True)
    (rows.repartitionByRange("_id").sortWithinPartitions("_id")
     .mapInArrow(_writer(folder, path, end_ids, dictionary, width), "file string, first long, documents long, tokens long")
     .write.parquet(f"{folder}/files"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc, start, n_tokens, ids)`` of all documents; ``start`` counts the ids of all documents before."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    count = max(1, files.count())
    return placed.repartition(count, "file").mapInArrow(_reader(folder), "doc long, start long, n_tokens long, ids binary")


def stored_tokens(spark, folder: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write the ids of all documents, and report from the files where each stands and its checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    to = scratch_path(spark, "tokens")
    write_tokens(docs, to, tokenizer, end_ids=(1,))
    return read_tokens(spark, to).select(F.col("doc").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
