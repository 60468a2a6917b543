"""Write a tokenized corpus as binary record files with an offset index, and read it back.

A file is a row of records, each holding one document:

    length of the payload       8 bytes
    masked CRC-32 of the length 4 bytes
    payload                     document id (8 bytes), bytes per token id (1 byte), token ids
    masked CRC-32 of the payload 4 bytes

All numbers are little-endian. Token ids take two bytes where the vocabulary
allows it, else four. The index, a Parquet table, gives the file and offset
of every record, so a trainer can read them in any order. Only files named by
the index count: a repeated or failed task leaves files that nothing refers to.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import staged
from revlens.session import fresh_path, ship_package

HEAD = struct.Struct("<QI")
DOCUMENT = struct.Struct("<qB")
CHECKSUM = struct.Struct("<I")
#: Words whose ids a Python worker remembers between tasks, at about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
#: Characters whose words are looked up at once.
SLICE_CHARACTERS = 8_000_000

INDEX_SCHEMA = "doc_id long, file string, file_no int, record_no long, offset long, bytes long"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data holding checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(doc_id: int, ids: np.ndarray) -> bytes:
    payload = DOCUMENT.pack(doc_id, ids.itemsize) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return HEAD.pack(len(payload), masked_crc(length)) + payload + CHECKSUM.pack(masked_crc(payload))


def read_records(stream) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of an open file, in order; raises ValueError at the first damaged record."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size or masked_crc(head[:8]) != HEAD.unpack(head)[1]:
            raise ValueError("damaged record length")
        payload = stream.read(HEAD.unpack(head)[0])
        checksum = stream.read(CHECKSUM.size)
        if len(checksum) < CHECKSUM.size or CHECKSUM.unpack(checksum)[0] != masked_crc(payload):
            raise ValueError("damaged record")
        doc_id, width = DOCUMENT.unpack_from(payload)
        yield doc_id, np.frombuffer(payload, f"<u{width}", offset=DOCUMENT.size)


class WordEncoder:
    """Encodes whole texts, asking the tokenizer only once for each word.

    White space always ends a token in the tokenizers this is for, so a
    text's ids are those of its words, one after the other.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        both, *each = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Hello world", "Hello", "world"))
        if both != sum(each, []):
            raise ValueError(f"{tokenizer_file}: the ids of a word depend on the space before it")
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 2 ** 16 else "<u4"
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, with ``end_id`` after them."""
        end = np.array([end_id], self.dtype).tobytes()
        first = characters = 0
        for i, text in enumerate(texts, 1):
            characters += len(text)
            if characters < SLICE_CHARACTERS and i < len(texts):
                continue
            # these characters always end a token, so the pieces between them can be encoded alone
            split = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                     for text in texts[first:i]]
            new = self.learn(set().union(*split) - self.known.keys())
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, self.dtype)
            if len(self.known) > REMEMBERED_WORDS:
                # the words met first are mostly the frequent ones: keep those
                for word in new:
                    del self.known[word]
            first, characters = i, 0

    def learn(self, words: set[str]) -> list[str]:
        """Encode ``words`` and remember their ids."""
        new = list(words)
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for word, got in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(got.ids, self.dtype).tobytes()
        return new


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder: it keeps its words from task to task."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text into record files under ``folder``; returns their index.

    ``docs`` needs ``doc_id`` (not null) and ``text`` (null: empty); every
    document ends with ``end_id``. Files and records follow ascending
    ``doc_id``, rows of one id in an order that only their texts decide. ``folder`` must be reachable
    from all executors. An empty table gives an empty index.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file_no = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        encoder, offset, record_no, out = _encoder(tokenizer_file), 0, 0, None
        name = f"tokens-{file_no:05d}-{uuid.uuid4().hex[:12]}.bin"
        try:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                if not ids:
                    continue
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                sizes = []
                for doc_id, tokens in zip(ids, encoder.encode(texts, end_id)):
                    sizes.append(out.write(record := pack_record(doc_id, tokens)) or len(record))
                ends = offset + np.cumsum(sizes)
                n = len(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array([f"{folder}/{name}"] * n),
                    pa.array([file_no] * n, pa.int32()),
                    pa.array(np.arange(record_no, record_no + n)),
                    pa.array(ends - sizes), pa.array(np.array(sizes, "int64"))],
                    names=["doc_id", "file", "file_no", "record_no", "offset", "bytes"])
                offset, record_no = int(ends[-1]), record_no + n
        finally:
            if out is not None:
                out.close()

    # Spark samples the sort keys on its driver, so they hold a hash instead of whole texts
    text = F.coalesce("text", F.lit(""))
    ordered = (docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
               .repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
               .drop("text_hash"))
    return staged(ordered.mapInArrow(write, INDEX_SCHEMA), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read all files of an index: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    CRC-32 of the document's ids as unsigned 32-bit integers. Every checksum
    is verified. Each file is read by one task, record by record.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_no in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                rows, start = [], 0
                with store.open_input_stream(name, buffer_size=1 << 20) as stream:
                    for doc_id, ids in read_records(stream):
                        rows.append((file_no, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int32(), *[pa.int64()] * 4))],
                    names=["file_no", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = index.select("file", "file_no").distinct()
    # one file to a partition, so that each task holds and reads one
    found = staged(files.repartition(max(1, files.count()), "file_no").mapInArrow(
        read, "file_no int, doc_id long, start long, n_tokens long, ids_crc32 long"), "tokens-read")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).select(
        "file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return found.join(starts, "file_no").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write all documents to new token files in the shared folder and describe what reads back."""
    folder = fresh_path(docs.sparkSession, "llm", "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, end_id, folder))
