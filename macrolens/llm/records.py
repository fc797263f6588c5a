"""Binary token files: length-delimited records with masked checksums and an offset index.

A data file holds one record for each document, in ascending id order over all files:

    length    unsigned 64-bit    bytes of data
    check     unsigned 32-bit    masked CRC-32C of the eight length bytes
    data      token ids, little-endian unsigned 16-bit (32-bit for larger vocabularies)
    check     unsigned 32-bit    masked CRC-32C of the data

This is the record framing that common training input readers take.  Beside each data
file lies an index with one fixed-width entry for each record (``INDEX``), so a reader
can visit records in any order with one seek each.  A manifest table names the files
that count: a file left by a task that failed or ran twice is in no manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.tokens import encoder, sliced
from macrolens.session import materialize, new_run_dir, read_table

INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])
BLOCK = 256
END_OF_TEXT = 0
#: Stands for a null doc_id in an index.
NO_ID = -(1 << 63)


@lru_cache(maxsize=None)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32C of two bytes at once; and the effect of 2**j zero bytes on each byte of a checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(0x82F63B78), np.uint32(0))
    pair = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(2):
        pair = one[pair & np.uint32(255)] ^ (pair >> np.uint32(8))
    shift = [np.stack([one[(b := np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) & np.uint32(255)] ^ (b >> np.uint32(8))
                       for k in range(4)])]
    for _ in range(47):
        shift.append(np.stack([_moved(row, shift[-1]) for row in shift[-1]]))
    return one, pair, np.stack(shift)


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crc & np.uint32(255)] ^ table[1][(crc >> np.uint32(8)) & np.uint32(255)]
            ^ table[2][(crc >> np.uint32(16)) & np.uint32(255)] ^ table[3][crc >> np.uint32(24)])


def _after_zeros(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Checksums ``crc`` after ``n_bytes`` further zero bytes each."""
    _, _, shift = _tables()
    crc, n_bytes = crc.copy(), n_bytes.astype(np.int64)
    for j in range(int(n_bytes.max(initial=0)).bit_length()):
        on = (n_bytes >> j) & 1 == 1
        crc[on] = _moved(crc[on], shift[j])
    return crc


def masked_crc32c(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each of the byte strings that follow one another in ``data`` (uint8).

    Strings are padded in front to whole blocks, since leading zeros leave a checksum
    of zero alone; all blocks are then summed side by side and joined by shifting.
    """
    _, pair, _ = _tables()
    sizes = sizes.astype(np.int64)
    blocks = np.maximum(1, -(-sizes // BLOCK))
    ends = np.cumsum(blocks) * BLOCK
    padded = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    starts = np.cumsum(sizes) - sizes
    padded[np.repeat(ends - sizes - starts, sizes) + np.arange(len(data))] = data
    columns = np.ascontiguousarray(padded.view("<u2").reshape(-1, BLOCK // 2).T)
    crc = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        crc = pair[(crc & np.uint32(0xFFFF)) ^ column] ^ (crc >> np.uint32(16))
    last = np.cumsum(blocks)
    behind = (np.repeat(last, blocks) - 1 - np.arange(len(crc))) * BLOCK
    crc = np.bitwise_xor.reduceat(_after_zeros(crc, behind), last - blocks)
    crc ^= _after_zeros(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes) ^ np.uint32(0xFFFFFFFF)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The framed records (uint8) of ids laid end to end, and the size of each record in bytes."""
    width = ids.dtype.itemsize
    sizes = lengths.astype(np.int64) * width
    heads = sizes.astype("<u8")
    raw = np.ascontiguousarray(ids).view(np.uint8)
    whole = sizes + 16
    out = np.empty(int(whole.sum()), np.uint8)
    at = np.cumsum(whole) - whole
    starts = np.cumsum(sizes) - sizes
    out[np.repeat(at + 12 - starts, sizes) + np.arange(len(raw))] = raw
    for k, (part, place) in enumerate(((heads, at), (masked_crc32c(heads.view(np.uint8), np.full(len(heads), 8)).astype("<u4"), at + 8),
                                       (masked_crc32c(raw, sizes).astype("<u4"), at + 12 + sizes))):
        n = 8 if k == 0 else 4
        out[place[:, None] + np.arange(n)] = part.view(np.uint8).reshape(-1, n)
    return out, whole


def write_records(documents: DataFrame, folder: str, tokenizer: str, byte_level: bool = True,
                  end_id: int = END_OF_TEXT, id_bytes: int = 2) -> DataFrame:
    """Encode ``text`` of each ``doc_id`` and write record files and indexes into ``folder``.

    The folder must be one that every executor can write to.  Returns the manifest, one
    row for each file: file, first_doc, n_docs, n_tokens.  A null text counts as empty and
    gives the end id alone; documents with the same id keep one record each, and those
    without id come first.  An empty table gives no file.
    """
    def write(batches):
        place, base = fs.FileSystem.from_uri(folder)
        place.create_dir(base, recursive=True)
        name, codec = f"tokens-{uuid.uuid4().hex}", encoder(tokenizer, byte_level, 8 * id_bytes)
        first, docs, tokens, offset = None, 0, 0, 0
        data = index = None
        for batch in batches:
            for part in sliced(batch, "text"):
                if data is None:
                    data, index = (place.open_output_stream(f"{base}/{name}.{end}") for end in ("records", "index"))
                    first = part["doc_id"][0].as_py()
                counts, ids = codec.encode(part["text"])
                ends = np.cumsum(counts + 1)
                every = np.full(int(ends[-1]), end_id, f"<u{id_bytes}")
                every[np.delete(np.arange(len(every)), ends - 1)] = ids
                framed, sizes = frame(every, counts + 1)
                entries = np.empty(len(sizes), INDEX)
                entries["doc_id"], entries["n_tokens"] = part["doc_id"].fill_null(NO_ID).to_numpy(), counts + 1
                entries["offset"] = offset + np.cumsum(sizes) - sizes
                data.write(framed)
                index.write(entries)
                docs, tokens, offset = docs + len(sizes), tokens + len(every), offset + len(framed)
        if data is not None:
            data.close()
            index.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": first, "n_docs": docs, "n_tokens": tokens}])

    ordered = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = ordered.mapInArrow(write, "file string, first_doc bigint, n_docs bigint, n_tokens bigint")
    return materialize(written, documents.sparkSession, "token-manifest")


def read_file(folder: str, name: str, id_bytes: int = 2, most_bytes: int = 16 << 20):
    """Yield (index entries, ids) for runs of records of one file, checking every checksum."""
    place, base = fs.FileSystem.from_uri(folder)
    with place.open_input_stream(f"{base}/{name}.index") as index, place.open_input_stream(f"{base}/{name}.records") as data:
        while raw := index.read(INDEX.itemsize * 65_536):
            entries = np.frombuffer(raw, INDEX)
            sizes = entries["n_tokens"].astype(np.int64) * id_bytes + 16
            parts = np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes)) + 1
            for run in np.split(np.arange(len(entries)), parts):
                whole = np.frombuffer(data.read(int(sizes[run].sum())), np.uint8)
                at = np.cumsum(sizes[run]) - sizes[run]
                inner = np.ones(len(whole), bool)
                inner[(at[:, None] + np.arange(12)).ravel()] = False
                inner[((at + sizes[run])[:, None] - np.arange(1, 5)).ravel()] = False
                ids = whole[inner].view(f"<u{id_bytes}")
                again, _ = frame(ids, entries["n_tokens"][run])
                if not np.array_equal(again, whole):
                    raise ValueError(f"{name}: a record is damaged")
                yield entries[run], ids


def shuffled_records(folder: str, name: str, seed: int = 0, id_bytes: int = 2):
    """Yield (doc_id, ids) of one file in random order, one seek for each record; a null id reads as ``NO_ID``."""
    place, base = fs.FileSystem.from_uri(folder)
    with place.open_input_file(f"{base}/{name}.index") as index, place.open_input_file(f"{base}/{name}.records") as data:
        entries = np.frombuffer(index.read(), INDEX)
        for k in np.random.default_rng(seed).permutation(len(entries)):
            data.seek(int(entries["offset"][k]) + 12)
            yield int(entries["doc_id"][k]), np.frombuffer(data.read(int(entries["n_tokens"][k]) * id_bytes), f"<u{id_bytes}")


def record_summary(manifest: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read the files of ``manifest`` back: each document's place among all ids, length and checksum.

    Columns: doc_id, start, n_tokens, ids_crc32 (of the ids as unsigned 32-bit integers), file.
    """
    files = manifest.collect()  # a row for each file, not for each document
    files.sort(key=lambda r: (r.first_doc is not None, r.first_doc, r.file))
    starts = np.cumsum([0] + [r.n_tokens for r in files]).tolist()

    def read(batches):
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for entries, ids in read_file(folder, name, id_bytes):
                    lengths = entries["n_tokens"].astype(np.int64)
                    ends = np.cumsum(lengths)
                    words = memoryview(ids.astype("<u4")).cast("B")
                    sums = [zlib.crc32(words[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entries["doc_id"], mask=entries["doc_id"] == NO_ID), pa.array(start + ends - lengths), pa.array(lengths),
                         pa.array(sums, pa.int64()), pa.array([name] * len(sums))],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "file"])
                    start += int(ends[-1])

    spark = manifest.sparkSession
    rows = [(r.file, s) for r, s in zip(files, starts)]
    named = spark.createDataFrame(rows, "file string, start bigint").repartition(max(1, len(rows)))
    return named.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string")


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as binary token records and describe each as read back from the files."""
    folder = new_run_dir(spark, "token-records")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_records(read_table(spark, sf_dir, "documents"), folder, path)
    return record_summary(manifest, folder)
