"""Token ids of a corpus in binary files that give any token without decoding the others.

The files hold directly addressable codes. An id is split into 8-bit chunks, the
lowest first. Level 0 holds the first chunk of every id; a bitmap beside it marks the
ids that go on, and the next level holds the next chunk of those alone. The number of
marks before an id is its place on the next level. A directory counts the marks before
every stretch of the bitmap, so that few bytes have to be read to find it.

A file has little-endian 64-bit numbers first: ``MAGIC``, partition, number in the
partition, documents, ids, levels, then the chunks of each level. It goes on with the
document ids, a byte for each that tells whether it has one, and where its tokens begin,
with the end. For each level follow the chunks, the bitmap (lowest bit first, filled up
to whole stretches) and the directory; the last level needs neither of the latter.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.paths import join, new_run_root

TOKENIZER_FILE = "word_bpe_49k.json"
MAGIC = 0x31534944494E4B54
END_ID = 1
CHUNK_BITS = 8
STRETCH_BITS = 512
FILE_TOKENS = 2**24  # a file ends with the document that reaches so many
PART_CHARS = 2_000_000
MARK = "\x01"
WORDS_AT_ONCE = 10_000
KEPT_WORDS = 400_000
#: Letters that stay letters in lower case.
BEFORE_PUNCTUATION = r"([A-Za-z0-9À-ÖØ-öø-įı-ɏ])([.,;:!?])"
HEAD = 6 * 8
PLACE = "partition long, file long"
DOCUMENTS = f"{PLACE}, slot long, doc_id long, begin long, ids binary"


class Encoder:
    """Token ids of many texts at a time.

    Where a tokenizer drops white space and cuts before punctuation, words are encoded
    by themselves, so a word that occurs often needs to be encoded only once. New words
    go to the tokenizer together, with a mark between them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.ids(MARK)
        parts = [self.ids(x) for x in ("it's", MARK, "é1", "?!", "b")]
        self.by_word = len(self.mark) == 1 and np.array_equal(np.concatenate(parts), self.ids(f"it's {MARK} é1?! \n b"))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.starts = np.array([END_ID], dtype=np.uint32), np.array([0, 1])  # entry 0 ends a text

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def learn(self, words: list[str]) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            new = words[at : at + WORDS_AT_ONCE]
            joined = f" {MARK} ".join(new)
            if self.by_word and joined.count(MARK) == len(new) - 1:
                ids = self.ids(joined)
                marks = ids == self.mark[0]
                sizes = np.diff(np.concatenate([[-1], np.flatnonzero(marks), [len(ids)]])) - 1
                ids = ids[~marks]
            else:
                found = [self.ids(w) for w in new]
                ids, sizes = np.concatenate(found), np.array([len(x) for x in found])
            self.known.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new)), strict=True))
            self.tokens = np.concatenate([self.tokens, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, with ``END_ID`` after each text, and each text's number of ids."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        texts = pc.fill_null(texts, "")
        if self.by_word:
            words = pc.ascii_split_whitespace(pc.ascii_lower(pc.replace_substring_regex(texts, BEFORE_PUNCTUATION, r"\1 \2")))
        else:
            words = pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        coded = words.flatten().dictionary_encode()
        found = coded.dictionary.to_pylist()
        self.learn([w for w in found if w not in self.known])
        entries = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        which = np.insert(entries[coded.indices.to_numpy()], ends, 0)
        first, counts = self.starts[which], self.starts[which + 1] - self.starts[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.tokens[np.repeat(first - total[:-1], counts) + np.arange(total[-1])]
        return ids, np.diff(total[ends + np.arange(1, len(ends) + 1)], prepend=0)


@lru_cache(maxsize=1)
def encoder_from(path: str) -> Encoder:
    """One encoder for all tasks of a worker, with the words it has learned."""
    return Encoder(path)


def code_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the chunks and which of their ids go on."""
    levels, rest = [], ids
    while True:
        chunks, rest = rest.astype(np.uint8), rest >> CHUNK_BITS
        more = rest > 0
        levels.append((chunks, more))
        if not more.any():
            return levels
        rest = rest[more]


def pack(partition: int, number: int, doc_ids: np.ndarray, known: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file."""
    levels = code_levels(ids)
    head = [MAGIC, partition, number, len(counts), len(ids), len(levels), *[len(chunks) for chunks, _ in levels]]
    out = [np.array(head, dtype="<i8"), doc_ids.astype("<i8"), known.astype(np.uint8), np.cumsum([0, *counts]).astype("<i8")]
    for chunks, more in levels[:-1]:
        bits = np.zeros(-(-len(more) // STRETCH_BITS) * STRETCH_BITS, dtype=bool)
        bits[: len(more)] = more
        marks = bits.reshape(-1, STRETCH_BITS).sum(axis=1)
        out += [chunks, np.packbits(bits, bitorder="little"), (np.cumsum(marks) - marks).astype("<i8")]
    return b"".join(x.tobytes() for x in [*out, levels[-1][0]])


class TokenFile:
    """A file's tokens, each readable by itself. ``read(offset, size)`` gives the file's bytes."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self.read = read
        magic, self.partition, self.number, self.documents, self.size, levels = self.numbers(0, 6)
        if magic != MAGIC:
            raise ValueError("this is no token file")
        self.levels, at = [], HEAD + 8 * levels
        self.doc_at, at = at, at + 9 * self.documents
        self.start_at, at = at, at + 8 * (self.documents + 1)
        for chunks in self.numbers(HEAD, levels).tolist():
            stretches = -(-chunks // STRETCH_BITS)
            bitmap = at + chunks
            self.levels.append((at, bitmap, bitmap + stretches * STRETCH_BITS // 8))
            at = bitmap + stretches * (STRETCH_BITS // 8 + 8)

    def numbers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self.read(offset, 8 * count), dtype="<i8")

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end`` of the file."""
        ids, where = np.zeros(end - start, dtype=np.uint32), np.arange(end - start)
        for depth, (chunks, bitmap, directory) in enumerate(self.levels):
            if not len(where):
                break
            ids[where] |= np.frombuffer(self.read(chunks + start, end - start), np.uint8).astype(np.uint32) << (CHUNK_BITS * depth)
            if depth == len(self.levels) - 1:
                break
            stretch = start // STRETCH_BITS
            first = stretch * STRETCH_BITS
            packed = np.frombuffer(self.read(bitmap + first // 8, -(-end // 8) - first // 8), np.uint8)
            bits = np.unpackbits(packed, bitorder="little")[: end - first].astype(bool)
            before = int(self.numbers(directory + 8 * stretch, 1)[0]) + int(bits[: start - first].sum())
            where = where[bits[start - first :]]
            start, end = before, before + len(where)
        return ids

    def token(self, place: int) -> int:
        return int(self.tokens(place, place + 1)[0])

    def starts(self) -> np.ndarray:
        """Where each document's tokens begin, with the end."""
        return self.numbers(self.start_at, self.documents + 1)

    def doc_ids(self) -> list[int | None]:
        known = self.read(self.doc_at + 8 * self.documents, self.documents)
        return [i if k else None for i, k in zip(self.numbers(self.doc_at, self.documents).tolist(), known, strict=True)]


def parts_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of about PART_CHARS letters, so that memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(sizes):
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PART_CHARS)) + 1
        yield batch.slice(at, end - at)
        at = end


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, file_tokens: int = FILE_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into token files in a new folder ``path``.

    Documents stand in ascending order of doc_id, those without one first, and equal
    ones by a hash of their text; repeated rows are documents of their own. A null or
    empty text has the end id alone. An empty table leaves no token files. Texts are
    encoded whole, whatever their length. The tokenizer file is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, partition, number = encoder_from(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        held, size = [], 0
        flush = lambda: pa.RecordBatch.from_pydict(
            {"data": pa.array([pack(partition, number, *[np.concatenate(x) for x in zip(*held, strict=True)])], pa.binary())}
        )
        for batch in batches:
            for part in parts_of(batch):
                ids, counts = encoder.encode(part["text"])
                doc_ids, known = pc.fill_null(part["doc_id"], 0).to_numpy(), pc.is_valid(part["doc_id"]).to_numpy(zero_copy_only=False)
                ends, at = np.cumsum(counts), 0
                while at < len(ends):
                    begun = ends[at] - counts[at]
                    end = min(len(ends), int(np.searchsorted(ends, begun + file_tokens - size)) + 1)
                    held.append((doc_ids[at:end], known[at:end], counts[at:end], ids[begun : ends[end - 1]]))
                    size, at = size + int(ends[end - 1] - begun), end
                    if size >= file_tokens:
                        yield flush()
                        held, size, number = [], 0, number + 1
        if held:
            yield flush()

    order = ["doc_id", "twin"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("twin"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    # Spark's text writer puts the bytes of a row into a file as they are. The line end behind them is never read.
    files = rows.mapInArrow(encode, "data binary").select(F.col("data").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).filter("length > 0").select("content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files under ``path``.

    ``partition``, ``file`` and ``slot`` say where it stands, ``begin`` is its first
    token's place in the file, ``ids`` holds its ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch["content"]):
            data = content.as_buffer()
            file = TokenFile(lambda offset, size, data=data: data[offset : offset + size])
            starts, doc_ids, at = file.starts(), file.doc_ids(), 0
            while at < file.documents:
                end = max(at + 1, int(np.searchsorted(starts, starts[at] + PART_CHARS, side="right")) - 1)
                ids = file.tokens(int(starts[at]), int(starts[end])).astype("<u4").tobytes()
                cuts = (starts[at : end + 1] - starts[at]) * 4
                rows = end - at
                yield pa.RecordBatch.from_pydict(
                    {
                        "partition": np.full(rows, file.partition),
                        "file": np.full(rows, file.number),
                        "slot": np.arange(at, end),
                        "doc_id": pa.array(doc_ids[at:end], pa.int64()),
                        "begin": starts[at:end],
                        "ids": pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(cuts.astype("<i4")), pa.py_buffer(ids)]),
                    }
                )
                at = end

    return binary_files(spark, path).mapInArrow(read, DOCUMENTS)


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids the files before each one hold, from the files' first bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(c.as_py(), dtype="<i8") for c in batch["head"]]
            yield pa.RecordBatch.from_pydict({k: pa.array([h[i] for h in heads], pa.int64()) for k, i in (("partition", 1), ("file", 2), ("size", 4))})

    files = binary_files(spark, path).select(F.substring("content", 1, HEAD).alias("head"))
    files = files.mapInArrow(read, f"{PLACE}, size long")
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("partition").agg(F.sum("size").alias("all"))  # one row for each task that wrote
    sizes = sizes.select("partition", F.coalesce(F.sum("all").over(before("partition")), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("size").over(before("partition", "file")), F.lit(0))
    return files.withColumn("within", within).join(sizes, "partition").select("partition", "file", (F.col("start") + F.col("within")).alias("start"))


def documents_in_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in the corpus's token files, its number of ids and their checksum."""
    path = join(new_run_root(spark, "tokens"), "files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    found = read_token_files(spark, path).select(
        "partition", "file", "doc_id", "begin", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return found.join(file_starts(spark, path), ["partition", "file"]).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )
