"""SentencePiece encoding and decoding with a suffix array.

Text is cut where no piece can reach across, and each distinct stretch of a batch
is encoded once. The stretches are joined and their suffixes sorted; binary search
finds the range of suffixes that begin with each piece, so every occurrence of
every piece is an edge of a lattice. Edges are sorted by where they end and relaxed
in that order. For a byte-pair model exactly one edge into each position continues
the encoding before it: the one whose piece stays apart from the piece before it
when both are merged by the model's own priorities.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from turnstile.llm.frames import packed

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KEPT_STRETCHES = 250_000
BATCH_CHARS = 400_000
KEPT_PAIRS = 1_000_000
PAIR_BITS = 21
MIXER = np.uint64(0x9E3779B97F4A7C15)  # an odd number with mixed bits
LETTERS = "A-Za-zÀ-ɏ"


class SubwordModel:
    """Pieces and merge priorities of a byte-pair model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in range(size) if not special(i)}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        spelled = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if special(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(size)
        ]
        self.letters_of_tokens = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])
        if any(SPACE in p.lstrip(SPACE) or re.search(r"[ \t\n]", p) for p in self.scores):
            raise ValueError("pieces reach across spaces; this model cannot be cut at them")
        # Pieces that merging never builds cannot occur.
        self.pieces = sorted(p for p in self.scores if self.merge(p) == [p])
        self.ids = np.array([model.piece_to_id(p) for p in self.pieces], dtype=np.int64)
        self.text_of = {int(i): p for i, p in zip(self.ids, self.pieces, strict=True)}
        self.size = size
        width = max(map(len, self.pieces))
        self.letters = np.zeros((len(self.pieces), width), dtype=np.int64)
        for i, p in enumerate(self.pieces):
            self.letters[i, : len(p)] = [ord(c) for c in p]
        self.lengths = np.array([len(p) for p in self.pieces])
        # Answers for pairs of pieces, by a hash of the pair; a newer pair may take the slot.
        self.pairs, self.apart = np.full(2**PAIR_BITS, -1, dtype=np.int64), np.zeros(2**PAIR_BITS, dtype=bool)
        self.tried: dict[int, bool] = {}
        # Marks that no piece has after a letter: a word can be cut before them.
        joined = {b for p in self.pieces for a, b in zip(p, p[1:], strict=False) if re.match(f"[{LETTERS}]", a)}
        marks = re.escape("".join(c for c in string.punctuation if c not in joined) or SPACE)
        self.cut = re.compile(
            rf"[\t\n]|{SPACE}*[{LETTERS}]+(?=[{marks}])|{SPACE}*[^{SPACE}\t\n]+|{SPACE}+"
        ).findall
        self.known: dict[str, int] = {}
        self.starts, self.tokens = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, highest score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether two pieces in a row stay two pieces when merged together."""
        codes = before * self.size + after
        slots = (codes.astype(np.uint64) * MIXER) >> np.uint64(64 - PAIR_BITS)
        apart, new = self.apart[slots], self.pairs[slots] != codes
        if new.any():
            asked = np.unique(codes[new])
            for code in asked.tolist():
                if code not in self.tried:
                    a, b = self.text_of[code // self.size], self.text_of[code % self.size]
                    self.tried[code] = self.merge(a + b) == [a, b]
            found = np.fromiter(map(self.tried.__getitem__, asked.tolist()), bool, len(asked))
            place = np.searchsorted(asked, codes[new])
            apart[new] = found[place]
            self.pairs[slots[new]], self.apart[slots[new]] = codes[new], found[place]
            if len(self.tried) > KEPT_PAIRS:
                self.tried = {}
        return apart

    def suffixes(self, text: np.ndarray) -> np.ndarray:
        """Positions of ``text`` ordered by what follows, as far as a piece can reach."""
        letters = np.zeros(int(text.max()) + 2, dtype=np.int64)
        letters[text] = 1
        letters = np.cumsum(letters)
        bits = int(letters[-1]).bit_length()
        # As many letters as fit into one number make the first rank.
        reach, rank = 1, letters[text]
        while 2 * reach * bits < 63 and reach < self.letters.shape[1]:
            rank = (rank << (reach * bits)) | np.concatenate([rank[reach:], np.zeros(min(reach, len(rank)), dtype=np.int64)])
            reach *= 2
        while True:
            order = np.argsort(rank)
            if reach >= self.letters.shape[1]:
                return order
            dense = np.empty_like(rank)
            dense[order] = np.concatenate([[1], 1 + np.cumsum(np.diff(rank[order]) > 0)])
            ahead = np.concatenate([dense[reach:], np.zeros(min(reach, len(rank)), dtype=np.int64)])
            rank, reach = dense * (len(text) + 1) + ahead, 2 * reach

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (position, piece) where a piece occurs in ``text``."""
        order = self.suffixes(text)
        padded = np.concatenate([text, np.zeros(self.letters.shape[1], dtype=text.dtype)])
        low, high = np.zeros(len(self.pieces), dtype=np.int64), np.full(len(self.pieces), len(order))

        def first(some: np.ndarray, depth: int, above: bool) -> np.ndarray:
            """The first suffix of each piece's range whose letter at ``depth`` is not below the piece's."""
            a, b, letter = low[some].copy(), high[some].copy(), self.letters[some, depth] + above
            while (a < b).any():
                mid = (a + b) // 2
                below = (a < b) & (padded[order[np.minimum(mid, len(order) - 1)] + depth] < letter)
                a, b = np.where(below, mid + 1, a), np.where(below | (a >= b), b, mid)
            return a

        for depth in range(self.letters.shape[1]):
            some = np.flatnonzero((self.lengths > depth) & (low < high))
            low[some], high[some] = first(some, depth, False), first(some, depth, True)
        counts = high - low
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[np.repeat(low, counts) + within], np.repeat(np.arange(len(counts)), counts)

    def encode_stretches(self, stretches: list[str]) -> None:
        """Encode new stretches together and keep their tokens."""
        joined = "\0".join(stretches)
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        begins = np.cumsum(sizes + 1) - sizes - 1
        begin_of = np.repeat(begins, sizes + 1)[: len(text)]
        start, piece = self.occurrences(text)
        # Letters without a piece are edges too; they merge with nothing and become bytes.
        alone = np.ones(len(text), dtype=bool)
        alone[start[self.lengths[piece] == 1]] = False
        letters = np.flatnonzero(alone)
        start = np.concatenate([start, letters])
        token = np.concatenate([self.ids[piece], self.size + text[letters]])
        end = np.concatenate([start[: len(piece)] + self.lengths[piece], letters + 1])
        depth = end - begin_of[start]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 2**16 else depth, kind="stable")
        start, token, end, depth = start[order], token[order], end[order], depth[order]
        last, back = np.full(len(text) + 1, -2, dtype=np.int64), np.zeros(len(text) + 1, dtype=np.int64)
        last[begins] = -1  # nothing before
        cuts = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
        for a, b in zip(cuts, cuts[1:], strict=False):
            before = last[start[a:b]]
            # The mark for "nothing before" may be overwritten only by the stretch that ends there.
            before = np.where(start[a:b] == begin_of[start[a:b]], -1, before)
            good = (before == -1) | (before >= self.size) | ((before >= 0) & (token[a:b] >= self.size))
            ask = np.flatnonzero(~good & (before >= 0))
            good[ask] = self.stay_apart(before[ask], token[a:b][ask])
            at = end[a:b][good]
            last[at], back[at] = token[a:b][good], start[a:b][good]
        at, stretch, found = begins + sizes, np.arange(len(stretches)), []
        while len(at):
            found.append((stretch, last[at]))
            at = back[at]
            going = at > begins[stretch]
            at, stretch = at[going], stretch[going]
        owner, tokens = (np.concatenate(x[::-1]) for x in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, tokens = owner[order], tokens[order]
        spelled = {c: self.bytes[list(chr(c - self.size).encode("utf-8", "replace"))] for c in np.unique(tokens[tokens >= self.size]).tolist()}
        if spelled:
            counts = np.ones(len(tokens), dtype=np.int64)
            for c, ids in spelled.items():
                counts[tokens == c] = len(ids)
            first = np.cumsum(counts) - counts
            whole = np.repeat(tokens, counts)
            for c, ids in spelled.items():
                for i, b in enumerate(ids):
                    whole[first[tokens == c] + i] = b
            owner, tokens = np.repeat(owner, counts), whole
        ends = self.starts[-1] + np.cumsum(np.bincount(owner, minlength=len(stretches)))
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches)), strict=True))
        self.starts, self.tokens = np.concatenate([self.starts, ends]), np.concatenate([self.tokens, tokens.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row and where each text's begin, with the end.

        They are the same as the model's own encoder gives.
        """
        if len(self.known) > KEPT_STRETCHES:
            self.known, self.starts, self.tokens = {}, np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)
        parts = [self.cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        if new:
            self.encode_stretches(list(new))
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        tokens, ends = gather(self.tokens, self.starts, which)
        return tokens, ends[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, tokens: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts that the tokens spell, without the space put before each."""
        letters, ends = gather(self.letters_of_tokens, self.spelled, tokens)
        whole, cuts = letters.tobytes(), ends[starts].tolist()
        texts = (whole[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts))
        return [t[1:] if t.startswith(" ") else t for t in texts]


def gather(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``values`` in a row, and the place where each begins, with the end."""
    first, counts = starts[which], starts[which + 1] - starts[which]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return values[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])], ends


def parts_of_size(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Consecutive parts of about BATCH_CHARS letters, so that memory stays bounded."""
    sizes = pc.cumulative_sum(pc.fill_null(pc.utf8_length(batch["text"]), 0).cast("int64")).to_numpy()
    at = 0
    while at < len(sizes):
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BATCH_CHARS)) + 1
        part = batch.slice(at, end - at)
        yield part, part["text"].to_pylist()
        at = end


def encode_texts(df: DataFrame, model_path: str) -> DataFrame:
    """``df`` in a struct ``row``, with ``tokens``, ``n_tokens`` and ``round_trip``.

    ``df`` has a column ``text``, which ``row`` leaves out. ``round_trip`` tells
    whether the decoded tokens give the text again; it is false only for texts that
    hold the model's own space mark. A null text has null tokens, an empty one has
    none. Texts of any length are encoded whole. The model file is sent to the
    executors.
    """
    df.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").split("/")[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SubwordModel(SparkFiles.get(name))  # its memory goes with the task
        for batch in batches:
            for part, texts in parts_of_size(batch):
                missing = np.array([t is None for t in texts])
                tokens, starts = model.encode([t or "" for t in texts])
                same = [a == (b or "") for a, b in zip(model.decode(tokens, starts), texts, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(tokens), mask=pa.array(missing))
                trips = pa.array(same, mask=missing)
                yield pa.RecordBatch.from_arrays([part["row"], lists, trips], ["row", "tokens", "round_trip"])

    rows = df.select(packed(df.drop("text")).alias("row"), "text")
    fields = [StructField("tokens", ArrayType(IntegerType())), StructField("round_trip", BooleanType())]
    out = rows.mapInArrow(encode, StructType([rows.schema["row"], *fields]))
    return out.select("row", "tokens", F.when(F.col("tokens").isNotNull(), F.size("tokens")).alias("n_tokens"), "round_trip")


def encoded_documents(df: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """Tokens of every document, by the model in ``tokenizer_dir`` (or TOKENIZER_DIR), beside the columns to ``keep``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = encode_texts(df.select(*keep, "text"), os.path.join(folder, MODEL_FILE))
    return found.select(*[f"row.{c}" for c in keep], "tokens", "n_tokens", "round_trip")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as subword tokens, checked by decoding them."""
    return encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
