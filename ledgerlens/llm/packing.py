"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the lengths of the pieces decide a packing, and lengths lie between 1 and
the sequence length.  So any number of documents shrinks to one count per
length.  That small table is packed on the driver; every piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import Vocabulary, WordIds, text_blocks
from ledgerlens.llm.storage import materialize, read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces of one length are ranked in this many groups, so that a very common length has no single task.
RANK_GROUPS = 512


# Letters and signs that lower-casing and Unicode composition treat one by one, and their split into words.
PLAIN = "!-~À-ÖØ-öø-ÿ"
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \na-z0-9ß-öø-ÿ]+")
NOT_PLAIN = re.compile(rf"[^ \n{PLAIN}]|<\|")
CHUNKS = re.compile(r"[^ \n]+")
LONGEST_PLAIN = 200


class LowerWordEncoder:
    """Ids under a lower-case vocabulary with word ends.

    Plain words are merged in batches.  Chunks between spaces that hold any
    other character, or a special token, are left to the tokenizers library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = Vocabulary(path)
        self.word_ids = WordIds(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        others = [w for w in words
                  if len(w) > LONGEST_PLAIN or not (w.isascii() and w.isalnum()) and NOT_PLAIN.search(w)]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids = {w: np.array(e.ids, dtype="<u4").tobytes() for w, e in zip(others, encoded)}
        plain = [w for w in words if w not in ids]
        ids.update(zip(plain, self.vocabulary.encode_words([w.encode() for w in plain])))
        return [ids[w] for w in words]

    def _words(self, text: str) -> list[str]:
        if not NOT_PLAIN.search(text):
            return PLAIN_WORDS.findall(text.lower())
        return [w for chunk in CHUNKS.findall(text)
                for w in ([chunk] if NOT_PLAIN.search(chunk) else PLAIN_WORDS.findall(chunk.lower()))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, little-endian unsigned 32-bit."""
        return self.word_ids.encode([self._words(t or "") for t in texts])


@cache
def lower_word_encoder(path: str) -> LowerWordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return LowerWordEncoder(path)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32``.

    A document is its token ids and the end id 0; a null text has only the
    end id.  Documents longer than ``capacity`` are cut into pieces of that
    length, the last one shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lower_word_encoder(vocabulary)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1)):
                rows = [(row, at // capacity, at, len(cut) // 4, zlib.crc32(cut))
                        for row, ids in enumerate(encoder.encode(texts), done)
                        for at in range(0, len(ids) // 4 + 1, capacity)
                        for cut in [(ids + end)[4 * at:4 * (at + capacity)]]]
                row, *columns = (np.array(c, dtype=np.int64) for c in zip(*rows))
                yield pa.record_batch([batch.column(0).take(pa.array(row)), *map(pa.array, columns)],
                                      names=["id", "piece", "start", "length", "ids_crc32"])
                done += len(texts)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, piece long, start long, length long, ids_crc32 long")


def dominating_pairs(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fix sets of one or two pieces that no other choice can beat; takes them out of ``counts``.

    For the longest piece left, let *room* be what it leaves free.  If nothing
    fits, it stands alone.  Else take the longest piece that fits: if no
    combination of lengths fills more of the room, whatever a packing puts
    there can change places with this piece, so some best packing holds the
    pair.  Combinations may use a length any number of times, which can only
    make the test stricter.
    """
    fixed, kept = [], {}
    lengths = sorted(counts)
    sums, known = _reachable(lengths, capacity), len(lengths)
    while lengths:
        longest = lengths[-1]
        room = capacity - longest
        at = bisect_left(lengths, room + 1) - 1
        if at < 0:
            fixed.append((counts[longest], {longest: 1}))
            used = [(longest, counts[longest])]
        else:
            partner = lengths[at]
            if partner < room and len(lengths) != known:
                sums, known = _reachable(lengths, capacity), len(lengths)
            if partner < room and sums >> (partner + 1) & ((1 << (room - partner)) - 1):
                kept[longest] = counts.pop(longest)
                lengths.pop()
                continue
            if partner == longest:
                times = counts[longest] // 2
                used = [(longest, 2 * times)]
            else:
                times = min(counts[longest], counts[partner])
                used = [(longest, times), (partner, times)]
            if not times:
                kept[longest] = counts.pop(longest)
                lengths.pop()
                continue
            fixed.append((times, {longest: 2} if partner == longest else {longest: 1, partner: 1}))
        for length, n in used:
            counts[length] -= n
            if not counts[length]:
                del counts[length]
                lengths.remove(length)
    counts.update(kept)
    return fixed


def _reachable(lengths: list[int], capacity: int) -> int:
    """Bit s is set if some pieces of these lengths add up to s (at most ``capacity``)."""
    mask, sums = (1 << (capacity + 1)) - 1, 1
    for length in lengths:
        step = length
        while step <= capacity:
            sums |= sums << step & mask
            step *= 2
    return sums


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing over counts of lengths: ``(sequences, {length: pieces in each})``.

    Sequences that are filled alike form one group, so the work depends on the
    number of different lengths, not on the number of pieces.
    """
    open_: list[tuple[int, int]] = []
    groups: list[list] = []

    def add(free: int, times: int, content: dict[int, int]) -> None:
        groups.append([times, content])
        insort(open_, (free, len(groups) - 1))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_, (length, -1))
            if at < len(open_):
                free, group = open_.pop(at)
                times, content = groups[group]
                groups[group][0] = 0
            else:
                free, times, content = capacity, left, {}
            each = min(free // length, left)
            filled = min(times, left // each)
            if times > filled and content:
                add(free, times - filled, content)
            add(free - each * length, filled, {**content, length: each})
            left -= filled * each
    return [(times, content) for times, content in groups if times]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_rank, last_rank, first_sequence, each, offset)``.

    Ranks count the pieces of one length from 0.  Each range fills sequences
    from ``first_sequence`` on with ``each`` pieces, from ``offset`` on.  A
    sequence holds at most 63 different lengths, and the number of groups is a
    small multiple of the number of lengths, so the plan has a fixed bound
    however many documents there are.
    """
    counts = dict(counts)
    groups = dominating_pairs(counts, capacity) + best_fit(counts, capacity)
    used: dict[int, int] = {}
    plan, sequence = [], 0
    for times, content in groups:
        offset = 0
        for length in sorted(content, reverse=True):
            each, first = content[length], used.get(length, 0)
            used[length] = first + times * each
            plan.append((length, first, used[length], sequence, each, offset))
            offset += each * length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``id, piece, length``.

    Sequences are filled gapless from offset 0.  Equal rows are ordered
    arbitrarily among themselves, and each gets its own place.
    """
    pieces = materialize(pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_GROUPS))), "pieces")
    sizes = pieces.groupBy("length", "part").count()
    totals = {r.length: r["sum(count)"] for r in sizes.groupBy("length").sum("count").collect()}
    plan = plan_sequences(totals, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    in_part = Window.partitionBy("length", "part").orderBy("id", "piece")
    ranked = (pieces.withColumn("rank", F.row_number().over(in_part) - 1).join(starts, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("earlier")).drop("earlier", "part"))
    rows = sorted(plan)
    columns = np.array(rows, dtype=np.int64).reshape(-1, 6)
    # Ranges in order of (length, first rank); one number orders both.
    span = int(columns[:, 2].max(initial=0)) + 1
    keys = columns[:, 0] * span + columns[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((keys, columns))
    names = ranked.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, columns = shared.value
        for batch in batches:
            length, rank = (batch.column(names.index(c)).to_numpy() for c in ("length", "rank"))
            _, first, _, sequence, each, offset = columns[np.searchsorted(keys, length * span + rank, "right") - 1].T
            turn = rank - first
            yield pa.record_batch([*batch.columns, pa.array(sequence + turn // each),
                                   pa.array(offset + turn % each * length)], names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long").drop("rank")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The sequence, offset and checksum of every piece of every document in ``docs``."""
    packed = pack(token_pieces(docs, vocabulary))
    return packed.select(F.col("id").alias("doc_id"), F.col("piece").cast("int").alias("piece"), "start", "length",
                         "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
