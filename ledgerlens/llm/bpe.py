"""Byte-pair encoding and decoding in batched numpy merge rounds.

Reads a byte-level vocabulary in the public ``tokenizer.json`` format and gives
the ids and the decoded text that the ``tokenizers`` library gives.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import read_table

# Words whose ids each worker remembers, and new words that are merged together.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 50_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """A vocabulary file with its merges as sorted pair keys."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        ids = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(*ids.values(), *self.special.values()) + 1
        self.letter_ids = np.array([ids[c] for c in letters])
        self.last_letter_ids = np.array([ids[c + (model.get("end_of_word_suffix") or "")] for c in letters])
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.arange(len(keys))[order]
        self.merged = np.array([ids[a + b] for a, b in merges])[order]
        byte_of = {c: b for b, c in enumerate(letters)}
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
        # Bytes that stand side by side in some token; no merge crosses any other boundary.
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in self.token_bytes:
            codes = np.frombuffer(token, dtype=np.uint8)
            self.joined[codes[:-1], codes[1:]] = True
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian unsigned 32-bit) of words that are merged independently of each other.

        The symbols of all words lie in one flat array.  Each round finds the
        rank of every neighbouring pair by binary search, merges the pair of
        lowest rank in every word (leftmost first where pairs overlap) and
        sets finished words aside.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        if not len(data):
            return [b""] * len(words)
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self.letter_ids[data]
        last = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last] = self.last_letter_ids[data[last]]
        cuts = (owner[1:] != owner[:-1]) | ~self.joined[data[:-1], data[1:]]
        part = np.concatenate(([0], np.cumsum(cuts)))
        part_owner = owner[np.concatenate(([True], cuts))]
        done_parts, done_symbols = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (part[1:] == part[:-1])
            rank = np.append(np.where(found, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sizes = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_ = lowest != NO_RANK
            done_parts.append(part[~open_])
            done_symbols.append(symbols[~open_])
            hits = np.flatnonzero(open_ & (rank == lowest))
            if not len(hits):
                break
            runs = np.concatenate(([True], np.diff(hits) > 1))
            run_start = hits[np.flatnonzero(runs)][np.cumsum(runs) - 1]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            open_[hits + 1] = False
            symbols, part = symbols[open_], part[open_]
        part, symbols = np.concatenate(done_parts), np.concatenate(done_symbols)
        order = np.argsort(part, kind="stable")
        ids = symbols[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(part_owner[part], minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class WordIds:
    """Ids of texts that are given as words; remembers the first words met, and so the frequent ones.

    Words and ids lie in flat arrays, which take a few bytes a word.
    ``encode_words`` gives the ids of new words, little-endian unsigned 32-bit.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.words = pa.array([], pa.string())
        self.ids, self.counts = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        words = pa.array([w for ws in texts for w in ws], pa.string()).dictionary_encode()
        row = pc.index_in(words.dictionary, value_set=self.words)
        missing = words.dictionary.filter(row.is_null())
        new = [ids for at in range(0, len(missing), WORDS_AT_ONCE)
               for ids in self.encode_words(missing.slice(at, WORDS_AT_ONCE).to_pylist())]
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(new), dtype="<u4")])
        counts = np.concatenate([self.counts, np.fromiter(map(len, new), dtype=np.int64, count=len(new)) // 4])
        place = row.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = np.arange(len(self.words), len(counts))
        place = place[words.indices.to_numpy()]
        sizes = counts[place]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        first = (np.cumsum(counts) - counts)[place]
        found = ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)].tobytes()
        if len(self.words) < REMEMBERED_WORDS:
            self.words = pa.concat_arrays([self.words, missing]).slice(0, REMEMBERED_WORDS)
            self.counts = counts[:REMEMBERED_WORDS]
            self.ids = ids[:self.counts.sum()]
        cuts = (4 * ends[np.cumsum([0, *map(len, texts)])]).tolist()
        return [found[a:b] for a, b in zip(cuts, cuts[1:])]


WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLASSES = {"{S}": r"\s", "{L}": r"\p{L}", "{N}": r"\p{N}"}
RARE_PLANES = re.compile("[\U00010000-\U0010ffff]")


@cache
def word_patterns() -> tuple[regex.Pattern, re.Pattern]:
    """The split pattern for any text, and a faster one for texts within the basic plane.

    The second spells out each character class for the ``re`` module.
    """
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    any_text = plain_text = WORDS
    for name, members in CLASSES.items():
        any_text = any_text.replace(name, members)
        plain_text = plain_text.replace(name, "".join(f"{r[0]}-{r[-1]}" for r in regex.findall(f"{members}+", plane)))
    return regex.compile(any_text), re.compile(plain_text)


def split_words(text: str) -> list[str]:
    """The words that byte-level vocabularies with leading spaces encode one by one."""
    any_text, plain_text = word_patterns()
    return (any_text if RARE_PLANES.search(text) else plain_text).findall(text)


class ByteLevelEncoder:
    """Ids of whole texts under a byte-level vocabulary with leading spaces."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")")
        self.word_ids = WordIds(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        special = self.vocabulary.special
        ids = self.vocabulary.encode_words([b"" if w in special else w.encode() for w in words])
        return [special[w].to_bytes(4, "little") if w in special else x for w, x in zip(words, ids)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, little-endian unsigned 32-bit; the name of a special token becomes that token."""
        return self.word_ids.encode([
            [w for i, part in enumerate(self.specials.split(t or "")) for w in ([part] if i % 2 else split_words(part))]
            for t in texts])


@cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return ByteLevelEncoder(path)


def text_blocks(texts: pa.Array, most_chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``most_chars`` characters; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= most_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` for every row: token ids of the whole text and the text decoded from them.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json`` that every
    executor can read.  A null text counts as empty: no ids, empty text.  A
    special token's name in a text becomes that token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1)):
                ids = [np.frombuffer(x, dtype="<u4").astype(np.int32) for x in encoder.encode(texts)]
                decoded = [encoder.vocabulary.decode(x.tolist()) for x in ids]
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(ids, pa.list_(pa.int32())),
                                       pa.array(decoded, pa.string())], names=["id", "ids", "decoded"])
                done += len(texts)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode_and_decode(read_table(spark, folder, "documents"), path)
    return tokens.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
