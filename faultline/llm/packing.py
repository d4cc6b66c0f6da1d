"""Pack tokenised documents into training sequences of equal length.

Only the number of documents of each length matters for packing.  Lengths are
placed longest first, each into the shortest pack that has room for it, and packs
of equal make-up are one pattern with a count.  The patterns are then joined back
to the documents by their rank among all documents of the same length.

Tokens of the emptiest packs fill up the gaps in all others, so padding is left out
altogether; what remains at the end is cut into sequences whose lengths are powers
of two.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm.near_duplicates import small
from faultline.llm.words import SLICE_BYTES, as_array, release_memory, slices, split_words

CAPACITY = 4096
#: Different parts of words whose ids are kept between the slices of a task.
CACHED_PARTS = 500_000
#: Latin letters and then ASCII signs, if any; both parts of such a word are encoded on their own.
#: The capital I with a dot is left out, as it becomes two characters in lower case.
LATIN = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]+"
SIGNED = r"[!-/:-@\[-`{-~]"
SIGNS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum())
LETTERS = "".join(c for c in map(chr, range(0x41, 0x250)) if c.isalpha() and c not in "\xaa\xb5\xba\u0130")
#: Parts that are encoded at once.
JOINED = 1000

ENCODED = "doc_id long, doc_tokens long, ids binary, task long, rest int, nth_rest long, nth_full long"
PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"


class Slots(NamedTuple):
    """Places for documents of one length: ``packs`` packs from number ``pack`` on take
    ``copies`` each, the first at ``offset``; ``rank`` documents were placed before."""

    rank: np.ndarray
    pack: np.ndarray
    offset: np.ndarray
    copies: np.ndarray


def _strings(texts: pa.Array) -> list[str]:
    """As ``to_pylist``, which takes several times as long."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _taken(ids: np.ndarray, before: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids at these places, one after the other, and how many come before each and in all."""
    counts = before[places + 1] - before[places]
    total = np.r_[0, np.cumsum(counts)]
    return ids[np.repeat(before[places] - total[:-1], counts) + np.arange(total[-1])], total


class WordIds:
    """Token ids of words, whose letters and signs are each encoded once.

    Right for tokenizers that never join characters across white space.
    """

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(source)["model"]
        suffix = spec.get("end_of_word_suffix")
        self.ends_word = np.zeros(max(spec["vocab"].values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in spec["vocab"].items() if suffix and token.endswith(suffix)]] = True
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        lower = pc.utf8_lower(LETTERS).as_py()
        self.ignores_case = normal(LETTERS) == normal(lower)
        self.for_plain = self.tokenizer
        if self.ignores_case and normal(f"{lower} {SIGNS}") == f"{lower} {SIGNS}":
            self.for_plain = Tokenizer(self.tokenizer.model)  # plain parts are normal already
            self.for_plain.pre_tokenizer = self.tokenizer.pre_tokenizer
        # words are not taken apart where an added token may stand inside them
        added = pa.array([token.content for token in self.tokenizer.get_added_tokens_decoder().values()], pa.string())
        self.splits = not pc.any(pc.match_substring_regex(added, f"^({LATIN})?{SIGNED}*$")).as_py()
        self.forget()

    def forget(self) -> None:
        self.place = {"": 0}
        self.ids, self.before = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    @staticmethod
    def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, texts: list[str], ids: list[list[int]], ends: np.ndarray | None = None) -> None:
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) if ends is None else ends
        self.place |= zip(texts, range(len(self.place), len(self.place) + len(texts)))
        self.before = np.concatenate([self.before, self.before[-1] + ends])
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(ids)), np.uint32)])

    def _learn(self, parts: pa.Array) -> None:
        """Encode new parts.  Plain ones each end in one token with the suffix, so many are joined."""
        plain = pc.match_substring_regex(parts, f"^({LATIN}|{SIGNED}+)$")
        joined, single = _strings(parts.filter(plain)), _strings(parts.filter(pc.invert(plain)))
        if self.splits:
            ids = self._encode(self.for_plain, [" ".join(joined[i : i + JOINED]) for i in range(0, len(joined), JOINED)])
            tokens = np.array(list(chain.from_iterable(ids)), np.uint32)
            ends = np.flatnonzero(self.ends_word[np.minimum(tokens, len(self.ends_word) - 1)]) + 1
            self.splits = len(ends) == len(joined)
        if self.splits:
            self._add(joined, [tokens], ends)
        else:  # another kind of tokenizer
            single += joined
        self._add(single, self._encode(self.tokenizer, single))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Places of both parts of each word; words that are not plain have an empty second one."""
        first, second = words, pa.array([""] * len(words), words.type)
        if self.splits:
            latin = pc.match_substring_regex(words, f"^{LATIN}{SIGNED}*$")
            spelled = pc.utf8_lower(words) if self.ignores_case else words
            first = pc.if_else(latin, pc.utf8_rtrim(spelled, characters=SIGNS), words)
            second = pc.if_else(latin, pc.utf8_ltrim(spelled, characters=LETTERS), second)
        coded = pa.concat_arrays([first, second]).dictionary_encode()
        texts, splits = _strings(coded.dictionary), self.splits
        known = np.array([self.place.get(text, -1) for text in texts], np.int64)
        new = np.flatnonzero(known < 0)
        self._learn(coded.dictionary.take(pa.array(new)))
        if splits and not self.splits:
            return self._places(words)
        known[new] = [self.place[texts[i]] for i in new]
        return known[coded.indices.to_numpy()].reshape(2, -1).T.ravel()

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Token ids of each text, and ``end_id``."""
        words = split_words(texts)
        coded = words.values.dictionary_encode()
        if len(self.place) > CACHED_PARTS:
            self.forget()
        places = self._places(coded.dictionary)  # may learn new parts
        ids, before = _taken(self.ids, self.before, places)
        tokens, total = _taken(ids, before[::2], coded.indices.to_numpy())
        cuts = total[words.offsets]
        return [np.append(tokens[a:b], np.uint32(end_id)) for a, b in zip(cuts, cuts[1:])]


def _encode(source: str, end_id: int, capacity: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = WordIds(source)
        task, seen, full = TaskContext.get().partitionId(), np.zeros(capacity, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES // 2):
                ids = encoder.encode(as_array(part.column("text")), end_id)
                sizes = np.array([len(one) for one in ids], np.int64)
                rest, whole = sizes % capacity, sizes // capacity
                order = np.argsort(rest, kind="stable")
                nth = np.empty(len(rest), np.int64)
                nth[order] = np.arange(len(rest)) - np.searchsorted(rest[order], rest[order])
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "doc_tokens": pa.array(sizes),
                        "ids": pa.array([one.astype("<u4").tobytes() for one in ids], pa.binary()),
                        "task": pa.array(np.full(len(ids), task)),
                        "rest": pa.array(rest, pa.int32()),
                        "nth_rest": pa.array(nth + seen[rest]),
                        "nth_full": pa.array(full + np.cumsum(whole) - whole),
                    }
                )
                seen += np.bincount(rest, minlength=capacity)
                full += int(whole.sum())
        del encoder
        gc.collect()
        release_memory()

    return encode


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Patterns of packs: how many, how full, and their lengths with the copies of each.

    Longest first, each length goes to the shortest packs that have room for it.
    """
    patterns: list[list] = []
    open_packs: list[tuple[int, int]] = []  # fill and pattern, shortest first
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and open_packs and open_packs[0][0] + length <= capacity:
            fill, number = heapq.heappop(open_packs)
            packs = patterns[number][0]
            # as many copies at once as bring these packs level with the next ones
            level = min(open_packs[0][0] if open_packs else capacity, capacity - length)
            copies = min(max(1, (level - fill) // length), max(1, left // packs), (capacity - fill) // length)
            if left < packs:  # only some of the packs get one
                patterns[number][0] -= left
                heapq.heappush(open_packs, (fill, number))
                patterns.append([left, fill, list(patterns[number][2])])
                number, packs = len(patterns) - 1, left
            patterns[number][1] += copies * length
            patterns[number][2].append((length, copies))
            heapq.heappush(open_packs, (patterns[number][1], number))
            left -= copies * packs
        each = capacity // length
        for packs, copies in ((left // each, each), (1, left % each)):
            if packs and copies:
                patterns.append([packs, copies * length, [(length, copies)]])
                heapq.heappush(open_packs, (copies * length, len(patterns) - 1))
    return [(packs, fill, parts) for packs, fill, parts in patterns]


class Plan:
    """Where documents of each length go, as arrays whose size depends on ``capacity`` only.

    The emptiest packs are taken apart again: laid end to end, their documents are a
    stream of tokens that fills the gaps of the others, then new sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        patterns = sorted(pack_lengths({n: c for n, c in counts.items() if n}, capacity), key=lambda p: -p[1])
        gaps = sum(packs * (capacity - fill) for packs, fill, _ in patterns)
        slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        placed: dict[int, int] = defaultdict(int)
        self.poured = 0

        def place(packs: int, parts: list[tuple[int, int]], pack: int) -> None:
            """Note where the next documents go; packs below 0 belong to the stream."""
            offset = 0
            for length, copies in parts:
                at = offset
                if pack < 0:
                    at, self.poured = self.poured, self.poured + packs * copies * length
                slots[length].append((placed[length], pack, at, copies))
                placed[length] += packs * copies
                offset += copies * length

        while patterns and gaps > self.poured:
            packs, fill, parts = patterns.pop()
            # each pack taken apart closes its own gap and brings its tokens
            taken = min(packs, -(-(gaps - self.poured) // capacity))
            gaps -= taken * (capacity - fill)
            place(taken, parts, -1)
            if taken < packs:
                patterns.append((packs - taken, fill, parts))
        holes, pack = [], 0  # tokens before, first pack, offset, size
        filled = 0
        for packs, fill, parts in patterns:
            place(packs, parts, pack)
            if fill < capacity:
                holes.append((filled, pack, fill, capacity - fill))
                filled += packs * (capacity - fill)
            pack += packs
        left = self.poured - filled
        if left >= capacity:
            holes.append((filled, pack, 0, capacity))
            pack, filled = pack + left // capacity, filled + left // capacity * capacity
        for power in range(int(left % capacity).bit_length() - 1, -1, -1):
            if left % capacity >> power & 1:
                holes.append((filled, pack, 0, 1 << power))
                pack, filled = pack + 1, filled + (1 << power)
        self.packs = pack
        self.holes = np.array(holes, np.int64).reshape(-1, 4).T
        self.slots = {n: Slots(*np.array(rows, np.int64).T) for n, rows in slots.items()}

    def locate(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of the documents with these ranks: which one, its start, length, sequence and offset."""
        slots = self.slots[length]
        at = np.searchsorted(slots.rank, ranks, side="right") - 1
        nth, copies, pack = ranks - slots.rank[at], slots.copies[at], slots.pack[at]
        offset = slots.offset[at] + np.where(pack < 0, nth, nth % copies) * length
        whole = np.flatnonzero(pack >= 0)
        pieces = [(whole, whole * 0, whole * 0 + length, (pack + nth // copies)[whole], offset[whole])]
        owner = np.flatnonzero(pack < 0)
        begin, start = offset[owner], np.zeros(len(owner), np.int64)
        before, first, edge, size = self.holes
        while len(owner):
            hole = np.searchsorted(before, begin, side="right") - 1
            nth, inside = np.divmod(begin - before[hole], size[hole])
            taken = np.minimum(length - start, size[hole] - inside)
            pieces.append((owner, start, taken, first[hole] + nth, edge[hole] + inside))
            more = start + taken < length
            owner, start, begin = owner[more], (start + taken)[more], (begin + taken)[more]
        return tuple(np.concatenate(x) for x in zip(*pieces))


def _cut(plan: Plan):
    """Pieces of each document by its rank among those of its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids", SLICE_BYTES):
                total, rest, rank, full = (part[c].to_numpy() for c in ("doc_tokens", "rest", "rank", "full_rank"))
                whole = total // plan.capacity
                chunk = np.repeat(np.arange(len(total)), whole)
                nth = np.arange(len(chunk)) - np.repeat(np.cumsum(whole) - whole, whole)
                found = [(chunk, nth * plan.capacity, chunk * 0 + plan.capacity, plan.packs + full[chunk] + nth, chunk * 0)]
                for length in np.unique(rest[rest > 0]):
                    rows = np.flatnonzero(rest == length)
                    row, start, *others = plan.locate(int(length), rank[rows])
                    found.append((rows[row], start + (total - rest)[rows[row]], *others))
                row, start, size, sequence, offset = (np.concatenate(x) for x in zip(*found))
                ids = part["ids"].to_pylist()
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(pa.array(row)),
                        "doc_tokens": pa.array(total[row]),
                        "start": pa.array(start),
                        "length": pa.array(size),
                        "ids": pa.array([ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row, start, size)], pa.binary()),
                        "sequence_id": pa.array(sequence),
                        "offset": pa.array(offset),
                    }
                )

    return cut


def _ranks_before(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What earlier tasks hold: documents of each length, and tokens in whole sequences."""
    rests = encoded.groupBy("task", "rest").agg(F.count("*").alias("n"))
    full = encoded.groupBy("task").agg(F.sum(F.col("doc_tokens") - F.col("rest")).alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rests.withColumn("before", F.coalesce(F.sum("n").over(earlier.partitionBy("rest")), F.lit(0))),
        full.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("tokens_before")),
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, path: str, end_id: int = 2, capacity: int = CAPACITY
) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``capacity`` tokens without padding.

    ``tokenizer`` is a tokenizer file's JSON text, and ``path`` a new folder for the
    token ids.  Every text's ids are followed by ``end_id``; a null or empty text
    has this one id.  Longer documents are first cut into whole sequences and a
    rest.  Returns per piece ``doc_id``, ``doc_tokens`` of its document, ``start``
    and ``length`` there, its ``ids`` (little-endian unsigned 32-bit), and its
    ``sequence_id`` and ``offset``.  All sequences are full except for a few at the
    end, whose lengths are powers of two.  Repeated rows are packed each on its own,
    an empty table gives an empty result, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_encode(tokenizer, end_id, capacity), ENCODED).write.parquet(path)
    encoded = documents.sparkSession.read.parquet(path)
    counts = {r["rest"]: r["n"] for r in encoded.groupBy("rest").agg(F.count("*").alias("n")).collect()}
    plan = Plan(counts, capacity)
    before, full = (small(t.checkpoint()) for t in _ranks_before(encoded))
    ranked = encoded.join(before.drop("n"), ["task", "rest"]).join(full, "task")
    ranked = ranked.withColumns(
        {
            "rank": F.col("nth_rest") + F.col("before"),
            "full_rank": F.col("nth_full") + (F.col("tokens_before") / capacity).cast("long"),
        }
    )
    return ranked.select("doc_id", "doc_tokens", "ids", "rest", "rank", "full_rank").mapInArrow(_cut(plan), PIECES)
