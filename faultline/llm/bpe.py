"""Byte-pair encoding by walking a trie of distinct words.

The encoding of a text prefix ends in exactly one token, and that token follows
from the prefix before it.  Distinct words, visited in sorted order, are a
depth-first walk of their trie: the last token of every prefix on the current
path is remembered, so a prefix shared by many words is encoded once.

Vocabulary, merges and text normalisation come from a tokenizer file with a
byte-level BPE model whose words end in a suffix mark.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm.words import SLICE_BYTES, as_array, release_memory, slices

ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"
#: Distinct words whose encodings are kept between the batches of a task.
CACHED_WORDS = 200_000
NEVER = 1 << 60
#: Finds a character outside Latin letters, general punctuation and currency signs.
OTHER_SCRIPTS = regex.compile(r"[^\x00-\u024F\u2000-\u206F\u20A0-\u20BF]").search


def byte_characters() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 bytes stand for themselves, others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes words of one tokenizer; build with the tokenizer file's JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.library = Tokenizer.from_str(source)
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.bytes_of = {c: b for b, c in byte_characters().items()}
        self.alphabet = {b: c for c, b in self.bytes_of.items() if chr(b) != c}
        self.longest = max(map(len, self.vocabulary))
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {m: i for i, m in enumerate(merges)}
        self.made = {}
        for pair in merges:
            self.made.setdefault("".join(pair), pair)
        self.fits = lru_cache(1 << 17)(self._fits)
        self.edge = lru_cache(None)(self._edge)
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def _edge(self, token: str, side: int) -> tuple[tuple[str, int], ...]:
        """Pieces that stand at one edge of ``token`` while it is merged, each with
        the rank of the merge that ends it."""
        steps, ends = [], NEVER
        while True:
            steps.append((token, ends))
            pair = self.made.get(token)
            if pair is None:
                return tuple(reversed(steps))
            token, ends = pair[side], self.rank[pair]

    def _fits(self, a: str, b: str) -> bool:
        """Whether merging leaves ``a`` and ``b`` apart when they stand side by side.

        Both tokens are built up in merge order; they stay apart unless, at some
        moment, the pieces that touch would merge before either changes.  Equal
        merges happen from left to right.
        """
        left, right = self.edge(a, 1), self.edge(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            joins = self.rank.get((x, y), NEVER)
            if joins < x_ends and joins <= y_ends and joins < NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> dict[str, list[str]]:
        """Tokens of each distinct word, in the byte-level alphabet."""
        vocabulary, fits, suffix = self.vocabulary, self.fits, self.suffix
        found = {}
        path: list[str | None] = [None]  # last token of each prefix of the word before
        before = ""
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word), len(path) - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word)):
                for start in range(max(0, end - self.longest), end):
                    token = word[start:end]
                    if token in vocabulary and (not start or path[start] and fits(path[start], token)):
                        path.append(token)
                        break
                else:
                    path.append(None)
            tokens, end = [], len(word)
            for start in range(max(0, end - self.longest), end):
                token = word[start:] + suffix
                if token in vocabulary and (not start or path[start] and fits(path[start], token)):
                    tokens.append(token)
                    end = start
                    break
            while end:
                tokens.append(path[end])
                end -= len(path[end])
            found[word] = tokens[::-1]
            before = word
        return found

    def _learn(self, words: set[str]) -> None:
        """Encode words not seen before, forgetting older ones when there are too many."""
        new = words - self.ids.keys()
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids.clear(), self.texts.clear()
            new = words
        spelled = {
            w: w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.alphabet)
            for w in new
        }
        encoded = self.encode_words(list(set(spelled.values())))
        number = self.vocabulary.__getitem__
        for word, spelling in spelled.items():
            tokens = encoded[spelling]
            self.ids[word] = array("I", map(number, tokens)).tobytes()
            self.texts[word] = " ".join(tokens)

    def _words(self, text: str) -> list[str]:
        """Words of a text in lower case, without white space.

        Composed Latin text needs no other normalisation.  The rest is left to the
        library, whose character tables may be of another Unicode version.
        """
        if not OTHER_SCRIPTS(text):
            return self.pieces(text.lower())
        spelled = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.bytes_of.__getitem__, piece)).decode() for piece, _ in spelled]

    def _sections(self, text: str) -> list[tuple[bool, str | list[str]]]:
        """Special tokens written in a text, and the words between them."""
        parts = self.at_special.split(text) if self.at_special else [text]
        return [(True, part) if i % 2 else (False, self._words(part)) for i, part in enumerate(parts) if part]

    def encode_texts(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Little-endian 32-bit ids and decoded text of each text."""
        split = list(map(self._sections, texts))
        self._learn(set().union(*(part for sections in split for special, part in sections if not special)))
        results = []
        for sections in split:
            ids, texts = [], []
            for special, part in sections:
                if special:
                    ids.append(array("I", [self.special[part]]).tobytes())
                    texts.append(part)
                else:
                    ids.extend(map(self.ids.__getitem__, part))
                    texts.extend(map(self.texts.__getitem__, part))
            results.append((b"".join(ids), " ".join(texts)))
        return results


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text; ``tokenizer`` is the tokenizer file's JSON text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded``, the token strings as the library's decoder joins them.  A null
    or empty text has no tokens.  Special tokens written in a text are encoded
    as such.  Repeated rows are encoded alike; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES // 2):
                found = encoder.encode_texts(as_array(part.column("text")).to_pylist())
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": pa.array([len(ids) // 4 for ids, _ in found], pa.int64()),
                        "ids": pa.array([ids for ids, _ in found], pa.binary()),
                        "decoded": pa.array([text for _, text in found], pa.string()),
                    }
                )
        # the worker lives on for other jobs, so give its memory back
        del encoder
        gc.collect()
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)
