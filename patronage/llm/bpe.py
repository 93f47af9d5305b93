"""Byte-level BPE encoding and decoding of whole text columns.

Encoding speculates and verifies. Greedy longest match proposes tokens for
every distinct word that a task has not met yet. A proposal is the true BPE
result exactly if merging would never cross the border between two neighbouring
tokens, so one vectorised test over all neighbouring pairs settles nearly all
words. Only words with a failing pair go through exact merging.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from patronage.llm.arrow_columns import with_computed_columns

#: The split of text into words that byte-level BPE vocabularies of this format are trained with.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a task keeps for reuse; the store starts anew when full.
WORD_STORE = 300_000
#: Words up to so many bytes are merged without a heap.
SHORT_WORD = 48
_NEVER = int(np.iinfo(np.int64).max)


class BpeTokenizer:
    """A byte-level BPE vocabulary read from the JSON file format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = _byte_characters()
        vocabulary = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of: list[bytes] = [b""] * (max([*vocabulary.values(), *self.specials.values()]) + 1)
        for text, token in vocabulary.items():
            if text not in self.specials:
                self.bytes_of[token] = bytes(byte_of[c] for c in text)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merge_of = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)
        }
        self.id_of = {b: token for token, b in enumerate(self.bytes_of) if b}
        for text, token in self.specials.items():
            self.bytes_of[token] = text.encode()
        self._build_tables()
        self.words = regex.compile(WORD_PATTERN)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.store: dict[str, bytes] = {}

    def _build_tables(self) -> None:
        n = len(self.bytes_of)
        left, right, made_at = np.full(n, -1), np.full(n, -1), np.full(n, _NEVER)
        for (a, b), (rank, token) in self.merge_of.items():
            if rank < made_at[token]:
                left[token], right[token], made_at[token] = a, b, rank
        self.left, self.right, self.made_at = left, right, made_at
        pairs = np.array(list(self.merge_of), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] * n + pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.rank_of = {pair: rank for pair, (rank, _) in self.merge_of.items()}
        self.token_at = [token for _, token in self.merge_of.values()]
        # A token is proposed only if merging its own bytes yields it.
        self.reachable = np.array([not b or len(b) == 1 for b in self.bytes_of])
        inner = np.flatnonzero(left >= 0)
        stays = self.compatible(left[inner], right[inner], made_at[inner])
        for token, fine in sorted(zip(inner.tolist(), stays.tolist()), key=lambda x: made_at[x[0]]):
            self.reachable[token] = fine and self.reachable[left[token]] and self.reachable[right[token]]
        self.id_of = {b: t for b, t in self.id_of.items() if self.reachable[t]}
        lengths: dict[bytes, set[int]] = {}
        for b in self.id_of:
            lengths.setdefault(b[:3], set()).add(len(b))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of tokens ``a`` and ``b`` leaves the border between them alone.

        While ``a`` is built, its last piece runs through its right spine, and
        ``b``'s first piece through its left spine. The border falls if two
        such pieces form a merge that comes before either piece is used up; of
        equal merges the leftmost goes first. Merges from rank ``before`` on
        don't count.
        """
        fine = np.ones(len(a), bool)
        until = np.full(len(a), _NEVER) if before is None else before
        n = len(self.bytes_of)
        x, x_used = a, until
        while (x >= 0).any():
            y, y_used = b, until
            while (y >= 0).any():
                keys = np.where((x >= 0) & (y >= 0), x * n + y, -1)
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)
                strict = until if before is None else np.where(y_used == until, until - 1, y_used)
                fine &= ~((rank < x_used) & (rank <= (y_used if before is None else strict)) & (rank != _NEVER))
                y, y_used = np.where(y >= 0, self.left[y], -1), np.where(y >= 0, self.made_at[y], 0)
            x, x_used = np.where(x >= 0, self.right[x], -1), np.where(x >= 0, self.made_at[x], 0)
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Tokens of a word by greedy longest match."""
        at, end, tokens = 0, len(word), []
        id_of, lengths = self.id_of.get, self.lengths.get
        while at < end:
            for size in (*lengths(word[at : at + 3], ()), 2, 1):
                token = id_of(word[at : at + size])
                if token is not None:
                    break
            tokens.append(token)
            at += size
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word by exact merging: always the lowest-ranked pair, the leftmost of equals."""
        tokens = [self.id_of[word[i : i + 1]] for i in range(len(word))]
        if len(tokens) <= SHORT_WORD:
            return self._merge_short(tokens)
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        heap = [(*self.merge_of[p], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.merge_of]
        heap = [(rank, i, token, p) for rank, token, i, p in heap]
        heapq.heapify(heap)
        while heap:
            _, i, token, pair = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != pair[0] or j >= len(tokens) or tokens[j] != pair[1]:
                continue
            tokens[i], tokens[j] = token, -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k, m in ((before[i], i), (i, after[i])):
                if k >= 0 and m < len(tokens) and (p := (tokens[k], tokens[m])) in self.merge_of:
                    rank, token = self.merge_of[p]
                    heapq.heappush(heap, (rank, k, token, p))
        return [t for t in tokens if t >= 0]

    def _merge_short(self, tokens: list[int]) -> list[int]:
        """``merge`` by scanning all pairs, which beats a heap while there are few."""
        rank_of = self.rank_of.get
        ranks = [rank_of(pair, _NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            i = ranks.index(best)
            tokens[i] = self.token_at[best]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), _NEVER)
        return tokens

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed token ids of each word."""
        words = list(words)
        raw = [w.encode() for w in words]
        proposals = [self.propose(b) for b in raw]
        counts = np.fromiter(map(len, proposals), np.int64, len(words))
        flat = np.fromiter((t for p in proposals for t in p), np.int64, int(counts.sum()))
        ends = np.cumsum(counts)
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False  # a word's last token has no right neighbour
        at = np.flatnonzero(inner)
        pairs, where = np.unique(flat[at] * len(self.bytes_of) + flat[np.minimum(at + 1, len(flat) - 1)], return_inverse=True)
        fine = self.compatible(*np.divmod(pairs, len(self.bytes_of)))[where] if len(pairs) else np.ones(0, bool)
        packed = flat.astype("<u4").tobytes()
        edges = [0, *(4 * ends).tolist()]
        out = {w: packed[i:j] for w, i, j in zip(words, edges, edges[1:])}
        for k in np.unique(np.searchsorted(ends, at[~fine], side="right")).tolist():
            out[words[k]] = np.array(self.merge(raw[k]), "<u4").tobytes()
        return out

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        pieces = []
        for text in texts:
            if any(s in text for s in self.specials):
                words = []
                for k, part in enumerate(self.special_split.split(text)):
                    words += [part] if k % 2 else self.words.findall(part)
                pieces.append(words)
            else:
                pieces.append(self.words.findall(text))
        if len(self.store) > WORD_STORE:
            self.store = {}
        if not self.store:
            self.store = {s: np.array([t], "<u4").tobytes() for s, t in self.specials.items()}
        missing = set().union(*pieces) - self.store.keys()
        if missing:
            self.store.update(self.encode_words(missing))
        ids = self.store.__getitem__
        return [b"".join(map(ids, words)) for words in pieces]

    def decode_batch(self, packed: list[bytes | None]) -> list[str]:
        """Texts of packed token ids; bytes that are no valid UTF-8 become U+FFFD."""
        token = self.bytes_of.__getitem__
        return [b"".join(map(token, np.frombuffer(p or b"", "<u4").tolist())).decode("utf-8", "replace") for p in packed]


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> BpeTokenizer:
    return BpeTokenizer(definition)


def bpe_encode(df: DataFrame, tokenizer_path: str, text: str = "text", verify: bool = False) -> DataFrame:
    """``df`` with ``token_ids`` and ``n_tokens``: the BPE encoding of its text column.

    ``tokenizer_path`` names a byte-level BPE file, read once by the calling
    process and sent to the tasks. ``token_ids`` packs the ids as little-endian
    unsigned 32-bit integers. Strings of special tokens in a text become those
    tokens. A null or empty text has no tokens (empty ids, count 0). With ``verify`` the
    ids are decoded again at once, and ``lossless`` says whether that gave the text back.
    """
    shared = df.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def encode(rows: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in rows.column(text).to_pylist()]
        tokenizer = _tokenizer(shared.value)
        ids = tokenizer.encode_batch(texts)
        out = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
        if verify:
            out.append(pa.array([a == b for a, b in zip(tokenizer.decode_batch(ids), texts)], pa.bool_()))
        return out

    added = "token_ids binary, n_tokens long" + ", lossless boolean" * verify
    return with_computed_columns(df, text, added, encode, slice_bytes=1 << 20)


def bpe_decode(df: DataFrame, tokenizer_path: str, ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``df`` with the text of its packed token ids in column ``decoded``; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def decode(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(_tokenizer(shared.value).decode_batch(rows.column(ids).to_pylist()), pa.string())]

    return with_computed_columns(df, ids, f"`{decoded}` string", decode)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
