"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves the pre-tokens that are whole vocabulary entries. The others are merged
from their bytes, with a heap of candidate merges over a linked list, so a pre-token of n bytes takes
O(n log n). The words in each slice of texts are deduplicated first, and each worker caches recent words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_list_array,
    share,
    iter_slices,
    sanitized_text,
    with_arrow_columns,
)
from tillhouse.llm.hashing import hash_bytes
from tillhouse.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern the rank files were trained with: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. They are split as symbols to match the tiktoken library.
LATER_ADDITIONS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Per-worker word cache limits: number of slots, maximum bytes per word and maximum token ids per word.
MEMO_SLOTS, MEMO_BYTES, MEMO_IDS = 1 << 20, 22, 10
# Pre-tokens are merged in slices of this size, so that the working lists fit in the CPU cache.
MERGE_SLICE = 256 << 10
# Sentinel byte value inserted after each pre-token. It never merges.
_BREAK = 256


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words. A slot collision evicts the older entry."""

    def __init__(self, id_dtype: np.dtype):
        fields = [
            ("word", f"S{MEMO_BYTES}"),
            ("size", np.uint8),
            ("count", np.uint8),
            ("ids", id_dtype, MEMO_IDS),
        ]
        self.entries = np.zeros(MEMO_SLOTS, fields)

    def encode(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word, calling ``encode_fn`` for cache misses."""
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        slots = hash_bytes(word_bytes) % MEMO_SLOTS
        sizes = pc.binary_length(words).to_numpy()
        entries = self.entries[slots]
        keys = word_bytes.astype(f"S{MEMO_BYTES}")
        misses = np.flatnonzero((entries["word"] != keys) | (entries["size"] != sizes))
        miss_ids = encode_fn(words.take(misses))

        fits = (sizes[misses] <= MEMO_BYTES) & (
            miss_ids.value_lengths().to_numpy() <= MEMO_IDS
        )
        new_ids = miss_ids.filter(fits)
        new = entries[misses[fits]]
        new["word"], new["size"], new["count"] = (
            keys[misses[fits]],
            sizes[misses[fits]],
            new_ids.value_lengths(),
        )
        new["ids"][np.arange(MEMO_IDS) < new["count"][:, None]] = new_ids.flatten()
        self.entries[slots[misses[fits]]] = new

        cached_ids = entries["ids"][np.arange(MEMO_IDS) < entries["count"][:, None]]
        return _replace_rows(
            to_list_array(entries["count"].astype(int), cached_ids.astype(np.int32)),
            misses,
            miss_ids,
        )


class BpeTokenizer:
    """A byte-level BPE tokenizer. A token's id is its index in ``tokens``, and lower ids merge first."""

    def __init__(self, tokens: Sequence[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self._byte_ids = np.array(
            [*(self.ranks[bytes([byte])] for byte in range(256)), -1]
        )
        self._pair_ids = np.full((_BREAK + 1, _BREAK + 1), -1)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self._pair_ids[token[0], token[1]] = rank
        self.tokens = pa.array(tokens, pa.binary())
        hashes = hash_bytes(tokens)
        self._index = PerfectHash(hashes)
        self._id_in_slot = np.argsort(self._index.slots(hashes)).astype(np.int32)

    @classmethod
    def from_ranks(cls, path: str | None = None) -> BpeTokenizer:
        """Load a file with one base64 token and rank per line. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        fields = file.read_bytes().split()
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        if sorted(by_rank) != list(range(len(fields) // 2)):
            raise ValueError(f"The ranks in {file} must count up from 0")
        return cls([by_rank[rank] for rank in range(len(by_rank))])

    def __len__(self) -> int:
        return len(self.tokens)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_memo", "_joined")
        }

    @cached_property
    def _memo(self) -> _WordCache:
        return _WordCache(np.min_scalar_type(len(self)))

    @cached_property
    def _joined(self) -> list[dict[int, int]]:
        """Merge table mapping ``[left_id][right_id]`` to the merged token id. The sentinel id -1 has no merges."""
        merges: list[dict[int, int]] = [{} for _ in range(len(self) + 1)]
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self.ranks and token[split:] in self.ranks:
                    merges[self.ranks[token[:split]]][self.ranks[token[split:]]] = rank
        return merges

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        words, text_offsets = _split_into_words(texts.cast(pa.string()))
        distinct = words.dictionary_encode()
        word_ids = self._memo.encode(distinct.dictionary, self._encode_words)
        return _concatenate_runs(word_ids.take(distinct.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat = ids.flatten()
        valid = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self)))
        tokens = to_list_array(
            ids.value_lengths().fill_null(0).to_numpy(),
            self.tokens.take(pc.if_else(valid, flat, None)),
        )
        return pc.binary_join(tokens, b"")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. ASCII letters after at most one space form a single pre-token and skip the split pattern."""
        is_simple = pc.match_substring_regex(words, r"\A ?[A-Za-z]+\z").to_numpy(
            zero_copy_only=False
        )
        simple = self._look_up(words.filter(is_simple).cast(pa.binary()))
        split = self._split(words.filter(~is_simple))
        return pa.concat_arrays([simple, split]).take(
            np.argsort(np.argsort(~is_simple, kind="stable"))
        )

    def _split(self, words: pa.Array) -> pa.ListArray:
        pretokens = list(
            map(_get_split_pattern(words).findall, words.to_numpy(zero_copy_only=False))
        )
        distinct = pa.array(
            list(chain.from_iterable(pretokens)), pa.binary()
        ).dictionary_encode()
        # A pre-token encodes the same as a word with the same bytes, so both share the cache.
        pretoken_ids = self._memo.encode(distinct.dictionary, self._look_up).take(
            distinct.indices
        )
        return _concatenate_runs(pretoken_ids, np.cumsum([0, *map(len, pretokens)]))

    def _look_up(self, pretokens: pa.Array) -> pa.ListArray:
        """Look up each pre-token's id in the perfect hash, falling back to BPE merges on a miss."""
        pretoken_bytes = pretokens.to_numpy(zero_copy_only=False)
        candidate_ids = self._id_in_slot[self._index.slots(hash_bytes(pretoken_bytes))]
        misses = np.flatnonzero(
            pc.not_equal(self.tokens.take(candidate_ids), pretokens)
        )
        merged_slices = map(
            self._merge, iter_slices(pretokens.take(misses), MERGE_SLICE)
        )
        merged = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *merged_slices])
        return _replace_rows(
            to_list_array(np.ones(len(pretokens), int), candidate_ids), misses, merged
        )

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each pre-token, lowest rank and then leftmost first, until no adjacent pair merges.

        Tokens form a doubly linked list (``prev_pos``, ``next_pos``) indexed by the position of their first byte.
        A heap entry packs a rank and a position into one integer; it is stale unless it equals ``current[pos]``.
        The lists and heaps of all pre-tokens are built up front, so the loop only performs the merges.
        """
        content = np.frombuffer(
            b"".join(pretokens.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = np.insert(
            content.astype(np.int64),
            np.cumsum(pc.binary_length(pretokens).to_numpy()),
            _BREAK,
        )
        size = len(symbols)
        shift = len(symbols).bit_length()
        pretoken_idx = np.cumsum(symbols == _BREAK)
        entries = self._pair_ids[symbols, np.roll(symbols, -1)] << shift | np.arange(
            size
        )
        positions = np.flatnonzero(entries >= 0)
        heaps = entries[
            positions[np.lexsort((entries[positions], pretoken_idx[positions]))]
        ].tolist()

        merges, mask = self._joined, (1 << shift) - 1
        ids = self._byte_ids[symbols].tolist()
        current = entries.tolist()
        prev_pos = [*range(-1, size + 1)]
        next_pos = prev_pos[2:]
        for start, end in pairwise(
            np.searchsorted(
                pretoken_idx[positions], np.arange(len(pretokens) + 1)
            ).tolist()
        ):
            heap = heaps[start:end]
            while heap:
                entry = heappop(heap)
                pos = entry & mask
                if current[pos] != entry:
                    continue
                left, removed = prev_pos[pos], next_pos[pos]
                next_pos[pos] = right = next_pos[removed]
                prev_pos[right] = pos
                ids[pos] = rank = entry >> shift
                ids[removed] = current[removed] = current[pos] = current[left] = -1
                if (merged_id := merges[ids[left]].get(rank)) is not None:
                    current[left] = entry = merged_id << shift | left
                    heappush(heap, entry)
                if (merged_id := merges[rank].get(ids[right])) is not None:
                    current[pos] = entry = merged_id << shift | pos
                    heappush(heap, entry)
        merged = np.array(ids, np.int32)
        return to_list_array(
            np.bincount(pretoken_idx[merged >= 0], minlength=len(pretokens)),
            merged[merged >= 0],
        )


def _get_split_pattern(words: pa.Array) -> regex.Pattern:
    """Compile the split pattern, using a slower variant restricted to Unicode 16 only if these words need it."""
    excluded = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), LATER_ADDITIONS
    )
    if not pc.match_substring_regex(words, f"[{excluded}]").true_count:
        return regex.compile(SPLIT_PATTERN)
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded}]]", SPLIT_PATTERN
        ),
        regex.V1,
    )


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words without copying. Also return each text's first word index, then the total word count.

    A pre-token always starts at a space adjacent to a printable ASCII character, and at a period or comma
    after a lowercase ASCII letter. Splitting there does not change any match of the split pattern.
    """
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    starts_text = np.zeros(len(content) + 1, bool)
    starts_text[offsets - offsets[0]] = True
    is_printable = (content > ord(" ")) & (content <= ord("~"))
    starts_word = starts_text.copy()
    starts_word[1:-2] |= (content[1:-1] == ord(" ")) & (
        is_printable[:-2] | is_printable[2:] & ~starts_text[2:-1]
    )
    is_lower = (content >= ord("a")) & (content <= ord("z"))
    is_punct = (content == ord(".")) | (content == ord(","))
    starts_word[1:-1] |= is_lower[:-1] & is_punct[1:]
    splits = (np.flatnonzero(starts_word) + offsets[0]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data
    ), np.searchsorted(splits, offsets)


def _concatenate_runs(lists: pa.ListArray, run_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(run_offsets), lists.values)


def _replace_rows(
    lists: pa.ListArray, row_indices: np.ndarray, replacements: pa.ListArray
) -> pa.ListArray:
    take_indices = np.arange(len(lists))
    take_indices[row_indices] = len(lists) + np.arange(len(row_indices))
    return pa.concat_arrays([lists, replacements]).take(take_indices)


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize each row's full ``text`` into a ``token_ids`` column, without a shuffle.

    A null or empty text yields no ids. Special token strings are treated as ordinary text. Rows are encoded
    independently, so duplicates are preserved. An existing ``token_ids`` column is replaced.
    """
    shared = share(docs.sparkSession, tokenizer)
    return with_arrow_columns(
        docs,
        sanitized_text(),
        "token_ids array<int>",
        lambda texts: [shared.value.encode(texts)],
    )


def decode(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column, replacing any column of that name.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    shared = share(df.sparkSession, tokenizer)
    return with_arrow_columns(
        df, F.col("token_ids"), "decoded binary", lambda ids: [shared.value.decode(ids)]
    )


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python worker pass, to verify that tokenization is lossless."""
    shared = share(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = shared.value.encode(texts)
        return [ids, shared.value.decode(ids)]

    return with_arrow_columns(
        docs, sanitized_text(), "token_ids array<int>, decoded binary", round_trip
    )
