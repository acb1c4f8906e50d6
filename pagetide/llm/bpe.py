"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the tokenizers library.

Each short word is stored as a contiguous row of token ids, with a parallel row of merge ranks for adjacent pairs.
Encoding merges the lowest-ranked pair and recomputes the two neighbouring ranks until no mergeable pair remains.
These steps are vectorised across all distinct words in a slice of texts.
"""

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from pagetide.llm.columns import with_struct_fields

# Default pre-tokenization pattern for byte-level vocabularies that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Scanning is quadratic in a word's byte length. Longer words use a heap to apply the same merges in the same order.
SHORT_WORD_LENGTH = 256
IDS_PER_SLICE = 2**20


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible characters map to themselves, others to code points from 256 up."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def _flatten_steps(config: dict | None, key: str) -> list[dict]:
    if not config:
        return []
    return (
        [step for child in config[key] for step in _flatten_steps(child, key)]
        if key in config
        else [config]
    )


def _normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases each character independently, while Python uses the word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", "\\\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _depends_on_unicode_version(character: str) -> bool:
    """Return True for unassigned characters and recent marks, whose category and ordering vary by Unicode version."""
    return unicodedata.ucd_3_2_0.category(character) == "Cn" and unicodedata.category(
        character
    ) in ("Cn", "Mn", "Mc")


class Merges:
    """A vocabulary's ranked BPE merge rules, indexed by token id pair."""

    def __init__(self, merges: list, ids: dict[str, int]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in pairs], dtype=np.int64
        )
        self.results = np.array([ids[left + right] for left, right in pairs], np.int32)
        self.unranked = len(pairs)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, self.unranked, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _delete_boundaries(
        self, ids: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``pos`` in each row and recompute the ranks on both sides of the merged token."""
        rows = np.arange(len(ids))
        width = ids.shape[1] - 1
        ids[rows, pos + 1] = self.results[ranks[rows, pos]]
        keep = np.arange(width + 1) != pos[:, None]
        ids = ids[keep].reshape(len(rows), width)
        ranks = ranks[keep[:, :-1]].reshape(len(rows), width - 1)
        for boundary in (pos - 1, pos):
            row = np.flatnonzero((boundary >= 0) & (boundary < width - 1))
            ranks[row, boundary[row]] = self.rank(
                ids[row, boundary[row]], ids[row, boundary[row] + 1]
            )
        return ids, ranks

    def _merge_long(self, word: np.ndarray, ranks: dict[int, int]) -> list[int]:
        tokens = [*word.tolist(), -1]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))

        def get_pair_rank(pos: int) -> int | None:
            return (
                ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if pos >= 0
                else None
            )

        heap = [
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self.results[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token >= 0]

    def apply(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Merge each word in ``ids`` in place, compacting it to the start of its span, and return the new sizes.

        Each iteration processes all words of one length. Words with a mergeable pair shrink by one token and carry
        over to the next iteration.
        """
        merged_sizes = sizes.copy()
        max_len = sizes[sizes <= SHORT_WORD_LENGTH].max(initial=1)
        words = np.empty(0, int)
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(sizes == width)
            new_tokens = ids[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, self.rank(new_tokens[:, :-1], new_tokens[:, 1:])])
            done = ranks.min(axis=1, initial=self.unranked) == self.unranked
            ids[starts[words[done], None] + np.arange(width)] = tokens[done]
            merged_sizes[words[done]] = width
            if width > 1:
                words, ranks = words[~done], ranks[~done]
                tokens, ranks = self._delete_boundaries(
                    tokens[~done], ranks, ranks.argmin(axis=1)
                )
        if (long_words := np.flatnonzero(sizes > SHORT_WORD_LENGTH)).size:
            rank_by_pair = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            for word in long_words:
                merged = self._merge_long(
                    ids[starts[word] : starts[word] + sizes[word]], rank_by_pair
                )
                ids[starts[word] : starts[word] + len(merged)], merged_sizes[word] = (
                    merged,
                    len(merged),
                )
        return merged_sizes


class Vocabulary:
    """A byte-level BPE tokenizer. Truncation, padding and post-processing settings are ignored.

    Raises ValueError if the config requires any other unsupported feature.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added = config.get("added_tokens", [])
        decoder = (config.get("decoder") or {}).get("type")
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token.get(name)
            for token in added
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel") or any(options):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")
        self.normalisers = [
            _normaliser(step)
            for step in _flatten_steps(config.get("normalizer"), "normalizers")
        ]
        self.word_pattern = regex.compile(
            _word_pattern(_flatten_steps(config.get("pre_tokenizer"), "pretokenizers"))
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.own_splitter = Tokenizer.from_str(json.dumps(config | empty_model))
        self.special = {token["content"]: token["id"] for token in added}
        longest_first = "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))
        )
        self.special_pattern = regex.compile(f"({longest_first or '(?!)'})")

        ids, symbols = model["vocab"], _byte_symbols()
        self.merges = Merges(model["merges"], ids)
        self.inner_ids = np.array([ids[symbol] for symbol in symbols], np.int32)
        self.final_ids = np.array(
            [
                ids[symbol + (model.get("end_of_word_suffix") or "")]
                for symbol in symbols
            ]
        )
        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        self.separator = b"" if decoder else b" "
        self.byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        byte_decoder = self.byte_of if decoder else {}
        id_to_bytes = {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if set(token) <= byte_decoder.keys()
                else token.encode()
            )
            for token, token_id in (ids | self.special).items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.large_binary()
        )

    def _encode_words(
        self, words: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, along with each word's start offset and token count."""
        sizes = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(sizes)
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ids = self.inner_ids[word_bytes]
        ids[offsets[1:] - 1] = self.final_ids[word_bytes[offsets[1:] - 1]]
        return ids, offsets[:-1], self.merges.apply(ids, offsets[:-1], sizes)

    def _words(self, segment: str) -> list[str]:
        """Normalise and pre-tokenize text, falling back to ``tokenizers`` when Python's Unicode tables could differ."""
        if not segment.isascii() and any(
            map(_depends_on_unicode_version, set(segment))
        ):
            if self.normalisers:
                segment = self.own_splitter.normalizer.normalize_str(segment)
            words = self.own_splitter.pre_tokenizer.pre_tokenize_str(segment)
            return [bytes(map(self.byte_of.get, word)).decode() for word, _ in words]
        for normalise in self.normalisers:
            segment = normalise(segment)
        return self.word_pattern.findall(segment)

    def encode(self, texts: list[str]) -> pa.ListArray:
        # Each split alternates between ordinary text segments and special tokens.
        splits = [self.special_pattern.split(text) for text in texts]
        segments = pa.array(
            (self._words(s) for parts in splits for s in parts[::2]),
            pa.list_(pa.large_string()),
        )
        words = segments.values.dictionary_encode()
        ids, starts, sizes = self._encode_words(words.dictionary)
        indices = words.indices.to_numpy()
        ends = lengths_to_offsets(sizes[indices])[segments.offsets.to_numpy()[1:]]
        end_ids = np.fromiter(
            chain.from_iterable(
                [*map(self.special.get, parts[1::2]), -1] for parts in splits
            ),
            int,
        )
        is_special = end_ids >= 0
        tokens = np.insert(
            ids[concat_ranges(starts[indices], sizes[indices])],
            ends[is_special],
            end_ids[is_special],
        )
        return to_list_array(
            tokens, np.diff((ends + is_special.cumsum())[~is_special], prepend=0)
        )

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        valid = (
            (ids >= 0)
            & (ids < len(self.spellings))
            & np.asarray(self.spellings.is_valid()).take(ids, mode="clip")
        )
        offsets = lengths_to_offsets(valid)[
            lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = to_list_array(self.spellings.take(ids[valid]), np.diff(offsets))
        joined = pc.binary_join(tokens, pa.scalar(self.separator, pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a local file. It is serialised with the tasks, so executors do not need the file."""
    return Vocabulary(json.loads(Path(path).read_bytes()))


def encode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col``, with no limit on text or word length. Does not shuffle.

    Special tokens are never added, but any that appear in the text are encoded as such. Null or empty text gives an
    empty array. Merge rank ties are broken left to right. Duplicate rows are preserved; empty input gives empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(vocabulary.encode, text_slices(batch))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that reads the ids.
    return df.withColumn(ids_col, encode_batches.asNondeterministic()(text_col))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Decode the ``ids`` column into ``text_col``, including special tokens. Does not shuffle.

    A null or empty array gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            end_offsets = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            split_points = np.flatnonzero(np.diff(end_offsets // IDS_PER_SLICE)) + 1
            for start, stop in zip([0, *split_points], [*split_points, len(batch)]):
                yield vocabulary.decode(batch[start:stop])

    return df.withColumn(text_col, decode_batches(ids))


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode each text in a single Python worker, to audit a vocabulary on a corpus.

    Adds ``decoded``, ``n_tokens`` and ``ids_sha256`` (the digest of the ids as little-endian unsigned 32-bit
    integers). The ids themselves are not returned.
    """
    fields = ["n_tokens", "ids_sha256", "decoded"]

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded string")
    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sequences in map(vocabulary.encode, text_slices(batch)):
                digests = [
                    hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in sequences
                ]
                columns = [
                    sequences.value_lengths().cast(pa.int64()),
                    pa.array(digests),
                    vocabulary.decode(sequences),
                ]
                yield pa.StructArray.from_arrays(columns, fields)

    return with_struct_fields(df, round_trip_batches(text_col), *fields)
