"""Encode and decode texts with a byte-level BPE vocabulary.

Text is pre-tokenized into pieces such as words, and each piece starts as a doubly linked list of
bytes. A priority queue holds the adjacent pairs that have a merge rule, lowest rank first. Entries
made stale by a merge are skipped when popped, so encoding a piece of n bytes takes O(n log n).
The token ids match those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.llm.arrays import RaggedArray, sizes_to_offsets, batch_slices
from tailback.llm.texts import as_binaries, as_bytes, is_space, text_batch_slices

# Words are deduplicated within each chunk of this size; encoded pieces are cached across chunks.
PORTION_BYTES = 4 * 2**20
REMEMBERED_PIECES = 2**18
MAX_CACHED_PIECE_LENGTH = 64
# Limit the Arrow batch size: a task holds several copies of a batch, which can be 64 MB by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * PORTION_BYTES

# Letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
_UNSUPPORTED_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
_PRETOKENIZER_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NO_SYMBOL = -1


def pretokenizer_pattern() -> regex.Pattern:
    """Compile the regex that splits text into independently encoded pieces."""
    unsupported = regex.sub(
        r"\s*([0-9A-F]+)\s*", lambda m: chr(int(m[1], 16)), _UNSUPPORTED_CODE_POINTS
    )
    classes = {
        name: rf"[\p{{{name}}}--[[^\x00-\xFF]&&[{unsupported}]]]" for name in "LN"
    }
    return regex.compile(_PRETOKENIZER_TEMPLATE.format(**classes), regex.VERSION1)


def _unicode_to_bytes() -> dict[int, int]:
    """Map a vocabulary's placeholder code points (256 and up) to non-printable bytes and space."""
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(escaped, 256))


def _is_plain_byte_level_bpe(tokenizer: dict) -> bool:
    """Return whether a tokenizer is byte-level BPE with no options that change its token ids."""
    model = tokenizer["model"]
    pretokenizer = tokenizer["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (pretokenizer["add_prefix_space"] or tokenizer["normalizer"])
        and not any(map(model.get, options))
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in tokenizer["added_tokens"]
        )
    )


class Vocabulary(NamedTuple):
    """Token bytes by id, merge rules ``(left, right, merged)`` by rank, and added tokens."""

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a tokenizer JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = tokenizer["model"]["vocab"]
        rules = tokenizer["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        added = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }

        byte_decoder = _unicode_to_bytes()
        tokens = {
            ids[token]: token.translate(byte_decoder).encode("latin-1") for token in ids
        }
        tokens |= {token_id: content for content, token_id in added.items()}
        return cls([tokens.get(i, b"") for i in range(max(tokens) + 1)], merges, added)


def _concatenate(parts: pa.Array, offsets: np.ndarray) -> RaggedArray:
    """Concatenate the bytes of the parts between each pair of consecutive offsets."""
    data = as_bytes(parts)
    return RaggedArray(data.values, data.offsets[offsets])


class BpeCodec:
    """BPE encoder and decoder for the batches of a single Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes, merges, self._added = vocabulary
        self._spellings = pa.array([*token_bytes, b""], pa.large_binary())
        self._byte_ids = [token_bytes.index(bytes([byte])) for byte in range(256)]
        # rules[left][right] is (rank, merged id). The extra last entry handles _NO_SYMBOL.
        self._rules = [{} for _ in range(len(token_bytes) + 1)]
        for rank, (left, right, merged) in enumerate(merges):
            self._rules[left][right] = (rank, merged)

        self._pieces = pretokenizer_pattern().findall
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = regex.compile(
            b"(%b)" % (b"|".join(longest_first) or b"(?!)")
        )
        self._letters_are_plain = not any(token.isalpha() for token in self._added)
        self._remembered: dict[bytes, bytes] = {}

    def _merge(self, piece: bytes) -> list[int]:
        """Apply the merge rules to one piece and return its token ids."""
        rules, size = self._rules, len(piece)
        symbols = [*map(self._byte_ids.__getitem__, piece), _NO_SYMBOL]
        # Both ends of the linked list point to the sentinel, at index ``size`` or -1.
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 1)]
        queue = [
            (rule[0], pos, rule)
            for pos in range(size - 1)
            if (rule := rules[symbols[pos]].get(symbols[pos + 1]))
        ]
        heapify(queue)
        while queue:
            _, pos, rule = heappop(queue)
            right = next_pos[pos]
            if rules[symbols[pos]].get(symbols[right]) is not rule:
                continue
            symbols[pos] = merged = rule[1]
            symbols[right] = _NO_SYMBOL
            left = prev_pos[pos]
            next_pos[pos] = right = next_pos[right]
            prev_pos[right] = pos
            if rule := rules[symbols[left]].get(merged):
                heappush(queue, (rule[0], left, rule))
            if rule := rules[merged].get(symbols[right]):
                heappush(queue, (rule[0], pos, rule))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _encode_piece(self, piece: bytes) -> bytes:
        """Return a piece's token ids packed as 32-bit integers, caching short pieces."""
        if packed := self._remembered.get(piece):
            return packed
        ids = self._merge(piece)
        packed = pack(f"{len(ids)}i", *ids)
        if len(self._remembered) >= REMEMBERED_PIECES:
            self._remembered.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self._remembered[piece] = packed
        return packed

    def _encode_word(self, word: bytes) -> bytes:
        if self._letters_are_plain and word.removeprefix(b" ").isalpha():
            return self._encode_piece(word)
        ids = []
        for part in self._added_token.split(word):
            if part in self._added:
                ids.append(pack("i", self._added[part]))
            else:
                ids += [
                    self._encode_piece(piece.encode())
                    for piece in self._pieces(part.decode())
                ]
        return b"".join(ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. The input must not contain nulls."""
        data = as_bytes(texts)
        # A new piece starts at every space that is not followed by more whitespace.
        spaces = np.flatnonzero(data.values[:-1] == ord(" "))
        next_bytes = data.values[spaces + 1]
        is_start = np.zeros(len(data.values) + 1, bool)
        is_start[
            spaces[
                ~is_space(next_bytes)
                & ~np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
            ]
        ] = True
        is_start[data.offsets] = True
        word_offsets = np.flatnonzero(is_start)

        words = as_binaries(RaggedArray(data.values, word_offsets)).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array([*map(self._encode_word, unique_words)], pa.large_binary())
        ids = _concatenate(
            encoded.take(words.indices), np.searchsorted(word_offsets, data.offsets)
        )
        offsets = (ids.offsets // 4).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids.values.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unk_id, np.minimum(flat_ids, unk_id))
        )
        texts = _concatenate(
            tokens, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        decoded = [
            text.decode(errors="replace") for text in as_binaries(texts).to_pylist()
        ]
        return pa.array(decoded, pa.string())


def _convert_column(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str,
    output_types: dict[str, str],
    convert: Callable[[BpeCodec, pa.Array], Iterator[tuple[slice, list[pa.Array]]]],
) -> DataFrame:
    """Replace ``input_col`` with the columns that ``convert`` yields for each chunk of a batch."""
    spark = df.sparkSession
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    broadcast_vocab = spark.sparkContext.broadcast(tuple(vocabulary))
    df = df.drop(*output_types)
    schema_df = df.drop(input_col).withColumns(
        {n: F.lit(None).cast(t) for n, t in output_types.items()}
    )
    input_idx = df.columns.index(input_col)
    # Use positional column names, since ``mapInArrow`` mishandles names with dots or backticks.
    df, positional_df = (
        frame.toDF(*map(str, range(len(frame.columns)))) for frame in (df, schema_df)
    )
    names = positional_df.columns

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or BpeCodec(Vocabulary(*broadcast_vocab.value))
            for chunk, outputs in convert(codec, batch[input_idx]):
                yield pa.record_batch(
                    [*batch.remove_column(input_idx)[chunk].columns, *outputs], names
                )

    return df.mapInArrow(convert_batches, positional_df.schema).toDF(*schema_df.columns)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, encoding each row independently.

    Null or empty text yields an empty array. No special tokens are added, but any that appear in
    the text are mapped to their ids. With ``round_trip``, the ids are also decoded into a
    ``decoded`` column in the same pass.
    """

    def convert(
        codec: BpeCodec, texts: pa.Array
    ) -> Iterator[tuple[slice, list[pa.Array]]]:
        texts = texts.fill_null("")
        for chunk in text_batch_slices(texts, PORTION_BYTES):
            ids = codec.encode(texts[chunk])
            yield chunk, [ids, codec.decode(ids)] if round_trip else [ids]

    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    return _convert_column(docs, vocabulary, "text", output_types, convert)


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """

    def convert(
        codec: BpeCodec, ids: pa.Array
    ) -> Iterator[tuple[slice, list[pa.Array]]]:
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        for chunk in batch_slices(sizes, PORTION_BYTES // 4, len(ids)):
            yield chunk, [codec.decode(ids[chunk])]

    return _convert_column(df, vocabulary, "token_ids", {"text": "string"}, convert)
