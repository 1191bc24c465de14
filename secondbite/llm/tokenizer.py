"""Apply a ``tokenizers`` tokenizer file to Arrow batches, encoding each distinct word once."""

import json
import os
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from secondbite.llm import buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Split pattern and normalizers for BPE with end-of-word suffixes. None uses context across a space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# UTF-8 lead bytes that never start whitespace: ASCII letters and digits, and U+00C0-07FF.
_IS_WORD_START = np.array(
    [bytes([byte]).isalnum() or 0xC3 <= byte <= 0xDF for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Punctuation that starts a new pre-token when it follows a letter.
_PUNCTUATION = '!"#$%&()*+,-./:?'

# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_PLAIN_LETTERS = ascii_letters + "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)])
    if letter.lower().isalpha()
)
_PLAIN_WORD_PATTERN = rf"^ ?[{_PLAIN_LETTERS}]+\z"

# Byte-level vocabularies map these bytes to code points from U+0100 up, and the rest to themselves.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))

_SLOTS = 1 << 20
_MAX_CACHED_WORD_BYTES = 24
_MAX_CACHED_WORD_IDS = 11
_WORDS_PER_BATCH = 500


class Encoder:
    """Encode text to the same ids as ``tokenizers``, without special tokens, truncation or padding.

    Broadcast the encoder so that each worker builds the tokenizer once and reuses its word cache.
    Texts are encoded whole unless the tokenizer is known to encode each word independently.
    """

    def __init__(self, file: str):
        """Load ``file``, a path on the submitting machine or a file name in ``$TOKENIZER_DIR``."""
        directory = (
            "" if os.path.dirname(file) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
        )
        self._definition = Path(directory, file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self.is_lossless = _is_lossless(config)
        self._splits_words = _splits_words(config)
        added_chars = "".join(token["content"] for token in config["added_tokens"])
        self._is_stop = np.isin(
            np.arange(256),
            [ord(char) for char in _PUNCTUATION if char not in added_chars],
        )
        self._ignores_lines = (
            self._splits_words and not self.is_lossless and "\n" not in added_chars
        )

    def __getstate__(self) -> dict:
        lazy_attributes = ("_tokenizer", "_bare_model", "_memory")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in lazy_attributes
        }

    @cached_property
    def id_count(self) -> int:
        """The largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, treating nulls as empty texts."""
        data, offsets = buffers.flatten_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._ignores_lines:
            data = data.copy()
            data[data == ord("\n")] = ord(" ")
        if self._splits_words:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[_IS_WORD_START[data[spaces + 1]]]] = True
            candidates = (
                np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A"))) + 1
            )
            is_boundary[
                candidates[
                    self._is_stop[data[candidates]] & _IS_LETTER[data[candidates - 1]]
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = buffers.to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = buffers.flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), word_offsets[np.searchsorted(boundaries, offsets)]

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each token id sequence to bytes, assuming a byte-level vocabulary."""
        lookup_ids = np.where((ids >= 0) & (ids < self.id_count), ids, self.id_count)
        data, token_offsets = buffers.flatten_texts(self._spellings.take(lookup_ids))
        return buffers.to_binary_array(data, token_offsets[offsets])

    @cached_property
    def can_restart(self) -> np.ndarray:
        """For each id, whether splitting a text before that token preserves pre-tokenization."""
        if not self._splits_words:
            return np.ones(self.id_count, bool)
        data, offsets = buffers.flatten_texts(self._spellings)
        prefixes = buffers.pack_bytes(data, offsets[:-1], np.diff(offsets)).view(
            np.uint8
        )
        return (prefixes[0::8] == ord(" ")) & _IS_WORD_START[prefixes[1::8]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray] | None:
        """The BPE model with whitespace splitting only, and each token's length in characters.

        None unless the vocabulary can represent every word made of ``_PLAIN_LETTERS``.
        """
        model = self._tokenizer.model
        if (
            not self._splits_words
            or not isinstance(model, BPE)
            or model.continuing_subword_prefix
        ):
            return None
        suffix = model.end_of_word_suffix or ""
        letters = _bytes_to_unicode((_PLAIN_LETTERS + " " * self.is_lossless).encode())
        letter_ids = [
            model.token_to_id(letter + end)
            for letter in letters
            for end in ("", suffix)
        ]
        if None in letter_ids or suffix.isalpha():
            return None
        bare_tokenizer = Tokenizer(model)
        bare_tokenizer.pre_tokenizer = WhitespaceSplit()
        tokens = map(model.id_to_token, range(self.id_count))
        return bare_tokenizer, np.array(
            [len((token or "").removesuffix(suffix)) for token in tokens]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        char_to_byte = {
            chr(code_point): byte for byte, code_point in enumerate(_BYTE_CHARACTERS)
        }

        def decode_token(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= {*token}
                else token.encode()
            )

        tokens = map(self._tokenizer.id_to_token, range(self.id_count + 1))
        return pa.array(
            [decode_token(token or "") for token in tokens], pa.large_binary()
        )

    @cached_property
    def _memory(self) -> np.ndarray:
        """Fixed-size, direct-mapped word cache. A hash collision evicts the existing entry."""
        ids_field = "ids", id_type(self.id_count), _MAX_CACHED_WORD_IDS
        return np.zeros(
            _SLOTS,
            [("word", "<u8", _MAX_CACHED_WORD_BYTES // 8), ids_field, ("count", "u2")],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, tokenizing only the cache misses."""
        data, offsets = buffers.flatten_texts(words)
        lengths = np.diff(offsets)
        chunk_offsets = np.arange(0, _MAX_CACHED_WORD_BYTES, 8)
        starts = np.minimum(offsets[:-1, None] + chunk_offsets, len(data))
        keys = buffers.pack_bytes(
            data, starts, np.maximum(lengths[:, None] - chunk_offsets, 0)
        )
        # A cache key holds the word's bytes, with the length in its last byte. Longer words don't fit.
        is_short = lengths < _MAX_CACHED_WORD_BYTES
        keys[:, -1] |= lengths.astype(np.uint64) << np.uint64(56)
        hashes = buffers.mix64(
            reduce(lambda acc, chunk: buffers.mix64(acc) + chunk, keys.T)
        )
        slots = (hashes % _SLOTS).astype(np.intp)
        entries = self._memory.take(slots)
        is_cached = is_short & (entries["word"] == keys).all(axis=1)

        positions = np.arange(_MAX_CACHED_WORD_IDS)
        counts = np.where(is_cached, entries["count"], 0)
        cached_ids = entries["ids"][positions < counts[:, None]].astype(np.int32)
        id_lists = [
            buffers.to_list_array(cached_ids, buffers.lengths_to_offsets(counts))
        ]
        misses = np.flatnonzero(~is_cached)
        is_plain = np.zeros(len(misses), bool)
        if self._bare_model:
            texts = words.take(misses).cast(pa.string())
            is_plain[:] = np.asarray(
                pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN)
            )
        groups = [
            (misses[is_plain], self._tokenize_plain),
            (misses[~is_plain], self._tokenize),
        ]
        misses = np.concatenate([indices for indices, _ in groups])
        batches = [
            (indices[start : start + _WORDS_PER_BATCH], tokenize)
            for indices, tokenize in groups
            for start in range(0, len(indices), _WORDS_PER_BATCH)
        ]
        for batch, tokenize in batches:
            ids, id_offsets = tokenize(words.take(batch))
            id_lists.append(buffers.to_list_array(ids, id_offsets))
            new_entries = np.empty(len(batch), self._memory.dtype)
            new_entries["word"], new_entries["count"] = keys[batch], np.diff(id_offsets)
            new_entries["ids"] = np.append(ids, 0).take(
                id_offsets[:-1, None] + positions, mode="clip"
            )
            is_cacheable = is_short[batch] & (
                np.diff(id_offsets) <= _MAX_CACHED_WORD_IDS
            )
            self._memory.put(slots[batch][is_cacheable], new_entries[is_cacheable])

        order = np.arange(len(words))
        order[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays(id_lists).take(order)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(ids), np.int32
        ), buffers.lengths_to_offsets([*map(len, ids)])

    def _tokenize_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize plain-letter words as one joined text, since each is a single pre-token."""
        bare_tokenizer, token_lengths = self._bare_model
        text = b"\n".join(words.to_numpy(zero_copy_only=False)).decode()
        text = text if self.is_lossless else text.replace(" ", "")
        normalizer = self._tokenizer.normalizer
        if normalizer is not None and normalizer.normalize_str("A") == "a":
            text = text.lower()
        text = _bytes_to_unicode(text.encode()).replace(_bytes_to_unicode(b"\n"), "\n")
        ids = np.array(
            bare_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
        word_starts = buffers.lengths_to_offsets([*map(len, text.split())])
        return ids, np.searchsorted(
            buffers.lengths_to_offsets(token_lengths[ids]), word_starts
        )


def id_type(id_count: int) -> np.dtype:
    """Return little-endian uint16 if it can represent ``id_count`` ids, otherwise uint32."""
    return np.dtype("<u2" if id_count <= 1 << 16 else "<u4")


def _bytes_to_unicode(data: bytes) -> str:
    """Map bytes to the characters that represent them in byte-level vocabularies."""
    return (
        _BYTE_CHARACTERS.take(np.frombuffer(data, np.uint8))
        .tobytes()
        .decode("utf-16-le")
    )


def _is_byte_level(step: dict | None) -> bool:
    return (
        step is not None
        and step["type"] == "ByteLevel"
        and not step["add_prefix_space"]
    )


def _has_plain_added_tokens(config: dict) -> bool:
    """Check that no added token depends on context, contains a delimiter or starts like a word."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(" .,") & set(token["content"])
        or _IS_WORD_START[token["content"].encode()[0]]
        for token in config["added_tokens"]
    )


def _is_lossless(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, which round-trips text exactly."""
    pre_tokenizer = config["pre_tokenizer"]
    model = config["model"]
    if (
        config["normalizer"]
        or not _is_byte_level(pre_tokenizer)
        or model.get("type") != "BPE"
    ):
        return False
    if any(
        map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"])
    ):
        return False
    if pre_tokenizer.get("use_regex", True):
        return _has_plain_added_tokens(config)
    return not config["added_tokens"]


def _splits_words(config: dict) -> bool:
    """Check that splitting before a word's leading space or trailing punctuation preserves ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    if _is_lossless(config):
        return pre_tokenizer.get("use_regex", True)
    steps = pre_tokenizer.get("pretokenizers", [])
    normalizer = config["normalizer"] or {"normalizers": []}
    return (
        len(steps) == 2
        and steps[0] == _WORD_SPLIT
        and _is_byte_level(steps[1])
        and all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and _has_plain_added_tokens(config)
        and not config["model"].get("dropout")
    )
