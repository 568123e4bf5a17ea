"""Encode documents to token ids and decode them, using a byte-level BPE vocabulary file.

Ids are stored in binary columns as little-endian unsigned 32-bit integers, so training code can
memory-map them directly. The ``tokenizers`` library is only used for the normalisation and
pre-tokenization configured in the file. BPE encoding is done by :mod:`.bpe` and cached per task.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.llm.batches import (
    BoundedCache,
    lengths_to_bounds,
    to_flat_bytes,
    from_flat_bytes,
    iter_text_blocks,
)
from meritflow.llm.bpe import PrefixEncoder

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**22
_DECODE_BLOCK_BYTES = 2**20

# Splits text into contractions, letter runs, single digits and other symbols, dropping whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Fast path: most segments are a space plus a lowercase word and need no normalising or splitting.
_PLAIN_WORD_PATTERN = "^ [a-zß-öø-ÿ]+$"

# Lookup table of the UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def _byte_characters() -> list[str]:
    """Return each byte's vocabulary character: itself if printable, else one from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


_BYTE_CHARACTERS = _byte_characters()
_TO_BYTES = {ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)}


class Vocabulary:
    """Lookup tables for one tokenizer file, shipped to executors. See :func:`load_vocabulary`."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        word_suffix = model.get("end_of_word_suffix")
        # With an end-of-word suffix, the last byte of a word maps to a separate symbol.
        self._word_end_shift = 256 if word_suffix else 0
        tokens = _BYTE_CHARACTERS + [
            c + word_suffix for c in _BYTE_CHARACTERS if word_suffix
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        n_symbols, tokens = len(tokens), tokens + [
            left + right for left, right in merges
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encoder = PrefixEncoder(
            n_symbols, [(ranks[a], ranks[b]) for a, b in merges]
        )
        self._ids = np.array([model["vocab"][token] for token in tokens], ID_TYPE)

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._dropped_blanks = (
            "" if self._splitter.pre_tokenizer.pre_tokenize_str(" ") else " "
        )

        self._decodes_bytes = config["decoder"] is not None
        by_id = {
            id_: token for token, id_ in (model["vocab"] | self._special_ids).items()
        }
        token_bytes = [
            self._spell(by_id[i]) if i in by_id else b"" for i in range(max(by_id) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())

    def task_encoder(self) -> Callable[[pa.Array], Iterator[pa.Array]]:
        """Return a function that encodes texts to blocks of ids, caching results per segment."""
        segment_cache = BoundedCache(self._encode_stretches)

        def encode_batch(batch: pa.Array) -> Iterator[pa.Array]:
            for texts in iter_text_blocks([batch], _BLOCK_BYTES):
                segments, bounds = _split_into_segments(texts)
                ids, id_bounds = to_flat_bytes(segment_cache.look_up(segments))
                yield from_flat_bytes(ids, id_bounds[bounds], pa.binary())

        return encode_batch

    def decode_block(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of ids to text, skipping out-of-vocabulary ids."""
        data, bounds = to_flat_bytes(encoded)
        ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        token_bytes, token_bounds = to_flat_bytes(self._spellings.take(ids))
        texts = from_flat_bytes(
            token_bytes, token_bounds[bounds // ID_TYPE.itemsize], pa.binary()
        )
        if self._decodes_bytes:
            decoded = [raw.decode(errors="replace") for raw in texts.to_pylist()]
            return pa.array(decoded, pa.string())
        return pc.binary_slice(texts, 0, -1).cast(pa.string())

    def _spell(self, name: str) -> bytes:
        """Return a token's bytes, or its name plus a space if the file has no decoder."""
        if not self._decodes_bytes:
            return f"{name} ".encode()
        is_byte_level = all(ord(character) in _TO_BYTES for character in name)
        return (
            name.translate(_TO_BYTES).encode("latin-1")
            if is_byte_level
            else name.encode()
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = segments.filter(is_plain)
        plain_bytes, plain_bounds = to_flat_bytes(
            pc.ascii_ltrim(plain_words, self._dropped_blanks)
        )
        words, word_bounds, special_ids = self._split(
            segments.filter(~is_plain).to_pylist()
        )
        word_bytes = np.frombuffer(
            "".join(words).translate(_TO_BYTES).encode("latin-1"), np.uint8
        )

        symbols = np.concatenate([word_bytes, plain_bytes], dtype=np.int16)
        bounds = lengths_to_bounds(
            np.append(np.fromiter(map(len, words), int), np.diff(plain_bounds))
        )
        symbols[bounds[1:] - 1] += self._word_end_shift
        tokens, token_bounds = self._encoder.encode(symbols, bounds)
        ids = self._ids[tokens]
        ids[token_bounds[list(special_ids)]] = list(special_ids.values())

        segment_bounds = np.append(
            token_bounds[word_bounds], token_bounds[len(words) + 1 :]
        )
        encoded = from_flat_bytes(
            ids.view(np.uint8), ids.itemsize * segment_bounds, pa.binary()
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _split(
        self, segments: list[str]
    ) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize segments, returning words, segment bounds and special ids by word index.

        Each special token is represented by a single-symbol placeholder word.
        """
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        normalizer = self._splitter.normalizer
        normalize = str if normalizer is None else normalizer.normalize_str
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        words, bounds, special_ids = [], [0], {}
        for segment in segments:
            for part in special_pattern.split(segment):
                if part in self._special_ids:
                    special_ids[len(words)] = self._special_ids[part]
                    words.append(_BYTE_CHARACTERS[0])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            bounds.append(len(words))
        return words, bounds, special_ids


def load_vocabulary(file: str, folder: str | os.PathLike | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is only needed on the driver. Raises ``InputError`` if its token ids cannot be
    reproduced exactly.
    """
    return _parse_vocabulary(tokenizer_path(file, folder).read_text(encoding="utf-8"))


def tokenizer_path(file: str, folder: str | os.PathLike | None) -> Path:
    """Resolve ``file`` in ``folder`` or else ``TOKENIZER_DIR``, raising if it does not exist."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    if not path.is_file():
        raise InputError(
            f"there is no tokenizer file {path}; give its folder or set TOKENIZER_DIR"
        )
    return path


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text, treating null as empty. Special tokens are matched but never added."""

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(vocabulary.task_encoder(), batches))

    return encode_texts(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids, keeping special tokens and skipping unknown ids. Null is treated as empty."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            vocabulary.decode_block, iter_text_blocks(batches, _DECODE_BLOCK_BYTES)
        )

    return decode_ids(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``.

    Rows are processed independently, with no truncation or shuffle, so duplicates give identical
    results and a null ``doc_id`` stays null. Null or empty text has no token ids and decodes to an
    empty string. Other columns are ignored, and empty input gives empty output.
    """

    @F.arrow_udf("ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = chain.from_iterable(map(vocabulary.task_encoder(), batches))
        for ids in iter_text_blocks(encoded, _DECODE_BLOCK_BYTES):
            decoded = vocabulary.decode_block(ids)
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    tokenized_df = docs.select("doc_id", encode_and_decode("text").alias("coded"))
    return tokenized_df.selectExpr(
        "doc_id", f"length(coded.ids) div {ID_TYPE.itemsize} AS n_tokens", "coded.*"
    )


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized segments, returning them with each text's bounds.

    Splits fall before a space or newline that precedes a word, and between a word and a trailing
    full stop or comma. No supported tokenizer merges across them, so segments encode independently.
    """
    data, bounds = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    # Trailing whitespace does not precede a word, regardless of how the next text starts.
    is_boundary[
        spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[
        punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, bounds
    )


@cache
def _parse_vocabulary(file_text: str) -> Vocabulary:
    config = json.loads(file_text)
    if unsupported := [
        name for name, ok in _check_supported_components(config).items() if not ok
    ]:
        raise InputError(
            f"the tokenizer file's {', '.join(unsupported)} cannot be reproduced"
        )
    return Vocabulary(config)


def _check_supported_components(config: dict) -> dict[str, bool]:
    """Return whether each component of a tokenizer config is supported."""

    def matches_any(component: dict | None, *specs: dict) -> bool:
        return component is not None and any(
            spec.items() <= component.items() for spec in specs
        )

    def get_steps(key: str) -> list[dict]:
        return config[key].get(f"{key.replace('_', '')}s", [config[key]])

    model = config["model"]
    if not matches_any(model, {"type": "BPE"}) or config["pre_tokenizer"] is None:
        return {"model": False}
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    word_split = {
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    exact_match = dict.fromkeys(
        ("single_word", "lstrip", "rstrip", "normalized"), False
    )
    *splits, last_step = get_steps("pre_tokenizer")
    normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([collapse_spaces] if splits else []),
    ]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    return {
        "model": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "merges": len(set(merged_tokens)) == len(merged_tokens),
        "normalizer": config["normalizer"] is None
        or all(matches_any(step, *normalizers) for step in get_steps("normalizer")),
        "pre_tokenizer": all(matches_any(step, word_split) for step in splits)
        and matches_any(last_step, byte_level | {"use_regex": not splits}),
        "added_tokens": all(
            matches_any(token, exact_match)
            and not re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        ),
        "decoder": config["decoder"] is None
        or matches_any(config["decoder"], {"type": "ByteLevel"}),
    }
