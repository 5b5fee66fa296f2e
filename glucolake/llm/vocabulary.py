"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file for encoding and decoding on executors."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from glucolake.llm.arrays import sizes_to_offsets, to_list_array

# The regex that the byte-level pre-tokenizer uses to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken is several times faster than tokenizers and gives the same ids, but its regex engine overflows the
# stack on a million consecutive spaces.
_MAX_FAST_ENCODER_BYTES = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Broadcasts of the two encoders and the id-to-bytes lookup. A worker deserializes only those that it uses."""

    quick: Broadcast
    general: Broadcast
    spellings: Broadcast
    added_tokens: frozenset[str]

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Added tokens that appear literally in the text map to their own ids."""
        if len(text) > _MAX_FAST_ENCODER_BYTES:
            return np.array(
                self.general.value.encode(text.decode(), add_special_tokens=False).ids,
                np.uint32,
            )
        return self.quick.value.encode_to_numpy(
            text.decode(), allowed_special=self.added_tokens, disallowed_special=()
        )

    def byte_lengths(self, ids: np.ndarray) -> np.ndarray:
        return pc.binary_length(self.spellings.value).to_numpy()[ids]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        token_bytes = self.spellings.value
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1)
        )
        joined = pc.binary_join(
            to_list_array(
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
                tokens,
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file on the driver and broadcast it. Its truncation and padding settings are ignored.

    Raises ``ValueError`` for a tokenizer that is not a plain byte-level BPE, since chunked encoding
    requires tokens that reproduce the text exactly and never span a word and the space after it.
    """
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    tokenizer = Tokenizer.from_str(content)
    if not _is_plain_byte_level(config, tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    to_latin_1 = _byte_alphabet()
    regular_tokens = (
        entry
        for entry in config["model"]["vocab"].items()
        if entry[0] not in added_tokens
    )
    ranks = {
        token.translate(to_latin_1).encode("latin-1"): token_id
        for token, token_id in regular_tokens
    }
    fast_encoder = tiktoken.Encoding(
        Path(path).stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    bytes_by_id = {token_id: token for token, token_id in ranks.items()}
    bytes_by_id |= {token_id: text.encode() for text, token_id in added_tokens.items()}
    token_bytes = pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )
    return Vocabulary(
        *map(spark.sparkContext.broadcast, (fast_encoder, tokenizer, token_bytes)),
        frozenset(added_tokens),
    )


def _is_plain_byte_level(config: dict, tokenizer: Tokenizer) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            *map(str.isspace, token["content"]),
        ]
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged]
    # Merging by token id matches the merge list if ids are in merge order and each merged token encodes to itself.
    n_unmerged = 256 + len(config["added_tokens"])
    in_order = (
        ids == sorted(set(ids)) and len(ids) + n_unmerged == tokenizer.get_vocab_size()
    )
    return (
        not any(unsupported_options)
        and in_order
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points back to the bytes they represent.

    Vocabulary files store printable, non-space Latin-1 bytes as themselves, and the others in order from U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(escaped_bytes, 256))
