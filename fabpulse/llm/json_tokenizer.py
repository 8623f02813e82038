"""A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from fabpulse.llm.pretokens import SPLIT_PATTERN, Tokenize

# Short Latin-script strings, which both libraries are guaranteed to split identically.
_PLAIN_TEXT_PATTERN = re.compile(r"[\t\n\r -~¡-ɏ]{0,65536}")
# Bytes that map to their own code point in token strings. The rest are mapped from U+0100 upward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer's JSON config, plus its token ``ranks`` if merging by rank gives the same ids."""

    description: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> JsonTokenizer:
        """Read a tokenizer file, which must preserve input bytes and use the standard split."""
        config = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_added_words = any(
            not token["special"] for token in config.get("added_tokens", [])
        )
        if (
            not is_standard
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or has_added_words
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        config_json = json.dumps(config)
        return cls(
            config_json,
            _equivalent_ranks(config["model"], Tokenizer.from_str(config_json)),
        )

    def load(self) -> Tokenize:
        """Build a per-task tokenizer. Plain text uses ``tiktoken``, which is over twice as fast."""
        hf_tokenizer = Tokenizer.from_str(self.description)
        hf_tokenizer.encode_special_tokens = True
        tokens = map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size()))
        byte_lengths = np.array([len(token or "") for token in tokens])
        fast_encoder = self.ranks and Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode_text(text: str) -> list[int]:
            if fast_encoder and _PLAIN_TEXT_PATTERN.fullmatch(text):
                return fast_encoder.encode_ordinary(text)
            # Encode one string per call so the library starts no threads that compete with Spark's.
            return hf_tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        def tokenize(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = np.fromiter(chain.from_iterable(map(encode_text, texts)), np.int32)
            return ids, byte_lengths[ids]

        return tokenize


def _equivalent_ranks(model: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Return ranks if ids follow merge order and each token encodes to itself, otherwise None."""
    vocab = model["vocab"]
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }
    merged_tokens = ["".join(rule).replace(" ", "") for rule in model["merges"]]
    is_ordered = char_to_byte.keys() <= vocab.keys() and all(
        vocab[a] < vocab[b] for a, b in pairwise(merged_tokens)
    )
    if not is_ordered or model.get("ignore_merges"):
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
