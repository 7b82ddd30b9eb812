"""Load a byte-level BPE tokenizer from the JSON format of the `tokenizers` library."""

import json
from dataclasses import dataclass
from pathlib import Path

# The default split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The split pattern and normalizers of tokenizers that use an end-of-word suffix and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Vocabulary:
    """The tokenizer data needed for encoding and decoding.

    `spellings` holds the raw token string for each id. If `folds_text` is true, text is
    NFC-normalized and lowercased before `pattern` splits it into words. `spells_tokens` is true if
    the file defines no decoder, in which case `tokenizers` decodes to space-separated raw tokens.
    """

    spellings: list[str]
    merges: list[tuple[int, int, int]]
    special_tokens: dict[str, int]
    word_end: str
    pattern: str
    folds_text: bool
    spells_tokens: bool

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, rejecting unsupported features that would change the encoding."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        pattern = _detect_pretokenizer_pattern(config)
        unsupported_features = [
            pattern is None,
            model["type"] != "BPE",
            config["decoder"] and config["decoder"]["type"] != "ByteLevel",
            *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
            *(
                t[flag]
                for t in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            ),
        ]
        if any(unsupported_features):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_to_id = model["vocab"] | special_tokens
        id_to_token = [""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            id_to_token[token_id] = token
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            spellings=id_to_token,
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            special_tokens=special_tokens,
            word_end=model.get("end_of_word_suffix") or "",
            pattern=pattern,
            folds_text=config["normalizer"] is not None,
            spells_tokens=config["decoder"] is None,
        )


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, else a substitute from U+0100 up."""
    substitutes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(substitutes))
        for byte, is_visible in enumerate(visible)
    ]


def _detect_pretokenizer_pattern(config: dict) -> str | None:
    """Return the split pattern for either supported preprocessing setup, or None for any other."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
        return None
    if byte_level["use_regex"]:
        return None if splits or normalizer else BYTE_LEVEL_PATTERN
    expected_split = {
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers_match = (normalizer or {}).get("normalizers") == _EXPECTED_NORMALIZERS
    return (
        WORD_PATTERN
        if normalizers_match and splits == [{"type": "Split", **expected_split}]
        else None
    )
