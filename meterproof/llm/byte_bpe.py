"""Byte-level BPE vocabularies, loaded on the driver and applied on executors."""

import base64
import json
import os
import re
from pathlib import Path

import tiktoken

# The byte-level BPE pre-tokenization regex, without the lookahead that splits the last character
# off a whitespace run. Omitting it avoids backtracking and makes the pattern twice as fast.
SPLIT_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

# Characters with the Unicode White_Space property.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Bytes that a JSON vocabulary stores as is. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE_RUN = re.compile(f"{WHITE_SPACE}{WHITE_SPACE}{WHITE_SPACE}*")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """Load a tokenizer from a ``.tiktoken`` rank file or a ``tokenizers`` JSON file.

    The encoding is named after the file stem. Use it through :func:`encode_text`: for a JSON file,
    the ids then match those of the ``tokenizers`` library without added special tokens, and
    encoding is several times faster.
    """
    file = Path(path)
    if file.suffix == ".json":
        ranks, special_tokens = _parse_json_ranks(json.loads(file.read_bytes()))
    else:
        lines = map(bytes.split, file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {}
    return tiktoken.Encoding(
        file.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_text(vocabulary: tiktoken.Encoding, text: str) -> list[int]:
    """Encode text as token ids, pre-splitting to emulate the lookahead ``SPLIT_PATTERN`` omits."""
    ids = []
    start = 0
    special_tokens = tuple(vocabulary.special_tokens_set)
    for end in map(re.Match.end, _SPACE_RUN.finditer(text)):
        if end < len(text) and not text.startswith(special_tokens, end):
            ids += vocabulary.encode(text[start : end - 1], allowed_special="all")
            start = end - 1
    tail_ids = vocabulary.encode(text[start:], allowed_special="all")
    return ids + tail_ids if ids else tail_ids


def _parse_json_ranks(config: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merge_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_plain or merge_ids != sorted(merge_ids):
        raise ValueError(
            "only plain byte-level BPE with ids in the order of merges is supported"
        )
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {0x100 + n: byte for n, byte in enumerate(non_printable)}
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return ranks, special_tokens
