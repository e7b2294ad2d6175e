"""Token ids of texts under a byte-level BPE vocabulary.

The ids are those of the ``tokenizers`` library without added special tokens;
special tokens' names that stand in a text are read as those tokens.  Encoding
goes through ``tiktoken``, which is several times faster on the same vocabulary,
except for texts that its pattern engine gives up on, such as a million blanks.
"""

from __future__ import annotations

import base64
import os

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_coders: dict[str, tuple] = {}


def default_vocabulary() -> str:
    """``byte_bpe_50k`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def _coder(vocabulary: str) -> tuple:
    """Both libraries' encoders of a vocabulary, loaded once per process."""
    if vocabulary not in _coders:
        import tiktoken
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(f"{vocabulary}.json")
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {token.content: i for i, token in whole.get_added_tokens_decoder().items()}
        _coders[vocabulary] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), whole
    return _coders[vocabulary]


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of ``text`` as unsigned little-endian 32-bit numbers.

    ``vocabulary`` is the path, without extension, of a ``.json`` tokenizer file
    and the ``.tiktoken`` ranks of the same vocabulary beside it.
    """
    fast, whole = _coder(vocabulary)
    try:
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
