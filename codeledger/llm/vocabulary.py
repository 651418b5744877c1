"""A tokenizer file of a byte-level BPE vocabulary, with ids and counts as the tokenizers library gives them.

Such a vocabulary numbers its tokens in the order of its merges, so the numbers
serve as merge ranks too. Tiktoken merges by ranks about five times faster than
the tokenizers library, to the same ids. A file in another order is refused.
"""

from __future__ import annotations

import json

import regex
import tiktoken
from tokenizers import Tokenizer

from codeledger.llm.pretokens import SPLIT_PATTERN, long_pieces


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encodes texts without added begin or end tokens; special strings in a text become their token."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        model, letters = json.loads(tokenizer_json)["model"], byte_values()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        places = [model["vocab"][token] for token in merges]
        if places != sorted(places):
            raise ValueError("the tokenizer file doesn't number its tokens in the order of its merges")
        self.merging = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cut = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

    def parts(self, text: str) -> list[str]:
        """The text between special strings, and those strings."""
        return self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.parts(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in long_pieces(part):
                    ids += self.merging.encode_ordinary(piece)
        return ids
