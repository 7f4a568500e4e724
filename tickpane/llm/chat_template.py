"""A chat template with lossless encoding and decoding.

A turn is ``<s>`` role ``<|text|>`` text ``</s>``, where each delimiter is a single special token.
Within roles and texts, backslashes are doubled and control strings are escaped with a backslash after
their first character. Content therefore cannot open or close a turn, even if another program
tokenizes the rendered string.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from tickpane.llm.support.vocabularies import BytePairTokenizer

SPECIAL_TOKENS = ("<s>", "<|text|>", "</s>")
# Control strings from other common chat templates, which are also escaped.
FOREIGN_CONTROL_TOKENS = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Converts turns to and from token ids. Special token ids follow the vocabulary ids."""

    def __init__(
        self,
        ranks_path: str,
        train_on_roles: Sequence[str] = ("assistant",),
        train_on_end_token: bool = False,
    ):
        self._tokenizer = BytePairTokenizer(ranks_path)
        self._learned_roles = train_on_roles
        self._learn_end_mark = train_on_end_token
        self._begin, self._text, self._end = len(
            self._tokenizer.byte_lengths
        ) + np.arange(3)
        control_pattern = "|".join(
            map(re.escape, SPECIAL_TOKENS + FOREIGN_CONTROL_TOKENS)
        )
        self._unsafe = re.compile(rf"\\|(?={control_pattern}).")

    def escape(self, content: str) -> str:
        """Escape backslashes and control strings in ``content``."""
        return self._unsafe.sub(r"\g<0>\\", content)

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a turn."""
        role_ids, text_ids = (
            self._tokenizer.encode(self.escape(part)) for part in (role, text)
        )
        token_ids = np.concatenate(
            [[self._begin], role_ids, [self._text], text_ids, [self._end]]
        )
        loss_mask = np.zeros(len(token_ids), bool)
        if role in self._learned_roles:
            loss_mask[len(role_ids) + 2 :] = True
            loss_mask[-1] = self._learn_end_mark
        return token_ids.astype(np.int32), loss_mask

    def decode_turns(self, token_ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in ``token_ids``."""
        for start, separator, end in np.flatnonzero(token_ids >= self._begin).reshape(
            -1, 3
        ):
            yield self.content(token_ids[start:separator]), self.content(
                token_ids[separator:end]
            )

    def content(self, token_ids: np.ndarray) -> str:
        """Decode token ids to unescaped text, skipping special tokens."""
        return _ESCAPED.sub(
            r"\1", self._tokenizer.decode(token_ids[token_ids < self._begin])
        )

    def render(self, token_ids: np.ndarray) -> str:
        """Render complete turns as one string, keeping special tokens and escapes."""
        parts = np.split(token_ids, np.flatnonzero(token_ids >= self._begin))[1:]
        decode = self._tokenizer.decode
        return "".join(
            SPECIAL_TOKENS[part[0] - self._begin] + decode(part[1:]) for part in parts
        )
