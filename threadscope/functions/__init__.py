"""Column expressions shared by the operators."""

from threadscope.functions.text import (
    TOKEN_SEPARATORS,
    body_title,
    ngrams,
    token_array,
)

__all__ = [
    "TOKEN_SEPARATORS",
    "body_title",
    "ngrams",
    "token_array",
]
