"""Column functions: text normalisation and the head's activations."""

from textscore.functions import text

__all__ = ["text"]
