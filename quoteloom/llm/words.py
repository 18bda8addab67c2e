"""Word tokenization for case- and punctuation-insensitive comparison."""

import re

# Non-ASCII: Latin-1 symbols and general and CJK punctuation are delimiters; each kana or ideograph is its own token.
_PUNCTUATION = r"\u0080-\u00bf\u2000-\u206f\u3000-\u303f\ufeff-\uff0f\uff1a-\uff20"
_STANDALONE = r"\u3040-\u30ff\u3400-\u9fff"
_SPECIAL = re.compile(f"[{_PUNCTUATION}{_STANDALONE}]")
_WORD = re.compile(
    rf"[{_STANDALONE}]|[^\x00-/:-@\[-`{{-\x7f{_PUNCTUATION}{_STANDALONE}]+"
)
_ASCII_SIGNS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def plain_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 encoded words, dropping punctuation."""
    spaced_text = _SPECIAL.sub(
        lambda match: f" {match[0]} " if _WORD.match(match[0]) else " ", text
    )
    return spaced_text.lower().encode().translate(_ASCII_SIGNS_TO_SPACES).split()


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each `plain_words` token. Several times slower than `plain_words`."""
    return [match.span() for match in _WORD.finditer(text)]
