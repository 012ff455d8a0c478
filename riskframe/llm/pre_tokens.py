"""Pre-tokenization: split text into pre-tokens, whose boundaries merges cannot cross.

The ``regex`` package adopts each new Unicode version long before the tokenizer libraries do. A
model's own tokenizer still treats a newly encoded letter as a symbol, so this module must do the
same, or training and serving would see different token ids.
"""

import sys
from functools import cache
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# The standard split into contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_TEXT = 2**20

_LETTER_OR_DIGIT_CLASS = regex.compile(r"\\p\{[LN][a-z]?\}")


@cache
def recent_characters() -> str | None:
    """Return a character class of the letters and digits ``tokenizers`` does not recognise yet, or None."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    recent_codes = set(
        map(ord, Replace(Regex(r"[\p{L}\p{N}]"), "").normalize_str(alphanumerics))
    )
    range_starts = sorted(code for code in recent_codes if code - 1 not in recent_codes)
    range_ends = sorted(code for code in recent_codes if code + 1 not in recent_codes)
    ranges = "".join(
        f"{chr(start)}-{chr(end)}" for start, end in zip(range_starts, range_ends)
    )
    return f"[{ranges}]" if ranges else None


class PreTokenizer:
    """Applies a split pattern, treating ``recent_characters`` as neither letters nor digits."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._recent = recent_characters()
        self._plain = regex.compile(pattern)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
        """Return the pre-tokens of all UTF-8 texts in order, and the pre-token count of each text."""
        pre_tokens, counts = _find_matches(self._plain, texts)
        if (
            self._recent
            and pc.match_substring_regex(pre_tokens.dictionary, self._recent).true_count
        ):
            return _find_matches(self._narrowed(), texts)
        return pre_tokens, counts

    def _narrowed(self) -> regex.Pattern:
        """Compile the pattern with recent characters excluded from its letter and digit classes.

        This is slower than the original pattern, and equivalent on text without those characters.
        """
        source = _LETTER_OR_DIGIT_CLASS.sub(
            lambda match: f"[{match[0]}--{self._recent}]", self._plain.pattern
        )
        return regex.compile(source, regex.VERSION1)


def _find_matches(
    pattern: regex.Pattern, texts: pa.Array
) -> tuple[pa.DictionaryArray, list[int]]:
    arrays, counts = [pa.array([], pa.string())], []
    for value in texts:
        text = (value.as_py() or b"").decode(errors="replace")
        if len(text) < LONG_TEXT:
            match_batches = [pattern.findall(text, concurrent=False)]
        else:
            match_batches = batched(
                (match[0] for match in pattern.finditer(text)), 2**16
            )
        text_arrays = [pa.array(matches, pa.string()) for matches in match_batches]
        arrays += text_arrays
        counts.append(sum(map(len, text_arrays)))
    return pa.concat_arrays(arrays).dictionary_encode(), counts
