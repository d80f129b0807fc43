"""Column expressions for the three tokenizers.

All three split a line on runs of whitespace, meaning exactly space, tab,
LF, VT, FF and CR (Java's ``\\s``); U+00A0 and other Unicode spaces are part
of a token. They differ in what they do with each token:

* raw tokens keep every character (word count);
* letter words delete every character that is not an ASCII letter and drop
  tokens left empty (average word length);
* alphabetic words lower-case the line first and keep only tokens made
  wholly of ``a-z``, dropping the others whole (the SQL word frequency).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters that separate tokens: space, TAB, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
NON_ASCII_LETTER = r"[^A-Za-z]"
ALPHA_WORD = r"^[a-z]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


TOKEN = r"[^ \t\n\x0B\f\r]+"


def whitespace_tokens(line: Column | str) -> Column:
    """Array of the non-empty whitespace-separated tokens of ``line``.

    Matching the tokens (one compiled pattern per task) is cheaper than
    splitting on the separators and then dropping empty pieces."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN), 0)


def token_count(line: Column | str) -> Column:
    """Number of whitespace tokens of ``line`` (0 for a blank line)."""
    return F.size(whitespace_tokens(line))


def letters_only(token: Column | str) -> Column:
    """``token`` with every character that is not ``A-Z``/``a-z`` deleted."""
    return F.regexp_replace(_col(token), NON_ASCII_LETTER, "")


def is_alpha_word(token: Column | str) -> Column:
    """True when ``token`` is one or more of the ASCII letters ``a-z`` and nothing else."""
    return _col(token).rlike(ALPHA_WORD)
