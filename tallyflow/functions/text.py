"""Text expressions: the space tokenizer, body decoding and file line splitting.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charset names (after trimming and lower-casing the header) decoded as Latin-1.
LATIN1_NAMES = ("iso-8859-1",)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: str | Column) -> Column:
    """Array of the tokens of a line, as ``String.split(" ")`` returns them.

    Only U+0020 separates.  Inner and leading empty pieces are kept, trailing
    empty pieces are dropped: ``""`` gives ``[""]``, an all-space line gives
    ``[]``, ``" a"`` gives ``["", "a"]`` and ``"a b  "`` gives ``["a", "b"]``.
    Tabs, CR, newlines and other spaces stay inside tokens.  A null line gives
    null, which ``explode`` turns into no rows.

    ``rtrim`` strips only U+0020, so after it there is no trailing empty piece
    and ``split`` (which keeps all pieces) yields exactly the wanted tokens.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _is_latin1(charset: Column) -> Column:
    norm = F.lower(F.trim(charset))
    return F.coalesce(norm.isin(*LATIN1_NAMES), F.lit(False))


def decode_body(body: str | Column, charset: str | Column) -> Column:
    """Decode a binary body to text without ever failing.

    The body is read as ISO-8859-1 when the charset header, trimmed and
    compared ignoring case, is ``iso-8859-1``; otherwise as UTF-8 in which each
    maximal ill-formed byte subsequence becomes one U+FFFD (``make_valid_utf8``
    follows Unicode's recommended practice).  An empty body gives ``""``.
    """
    body, charset = _col(body), _col(charset)
    return F.when(_is_latin1(charset), F.decode(body, "ISO-8859-1")).otherwise(
        F.make_valid_utf8(body.cast("string"))
    )


def body_is_valid(body: str | Column, charset: str | Column) -> Column:
    """True when the body is well-formed text in its declared or default charset.

    Every byte string is valid ISO-8859-1; a UTF-8 body must be well-formed
    UTF-8 (no stray continuation bytes, truncated or overlong sequences,
    surrogates or code points above U+10FFFF).
    """
    body, charset = _col(body), _col(charset)
    return _is_latin1(charset) | F.is_valid_utf8(body.cast("string"))


def file_lines(content: str | Column) -> Column:
    """Array of the lines of a text file, split the way a text-file reader does.

    Lines end at LF, CRLF or a lone CR.  A terminator at the very end closes the
    last line without adding an empty one, an empty file has no lines, empty
    lines in between are kept, and a byte-order mark (U+FEFF) at the very start
    is not part of the first line.
    """
    content = _col(content)
    body = F.regexp_replace(content, "^\ufeff", "")
    pieces = F.split(body, "\r\n|\r|\n", -1)
    # split always yields a last piece; it is empty exactly when the content
    # ends with a terminator (or is empty), and then it is not a line.
    return F.when(
        F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
