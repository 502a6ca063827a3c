"""Escape JSON so that it round-trips through VARIANT without data loss.

VARIANT does not preserve number formatting (``12.50``, ``1e3``). Spark 4.1 also decodes its strings
with the JVM's default charset, which corrupts non-ASCII text on Java 17 without a UTF-8 locale.
``escape`` rewrites the few affected documents: such numbers become marker-prefixed strings, and
such characters become a marker plus four hex digits. The unescape functions reverse this on read.
"""

from __future__ import annotations

from pollhouse.functions.sql import bind, literal

# The ASCII DEL character. Any DEL already present in a document is escaped too.
ESCAPE_MARKER = "\x7f"
_NUMBER_MARKER = f"{ESCAPE_MARKER}#"

# Fast-path check that lets most documents skip the slower, string-aware rewrite below.
_ONLY_ORDINARY_NUMBERS = r"""(?x) \A
    (?: (?>[^0-9-]+) | - (?! 0 (?![0-9]) )                          # anything but digits and minus zero,
      | (?>[0-9]{1,18}) (?: \. (?>[0-9]{1,18}) (?<!0) )?+           # or a short number without a final zero
        (?! [0-9eE] | \.[0-9] )                                     # and without an exponent
    )*+ \z"""

_NEXT_UNUSUAL_NUMBER = r"""(?x) \G
    ( (?: (?>[^"0-9-]+) | " (?: (?>[^"\\]+) | \\. )*+ "             # skip punctuation, strings
        | (?: 0 | -?[1-9][0-9]{0,17}+ ) (?![0-9.eE]) )*+ )          # and ordinary integers
    ( -? (?: 0 | [1-9][0-9]*+ ) (?: \.[0-9]++ )?+ (?: [eE][+-]?[0-9]++ )?+ ) (?= \s*+ [,\]}] )"""

_HIGH_UNICODE_ESCAPE = r"""(?x) (?<!\\) ((?:\\\\)*+) \\u            # a backslash that is not itself escaped,
    (?= \p{XDigit}{4} ) (?! 00[0-6] | 007[^fF] )                    # before the code of DEL or above"""


def escape(document: str) -> str:
    """Escape JSON for lossless storage as VARIANT. The result is valid if and only if ``document`` is."""
    # Reference the document to prevent constant folding: each executor must check its own JVM.
    jvm_preserves_unicode = (
        f"""string(parse_json(concat('"é"', repeat({document}, 0)))) = 'é'"""
    )
    has_unicode = f"(octet_length({document}) > length({document}) OR contains({document}, '\\\\u'))"
    has_marker = (
        f"contains({document}, '{ESCAPE_MARKER}') OR contains({document}, '\\\\u007')"
    )
    return bind(
        "_plain",
        f"if({has_marker} OR (NOT {jvm_preserves_unicode} AND {has_unicode}), {_escape_characters(document)}, {document})",
        f"if(_plain RLIKE {literal(_ONLY_ORDINARY_NUMBERS)}, _plain, {_escape_numbers('_plain')})",
    )


def escape_always(document: str) -> str:
    """Like ``escape``, but unconditional, for parsers that normalize more values than VARIANT does."""
    return _escape_numbers(_escape_characters(document))


def _escape_numbers(document: str) -> str:
    return f"""regexp_replace({document}, {literal(_NEXT_UNUSUAL_NUMBER)}, '$1"{_NUMBER_MARKER}$2"')"""


def _escape_characters(document: str) -> str:
    """Rewrite existing Unicode escapes, then raw characters, using Spark's JSON writer to get their hex codes."""

    def mark_escapes(text: str) -> str:
        return f"regexp_replace({text}, {literal(_HIGH_UNICODE_ESCAPE)}, '$1{ESCAPE_MARKER}')"

    marked = mark_escapes(
        f"replace({document}, '{ESCAPE_MARKER}', '{ESCAPE_MARKER}007F')"
    )
    quoted = (
        f"to_json(array({marked}), map('writeNonAsciiCharacterAsCodePoint', 'true'))"
    )
    return _unquote(mark_escapes(quoted))


def _unquote(singleton_array_json: str) -> str:
    return f"from_json({singleton_array_json}, 'array<string>')[0]"


def is_escaped_number(text: str) -> str:
    """Check whether an extracted string is an escaped number."""
    return f"startswith({text}, '{_NUMBER_MARKER}')"


def unescape_number(text: str) -> str:
    """Restore the original formatting of a number extracted as text."""
    return f"replace({text}, '{_NUMBER_MARKER}', '')"


def unescape_text(text: str) -> str:
    """Restore the original text of an extracted key or scalar."""
    decoded = _unquote(
        f"replace(to_json(array({unescape_number(text)})), '{ESCAPE_MARKER}', '\\\\u')"
    )
    return f"if(contains({text}, '{ESCAPE_MARKER}'), {decoded}, {text})"


def unescape_json(document: str) -> str:
    """Restore the original numbers and characters in a value extracted as JSON text."""
    with_numbers = f"""regexp_replace({document}, '"{_NUMBER_MARKER}([^"]+)"', '$1')"""
    return bind("_text", with_numbers, unescape_text("_text"))
