"""String normalization for descriptive columns. Trimming removes spaces (U+0020) only."""

from ladinglab.functions.expressions import full_match, literal

_LETTER_OR_DIGIT = r"\p{L}\p{N}"
_WORD = literal(f"[{_LETTER_OR_DIGIT}]+")
_NON_ALPHANUMERIC = literal(f"[^{_LETTER_OR_DIGIT}]+")
_SPACED_ASCII_WORDS = r"(?:[A-Za-z0-9 ]++|\p{Punct}++(?![A-Za-z]))*+"


def blank_to_null(text: str) -> str:
    """Trim a string, returning null if it is blank."""
    return f"if(trim({text}) = '', NULL, trim({text}))"


def upper_code(text: str) -> str:
    """Trim and uppercase a code such as a trade term, returning null if it is blank."""
    return f"upper({blank_to_null(text)})"


def title_case(text: str) -> str:
    """Trim a string and capitalize each alphanumeric run. Blank input returns `''`.

    Spark's `initcap` is faster but only treats spaces as word boundaries, which would mangle
    "D'Orvane S.A.". It is used as a fast path where the result is the same.
    """
    separators = f"split(trim({text}), {_WORD})"
    words = f"regexp_extract_all({text}, {_WORD}, 0)"
    capitalize_lambda = "(gap, word) -> concat_ws('', gap, upper(left(word, 1)), lower(substr(word, 2)))"
    fallback = f"array_join(zip_with({separators}, {words}, {capitalize_lambda}), '')"
    return f"if({full_match(text, _SPACED_ASCII_WORDS)}, initcap(trim({text})), {fallback})"


def normalize_name(text: str) -> str:
    """Lowercase a name and remove non-alphanumeric characters to compare spelling variants."""
    return f"lower(regexp_replace({text}, {_NON_ALPHANUMERIC}, ''))"


def edit_positions(name: str) -> str:
    """Return a normalized name's edit positions as an array: even for gaps, odd for characters."""
    return f"sequence(0, 2 * length({name}))"


def one_edit_pattern(name: str, position: str) -> str:
    """Return a normalized name with a wildcard at one of its `edit_positions`.

    Two names share a pattern if and only if their edit distance is at most one, so the pattern
    can serve as an equi-join key and avoid pairwise comparison.
    """
    prefix_length = f"int({position} div 2)"
    suffix_offset = f"int(({position} + 1) div 2)"
    return f"concat(left({name}, {prefix_length}), '*', substr({name}, {suffix_offset} + 1))"
