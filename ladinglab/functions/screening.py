"""String-based validation rules for LLM-generated SQL. Nothing here parses or runs a statement."""

from ladinglab.functions.expressions import literal

# Substrings that are not allowed in a read-only statement, in reporting order.
BLOCKED_KEYWORDS = (
    "DROP",
    "DELETE",
    "UPDATE",
    "INSERT",
    "ALTER",
    "TRUNCATE",
    "GRANT",
    "REVOKE",
    "CREATE",
    "EXECUTE",
    "CALL",
    ";--",
    "/*",
)

# Spark functions that allow arbitrary code execution.
CODE_FUNCTIONS = ("REFLECT", "TRY_REFLECT", "JAVA_METHOD", "IDENTIFIER")

# User-facing validation messages.
ACCEPTED = "OK"
NOT_SELECT_MESSAGE = "Rejected: query does not start with SELECT."
BLOCKED_KEYWORD_MESSAGE = "Rejected: query contains blocked keyword '{}'."
MULTIPLE_STATEMENTS_MESSAGE = "Rejected: multiple statements not allowed."

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a Markdown SQL code fence at the start of a line or a plain fence at the end of one, plus
# the whitespace on its inner side. Matching whitespace only from the start of a run keeps the
# search linear in the input length.
CODE_FENCE_PATTERN = r"(?Umd)^```sql\s*+|(?:\s(?<!\s\s)\s*+)?+```$"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def drop_fences(text: str) -> str:
    """Remove all matches of `CODE_FENCE_PATTERN` in a single left-to-right pass."""
    return f"if(contains({text}, '```'), regexp_replace({text}, {literal(CODE_FENCE_PATTERN)}, ''), {text})"


def check_read_only(upper_statement: str) -> str:
    """Return the message for the first read-only rule violated, or `ACCEPTED` if all pass.

    The statement must be uppercase and non-null.
    """
    rules = {
        NOT_SELECT_MESSAGE: f"NOT startswith({upper_statement}, 'SELECT')",
        **{
            BLOCKED_KEYWORD_MESSAGE.format(
                keyword
            ): f"contains({upper_statement}, '{keyword}')"
            for keyword in BLOCKED_KEYWORDS
        },
        MULTIPLE_STATEMENTS_MESSAGE: f"contains(trim(TRAILING ';' FROM {upper_statement}), ';')",
    }
    cases = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in rules.items()
    )
    return f"CASE {cases} ELSE {literal(ACCEPTED)} END"


def _matches_in_context(text: str, word: str, pattern_template: str) -> str:
    # A cheap substring check lets most rows skip the much slower regex.
    return f"(contains({text}, '{word}') AND {text} RLIKE {literal(pattern_template % word)})"


def has_word(upper_statement: str, word: str) -> str:
    """Check whether `word` occurs as a whole word, not within an identifier like `CREATED_AT`."""
    return _matches_in_context(upper_statement, word, r"(?<!\w)%s(?!\w)")


def strip_string_literals(statement: str) -> str:
    """Empty all string literals, unless a backslash or comment makes their boundaries ambiguous."""
    quoted_pattern = literal("""("[^"]*+"|`[^`]*+`)|(')[^']*+(')""")
    ambiguous_pattern = literal(r"\\|--")
    masked_statement = f"regexp_replace({statement}, {quoted_pattern}, '$1$2$3')"
    return f"if({statement} RLIKE {ambiguous_pattern}, {statement}, {masked_statement})"


def has_cross_join(upper_statement: str) -> str:
    """Check whether a statement contains an explicit CROSS JOIN."""
    return _matches_in_context(upper_statement, "CROSS", r"(?<!\w)%s\s++JOIN(?!\w)")


def could_run_code(upper_statement: str) -> str:
    """Check whether a SELECT could execute code via Spark features that the read-only rules miss.

    Detects Java method calls, including those made through a dynamic identifier, and script
    transforms that pipe rows to a shell command with `USING 'script'`. A join's `USING (...)`
    clause is allowed, as is a column named after one of these functions.
    """
    call_checks = [
        _matches_in_context(upper_statement, f, r"(?<!\w)%s[^\w,]*?(?:\(|--)")
        for f in CODE_FUNCTIONS
    ]
    # A keyword can directly follow a numeric literal, even one with a suffix such as `1L`.
    script_check = _matches_in_context(
        upper_statement, "USING", r"(?:\W|[\d.][A-Z]{0,2})%s(?!\w|\s*+\()"
    )
    return f"({' OR '.join([*call_checks, script_check])})"
