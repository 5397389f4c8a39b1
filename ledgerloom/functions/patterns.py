"""Java regular expressions that read the engine's SQL log.

They are passed to Spark through the Column API (``F.lit``) so that no SQL
string literal consumes their backslashes. Possessive quantifiers and atomic
groups keep every pattern linear in the message length, which matters for the
packed messages of up to a few hundred statements.
"""

# A quoted SQL literal: '...' or "...", with backslash escapes and doubled quotes.
LITERAL = r"""(?:'(?:[^'\\]++|\\.|'')*+'|"(?:[^"\\]++|\\.|"")*+")"""

# The whole-message shape the ingest accepts (case-sensitive, nothing after the
# final ")" or ");"): something, INSERT INTO, a column list in parentheses,
# VALUES, one white-space character and a parenthesised tuple. Each step takes
# the earliest occurrence of its anchor at least one character further on, which
# accepts exactly the messages that the unanchored form accepts. Possessive
# skips over runs without the anchor's first letter keep it linear and fast.
GATE = (
    r"(?s)\A.(?:[^I]++|I(?!NSERT\sINTO\s))*+INSERT\sINTO\s"
    r".[^(]*+\("
    r".[^)]*+\)"
    r".(?:[^V]++|V(?!ALUES\s\())*+VALUES\s\("
    r".+\);?\z"
)

# One statement per match, group 1. \G chains the matches so that quote state is
# tracked over the whole text: text between statements is skipped literal by
# literal, a statement runs to the next unquoted ";" or INSERT INTO, and an
# opening quote that is never closed ends the statement and hides the rest.
# Runs of ordinary characters are taken whole by a possessive class, so the
# group loop turns only at quotes and at "I".
STATEMENT = (
    r"(?s)\G(?:[^'\"I]++|" + LITERAL + r"|(?!INSERT\sINTO\s)I)*+"
    r"(INSERT\sINTO\s(?:[^'\";I]++|" + LITERAL + r"|(?!INSERT\sINTO\s)I)*+)"
    r"(?:['\"].*)?"
)

# The ledger a statement feeds, by table-name prefix (suffixes such as _17 pass).
ROUTE = r"(?s)\AINSERT\sINTO\s(balance_history|order_history|user_deal_history)(?=.(?:[^V]++|V(?!ALUES.))*+VALUES.)"

# The shard suffix after a routed ledger name, e.g. "17" in balance_history_17.
SHARD = r"(?s)\AINSERT\sINTO\s(?:balance_history|order_history|user_deal_history)_?([^\s(]*)"

# The table name as written: up to the first white space or "(".
TABLE_NAME = r"(?s)\AINSERT\sINTO\s([^\s(]+)"

# Text with its brackets in pairs, up to three deep; quoted literals may hold any.
_FLAT = r"(?:[^'\"()]++|" + LITERAL + r")*+"
_NESTED = r"(?:[^'\"()]++|" + LITERAL + r"|\(" + _FLAT + r"\))*+"
BALANCED = r"(?:[^'\"()]++|" + LITERAL + r"|\(" + _NESTED + r"\))*+"

# The text after the bracket that opens the column list, and after the one that opens the values.
AFTER_LIST = r"(?s)\A(?:INSERT\sINTO\s)(?:[^(V]++|V(?!ALUES))*+\((.*)\z"
AFTER_VALUES = r"(?s)\A(?:[^V]++|V(?!ALUES))*+VALUES[^(]*+\((.*)\z"

# Brackets, quoted literals and runs of other characters, one per match; a quote that is never closed takes the rest.
BRACKET_PIECES = r"(?s)" + LITERAL + r"|[()]|[^'\"()]++|['\"].*"

# The column list: between the first "(" after the table name and its ")", if that "(" comes before VALUES.
COLUMN_LIST = r"(?s)\AINSERT\sINTO\s(?:[^(V]++|V(?!ALUES))*+\((" + BALANCED + r")\)"

# The body of the single VALUES tuple, closed by the statement's last ")".
TUPLE = r"(?s)\A(?:[^V]++|V(?!ALUES))*+VALUES[^(]*+\((" + BALANCED + r")\)\s*\z"

# One tuple value per match, group 1, applied to the body with a "," appended.
FIELD = r"(?s)\G((?:[^,'\"]++|" + LITERAL + r")*+),"

# A value that is one whole quoted literal.
QUOTED = r"(?s)\A" + LITERAL + r"\z"

# Values made of the characters of whole numbers, and of numbers with a fraction or an exponent.
INTEGER_CHARS = r"\A[0-9+-]*+\z"
DECIMAL_CHARS = r"\A[0-9+.eE-]*+\z"

# Escapes decoded inside quoted literals: \' \" \\ and a doubled single quote.
UNESCAPE = r"\\(['\"\\])|'(')"

# A JSON-like detail: from the first "{" to the last "}".
BRACES = r"(?s)\A[^{]*+(\{.*\})"

# Characters trimmed around each tuple value.
TRIM_CHARS = " \t\r\n"
