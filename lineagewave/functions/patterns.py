"""Regular expressions (Java syntax) of the notebook scanning rules.

All of them are matched left to right without overlap by
``regexp_extract_all``. Literal keywords ignore case; captured text keeps
its case. ``(?U)`` makes ``\\s`` and case folding Unicode-aware, and the
extra range ``\\x1c-\\x1f`` completes the set of characters a Python
``str.isspace`` treats as white space.
"""

# White space, and anything that is neither white space nor ';'.
WS = r"[\s\x1c-\x1f]"
NOT_WS_OR_SEMI = r"[^\s\x1c-\x1f;]"

# A text widget with exactly two non-empty double-quoted arguments:
# dbutils.widgets.text("name", "default").
WIDGET_TEXT = r'(?iU)dbutils\.widgets\.text\("([^"]+)",' + WS + r'*"([^"]+)"\)'

# A session setting whose double-quoted key contains "var", set to a
# single-quoted f-string: spark.conf.set("var.root", f'...').
CONF_VARIABLE = r"(?iU)spark\.conf\.set\(\"([^\"]*var[^\"]*)\"," + WS + r"*f'([^']*)'"

# An assignment: a run of word characters (Unicode letters, digits, '_'),
# '=' with optional white space around it, then a value up to ';' or a
# newline. A match never starts inside a word (the previous match always
# ends at ';', a newline or the end), so the name is anchored at a word start
# and taken whole; this keeps the scan linear in the text length.
ASSIGNMENT = r"(?U)(?<![\p{L}\p{N}_])([\p{L}\p{N}_]++)" + WS + r"*=" + WS + r"*([^;\n]+)"

# Block separators: a cell marker, or a newline directly followed by '--'.
BLOCK_SEPARATOR = r"# COMMAND ----------|\n--"

# Reference clauses: the word after FROM or JOIN, and the quoted argument of
# spark.table(...).
FROM_CLAUSE = r"(?iU)FROM" + WS + r"+(" + NOT_WS_OR_SEMI + r"+)"
JOIN_CLAUSE = r"(?iU)JOIN" + WS + r"+(" + NOT_WS_OR_SEMI + r"+)"
TABLE_CALL = r"(?iU)spark\.table" + WS + r"*\(" + WS + r"*f?['\"]([^'\"]+)['\"]" + WS + r"*\)"

# Writes: the quoted first argument of saveAsTable(...) and insertInto(...),
# and the name after a statement that fills or creates a table.
WRITE_CALL = r"(?iU)(?:saveAsTable|insertInto)" + WS + r"*\(" + WS + r"*f?['\"]([^'\"]+)['\"]" + WS + r"*[,)]"
WRITE_STATEMENT = (
    r"(?iU)(?:INSERT_(?:INTO|OVERWRITE)|MERGE_INTO|CREATE_(?:OR_REPLACE_)?TABLE)_(?:TABLE_)?+(?:IF_NOT_EXISTS_)?+"
).replace("_", WS + "+") + r"([^\s\x1c-\x1f;(]+)"

# Column reads: a query ends at a cell marker, a ';' or a triple quote. A word
# after a clause's table, with or without AS, is the table's alias; group 2 is
# empty without one. A column is a word or '*' after an alias and a dot.
QUERY_SEPARATOR = "# COMMAND ----------|;|\"\"\"|'''"
WORD = r"[\p{L}\p{N}_]++"
TABLE_ALIAS = r"(?=" + WS + r"+(?:AS" + WS + r"+)?(" + WORD + r")|)"
FROM_ALIAS = r"(?iU)FROM" + WS + r"+(" + NOT_WS_OR_SEMI + r"++)" + TABLE_ALIAS
JOIN_ALIAS = r"(?iU)JOIN" + WS + r"+(" + NOT_WS_OR_SEMI + r"++)" + TABLE_ALIAS
ALIAS_COLUMN = r"(?<![\p{L}\p{N}_.])(" + WORD + r")\.(" + WORD + r"|\*)(?!\()"

# A placeholder runs from '{' to the next '}'; group 1 is its name.
PLACEHOLDER = r"\{([^}]*)\}"

# Tokenisers that split a string into placeholders and plain text, so that
# substitution replaces exactly the placeholders a left-to-right scan finds.
PLACEHOLDER_TOKENS = r"\{[^}]*\}|[^{]+|\{"
DOLLAR_TOKENS = r"\$\{[^}]*\}|[^$]+|\$"

# '${var.k}': group 1 is k.
DOLLAR_VAR_PREFIXED = r"\$\{var\.([^}]*)\}"

# Characters that lexical matching leaves at the end of a token.
TRAILING_PUNCTUATION = r"[),'\"]+\z"

# Standard base64: alphabet A-Z, a-z, 0-9, '+', '/', with at most two '='
# of padding at the end (the length is checked separately).
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"

# A name made of three non-empty dot-separated parts of ASCII letters,
# digits and '_'.
THREE_PART_NAME = r"^[A-Za-z0-9_]+\.[A-Za-z0-9_]+\.[A-Za-z0-9_]+\z"
