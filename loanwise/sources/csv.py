"""CSV output that reads back exactly.

Spark's CSV writer by default trims leading and trailing spaces, escapes
quotes with a backslash and may print doubles in scientific notation; these
options keep text as it is, double embedded quotes, and decimals stay
DecimalType so they print in plain notation.
"""

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    # NULL is written as an empty field and an empty string as a quoted "".
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

# Reading the files back: an unquoted empty field is NULL and a quoted "" is
# an empty string. Spark's reader folds both into NULL when nullValue is
# empty, so the reader is given a null marker that cannot occur in the text;
# unquoted empty fields still come back as NULL.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000")
