"""Column expressions for parsing raw JSON messages and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

_NEXT_BARE_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)
_COMMA_AND_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def quote_bare_numbers(message: Column) -> Column:
    """Quote the numeric literals in a JSON message so they are parsed as strings.

    Spark's parser would convert them to doubles, dropping the trailing zero of `1.50` and losing
    precision on large amounts. Nearly all messages contain only strings and skip the rewrite.
    """
    # Running a regex over the whole message would cost almost as much as parsing it.
    has_unquoted_end = replace(message, lit('",')).contains(",") | ~message.endswith(
        '"}'
    )
    rewritten = regexp_replace(message, _NEXT_BARE_NUMBER, '$1"$2"')
    return when(has_unquoted_end, rewritten).otherwise(message)


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, unquoting them but making no other changes."""

    def unquote(field: Column) -> Column:
        length = F.length(field)
        unescaped = replace(field.substr(lit(2), length - 2), lit('""'), lit('"'))
        is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
        return when(is_quoted, unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )
