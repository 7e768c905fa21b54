"""Text expressions: word tokens split at non-word characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore.
WORD_RUN = r"\w+"
# A line that starts with a non-word character and still holds a word.
LEADS_WITH_SEPARATOR = r"^\W+\w"


def word_tokens(line: Column) -> Column:
    """Array of the tokens of ``line``, as splitting at ``\\W+`` gives them.

    Tokens are the maximal ASCII word runs, case kept.  Splitting a line
    that begins with a separator leaves one empty token in front, and the
    empty line splits into one empty token; both are kept, because such
    tokens were always counted as words.  Separator-only lines give no
    tokens, trailing separators add none, and a null line gives null.
    """
    runs = F.regexp_extract_all(line, F.lit(WORD_RUN), 0)
    lead = (line == F.lit("")) | line.rlike(LEADS_WITH_SEPARATOR)
    return F.when(lead, F.concat(F.array(F.lit("")), runs)).otherwise(runs)


def tuple_line(*cols: Column) -> Column:
    """Render values as a printed tuple, ``(a,1)``: no quoting or escaping."""
    return F.concat(F.lit("("), F.concat_ws(",", *[c.cast("string") for c in cols]), F.lit(")"))
