"""Text cleaning expressions used when raw file values are typed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every raw text value: space and tab.
EDGE_BLANKS = " \t"


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs; inner white space and case are kept."""
    at_edge = [test for blank in EDGE_BLANKS for test in (c.startswith(blank), c.endswith(blank))]
    return F.when(reduce(or_, at_edge), F.trim(c, F.lit(EDGE_BLANKS))).otherwise(c)  # most values have none, and trim is slow


def clean_text(c: Column) -> Column:
    """Trim spaces and tabs; a value that is empty afterwards becomes NULL."""
    return F.nullif(trim_blanks(c), F.lit(""))
