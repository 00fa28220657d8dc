"""Display formatting for report tables.

Reports stay numeric until the last step; these helpers turn finished
numbers into text. A NULL input gives the placeholder, never the string
'null'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popstats.functions.measures import ColumnOrName, _col


def thousands(value: ColumnOrName, placeholder: str | None = "na") -> Column:
    """A whole number with comma thousands separators, e.g. '1,234,567'."""
    text = F.format_number(_col(value).cast("decimal(38,0)"), 0)
    return F.coalesce(text, F.lit(placeholder)) if placeholder is not None else text


def percent_text(value: ColumnOrName, scale: int = 2, placeholder: str | None = "na") -> Column:
    """A percentage already rounded to ``scale`` decimals, e.g. '12.35%' or '-0.50%'.

    ``value`` should be a decimal rounded half up; ``format_number`` then only
    inserts separators.
    """
    text = F.concat(F.format_number(_col(value), scale), F.lit("%"))
    return F.coalesce(text, F.lit(placeholder)) if placeholder is not None else text
