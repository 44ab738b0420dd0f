"""Delimited-line source: raw text lines to arrays of fields.

The listing feed and price requests arrive as raw comma-separated lines
stored in a string column.  ``scan_delimited`` splits every line into its
fields in one projection; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.functions.text import split_plain, split_quoted


def scan_delimited(lines: DataFrame, line_col: str = "line", quoted: bool = True,
                   keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split ``line_col`` into ``fields`` (array<string>) and ``n_fields`` (int).

    ``quoted=True`` honours double quotes (a quoted comma stays inside its
    field, enclosing quotes are removed and doubled quotes undoubled);
    ``quoted=False`` splits at every comma.  Columns in ``keep`` are carried.
    """
    splitter = split_quoted if quoted else split_plain
    fields = splitter(F.col(line_col))
    # The split is produced by a one-row generator: Catalyst never copies a
    # generated column's expression into later projections or into filters
    # pushed below it, so the regular expression runs once per line however
    # many checks read the fields.
    once = F.inline(F.array(F.struct(fields.alias("fields"))))
    return (lines
            .select(*keep, once)
            .select(*keep, F.size("fields").cast("int").alias("n_fields"), "fields"))
