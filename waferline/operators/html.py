"""Report rows rendered as escaped HTML table rows, one table per report key.

Each table is emitted as rows of fragments rather than one string per key, so a large key
(an area holding a third of the rows) is never gathered into one task: one header fragment
per key and one body fragment per report row, each with the key and its sort columns. Joining
the fragments of one key in sort order gives the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import html_escape

TABLE_OPEN = "<table>"
TABLE_CLOSE = "</table>"


def _cells(tag: str, values) -> F.Column:
    parts = []
    for v in values:
        parts += [F.lit(f"<{tag}>"), F.coalesce(v, F.lit("")), F.lit(f"</{tag}>")]
    return F.concat(F.lit("<tr>"), *parts, F.lit("</tr>"))


def html_table_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fragments ``(keys..., part, html)`` of one table per key: ``part`` 0 opens the table
    with its header row, 1 is one body row per report row, 2 closes the table.

    Every value is HTML-escaped; nulls render as empty cells. Body fragments keep the report
    columns (``sort_<column>``), so callers order them with the report's own sort keys;
    joining a key's fragments by part and that order gives its table.
    """
    header = F.concat(F.lit(TABLE_OPEN), _cells("th", [F.lit(html_escape_text(c)) for c in columns]))
    keyed = df.select(*keys).distinct()
    heads = keyed.select(*keys, F.lit(0).alias("part"), header.alias("html")).unionByName(
        keyed.select(*keys, F.lit(2).alias("part"), F.lit(TABLE_CLOSE).alias("html"))
    )
    body = df.select(
        *keys, F.lit(1).alias("part"),
        _cells("td", [html_escape(F.col(c).cast("string")) for c in columns]).alias("html"),
        *[F.col(c).alias(f"sort_{c}") for c in columns],
    )
    return heads.unionByName(body, allowMissingColumns=True)


def html_escape_text(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace('"', "&quot;").replace("'", "&#x27;"))
