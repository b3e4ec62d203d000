"""An optimization barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame


def computed_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns``, so that downstream filters reuse their computed values.

    Spark pushes a filter below a projection by inlining each column's expression, which would
    parse the same JSON once per reference. Filters on generator output are not pushed down, so the
    columns pass through a single-row generator. Filters on other columns still reach the scan.
    """
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )
