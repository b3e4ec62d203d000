"""Reprocess dead-letter records after repairing their column names."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, transform, when
from pyspark.sql.types import StructType

from quayside.operators.json_records import drop_json_fields, parse_payloads
from quayside.operators.routing import route_records
from quayside.sinks.tables import ParquetTable, Table
from quayside.storage.scratch import find_completed_write, read_folder, write_attempt


@dataclass(frozen=True)
class ColumnRepair:
    """The fields to drop and rename. Names are matched case-insensitively."""

    drop: Collection[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)

    def apply(self, records: DataFrame) -> DataFrame:
        """Lowercase the records' field names, then apply the drops and renames."""
        lowercased_df = records.withColumn(
            "names", expr("transform(names, name -> lower(name))")
        )
        pruned_df = drop_json_fields(
            lowercased_df, [name.lower() for name in self.drop]
        )
        return pruned_df.withColumn("names", transform("names", self._new_name))

    def _new_name(self, name: Column) -> Column:
        return coalesce(
            *[when(name == old.lower(), new) for old, new in self.rename.items()], name
        )


def with_recovered_row(
    dead_letters_df: DataFrame, repair: ColumnRepair, target_schema: StructType
) -> DataFrame:
    """Add ``row``: the repaired dead letter as a target row, or null if it still fails validation."""
    envelopes = dead_letters_df.selectExpr(
        "struct(*) AS letter", "table_row AS payload", "string(NULL) AS source"
    )
    return route_records(repair.apply(parse_payloads(envelopes)), target_schema).select(
        "letter.*", "row"
    )


def redrive(dead_letters: ParquetTable, target: Table, repair: ColumnRepair) -> None:
    """Move dead letters that now pass validation to the target, leaving the rest in the dead-letter table.

    Validation results are checkpointed before either table changes. A rerun after an interruption resumes
    from them, so nothing is loaded twice; dead letters that arrived since are left for the next redrive.
    """
    rewrite = dead_letters.rewrite()
    dead_letters_df = rewrite.stored.select(
        "*", col("_metadata.file_path").alias("file")
    )
    results_df = with_recovered_row(dead_letters_df, repair, target.schema)

    staging_dir = rewrite.slot("redrive")
    previous_attempt = find_completed_write(staging_dir)
    results_dir = previous_attempt or write_attempt(results_df.write, staging_dir)
    results_df = read_folder(results_dir, results_df.schema)
    target.append(
        results_df.filter("row IS NOT NULL").select("row.*"),
        f"redrive-{results_dir.name}",
    )

    remaining_df = results_df.filter("row IS NULL").drop("row")
    if previous_attempt:
        remaining_df = remaining_df.unionByName(
            dead_letters_df.join(
                results_df.select("file").distinct(), "file", "left_anti"
            )
        )
    rewrite.commit(remaining_df, changed=results_df.filter("row IS NOT NULL"))
