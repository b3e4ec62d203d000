"""Dead-letter table reports: failure summaries and the new columns that would recover the most records."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    substr,
)

from quayside.audits.claims import with_letter_source
from quayside.storage.scratch import materialize

UNKNOWN_PREFIX = "unknown_field:"
MAX_LOCAL_BYTES = 64 * 2**20
PLAN_SCHEMA = "round_no int, column_name string, freed bigint, freed_total bigint, remaining bigint"

# Approximate memory overhead per column name, excluding its text.
_BYTES_PER_NAME = 128


def summarize_failures(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters, distinct rows and source files per failure code and offending field."""
    fields = "array_distinct(split(get(split(failure_reason, ':', 2), 1), ','))"
    failures = with_letter_source(dead_letters).selectExpr(
        "substring_index(failure_reason, ':', 1) AS code",
        f"explode_outer({fields}) AS field",
        "source",
        "sha2(table_row, 256) AS digest",
    )
    # Each serialized row has only one source, so distinct counts are additive across sources.
    by_source = failures.groupBy("code", "field", "source").agg(
        count("*").alias("letters"), count_distinct("digest").alias("distinct_rows")
    )
    return by_source.groupBy("code", "field").agg(
        F.sum("letters").alias("letters"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("source").alias("sources"),
        expr(
            "min_by(source, IF(source IS NULL, NULL, struct(-letters, source))) AS top_source"
        ),
    )


def plan_schema_widening(
    dead_letters: DataFrame, max_local_bytes: int = MAX_LOCAL_BYTES
) -> DataFrame:
    """Greedily order the unknown columns so that each addition recovers as many dead letters as possible.

    Dead letters are first grouped by their set of missing columns, giving roughly one group per invalid
    header. Each selection depends on all previous ones, so ranking moves to the driver once the sets
    are estimated to fit in ``max_local_bytes``. Until then, each selection runs as a Spark job.
    """
    names = sort_array(
        array_distinct(
            split(substr("failure_reason", lit(len(UNKNOWN_PREFIX) + 1)), ",")
        )
    )
    failures = dead_letters.filter(col("failure_reason").startswith(UNKNOWN_PREFIX))
    missing_sets = materialize(
        failures.groupBy(names.alias("names")).agg(count("*").alias("letters"))
    )

    selections = []
    while _estimate_memory_bytes(missing_sets) > max_local_bytes:
        selections.append(_select_best_column(missing_sets))
        remaining_names = array_remove("names", selections[-1][0]).alias("names")
        missing_sets = materialize(
            missing_sets.groupBy(remaining_names)
            .agg(F.sum("letters").alias("letters"))
            .filter("size(names) > 0")
        )
    selections.extend(_rank_columns(missing_sets.collect()))

    total = sum(recovered for _, recovered in selections)
    recovered_total = 0
    plan = []
    for round_no, (name, recovered) in enumerate(selections, start=1):
        recovered_total += recovered
        plan.append(
            (round_no, name, recovered, recovered_total, total - recovered_total)
        )
    return dead_letters.sparkSession.createDataFrame(plan, PLAN_SCHEMA)


def _estimate_memory_bytes(missing_sets: DataFrame) -> int:
    row_bytes = (
        octet_length(array_join("names", "")).cast("long")
        + size("names") * _BYTES_PER_NAME
    )
    return missing_sets.select(F.sum(row_bytes)).first()[0] or 0


def _select_best_column(missing_sets: DataFrame) -> tuple[str, int]:
    """Select the column that recovers the most dead letters, breaking ties by how many need it, then by name."""
    best = (
        missing_sets.selectExpr(
            "explode(names) AS name",
            "letters",
            "IF(size(names) = 1, letters, 0) AS freed",
        )
        .groupBy("name")
        .agg(F.sum("freed").alias("freed"), F.sum("letters").alias("needed_by"))
        .orderBy(desc("freed"), desc("needed_by"), "name")
        .first()
    )
    return best.name, best.freed


def _rank_columns(
    missing_sets: Iterable[tuple[list[str], int]],
) -> Iterator[tuple[str, int]]:
    """Rank the remaining columns on the driver, using the same criteria as ``_select_best_column``."""
    pending = defaultdict(list)
    needed_by = Counter()
    recovered = Counter()
    for names, record_count in missing_sets:
        missing = set(names)
        for name in names:
            pending[name].append((missing, record_count))
            needed_by[name] += record_count
        if len(names) == 1:
            recovered[names[0]] += record_count

    # A column's recovered count only increases, so its latest heap entry is popped before any stale ones.
    heap = sorted((-recovered[name], -needed_by[name], name) for name in pending)
    while heap:
        name = heapq.heappop(heap)[-1]
        if name not in pending:
            continue
        yield name, recovered[name]
        for missing, record_count in pending.pop(name):
            missing.remove(name)
            if len(missing) == 1:
                (remaining_name,) = missing
                recovered[remaining_name] += record_count
                heapq.heappush(
                    heap,
                    (
                        -recovered[remaining_name],
                        -needed_by[remaining_name],
                        remaining_name,
                    ),
                )
