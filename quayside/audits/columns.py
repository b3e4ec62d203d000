"""Predict which column a value belongs to from its text.

The classifier has two tiers. A value seen in the training data maps to its dominant column, the single
column where it is most frequent. Other values fall back to naive Bayes on character trigrams and suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
    zip_with,
)

from quayside.concurrency import run_concurrently
from quayside.operators.json_records import with_json_fields
from quayside.operators.skew import with_group_aggregates
from quayside.storage.scratch import materialize

FEATURE_BUCKETS = 2**15
SUFFIX_LENGTHS = (3, 4, 5, 6)
NUM_FOLDS = 2

# Dead-letter fields added by the ingestion job rather than read from a feed.
METADATA_FIELDS = ("source", "raw_line")


@dataclass(frozen=True)
class ColumnClassifier:
    """Predicts the column for unseen values. The model size is fixed by ``FEATURE_BUCKETS``."""

    bayes: NaiveBayesModel

    @classmethod
    def fit(cls, value_counts: DataFrame, column_count: int) -> ColumnClassifier:
        """Train on ``value`` and per-column ``counts``. Each row has a total weight of 1, regardless of frequency."""
        examples = value_counts.selectExpr(
            "value",
            "aggregate(counts, 0L, (a, b) -> a + b) AS total",
            "posexplode(counts) AS (label, count)",
        )
        examples = examples.filter("count > 0").selectExpr(
            "value", "label", "count / total AS weight"
        )
        # Add one empty example per column so that columns without values do not shift the label indices.
        priors = value_counts.sparkSession.range(
            column_count, numPartitions=1
        ).selectExpr("''", "int(id)", "1D")
        return cls(
            NaiveBayes(weightCol="weight", smoothing=0.1).fit(
                _with_features(examples.union(priors))
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``column_no`` for each ``value``."""
        predictions = self.bayes.transform(_with_features(df))
        return predictions.select(
            *df.columns, col("prediction").cast("int").alias("column_no")
        )


def suggest_column_mapping(
    target_df: DataFrame, dead_letters: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Suggest a target column for each unknown dead-letter field by plurality vote over its distinct values."""
    value_counts = materialize(count_values_by_column(target_df, columns))
    unmapped = (
        with_json_fields(dead_letters, "table_row")
        .selectExpr("inline(arrays_zip(names, vals))")
        .selectExpr("lower(names) AS field", "vals AS value")
        .filter((col("value") != "") & ~col("field").isin(*METADATA_FIELDS, *columns))
        .distinct()
    )
    assignments = materialize(
        unmapped.join(value_counts, "value", "left").select(
            "field", "value", _dominant_column_index(col("counts"))
        )
    )
    model = ColumnClassifier.fit(value_counts, len(columns))
    predictions = model.predict(
        assignments.filter("column_no IS NULL").drop("column_no")
    )
    votes = _vote_by_group(
        assignments.filter("column_no IS NOT NULL").unionByName(predictions),
        ["field"],
        columns,
    )
    return votes.selectExpr("field", "value_count", "winner AS suggested", "support")


def find_misplaced_columns(target_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each source and column, predict which column its values belong to using only the other sources.

    Dominant columns are computed from the overall counts minus the source's own. The naive Bayes models
    are cross-fitted: each source is assigned to one fold and scored by a model trained on the other folds.
    """
    value_counts = materialize(count_values_by_column(target_df, columns, "source"))
    overall_counts = array(
        *[F.sum(col("counts")[i]) for i in range(len(columns))]
    ).alias("overall")
    other_source_counts = zip_with(
        "overall", "counts", lambda total, source_count: total - source_count
    )
    assignments = materialize(
        with_group_aggregates(
            value_counts, ["value"], overall_counts, spread_by="source"
        )
        .filter("source IS NOT NULL")
        .withColumn("elsewhere", other_source_counts)
        .select("source", "value", "counts", _dominant_column_index(col("elsewhere")))
    )
    source_fold = pmod(xxhash64("source"), lit(NUM_FOLDS))

    def predict_fold(fold: int) -> DataFrame:
        model = ColumnClassifier.fit(
            value_counts.filter(source_fold != fold), len(columns)
        )
        return model.predict(
            assignments.filter(isnull("column_no") & (source_fold == fold)).drop(
                "column_no"
            )
        )

    predictions = run_concurrently(
        target_df.sparkSession,
        [partial(predict_fold, fold) for fold in range(NUM_FOLDS)],
    )
    observed_columns = F.filter(lit(list(columns)), lambda _, i: col("counts")[i] > 0)
    classified = reduce(
        DataFrame.unionByName, predictions, assignments.filter("column_no IS NOT NULL")
    )
    votes = _vote_by_group(
        classified.withColumn("column_name", explode(observed_columns)),
        ["source", "column_name"],
        columns,
    )
    return votes.selectExpr(
        "source",
        "column_name",
        "value_count",
        "winner AS predicted",
        "winner != column_name AS misplaced",
    )


def count_values_by_column(
    df: DataFrame, columns: Sequence[str], *keys: str
) -> DataFrame:
    """Return per-column ``counts`` for each non-empty ``value``, also grouping by any given ``keys``."""
    counts = array(
        *[count_if(col("position") == i) for i in range(len(columns))]
    ).alias("counts")
    unpivoted = df.select(*keys, posexplode(array(*columns)).alias("position", "value"))
    return unpivoted.filter("value != ''").groupBy("value", *keys).agg(counts)


def _dominant_column_index(counts: Column) -> Column:
    max_count = array_max(counts)
    has_unique_max = (max_count > 0) & (
        size(array_remove(counts, max_count)) == size(counts) - 1
    )
    return when(
        has_unique_max, array_position(counts, max_count).cast("int") - 1
    ).alias("column_no")


def _with_features(df: DataFrame) -> DataFrame:
    trigrams = "regexp_extract_all('^^' || value || '$$', '(?s)(?=(...)).', 1)"
    suffixes = ", ".join(f"right(value, {length}) || '$'" for length in SUFFIX_LENGTHS)
    hashing_tf = HashingTF(
        inputCol="pieces", outputCol="features", numFeatures=FEATURE_BUCKETS
    )
    return hashing_tf.transform(
        df.withColumn("pieces", expr(f"array_union({trigrams}, array({suffixes}))"))
    )


def _vote_by_group(df: DataFrame, keys: list[str], columns: Sequence[str]) -> DataFrame:
    """Return each group's ``value_count``, top column (``winner``, first on ties) and vote share (``support``)."""
    votes = array(*[count_if(col("column_no") == i) for i in range(len(columns))])
    return df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        element_at(
            lit(list(columns)), array_position(votes, array_max(votes)).cast("int")
        ).alias("winner"),
        (array_max(votes) / count("*")).alias("support"),
    )
