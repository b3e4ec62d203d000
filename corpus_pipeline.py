"""Corpus preprocessing: toxicity filtering, exact and fuzzy deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last only filter rows and preserve the
input schema. Null text is treated as empty and has no tokens. Deduplication keeps the row with the
lowest id, with null ids ordered last. Empty input produces empty output.

Stages that pass text to Python workers lower the session's Arrow batch size to reduce memory usage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from quayside.llm import bpe, plans
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.tokenizer_files import resolve_tokenizer_path
from quayside.llm.words import limit_arrow_batches
from quayside.plans.dataset import read
from quayside.storage.scratch import ScratchSpace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the dataset's labelled documents."""
    limit_arrow_batches(spark)
    return plans.fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from an item in the dataset's benchmark."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids``, and the SHA-256 hash of the decoded text."""
    limit_arrow_batches(spark)
    return bpe.round_trip(docs, resolve_tokenizer_path(plans.BYTE_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    *filter_stages, (_, tokenize_stage) = STAGES
    docs = plans.read_documents(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        previous_outputs = []
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(tokenize_stage(spark, docs, sf_dir))
