"""Plans that run the operators on a dataset directory containing ``documents``, ``labels`` and ``benchmark``."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, sha2, size, to_json

from quayside.llm import bpe
from quayside.llm.decontamination import build_contamination_report
from quayside.llm.documents import texts
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.jaccard_join import find_near_duplicates
from quayside.llm.language_model import score_documents
from quayside.llm.licenses import scan_licenses
from quayside.llm.quality import QualityModel
from quayside.llm.sharding import Ring, assign_shards
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer_files import resolve_tokenizer_path
from quayside.llm.toxicity import ToxicityModel
from quayside.plans.dataset import read, read_repartitioned

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.3
SHARDS = 24


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination: each document with the benchmark items it quotes."""
    return build_contamination_report(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven corpus folds."""
    return score_documents(
        read_documents(spark, data_dir), learn_from=_assign_fold(7) != 2
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with identical text after whitespace normalisation."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = QualityModel.fit(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
        "top_attention",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.9
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    manifest = texts(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(manifest, Ring(SHARDS)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity and whether it is rejected."""
    return fit_toxicity_model(spark, data_dir).assess(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        read(spark, data_dir, "documents"), read_labels(spark, data_dir, "toxic")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def get_reference_sql(plan_name: str) -> str:
    """Return the DuckDB query over the dataset's tables that produces the same rows as the named plan."""
    return (resources.files(__package__) / "sql" / f"{plan_name}.sql").read_text(
        encoding="utf-8"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
