"""Small synthetic corpora for tests."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORDS = [
    "".join(parts)
    for parts in product(
        ("ba", "de", "ki", "lo", "mu", "né", "ra", "so", "tü", "vi"), repeat=3
    )
]

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "identity",
        "leader",
        "salt",
        "lane",
        "row",
        "score",
        "severity",
        "toxic",
        "ids",
        "n_tokens",
        "label",
    ),
    *(
        "kept",
        "position",
        "content",
        "item_id",
        "license",
        "n_rows",
        "a.b",
        "odd `name`",
    ),
)


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, unusual characters, duplicate rows, and duplicate and null IDs."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 30)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, " One\x0btwo\x0c"),
        (6, "ÉCOLE école 世界 \x00 \x1c \U0001f600\U0001f600 é <|endoftext|> <s> ▁x"),
        (7, generate_text(rng, 25_000)),
        (8, "x" * 70_001),
        (9, duplicate_text),
        (9, duplicate_text),
        (9, generate_text(rng, 30)),
        (-10, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(rng, 12)),
        (None, None),
        (2**62, "one"),
    ]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows plus ``CONFLICTING_COLUMNS``, alternately null and non-null."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    base_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = [
        lit(value).cast("string").alias(name)
        for name, value in zip(CONFLICTING_COLUMNS, _extra_values())
    ]
    return base_df.repartition(partitions).select("*", *extra_columns)


def with_extra_columns(rows) -> list[tuple]:
    return [(*row, *_extra_values()) for row in rows]


def labels(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def _extra_values() -> list[str | None]:
    return [name if i % 2 else None for i, name in enumerate(CONFLICTING_COLUMNS)]
