"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  spaces   before,\n\n between and after  ",
    "İstanbul ÄÖÜ ß ﬁn no\u00a0break\u2003em\u0085next\x1cfile",
    "漢字とかな 😀👩\u200d👩\u200d👧 e\u0301 \ufeffmark \x00nul ▁low▁",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    key row id size count rank label score strength weight stratum target copies col fingerprint
    key_high partition vector position piece_ids decoded secrets personal_data strict loose
    candidate toxicity terms pre_token n_tokens tally a.b
""".split()


def make_docs(spark: SparkSession, rows: Iterable[str | tuple | None]) -> DataFrame:
    """Build a documents DataFrame from texts (IDs by position) or `(id, text[, source])` tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, source = (
            (*row, "web")[:3] if isinstance(row, tuple) else (index, row, "web")
        )
        n_chars = None if text is None else len(text)
        records.append(
            dict(zip(DOCUMENTS.names, (doc_id, text, "en", source, n_chars)))
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def make_labels(
    spark: SparkSession, label_col: str, labels: Iterable[tuple]
) -> DataFrame:
    """Build a labels DataFrame from `(doc_id, label)` pairs."""
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    records = [dict(zip(schema.names, pair)) for pair in labels]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of `INTERNAL_COLUMN_NAMES` to test for name collisions."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def write_input_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout that the queries expect."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "mo",
        "li",
        "sun",
        "dor",
        "ve",
        "ka",
        "pi",
        "nel",
        "os",
        "ur",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
