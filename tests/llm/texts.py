"""Test data and helpers for the corpus operators. All texts, including the malformed ones, are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """row bytes id_key text_key start stop anchor content owner kept fingerprint component key member size line
    lines place found trains words token stream rank position selected encoded measures payload a.b `""".split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, random_text(1, 60)),
    (5, random_text(1, 60)),
    (5, random_text(2, 60)),
    (None, random_text(2, 60)),
    (None, random_text(3, 60)),
    (0, random_text(3, 60).replace(" ", " \t")),
    (-7, "Éclair ÀB no break İstanbul 世界 😀 \x00 \x1f\n\n#1 <b>\r\n#1 <b>\r\nEND "),
    (2**62, random_text(4, 14_000)),
    (9, "la " * 500),
    (10, "x" * 3000),
    (11, "12345 !!! 678"),
]


def documents(spark, rows, columns=("doc_id", "text")):
    """Create a DataFrame with three partitions and extra columns that test for name collisions."""
    schema = pa.schema(
        {name: pa.int64() if name.endswith("_id") else pa.string() for name in columns}
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def stored_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
