"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LONG_TEXT = " ".join(f"w{n * n % 50_021}" for n in range(150_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Grüße aus 東京 🙂 und\x00mehr\nzweite  Zeile"),
    (6, "a row that is delivered twice"),
    (6, "a row that is delivered twice"),
    (7, "two texts\nunder one id"),
    (7, "the other text\nof that id"),
    (None, "a row that has no id"),
    (None, "one"),
    (-8, LONG_TEXT),
]

CONFLICTING_COLUMN_NAMES = (
    "key row nth kept score bits bucket shard mark lines ids pool text_tag group_size n_tokens "
    "point weight host path rule verdict is_bad"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    docs_df = table(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(
        docs_df.selectExpr("*", "string(NULL) AS lang", "'web' AS source")
    )


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def generate_words(seed: int, n_words: int, n_distinct: int = 2000) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(n_distinct ** rng.random()) for _ in range(n_words))
    return [
        "".join("bdfgkmprst"[int(digit)] + "u" for digit in str(word_id))
        for word_id in word_ids
    ]


def reference_connected_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    labels, edges = {vertex: vertex for vertex in vertices}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
