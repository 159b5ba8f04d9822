"""Test texts and tables. All data is synthetic, including the deliberately corrupted text."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_DDL = "doc_id long, text string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "node group component kept score words key lines dropped size position draw shard phase count"
    " row vector_id payload refers_to place original held_out template tile links"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], clash: bool = True
) -> DataFrame:
    """Build a DataFrame with nulls for missing fields, adding colliding columns if ``clash``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(3)
    extra_cols = [
        name for name in COLLIDING_COLUMNS if clash and name not in arrow_schema.names
    ]
    return df.withColumns({name: lit("clash") for name in extra_cols})


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed: object, n_words: int = 120) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        f"{' '.join(tokens[n : n + 10]).capitalize()}." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def make_junk_text(seed: int) -> str:
    tokens = words(seed, 40 + seed % 90)
    variants = (
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        tokens[:1] * 60,
    )
    return " ".join(variants[seed % 3])


def replace_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace randomly chosen words and return the text as a single line."""
    tokens = text.split()
    for index in random.Random(str(seed)).sample(range(len(tokens)), n_replacements):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def reference_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    labels = {n: n for n in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
