"""Synthetic texts, pages and vectors for tests, including edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT, _LONG = pa.string(), pa.int64()
_COLUMN_TYPES = {
    "documents": dict(
        doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
    ),
    "labels": dict(doc_id=_LONG, quality=pa.int32(), toxic=pa.int32()),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
    "embeddings": dict(vec_id=_LONG, embedding=pa.list_(pa.float32())),
    "benchmark": dict(item_id=_LONG, text=_TEXT),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size place target weight bucket ticket count start stratum signals kept level fingerprint"
    " component_id rows found score ids decoded host paths payload content original vector notices"
    " n_tokens n_bytes term terms block bundle slot stage rank run n form root length cell shard"
).split()

SYLLABLES = {
    "north": "ka ki ku ta tu sa si hei yö lä".split(),
    "south": "ba bo de do ra ro ña ción el mi".split(),
    "east": "до на ст ов пр ли ко ер ть ша".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words\n",
    "12 + 34 = 46 ... !!!",
    "́́",
    "no break space\x85and\x1cseparators\x00null",
    "İSTANBUL ǅ ẞ é 再測定 \U0001f600\U0001f3fd",
    "it's 'tis we'll I'D ''s 'r",
    "line\nline\n\n \n \nline \nline\r\nline\r\n#*$%&|<>",
    "a b c d e " * 7,
    "x" * 50_000,
]


def generate_text(num_words: int, seed: int, lang: str = "north") -> str:
    """Generate lines of random words from the language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


def make_documents(
    texts: list[str | None], first_id: int = 0, **overrides: object
) -> list[dict]:
    """Build one document row per text, with consecutive IDs."""
    common_fields = {"lang": "north", "source": "web"} | overrides
    return [
        {"doc_id": first_id + i, "text": text} | common_fields
        for i, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[dict]:
    """Mix normal documents with edge-case and very long texts, nulls in each column and duplicates."""
    rows = make_documents([*EDGE_CASE_TEXTS, generate_text(450_000, 0)])
    for i, lang in enumerate(SYLLABLES):
        texts = [generate_text(60, 100 * i + seed + 1, lang) for seed in range(12)]
        rows += make_documents(texts, 100 * (i + 1), lang=lang, source=lang)
    rows += make_documents([generate_text(40, 997)], 997, lang=None, source=None)
    return [
        *rows,
        {"doc_id": None, "text": generate_text(30, 998)},
        rows[-1],
        rows[-2],
        rows[0],
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for the named corpus table, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(_COLUMN_TYPES[name]))
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all corpus tables with `CONFLICTING_COLUMNS` added. Unspecified tables are empty."""
    for name, column_types in _COLUMN_TYPES.items():
        arrow_table = pa.Table.from_pylist(rows.get(name, []), pa.schema(column_types))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.repeat("extra", len(arrow_table))
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
