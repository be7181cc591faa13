"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences, deterministically for a given seed."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, n_words: int, seed: int) -> str:
    """Replace `n_words` randomly chosen words with random strings."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_words):
        words[index] = "".join(rng.choices("fghjvwxz", k=9))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, generate_text(5, 40)),
        (5, generate_text(5, 40)),
        (5, generate_text(6, 40)),
        (None, generate_text(7, 30)),
        (None, None),
        (8, generate_text(8, 60_000)),
        (9, "Größe ΟΔΟΣ é 日本語 🙂\x00 <|endoftext|>"),
        (-(2**62), "x" * 20_000),
    ]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
