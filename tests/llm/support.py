"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Names that the operators use for temporary columns, plus one that requires quoting.
CLASHING_COLUMNS = "key_id key_hash _found_0 _key_id_0 _salt digest path term position line node count a.b".split()


def documents(spark, rows) -> DataFrame:
    return make_df(spark, SCHEMAS["documents"], rows)


def make_numbered_documents(spark, texts) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def words(seed, n_words: int) -> list[str]:
    """Generate words from random syllables. Different seeds are unlikely to share a word trigram."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def generate_text(seed, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def write_corpus(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
