"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Edge cases for tokenization and counting: blank texts, whitespace variants, and 2- to 4-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\r\n",
    "x",
    "\ta  b\x0bc\x0cd\re \n",
    "a b   c　 d\u0085 e   f\x1c \x1f g",
    "\x00 \x00\x00 a\x00",
    "İstanbul ΟΔΟΣ ǅ ẞ é ́ ﬁ",
    "😀 😀😀 日本語のテキスト。 𝔘𝔫𝔦",
    "It's they'RE 'll 12345 3.14 !!! ...",
    "a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|>\n <|endoftext|>",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, with about 40 words per line."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu wé".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if i % 40 == 39 else ". " if i % 10 == 9 else " " for i in range(n_words)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def read_sample_texts(data_dir) -> list[str | None]:
    return (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
