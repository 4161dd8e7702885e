"""Small synthetic text corpora for tests."""

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.vocabulary import DEFAULT_TOKENIZER_FILE
from tests.support import table

COMMON_WORDS = "the of and to a in is that it for was on with be by".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row group size count rank words text_key node label part _block _seed _lookup_key odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tthree",
    "ÉCOLE école İstanbul ΟΔΟΣ K 東京 😀😀",
    "no break   wide　 \u0085 next\x1c \x00 zero",
    "it's <|endoftext|>  <|endoftext|>x don't 12345 ,.;\n\n\nEnd  ",
    "x" * 30_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text that mimics the stop words and character mix of natural language."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(COMMON_WORDS, weights)[0]
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choices([word, word.title(), f"{word},", f"{word}."], [12, 1, 1, 1])[
            0
        ]

    return " ".join(generate_word() for _ in range(n_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows with extra columns to expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return table(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def library_ids(text: str | None, name: str = DEFAULT_TOKENIZER_FILE) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
