"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gelsieve.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  WORDS\n",
    "12 345 !!!",
    "ÉCOLE İstanbul K é 漢字 \U0001f600\x00end\x1fx  　y",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words from random syllables."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu the and ing er on at".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (``doc_id``, ``text``) pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("other") for name in (*names, "odd.`name")})


def reference_token_ids(file_name: str, texts, eos_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
