"""Helpers for building small synthetic text and vector datasets that cover edge cases."""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.llm.words import WORD_PATTERN
from tenura.sources.literals import create_dataframe

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """score predicted size shard slot node key fingerprint root component_id copies row_key target
    weight held_out block ids start host path rule verdict rank query_id query list cell label""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "  leading and trailing  ",
    "ÉCOLE école İstanbul ß ǅ",
    "no\u00a0break\u00a0 and\u3000 wide\u2003\nspace\u0085 end",
    "\x00\x1f \x7f 😀 𐍈 梦中的婚礼",
    "a\u2581b \u2581\u2581 <s> </s> <unk> <0x41> \ufffd",
    "it's <|endoftext|> we'll<|endoftext|>\n\n\n 'd 1234567",
    " " * 41 + "indented" + " " * 17,
    "a" * 3001,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with Zipf-distributed word frequencies."""
    rng = np.random.default_rng(seed)
    syllables = np.array("the of an ing er tion re ble st ou ly en".split())
    word_ids = rng.zipf(1.3, num_words) % 1728
    words = [
        "".join(syllables[[int(digit, 12) for digit in np.base_repr(n, 12)]])
        for n in word_ids
    ]
    return "".join(
        word + rng.choice([" ", ", ", ".\n"], p=[0.85, 0.07, 0.08]) for word in words
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with unusual or very long texts, duplicate rows, and null or duplicate IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 60_000),
                *(generate_text(seed, 80) for seed in range(1, 20)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        rows[0],
        (3, "another text"),
        (None, "no id"),
        (None, None),
        (-(2**62), "one"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit(1), F.lit(2))})


def documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from the rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_dataframe(spark, rows, schema).repartition(3)
    )


def tokenize(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, converting list values to tuples."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in df.collect()
    )
