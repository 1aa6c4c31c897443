"""Wide records are deduplicated in packed form. The malformed strings are synthetic."""

import re
from itertools import product

from tenura.operators.cleaning import WIDE, deduplicate_records
from tenura.sources.literals import create_dataframe
from tests.support import executed_plan

TEXTS = [
    None,
    b"",
    b"a",
    b"a ",
    b"\x1e",
    b"\x1f",
    b"a\x1f",
    b"\x1fa",
    b"\xff",
    b"\xfe",
    "é".encode(),
]


def test_deduplication_packs_wide_records_losslessly_for_shuffle(spark):
    records = list(product(TEXTS, TEXTS, [None, 1.5]))
    rows = [(line_no, *record) for line_no, record in enumerate(records * 2)]
    df = create_dataframe(
        spark, rows, "line long, a binary, b binary, amount double"
    ).selectExpr(
        "line",
        *(f"string(amount) AS text_{n}" for n in range(WIDE)),
        "amount",
        "string(a) a",
        "string(b) b",
    )
    deduplicated_df = deduplicate_records(df, df.columns[1:], "line")
    assert deduplicated_df.columns == [*df.columns[1:], "line", "copies"]
    result_df = deduplicated_df.selectExpr(
        "line", "binary(a)", "binary(b)", "amount", "copies"
    ).orderBy("line")
    assert result_df.collect() == [(*row, 2) for row in rows[: len(records)]]
    [shuffle_keys] = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", executed_plan(deduplicated_df)
    )
    assert shuffle_keys.count("#") == 3
