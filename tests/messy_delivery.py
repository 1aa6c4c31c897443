"""Generate a small, fully synthetic delivery with data quality issues and edge cases.

The data is skewed: one customer has a third of the export rows and closes enough accounts
in one day to count as a closure campaign.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenura.plans.features import MODEL_CATEGORIES, MODEL_NUMBERS
from tests.support import write_delivery, write_text_dataset

CUSTOMERS = [str(number) for number in range(1, 1801)]
HOT_CUSTOMER, CAMPAIGN_DAY = "77", "20250615"
MIDNIGHT = datetime(2026, 2, 10, tzinfo=UTC)

PADDING = [" ", "\t", "\r\n", chr(0xA0), chr(0x3000), chr(0x85)]
MISSING = [None, "", "NULL", " NULL\t", "  "]
EDGE_DATES = (
    "20241231 20250101 20250630 20250701 20251231 20260101 20260219 20260220 19000101 18991231 "
    "21001231 21010101 20240229 20230229 20251340 00000101 11900101 20240105.0 2024-01-05 -19000000"
).split()
EDGE_NUMBERS = "0 -0 .5 5. +720 1.5E3 1000 3000 5000 10000 100000 1e999 950d NaN inf 1,5 0x10".split()
CODES = {
    "nationality": ["TN", "TN", "NA", "tn"],
    "residence": ["TN", "FR"],
    "marital_status": ["M", "C", "D", "S", "V", "m"],
    "nature_client": ["PPH", "PPH", "PM", "PRO", "ASSO"],
    "partyclass": ["Retail", "Elite", "Unknown", "UNKNOWN", "All", "d'Or \\ ${x}"],
    "industry": ["10", "9", "<NA>"],
    "lob": ["1", "2", "NOT_APPLICABLE"],
    "score_kyc": ["LR", "MR", "H1", "H2", "H3", "h2"],
    "completed_file": ["YES", "yes", None],
    "branch": ["13", "13.0", "109", "7", "8.0", ".0", "UNKNOWN"],
    "account_status": ["Active", "Closed", "Closed", "ACTIVE"],
    "account_category": ["1001", "1002", "9999"],
    "account_type_desc": [
        "Compte Courant",
        "Dépôt",
        "épargne",
        'say "a;b"\\\nc',
        "Compte",
    ],
    "accountnature": ["courant", "Placement", "Terme"],
    "currency": ["TND", "EUR", "eur"],
    "closure_reason": ["DORM", "11", None],
    "product_group": ["CUR.ACCT", "CURXACCT", "not_applicable"],
    "product_line": ["LENDING", "DEPOSITS", "ACCOUNTS", "SAFE.DEPOSIT.BOX", "lending"],
    "product": ["MICROCRD", "Savings", "A", "a"],
    "product_status": ["LIVE", "CLOSE"],
}
REFERENCE_TABLE_ENTRIES = {
    "ref_branch": [
        ("13", "North"),
        (" 13", "South"),
        ("13.0", "East"),
        ("7", None),
        ("109\t", " W "),
    ],
    "ref_category": [("1001", "Current"), (None, "Nothing"), ("1002", "NULL")],
    "ref_currency": [("TND", "Dinar"), ("EUR", None), ("EUR", "Euro")],
    "ref_industry": [("10", "Trade")],
    "ref_lob": [("1", "Persons"), ("", "Blank")],
    "ref_closure_reason": [
        ("A*B*DORM ", "Dormant"),
        ("11", "Request"),
        ("X*", "Nothing"),
    ],
}


class _DirtyDataGenerator(random.Random):
    def smudged(self, value: str | None) -> str | None:
        sample = self.random()
        if value is None or sample < 0.04:
            return self.choice(MISSING)
        return (
            f"{self.choice(PADDING)}{value}{self.choice(PADDING)}"
            if sample < 0.08
            else value
        )

    def day(self, start_year: int, end_year: int) -> str:
        if self.random() < 0.15:
            return self.choice(EDGE_DATES)
        offset_days = self.randrange(365 * (end_year - start_year + 1))
        return f"{date(start_year, 1, 1) + timedelta(offset_days):%Y%m%d}"

    def product_day(self) -> str:
        date_str = self.day(2015, 2030)
        return self.choice([date_str, "1" + date_str[2:], "é" + date_str[2:]])

    def number(self, scale: int) -> str:
        if self.random() < 0.25:
            return self.choice(EDGE_NUMBERS)
        return str(self.randrange(-scale, 8 * scale) / 4)

    def customer_id(self) -> str | None:
        valid_id = self.choice(
            [HOT_CUSTOMER, self.choice(CUSTOMERS), self.choice(CUSTOMERS)]
        )
        return self.smudged(
            self.choice([valid_id] * 8 + [f"{valid_id}.0", f"9{valid_id}999", ".0"])
        )


def _generate_export(rng: _DirtyDataGenerator) -> list[dict]:
    def make_row(customer_no: str, account_no: str | None) -> dict:
        return {
            **{name: rng.choice(values) for name, values in CODES.items()},
            "customer_no": customer_no + rng.choice([""] * 30 + [".0"]),
            "account_no": account_no,
            "date_of_birth": rng.day(1920, 2012),
            "cust_opening_date": rng.day(1995, 2025),
            "last_review_date": rng.day(2021, 2025),
            "next__review_date": rng.day(2024, 2027),
            "acct_opening_date": rng.day(2015, 2025),
            "acct_close_date": rng.choice(
                [None] * 6 + [rng.day(2020, 2026)] * 3 + [CAMPAIGN_DAY]
            ),
            "startdate": rng.product_day(),
            "maturitydate": rng.product_day(),
            "salary": rng.choice([None, rng.number(3000)]),
            "acct_balance": rng.choice([None, rng.number(60_000)]),
            "amount": rng.number(100),
            "fixedrate": rng.number(4),
        }

    rows = [
        make_row(HOT_CUSTOMER, f"H{n}") | {"acct_close_date": CAMPAIGN_DAY}
        for n in range(3200)
    ]
    for customer_no in CUSTOMERS:
        accounts = [
            None,
            f"{customer_no}1",
            f"{customer_no}2",
            f"{rng.choice(CUSTOMERS)}1",
        ]
        rows += [
            make_row(customer_no, rng.choice(accounts))
            for _ in range(rng.randint(1, 5))
        ]
    rows = [
        {name: rng.smudged(value) for name, value in row.items()}
        for row in rows + rows[-900:]
    ]
    rows += rng.sample(rows, 400)
    line_numbers = rng.sample(range(10**10, 10**10 + 3 * len(rows)), len(rows))
    return [{**row, "line_no": line_no} for row, line_no in zip(rows, line_numbers)]


def _generate_scores(rng: _DirtyDataGenerator) -> list[dict]:
    edge_cases = [
        0.0,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
        1.0,
        None,
        math.nan,
        math.inf,
        -0.1,
        1.1,
    ]
    rows = [
        {
            "score_id": score_id,
            "customer_no": rng.customer_id(),
            "model_name": rng.smudged(
                rng.choice(["boosted_trees"] * 3 + ["forest", "Forest"])
            ),
            "scored_at": MIDNIGHT
            + timedelta(hours=rng.randrange(-3, 3), microseconds=-score_id % 2),
            "churn_probability": rng.choice([rng.random(), rng.choice(edge_cases)]),
            "flagged": rng.choice([0, 0, 1, 1, None, 2]),
        }
        for score_id in range(6000)
    ]
    return rows + rng.sample(rows, 200)


def _generate_requests(rng: _DirtyDataGenerator) -> list[dict]:
    def make_body() -> str | None:
        numeric_values = [rng.random() * 60, 3, None, -1e30] * 8 + ["4", [2], True, {}]
        payload = {name.upper(): rng.choice(numeric_values) for name in MODEL_NUMBERS}
        payload |= {
            name.upper(): rng.choice([True, "LR", None, 5, {"a": []}])
            for name in MODEL_CATEGORIES
        }
        if rng.random() < 0.2:
            payload["nested"] = {
                key: payload.pop(key) for key in rng.sample(sorted(payload), 2)
            }
        text = json.dumps(payload, indent=rng.choice([None, 2]))
        return rng.choice(
            [text] * 25 + [None, "", "{}", "7", f"[{text}]", text[:-1], text + "}"]
        )

    rows = [
        {"request_id": n, "sent_at": MIDNIGHT, "body": make_body()} for n in range(400)
    ]
    return rows + rng.sample(rows, 30)


def _generate_customer_feed(rng: _DirtyDataGenerator) -> list[dict]:
    return [
        {
            "customer_number": rng.customer_id(),
            "customer_age": rng.smudged(
                rng.choice(["0", "-3", "25", "25.1", "65", "66", "x"])
            ),
            "relationship_duration": rng.smudged(
                rng.choice(["-1", "1", "3", "5.125", "10", "11"])
            ),
            "income": rng.number(40_000),
            "estimated_salary": rng.smudged(
                rng.choice(["900", "900", rng.number(2000)])
            ),
            "segment": rng.smudged("Retail"),
            "kyc_level": rng.smudged("LR"),
        }
        for _ in range(600)
    ]


def _generate_existing_customers(rng: _DirtyDataGenerator) -> list[dict]:
    string_columns = [
        "age_group",
        "tenure_group",
        "salary_band",
        "customer_segment",
        "kyc_status",
    ]
    return [
        {
            "customer_key": 3 * i - 5,
            "customer_id": customer_id,
            "age": rng.choice([None, 40.0]),
            "tenure": rng.choice([None, 4, 99_999_999, 100_000_000]),
            "salary": rng.choice([None, 800.0]),
            **{
                name: rng.smudged("old")
                for name in [*string_columns, "residence_status"]
            },
            "created_at": MIDNIGHT,
            "updated_at": MIDNIGHT,
        }
        for i, customer_id in enumerate([*CUSTOMERS[::3], " 2", "3.0", "gone"])
    ]


def _generate_runs(rng: _DirtyDataGenerator) -> list[dict]:
    metric_names = [
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "roc_auc",
        "pr_auc",
    ]
    return [
        {
            "run_id": f"run{i}",
            "experiment": rng.choice(["retention_main", "retention_trials"]),
            "run_name": rng.choice(["boosted_trees", "boosted_trees ", None]),
            "run_status": rng.choice(["FINISHED", "FAILED"]),
            "start_time": MIDNIGHT + timedelta(days=rng.randrange(2)),
            "end_time": MIDNIGHT + timedelta(days=3),
            "metrics": {
                name: rng.choice([None, rng.random()]) for name in metric_names
            },
            "params": [{"param": "depth", "setting": "5"}],
            "registered_version": rng.choice(
                [None, "9", "10", "007", " 11", "12\n", "1234567890"]
            ),
        }
        for i in range(90)
    ]


def write_messy_delivery(folder: Path, seed: int = 5) -> str:
    """Write all twelve datasets into the folder and return its path."""
    rng = _DirtyDataGenerator(seed)
    feed = _generate_customer_feed(rng)
    write_text_dataset(folder / "customer_feed.parquet", feed[0], feed)
    typed_datasets = {
        "score_feed": _generate_scores(rng),
        "score_requests": _generate_requests(rng),
        "dwh_customer": _generate_existing_customers(rng),
        "model_runs": _generate_runs(rng),
    }
    for dataset, rows in typed_datasets.items():
        table = pa.Table.from_pylist(rows)
        target_fields = [
            (
                field.with_type(pa.int32())
                if field.name in ("flagged", "tenure")
                else field
            )
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(target_fields)), folder / f"{dataset}.parquet"
        )
    return write_delivery(folder, _generate_export(rng), **REFERENCE_TABLE_ENTRIES)
