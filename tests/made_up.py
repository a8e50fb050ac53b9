"""Generate small test exports. All users, amounts and corrupted strings are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

KEY = pa.int64()
TIME = pa.timestamp("us")
NUMBER = pa.float64()
TEXT = pa.string()
SCHEMAS = {
    "advances": dict(
        request_id=KEY,
        user_id=KEY,
        amount=TEXT,
        underwritten_at=TIME,
        disbursed_at=TEXT,
    ),
    "loan_labels": dict(
        advance_id=KEY, repaid_full_30d=pa.bool_(), labelled_at=TIME, servicer_note=TEXT
    ),
    "applications": dict(user_id=KEY, created_at=TIME),
    "balances": dict(
        snapshot_id=KEY,
        user_id=KEY,
        updated_at=TIME,
        available_balance=NUMBER,
        current_balance=NUMBER,
    ),
    "bank_transactions": dict(
        id=KEY,
        user_id=KEY,
        txn_date=TIME,
        amount=NUMBER,
        received_at=TIME,
        description=TEXT,
    ),
    "bank_transactions_2": dict(
        user_id=KEY,
        id=KEY,
        amount=NUMBER,
        received_at=TIME,
        txn_date=TIME,
        category=TEXT,
    ),
    "score_log": dict(advance_id=KEY, model_name=TEXT, scored_at=TIME, score=NUMBER),
}
SKEWED_USER_ID = 7


def write_rows(path: Path, name: str, rows) -> None:
    """Write tuples to Parquet with the schema of export ``name``, padding short rows with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def write_exports(base_dir: Path, part: int = 0, **tables) -> str:
    """Write one part file to each export's directory; the file is empty unless rows are given."""
    for name in SCHEMAS:
        path = base_dir / f"{name}.parquet" / f"part-{part}.parquet"
        write_rows(path, name, tables.get(name, []))
    return str(base_dir)


def generate_adversarial_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate exports that combine all edge cases: heavy skew on one user, one timestamp and one
    duplicated row, tied timestamps, and null, NaN or extreme values in any optional column.
    """
    rng = random.Random(seed)
    midnights = [
        datetime(2023, 6, 1) + timedelta(days=rng.randrange(570)) for _ in range(25)
    ]
    midnights += [datetime(2024, month, 1) for month in (1, 2, 7)] + [
        datetime(2025, 1, 1)
    ]
    # This time falls in New York's daylight saving gap.
    skewed_timestamp = datetime(2024, 3, 10, 2, 30)
    offsets = [timedelta(microseconds=n) for n in (0, 0, 0, 0, -1, 1)]
    offsets += [
        timedelta(hours=12),
        timedelta(hours=23),
        timedelta(days=-7),
        timedelta(days=1),
    ]

    def maybe_corrupt(value, *edge_values):
        return rng.choice((None, *edge_values)) if rng.random() < 0.12 else value

    def random_user_id():
        return (
            SKEWED_USER_ID
            if rng.random() < 1 / 3
            else maybe_corrupt(rng.randrange(-5, 90), 2**63 - 1)
        )

    def random_timestamp():
        base_time = skewed_timestamp if rng.random() < 0.2 else rng.choice(midnights)
        return maybe_corrupt(base_time + rng.choice(offsets))

    def random_event_time():
        extreme_times = (
            datetime(1500, 2, 28),
            datetime(1969, 12, 31, 23, 59),
            datetime.max,
        )
        return maybe_corrupt(random_timestamp(), *extreme_times)

    def random_amount():
        cents = rng.choice((rng.randrange(-50_000, 50_000), 2500, -2500))
        return maybe_corrupt(
            cents / 100, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e11, -1e-6
        )

    def add_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(rows, len(rows))

    raw_amounts = ["$1,250.50", "USD 40", "-$25", "5.", ".5"]
    raw_amounts += ["n/a", "", "$20.00.", "＄５０", "9" * 400, None]
    raw_disbursement_times = [
        "2024-01-10",
        " 2024-01-10T12:00:00.5 ",
        "2024-02-30",
        "pending",
        "",
        None,
    ]
    advances = [(0, 3, "$10", midnights[0], None)] + [
        (
            advance_id,
            random_user_id(),
            rng.choice(raw_amounts),
            random_timestamp(),
            rng.choice(raw_disbursement_times),
        )
        for advance_id in rng.sample(range(1, 1000), 330)
    ]
    advance_ids = [row[0] for row in advances] + [5000, 5001]
    labels = [(0, True, midnights[1])] + [
        (advance_id, rng.random() < 0.7, random_timestamp())
        for advance_id in advance_ids[1:]
        if rng.random() < 0.8
    ]
    repaid_ids = {advance_id for advance_id, is_repaid, _ in labels if is_repaid}

    def make_score_rows(model_name, ids, score_fn):
        return [
            (
                n,
                model_name,
                random_timestamp(),
                maybe_corrupt(score_fn(n), math.nan, -1.0, 1.5),
            )
            for n in ids
        ]

    scores = [
        (0, "tied", midnights[0], 0.5),
        *make_score_rows(
            "tied",
            advance_ids[1:],
            lambda n: rng.choice((0.0, 0.3, 0.5, 0.5, 0.7, 1.0)),
        ),
        *make_score_rows("Tied", advance_ids[::2], lambda n: 0.5),
        *make_score_rows(
            "crowded",
            advance_ids,
            lambda n: 0.5 + (rng.random() + 0.3 * (n in repaid_ids)) * 1e-12,
        ),
        *make_score_rows(
            "élan", sorted(set(advance_ids) - repaid_ids), lambda n: rng.random()
        ),
        *make_score_rows("", sorted(repaid_ids)[:4], lambda n: rng.random()),
    ]

    def random_transaction():
        return (
            maybe_corrupt(rng.randrange(900)),
            random_user_id(),
            random_event_time(),
            random_amount(),
            random_timestamp(),
        )

    first_shard = [(1, SKEWED_USER_ID, datetime(2023, 1, 1), -12.5, None)]
    first_shard += [random_transaction() for _ in range(1200)]
    for _, user_id, _, cutoff, _ in advances:
        if cutoff:
            cutoff_day = datetime(cutoff.year, cutoff.month, cutoff.day)
            lookback = timedelta(days=rng.choice((7, 30, 63, 64, 90)))
            for txn_date in (
                cutoff_day,
                cutoff_day - lookback,
                cutoff - lookback + rng.choice(offsets),
            ):
                first_shard.append(
                    (
                        maybe_corrupt(rng.randrange(900)),
                        user_id,
                        txn_date,
                        random_amount(),
                        random_timestamp(),
                    )
                )
    second_shard = [random_transaction() for _ in range(400)] + rng.choices(
        first_shard, k=80
    )
    balances = [
        (
            snapshot_id,
            random_user_id(),
            random_event_time(),
            random_amount(),
            random_amount(),
        )
        for snapshot_id in range(600)
    ]
    return {
        "advances": add_duplicates(advances),
        "loan_labels": add_duplicates(labels),
        "applications": add_duplicates(
            [(random_user_id(), random_event_time()) for _ in range(400)]
        ),
        "balances": add_duplicates(balances),
        "bank_transactions": add_duplicates(
            [(*row, maybe_corrupt("Café ", "")) for row in first_shard]
        ),
        "bank_transactions_2": [
            (
                user_id,
                txn_id,
                amount,
                received_at,
                txn_date,
                maybe_corrupt("rent", " Rent"),
            )
            for txn_id, user_id, txn_date, amount, received_at in second_shard
        ],
        "score_log": add_duplicates(scores),
    }


def generate_learnable_rows(users: int = 900) -> dict[str, list[tuple]]:
    """Generate typical users who are likelier to repay with a high balance and few applications.

    IDs do not overlap with ``generate_adversarial_rows``, so both can share one set of exports.
    """
    rng = random.Random(0)
    tables = {name: [] for name in SCHEMAS}
    for user_id in range(10_000, 10_000 + users):
        cutoff = datetime(2023, 4, 1) + timedelta(minutes=rng.randrange(600 * 24 * 60))
        event_times = [
            cutoff - timedelta(hours=rng.randrange(1, 2000)) for _ in range(6)
        ]
        balance, num_applications = round(rng.gauss(300, 200), 2), rng.randrange(5)
        repay_probability = 1 / (1 + math.exp(num_applications / 2 - balance / 150))
        is_repaid = rng.random() < repay_probability
        labelled_at = cutoff + timedelta(days=35)
        tables["advances"].append((user_id, user_id, "$50", cutoff))
        tables["loan_labels"].append((user_id, is_repaid, labelled_at))
        tables["score_log"].append(
            (user_id, "noisy", cutoff, (repay_probability + rng.random()) / 2)
        )
        tables["balances"].append((user_id, user_id, event_times[0], balance, balance))
        tables["applications"] += [
            (user_id, event_time) for event_time in event_times[:num_applications]
        ]
        tables["bank_transactions"] += [
            (user_id, user_id, event_time, rng.randrange(-9000, 9000) / 100)
            for event_time in event_times
        ]
    return tables
