"""Declared schemas of the five raw sources and their staged table names.

Columns bind by position: the n-th field of a raw source becomes the n-th
declared column whatever its header says.
"""

from __future__ import annotations

from dataclasses import dataclass

USERS = (
    "id bigint, current_age int, retirement_age int, birth_year int, birth_month int, "
    "gender string, address string, latitude int, longitude int, per_capita_income string, "
    "yearly_income string, total_debt string, credit_score int, num_credit_cards int"
)

CARDS = (
    "id bigint, client_id bigint, card_brand string, card_type string, card_number int, "
    "expires string, cvv int, has_chip string, num_cards_issued int, credit_limit string, "
    "acct_open_date string, year_pin_last_changed int, card_on_dark_web string"
)

TRANSACTIONS = (
    "id bigint, date timestamp, client_id bigint, card_id bigint, amount string, "
    "use_chip string, merchant_id bigint, merchant_city string, merchant_state string, "
    "zip int, mcc int, errors string"
)

MCC = "mcc_code string, description string"

FRAUD_LABELS = "transaction_id string, label string"

# Document tables: one JSON text per row, named by doc_name.
DOCUMENTS = "doc_name string, body string"


@dataclass(frozen=True)
class Source:
    """A raw source: its table name in a raw folder and its staged name."""

    raw_name: str
    staged_name: str
    schema: str


SOURCES = {
    "users": Source("bank_users", "users", USERS),
    "cards": Source("cards", "cards", CARDS),
    "transaction": Source("card_txns", "transaction", TRANSACTIONS),
    "mcc": Source("mcc_docs", "mcc", MCC),
    "fraud_labels": Source("fraud_label_docs", "fraud_labels", FRAUD_LABELS),
}


# Lossless variants: coordinates keep their decimals and codes keep their
# text (leading zeros, 16-digit card numbers), instead of the declared ints.
LOSSLESS_TYPES = {"latitude": "double", "longitude": "double", "zip": "string",
                  "card_number": "string", "cvv": "string"}


def lossless(schema: str) -> str:
    """The schema with LOSSLESS_TYPES replacing the declared types."""
    return ", ".join(f"{n} {LOSSLESS_TYPES.get(n, t)}" for n, t in columns(schema))


def columns(schema: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL field list with no nested commas."""
    out = []
    for field in schema.split(","):
        name, dtype = field.strip().split(" ", 1)
        out.append((name, dtype.strip()))
    return out


def names(schema: str) -> list[str]:
    return [n for n, _ in columns(schema)]
