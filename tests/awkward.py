"""Generate small edge-case tables with many ties, nulls, duplicates, hot keys and boundary values.

All data, including the malformed JSON and CSV, is synthetic.
"""

import json
import math
from datetime import timedelta
from random import Random

from deskspark.schema import FIELDS, PRODUCTS, TARGETS, TEXT_LIST, TIME_FIELDS
from deskspark.sources.audit import Event
from tests.support import at, add_row_numbers, make_ticket

IDS = [f"T{index:03}" for index in range(90)] + [
    "t001",
    "T001 ",
    "",
    "Ä",
    "\U0001f642",
    "～",
]
ARTICLES = [f"KB-{index}" for index in range(8)]
WORDS = [
    "sync",
    "Sync",
    "fails",
    "login",
    "a",
    "Größe",
    "数据同步",
    "x_1",
    "42",
    "it's",
    "\n",
    "${a}",
]
LABELS = ["Security", "Data Issue", "security", "Bug", "angry", "", None]
RAW_VALUES = [
    None,
    3,
    3.0,
    "3",
    "3.0",
    1.5,
    -1,
    "yes",
    2,
    True,
    "",
    "oops",
    [],
    ["a", None],
    [1],
    {"a": 1},
]


def _text(rng: Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randrange(6)))


def _random_ticket_id(rng: Random) -> str | None:
    return rng.choice([IDS[0], None, *rng.choices(IDS, k=6)])


def _time(rng: Random):
    """Return a time near a 12-hour step in a 45-day range, so gaps often hit a threshold or miss by a microsecond."""
    return at(12 * rng.randrange(90)) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _value(rng: Random, name: str):
    field = FIELDS[name]
    if field.type == "int":
        return rng.choice([*field.domain * 6, -1, 9])
    if field.domain:
        return rng.choice(
            [
                *field.domain[:7] * 12,
                "",
                "unknown",
                "*",
                "it's",
                field.domain[0].upper(),
            ]
        )
    if field.type == TEXT_LIST:
        pool = (
            IDS
            if name == "related_cases"
            else WORDS if name in ("tags", "agent_actions") else ARTICLES
        )
        return [
            rng.choice([*rng.choices(pool, k=30), None])
            for _ in range(rng.choice([0, 0, 1, 1, 3]))
        ]
    return {
        "string": _text(rng),
        "timestamp": _time(rng),
        "boolean": rng.random() < 0.3,
        "bigint": rng.choice([1, 2, 10] * 20 + [0, 11, -1]),
        "double": rng.choice([0.0, 2.5, 7.25] * 8 + [-0.0, -1.0, math.nan, math.inf]),
    }[field.type]


def _random_ticket(rng: Random) -> dict:
    row = {name: _value(rng, name) if rng.random() > 0.02 else None for name in FIELDS}
    if rng.random() < 0.15:
        row = make_ticket(**dict.fromkeys(TIME_FIELDS, _time(rng)))
    customer_ids = ["hot", "hot", "hot", "C1", "C2", "", None]
    return row | {
        "ticket_id": _random_ticket_id(rng),
        "customer_id": rng.choice(customer_ids),
        "organization_id": rng.choice(customer_ids),
        "product": rng.choice([PRODUCTS[0]] * 5 + [row["product"]]),
    }


def _random_export_body(rng: Random) -> str:
    records = []
    for _ in range(rng.randrange(4)):
        record = make_ticket(
            ticket_id=_random_ticket_id(rng),
            **{name: _time(rng).isoformat() for name in TIME_FIELDS},
        )
        for name in rng.sample([*FIELDS, "extra", "Ticket_ID"], rng.choice([0, 8])):
            record[name] = rng.choice(RAW_VALUES)
        records.append(
            {name: value for name, value in record.items() if rng.random() > 0.01}
        )
    return json.dumps(records)


def _random_embedding(rng: Random) -> list | None:
    valid_vector = [float(rng.choice([-1, 0, 1, 2])) for _ in range(3)] + [0.0] * 61
    return rng.choice(
        [valid_vector] * 12
        + [None, valid_vector[:5], [math.nan] * 64, [None, *valid_vector[1:]]]
    )


def _simulate_redelivery(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 4)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_audit_event(rng: Random) -> dict:
    counts = dict.fromkeys(
        ["records_loaded", "records_written"], rng.choice([5] * 8 + [6, 5.0, "5", None])
    )
    path = rng.choice(["raw/a", "bronze/a", "offline/a", "online/a", "Raw/a", 1])
    payload = json.dumps({"entity_key": path} | counts)
    return {
        "event_time": at(rng.randrange(3)),
        "event_type": rng.choice(list(Event)).value,
        "log_level": rng.choice(["INFO", "WARNING"]),
        "correlation_id": rng.choice([None, *"abcdefgh"]),
        "labels_json": rng.choice(
            ['{"env": "b"}', '{"env": 1}', '{"env": "a"} x', '{"env": "a', "[]", None]
        ),
        "metadata_json": rng.choice(["{}", None]),
        "payload_json": rng.choice([payload] * 6 + [payload[:-1], payload + "}", None]),
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    unreadable_bodies = [
        None,
        "",
        "[{}",
        "[{}] x",
        "[{},null]",
        '["{}"]',
        "[[{}]]",
        '{"error": 1}',
        "[{}],[{}]",
        "null",
    ]
    csv_bodies = ['a,b\r\n"x\r\n""y",2\r\n\r\n3,4', "a,b\n", 'a,b\n"open,2\n', "\n", ""]
    files = [
        *(("a.json", _random_export_body(rng)) for _ in range(25)),
        *(("bad.json", body) for body in unreadable_bodies),
        *(("a.csv", body) for body in csv_bodies),
        *((path, "[{}]") for path in ("a.JSON", "a.parquet", "a.ndjson", "a.json.tmp")),
    ]
    predictions = (
        {
            "run_id": rng.choice([1, 1, 2, 3, 4, 99]),
            "ticket_id": rng.choice([*IDS[:6], None]),
            "predicted_at": _time(rng),
            "true_label": rng.choice(LABELS),
            "predicted_label": rng.choice(LABELS[1:]),
            "confidence": rng.choice([0.0, 0.25, 0.5, 1.0, 1.5, math.nan, None]),
        }
        for _ in range(400)
    )
    feedback = (
        {
            "ticket_id": rng.choice([*IDS[:9], None, "nobody"]),
            "given_at": _time(rng),
            "target_field": rng.choice([*TARGETS, "Category", None]),
            "label": rng.choice(LABELS),
        }
        for _ in range(150)
    )
    epoch_logits = (
        {
            "run_id": rng.choice([1, 2, 4, 99]),
            "epoch": rng.randrange(14),
            "label_code": rng.choice([0, 1, 2, 3, -1, None]),
            "logits": rng.choice(
                [rng.choices([0.0, 1.0, 800.0], k=3)] * 9
                + [None, [], [1.0, None], [math.inf]]
            ),
        }
        for _ in range(400)
    )
    runs = [
        ("category", ["Security", "Bug", "Security"]),
        ("category", None),
        ("customer_sentiment", ["angry", None]),
        (None, []),
        ("category", None),
    ]
    requests = (
        {
            "query_text": rng.choice([_text(rng)] * 5 + [None]),
            "product": rng.choice([None, None, PRODUCTS[0], "Retired"]),
            "language": rng.choice([None, None, "de"]),
            "embedding": _random_embedding(rng),
        }
        for _ in range(20)
    )
    changes = add_row_numbers(
        ({"received_at": at(0), **_random_ticket(rng)} for _ in range(120)), "change_id"
    )
    return {
        "ticket_rows": add_row_numbers(
            _simulate_redelivery(rng, [_random_ticket(rng) for _ in range(240)])
        ),
        "ticket_changes": _simulate_redelivery(rng, changes),
        "export_files": add_row_numbers(
            ({"file_path": p, "landed_at": at(0), "body": body} for p, body in files),
            "file_id",
        ),
        "ticket_vectors": [
            {"ticket_id": ticket_id, "embedding": _random_embedding(rng)}
            for ticket_id in [*IDS[10:], "nobody"]
        ],
        "predictions": add_row_numbers(predictions, "prediction_id"),
        "agent_feedback": _simulate_redelivery(
            rng, add_row_numbers(feedback, "feedback_id")
        ),
        "epoch_logits": add_row_numbers(epoch_logits, "output_id"),
        "audit_events": _simulate_redelivery(
            rng, [_random_audit_event(rng) for _ in range(250)]
        ),
        "model_runs": add_row_numbers(
            (
                {
                    "model_name": "m",
                    "target_field": t,
                    "started_at": at(0),
                    "class_names": names,
                }
                for t, names in runs
            ),
            "run_id",
        ),
        "kb_articles": [
            {
                "article_id": article_id,
                "product": rng.choice([None, *PRODUCTS[:2]]),
                "title": _text(rng),
            }
            for article_id in [*ARTICLES[1:], "KB-unused"]
        ],
        "search_requests": add_row_numbers(requests, "request_id"),
    }
