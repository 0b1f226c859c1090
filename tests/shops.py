"""Small e-commerce test datasets. All rows, including the corrupted ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.sources import schemas

START = datetime(2024, 3, 4)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts using the declared schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.BY_TABLE[table_name])
    )


def write_source(source_dir: Path, **tables) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(exist_ok=True)
    for name in schemas.BY_TABLE:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def make_action(session_id: str | None, offset_seconds: int, **columns) -> dict:
    """Build a log row ``offset_seconds`` after ``START``. ``date`` defaults to the event date."""
    event_time = START + timedelta(seconds=offset_seconds)
    timestamp = f"{event_time:%Y-%m-%d} {event_time.hour}:{event_time:%M:%S}"
    return {
        "date": f"{event_time:%Y-%m-%d}",
        "session_id": session_id,
        "action_time": timestamp,
        **columns,
    }


def make_task(
    task_id: int,
    task_type: str | None = "session",
    status: str | None = "new",
    **params,
):
    """Build a task row. By default, its date range starts at ``START`` and is open-ended."""
    values = {
        key: [value] for key, value in {"startDate": "2024-03-04", **params}.items()
    }
    return {
        "task_id": task_id,
        "task_type": task_type,
        "task_status": status,
        "task_param": json.dumps(values, ensure_ascii=False),
    }


LARGE_ID = 999_999_999_999_999_999

EDGE_CASE_TASKS = (
    make_task(-3, endDate="2024-03-11"),
    make_task(0, "page", targetPageFlow="1,2,1,2,2,0"),
    make_task(1, startDate="1960-01-01", startAge="0", endAge="35", sex="male"),
    make_task(2, status="done", keywords="tea,火锅, ", categoryIds=f"0,x,{LARGE_ID}"),
    make_task(3, status=None, professionals="cook,,Cook ", cities="Oslo", endAge="1"),
    make_task(4, keywords=","),
    make_task(5, categoryIds="x"),
    make_task(
        6, "page", startDate="2024-03-05", endDate="2024-03-05", targetPageFlow="1,1,1"
    ),
    make_task(7, "page", startDate="2024-03-10", targetPageFlow=f"2,{LARGE_ID},77"),
    make_task(8, startDate="2024-03-09", endDate="2024-03-05"),
    make_task(9, "page", targetPageFlow="1,x"),
    make_task(10, "Session"),
    make_task(11, startAge="1234567890"),
    {
        "task_id": 12,
        "task_type": "session",
        "task_param": '{"startDate": ["2024-03-04"]} x',
    },
    {"task_id": 13},
    make_task(
        LARGE_ID, startDate="2024-03-05", endDate="2024-03-12", startAge=18, endAge=60
    ),
)

_HOUR, _DAY = 3600, 86_400
# Cluster actions around time boundaries: on the hour, at midnight, in the daylight saving gap, and
# exactly 30 minutes, one day and one week apart.
_BASE_SECONDS = (
    *(
        _HOUR,
        _HOUR + 1800,
        2 * _HOUR,
        _DAY,
        _DAY + _HOUR,
        _DAY + _HOUR + 1800,
        6 * _DAY + 9000,
    ),
    *(7 * _DAY + _HOUR, 8 * _DAY, 14 * _DAY + _HOUR, 15 * _DAY),
)
_OFFSETS = (-60, -59, -30, -2, -1, 0, 0, 0, 1, 2, 29, 59, 60)
_EDGE_CASE_TIMES = (
    *(
        None,
        "",
        "2024-02-30 1:00:00",
        "2024-03-04T01:00:00",
        "2024-03-04 1:00",
        "2024-03-04",
    ),
    *(
        "2024-03-04 24:00:00",
        "2024-03-04 1:00:60",
        "2024-03-04 1:00:00\n",
        " 2024-03-04 1:00:00",
    ),
    *(
        "2024-03-04 1:00:00.5",
        "２０２４-03-04 1:00:00",
        "0000-01-01 0:00:00",
        "2024-03-04 01:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "1970-01-01 0:00:00",
        "2037-01-01 0:00:00",
        "1500-02-28 9:00:00",
    ),
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2024-3-7",
    "20240305",
    "2024-03-05 ",
    "2024-02-30",
    "2024-03-05",
    "x/y=%",
)
_USER_IDS = (None, -5, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, LARGE_ID, LARGE_ID - 1)
_IDS = (
    0,
    1,
    1,
    1,
    2,
    2,
    2,
    3,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    12,
    20,
    -1,
    LARGE_ID,
    LARGE_ID - 1,
)
_KEYWORDS = (
    "",
    " ",
    "tea",
    "Tea",
    "tea ",
    "teapot",
    "a,b",
    "火锅",
    "～",
    "😀",
    "é",
    "é",
)
_ID_LIST_TOKENS = (*map(str, _IDS), "", "x", " 1", "007", "1\n", "1" * 19, "٣")
_EXTEND_INFO_VALUES = (
    *(None, "", "{}", '{"product_st', '{"product_status": 1}', '{"product_status":0}'),
    *(
        '{"product_status": null}',
        '{"a": {"product_status": 1}}',
        '{"product_status": 1, "b": "c',
    ),
    *(
        '{"a": [1], "product_status": 1}',
        '{"product_status": 1} x',
        '{"product_status": "1"}',
    ),
)


def generate_edge_case_log(seed: int, min_rows: int = 900) -> list[dict]:
    """Generate a shuffled log with timestamp ties, duplicates, nulls and malformed values.

    The data is skewed: about a third of the rows belong to one session.
    """
    rng = random.Random(seed)

    def choose_or_none(probability: float, values):
        return rng.choice(values) if rng.random() < probability else None

    def generate_id_list(probability: float):
        return choose_or_none(
            probability, [",".join(rng.choices(_ID_LIST_TOKENS, k=rng.randint(1, 4)))]
        )

    rows = []
    while len(rows) < min_rows:
        session_id = rng.choice(
            [None, "", " ", "😀", "～", *(f"s{n}" for n in range(50))]
        )
        session_id, user_id = (
            ("robot", 1) if rng.random() < 0.3 else (session_id, rng.choice(_USER_IDS))
        )
        base_seconds = rng.choice(_BASE_SECONDS)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 16])):
            row = make_action(
                session_id,
                base_seconds + rng.choice(_OFFSETS),
                user_id=choose_or_none(0.9, [user_id]),
                page_id=choose_or_none(
                    0.93, [1, 1, 1, 2, 2, 2, 0, 3, rng.choice(_IDS)]
                ),
                search_keyword=choose_or_none(0.25, _KEYWORDS),
                click_category_id=choose_or_none(0.45, _IDS),
                click_product_id=choose_or_none(0.45, _IDS),
                order_category_ids=generate_id_list(0.15),
                order_product_ids=generate_id_list(0.2),
                pay_category_ids=generate_id_list(0.08),
                pay_product_ids=generate_id_list(0.15),
                city_id=choose_or_none(0.9, [0, 1, LARGE_ID]),
            )
            if rng.random() < 0.08:
                row["action_time"] = rng.choice(_EDGE_CASE_TIMES)
            if rng.random() < 0.15:
                row["date"] = rng.choice(
                    [*_EDGE_CASE_DATES, "2024-03-05", "2024-03-12"]
                )
            rows += [row] * rng.choice([1] * 12 + [2, 2, 7])
    rng.shuffle(rows)
    return [*rows, {}]


def generate_edge_case_messages(seed: int) -> list[dict]:
    """Generate collector messages from an edge-case log, with some malformed or redelivered."""
    rng, messages = random.Random(seed), []
    for index, row in enumerate(generate_edge_case_log(seed, 200)):
        values = (row.get(name) for name in schemas.LOG.names)
        line = "\t".join(r"\N" if value is None else str(value) for value in values)
        malformed_payloads = (
            None,
            "",
            line + "\t",
            line[:20],
            "\t" * 12,
            "\t".join(schemas.LOG.names),
        )
        base_seconds = rng.choice(_BASE_SECONDS)
        received_offset = timedelta(
            seconds=base_seconds, microseconds=rng.choice([-1, 0, 1])
        )
        message = {
            "message_id": LARGE_ID - index,
            "received_at": START + received_offset,
            "payload": rng.choice(malformed_payloads) if rng.random() < 0.2 else line,
        }
        messages += [message] * rng.choice([1, 1, 1, 3])
    rng.shuffle(messages)
    return messages


def write_edge_case_source(source_dir: Path, seed: int) -> str:
    """Write a source dataset with edge cases in every table."""
    rng = random.Random(seed)
    users = [
        {
            "user_id": user_id,
            "name": rng.choice([None, "", "😀😀", "Ada"]),
            "age": 30 if user_id == 1 else rng.choice([None, -1, 0, 18, 35, 36, 999]),
            "professional": rng.choice([None, "", "cook", "cook", "Cook ", "clerk"]),
            "city": rng.choice([None, "Oslo", "Oslo", "OSLO"]),
            "sex": rng.choice([None, "", "male", "male", "female"]),
        }
        for user_id in (*_USER_IDS[1:-3], LARGE_ID, 404)
    ]
    products = [
        {
            "product_id": product_id,
            "product_name": rng.choice([None, "mug"]),
            "extend_info": info,
        }
        for product_id, info in zip(
            [LARGE_ID, 404, *range(10)],
            rng.sample(_EXTEND_INFO_VALUES, len(_EXTEND_INFO_VALUES)),
        )
    ]
    return write_source(
        source_dir,
        user_visit_action=generate_edge_case_log(seed),
        user_info=users,
        product_info=products,
        analysis_task=EDGE_CASE_TASKS,
        action_feed=generate_edge_case_messages(seed),
    )
