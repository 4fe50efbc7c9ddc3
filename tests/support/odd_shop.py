"""Generates a small shop dataset of edge cases. All data, including the malformed text, is synthetic."""

import random

from tests.support.shop import DAY, action, at, change, to_feed_line, task, user

MAX_LONG = 2**63 - 1

USER_IDS = [-3, 0, MAX_LONG, *range(1, 25)]
CATEGORIES = [0, 0, 0, 1, 1, 2, -7, MAX_LONG, *range(3, 14)]
PRODUCTS = [0, 0, 1, 1, -1, *range(2, 14)]
PAGES = [0, 1, 3, 3, 3, 5, -2, None]
KEYWORDS = [
    "tea",
    "tea",
    "Tea",
    "green tea",
    " tea",
    "",
    "a,b",
    "x|y=z",
    "茶",
    "～",
    "\U0001f375",
    '"quoted"',
]
CITIES = ["Aldby", "Aldby", "aldby", "Aldby ", "", "棠市", None]
MALFORMED_TOKENS = [
    "",
    "x",
    " 12",
    "+4",
    "1.0",
    "１２",
    "9223372036854775808",
    "--1",
    "007",
    "-0",
]
BAD_DATES = [
    None,
    "",
    "2024/03/09",
    "2024-03-09x",
    "2024-02-30",
    "2024-3-9",
    "2024-03-10 ",
]
BAD_TIMES = [
    None,
    "",
    "2024-03-09T12:00:00",
    "2024-03-09 24:00:00",
    "2024-03-09 12:00",
    "2024-03-09 12:00:00.5",
]

# Gaps between events that fall on or next to the jobs' time thresholds.
GAP_SECONDS = [0, 0, 0, 1, 1, 2, 5, 20, 60, 61, 300, 301, 599, 1800, 1801, DAY, DAY + 1]


def _random_id_list(rng: random.Random, ids: list[int]) -> str:
    tokens = [
        rng.choice(MALFORMED_TOKENS if rng.random() < 0.15 else ids)
        for _ in range(rng.randint(1, 5))
    ]
    return ",".join(map(str, tokens))


def _random_action(
    rng: random.Random, session_id: str | None, user_id: int | None, second: int
) -> dict:
    if rng.random() < 0.06:
        user_id = rng.choice([None, None, None, None, None, rng.choice(USER_IDS)])
    row = action(session_id, second, user_id, page_id=rng.choice(PAGES))
    overrides = {
        "search_keyword": (0.3, rng.choice(KEYWORDS)),
        "click_category_id": (0.5, rng.choice(CATEGORIES)),
        "click_product_id": (0.6, rng.choice(PRODUCTS)),
        "order_category_ids": (0.15, _random_id_list(rng, [900, *CATEGORIES[:8]])),
        "order_product_ids": (0.15, _random_id_list(rng, PRODUCTS)),
        "pay_category_ids": (0.08, _random_id_list(rng, CATEGORIES)),
        "pay_product_ids": (0.15, _random_id_list(rng, PRODUCTS)),
        "date": (0.05, rng.choice([*BAD_DATES, str(at(second + DAY).date())])),
        "action_time": (
            0.2,
            rng.choice([*BAD_TIMES, *[row["action_time"].replace(" 0", " ")] * 15]),
        ),
    }
    return row | {
        name: value
        for name, (probability, value) in overrides.items()
        if rng.random() < probability
    }


def _random_timed_rows(
    rng: random.Random, n_sessions: int, days: range
) -> list[tuple[int, dict]]:
    rows = []
    for session_id in [
        "",
        None,
        None,
        "～",
        "\U0001f375",
        *(f"s{i}" for i in range(n_sessions)),
    ]:
        second = rng.choice(days) * DAY + rng.choice(
            [0, 0, 43_190, 52_200, rng.randrange(DAY)]
        )
        user_id = rng.choice([None, 99, *[7] * 12, *USER_IDS])
        gaps = GAP_SECONDS[: rng.choice([6, 10, 15, 17])]
        for _ in range(rng.choice([1, 1, 2, 4, 8, 12, 35])):
            second += rng.choice(gaps)
            rows.append((second, _random_action(rng, session_id, user_id, second)))
    second = 0
    for _ in range(len(rows) // 2):
        second += rng.choice(GAP_SECONDS[:-2])
        rows.append((second, _random_action(rng, "crawler", 7, second)))
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * 40
    rng.shuffle(rows)
    return rows


def _random_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id, (second, row) in enumerate(_random_timed_rows(rng, 40, range(1))):
        line = to_feed_line(row)
        if rng.random() < 0.08:
            malformed_id_lines = [
                to_feed_line(row | {"page_id": token}) for token in MALFORMED_TOKENS
            ]
            line = rng.choice(
                [None, "", line + "\t", line[:30], line + line, *malformed_id_lines]
            )
        delay = rng.choice([*[0.25] * 12, 7200, 7200.001, -7200, -7200.001, 30_000])
        messages.append(
            {"message_id": message_id, "received_at": at(second + delay), "line": line}
        )
    return messages + rng.choices(messages, k=60)


def _random_profile(rng: random.Random) -> dict:
    return {
        "age": rng.choice([None, -5, 0, 20, 30, 31, 999]),
        "professional": rng.choice(["cook", "cook", "nurse", "", None]),
        "city": rng.choice(CITIES),
        "sex": rng.choice(["male", "female", "Male", None]),
    }


def _random_user_changes(rng: random.Random) -> list[dict]:
    profiles = [
        dict.fromkeys(["age", "professional", "city", "sex"]),
        _random_profile(rng),
        _random_profile(rng),
    ]
    changes = [
        change(
            change_id,
            rng.choice([-9 * DAY, 0, 0, 2 * DAY])
            + rng.choice([0, 0, 0.5, 1, 20, 700, 5000]),
            rng.choice([99, 98, *[7] * 8, *USER_IDS[:15]]),
            rng.choice(["update", "update", "insert", "delete", "delete", "DELETE"]),
            name=f"name {change_id}",
            **rng.choice(profiles),
        )
        for change_id in range(120)
    ]
    return changes + rng.choices(changes, k=15)


def _make_tasks() -> list[dict]:
    return [
        {"task_id": -2, "task_param": None},
        task(-1, "2024-03-02", "2024-03-11", categoryIds=["0,1,x"]),
        task(1),
        task(2, "2024-03-09", "2024-03-09", targetPageFlow=["3,3,3,5"]),
        task(3, startAge=[20], endAge=["30"], targetPageFlow=["3,1,3,1,3"]),
        task(4, startAge=["31"], sex=["male"], targetPageFlow=["-2"]),
        task(
            5,
            professionals=["cook,pilot"],
            cities=["Aldby,棠市,"],
            targetPageFlow=["0,77,0"],
        ),
        task(
            6, "2024-03-10", "2024-03-17", keywords=["Tea,茶,a"], targetPageFlow=["x"]
        ),
        task(7, keywords=[","]),
        task(8, "2024-03-10", "2024-03-01"),
        task(9, categoryIds=[str(MAX_LONG)], keywords=[" tea"]),
        task(10, sex="male"),
        task(MAX_LONG, "2024-02-28", "2024-03-01"),
    ]


def make_edge_case_tables(
    seed: int = 1, days: range = range(-33, 8, 3)
) -> dict[str, list[dict]]:
    """The arguments for :func:`tests.support.shop.write_shop`."""
    rng = random.Random(seed)
    return {
        "log": [row for _, row in _random_timed_rows(rng, 150, days)],
        "users": [
            user(user_id, **_random_profile(rng)) for user_id in [*USER_IDS, 500]
        ],
        "tasks": _make_tasks(),
        "feed": _random_feed(rng),
        "changes": _random_user_changes(rng),
    }
