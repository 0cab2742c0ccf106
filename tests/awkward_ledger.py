"""A small synthetic ledger covering the edge cases that the table constraints allow.

All names, contact details and malformed strings are invented for the tests. One hot account has a third of the
rows, and one posting is duplicated hundreds of times. Timestamps include ties, boundary values, values before
1970 and values in the daylight saving time gap.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tablewright.sources.catalog import SCHEMAS
from tests.support import create_arrow_table

HOT_ACCOUNT_ID = 1
TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        '""',
        '"',
        "'",
        ",",
        "\\",
        '\\"',
        "a\\",
        "#hash",
        "=1+1",
        "\t",
    ),
    *(
        " padded ",
        'say "hi", ok',
        "line\nbreak",
        "cr\ronly",
        "crlf\r\nend",
        "\n",
        "\r",
        "end\r",
        "\r\n",
        "\n\n",
    ),
    *("nul\0inside", "\0", "﻿mark", "￿", "  \x85", "é", "é", "𠮷 📦", "İK"),
    *("in ESCROW", "escrow\n", "eſcrow", "x" * 70_000 + "Escrow"),
]
ATTRS = [
    *(
        None,
        "",
        "null",
        "n/a",
        "[1,2]",
        "7",
        '"text"',
        "{}",
        " {} \n",
        "{}{}",
        "{} x",
        "{}]",
        "{},5",
        "{,}",
    ),
    *(
        "{'attempt':1}",
        "{attempt:1}",
        '{"attempt":1,}',
        '{"attempt":01}',
        '{"attempt":NaN}',
        '{"attempt":+1}',
    ),
    *(
        '{"attempt":1',
        '﻿{"attempt":1}',
        '{"a":"tab\there"}',
        '{"a":"\\x"}',
        '{"attempt":1}/**/',
    ),
    *(
        '{"attempt":"2"}',
        '{"attempt":2.0}',
        '{"attempt":2e0}',
        '{"attempt":-0}',
        '{"Attempt":3}',
        '{"a":1e999}',
    ),
    *(
        '{"attempt":9223372036854775807}',
        '{"attempt":9223372036854775808}',
        '{"attempt":-9223372036854775808}',
    ),
    *(
        '{"attempt":1,"attempt":2}',
        '{"attempt":1,"attempt":null}',
        '{"\\u0061ttempt":4}',
        '{"verified":"true"}',
    ),
    *(
        '{"verified":1}',
        '{"verified":false,"trace":{"attempt":5}}',
        '{"device":"{\\"os\\":\\"x\\"}"}',
    ),
    '{"device":{"os":"a","build":1},"device":{"build":2}}',
    '{"device":{"os":"a","os":"\\u9752\\n\\ud83d\\udce6","build":"7"}}',
    '{"device":[{"os":"a"}],"splits":{"code":"K"}}',
    '{"device":{"os":5,"build":5},"splits":[]}',
    '{"splits":"[{}]"}',
    '[{"splits":[1]}]',
    '{"splits":[{"code":"K1","cents":1}]',
    '{"\\u0073plits":[null,5,"x",[{"code":"no"}],{},{"code":7,"cents":"7"},{"code":"","cents":1.5}]}',
    '{"splits":[1],"splits":[{"code":"a","code":"b","cents":-3},{"code":"b","cents":-3}]}',
    json.dumps(
        {
            "attempt": 8,
            "splits": [{"cents": 1}],
            **{f"é{n}𠮷￿"[n % 3 :]: n for n in range(60)},
        }
    ),
]
RAW_LINES = [
    *(
        None,
        "",
        " ",
        "ref_code,account_id,value_date,amount,note",
        "TOTAL,3",
        'R1,1,2024-01-01,1,"open',
    ),
    *(
        'R1,1,2024-01-01,1,a"b',
        '"R1"x,1,2024-01-01,1,',
        "R1,1,2024-01-01,1,a,b",
        "R1,1,2024-01-01,1",
        ",,,,",
    ),
    *(
        '"",1,2024-01-01,1,',
        "R1,-1,2024-01-01,1,",
        "R1,１,2024-01-01,1,",
        "R1, 1,2024-01-01,1,",
    ),
    *(
        "R1,1234567890123456789,2024-01-01,1,",
        "R1,1,2023-02-29,1,",
        "R1,1,0000-01-01,1,",
        "R1,1,2024-1-1,1,",
    ),
    *(
        "R2,1,2024-01-01,1.,",
        "R2,1,2024-01-01,.5,",
        "R2,1,2024-01-01,1.234,",
        "R2,1,2024-01-01,1e2,",
    ),
    *(
        "R2,1,2024-01-01,12345678901,",
        "R2,1,2024-01-01,1\n,",
        "R2,1\n,2024-01-01,1,",
        "R2,1,2024-01-01,5\n",
    ),
    *(
        "R3,007,2024-02-29,-0.5,",
        "R3,1,0001-01-01,9999999999.99, x ",
        "R4,1,1582-10-10,-0,NULL\r",
    ),
    *(
        '"R,5","1","9999-12-31","10.00","say ""hi"", ok"',
        'R6,1,2024-01-01,10,""""',
        " ,1,2024-01-01,1,𠮷",
    ),
    'R7,1,2024-01-01,1,"' + 'ab""' * 30_000 + '"',
]
BASE_TIMESTAMPS = [
    datetime(2023, 12, 25),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2),
]
TIME_STEPS = [
    timedelta(microseconds=1),
    timedelta(minutes=15),
    timedelta(minutes=30),
    timedelta(days=1),
    timedelta(days=7),
]
DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    0.0,
    0.005,
    -0.005,
    1.005,
    2.675,
    99.995,
    1e10,
    1e15,
]


def write_ledger(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each catalog table as three Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                create_arrow_table(tables.get(name, [])[part::3], schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


class EdgeCaseLedger:
    def __init__(self, seed: int = 0):
        self.random = Random(seed)

    def tables(self) -> dict[str, list]:
        tables = {name: getattr(self, name)() for name in SCHEMAS}
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def pick(self, *choices):
        return self.random.choice(choices)

    def text(self) -> str | None:
        return self.pick(*TEXTS[:-1])

    def time(self) -> datetime:
        offsets = [
            self.pick(*TIME_STEPS) * self.random.randint(-2, 2) for _ in range(2)
        ]
        return self.pick(*BASE_TIMESTAMPS) + sum(offsets, timedelta())

    def money(self) -> Decimal | None:
        cents = self.pick(
            None,
            0,
            1000,
            -1000,
            5000,
            -50,
            999_999_999_999,
            *self.random.sample(range(-9999, 9999), 9),
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def account(self) -> int:
        return self.pick(
            HOT_ACCOUNT_ID, self.random.randint(-3, 20), self.random.randint(-3, 220)
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def postings(self) -> list:
        ids = [
            -(2**62),
            -65,
            -64,
            -1,
            0,
            2**62,
            *self.random.sample(range(1, 1500), 1200),
        ]
        rows = [self.posting(posting_id, index) for index, posting_id in enumerate(ids)]
        for index, row in enumerate(rows[:4]):
            received_at = datetime(1970, 1, 1) - timedelta(minutes=20) * index
            row.update(account_id=None, posted_at=None, received_at=received_at)
        return self.with_repeats(rows) + [rows[200]] * 400

    def posting(self, posting_id: int, index: int) -> dict:
        event_time = self.time()
        two_hours = timedelta(hours=2)
        delay = self.pick(
            timedelta(),
            timedelta(seconds=3),
            two_hours,
            two_hours + TIME_STEPS[0],
            -TIME_STEPS[0],
            timedelta(days=40),
        )
        return {
            "posting_id": posting_id,
            "account_id": self.pick(None, *[self.account()] * 19),
            "payee_id": self.pick(None, self.account(), self.random.randint(1, 25)),
            "center_id": self.pick(None, 999, *self.random.sample(range(1, 120), 5)),
            "posted_at": self.pick(None, *[event_time] * 19),
            "received_at": event_time + delay,
            "kind": self.pick(
                None,
                "Payment",
                "payment",
                "payment",
                "refund",
                "transfer",
                "deposit",
                "",
            ),
            "channel": self.pick(None, "agency", "agency", "web", "web ", ""),
            "currency": self.pick(
                None,
                "USD",
                "USD",
                "EUR",
                "usd",
                "USD\n",
                "",
                "a.b`c",
                "account_id",
                "SEK",
            ),
            "amount": self.money(),
            "ref_code": self.pick(None, "", "R1", "R2", "R3", "r1", "a,b", f"T{index}"),
            "tag_list": self.pick(None, "", "|", "a||b|", " a |a", "訂金｜x|y,z"),
            "attrs": ATTRS[index % len(ATTRS)],
            "memo": TEXTS[index] if index < len(TEXTS) else self.text(),
            "disputed": self.pick(None, True, False, False),
        }

    def master_values(self) -> dict:
        name = "".join(self.random.choices("abAB 𠮷é", k=self.random.randint(0, 5)))
        return {
            "holder_name": self.pick(
                None, name, name + " Trading", " Ｚｏｍｏ　\t Bi\r\n", "\xa0Zo\x0b"
            ),
            "branch_id": self.pick(None, 99, *range(1, 13)),
            "tier": self.pick(None, "basic", "basic", "gold", "Gold "),
            "status": self.pick(None, "frozen", *["active"] * 8),
            "credit_limit": self.money(),
        }

    def accounts(self) -> list:
        emails = [
            None,
            "",
            " ",
            "none@example.com",
            "ａ＠ｂ．Ｃ",
            "a@.b",
            "a@b.",
            "a@..b",
            "a@b..",
            "@b.c",
            "a b@c.d",
        ]
        rows = [
            {
                "account_id": account_id,
                **self.master_values(),
                "email": self.pick(
                    *emails, "a@b@c.d", "É@b.c\x85", f" U{account_id}@example.org "
                ),
                "phone": self.pick(
                    None, "", "n/a", "０12-3", f"+0 ({self.random.randint(1, 300)})"
                ),
                "opened_on": self.pick(None, date(2020, 2, 29)),
                "address": self.pick(
                    None,
                    {},
                    *({"city": self.text(), "postcode": code} for code in "0001"),
                ),
                "products": self.pick(None, [], [None], ["loan", None, "loan", '"']),
            }
            for account_id in range(-2, 200)
        ]
        for index, row in enumerate(self.random.sample(rows, 70)):
            row.update(
                email=f"chain{index // 2}@example.org", phone=f"555-{(index + 1) // 2}"
            )
        rows[5]["tier"], rows[5]["credit_limit"] = "alone", Decimal(1)
        return rows

    def accounts_replica(self) -> list:
        columns = (
            "account_id",
            "status",
            "tier",
            "holder_name",
            "email",
            "branch_id",
            "credit_limit",
        )
        rows = [
            {**{name: row[name] for name in columns}, "copied_at": self.time()}
            for row in self.accounts()
        ]
        return [*rows[10:], {"account_id": 500}, {"account_id": 501, "tier": "gold"}]

    def account_changes(self) -> list:
        rows = [
            {
                "change_id": change_id,
                "account_id": self.account(),
                "op": self.pick("I", "U", "U", "D", "d"),
                "changed_at": self.time(),
                "received_at": self.time(),
                **self.pick({}, {"tier": "gold"}, self.master_values()),
            }
            for change_id in range(500)
        ]
        return self.with_repeats(rows)

    def account_holds(self) -> list:
        def generate_hold(hold_id: int) -> tuple:
            start = self.time()
            end = (
                start + self.pick(*TIME_STEPS) * self.random.randint(-1, 2)
                if hold_id % 60
                else self.time()
            )
            is_open = hold_id % 5 == 0 and start > BASE_TIMESTAMPS[-1]
            return (
                hold_id,
                self.account(),
                start,
                None if is_open else end,
                self.money(),
                self.pick(None, "card", ""),
            )

        return [
            *map(generate_hold, range(700)),
            (-1, 7, datetime(1969, 11, 30), datetime(1970, 2, 1), None, "escrow"),
        ]

    def ownership_stakes(self) -> list:
        random_edges = [
            (self.random.randint(1, 8), self.random.randint(1, 8)) for _ in range(30)
        ]
        cycle_edges = [(node, 20 + (node + 1) % 20) for node in range(20, 40)]
        dag_edges = [(node, node + step) for node in range(50, 58) for step in (1, 2)]
        fractions = [Decimal(text) for text in ("0.0001", "0.25", "1")]
        rows = [
            (*edge, self.pick(*fractions))
            for edge in [*random_edges, *cycle_edges, *dag_edges, (3, 20), (25, 50)]
        ]
        return self.with_repeats([*rows, (60, 61, None), (61, 62, Decimal(0))])

    def cost_centers(self) -> list:
        parents = {
            1: None,
            **{node: node - 1 for node in range(2, 41)},
            41: 777,
            42: 41,
            43: 43,
            44: 43,
        }
        parents |= {node: 50 + (node - 49) % 23 for node in range(50, 73)} | {
            45: 46,
            46: 45,
            47: None,
        }
        parents |= {node: self.random.randint(1, node - 1) for node in range(73, 200)}
        return [(node, parent, self.text()) for node, parent in parents.items()]

    def import_lines(self) -> list:
        return self.with_repeats(
            [
                (n % 3, n // 3 + 1, f"f{n % 3}.csv", line)
                for n, line in enumerate(RAW_LINES * 2)
            ]
        )

    def branches(self) -> list:
        zones = [
            None,
            "UTC",
            "utc",
            "PST",
            "+01:00",
            "Office/Local",
            "America/New_York",
            "Australia/Lord_Howe",
        ]
        zones += ["Asia/Kolkata", "EST", "ROC", "Europe/Berlin "]
        labels = (None, "North", "south")
        return [
            (n + 1, *self.random.choices(labels, k=3), zone)
            for n, zone in enumerate(zones)
        ]

    def fx_rates(self) -> list:
        rates = [None, Decimal("0.5"), Decimal("1.000005"), Decimal("999999.999999")]
        return [
            (quote_id, self.pick("USD", "EUR", "usd"), self.time(), self.pick(*rates))
            for quote_id in range(200)
        ]

    def fee_bands(self) -> list:
        bounds = [
            (0, 10),
            (10, 50),
            (10, 20),
            (5, 60),
            (50, 50),
            (70, 65),
            (-5, 1),
            (90, None),
        ]
        rates = [None, Decimal("0.0050"), Decimal("9.9999")]
        return [
            (band_id, self.pick(None, "x"), lo, hi, self.pick(*rates))
            for band_id, (lo, hi) in enumerate(bounds)
        ]

    def region(self) -> list:
        return [(0, "AFRICA"), (1, "ASIA")]

    def nation(self) -> list:
        return [(key, f"NATION_{key}", key % 3) for key in range(6)]

    def customer(self) -> list:
        return [
            {"c_custkey": key, "c_nationkey": self.pick(None, *range(7))}
            for key in range(30)
        ]

    def double(self) -> float | None:
        return self.pick(self.pick(*DOUBLES), self.random.randint(-500, 50_000) / 1000)

    def orders(self) -> list:
        order_dates = [
            datetime(1995, 12, 31, 23),
            datetime(1996, 1, 1),
            datetime(1997, 12, 31, 23),
            datetime(1998, 1, 1),
        ]
        return [
            {
                "o_orderkey": key,
                "o_custkey": self.pick(None, *range(32)),
                "o_orderstatus": self.pick(None, "F", "f", "P", "O", "x' OR '1'='1"),
                "o_totalprice": self.double(),
                "o_orderdate": self.pick(None, *order_dates),
                "o_orderpriority": self.pick(None, "1-URGENT", "URGENT ", "urgent"),
            }
            for key in range(400)
        ]

    def lineitem(self) -> list:
        rows = [
            {
                "l_orderkey": self.pick(7, *self.random.sample(range(410), 2)),
                "l_suppkey": self.pick(None, *range(200)),
                "l_linenumber": self.pick(None, 1),
                "l_returnflag": self.pick(None, "A", "a"),
                **{
                    name: self.double()
                    for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
                },
            }
            for _ in range(900)
        ]
        return self.with_repeats(
            [*rows, {"l_orderkey": 1, "l_returnflag": "free", "l_quantity": 0.0}]
        )

    def events(self) -> list:
        def generate_event() -> tuple:
            event_time = self.pick(
                None, self.time(), datetime(2024, 4, 1), datetime(1969, 12, 31, 23, 30)
            )
            user_id = self.pick(None, *range(20))
            event_type = self.pick(None, "view", "View")
            return (
                self.pick(1, 2),
                event_time,
                user_id,
                event_type,
                self.double(),
                self.pick(None, "￿", "𠮷"),
            )

        return self.with_repeats([generate_event() for _ in range(600)])
