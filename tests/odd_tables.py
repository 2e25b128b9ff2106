"""Generate small tables in which nearly every row is an edge case.

All names, numbers and malformed lines are synthetic. Values are sampled from small pools so that
ties, duplicates, overlaps and nulls occur together. Each entity type has one hot key.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP

CARDS = ["c1", "c1", "c1", "c2", "c3", "c4", "c5"]
ACCOUNTS = ["a1", "a1", "a2", "a3", "a4"]
CLIENTS = [1, 1, 2, 3, 4, 5, 6]
TERMINALS = ["t1", "t1", "t2", "t3", "t4", "t5"]
PASSPORTS = ["p1", "p2", "p2 ", "p3", "p4", "p5", "p6", "p7"]
RESULTS = ["REJECT"] * 8 + ["SUCCESS"] * 4 + ["reject", "SUCCESS ", None]
AMOUNTS = [
    "12,50",
    "13",
    " 7,1 RUB",
    "5.20",
    "-3,125",
    "1 250,00",
    "0",
    "9" * 15 + ",995",
]
BAD_AMOUNTS = ["", "abc", "1,", ",5", "1e3", "+4", "1.204,10", "9" * 16, "١٢", "7\t1"]
BAD_TIMES = [
    "",
    "2024-02-30 10:00:00",
    "2024-3-1 10:00:00",
    "2024-03-01",
    "2024-03-01 24:00:00",
]
FILE_DAYS = ["28022024", "29022024", "01032024", "02032024", "10032024"]
BAD_FILE_SUFFIXES = [
    "_30022024.txt",
    "_1032024.txt",
    "_01032024_copy.txt",
    "01032024",
    "_01030000",
]

# The last timestamp falls in the daylight saving time gap of the test time zone.
_BUSY_TIMES = [
    datetime(2024, 1, 31, 23),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 1, 23),
    datetime(2024, 3, 10, 2),
]
_WATERMARK = datetime(2024, 2, 29, 22)


def generate_edge_case_tables(seed):
    """Return rows for every input and warehouse table, keyed by table name."""
    generator = _TableGenerator(Random(seed))
    padded_cards = [f"{card}  " for card in CARDS] + [" c2"]
    return {
        "inbox_lines": generator.lines(),
        "inbox_sheet_rows": generator.sheet_rows(),
        "bank_cards": generator.changes([*padded_cards[:-2], "c6  "], generator.card),
        "bank_accounts": generator.changes([*ACCOUNTS[:-1], "a5"], generator.account),
        "bank_clients": generator.changes([*CLIENTS[:-1], 7], generator.client),
        "fct_transactions": generator.stored_transactions(),
        "fct_passport_blacklist": [generator.blacklisting() for _ in range(5)],
        "dim_cards_hist": generator.history(padded_cards, generator.card),
        "dim_accounts_hist": generator.history(ACCOUNTS, generator.account),
        "dim_clients_hist": generator.history(CLIENTS, generator.client),
        "dim_terminals_hist": generator.history(TERMINALS, generator.terminal),
        "load_watermarks": [
            ("transactions", datetime(2024, 2, 29)),
            ("passport", datetime(2024, 3, 20)),
            ("terminals", datetime(2024, 2, 28)),
            ("cards", _WATERMARK),
            ("clients", _WATERMARK),
            ("rates", _WATERMARK),
        ],
    }


class _TableGenerator:
    def __init__(self, rng):
        self.random = rng

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def time(self, base_times=_BUSY_TIMES):
        offset = timedelta(minutes=5 * self.random.randrange(30))
        jitter = timedelta(microseconds=self.mostly(0, -1, 1, -500_000, -1_000_000))
        return self.pick(*base_times) + offset + jitter

    def card(self):
        return (self.mostly(self.pick(*ACCOUNTS), None, "a5"),)

    def account(self):
        return (
            self.pick(None, MAX_TIMESTAMP, *_BUSY_TIMES),
            self.mostly(self.pick(*CLIENTS), None, 7),
        )

    def client(self):
        return (
            self.mostly("Ёлкина", "Яшин", None),
            "Аня",
            self.pick(None, None, "O'Hara"),
            self.mostly(date(1980, 5, 1), None),
            self.mostly(self.pick(*PASSPORTS), None),
            self.mostly(None, self.time()),
            self.mostly(None, "p1", "+0 1"),
        )

    def terminal(self):
        city = self.pick(
            "Омск", "Омск", "Омск", "Тула", self.pick("ОМСК", "Омск ", None)
        )
        return (self.mostly("POS", "ATM", None), city, self.mostly("Main St", None))

    def history(self, keys, make_attributes):
        rows = []
        for key in keys:
            change_times = {
                self.mostly(self.time(_BUSY_TIMES[:2]), self.time()) for _ in range(3)
            }
            starts = sorted(
                [MIN_TIMESTAMP, *change_times][self.mostly(0, 1) : self.pick(2, 3, 4)]
            )
            ends = [start - timedelta(seconds=1) for start in starts[1:]] + [
                MAX_TIMESTAMP
            ]
            for start, end in zip(starts, ends, strict=True):
                end = self.mostly(end, None, MAX_TIMESTAMP, self.time())
                version = (key, *make_attributes(), start, end, self.mostly("N", "Y"))
                rows += [version] * self.mostly(1, 2, 3)
        return rows

    def changes(self, keys, make_attributes):
        states = [make_attributes() for _ in range(4)]
        times = [self.time() for _ in range(14)]
        rows = []
        for _ in range(40):
            created = self.pick(MIN_TIMESTAMP, self.pick(*times))
            updated = self.mostly(self.pick(*times), None, _WATERMARK)
            rows += [
                (self.pick(*keys), *self.pick(*states), created, updated)
            ] * self.mostly(1, 2)
        return rows

    def stored_transactions(self):
        rows = [self.stored_transaction(trans_id) for trans_id in range(260)]
        return rows + [(f"{row[0]} again", *row[1:]) for row in rows[:20]]

    def stored_transaction(self, trans_id):
        return (
            str(trans_id),
            self.mostly(self.time(_BUSY_TIMES[:2]), self.time()),
            self.mostly(self.pick(*CARDS), None, "c1 ", "c6"),
            self.pick("PAYMENT", "WITHDRAW", None),
            Decimal(self.mostly(self.random.randrange(-2, 9), "9999999999999999.99")),
            self.pick(*RESULTS),
            self.mostly(self.pick(*TERMINALS), None, "t6"),
            self.pick(
                datetime(2024, 1, 31), datetime(2024, 2, 1), datetime(2024, 3, 2)
            ),
            self.mostly(None, datetime(2024, 2, 29)),
        )

    def blacklisting(self):
        return (
            self.pick("p1", "p3", "p8"),
            self.pick(None, date(2024, 2, 1), date(2024, 3, 1)),
            self.pick(datetime(2024, 1, 1), datetime(2024, 3, 10)),
            self.pick(None, datetime(2024, 2, 1), datetime(2024, 4, 1)),
        )

    def line(self):
        fields = [
            self.mostly(str(self.random.randrange(230, 330)), "", "300"),
            self.mostly(f"{self.time():%Y-%m-%d %H:%M:%S}", *BAD_TIMES),
            self.mostly(self.pick(*AMOUNTS), *BAD_AMOUNTS),
            self.mostly(self.pick(*CARDS), "", "c6"),
            self.pick("PAYMENT", '"REFUND', ""),
            self.pick(*RESULTS) or "",
            self.mostly(self.pick(*TERMINALS), "", "t6"),
        ]
        return ";".join(
            self.mostly(fields, fields[:-1], [*fields, ""], [""], [" "], [""] * 7)
        )

    def lines(self):
        names = [
            f"transactions{part}_{day}.txt"
            for day in FILE_DAYS
            for part in ("", "_extra")
        ]
        names += [f"transactions{suffix}" for suffix in BAD_FILE_SUFFIXES]
        names += ["Transactions_01032024.txt", "notes.txt", "terminals_05032024.txt"]
        header_only = [("transactions_11032024", 1, "﻿id;time")]
        return header_only + [
            (name, n, self.line()) for name in names for n in range(1, 26)
        ]

    def sheet_rows(self):
        def make_blacklist_cells():
            entry_date = self.mostly(
                f"2024-02-0{self.pick(1, 2, 3)}", "2024-02-30", "2024-2-1", None
            )
            return [
                entry_date,
                self.mostly(self.pick("p1", "p2", "p8", "p9"), "", "p5", "p6 "),
            ]

        def make_terminal_cells():
            return [
                self.mostly(self.pick(*TERMINALS), "", None, "t6"),
                *self.terminal(),
            ]

        rows = [("terminals_12032024.xlsx", "terminals", 1, ["id"])]
        for feed, sheet, make_cells in (
            ("passport_blacklist", "blacklist", make_blacklist_cells),
            ("terminals", "terminals", make_terminal_cells),
        ):
            suffixes = [
                f"{part}_{day}.xlsx" for day in FILE_DAYS for part in ("", "_b")
            ]
            for suffix in [*suffixes, BAD_FILE_SUFFIXES[0]]:
                rows.append((feed + suffix, "draft", 2, make_cells()))
                for row_no in range(1, 7):
                    cells = make_cells()
                    cells = self.mostly(
                        cells, [], ["", None], cells[:1], [*cells, "surplus"]
                    )
                    rows.append((feed + suffix, sheet, row_no, cells))
        return rows
