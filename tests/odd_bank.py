"""Generate a small bank dataset with edge cases and hot keys that hold a third of the rows.

All names, addresses and malformed files here are synthetic test data.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.tables import day, write_tables

BALANCES = [
    None,
    "",
    " ",
    "\t",
    "0",
    "-0",
    "+7",
    "007",
    " 5",
    "5 ",
    "\t5\r\n",
    "\x0b5\x0c",
    "\x1f5",
    "5\xa0",
    "12.00",
    "12.7",
    "1e5",
    "1,204",
    "- 5",
    "--5",
    "+",
    "n/a",
    "٣٤٠",
    "１２",
    "5000000000",
    "9223372036854775808",
    "0" * 30 + "42",
    "-9007199254740993",
]
NUMBERS = [
    "+007",
    "-3",
    "5A",
    " 5",
    "5 ",
    "5\n",
    "12-14",
    "No. 4",
    "",
    "１２",
    "2147483647",
    "2147483648",
]
COUNTRIES = [
    "British Virgin Islands",
    "BRİTİSH VİRGİN İSLANDS",
    "brıtıſh vırgın ıſlandſ",
    "BVI",
    " b.v.i. ",
    "British Virgin Islands ",
    "British Virgin Islands\n",
    "US Virgin Islands",
    "Pellamy Isles",
    "PELLAMY İSLES",
    "Pelamy Isle",
    "Sélunde",
    "Se\u0301lunde",
    "selunda",
    "Тавроск",
    "Тавросх",
    "",
]
WHOLE_ADDRESSES = [
    None,
    "",
    " ",
    ", ",
    ", , , ",
    "1, , , ",
    "1, , , , x",
    "N/A",
    "no fixed address",
    "7",
    "1, Elm Row, Town, , ",
    "1,Elm Row,Town,BVI",
    "12 Elm Row, Town, Sélunde",
    "Flat 3",
    "SUITE 9, 4, A, B, BVI",
    "1, Flat 2, Elm Row, Town, British Virgin Islands",
    "1, a\nb, c\r\nd, British Virgin Islands",
    '2, "Old" Row\\, Town, British Virgin Islands, , ',
    "1,, a,,  b, c, British Virgin Islands",
    "3, Long Row, Town, Sélunde, " + "care of someone " * 60,
    "3, Long Row, Town, Sélunde, " + "care of someone " * 60 + "x",
]
FORENAMES = [
    "Ann",
    "Anna",
    "ANNA ",
    "Hanna",
    "Änna",
    "A\u0308nna",
    "Ан",
    "Анн",
    "𝒜nn",
    "Bo",
    "Bob",
]
SURNAMES = [
    "Lee",
    "Lee",
    "Lee",
    "Leee",
    " lee",
    "Kay",
    'O"Kay, Jr',
    "Two\nLines",
    "#1",
    "\ufeffX",
]
SPELLINGS = [
    ("BRITISH VIRGIN ISLANDS", "British Virgin Islands"),
    ("BVI", "British Virgin Islands"),
    ("B.V.I.", "British Virgin Islands"),
    ("PELLAMY ISLES", "Pellamy Isles"),
    ("SÉLUNDE", "Sélunde"),
    ("SELUNDE", "Sélunde"),
    ("ТАВРОСК", "Tavrosk"),
]
RISKS = [
    ("British Virgin Islands", 100),
    ("Pellamy Isles", 35),
    ("Tavrosk", 35),
    ("Esketh", 10),
]
HEADERS = {
    "customers": ["customerId", "forename", "surname"],
    "accounts": ["customerId", "accountId", "balance"],
    "addresses": ["addressId", "customerId", "address"],
}
DAMAGED_LINES = [
    "",
    " ",
    ",",
    ",,,,,",
    '"',
    '""',
    '"",""',
    'a"b,c,d',
    '"a"b,c,d',
    '"a,b,c',
    ' "a",b,c',
    "C1",
    '"""",x,"y"""',
    "a\rb,c,d",
    "a,b,c\r",
    '"' + 'x""' * 3000 + '",b,c',
]
DAMAGED_FILES = [
    "",
    "\ufeff",
    "\r\n\n",
    "\r",
    "\ufeff\ufeffcustomerId,forename,surname\nC1,a,b",
    "\ufeff\r\n\ncustomerId,forename,surname\n\nC1,a,b\r",
    "customerId,forename\nC1,a",
    "customerId,forename,surname",
    "customerId,forename,surname,SURNAME\nC1,a,b,c",
    'customerId,forename,surname,"x\nC1,a,b\n"',
    "customerId, forename,surname\nC1,a,b",
    ",surname,,forename,customerId,\n,b,,a,C1,\n,surname,,forename,customerId,",
]


class _RandomDataGenerator:
    """Generate reproducible random IDs and values from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def hot(self, default, key):
        return self.mostly(default, [key], 1 / 3)

    def serial(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.random.randrange(cardinality)}"

    def customer_id(self) -> str | None:
        return self.mostly(
            self.serial("C", 260), [None, "", "c7", " C8 ", "nobody"], 0.06
        )

    def customer(self) -> tuple:
        names = [self.random.choice(choices) for choices in (FORENAMES, SURNAMES)]
        return (
            self.customer_id(),
            *[self.mostly(name, [None, "", "  "], 0.06) for name in names],
        )

    def account(self) -> tuple:
        balance = self.mostly(str(self.random.randrange(-20, 100)), BALANCES, 0.08)
        return (
            self.customer_id(),
            self.mostly(self.serial("A", 2500), [None], 0.03),
            balance,
        )

    def address(self) -> tuple:
        tokens = [
            self.mostly(self.serial("", 6), NUMBERS, 0.1),
            self.random.choice(
                ["Elm Row", "Elm  Row", "Elms Row", "Élm Row", "Oak Way", ""]
            ),
            self.random.choice(["Town", " town", "Down", ""]),
            self.mostly("Sélunde", COUNTRIES, 0.5),
        ]
        text = self.mostly(", ".join(tokens), WHOLE_ADDRESSES, 0.12)
        return (
            self.mostly(self.serial("D", 300), [None], 0.05),
            self.customer_id(),
            text,
        )

    def log(
        self, existing_records: list[tuple], make_record, key_size: int, hot_key: tuple
    ) -> list[tuple]:
        """Generate a change log with timestamp ties, late and duplicate events, and deletes of unknown keys."""
        changes = []
        for change_id in range(1, 400):
            record = self.mostly(
                self.random.choice(existing_records[:120]), [make_record()]
            )
            key = self.hot(record[:key_size], hot_key)
            changed_at = day(
                self.random.choice([0, 30, 31, 34, 67, 130]) + self.random.randrange(4)
            )
            changed_at += timedelta(seconds=self.mostly(0, [0.000001, 9000], 0.4))
            delay = timedelta(hours=self.mostly(1, [1.01, 29 * 24], 0.3))
            deleted = self.random.random() < 0.2
            values = (None,) * (3 - key_size) if deleted else make_record()[key_size:]
            if None not in key:
                changes.append(
                    (change_id, changed_at, changed_at + delay, deleted, *key, *values)
                )
        return changes + changes[::9] + changes[:1] * 40

    def file(self, feed: str, make_record) -> str:
        column_order = self.random.sample(range(3), 3)
        quote_all = self.random.random() < 0.3

        def format_field(value: str | None) -> str:
            text = value or ""
            return (
                '"' + text.replace('"', '""') + '"'
                if quote_all or {*text} & {*',"'}
                else text
            )

        header = self.mostly(HEADERS[feed], [[name.upper() for name in HEADERS[feed]]])
        records = [header, *(make_record() for _ in range(25))]
        header_line, *lines = [
            ",".join(format_field(record[i]) for i in column_order)
            for record in records
        ]
        lines = [self.mostly(line, DAMAGED_LINES) for line in lines]
        bom = self.mostly("", ["\ufeff"])
        line_ending = self.random.choice(["\n", "\r\n"])
        return bom + line_ending.join([header_line, *lines])

    def files(self) -> list[tuple]:
        factories = {
            "customers": self.customer,
            "accounts": self.account,
            "addresses": self.address,
        }
        files = [
            (feed, self.file(feed, make_record))
            for feed, make_record in factories.items()
            for _ in range(8)
        ]
        files += [("customers", content) for content in DAMAGED_FILES]
        files += [
            ("loans", files[0][1]),
            ("accounts", files[0][1]),
            *files[::5],
            *files[9:10] * 35,
        ]
        return [
            (i, feed, f"{i}.csv", day(i), text) for i, (feed, text) in enumerate(files)
        ]

    def branch_document(
        self, document_id: int, accounts: list, addresses: list
    ) -> tuple:
        customer = self.hot(self.customer(), ("C3", "Bo", self.random.choice(SURNAMES)))

        def inject_edge_cases(records: list[tuple]) -> list | None:
            elements = [self.mostly(record, [None, records[0]]) for record in records]
            return self.mostly(elements, [None, []])

        account_rows = [row for row in accounts if row[0] == customer[0]][:3] + [
            self.account()
        ]
        address_rows = [row for row in addresses if row[1] == customer[0]][:3] + [
            self.address()
        ]
        account_rows = [
            (*row[:2], self.mostly(self.random.randrange(-5, 50), [None]))
            for row in account_rows
        ]
        address_rows = [(*row[:2], self.address()[2]) for row in address_rows]
        size = self.random.randrange(1, 5)
        return (
            document_id,
            *customer,
            inject_edge_cases(account_rows[:size]),
            inject_edge_cases(address_rows[:size]),
        )


def write_edge_case_bank(data_dir: Path, seed: int = 0) -> str:
    """Write all tables and return the data directory."""
    generator = _RandomDataGenerator(seed)
    customers = [generator.customer() for _ in range(330)]
    customers += customers[:20] + [(None, f"Name{i}", "Lee") for i in range(60)]
    accounts = [generator.account() for _ in range(500)] + [
        ("C1", "A1", text) for text in BALANCES
    ]
    accounts += [("pool", *generator.account()[1:]) for _ in range(1100)] + [
        ("pool", "A5", "5")
    ] * 1000
    accounts += [("C2", f"N{i}", str(i % 7)) for i in range(80)]
    accounts += [
        (generator.serial("C", 130), generator.serial("J", 2), "1") for _ in range(260)
    ]
    addresses = [generator.address() for _ in range(330)]
    addresses += [
        ("D1", generator.customer_id(), text) for text in WHOLE_ADDRESSES
    ] + addresses[:15]
    office_address = "9, Agent Row, Road Town, British Virgin Islands"
    addresses += [
        (f"O{i}", generator.serial("C", 60), office_address) for i in range(170)
    ]
    # Two placeholder IDs, each with many names and addresses.
    for placeholder_id in ("C5", "unknown"):
        customers += [
            (placeholder_id, f"Bo{i}", (placeholder_id, "Lee")[i % 2])
            for i in range(45)
        ]
        home_addresses = [f"{i}, Long Row, Town, Sélunde" for i in range(40)]
        addresses += [("P1", placeholder_id, address) for address in home_addresses]
        addresses += [
            ("P2", generator.customer_id(), address) for address in home_addresses
        ]
    customer_ids = [f"C{i}" for i in range(270)]

    def random_bool() -> bool:
        return generator.random.random() < 0.4

    return write_tables(
        data_dir,
        raw_customers=customers,
        raw_accounts=accounts,
        raw_addresses=addresses,
        customer_updates=generator.log(customers, generator.customer, 1, ("C4",)),
        account_updates=generator.log(accounts, generator.account, 2, ("C2", "N1")),
        address_updates=generator.log(addresses, generator.address, 2, ("O1", "C2")),
        feed_files=generator.files(),
        branch_documents=[
            generator.branch_document(i, accounts, addresses) for i in range(-5, 150)
        ],
        country_spellings=SPELLINGS,
        risk_countries=RISKS,
        review_labels=[
            (customer_id, random_bool(), random_bool()) for customer_id in customer_ids
        ],
        match_labels=[
            (
                i,
                *generator.random.choices(customer_ids, k=2),
                random_bool(),
                random_bool(),
            )
            for i in range(150)
        ],
    )
