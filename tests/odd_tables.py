"""Small input tables covering edge cases. All rows, including the malformed ones, are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellarflow import presets
from tests.support import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SHOP_LINES = [
    None,
    "",
    ",",
    " ",
    ",,,,,,,,",
    "Short,Red Wine",
    "Long,White,$19.99,750,4.5,120,Riesling from Germany,11.99,x,extra,more",
    'Quoted,Red Wine,"$1,299.00",750,4.2,120,Merlot from Napa,13.5,x',
    '"Hill, ""Old"" Vines",pink,"$20",750,2.5,40,"Syrah from Rhône, France",14,""',
    'Open "quote,Red,50,750,3.5,39,Merlot from RHÔNE,5,a,b',
    "Junk,Sparkling Red,12d,750,NaN,inf,Bordeaux Blend from Napa,13.5%,",
    "Edges,Pink and Rosé,\xa0+12\t,750,-.5,35., Merlot\xa0 from Chile,1e2,",
    "Huge,Champagne,1e999,750,750,9223372036854775808,Napa,0x10,",
    "Negative,Prosecco,-1,750,0,-300.9, from Spain,0,",
    "Wide,white,１２,750,4.4,1e30,napa,4.99,",
    "Semi;colon,dry rosé,199.99,750,5,20000,merlot from Rhone,12,",
    "Broken\nline,Red,200,750,4,900,US,12,ends\r\nhere\r",
    "NA,White,49.99,750,3,500,Riesling FROM Austria,13.99,\\",
    ",White,10,750,3,500,Riesling from Italy from Spain,15,",
    *["Twin,Red,25,750,4.1,300,Merlot from Tuscany,12.5,"] * 3,
]
DESCRIPTIONS = [
    None,
    "",
    "   ",
    "NA",
    "It is what it is.",
    "Red fruit, red FRUIT and the red fruit of a rosé; off-dry.",
    'A "quoted" note\\ with\ta tab,\r\na break\nand rose\u0301 in two pieces.',
    "oak oak oak oak",
    "ξηρό κρασί 辛口 ワイン 🍷 snake_case 2019 ½½ x 𝒜 𝒜𝒜",
    " ".join(f"word{i % 700} plum" for i in range(3000)) + " lastword",
]
NOTES = [
    "red",
    "fruit",
    "oak",
    "plum",
    "crisp",
    "lime",
    "the",
    "smoke",
    "and",
    "cherry",
    "honey",
    "bright",
]
VARIETIES = [
    "Merlot",
    "Merlot",
    "Merlot",
    "Riesling",
    "Syrah",
    "merlot",
    " MERLOT\xa0",
    "Unlisted",
    "",
    "NA",
    None,
]
PLACES = ["Napa", "France", "Rioja", "Austria", "south africa", "Chile ", "", None]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows keyed by table name. Ratings are skewed: one wine and one user each account for about a third."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_listing(name: str) -> str:
        color = choice(["Red", "White", "Sparkling", "rosé"])
        origin = f"{choice(VARIETIES[:5])} from {choice(PLACES[:5])}"
        price = choice([9, 30, 80])
        avg_rating = choice([3.1, 4.4])
        n_ratings = choice([0, 90, 700])
        abv = choice([0, 11, 15])
        return f"{name},{color},${price},750,{avg_rating},{n_ratings},{origin},{abv},"

    def make_persona() -> tuple:
        return tuple(
            choice([*facet.values[:3] * 4, None, "", "Other", "NA", "Medium"])
            for facet in presets.FACETS
        )

    def make_review(description: str | None) -> tuple:
        price = choice(
            [
                None,
                math.nan,
                math.inf,
                -math.inf,
                0.0,
                -3.0,
                19.99,
                20.0,
                35.5,
                50.0,
                199.0,
                200.0,
                1e10,
            ]
        )
        title = choice(["One", "Two, too", ' "Three" ', "", "null", None])
        return (
            title,
            choice(VARIETIES),
            choice(PLACES),
            price,
            choice([None, 80, 87, 100]),
            description,
        )

    def make_description() -> str:
        return " ".join(rng.choices(NOTES, k=rng.randint(1, 12)))

    names = [f"Wine {i}" for i in range(45)]
    edge_case_names = ["Twin", "twin", "Twin ", "Junk", "NA", "", None, "Gone"]
    users = [f"user_{i}" for i in range(1, 22)]
    users += ["user_007", "User_5_app2", "guest", "", "NA", "u" + "9" * 25]

    def make_rating() -> tuple:
        user = "user_3" if rng.random() < 1 / 3 else choice(users)
        item = "House" if rng.random() < 1 / 3 else choice(names + edge_case_names)
        return user, item, choice([1, 2, 3, 3, 4, 4, 4, 4, 5, 5, None, 0, 10, -1])

    def make_timestamp() -> datetime:
        offset = timedelta(
            hours=12 * rng.randrange(6), microseconds=choice([-1, 0, 0, 1])
        )
        return datetime(2025, 3, 1, tzinfo=UTC) + offset

    lines = (
        SHOP_LINES
        + [make_listing(name) for name in names]
        + [make_listing("House") for _ in range(30)]
    )
    events = [
        (
            i,
            *make_rating(),
            choice([None, make_timestamp(), make_timestamp()]),
            make_timestamp(),
        )
        for i in range(150)
    ]
    events.append((150, "newcomer", "New wine", 5, None, make_timestamp()))
    changes = [
        (
            i,
            3 * rng.randrange(70, 100),
            make_timestamp(),
            rng.random() < 0.3,
            *make_review(make_description()),
        )
        for i in range(70)
    ]
    return {
        "shop_lines": [(7 * i - 14, line) for i, line in enumerate(lines)],
        "wine_reviews": [
            (3 * i, *make_review(text))
            for i, text in enumerate(
                DESCRIPTIONS * 2 + [make_description() for _ in range(70)]
            )
        ],
        "wine_ratings": [
            (i, *make_rating(), *make_persona())
            for i in rng.sample(range(2**40, 2**40 + 5000), 700)
        ],
        "personas": [(user, *make_persona()) for user in [*users[2:], "idle"]],
        "rating_feed": events + rng.choices(events, k=30) + events[:1] * 60,
        "review_changes": changes + rng.choices(changes, k=20),
        "stop_words": [(word,) for word in ["it", "is", "what", "the", "and", "of"]],
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name in TABLES:
        write_table(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, TABLES[name].split(","))
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")
