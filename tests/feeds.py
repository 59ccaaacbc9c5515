"""Builders for small test inputs. All names, prices, documents and corrupted lines are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import Feed, Market, schemas

START_DATE = date(2024, 10, 1)
FEED_SCHEMAS = {
    "raw_quotes": schemas.RAW_QUOTES_SCHEMA,
    "raw_assets": schemas.RAW_ASSETS_SCHEMA,
    "quote_updates": schemas.QUOTE_UPDATES_SCHEMA,
    "collection_runs": schemas.COLLECTION_RUNS_SCHEMA,
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
}
ASSET_HEADER = ",".join(schemas.ASSET_DESCRIPTION_SCHEMA.names)
QUOTE_HEADER = ",".join(schemas.QUOTE_SCHEMA.names)


def day(number: int) -> date:
    return START_DATE + timedelta(number)


def moment(number: int = 0, **offset: float) -> datetime:
    return datetime.combine(day(number), datetime.min.time(), UTC) + timedelta(**offset)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from mappings or from tuples in schema order. Missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_feed(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping | Sequence]
) -> Feed:
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return Feed(spark, str(folder))


def prices_of(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build a price table from one list of daily prices per id. None omits that day's row."""
    rows = [
        (crypto_id, day(day_index), float(price), price * 1e9, 1e9)
        for crypto_id, prices in series.items()
        for day_index, price in enumerate(prices)
        if price is not None
    ]
    return make_df(spark, schemas.PRICES_SCHEMA, rows)


def make_market(
    spark: SparkSession,
    assets: Sequence[tuple] | None = None,
    **series: Sequence[float | None],
) -> Market:
    """Build a market from price series. By default each id becomes an asset whose symbol is the id in upper case."""
    if assets is None:
        assets = [
            (crypto_id, crypto_id.upper(), crypto_id.title()) for crypto_id in series
        ]
    return Market(
        make_df(spark, schemas.ASSETS_SCHEMA, assets), prices_of(spark, **series)
    )


def prices_from_returns(returns: Iterable[float], start: float = 100.0) -> list[float]:
    """Compound fractional returns into a price series beginning at `start`."""
    prices = [start]
    for change in returns:
        prices.append(prices[-1] * (1 + change))
    return prices


def make_info_body(
    crypto_id: str = "alpha", usd: object = 2.5, **overrides: object
) -> str:
    market_data = {
        name: {"eur": 1, "usd": usd}
        for name in ("current_price", "market_cap", "total_volume")
    }
    payload = {
        "id": crypto_id,
        "symbol": crypto_id[:3],
        "name": crypto_id.title(),
        "market_data": market_data,
    }
    return json.dumps(payload | overrides)


def make_chart_body(
    values: Sequence[float | None], first_day: int = 0, **overrides: object
) -> str:
    points = [
        [int(moment(first_day + n).timestamp() * 1000), value]
        for n, value in enumerate(values)
    ]
    return json.dumps(
        {"prices": points, "market_caps": points, "total_volumes": points} | overrides
    )


def make_landing_rows(
    folders: Mapping[int, Mapping[str, Sequence[str]]],
) -> list[tuple]:
    lines = (
        (folder, name, line)
        for folder, files in folders.items()
        for name, text in files.items()
        for line in text
    )
    return [(line_id, *rest) for line_id, rest in enumerate(lines)]


def make_edge_case_tables(days: int = 130) -> dict[str, list]:
    """Build feed tables covering every supported edge case, with rows in shuffled order."""
    rng = random.Random(7)
    histories = _make_edge_case_histories(rng, days)
    tables = {
        "raw_quotes": _make_edge_case_quotes(rng, histories),
        "raw_assets": _make_edge_case_assets(rng, histories, days),
        "quote_updates": _make_edge_case_updates(rng, histories, days),
        "collection_runs": [
            (
                1,
                moment(100, microseconds=120),
                90,
                ["hot", "walk-1", "hot", "gappy", "late", "Hot", None],
            ),
            (2, moment(101), 30, []),
            (3, moment(102, hours=23), 7, ["twin-a", "twin-b", "hot"]),
            (4, moment(103), 7, ["delisted", "late", "pegged", "negative"]),
            (
                5,
                moment(104),
                1,
                ["dips-to-zero", "dies", "gappy", "orphan", "unquoted"],
            ),
            (6, moment(105), 1, ["newborn", "hot"]),
            (7, moment(106), 1, ["", "🪙", "Ａ"]),
        ],
        "api_responses": _make_edge_case_responses(rng, histories),
        "landing_lines": _make_edge_case_lines(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_histories(
    rng: random.Random, days: int
) -> dict[str, list[float | None]]:
    market_returns = [rng.gauss(0, 0.01) for _ in range(days - 1)]

    def random_walk(volatility: float = 0.03) -> list[float]:
        return prices_from_returns(
            (r + rng.gauss(0, volatility) for r in market_returns),
            10 ** rng.uniform(-3, 4),
        )

    def replace_at(prices: list, value: float | None, *day_indices: int) -> list:
        return [
            value if day_index in day_indices else price
            for day_index, price in enumerate(prices)
        ]

    base_ids = [
        "hot",
        "twin-a",
        "twin-b",
        "orphan",
        "nameless",
        "no-volume",
        "",
        "🪙",
        "Ａ",
        "hot ",
    ]
    histories = {crypto_id: random_walk() for crypto_id in base_ids} | {
        f"walk-{n}": random_walk(0.01 * n) for n in range(1, 9)
    }
    return histories | {
        "wrapped-hot": [price * 2 for price in histories["hot"]],
        "bridged-hot": [price * 4 for price in histories["hot"]],
        "near-hot": [price * (1 + rng.gauss(0, 0.004)) for price in histories["hot"]],
        "pegged": [0.1] * days,
        "steps": [1.0] * 60 + [3.0] * (days - 60),
        "negative": [
            -price if day_index % 17 == 3 else price
            for day_index, price in enumerate(random_walk())
        ],
        "dips-to-zero": replace_at(
            replace_at(random_walk(), 0.0, 0, 40, days - 31, days - 2), None, 41, 42
        ),
        "dies": random_walk()[:110] + [0.0] * 3,
        "gappy": replace_at(random_walk(), None, *range(30, 100), days - 2),
        "late": [None] * 100 + random_walk()[100:],
        "delisted": random_walk()[:50],
        "newborn": [None] * (days - 1) + [5.0],
    }


def _make_edge_case_quotes(
    rng: random.Random, histories: dict[str, list]
) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choices(
            [value, None, 0.0, -value, 10 * value, 7e9], [80, 6, 4, 1, 4, 5]
        )[0]

    def make_quote(crypto_id: str, number: int, price: float | None) -> tuple:
        volume = (
            None
            if crypto_id == "no-volume" and number > 3
            else maybe_corrupt(rng.uniform(1e9, 2e9))
        )
        return (
            crypto_id,
            day(number),
            price,
            maybe_corrupt(rng.uniform(1e9, 9e10)),
            volume,
        )

    daily_prices = [
        (i, n, price)
        for i, prices in histories.items()
        for n, price in enumerate(prices)
        if price is not None
    ]
    hot_key_quotes = [
        make_quote("hot", rng.choice([5, 5, 5, 70, 129]), rng.uniform(1, 2))
        for _ in range(len(daily_prices) // 2)
    ]
    superseded = [
        make_quote(crypto_id, day_index, price * 10)
        for crypto_id, day_index, price in rng.sample(daily_prices, 200)
    ]
    latest = [
        make_quote(*entry) for entry in rng.sample(daily_prices, len(daily_prices))
    ]
    null_price_quotes = [
        make_quote(crypto_id, day_index + 1, None)
        for crypto_id, day_index, _ in rng.sample(daily_prices, 100) * 2
    ]
    quotes = (
        hot_key_quotes
        + superseded
        + latest
        + rng.sample(latest, 50)
        + null_price_quotes
        + [make_quote("hot", 140, None)]
    )
    return [
        (*row, seq * 3 - 500, moment(rng.randrange(135), hours=rng.uniform(0, 24)))
        for seq, row in enumerate(quotes)
    ]


def _make_edge_case_assets(
    rng: random.Random, histories: dict[str, list], days: int
) -> list[tuple]:
    names = {
        crypto_id: (crypto_id.upper(), crypto_id.title())
        for crypto_id in [*histories, "unquoted"]
    } | {
        "hot": ("ZRVN", ' Hot, "quoted"\r\nand \\ broken\n'),
        "wrapped-hot": ("ZRVN", "Wrapped"),
        "twin-a": ("NULL", "Twin"),
        "twin-b": ("NULL", "Twin"),
        "late": ("RELAY", "Second é"),
        "delisted": ("RELAY", "First é"),
        "nameless": ("NAN", None),
    }
    del names["orphan"]
    assets = [
        ("walk-1", "FORMER", "Former"),
        *((i, *pair) for i, pair in names.items()),
        ("walk-2", None, "Broken"),
    ]
    market_values = [None, 0.0, 0.1, 3.0, 2e10, 2e10]
    return [
        (
            *row,
            rng.choice([None, 1, 7]),
            *rng.choices(market_values, k=3),
            seq,
            moment(rng.randrange(days), hours=1),
        )
        for seq, row in enumerate(assets)
    ]


def _make_edge_case_updates(
    rng: random.Random, histories: dict[str, list], days: int
) -> list[tuple]:
    updates = [
        (crypto_id, days + offset, rng.uniform(1, 9))
        for crypto_id in list(histories)[2:]
        for offset in range(2)
    ]
    updates += [
        ("walk-1", 3, 0.0),
        ("walk-2", 90, None),
        ("gappy", 60, 2.0),
        ("dips-to-zero", 40, 1.0),
    ]
    updates += [("fresh", -40, 1.0)] + [
        ("fresh", 5, price) for price in (1.0, 2.0, None, 3.0, 4.0)
    ]
    rows = [
        (
            asset,
            day(n),
            price,
            rng.choice([None, 1e9]),
            rng.uniform(1, 9),
            seq,
            rng.choice([2, 5, 9]),
            moment(days),
        )
        for seq, (asset, n, price) in enumerate(updates, -5)
    ]
    return rows + rows[-8:]


def _make_edge_case_responses(
    rng: random.Random, histories: dict[str, list]
) -> list[tuple]:
    responses = [
        (crypto_id, endpoint, 200, body)
        for crypto_id in ("hot", "walk-1", "gappy", "dies", "twin-a", "fresh", "")
        for attempt in range(3)
        for endpoint, body in (
            (
                "info",
                make_info_body(
                    crypto_id,
                    rng.choice([None, 1e-9, 12]),
                    name=f"Name {attempt} 🪙",
                    market_cap_rank=3,
                ),
            ),
            (
                "market_chart",
                make_chart_body(
                    [p and p * (1 + attempt) for p in histories.get(crypto_id, [])],
                    attempt * 9,
                ),
            ),
        )
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        "[]",
        "null",
        "{}",
        make_info_body()[:-1],
        make_info_body() + "}",
        make_info_body(symbol=5),
    ]
    invalid_bodies += [
        make_info_body(usd="2.5"),
        make_chart_body([1], prices=[]),
        make_chart_body([1], prices=[[1]]),
        make_chart_body(["1"]),
    ]
    responses += [
        ("late", endpoint, 200, body)
        for body in invalid_bodies
        for endpoint in ("info", "market_chart", "Info")
    ]
    responses += [
        ("pegged", "info", status, make_info_body())
        for status in (None, 400, 404, 429, 429, 503)
    ]
    rows = [
        (
            rng.choice([1, 1, 4, 5, 99]),
            crypto_id,
            endpoint,
            status,
            moment(70, minutes=rng.randrange(0, 90, 5)),
            body,
        )
        for crypto_id, endpoint, status, body in responses
    ]
    rng.shuffle(rows)
    return [(response_id, *row) for response_id, row in enumerate(rows + rows[:20])]


def _make_edge_case_lines() -> list[tuple]:
    assets = [
        ASSET_HEADER,
        'a,NULL,"A, ""the"" coin",12.0,1e-3,NaN,',
        "",
        "b, B ,Bé\\,,.5,5.,+1",
    ]
    quotes = [
        QUOTE_HEADER,
        "a,2025-01-01,0,1,1",
        "a,2025-01-02,,1,1",
        "a,2025-01-02 17:45:09,2,,",
    ]
    quotes += ["a,2025-01-05,3,1,1"]

    def make_folder(
        asset_lines: list[str], quote_lines: list[str]
    ) -> dict[str, list[str]]:
        return {"crypto_info.csv": asset_lines, "price_history.csv": quote_lines}

    bad_assets = [
        'c,C,"open,1,1,1,1',
        "c,C,C,1.5,1,1,1",
        "c,C,C,3000000000,1,1,1",
        "c,C,C,1,inf,1,1",
    ]
    bad_assets += [ASSET_HEADER, "c"]
    bad_quotes = [
        "a,2025-02-30,1,1,1",
        "a,2025-1-2,x,1,1",
        "a,2025-01-09, 1,1,1",
        "a,2025-01-09,1e999,1,1",
    ]
    bad_quotes += ["a,,1,1,1,1"]
    folders = [
        make_folder(assets, quotes + ["unknown,2025-01-01,1,1,1"]),
        make_folder(
            assets,
            ['volume,row,"date",price,crypto_id,market_cap', "1,x,2025-01-01,2,a,3"],
        ),
        make_folder([ASSET_HEADER], [QUOTE_HEADER]),
        make_folder(assets, []),
        {"notes.txt": ["nothing to load"]},
        make_folder(assets, ["crypto_id,date,price"]),
        make_folder(["", *assets], quotes),
        make_folder(assets + bad_assets + assets[1:], quotes + bad_quotes),
        make_folder(assets + assets[1:2], quotes),
        make_folder(assets + ["c,,C,1,1,1,1"], quotes),
        *(
            make_folder(assets, [*quotes, line])
            for line in ("a,2025-01-05,NaN,1,1", ",2025-01-05,1,1,1", "a,,1,1,1")
        ),
    ]
    return make_landing_rows(dict(enumerate(folders)))
