"""Generate a small test archive of edge-case rows. All data, including the corrupted messages, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import write_archive
from tickframe.schemas import KLINES, QUOTES, TRADES

FREQUENT_SYMBOLS = ["KORVAQSD", "KORVAQSD", "ELMIXQSD", "korvaqsd", "007", "é/ネ=%41 "]
RARE_SYMBOLS = [
    "KORVAQSD ",
    "__HIVE_DEFAULT_PARTITION__",
    "..",
    "*",
    "X" * 400,
    "",
    None,
]
EDGE_CASE_NUMBERS = [None, 0.0, -2.5, math.nan, math.inf, -math.inf]
EDGE_CASE_TIMES = [
    None,
    "",
    "2026-02-30 00:00:00",
    "2026-01-01T00:00:00",
    "2026-01-01 24:00:00",
    " 2026-01-01 00:00:00",
]
EDGE_CASE_IDS = [None, "", "007", "-1", "1.0", "+5", "5 ", "٥", "9" * 19, "12\n"]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    '{"symbol": "A"} x',
    "{'symbol': 'A'}",
    "{}",
    "{}{}",
]

# Generated data starts shortly before each of these timestamps; each is a boundary for at least one query.
BOUNDARY_TIMES = [
    datetime(2025, 12, 5),
    datetime(2025, 12, 5, 12),
    datetime(2026, 1, 1),
    datetime(2026, 1, 4),
]


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def odd(self, value: object, edge_cases: list, probability: float = 0.02) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else value
        )

    def symbol(self) -> str | None:
        return self.odd(self.random.choice(FREQUENT_SYMBOLS), RARE_SYMBOLS, 0.03)

    def moment(self, boundaries: list[datetime] = BOUNDARY_TIMES) -> datetime:
        offset_seconds = self.random.choice(
            [self.random.randrange(-900, 900), 60 * self.random.randrange(-15, 15)]
        )
        jitter = timedelta(
            microseconds=self.random.choice([0, 0, 1, -1, 1_000, 250_000])
        )
        return (
            self.random.choice(boundaries) + timedelta(seconds=offset_seconds) + jitter
        )

    def price(self, timestamp: datetime) -> float:
        return round(100 + math.sin(timestamp.minute) + self.random.gauss(0, 0.4), 2)

    def size(self) -> float:
        return self.odd(self.random.randrange(1, 64) / 4, EDGE_CASE_NUMBERS)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def trades(
        self, count: int, boundaries: list[datetime] = BOUNDARY_TIMES
    ) -> list[dict]:
        ids = [
            0,
            10**18 - 1,
            *self.random.sample(range(2**20 - count, 2**20 + count), count),
        ]
        timestamps = [
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
            *(self.moment(boundaries) for _ in ids),
        ]
        trades = [
            {
                "event_time": self.odd(
                    f"{timestamp:%F %T.%f}",
                    [time and f"{time}.000000" for time in EDGE_CASE_TIMES],
                ),
                "symbol": self.symbol(),
                "side": self.odd(
                    self.random.choices(["BUY", "SELL"], [timestamp.minute, 9])[0],
                    [None, "buy", "ö" * 900],
                ),
                "price": self.odd(
                    self.price(timestamp), [*EDGE_CASE_NUMBERS, 150.0, 50.0], 0.04
                ),
                "quantity": self.size(),
                "trade_id": str(trade_id),
            }
            for trade_id, timestamp in zip(ids, timestamps)
        ]
        return trades + [
            {**trades[1], "trade_id": trade_id} for trade_id in EDGE_CASE_IDS
        ]

    def candle(self, symbol: str | None, start: datetime, interval: str) -> dict:
        open_price = self.price(start)
        close_price = 5.0 if symbol == "007" else self.price(start)
        prices = {
            "open": open_price,
            "close": close_price,
            "high": max(open_price, close_price) + 0.1,
            "low": min(open_price, close_price),
        }
        return {
            "event_time": self.odd(
                f"{start + timedelta(seconds=self.random.choice([30, 60])):%F %T.%f}",
                EDGE_CASE_TIMES,
            ),
            "symbol": symbol,
            "kline_interval": interval,
            "open_time": f"{start:%F %T}",
            "close_time": f"{start + timedelta(seconds=59):%F %T}",
            **{
                f"{name}_price": self.odd(price, EDGE_CASE_NUMBERS)
                for name, price in prices.items()
            },
            "volume": self.size(),
            "trade_count": self.odd(self.random.randrange(4), [None]),
            "is_closed": self.random.random() > 0.03,
        }

    def candles(self, boundaries: list[datetime] = BOUNDARY_TIMES) -> list[dict]:
        offsets = [*range(-15, 15), 15.5, 16.5, 75, 137]
        starts = [
            boundary + timedelta(minutes=minute)
            for boundary in boundaries
            for minute in offsets
            if minute != 7
        ]
        candles = [
            self.candle(symbol, start, interval)
            for symbol in dict.fromkeys(FREQUENT_SYMBOLS + RARE_SYMBOLS)
            for start in starts
            for interval in ("1m", "5m")
            if self.random.random()
            < (0.95 if symbol in FREQUENT_SYMBOLS and interval == "1m" else 0.03)
        ]
        return candles + [{**candles[0], "open_time": time} for time in EDGE_CASE_TIMES]

    def quotes(
        self, count: int, boundaries: list[datetime] = BOUNDARY_TIMES
    ) -> list[dict]:
        quotes = {}
        for _ in range(count):
            timestamp = self.moment(boundaries)
            bid = 100 + self.random.randrange(16) / 8
            key = (
                self.symbol(),
                self.odd(str(self.random.randrange(count)), EDGE_CASE_IDS),
                timestamp,
            )
            quotes[key] = {
                **dict(zip(("symbol", "update_id", "event_time"), key)),
                "bid_price": self.odd(bid, EDGE_CASE_NUMBERS),
                "bid_qty": self.size(),
                "ask_price": self.odd(
                    bid + self.random.randrange(-1, 6) / 8, EDGE_CASE_NUMBERS
                ),
                "ask_qty": self.size(),
            }
        return list(quotes.values())

    def inserts(self, trades: list[dict]) -> list[dict]:
        defaults = {"symbol": "", "side": "", "trade_id": 0, "price": 0, "quantity": 0}
        rows = [{**defaults, "event_time": datetime(1970, 1, 1)}]
        for trade in trades:
            if None not in trade.values() and trade["trade_id"] not in EDGE_CASE_IDS:
                event_time = _parse_event_time(trade) or self.moment()
                truncated_time = event_time.replace(
                    microsecond=event_time.microsecond // 1000 * 1000
                )
                rows += [
                    {
                        **trade,
                        "event_time": self.odd(truncated_time, [self.moment()], 0.05),
                        "trade_id": int(trade["trade_id"]),
                        "price": self.odd(trade["price"], [1.0], 0.1),
                    }
                    for _ in range(self.random.randrange(3))
                ]
        return [
            {**row, "insert_id": insert_id}
            for insert_id, row in enumerate(self.with_repeats(rows), start=-5)
        ]

    def messages(self, topic: str, records: list[dict]) -> list[dict]:
        messages = [
            {
                "time": _parse_event_time(record),
                "value": _to_json(record, self.random.random() < 0.03),
            }
            for record in records
        ]
        messages += [
            {"time": None, "value": text and text.encode()} for text in MALFORMED_JSON
        ]
        messages.append({"time": None, "value": b'{"symbol": "\xc3("}'})
        delays = [
            timedelta(seconds=seconds) for seconds in (0, 0, 0, 0, 0, 1, 5, 30, 900)
        ]
        earliest_arrival = BOUNDARY_TIMES[-1] - timedelta(hours=1)
        arrivals = [
            (
                max(message["time"] or self.moment(), earliest_arrival)
                + self.random.choice(delays),
                message,
            )
            for message in self.with_repeats(messages)
        ]
        return [
            {
                "msg_key": self.random.choice([b"A", b"B", None]),
                "msg_value": message["value"],
                "topic": topic,
                "msg_partition": self.random.randrange(3),
                "msg_offset": offset,
                "msg_time": time,
            }
            for offset, (time, message) in enumerate(
                sorted(arrivals, key=lambda pair: pair[0]), start=2**20 - 100
            )
        ]

    def frame_body(self) -> tuple[str, dict]:
        timestamp = self.moment(BOUNDARY_TIMES[-1:])
        millis = (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        price = str(self.price(timestamp))
        event_id = self.random.randrange(150)
        flag = self.random.random() < 0.7
        candle = {
            "t": millis // 60_000 * 60_000 + 7,
            "T": millis,
            "i": self.odd("1m", ["5m"], 0.1),
            "n": 3,
            "x": flag,
        }
        return self.random.choice(
            [
                (
                    "a@trade",
                    {
                        "e": "trade",
                        "E": millis,
                        "t": event_id,
                        "T": 1,
                        "p": price,
                        "q": 2,
                        "m": flag,
                        "M": 0,
                    },
                ),
                (
                    "a@kline_1m",
                    {
                        "e": "kline",
                        "E": millis,
                        "k": self.damaged(candle | dict.fromkeys("ohlcv", price)),
                    },
                ),
                (
                    "a@bookTicker",
                    {
                        "e": "trade",
                        "u": event_id,
                        "b": price,
                        "B": "1e1",
                        "a": "100.5",
                        "A": ".5",
                    },
                ),
            ]
        )

    def damaged(self, body: dict) -> dict:
        edge_cases = [
            None,
            "",
            "NaN",
            "1e999",
            "1f",
            " 1",
            "7",
            7,
            1.5,
            2**31,
            2**62,
            2**64,
            True,
            [],
            {"a": 1},
        ]
        return {
            key: self.odd(value, edge_cases)
            for key, value in body.items()
            if self.random.random() > 0.005
        }

    def frames(self, count: int) -> list[dict]:
        payloads = [*MALFORMED_JSON]
        for _ in range(count):
            stream, body = self.frame_body()
            body = self.damaged({**body, "s": self.symbol()})
            payloads.append(
                json.dumps(
                    self.odd(
                        self.damaged({"stream": stream, "data": body}), [body], 0.1
                    ),
                    indent=1,
                )
            )
        return [
            {
                "frame_id": frame_id,
                "received_at": self.moment(BOUNDARY_TIMES[-1:]),
                "payload": payload,
            }
            for frame_id, payload in enumerate(self.with_repeats(payloads), start=-5)
        ]


def _parse_event_time(record: dict) -> datetime | None:
    try:
        return datetime.fromisoformat(str(record["event_time"]))
    except ValueError:
        return None


def _to_json(record: dict, numbers_as_strings: bool) -> bytes:
    def encode_field(name: str, value: object) -> object:
        if isinstance(value, float) and (
            numbers_as_strings or not math.isfinite(value)
        ):
            return json.dumps(value)
        return (
            int(value)
            if name.endswith("_id")
            and value not in EDGE_CASE_IDS
            and not numbers_as_strings
            else value
        )

    json_keys = {
        "kline_interval": "interval",
        **{f"{name}_price": name for name in ("open", "high", "low", "close")},
    }
    fields = {
        json_keys.get(name, name): encode_field(name, value)
        for name, value in record.items()
    }
    return json.dumps(fields, ensure_ascii=False, default=str).encode()


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> str:
    """Write the edge-case archive. Duplicate trades differ only in the feed, where they need not be identical."""
    generator = _MarketDataGenerator(seed)
    trades = generator.trades(2_500)
    recent_boundaries = BOUNDARY_TIMES[-1:]
    return write_archive(
        output_dir,
        feed_frames=generator.frames(900),
        topic_trades=generator.messages(
            TRADES, generator.trades(700, recent_boundaries)
        ),
        topic_klines=generator.messages(
            KLINES,
            generator.candles(recent_boundaries) + generator.candles(recent_boundaries),
        ),
        topic_quotes=generator.messages(
            QUOTES, generator.quotes(900, recent_boundaries)
        ),
        lake_trades=generator.with_repeats(trades),
        lake_klines=generator.with_repeats(generator.candles()),
        lake_quotes=generator.with_repeats(generator.quotes(2_000)),
        stored_trades=generator.inserts(trades[:700]),
        watchlist=[
            {"symbol": symbol}
            for symbol in (
                "korvaqsd",
                "KORVAQSD",
                "elmixqsd",
                "é/ネ=%41 ",
                "007",
                "none",
            )
        ],
    )
