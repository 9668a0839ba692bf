"""Small input tables dominated by edge cases.

All data is synthetic, including the deliberately malformed JSON, pages and SQL.
Values are sampled from short lists, so ties, duplicates and boundary values are frequent.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from airshed.sources.tables import SCHEMAS, table_path

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 6, 1, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

CITIES = [
    "Qelmora",
    "Qelmora",
    "qelmora ",
    "L'Anse",
    "Ярск",
    "\uff21",
    "\U0001f332",
    "",
    None,
]
PARAMETERS = ["pm25", "pm25", "pm25", "pm10", "pm10", "co", "\u00a0PM25\t", "pm2.5", ""]
UNITS = ["µg/m³"] * 6 + ["ppm", "", None]
EDGE_CASE_NUMBERS = [
    -0.0,
    12,
    12.0,
    35.5,
    -999,
    0.001,
    4e-4,
    1e7,
    1.25e7,
    9999999.5,
    0.1 + 0.2,
]
WRONG_TYPE_VALUES = [None, True, 7, "12", "NaN", "", [], [1], {}, '{"id":1,"value":2}']
TIMESTAMP_STRINGS = [
    "2025-06-01T08:00:00Z",
    "2025-06-01T15:00:00+07:00",
    "2025-06-01T23:30:00-01:00",
    "2025-05-30T23:59:59.250Z",
    "2025-06-02T00:00:00.123456789Z",
    "1969-12-31T23:59:59.5Z",
    "2025-06-01T08:00:00",
    "2025-06-01 08:00:00",
    "2025-06-03",
    "2025-02-30T00:00:00Z",
    "2025-06-01T08:00:00Z\n",
    "12:30",
    "2025",
    "",
]
SQL_STATEMENTS = [
    None,
    "\u2003\n",
    "\u00a0SeLeCt 1",
    "selection",
    "desc curated_partials",
    "(select 1)",
    "/* note */ select 1",
    "SHOW TABLES",
    "explain insert into t values (1)",
    "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
    "with x as (select 1)insert/**/into t select * from x",
    "with x as (select 'it''s an insert', \"insert\", `insert`) select 1 -- insert",
    "with x as (select '--') insert into t select 1",
    "with x as (select 1 /* ' */) insert into t select '1'",
    "with insert_1 as (select 1 as éinsert, 2 as insert2) select 1",
    "with x as (select '" + "a\\'" * 3_000 + "insert') select 1",
]
VALID_METRIC_LINES = [
    "",
    "  # TYPE up gauge",
    "up 1",
    "up 1\r",
    "\tjob:rate{}\t -1.5e+3 ",
    'info{b="1",a0="x",a="z",a="y"} .5',
    'info{note="a \\"b\\", {c=\\"d\\"} \\\\",é="1"} 1',
    'info{note="a \\"b\\", {c=\\"d\\"} \\\\",arch="é 1"} +7.',
    "ratio NaN",
    "limit +Inf",
    "limit -Inf",
]
MALFORMED_METRIC_LINES = [
    "up",
    "up 1 1700000000",
    "up nan",
    "up Inf",
    "up 1d",
    "9up 1",
    'up{a="1",} 1',
    'up{a="1", b="2"} 1',
    'up {a="1"} 1',
    'up{a="1"}1',
    "\u00a0up 1",
    "<html>",
]
HISTOGRAM_BUCKET_BOUNDS = [
    "0.10",
    "0.25",
    "0.50",
    "1.00",
    "2.50",
    "5.00",
    "10.00",
    "30.00",
    "+Inf",
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, in random order."""
    generator = _TableGenerator(seed)
    tables = {name: list(getattr(generator, name)()) for name in SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to a directory as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


class _TableGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def rarely(self, default, *alternatives, chance=0.08):
        return self.choice(alternatives) if self.random() < chance else default

    def moment(self, steps: int, step_s: int) -> datetime:
        """Return a random timestamp on an interval boundary, sometimes with sub-second jitter."""
        jitter = timedelta(microseconds=self.one(0, 0, 0, 1, -1, 500_000))
        return START_TIME + timedelta(seconds=self.randrange(steps) * step_s) + jitter

    def repeated(self, row: tuple) -> list[tuple]:
        return [row] * self.rarely(1, 2, 3)

    def damaged(self, value):
        """Copy a JSON value, occasionally dropping or uppercasing keys and changing types."""
        if isinstance(value, dict):
            retained_keys = [key for key in value if self.random() > 0.02]
            value = {
                self.rarely(k, k.upper(), chance=0.01): self.damaged(value[k])
                for k in retained_keys
            }
        elif isinstance(value, list):
            value = [self.damaged(item) for item in value]
        return self.rarely(value, *WRONG_TYPE_VALUES, chance=0.03)

    def body(self, document: dict) -> str | None:
        text = json.dumps(self.damaged(document), ensure_ascii=self.one(True, False))
        truncated = text[: self.randrange(len(text))]
        malformed = [
            None,
            "",
            "\u00a0\n",
            truncated,
            f"[{text}]",
            text + "}",
            text + text,
            f"{text},{text}",
        ]
        return self.rarely(
            text, f" {text}\n", text.replace('"', "'"), *malformed, chance=0.15
        )

    def topic_messages(self):
        for partition, offset in ((0, 0), (1, 16_300), (7, 2**40 - 100)):
            for _ in range(200):
                offset += self.rarely(1, 2, 50, 40_000, chance=0.02)
                readings = [
                    {
                        "parameter": self.choice(PARAMETERS),
                        "value": self.choice(EDGE_CASE_NUMBERS),
                        "unit": self.choice(UNITS),
                        "lastUpdated": self.choice(TIMESTAMP_STRINGS),
                    }
                    for _ in range(self.one(0, 1, 3, 3, 25))
                ]
                station = {
                    "location": self.one("Pier", "Mill", None),
                    "city": self.choice(CITIES),
                    "country": "XA",
                    "coordinates": {"latitude": 13.75, "longitude": 100},
                    "measurements": readings,
                }
                envelope = {
                    "source": "airfeed",
                    "country": self.one("XA", "XB", f"X{offset}"),
                    "fetched_at": self.choice(TIMESTAMP_STRINGS),
                    "result": station,
                }
                payload = self.body(envelope)
                value = None if payload is None else payload.encode()
                yield offset, partition, self.moment(12, 7_200), self.rarely(
                    None, b"", b"k"
                ), value

    def archived_measurements(self):
        centres = [(0.0, 179.99), (89.99, 0.0), (-45.0, 10.0), (0.0, 0.0)]
        points = [
            (90.0, 10.0),
            (90.0, -170.0),
            (0.0, 180.0),
            (0.0, -180.0),
            (-0.0, 0),
            (0.0, 0),
        ]
        for _ in range(90):
            lat, lon = self.choice(centres)
            lon += self.uniform(-0.1, 0.1) if lat < 89 else self.uniform(-180, 180)
            points.append((lat + self.uniform(-0.1, 0.01), (lon + 180) % 360 - 180))
        for station_index in range(70):
            city = self.choice(CITIES)
            location = self.rarely(f"Site {station_index % 50}", None, "")
            point = self.choice(points)
            hours = self.one(3, 3, 30, 80)
            for parameter in sorted({"pm25", self.choice(PARAMETERS)}):
                unit, value = self.choice(UNITS), 40.0
                for hour in range(hours):
                    if self.random() < 0.4 or station_index % 2:
                        value = self.rarely(
                            self.randrange(200, 600) / 10, 0.0, -999.0, 35.0, 1e12
                        )
                    point = self.rarely(point, self.choice(points), chance=0.01)
                    reported_point = self.rarely(
                        point, (None, 1.0), (NAN, NAN), (INF, 1.0), chance=0.05
                    )
                    reported_point = self.rarely(
                        reported_point, (91.0, 0.0), chance=0.001
                    )
                    polled_at = START_TIME + timedelta(hours=hour)
                    measured_at = self.rarely(
                        polled_at, None, polled_at + timedelta(minutes=30)
                    )
                    for _ in range(self.rarely(self.one(1, 2, 3), 0, chance=0.03)):
                        sent_at = polled_at + timedelta(minutes=self.one(5, 20))
                        ingested_at = sent_at + timedelta(hours=self.one(1, 1, 30))
                        yield from self.repeated(
                            (self.randrange(3), self.randrange(2), sent_at, sent_at)
                            + (
                                self.one("XA", "XB", None),
                                "XA",
                                city,
                                location,
                                *reported_point,
                                parameter,
                            )
                            + (
                                self.rarely(value, NAN, INF, value + 1, chance=0.03),
                                unit,
                                measured_at,
                            )
                            + (ingested_at, self.rarely(polled_at, ingested_at).date())
                        )

    def curated_partials(self):
        for _ in range(2_500):
            day = date(2025, 4, 25) + timedelta(days=self.randrange(40))
            if day.day == 9:
                continue
            day = self.rarely(day, date(1969, 12, 31), chance=0.003)
            mean = self.one(0.0, 35.0, 35.0000001, 36.0, 50.0, 80.25, -3.0)
            valid_stats = (mean, mean + 5, mean)
            statistics = [
                self.rarely(value, NAN, INF, -INF, chance=0.01) for value in valid_stats
            ]
            snapshot = self.moment(4, 86_400)
            yield from self.repeated(
                (
                    day,
                    self.choice(CITIES),
                    self.choice(PARAMETERS),
                    self.choice(UNITS),
                    *statistics,
                )
                + (
                    self.rarely(self.one(1, 3), 0, -2),
                    self.rarely(self.moment(9, 60), None),
                )
                + (snapshot, snapshot.date())
            )

    def deployments(self):
        cities = [None, " \u00a0", " QELMORA\t", "ярс", "%", "r z", None, None]
        for deployment_id, city in enumerate(cities, 1):
            yield deployment_id, "XA", city, self.one(2, 3, 2**40, 5), self.one(
                1, 900, 2**62
            )
        yield 20, "XB", None, 0, 60

    def location_pages(self):
        sensor_ids = [
            1,
            2,
            3,
            4,
            5,
            1,
            2,
            3,
            "4",
            "+2.5",
            "1e0",
            3.9,
            -0.5,
            2**53,
            " 1",
            "1d",
            "0x1",
        ]
        for poll_id in range(150):
            stations = [
                {
                    "name": self.one("Pier", "Pier", "Qelmora Mill", " "),
                    "locality": self.rarely("Qelmora", *CITIES, "\u3000", chance=0.4),
                    "timezone": self.one("Zone/Qelmora", "Zone/Other"),
                    "country": {
                        "id": self.one(111, 111.9, "111", 5),
                        "code": self.one("XC", " "),
                    },
                    "coordinates": {
                        "latitude": self.one(1.5, "1.5", 0),
                        "longitude": -2.25,
                    },
                    "sensors": [
                        {
                            "id": self.choice(sensor_ids),
                            "parameter": {
                                "name": self.choice(PARAMETERS),
                                "units": self.choice(UNITS),
                            },
                        }
                        for _ in range(self.one(0, 1, 4, 8))
                    ],
                }
                for _ in range(self.one(0, 1, 3, 6))
            ]
            status = self.rarely(200, None, 500)
            body = self.body({"results": stations})
            deployment_id = self.one(1, 1, 1, 2, 3, 4, 5, 6, 9, 20)
            yield poll_id, deployment_id, self.moment(16, 1_800), status, body

    def sensor_pages(self):
        malformed_paths = [
            "/sensors/1/hours\n",
            "/sensors/-1/hours",
            f"/sensors/{'1' * 19}/hours",
            "",
        ]
        for request_id in range(1_200):
            results = [
                {
                    "value": self.one(*range(-1, 9), 0.25, None),
                    "period": {"datetimeTo": {"utc": self.choice(TIMESTAMP_STRINGS)}},
                }
                for _ in range(self.one(0, 1, 1, 4))
            ]
            path = f"/sensors/{self.randrange(6)}/hours"
            path = self.rarely(path, "/sensors/02/hours", *malformed_paths)
            body = self.body({"results": results})
            yield request_id, self.randrange(155), path, START_TIME, self.rarely(
                200, None, 429
            ), body

    def poll_runs(self):
        run_ids = self.sample(range(500), 500)
        pollers = {
            1: (300, 0.3),
            2: (40, 0.1),
            3: (20, 0),
            4: (9, 1),
            5: (1, 1),
            9: (60, 0.5),
        }
        for deployment_id, (num_runs, rate) in pollers.items():
            for _ in range(num_runs):
                duration = self.one(
                    0.1, 0.3, 2.5, 30.0, 31.0, -1.0, None, NAN, INF, -INF
                )
                finished_at = self.moment(60, 1_800) + timedelta(
                    seconds=self.one(0, 0, 15, 615)
                )
                yield run_ids.pop(), deployment_id, finished_at, duration, self.random() < rate

    def poll_attempts(self):
        keys = {
            (self.randrange(400, 520), self.one("fetch", "publish", "publish", "Fetch"))
            + (self.randrange(3), self.randrange(1, 4))
            for _ in range(600)
        }
        for run_id, stage, record, attempt in sorted(keys):
            attempted_at = self.moment(5, 3_600)
            succeeded = self.random() < 0.6
            row = (
                run_id,
                self.one(1, 2, 9),
                stage,
                record,
                attempt,
                attempted_at,
                succeeded,
            )
            yield from self.repeated(row)

    def tool_calls(self):
        tools = (
            ["latest_readings"] * 4 + ["run_sql"] * 3 + ["Run_SQL", 'a "b"\\\n\r c', ""]
        )
        dates = [
            "2025-06-01",
            "\u00a02025-05-30 ",
            "2025-06-20",
            "2025-6-2",
            "2025-02-30",
            None,
        ]
        for call_id in range(700):
            yield from self.repeated(
                (call_id, self.one(1, 1, 2, 3, 9, 20, 21))
                + (self.rarely(self.choice(tools), "trigger_job"),)
                + (
                    self.moment(18, 1_800),
                    self.one(0, 7, 2**40, None),
                    self.random() < 0.2,
                )
                + (
                    self.one(*CITIES, "\u2003", "MILL", "_"),
                    self.choice(SQL_STATEMENTS),
                )
                + self.one(
                    (" transform", self.choice(dates)),
                    (self.one(None, "\t"), "2025-06-02"),
                )
            )

    def status_probes(self):
        lags = ["0", "500", "500.5", "-3.9", "1e2", "7", "1e19", "NaN", " 1", 5]
        for probe_id in range(400):
            probed_at = self.moment(30, 7_200)
            millis = (
                int(probed_at.timestamp()) * 1_000
                - self.one(30, 90, 150, -20, 10_800) * 1_000
            )
            start_times = [
                millis,
                millis,
                millis + 0.9,
                str(millis),
                0,
                "0",
                -1.5,
                "-5",
                1e18,
                10**30,
            ]
            start_times += [
                "2025-06-01T08:00:00GMT",
                "2025-06-01T08:00:00.5GMT",
                self.choice(TIMESTAMP_STRINGS),
            ]
            jobs = {
                name: [
                    {
                        "name": self.one("transform", " x ", ""),
                        "starttime": self.choice(start_times),
                    }
                    for _ in range(self.randrange(4))
                ]
                for name in ("activeapps", "completedapps")
            }
            beans = [
                {
                    "CapacityTotal": self.one(
                        0, -1, 10 * 2**30, 10 * 2**30, 1234.75 * 2**30
                    ),
                    "CapacityUsed": self.one(0, 1.25, 0.15, 0.45, 0.75, 9, 9.5) * 2**30,
                }
                for _ in range(3)
            ]
            lag = {
                "status": self.rarely("success", "error"),
                "data": {"result": [{"value": [1, self.choice(lags)]}]},
            }
            bodies = map(self.body, (lag, {"beans": beans}, jobs))
            yield probe_id, self.one(1, self.randrange(60)), probed_at, *bodies

    def metric_scrapes(self):
        for scrape_id in range(150):
            counts = sorted(
                self.one(0, 0, 5, 9, 10, 10.5) for _ in HISTOGRAM_BUCKET_BOUNDS
            )
            buckets = [
                "ingestion_run_duration_seconds_bucket"
                f'{{le="{self.rarely(le, "1", chance=0.01)}"}} '
                f"{self.rarely(count, 'NaN', '+Inf', -1, chance=0.02)}"
                for le, count in zip(HISTOGRAM_BUCKET_BOUNDS, counts)
                for _ in range(self.rarely(1, 0, 2, chance=0.01))
            ]
            lines = buckets + self.sample(VALID_METRIC_LINES, 3)
            lines += self.sample(MALFORMED_METRIC_LINES, self.one(0, 1))
            self.shuffle(lines)
            body = self.rarely("\n".join(lines), None, "")
            yield scrape_id, self.randrange(5), "poller", self.one(
                "a", "A"
            ), self.moment(3, 15), body

    def metric_samples(self):
        counters = [
            f"ingestion_{name}_total"
            for name in ("runs", "run_errors", "publish_errors")
        ]
        gauges = [
            "ingestion_consecutive_failures",
            "air_quality_pm25_avg",
            "air_quality_co_avg",
        ]
        last_success_metric = "ingestion_last_success_timestamp_seconds"
        end_offsets = {
            (1, ""): 93_600,
            (1, 'instance="b"'): 93_300,
            (2, ""): 90_000,
            (3, ""): 9_000,
        }
        for (deployment_id, labels), end_s in end_offsets.items():
            for metric in [*counters, *gauges, last_success_metric]:
                offsets_s, value = [end_s], 0.0
                while len(offsets_s) < 110:
                    offsets_s.append(
                        offsets_s[-1]
                        - self.rarely(self.one(15, 60, 60), 0.5, 300, 1_800)
                    )
                for offset_s in reversed(offsets_s):
                    sampled_at = START_TIME + timedelta(seconds=offset_s)
                    if metric == last_success_metric:
                        value = self.rarely(
                            value, sampled_at.timestamp() - self.one(0, 5_100, 5_400)
                        )
                    else:
                        value = self.rarely(
                            value + self.one(0, 0, 1, 12), 0.0, 2.5, chance=0.04
                        )
                    reported_value = self.rarely(
                        value, None, NAN, INF, -INF, 1e18, chance=0.03
                    )
                    yield from self.repeated(
                        (deployment_id, metric, labels, sampled_at, reported_value)
                    )
