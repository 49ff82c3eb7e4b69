"""Small edge-case tables for tests. All rows, including the malformed lines, are synthetic.

The tables cover nulls in every nullable column, negative and 64-bit ids, skewed keys that hold a
third of the rows, exact ties, duplicate rows, and file names that sort differently from line order.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubward.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
PRODUCTS = ["", "9", "10", "010", "10 ", "ab", "AB", "été", "～", "\U0001f600"]
PRODUCTS += [f"p{number}" for number in range(25)]
COUNTRIES = [
    "VELDORIA",
    "Veldoria ",
    "Élmarra",
    "élmarra",
    "Elmarra",
    "",
    "ALL",
    "a/b=c",
    "雲",
    "7",
]
FILE_NAMES = ["z last.csv", "", "007", "é/+%41.csv", "_hidden"]

MALFORMED_TRANSACTIONS = [
    "",
    ",,,,,,,,",
    "invoice,product,text,quantity,date,price,customer,country",
    "1,a,x,1,x,x,5",
    "1,a,x,1,x,x,5,,,",
    "1,a,x, 1,x,x,5,Veldoria",
    "1,a,x,1.0,x,x,5,Veldoria",
    "1,a,x,2147483648,x,x,5,Veldoria",
    "1,a,x,٣,x,x,5,Veldoria",
    "1,a,x,1,x,x,,Veldoria",
    "1,a,x,1,x,x,5\r,Veldoria",
    '1,a,"x,y",1,x,x,5,Veldoria',
]
PARSEABLE_TRANSACTIONS = [
    "1,a,x,+4,x,x,0000000000005,Veldoria,,",
    "1,a,x,4,x,x,5,,extra",
    '1,",x\ry,-2147483648,x,x,-5,Veldoria',
]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "nan",
    "-Infinity",
    "inf",
    "1e999",
    "1d",
    "0x1p3",
    "1 2",
    ".",
]
EDGE_CASE_NUMBERS += [" 1.5\t", "+.5", "5.", "1E+1", "-0", "1e", "--1"]

WAREHOUSE_SCHEMAS = {
    "nation": "n_nationkey INT, n_name STRING",
    "customer": "c_custkey LONG, c_nationkey INT",
    "orders": "o_orderkey LONG, o_custkey LONG",
    "lineitem": "l_orderkey LONG, l_partkey LONG, l_quantity DOUBLE, l_returnflag STRING",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
}


class TableGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def hot(self, hot_key, other_keys):
        return hot_key if self.random() < 0.34 else self.choice(other_keys)

    def ids(self, count):
        ids = self.sample(range(-2 * count, 6 * count), count - 2)
        return [*ids, 2**63 - 1, -(2**63) + 1]

    def times(self):
        """Return a nullable event time, its arrival time and the arrival month."""
        arrival_time = datetime(2025, 1, 3) + timedelta(
            hours=int(8600 * self.random() ** 0.3)
        )
        delay = timedelta(hours=self.choice([0, 1, 1, 1, 1, -1, 72, 73, 900]))
        return self.maybe(arrival_time - delay), arrival_time, arrival_time.month

    def spoil(self, point):
        invalid_points = [
            None,
            [],
            point[1:],
            [*point, 1.0],
            [None, *point[1:]],
            [*point[1:], NAN],
        ]
        return (
            self.choice([*invalid_points, [-INF, *point[1:]]])
            if self.random() < 0.04
            else point
        )

    def reading(self):
        if self.random() < 0.3:
            return [self.choice([0.0, -0.0])] + [0.0] * 6
        stddev = self.choice([4, 4, 4, 40])
        return [
            self.randrange(6) * 300.0 * (i == 0) + round(self.gauss(0, stddev))
            for i in range(7)
        ]

    def position(self, city):
        if self.random() < 0.15:
            return [self.choice([0.0, -0.0]), 0.0]
        stddev = self.choice([3, 12, 100])
        return [
            (city or 0) * sign / 4 + round(self.gauss(0, stddev)) / 1024
            for sign in (1, -1)
        ]

    def lines(self, texts):
        return [
            (3 * i - 50, FILE_NAMES[i * len(FILE_NAMES) // len(texts)], text)
            for i, text in enumerate(texts)
        ]

    def point_line(self, point):
        fields = [str(x) for x in point]
        if self.random() < 0.1:
            fields[self.randrange(len(fields))] = self.choice(EDGE_CASE_NUMBERS)
        line = ",".join(fields)
        return self.choice(
            [line] * 40 + ["", " \t,,", f"{line},,", f"{line},1", f"{line}, "]
        )

    def retail_row(self):
        event_time, arrival_time, batch = self.times()
        return (
            "1",
            self.maybe(self.hot("4207", PRODUCTS)),
            None,
            self.maybe(self.choice([1, 1, 2, 0, -1])),
            event_time,
            1.0,
            self.maybe(self.hot(2**40, range(-20, 130))),
            self.maybe(self.hot("Veldoria", COUNTRIES)),
            arrival_time,
            batch,
        )

    def retail_line(self):
        product = self.hot("4207", PRODUCTS)
        country = self.hot("Veldoria", COUNTRIES[:5])
        return f"1,{product},x,{self.randint(-1, 4)},x,x,{self.randrange(40)},{country}"

    def pickup(self, pickup_id):
        city = self.maybe(self.hot(1, [-3, 2, 3, 4]))
        point = self.spoil(self.position(city))
        weight = self.maybe(self.randint(-1, 6))
        driver_id = self.maybe(self.hot(7, range(200)))
        return pickup_id, city, driver_id, point, weight, *self.times()[:2]

    def tables(self):
        retail_rows = [self.retail_row() for _ in range(1500)]
        retail_lines = [self.retail_line() for _ in range(600)]
        plans = (
            ["live"] * 7
            + ["proposed"] * 5
            + ["Live", "live ", "", None]
            + ["dense"] * 30
        )
        centers = [
            (i, name, self.spoil(self.reading()))
            for i, name in zip(self.ids(46), plans)
        ]
        cities = [self.maybe(self.hot(1, [-3, 2, 9])) for _ in range(120)]
        requested_countries = "aLL", "ÉLMARRA", "", "x", None
        requests = [
            (h, country)
            for h in (0, 3, 10**9, -1, None)
            for country in requested_countries
        ]
        vectors = [
            self.spoil([self.randint(0, 2) / 3 for _ in range(64)]) for _ in range(40)
        ]
        return {
            "retail_rows": retail_rows + retail_rows[:100],
            "report_requests": [
                (i, *request) for i, request in enumerate(requests + requests[:2])
            ],
            "retail_text": self.lines(
                retail_lines[:300]
                + MALFORMED_TRANSACTIONS
                + PARSEABLE_TRANSACTIONS
                + retail_lines[300:]
                + [""]
            ),
            "feature_text": self.lines(
                [self.point_line(self.reading()) for _ in range(1200)]
            ),
            "location_text": self.lines(
                [self.point_line(self.position(self.randrange(8))) for _ in range(400)]
            ),
            "feature_points": [
                (i, self.spoil(self.reading()), *self.times()) for i in self.ids(4500)
            ],
            "plan_centers": [
                *centers,
                (10**6, "live", centers[0][2]),
                (10**6 + 1, "void", []),
            ],
            "pickups": [self.pickup(i) for i in self.ids(1500)],
            "sites": [
                (i, c, self.spoil(self.position(c)))
                for i, c in zip(self.ids(120), cities)
            ],
            "demand_points": [
                (
                    i,
                    self.spoil(self.position(self.randrange(14))),
                    self.maybe(self.randint(-2, 40)),
                )
                for i in self.ids(600)
            ],
            "nation": [(7, "NATION_7"), (8, "nation_7 "), (9, None)],
            "customer": [(key, self.maybe(self.randint(6, 9))) for key in range(60)],
            "orders": [(key, self.maybe(self.randrange(70))) for key in range(200)],
            "lineitem": [
                (
                    self.randrange(220),
                    self.maybe(self.randrange(15)),
                    self.maybe(self.choice([0.5, 2.0, -1.0, 0.0])),
                    self.maybe(self.choice("RrN")),
                )
                for _ in range(900)
            ],
            "embeddings": [
                (i, self.choice(vectors), self.maybe(self.hot(0, range(8))))
                for i in self.ids(150)
            ],
        }


def write_edge_case_tables(output_dir, empty=False):
    for name, rows in TableGenerator(7).tables().items():
        schema = to_arrow_schema(
            StructType.fromDDL((SCHEMAS | WAREHOUSE_SCHEMAS)[name])
        )
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        random.Random(0).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
