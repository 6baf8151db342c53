"""Builders for test input tables. All names and corrupted text are synthetic."""

import itertools
import random
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockcurves.schemas import CONSUMPTION, INVENTORY
from stockcurves.sources.tables import TABLE_SCHEMAS

# Central European daylight saving time starts on the Sunday of the third week.
WEEKS = [date(2025, 3, 10) + timedelta(weeks=i) for i in range(6)]
WEEK = WEEKS[0]

WEEK_ENDPOINTS = [0, 10079]
FULL_CURVE = (WEEK_ENDPOINTS, [5.0, 5.0])
EMPTY_CURVE = (WEEK_ENDPOINTS, [0.0, 0.0])
FIRST_HALF_CURVE = ([0, 5040, 10079], [1.0, 0.0, 0.0])
FLAT_DEMAND = (WEEK_ENDPOINTS, [1 / 10080, 1 / 10080])

EDGE_CASE_NAMES = [
    "Quillmere Market Hall",
    "quillmere market hall",
    " padded ",
    'comma, "quote" and \\backslash\\',
    "line\nbreak\r\nand\rreturn",
    "",
    "NULL",
    "#100%_sure",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "～ wide",
    "\U0001f96a sandwich",
    "long " * 70,
]

MALFORMED_LISTS = [
    (None, [1.0]),
    (WEEK_ENDPOINTS, None),
    ([], []),
    ([1, 10079], [1.0, 2.0]),
    ([0, 10078], [1.0, 2.0]),
    ([-5, 0, 70, 10079, 10080], [9.0, 1.0, 2.0, 3.0, 9.0]),
    ([-(2**31), 2**31 - 1], [1.0, 0.0]),
    ([0, 50, 10079], [1.0, 2.0]),
    (WEEK_ENDPOINTS, [1.0, 2.0, 3.0]),
    ([None, 0, 10079], [1.0, 2.0, 3.0]),
    ([0, 50, 50, 10079], [1.0, 2.0, 3.0, nan]),
    ([7, 7], [None, inf]),
]

UNPARSEABLE_LISTS = [
    *[
        None,
        "",
        " ",
        "[0, 10079",
        "[0, 10079}",
        "(0, 10079)",
        "[0; 10079]",
        "[0, 10079,]",
        "[,]",
    ],
    *[
        "[0, ten]",
        "[0, +1]",
        "[0, 01]",
        "[0, 1.]",
        "[0, .5]",
        "[0, nan]",
        "[0, Infinity]",
    ],
    *["[0 10079]", "[[0, 10079]]", "\xa0[0, 10079]", "[0, 10079] x"],
    *[
        '[0, "1"]',
        "[0, true]",
        "[0, -NaN]",
        "[0, none]",
        "[0, 1e]",
        "[0, None1]",
        "[0][1]",
        "null",
    ],
]

UNPARSEABLE_DATES = [
    None,
    "",
    "2025-03-10",
    "1.3.2025",
    "31.02.2025",
    " 10.03.2025",
    "10.03.2025\n",
]


def timestamp_at(week: date, minute: float) -> datetime:
    return datetime.combine(week, time()) + timedelta(minutes=minute)


def format_day(week: date, day: int = 0) -> str:
    return (week + timedelta(days=day)).strftime("%d.%m.%Y")


class Fleet:
    """Builder for input table rows. Methods that add a curve return its ID."""

    def __init__(self):
        self.rows = {name: [] for name in TABLE_SCHEMAS}
        self.ids = itertools.count(2**53)

    def curve(self, curve_type, knots, week=WEEK, curve_id=None) -> int:
        curve_id = next(self.ids) if curve_id is None else curve_id
        self.rows["curves"].append((curve_id, curve_type, week, *knots))
        return curve_id

    def offer(
        self, location, product, inventory_id, profile_id=None, week=WEEK, days=(0,)
    ):
        self.rows["menu_days"] += [
            (format_day(week, day), location, product, inventory_id, profile_id)
            for day in days
        ]

    def demand(self, location, knots=FLAT_DEMAND, week=WEEK) -> int:
        profile_id = self.curve(CONSUMPTION, knots, week)
        self.offer(location, None, None, profile_id, week)
        return profile_id

    def shelf(
        self,
        location,
        product,
        knots=FULL_CURVE,
        week=WEEK,
        days=(0, 1),
        profile_id=None,
    ) -> int:
        inventory_id = self.curve(INVENTORY, knots, week)
        self.offer(location, product, inventory_id, profile_id, week, days)
        return inventory_id

    def reading(self, location, product, read_at, units) -> int:
        row = (
            next(self.ids),
            location,
            product,
            read_at,
            units,
            read_at or timestamp_at(WEEK, 0),
        )
        self.rows["stock_readings"].append(row)
        return row[0]

    def purchase(
        self, location, product, bought_at, quantity=1, badge=None, hours_late=0
    ) -> int:
        received_at = (bought_at or timestamp_at(WEEK, 0)) + timedelta(hours=hours_late)
        row = (
            next(self.ids),
            location,
            product,
            bought_at,
            quantity,
            badge,
            received_at,
        )
        self.rows["purchases"].append(row)
        return row[0]

    def delivery(self, curve_id, x, y, curve_type=INVENTORY, week=WEEK, hour=0) -> int:
        week_text = format_day(week) if isinstance(week, date) else week
        row = (
            next(self.ids),
            timestamp_at(WEEKS[-1], 60 * hour),
            curve_id,
            curve_type,
            week_text,
            x,
            y,
        )
        self.rows["curve_deliveries"].append(row)
        return row[0]

    def order(self, plan, location, product, minute, quantity, week=WEEK) -> None:
        row = (next(self.ids), plan, location, product, week, minute, quantity)
        self.rows["restock_orders"].append(row)

    def visit(self, member, location, visited_at, product) -> None:
        self.rows["member_visits"].append(
            (next(self.ids), member, location, visited_at, product)
        )

    def arrow(self, name: str) -> pa.Table:
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in self.rows[name]]
        return pa.Table.from_pylist(records, schema)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.createDataFrame(self.arrow(name), TABLE_SCHEMAS[name])

    def inputs(self, spark: SparkSession, *extra_tables: str) -> list[DataFrame]:
        return [
            self.table(spark, name) for name in ["menu_days", "curves", *extra_tables]
        ]

    def write(self, folder: Path) -> str:
        folder.mkdir(exist_ok=True)
        for name in self.rows:
            pq.write_table(self.arrow(name), folder / f"{name}.parquet")
        return str(folder)


def make_edge_case_fleet(seed: int) -> Fleet:
    """Build a random fleet with every kind of edge-case row. Most location-weeks still get a score."""
    rng, fleet = random.Random(seed), Fleet()
    products = [None, *EDGE_CASE_NAMES[2:9]]
    for location, week in itertools.product([None, *EDGE_CASE_NAMES], WEEKS[:5]):
        if rng.random() < 0.85 or location == EDGE_CASE_NAMES[0]:
            _add_week(fleet, rng, location, week, products)
    _inject_faults(fleet, rng)
    _add_deliveries(fleet, rng)
    for name in ["menu_days", "curve_deliveries", "stock_readings", "purchases"]:
        fleet.rows[name] += rng.sample(fleet.rows[name], len(fleet.rows[name]) // 10)
    categories = ["soup", "drink", "unknown", None]
    attributes = [["North", "South", None], ["office", None], [0, 40, None]]
    fleet.rows["products"] = [
        (name, rng.choice(categories), 250) for name in products[2:]
    ]
    fleet.rows["sites"] = [
        (name, *map(rng.choice, attributes)) for name in EDGE_CASE_NAMES[:-2]
    ]
    for rows in fleet.rows.values():
        rng.shuffle(rows)
    _add_restocking(fleet, rng, products)
    return fleet


def _add_restocking(fleet: Fleet, rng: random.Random, products: list) -> None:
    amounts = [None, 0, *range(50, 2000, 100)]
    fleet.rows["restock_terms"] = [
        (name, *rng.choices(amounts, k=3)) for name in EDGE_CASE_NAMES
    ]
    fleet.rows["shelf_lives"] = list(zip(products[1:], [1, 24, 0, None, 2**31 - 1, 10]))
    for location, product in itertools.product([None, *EDGE_CASE_NAMES], products):
        for capacity in rng.choices([None, -1, 0, 2, 5, 11], k=rng.randint(0, 2)):
            fleet.rows["shelf_capacities"].append((location, product, capacity))
        for minute in [*_random_minutes(rng, 40), 0, 10079, -1, 10080, None]:
            plan = rng.choice(["early", "late", None])
            week = rng.choice([None, *WEEKS[:3]])
            fleet.order(
                plan, location, product, minute, rng.choice([1, 2, 9, 0, None]), week
            )
    fleet.order("unusable", None, None, None, None)
    fleet.rows["restock_orders"] += fleet.rows["restock_orders"][::10]


def _random_minutes(rng: random.Random, max_count: int) -> list[int]:
    """Return random minute offsets, biased towards duplicates and hour or day boundaries."""
    boundaries = [1, 59, 60, 600, 601, 1439, 1440, 2040, 5040, 8790, 10078]
    return [
        rng.choice(boundaries) if rng.random() < 0.4 else rng.randrange(10080)
        for _ in range(rng.randint(0, max_count))
    ]


def _random_knots(rng: random.Random, curve_type: str) -> tuple[list, list]:
    x = sorted({*WEEK_ENDPOINTS, *_random_minutes(rng, 12)})
    if curve_type == INVENTORY:
        levels = [0.0, 0.0, 1.0, 2.0, 3.0, 6.0] * 3 + [
            0.5,
            1.5,
            -1.0,
            None,
            nan,
            inf,
            -inf,
        ]
        y = rng.choices(levels if rng.random() < 0.95 else [None], k=len(x))
    else:
        scale = rng.choice([2e-4] * 8 + [0.0, 3e-3, -1e-4])
        y = [scale * rng.choice([1e-16, 1, 1, 1]) * rng.random() for _ in x]
        y[1:-1] = [rng.choice([value] * 10 + [None, nan, inf]) for value in y[1:-1]]
    order = rng.sample(range(len(x)), len(x)) if rng.random() < 0.3 else range(len(x))
    return [x[i] for i in order], [y[i] for i in order]


def _add_week(
    fleet: Fleet, rng: random.Random, location, week: date, products: list
) -> None:
    has_demand = rng.random() < 0.85 or location == EDGE_CASE_NAMES[0]
    profile_id = (
        fleet.demand(location, _random_knots(rng, CONSUMPTION), week)
        if has_demand
        else None
    )
    for product in rng.choices(products, k=rng.choice([0, 1, 4, 4, 6, 8])):
        days = rng.sample(range(-1, 8), rng.randint(1, 6))
        menu_profile_id = rng.choice([profile_id, profile_id, None])
        fleet.shelf(
            location,
            product,
            _random_knots(rng, INVENTORY),
            week,
            days,
            menu_profile_id,
        )
    for product in rng.sample(products, rng.randint(0, 4)):
        for minute in _random_minutes(rng, 10) + rng.sample(
            WEEK_ENDPOINTS, rng.randint(0, 2)
        ):
            event_time = timestamp_at(week, minute + rng.choice([0, 0, 0.5]))
            delay = timedelta(seconds=rng.choice([-1, 0, 0, 20, 300, 300.000001]))
            read_at, bought_at = rng.choice(
                [(event_time + delay, event_time)] * 20 + [(None, None)]
            )
            fleet.reading(
                location, product, read_at, rng.choice([0, 0, 1, 2, 255, -1, None])
            )
            fleet.purchase(
                location,
                product,
                bought_at,
                quantity=rng.choice([1, 1, 1, 1, 2, 7, 0, -1, None]),
                badge=rng.choice([None, *range(6)]),
                hours_late=rng.choice([0, 0, 0, -1, 48, 48.001]),
            )


def _inject_faults(fleet: Fleet, rng: random.Random) -> None:
    """Inject data quality faults into only two weeks, so that the others can be published."""
    weeks = [WEEKS[0], WEEKS[2]]
    location_weeks = itertools.cycle(
        itertools.product(EDGE_CASE_NAMES[1:4] + ["faulty"], weeks)
    )
    for knots, (location, week) in zip(MALFORMED_LISTS, location_weeks):
        fleet.shelf(location, "broken", knots, week)
        fleet.purchase(location, "broken", timestamp_at(week, 60), badge=1)
        fleet.curve(CONSUMPTION, knots, WEEKS[1])
    fleet.demand("open end", (WEEK_ENDPOINTS, [None, 1e-4]))
    fleet.demand("two profiles")
    fleet.demand("two profiles")
    fleet.offer("borrower", None, None, fleet.demand("lender"))
    fleet.offer("borrower", "tea", fleet.shelf("second lender", "tea"))
    fleet.offer("respelled", "Tea", fleet.shelf("respelled", "tea"))
    fleet.curve(INVENTORY, FULL_CURVE, curve_id=fleet.shelf("copied", "tea"))
    fleet.curve(
        INVENTORY, MALFORMED_LISTS[3], WEEKS[2], fleet.shelf("two weeks", "tea")
    )
    fleet.curve(
        CONSUMPTION, MALFORMED_LISTS[3], curve_id=fleet.demand("one profile twice")
    )

    # None of the following prevents a location-week from being scored.
    valid_location = "harmless"
    profile_id = fleet.demand(valid_location)
    fleet.curve(CONSUMPTION, EMPTY_CURVE, None, profile_id)
    fleet.offer(
        valid_location,
        "same id",
        fleet.curve(INVENTORY, FIRST_HALF_CURVE, curve_id=profile_id),
    )
    fleet.offer(None, "nowhere", fleet.shelf(valid_location, "tea"), profile_id)
    fleet.curve(
        INVENTORY, EMPTY_CURVE, None, fleet.shelf(valid_location, "undated twin")
    )
    fleet.offer(valid_location, "no curve", -1, -1)
    for curve_type in ["Inventory", "inventory ", None]:
        fleet.curve(
            curve_type,
            MALFORMED_LISTS[0],
            curve_id=fleet.shelf(valid_location, "other type"),
        )
    inventory_id = fleet.shelf(valid_location, "odd dates")
    for date_text in UNPARSEABLE_DATES:
        fleet.rows["menu_days"].append(
            (date_text, valid_location, "odd dates", inventory_id, None)
        )
    midweek = WEEKS[1] + timedelta(days=2)
    fleet.demand(valid_location, week=midweek)
    fleet.shelf(valid_location, "tea", FIRST_HALF_CURVE, midweek)


def _add_deliveries(fleet: Fleet, rng: random.Random) -> None:
    def format_list(values):
        if values is None:
            return None
        null_token = rng.choice(["None", "NULL", "null", "NaN"])
        template = rng.choice(["[{}]", "{{{}}}", "\t[ {} ]\n"])
        separator = rng.choice([",", " , "])
        items = (
            null_token if item in (None, nan, inf, -inf) else repr(item)
            for item in values
        )
        return template.format(separator.join(items))

    faulty_curve_ids = {
        row[3] for row in fleet.rows["menu_days"] if row[1] in ("faulty", "copied")
    }
    curves = fleet.rows["curves"]
    curves_to_correct = rng.sample(curves, 30) + [
        row for row in curves if row[0] in faulty_curve_ids
    ]
    curves_to_correct += [(-1, INVENTORY, WEEK), (None, INVENTORY, WEEK)]
    for curve_id, curve_type, week, *_ in curves_to_correct:
        for _ in range(rng.randint(1, 3)):
            is_valid = rng.random() < 0.8
            knots = (
                _random_knots(rng, curve_type)
                if is_valid
                else rng.choice(MALFORMED_LISTS)
            )
            new_week = rng.choice(
                [week] * 6 + [WEEKS[3], rng.choice(UNPARSEABLE_DATES)]
            )
            new_type = rng.choice([curve_type] * 9 + [INVENTORY])
            fleet.delivery(
                curve_id, *map(format_list, knots), new_type, new_week, rng.randrange(2)
            )
    parseable_lists = [
        "[0.0, 1.0079e4]",
        "[-0, 10079]",
        "[0, 10079.5]",
        "[0, 1e99]",
        "[ ]",
        "{}",
    ]
    for x in UNPARSEABLE_LISTS + parseable_lists:
        fleet.delivery(-2, x, "[1, 2E-20]")


def write_csv_example(folder: Path) -> str:
    """Write example CSV inputs with reordered columns, an extra column and a byte order mark."""
    menu = """\
LOCATION,DATE,CONSUMPTION_PROFILE_CURVE_ID,INVENTORY_CURVE_ID,PRODUCT,NOTE
"Hall, East",31.03.2025,11,1,Tea,
"Hall, East",01.04.2025,11,1,Tea,again
"Hall, East",07.04.2025,12,2,Tea,
annex,31.03.2025,13,,Tea,
Yard,31.03.2025,14,3,Tea,
"""
    curves = """\
CURVE_ID,CURVE_TYPE,WEEK_START,Y,X
1,inventory,31.03.2025,"[2, 0, None]","[0, 5040.0, 10079]"
2,inventory,07.04.2025,"[1, 1]","[0, 10079]"
3,inventory,31.03.2025,"[1, 1]","[0, 10078.5]"
11,consumption_profile,31.03.2025,"[1e-04, 1e-04]","[0, 10079]"
12,consumption_profile,07.04.2025,"[1e-04, 1e-04]","[0, 10079]"
13,consumption_profile,31.03.2025,"[1e-04, 1e-04]","[0, 10079]"
14,consumption_profile,31.03.2025,"[1e-04, 1e-04]","[0, 10079]"
"""
    (folder / "menu.csv").write_text(menu, encoding="utf-8-sig", newline="\r\n")
    (folder / "curves.csv").write_text(curves, encoding="utf-8")
    return str(folder)
