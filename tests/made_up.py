"""Small input tables covering data quality edge cases. All names, values and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
MOMENT = pa.timestamp("us", "UTC")

FUND_FIELDS = {
    **dict.fromkeys(
        [
            "scheme_name",
            "amc_name",
            "category",
            "sub_category",
            "fund_type",
            "fund_manager",
        ],
        TEXT,
    ),
    "risk": INT,
    "rating": INT,
    "min_sip": LONG,
    "min_lumpsum": LONG,
    "expense_ratio": DOUBLE,
    "fund_size_cr": DOUBLE,
    "fund_age_yr": INT,
    **dict.fromkeys(["sortino", "alpha", "sd", "beta", "sharpe"], TEXT),
    **dict.fromkeys(["returns_1yr", "returns_3yr", "returns_5yr"], DOUBLE),
}
TABLE_SCHEMAS = {
    "funds_raw": {"fund_key": LONG, **FUND_FIELDS},
    "funds_legacy": {
        "fund_key": LONG,
        **dict.fromkeys(["scheme_name", "amc_name", "category", "risk"], TEXT),
        "rating": INT,
        **dict.fromkeys(["expense_ratio", "fund_size_cr"], DOUBLE),
        **dict.fromkeys(["sd", "beta", "returns_1yr"], TEXT),
        **dict.fromkeys(["returns_3yr", "exit_load"], DOUBLE),
        "remarks": TEXT,
    },
    "fund_updates": {
        "update_id": LONG,
        "fund_key": LONG,
        "as_of": MOMENT,
        "received_at": MOMENT,
        "is_closed": pa.bool_(),
        **FUND_FIELDS,
    },
    "fund_csv_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "score_profiles": {
        "profile_name": TEXT,
        "feature": TEXT,
        "weight": DOUBLE,
        "is_inverted": pa.bool_(),
    },
}

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "-",
    'Say "when", then\\',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends ",
    "#first",
    "it's",
    "\N{SEEDLING} Growth",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}en",
    "\N{NO-BREAK SPACE}Equity\N{EM SPACE}",
    "\N{BYTE ORDER MARK}marked",
]
INVALID_NUMERIC_STRINGS = [
    "-",
    "",
    "1d",
    "1_0",
    "1,25",
    "12.5%",
    "Infinity",
    "NaN",
    "1e999",
    "0x1p3",
    "1\n",
]
EDGE_CASE_NUMERIC_STRINGS = [*INVALID_NUMERIC_STRINGS, " 1.5 ", "+.5", "2.", "0", "-0"]

MALFORMED_FILES = {
    "empty_header.csv": ["", "a,b"],
    "only_mark.csv": ["\N{BYTE ORDER MARK}", "1"],
    "misquoted_header.csv": ['name,"open', "a,b", ""],
    "repeated.csv": ["Risk,risk level,Returns 1Yr", "1,2,3"],
    "header_only.csv": ["Scheme Name,Returns 1Yr"],
    "no_returns.csv": ["scheme_name,sd", "a,1"],
    "junk_returns.csv": ["returns_1yr,returns_3yr", "-,-", "x,"],
    "one_return.csv": [
        "RETURNS/5YR\N{IDEOGRAPHIC SPACE},SD",
        "8,0",
        "9,2",
        "12,",
        "-,2",
        ",?",
        "3,7",
    ],
    "long_numbers.csv": ["returns_1yr,a,b,c", f"1,{'9' * 18},{'9' * 19}, +7 "],
    "quotes.csv": [
        '\N{BYTE ORDER MARK}"Scheme Name","Returns, 1Yr",Expense Ratio (%)',
        '"a ""b"", c",1,2',
        '"NA","",""',
        '"""",2',
        'a"b,1,2',
        '"a"b,1,2',
        ' "a",1,2',
        '"a,1,2',
        "a,1,2,",
        '"a\nb",3,"4"',
        ",,",
        " ",
        '"' + 'x""' * 20_000 + '",5',
    ],
    "notes.txt": ["returns_1yr", "1"],
    "LOUD.CSV": ["returns_1yr", "1"],
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all five input tables as Parquet. Omitted tables are empty, and omitted fields are null."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def update(
    update_id: int, fund_key: int | None, day_offset: float | None, **fields
) -> dict:
    """Build an update record effective ``day_offset`` days after the start of 2024."""
    as_of = None if day_offset is None else NEW_YEAR + timedelta(days=day_offset)
    return {
        "update_id": update_id,
        "fund_key": fund_key,
        "as_of": as_of,
        "received_at": as_of or NEW_YEAR,
        **fields,
    }


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Build one row per file line. Line numbers start below zero and have gaps, since only their order matters."""
    return [
        {"file_name": name, "line_no": 3 * index - 5, "line_text": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_random_fund(rng: random.Random) -> dict:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.15 else value

    def sample_normal(mean: float, std_dev: float) -> float:
        return round(rng.gauss(mean, std_dev), 2)

    category_idx = rng.randrange(3)
    text_fields = {
        "scheme_name": f"Scheme {rng.randrange(150)} {'é' * rng.randrange(60)}",
        "amc_name": f"House {rng.randrange(30)}",
        "category": ["Debt", "Hybrid", "Equity"][category_idx],
        "sub_category": f"Style {category_idx}{rng.randrange(2)}",
        "fund_type": rng.choice(["Open-ended", "Close-ended", "Interval"]),
        "fund_manager": f"Manager {rng.randrange(40)}",
    }
    double_fields = {
        "expense_ratio": sample_normal(0.5 + 0.4 * category_idx, 0.3),
        "fund_size_cr": rng.choice(
            [500.0, 5000.0, 20000.0, sample_normal(9000, 9000), sample_normal(300, 100)]
        ),
        **{
            f"returns_{years}yr": sample_normal(4 + 2 * years * category_idx, 3)
            for years in (1, 3, 5)
        },
    }
    risk_metrics = {
        name: str(sample_normal(1 + 4 * category_idx, 1))
        for name in ("sortino", "alpha", "sd", "beta")
    }
    return {
        **{
            name: maybe_corrupt(maybe_corrupt(value), *EDGE_CASE_TEXTS)
            for name, value in text_fields.items()
        },
        **{
            name: maybe_corrupt(value, math.nan, math.inf, -math.inf, 0.0, -0.0, 180.0)
            for name, value in double_fields.items()
        },
        **{
            name: maybe_corrupt(maybe_corrupt(value), *EDGE_CASE_NUMERIC_STRINGS)
            for name, value in risk_metrics.items()
        },
        "sharpe": maybe_corrupt(str(sample_normal(1, 0.5)), "-", "9", "-7"),
        "risk": maybe_corrupt(1 + 2 * category_idx + rng.randrange(2), 0, 9),
        "rating": maybe_corrupt(rng.randrange(6), -1, 10),
        "min_sip": maybe_corrupt(rng.choice([0, 100, 500, 1001])),
        "min_lumpsum": maybe_corrupt(rng.choice([1000, 5000])),
        "fund_age_yr": maybe_corrupt(rng.randrange(1, 20)),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with edge-case values, 80 copies of the top fund, and a hot key with a third of the updates."""
    rng = random.Random(7)
    top_fund = {
        **_make_random_fund(rng),
        "expense_ratio": -0.2,
        "alpha": "30",
        "sharpe": "3.9",
        "sd": "1.0",
        "scheme_name": None,
    }
    top_fund.update(returns_1yr=20.0, returns_3yr=170.0, returns_5yr=60.0)
    records = [
        *(_make_random_fund(rng) for _ in range(240)),
        *[top_fund] * 80,
        dict.fromkeys(FUND_FIELDS) | {"rating": 7},
    ]
    rng.shuffle(records)
    funds = [
        {"fund_key": 7 * index - 100, **record} for index, record in enumerate(records)
    ]

    updates = []
    for update_id in range(240):
        existing_key = rng.choice(funds)["fund_key"]
        unmatched_key = rng.choice([None, *range(9000, 9012)])
        key = rng.choice([funds[0]["fund_key"], existing_key, unmatched_key])
        day_offset = rng.choice([None, -0.001, 0, 30.999, 31, *range(5, 55, 7)])
        updates.append(
            update(
                update_id,
                key,
                day_offset,
                is_closed=rng.choice([None, False, False, True]),
                **_make_random_fund(rng),
            )
        )
    updates += [update(240, 9020, 3), *rng.choices(updates, k=30), *[updates[5]] * 100]
    rng.shuffle(updates)

    def to_csv_line(fund: dict) -> str:
        values = [fund[name] for name in FUND_FIELDS]
        return ",".join(
            "" if value is None else '"' + str(value).replace('"', '""') + '"'
            for value in values
        )

    well_formed_files = {
        f"list {index}.csv": [",".join(FUND_FIELDS), *map(to_csv_line, funds[index::3])]
        for index in (0, 1)
    }
    profile_rows = [
        ("steady", "std_dev", 2.0, True),
        ("steady", "sharpe", 1.0, None),
        ("steady", "Sharpe", 1.0, False),
        ("it's bold", "returns_1yr", 30.0, False),
        ("it's bold", "beta", math.inf, False),
        ("void", "alpha", -1.0, False),
        ("void", "rari", None, False),
    ]
    return {
        "funds_raw": funds,
        "funds_legacy": [
            {
                **fund,
                "risk": rng.choice([None, "Low", "High"]),
                "returns_1yr": rng.choice(
                    [None, "-", str(fund["returns_1yr"]), str(fund["returns_5yr"])]
                ),
                "exit_load": rng.choice([None, math.nan, 0.5, 1.0]),
            }
            for fund in funds[:150]
        ],
        "fund_updates": updates,
        "fund_csv_lines": make_line_rows({**well_formed_files, **MALFORMED_FILES}),
        "score_profiles": [
            dict(zip(TABLE_SCHEMAS["score_profiles"], row, strict=True))
            for row in profile_rows
        ],
    }


def make_sparse_tables() -> dict[str, list[dict]]:
    """Build tables with a few identical funds that have only one return set, so nearly every column is all null."""
    return {
        "funds_raw": [{"fund_key": key, "returns_3yr": 5.0} for key in range(3)],
        "funds_legacy": [{"fund_key": 1, "returns_1yr": "-"}],
        "fund_updates": [
            update(1, 1, 1, is_closed=True),
            update(2, 7, 40, returns_1yr=1.0, sd="2"),
            update(3, None, 1),
        ],
        "fund_csv_lines": make_line_rows({"sparse.csv": ["returns_5yr", "5"]}),
        "score_profiles": [
            {
                "profile_name": "cheap",
                "feature": "expense_ratio",
                "weight": 1.0,
                "is_inverted": True,
            }
        ],
    }


def make_extreme_value_tables() -> dict[str, list[dict]]:
    """Build the edge-case tables with the largest and smallest values of each data type mixed in."""
    tables = make_edge_case_tables()
    rng = random.Random(11)
    extreme_doubles = [1.7e308, -1.7e308, 1e200, 5e-324, -1e-310, 1e19]
    extremes_by_type = {
        DOUBLE: extreme_doubles,
        TEXT: list(map(repr, extreme_doubles)),
        INT: [2**31 - 1, -(2**31)],
        LONG: [2**63 - 1, -(2**63)],
    }

    def inject_extreme_values(record: dict) -> dict:
        return record | {
            name: rng.choice(extremes_by_type[dtype])
            for name, dtype in FUND_FIELDS.items()
            if rng.random() < 0.1
        }

    funds = list(map(inject_extreme_values, tables["funds_raw"]))
    funds[1]["fund_key"], funds[2]["fund_key"] = extremes_by_type[LONG]
    updates = {
        row["update_id"]: inject_extreme_values(row) for row in tables["fund_updates"]
    }
    extreme_date_updates = [
        update(900, 1, -700_000, returns_1yr=1.0),
        update(901, 2, 2_900_000, returns_1yr=1.0),
    ]
    return {
        **tables,
        "funds_raw": funds,
        "fund_updates": [*updates.values(), *extreme_date_updates],
    }
