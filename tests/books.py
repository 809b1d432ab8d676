"""Builders for small test books. All policies, partners and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from pointmill.schemas import COMPONENTS_SCHEMA, INPUT_SCHEMAS

VALID_COMPONENT = {
    "packcode": "RU5",
    "partner": "SC",
    "ppstat": "IF",
    "mode": "Y",
    "sex": "F",
    "op": 100_000,
    "ehp": 0,
    "eop": 0,
    "sub_risk": 0,
    "init_sa": 1_000_000,
    "cur_sa": 1_000_000,
    "doi": 20150610,
    "dob1": 19800610,
    "next_due": 20190610,
    "term": 20,
    "term2": 10,
    "ure_tt_unt": 100,
    "ure_tt_uv": 1_000,
    "ure_coi": 50,
    "att_age": 38,
    "branchcode": "B1",
}


def make_component(polno: int, plan: str | None = "R1LD", **overrides) -> dict:
    """Build a valid in-force component with optional field overrides."""
    return {**VALID_COMPONENT, "polno": polno, "plan": plan, **overrides}


def make_amendment(
    row_id: int, amend_no: int, row: dict, kind: str = "U", **overrides
) -> dict:
    """Build a single amendment row with optional field overrides."""
    timestamp = datetime(2019, 3, 1, 23, 30) + timedelta(hours=7 * amend_no)
    metadata = {"row_id": row_id, "amend_no": amend_no, "change_kind": kind}
    return {
        **row,
        **metadata,
        "amended_at": timestamp,
        "sent_at": timestamp,
        **overrides,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table. Decimals may be numbers or strings; missing columns are null."""
    decimal_cols = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = COMPONENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows using the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_table_file(data_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[table_name]), part_path)


def write_book(folder: Path, **tables: list[dict]) -> str:
    """Write a book. The valuation date defaults to 2019-02-28; other omitted tables are empty."""
    tables.setdefault("valuation_date", [{"end_date_e": date(2019, 2, 28)}])
    for name in INPUT_SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


# Boundary values for every rule threshold, plus malformed and invalid inputs.
PLANS = ["R1LD", "R7PD", "R7SD", "HI01", "CM01"] * 4 + [
    *("R1TD", "R7TD", "R1ID", "R1LA", "R1LT", "S1LD", "CM02", "WP01"),
    *("R10LD", "R1LD2", "CMLD", "HISD", "R1LDTD", "TD", "D", " R7SD", ""),
]
PREMIUMS = [
    *(
        0,
        "0.99",
        "-0.01",
        "-120.50",
        "2458.33",
        "41666.67",
        100_000,
        125_000,
        "499999.99",
    ),
    *(500_000, "1999999.99", 2_000_000, 4_000_000, "9999999999999999.99"),
]
COVERS = [
    *(
        0,
        "0.49",
        "0.50",
        "-0.50",
        "-7000.25",
        "9999.99",
        10_000,
        "299999.99",
        300_000,
        1_500_000,
    ),
    *(
        "2000000.49",
        "2000000.50",
        2_500_000,
        "2500000.50",
        3_000_001,
        6_000_000,
        "9999999.99",
    ),
    *(10_000_000, 512_000_000, "9999999999999999.99"),
]
ENTRY_DATES = [
    *(
        20150310,
        20150910,
        20150610,
        20180514,
        20180515,
        20180228,
        20181231,
        20160229,
        19000229,
    ),
    *(
        20190101,
        20190131,
        20190228,
        20190229,
        20191300,
        20191231,
        25610515,
        19190201,
        15821010,
    ),
]
BIRTH_DATES = [
    19350215,
    19391201,
    19400215,
    19800310,
    19800311,
    19800910,
    19800909,
    20170815,
]
BAD_DATES = [
    0,
    99_999_999,
    190228,
    -20190101,
    100_000_000,
    10_000_000,
    20190431,
    2_147_483_647,
]
FUND_AMOUNTS = [
    0,
    "0.00001",
    "1.23998",
    "1.23999",
    "-1.231",
    100,
    30_000,
    "812345.67891",
    10**12,
]
BAD_NUMBERS = [
    *(
        "+1",
        "1e3",
        "1.",
        ".5",
        "1.234567",
        "1,000",
        "- 1",
        "\t7",
        "７",
        "7\n",
        "--7",
        "NaN",
    ),
    *("2147483648", "-2147483648", "9223372036854775808", "10000000000000000", "1.230"),
    *("0" * 50 + "7", " 7  ", "-0", "", "   ", "12.5"),
]


def _generate_edge_case_component(rng: random.Random, polno: int) -> dict:
    def sample_code(*choices: str) -> str:
        code = rng.choice(choices)
        return rng.choice([code] * 6 + [code.lower(), code + "  "])

    def sample_packed_date(dates: list[int]) -> int:
        return rng.choice(BAD_DATES if rng.random() < 0.1 else dates)

    row = {
        "packcode": sample_code(*["RU5"] * 5, "RU6", "RU6", "R70", ""),
        "plan": sample_code(*PLANS),
        "partner": sample_code(*["SC"] * 12, "TW", "ND", "NC", "??", " SC"),
        "ppstat": sample_code(
            *["IF"] * (2 if polno % 3 == 0 else 30), "LA", "SU", "DE", " IF", "ıf"
        ),
        "mode": sample_code("S", "Y", "Y", "H", "Q", "M", "M", "W", ""),
        "sex": sample_code("M", "M", "F", "F", "F", "X", ""),
        "branchcode": sample_code("B1", "B2", "", "  ", "süd กม", 'a "b", c'),
        "op": rng.choice(PREMIUMS),
        "ehp": rng.choice([0, 0, 0, "0.01", "12.75"]),
        "eop": rng.choice([0, 0, 0, "-0.01"]),
        "sub_risk": rng.choice([0, 0, 0, 50]),
        "init_sa": rng.choice(COVERS),
        "cur_sa": rng.choice(COVERS),
        "dob1": sample_packed_date(BIRTH_DATES),
        **{
            name: sample_packed_date(ENTRY_DATES)
            for name in ("doi", "iss_dte", "key_dte", "next_due")
        },
        "term": rng.randrange(40),
        "term2": rng.randrange(20),
        "ure_tt_unt": rng.choice(FUND_AMOUNTS),
        "ure_tt_uv": rng.choice(FUND_AMOUNTS),
        "ure_coi": rng.choice([0, "1.25", "310.40", 5_000]),
        "att_age": rng.randrange(90),
    }
    return {"polno": polno} | {
        name: v for name, v in row.items() if rng.random() > 0.04
    }


def _generate_edge_case_extract(rng: random.Random) -> list[dict]:
    rows = [
        _generate_edge_case_component(rng, polno)
        for polno in rng.sample(range(-5, 150), 120)
        for _ in range(rng.choice([1, 1, 2, 3, 6, 12]))
    ]
    scheme_rows = [
        _generate_edge_case_component(rng, polno) | {"plan": plan}
        for polno in range(100, 160)
        for plan in ("R1LD", "HI01", "CM01", rng.choice(["R1LD", "CM02", "CMLD"]))
    ]
    return rows + scheme_rows + rng.choices(rows, k=30)


def _generate_edge_case_snapshots(
    rng: random.Random, current_rows: list[dict]
) -> list[dict]:
    """Generate unevenly spaced snapshots sharing some policies, two in or after the valuation month."""
    unchanged_rows = [row for row in current_rows if row["polno"] % 4 == 0]
    return [
        row | {"val_month": month}
        for month in (201711, 201812, 201901, 201902, 201903)
        for row in unchanged_rows
        + [r for r in _generate_edge_case_extract(rng) if r["polno"] % 4]
        if (row["polno"] + month) % 7 and row["polno"] % 10 != 1
    ]


def _generate_edge_case_amendments(rng: random.Random) -> list[dict]:
    rows = []
    for amend_no in range(1, 90):
        polno = rng.randrange(110, 170)
        kind = rng.choice("UUUD")
        for _ in range(1 if kind == "D" else rng.randint(1, 8)):
            payload = (
                {"polno": polno}
                if kind == "D"
                else _generate_edge_case_component(rng, polno)
            )
            for _ in range(rng.choice([1] * 9 + [2])):
                row = make_amendment(len(rows), amend_no, payload, kind)
                row["sent_at"] += timedelta(
                    seconds=rng.choice([0, 86_400, 86_401, 600_000])
                )
                rows.append(row)
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _generate_edge_case_lines(rng: random.Random) -> list[dict]:
    def generate_data_line() -> str | None:
        row = _generate_edge_case_component(rng, rng.randrange(1000))
        fields = [str(row.get(name, "")) for name in COMPONENTS_SCHEMA.names]
        if rng.random() < 0.6:
            fields[rng.choice([0, 0, 7, 10, 13, 22, 26])] = rng.choice(BAD_NUMBERS)
        line = "|".join(fields)
        return rng.choice([line] * 20 + [None, "", line[:40], line + "|", " #" + line])

    multiple_trailers, overlong_trailer = ["#END|1", "#END|060", "#END|7\n"], [
        "#END|" + "1" * 19
    ]
    trailers = [["#END|60"], ["#END|59"], [], multiple_trailers, overlong_trailer]
    lines = [
        {
            "file_name": f"{'Ff'[n % 2]}{n // 2}.txt",
            "line_no": line_no,
            "line_text": text,
        }
        for n, trailer in enumerate(trailers)
        for line_no, text in enumerate(
            ["#head", *(generate_data_line() for _ in range(60)), *trailer], 1
        )
    ]
    return lines + rng.choices(lines, k=40)


def _generate_edge_case_mortgages(rng: random.Random) -> list[dict]:
    rows = []
    for cert_no in range(300):
        month = rng.choice([201812, 201901, 201902])
        row = {
            "age_at_entry": rng.choice([*range(20, 60), -1, 121]),
            # Sex is constant in the last month, so its regression has no unique solution.
            "sex": 1 if month == 201902 else rng.choice([0, 0, 1, 1, 2]),
            "pol_term_y": rng.choice([0, 10, 20, 30, 120]),
            "init_sa": rng.choice([0, 500_000, "750000.50", 2_000_000]),
            "annual_prem": rng.choice([0, "-0.01", "0.01", 1_500, "2750.25", 9_000]),
        }
        non_null_fields = {
            name: value for name, value in row.items() if rng.random() > 0.05
        }
        rows.append({"cert_no": cert_no // 2, "val_month": month, **non_null_fields})
    return rows + rng.choices(rows, k=40)


def _generate_edge_case_lookups(rng: random.Random) -> dict[str, list[dict]]:
    partners = [
        ("SC", 1),
        ("tw", 2),
        ("TW ", 3),
        ("TW", 3),
        ("ND", None),
        ("NC", 4),
        (None, 1),
    ]
    channels = [(1, 10), (2, 20), (2, 21), (3, None), (None, 30), (9, 90)]
    product_names = [
        "U_A",
        "u_b ",
        "U_SULT",
        "u_sult",
        None,
        "",
        " U_A",
        'A/"B",=C',
        "NULL",
    ]
    models = [
        {
            "packcode": packcode,
            "product": plan,
            "dist": dist,
            "prod_name": rng.choice(product_names),
            "prod_name_repriced": rng.choice(product_names),
            "pol_term": rng.choice([99, 99, 10, None]),
            "pol_trm_age_ind": rng.choice([0, 1, 1, 2, None]),
            "prm_term": rng.choice([60, 60, 5, None]),
            "prm_trm_age_ind": rng.choice([0, 1, 1, None]),
        }
        for packcode in ("RU5", "ru6", "R70 ", None)
        for plan in sorted(set(PLANS))
        for dist in (1, 2, 3, None)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    return {
        "distributors": [
            {"partner": partner, "dist": dist} for partner, dist in partners
        ],
        "channels": [{"dist": dist, "spcode": spcode} for dist, spcode in channels],
        "product_models": models + rng.choices(models, k=15),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate input tables dominated by boundary values, nulls, duplicates and conflicts."""
    rng = random.Random(seed)
    current_rows = _generate_edge_case_extract(rng)
    return {
        "policy_components": current_rows,
        "prior_components": _generate_edge_case_snapshots(rng, current_rows),
        "policy_amendments": _generate_edge_case_amendments(rng),
        "extract_lines": _generate_edge_case_lines(rng),
        "mortgage_points": _generate_edge_case_mortgages(rng),
        **_generate_edge_case_lookups(rng),
    }
