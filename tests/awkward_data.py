"""Small input tables of edge cases: nulls, ties, unusual text, malformed lines and skewed keys.

All rows are synthetic, including the corrupted CSV lines and JSON bodies.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.schema import EXPORT_TYPES, FEATURES
from plumbline.sources.tables import SCHEMAS

EXPORT_HEADER = (
    ",".join(EXPORT_TYPES).replace("count14", "count").replace("count19", "count")
)

# These values are exactly representable in binary, so some records score exactly at the
# decision threshold.
LIVE_MODEL = {
    "features": FEATURES,
    "means": (32.0, 4.0, 0.0, 0.0, 0.0, 0.5, 0.5, 1.5, 0.75),
    "scales": (16.0, 4.0, 1.0, 1.0, 0.5, 1.0, 0.5, 0.5, 0.5),
    "coefs": (-0.5, 0.5, 0.25, 0.125, 0.125, 0.25, 0.125, 0.0625, 0.125),
    "intercept": -0.625,
}

SKEWED_CASE_ID = 7

_CASE_IDS = range(-20, 900)
# The last two sort differently by code point than by UTF-16 code unit.
_GROUPS = (
    ["a"] * 12 + ["b"] * 8 + ["it's"] * 3 + [None, None, "", "A", "a ", "é", "～", "😀"]
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    screenings = _generate_screenings(rng)
    return {
        "screenings": screenings,
        "export_lines": _generate_export_lines(rng, screenings),
        "score_requests": _with_duplicates(rng, _generate_requests(rng)),
        "intake_forms": _with_duplicates(rng, _generate_forms(rng)),
        "run_predictions": _with_duplicates(rng, _predictions(rng)),
        "outcome_reports": _generate_reports(rng),
        "model_runs": [
            {
                "run_id": run_id,
                "model_type": "any",
                "started_at": _random_timestamp(rng),
                "params": params,
            }
            for run_id, params in [
                ("smooth", "{}"),
                ("steps", None),
                ("flat", "{}"),
                ("unused", None),
            ]
        ],
        "saved_models": [
            {**LIVE_MODEL, "run_id": "linear_live"},
            {
                **LIVE_MODEL,
                "run_id": "it's/50%",
                "coefs": (0.0, -0.0, 0.3, 0, 0, -0.7, 0, 0, 0.1),
            },
            {**LIVE_MODEL, "run_id": "007", "intercept": 1 / 3},
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the schema of input table `table_name`. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.05 else default


def _random_timestamp(
    rng: random.Random, start=datetime(2025, 1, 1), days=90
) -> datetime:
    """Return a timestamp at or just before midnight, or in the hour skipped when DST starts."""
    return start + timedelta(
        days=rng.randrange(days), seconds=rng.choice([0, -1, 9000])
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_screening(rng: random.Random, case_id: int) -> dict:
    group = rng.choice(_GROUPS)
    age = rng.randrange(18, 60)
    priors = int(rng.expovariate(0.2 if group == "a" else 0.4))
    risk = 1 / (1 + math.exp(0.5 + (age - 30) / 15 - priors / 6))
    screening_date = date(2022, 1, 1) + timedelta(days=rng.randrange(500))
    return {
        "id": case_id,
        "court_id": rng.choice(
            [1, 1, 1, 2, 2, 3, -4, 5_000_000_000, 10 + case_id % 40]
        ),
        "screening_date": _maybe_edge_case(
            rng, screening_date, None, date(1999, 12, 31)
        ),
        "sex": _maybe_edge_case(
            rng, rng.choice(["Male", "Male", "Female"]), None, "male", " Male", ""
        ),
        "age": _maybe_edge_case(rng, age, None, 0, -3, 17, 118),
        "age_cat": _maybe_edge_case(
            rng, "under 25" if age < 25 else "25 to 45", None, ""
        ),
        "race": group,
        "juv_fel_count": _maybe_edge_case(rng, int(rng.random() < 0.1), None, -1, 21),
        "juv_misd_count": _maybe_edge_case(rng, 0, None, 1, 2),
        "c_case_number": f"K/{case_id}",
        "c_charge_degree": _maybe_edge_case(
            rng, rng.choice("FFM"), None, "f", "O", "F "
        ),
        "c_charge_desc": rng.choice(
            ['a "sealed", crate', "back\\slash\\", " 記録 ", "#1", '"', None]
        ),
        "score_text": "low",
        "v_decile_score": _maybe_edge_case(
            rng, min(int(risk * 8 + rng.random() * 4), 10), None, -1, 11
        ),
        "priors_count14": _maybe_edge_case(rng, priors, None, -1, 64),
        "r_days_from_arrest": rng.choice([None, None, math.nan, 0.0, 2.5]),
        "r_jail_out": rng.choice([None, screening_date]),
        "violent_recid": None,
        "is_violent_recid": _maybe_edge_case(
            rng, int(rng.random() < risk), None, 2, -1
        ),
        "received_at": rng.choice(
            [
                datetime(2023, 1, 1),
                datetime(2023, 7, 1),
                _random_timestamp(rng, datetime(2022, 1, 1), 900),
            ]
        ),
    }


def _generate_screenings(rng: random.Random) -> list[dict]:
    rows = [
        _generate_screening(rng, case_id)
        for case_id in [*_CASE_IDS, 2**63 - 1, -(2**63)]
    ]
    for original in rng.sample(rows, 200):
        changed_column = rng.choice([column for column in original if column != "id"])
        updated = {
            **original,
            changed_column: _generate_screening(rng, 0)[changed_column],
        }
        rows += [
            original,
            updated,
            {**updated, rng.choice(["race", "age", "sex"]): None},
        ]
    rows += [_generate_screening(rng, SKEWED_CASE_ID) for _ in range(len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _generate_export_lines(rng: random.Random, screenings: list[dict]) -> list[dict]:
    edge_cases = {
        "id": ["", "x", "9223372036854775808"],
        "age": ["N/A", " 30", "3.5", "+31", "2147483648", "٣"],
        "juv_fel_count": ["2147483648", "007"],
        "juv_misd_count": ["1.5"],
        "screening_date": ["2023-02-29", "2024-02-29", "2023-1-1", "2023-01-01 10:00"],
        "r_days_from_arrest": ["NaN", "1d", ".5", "-3", "1e2"],
    }
    lines_by_file = {file_id: [EXPORT_HEADER] for file_id in (1, 2, -3, 40, 5)}
    for record in screenings[:600]:
        values = {**record, "priors_count19": record["priors_count14"]}
        if rng.random() < 0.2:
            column = rng.choice(list(edge_cases))
            values[column] = rng.choice(edge_cases[column])
        fields = [values[column] for column in EXPORT_TYPES] + ["surplus", "a,b"]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            fields[: _maybe_edge_case(rng, 20, 3, 19, 21, 22)]
        )
        text = _maybe_edge_case(rng, buffer.getvalue(), "", "  ", ",,,", "#", "," * 19)
        lines_by_file[rng.choice([1, 1, 1, 2, -3, 40])].append(text)
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    bodies = [json.dumps(dict(zip(FEATURES, [32, 7, 0, 0, 0, 0.5, 1, 2, 1])))]
    for _ in range(500):
        age = rng.randrange(18, 60)
        priors = rng.randrange(12)
        juvenile = rng.choice([0, 0, 1])
        density = priors / max(min(age - 18, rng.choice([14, 99])), 1)
        feature_values = [
            age,
            priors,
            juvenile,
            0,
            rng.choice([0, juvenile]),
            density,
            priors >= 3,
            2,
            1,
        ]
        fields = dict(zip(FEATURES, feature_values))
        if rng.random() < 0.4:
            edge_cases = [None, "31", "-0.5", "abc", "", "true", "1e2", " 3"]
            edge_cases += [3.7, 30.0, 3e9, [1], {"v": 1}]
            fields[rng.choice([*FEATURES, "Age", "note"])] = rng.choice(edge_cases)
        text = json.dumps(fields, indent=rng.choice([None, 1]))
        single_quoted = text.replace('"', "'")
        malformed = [
            None,
            "",
            "null",
            "{}",
            text[:-9],
            f"[{text}]",
            text + " x",
            single_quoted,
        ]
        duplicate_key_body = text[:-1] + ', "age": 70}'
        bodies.append(
            rng.choice([*malformed, duplicate_key_body])
            if rng.random() < 0.15
            else text
        )
    return [
        dict(
            request_id=i,
            court_id=rng.choice([1, 1, 2, i]),
            sent_at=_random_timestamp(rng),
            body=body,
        )
        for i, body in enumerate(bodies)
    ]


def _generate_forms(rng: random.Random) -> list[dict]:
    return [
        {
            "form_id": form_id,
            "court_id": 1,
            "submitted_at": _random_timestamp(rng),
            "age": _maybe_edge_case(
                rng, rng.choice([18, 19, 32, 33, 50, 70]), None, 17, 71, -(2**31)
            ),
            "priors_count14": _maybe_edge_case(
                rng, rng.choice([0, 3, 4, 7, 8, 50]), None, -1, 51
            ),
            "juv_fel": _maybe_edge_case(
                rng, rng.choice([0, 0, 0, 20]), None, 21, 2**31 - 1
            ),
            "juv_mis": _maybe_edge_case(rng, rng.choice([0, 0, 1]), None, -1),
            "charge": _maybe_edge_case(
                rng, rng.choice(["Felony", "Misdemeanor"]), None, "felony", "F"
            ),
            "sex": _maybe_edge_case(rng, rng.choice(["Male", "Female"]), None, "Male "),
        }
        for form_id in range(400)
    ]


def _predictions(rng: random.Random) -> list[dict]:
    scorers = {
        "smooth": lambda label: rng.betavariate(2 + label, 3 - label),
        "steps": lambda label: rng.randrange(20 * label, 101) / 100,
        "crowded": lambda label: 0.3 + (rng.random() + label / 2) * 1e-9,
        "perfect": float,
        "flat": lambda label: 0.5,
    }
    rows = []
    for run_id, scorer in scorers.items():
        for case_id in rng.sample(range(-20, 950), 500):
            label = 0 if run_id == "flat" else int(rng.random() < 0.3)
            rows.append(
                {
                    "run_id": run_id,
                    "id": case_id,
                    "race": (
                        "all ones"
                        if label and case_id % 50 == 0
                        else rng.choice(_GROUPS)
                    ),
                    "y_true": _maybe_edge_case(rng, label, None, 2),
                    "y_prob": _maybe_edge_case(
                        rng, scorer(label), None, -1.0, 1.5, math.nan, math.inf
                    ),
                }
            )
    return rows


def _generate_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "report_id": report_id,
            "id": rng.choice(
                [SKEWED_CASE_ID, rng.randrange(60), rng.randrange(-20, 1100)]
            ),
            "is_violent_recid": _maybe_edge_case(rng, rng.randrange(2), None, 9),
            "reported_at": rng.choice(
                [
                    datetime(2024, 6, 1),
                    _random_timestamp(rng, datetime(2022, 1, 1), 1300),
                ]
            ),
        }
        for report_id in rng.sample(range(5000), 500)
    ]
