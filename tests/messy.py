"""Generators for random tables with edge-case rows. All members, free text and corrupted lines are synthetic."""

import csv
import io
import random
from datetime import date
from itertools import product

from aftercare.schemas import CLAIM_CONTENT_COLUMNS
from tests.builders import (
    CSV_FIELDS,
    make_claim,
    day,
    make_delivery_lines,
    timestamp_at,
    month,
)

_EDGE_CASE_SERVICE_LINES = ["I11b", "I11c", "P32", "i31", "I31 ", "", None]
_EDGE_CASE_DIAGNOSES = ["C50", "", None, "😀1", '""', "#\r", ' a, "b"\\\r\n\nж ']
_VALID_TRANSFER = [
    {
        "service_line": "I12",
        "case_id": "A",
        "admit_date": day(-3),
        "discharge_date": day(5),
        "readmit_case_id": "C",
    },
    {
        "service_line": "I31",
        "case_id": "B",
        "admit_date": day(6),
        "discharge_date": day(20),
    },
    {"service_line": "I12", "case_id": "C"},
]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables from low-cardinality value sets to hit the edge cases of nearly every rule."""
    rng = random.Random(seed)
    member_ids = [f"M{n}" for n in range(400)] + ["m1", " M2", "M3 ", "", "é", None]
    roster_ids = member_ids[8:-6] + ["M0", "M1", "M2", "M9", "M9", "", None]
    dobs = [date(1935, 1, 1), date(1945, 7, 1), date(1955, 1, 1)] * 5 + [
        day(-23742),
        day(-23735),
        None,
        day(900),
    ]
    line_ids = rng.sample(range(-5000, 2**40, 2**28), 3600)
    tables = {
        "claims": [
            _make_messy_claim(rng, line_id, member_ids[:150] + member_ids[-40:])
            for line_id in line_ids[:2500]
        ],
        "members": [
            {"member_id": m, "dob": dobs[0] if m == "M0" else rng.choice(dobs)}
            for m in roster_ids
        ],
        "coverage": [
            _make_messy_coverage(rng, m, offset)
            for m in member_ids[:1] + member_ids[5:]
            for offset in range(-14, 6)
        ],
        "codes": [
            {"code": code} for code in ("C50", "C50", "c50 ", "unused", "", None)
        ],
    }
    tables["coverage"] += [
        _make_messy_coverage(rng, rng.choice(member_ids), rng.randint(-70, 5))
        for _ in range(1500)
    ]
    # Add valid transfers, since almost no randomly generated case would pass all rules.
    transfers = product(member_ids[100:400], _VALID_TRANSFER)
    for line_id, (member_id, overrides) in zip(
        line_ids[2500:3400], transfers, strict=True
    ):
        tables["claims"].append(
            _make_messy_claim(rng, line_id, member_ids)
            | overrides
            | {"member_id": member_id}
        )
    for line_id in line_ids[3400:3500]:
        resubmission = {
            "line_id": line_id,
            "received_at": timestamp_at(rng.choice([0, 11, 13, 700])),
        }
        tables["claims"].append(rng.choice(tables["claims"][:30]) | resubmission)

    corrections = [rng.choice(tables["claims"][2400:2700]) for _ in range(300)]
    corrections = [
        line | {rng.choice(CLAIM_CONTENT_COLUMNS): None} for line in corrections
    ]
    replacements = [
        _make_messy_claim(rng, rng.choice([*line_ids[3300:], None]), member_ids)
        for _ in range(400)
    ]
    tables["claim_changes"] = _make_change_feed(rng, corrections + replacements)
    tables["coverage_changes"] = _make_change_feed(
        rng,
        [
            _make_messy_coverage(rng, rng.choice(member_ids[::9]), rng.randint(-16, 7))
            for _ in range(600)
        ],
    )
    return tables | {"delivery_lines": _make_messy_deliveries(rng, tables)}


def _biased_choice(rng: random.Random, default, *alternatives, share: float = 0.9):
    return default if rng.random() < share else rng.choice(alternatives)


def _make_messy_claim(
    rng: random.Random, line_id: int | None, member_ids: list
) -> dict:
    case_ids = ["A", "B", "C", "D", "E", "none"]
    service_line = _biased_choice(
        rng, rng.choice(["I11a", "I12", "I31", "I31"]), *_EDGE_CASE_SERVICE_LINES
    )
    is_hot_key = rng.random() < 0.2
    admit_day = (
        rng.randint(-200, 400)
        if is_hot_key
        else rng.choice([0, 1, 5, 6, 9, 35, 36, 40, 80])
    )
    discharge_day = admit_day + _biased_choice(
        rng, rng.choice([0, 4, 5]), -1, -5, 1, 31, 28000
    )
    return make_claim(
        _biased_choice(
            rng,
            f"U{rng.randrange(300)}" if is_hot_key else rng.choice(case_ids),
            None,
            "",
            share=0.95,
        ),
        _biased_choice(rng, admit_day, None, share=0.97),
        _biased_choice(rng, discharge_day, None, share=0.98),
        line_id=line_id,
        member_id="M0" if is_hot_key else rng.choice(member_ids),
        service_line=service_line,
        discharge_status=_biased_choice(
            rng, rng.choice(["01", "06"]), "07", "20", "7", "01\n", "٠١", "", None
        ),
        snf_transfer_yn=_biased_choice(rng, "Y", "N", "y", None),
        planned_eligible_yn=_biased_choice(rng, "Y", "N", "", None),
        planned_yn=_biased_choice(rng, "N", "Y", "Y", "n", None, share=0.7),
        readmit_potential_yn=_biased_choice(rng, "Y", "N", None),
        readmit_yn=_biased_choice(rng, "Y", "N", None, share=0.8),
        readmit_case_id=_biased_choice(
            rng,
            f"U{rng.randrange(300)}" if is_hot_key else rng.choice(case_ids),
            None,
            "",
        ),
        admits=rng.choice([1, 1, 0, -1, None]),
        principal_dx=_biased_choice(
            rng, rng.choice(["J18", "K35", "k35"]), *_EDGE_CASE_DIAGNOSES, share=0.8
        ),
        facility_id=_biased_choice(
            rng, rng.choice(["F1", "F1", "F2", "F3"]), "f1", "", None
        ),
        received_at=timestamp_at(rng.randint(-3000, 15000)),
    )


def _make_messy_coverage(
    rng: random.Random, member_id: str | None, offset: int
) -> dict:
    return {
        "member_id": member_id,
        "elig_month": _biased_choice(
            rng, month(offset), month(offset, 1), month(offset, 28), None, share=0.94
        ),
        "cover_medical": _biased_choice(rng, "Y", "N", "y", None, share=0.95),
    }


def _make_change_feed(rng: random.Random, rows: list[dict]) -> list[dict]:
    changes = [
        row
        | {
            "change_id": change_id,
            "change_type": _biased_choice(
                rng, "upsert", "void", "void", "void", "UPSERT", None, share=0.65
            ),
            "received_at": timestamp_at(rng.randint(15000, 15100)),
        }
        for change_id, row in enumerate(rng.sample(rows, len(rows)), start=-20)
    ]
    return changes + rng.sample(changes, 40)


def _make_messy_deliveries(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    def to_csv_line(values) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            ["a, b" if '"' in str(value) else value for value in values]
        )
        return buffer.getvalue()

    lines = make_delivery_lines(
        8, "notes.txt", "note", "no schema"
    ) + make_delivery_lines(9, "claims.csv", "HEADER ONLY")
    lines += make_delivery_lines(
        10,
        "members.csv",
        "member_id,dob",
        "M1",
        "M1,1940-02-30",
        "M1,1940-01-01,",
        "",
        "M1,",
    )
    lines += make_delivery_lines(10, "codes.csv", "code", "J18")
    lines += make_delivery_lines(
        11,
        "claims.csv",
        "",
        "1.5" + "," * 14,
        "9223372036854775808" + "," * 14,
        "+7" + "," * 14,
    )
    for name, fields in CSV_FIELDS.items():
        rows = tables[name] + rng.sample(tables[name], len(tables[name]) // 5)
        rows = [
            row
            | {"line_id": _biased_choice(rng, row.get("line_id"), None, 5, share=0.6)}
            for row in rows
        ]
        for delivery_id in range(4):
            csv_lines = [
                to_csv_line(row[field] for field in fields)
                for row in rows[delivery_id::4]
            ]
            lines += make_delivery_lines(
                delivery_id, f"{name}.csv", to_csv_line(fields), *csv_lines
            )
    return lines
