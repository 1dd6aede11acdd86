"""School datasets for the tests. All people, grades and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradehouse.sources.schemas import SCHEMAS

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "decimal(5,2)": (pa.decimal128(5, 2), Decimal),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows as Parquet. Values may be passed as strings, and trailing nulls may be omitted."""
    columns = {}
    for index, field in enumerate(SCHEMAS[table].split(", ")):
        name, data_type = field.split()
        arrow_type, convert = _TYPES[data_type]
        values = (row[index] if index < len(row) else None for row in rows)
        columns[name] = pa.array(
            [v if v is None else convert(str(v)) for v in values], arrow_type
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_school(output_dir: Path, **tables: list[tuple] | None) -> Path:
    """Write all source tables. Omitted tables are empty, and None creates an empty directory."""
    for table in SCHEMAS:
        path = output_dir / f"{table}.parquet"
        rows = tables.get(table, [])
        if rows is None:
            path.mkdir(parents=True)
        else:
            write_table(path, table, rows)
    return output_dir


# Small enough to verify by hand. Grades 1 and 2 straddle the pass mark and the half-year boundary,
# and their mean is a rounding tie. Grades 8 to 12 are each dropped by a different join.
WORKED_EXAMPLE = {
    "classe": [(1, "L1", "Info"), (2, "L2")],
    "etudiant": [
        ("E2", "N2", "P2", "2004-02-29", "F", 2),
        ("E1", "N1", "P1", "2003-05-01", "M", 1),
        ("E4", "N4", "P4", None, None, 1),
        ("E3", "N3", "P3", None, "F"),
    ],
    "professeur": [(7, "N7", "P7")],
    "matiere": [(1, "Maths", 3), (2, "Physique", 2), (3, "Chimie", 1)],
    "note": [
        (1, "devoir", "2025-06-30", "10.00", "E1", 1),
        (2, "examen", "2025-07-01", "9.99", "E1", 1),
        (3, "devoir", "2025-06-30", None, "E1", 2),
        (4, "examen", "2025-07-01", "-4.85", "E2", 2),
        (5, "devoir", "2025-01-15", "24.82", "E2", 2),
        (6, "examen", "2025-07-01", "2.00", "E2", 1),
        (7, "devoir", "2025-01-15", None, "E4", 3),
        (8, "devoir", "2025-01-15", "15.00", "E3", 1),
        (9, "devoir", None, "12.00", "E1", 1),
        (10, None, "2025-06-30", "12.00", "E1", 1),
        (11, "examen", "2025-03-01", "12.00", "E9", 1),
        (12, "examen", "2025-07-01", "12.00", "E1", 9),
    ],
}

LARGE_BIGINT = 2**40
SPECIAL_CHARS_NAME = ' d\'Ô "q" \\ \n\r\t  😀 '


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the worked example extended with edge-case rows that the schemas allow."""
    new_student = {
        "id_etudiant": "N1",
        "nom": SPECIAL_CHARS_NAME,
        "date_naissance": "2023-02-29",
    }
    edge_cases = {
        "classe": [(LARGE_BIGINT, None, " INFO "), (4, "", ""), (5,)],
        "etudiant": [
            ("", "", "", "0001-01-01", "", LARGE_BIGINT),
            ("e1", SPECIAL_CHARS_NAME, "x" * 40_000, "2026-07-01", "f", LARGE_BIGINT),
            ("É1", " n1 ", "p1", "2003-05-01", "M", 99),
            ("￮", None, None, "1970-01-01", "F", 4),
            ("😀", "N2", "P2", "2004-02-29", "F", 4),
        ],
        "professeur": [
            (LARGE_BIGINT, SPECIAL_CHARS_NAME, "", "maths"),
            (8,),
            (9, "N7", "P7"),
        ],
        "matiere": [(LARGE_BIGINT, None, None), (-1, " Maths ", 0), (6, "Maths", 6)],
        "enseigner": [
            (7, 1),
            (7, 1),
            (8, 1),
            (8, LARGE_BIGINT),
            (7, 99),
            (99, 1),
            (None, 2),
            (7,),
            (),
        ],
        "concerner": [
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (99, 99),
            (LARGE_BIGINT, LARGE_BIGINT),
            (None, 1),
            (1,),
            (),
        ],
        "note": [
            (LARGE_BIGINT, "", "0001-01-01", "999.99", "", LARGE_BIGINT, 7),
            (-5, " DEVOIR ", "9999-12-31", "-999.99", "", LARGE_BIGINT, 99),
            (20, "Examen", "2025-02-28", "7.99", "😀", -1),
            (21, "épreuve", "2025-03-01", "8.00", "😀", -1),
            (22, "￮", "1582-10-10", "-0.01", "￮", 1),
            (23, "😀", "2026-01-05", "0.00", "￮", 1),
            (24, "devoir", "2026-06-05", "20.00", "e1", 6),
            (25, "devoir", "2026-06-05", "20.01", "e1", 6),
            (26, "devoir", "2026-06-05", None, "e1", 6),
            (27, "examen", "2026-06-15", "11.00", "E1 ", 0),
            (28, "examen\t", "2025-09-01", "5.00", "É1", 1),
            (29, "examen", "2026-06-01", "3.00", "E2", 6),
            (30, "examen", "2026-06-01", "3.00", "E2", 6),
            (31,),
        ],
        "note_journal": [
            (
                1,
                "2026-09-01 23:59:59.999999",
                "U",
                1,
                "devoir",
                "2025-06-30",
                "1.00",
                "E2",
                1,
            ),
            (
                1,
                "2026-09-01 23:59:59.999999",
                "U",
                1,
                "devoir",
                "2025-06-30",
                "1.00",
                "E2",
                1,
            ),
            (
                3,
                "2026-09-02 00:00:00",
                "U",
                2,
                "examen",
                "2025-07-01",
                "19.00",
                "E1",
                1,
            ),
            (2, "2026-09-02 00:00:00.000001", "D", 2),
            (4, "2026-09-03 08:00", "D", 4),
            (5, "2026-09-03 08:00", "I", 4, "atelier", "2024-01-01", "4.00", "E4", 2),
            (6, "2026-09-04 08:00", "D", 404),
            (7, "2026-09-04 08:00", "d", 405, "zèle", "2026-09-04", None, "nobody", 1),
            (8, "2026-09-05 08:00", "U", 5),
            (9, "2026-09-06 08:00", "D", 22),
            (10, "2026-09-06 08:00", "D", 23),
            (11, "2026-09-07 08:00", "U", 9, "devoir", "2026-09-07", "2.00", "e1", 1),
        ],
        "etudiant_journal": [
            (1, "2025-01-15 23:59:59.999999", "E2", "N2", "P2", "2004-02-29", "F", 1),
            (1, "2025-01-15 23:59:59.999999", "E2", "N2", "P2", "2004-02-29", "F", 1),
            (2, "2025-02-01 10:00", "E2", "N2", "P2", "2004-02-29", "F", 1),
            # In Europe/Paris, the first timestamp falls in the DST gap and resolves to the second.
            (4, "2025-03-30 02:30", "E2", "n2", "P2", "2004-02-29", "F", 1),
            (3, "2025-03-30 03:30", "E2", "N2", "P2", "2004-02-29", "F", 1),
            (6, "2025-07-01 00:00", "E2", "N2", "P2", None, "F", None),
            (5, "2025-07-01 00:00", "E2", "N2", "P2", "2004-02-29", "F", 4),
            (7, "2025-07-02 00:00", "E2", "N2", "P2", None, "F", None),
            (8, "2025-07-01 00:00", "E1", "N1", "P1", "2003-05-01", "M", 99),
            (9, "2026-01-01 00:00", "Z9"),
            (10, "2026-01-02 00:00", "Z9"),
            (11, "2026-01-01 00:00", "A0", SPECIAL_CHARS_NAME),
        ],
        "etudiant_json": [
            (1, '{"id_etudiant": "E1", "nom": "old", "sexe": "M"}'),
            (
                2,
                '{ "sexe":2, "nom":"a", "nom":null, "id_etudiant":"\\u00451", "Nom":"x" }',
            ),
            (
                2,
                '{ "sexe":2, "nom":"a", "nom":null, "id_etudiant":"\\u00451", "Nom":"x" }',
            ),
            (3, json.dumps(new_student)),
            (
                4,
                '{"id_etudiant": 12, "prenom": {"a": [1, null]}, "date_naissance": "2004-02-29"}',
            ),
            (
                5,
                '{"id_etudiant": "", "sexe": true, "date_naissance": " 2004-02-29", "": null}',
            ),
            (6, '{"id_etudiant": null, "a.b": null, "a.b": 1}'),
            (7, '{"id_etudiant": "E2", "nom": "cut'),
            (8, '{"id_etudiant": "E2"} trailing'),
            (9, '[{"id_etudiant": "E2"}]'),
            (10, "{'id_etudiant': 'E2'}"),
            *enumerate(["{}", "null", '"text"', "", None], start=11),
        ],
        "note_texte": [
            (1, " 007 ", "devoir", " 2026-09-30 ", " +012.500 ", " E1", "+1"),
            (2, "+7", " examen", "2024-02-29", "  ", "E1", "-1"),
            (3, "7", "devoir", "2026-09-30", "20.000000000000000000001", "E1", "1"),
            (
                4,
                "9223372036854775807",
                "devoir",
                "0001-01-01",
                "20.00",
                "E1",
                "0" * 30 + "1",
            ),
            (5, "9223372036854775808", "", "2026-02-30", "12,5", "", "M1"),
            (6, "-9223372036854775808", " ", "30/09/2026", "12/20", None, "1.0"),
            (7, "8", "devoir", "2026-9-30", "1e1", "E1", "١"),
            (8, "9", "devoir", "2026-09-30", "-0.0", "E1", "1"),
            (9, "10", "devoir", "2026-09-30", "-0.01", "E1", "1"),
            (10, "11\n", "devoir", "2026-09-30\n", "12\n", "E1", "\t1"),
            (11, "12", "devoir", "0000-01-01", "12.", "E1", "1"),
            (12, "13", "devoir", "2026-09-30", ".5", "E1", "1"),
            (13, "14", "devoir", "2026-09-30", "9" * 400, "E1", "1"),
            (14, "15", "devoir", "2026-09-30", "12.345", " ", "1"),
            (15, "16", "devoir", "2026-09-30", None, "E1", "NaN"),
            (16,),
        ],
    }
    return {
        table: WORKED_EXAMPLE.get(table, []) + rows
        for table, rows in edge_cases.items()
    }


def build_skewed_tables(size: int = 7500) -> dict[str, list[tuple]]:
    """Generate random tables where each skewed key has one hot value in about a third of rows."""
    rng = random.Random(1)

    def skewed_int(cardinality: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def make_timestamp() -> datetime:
        return datetime(2024, 9, 1) + timedelta(hours=rng.randrange(16_000))

    def make_grade() -> tuple:
        evaluation_type = rng.choice(["devoir", "devoir", "examen", " Examen", "oral"])
        day = date(2024, 9, 1) + timedelta(days=7 * skewed_int(100))
        value = Decimal(skewed_int(2300) - 100) / 100
        return tuple(
            map(
                maybe_null,
                (evaluation_type, day, value, f"S{skewed_int(300)}", skewed_int(14)),
            )
        )

    def make_student_attrs() -> tuple:
        birth_date = date(2000, 1, 1) + timedelta(days=skewed_int(2000))
        values = (
            f"N{skewed_int(3000)}",
            f"P{skewed_int(50)}",
            birth_date,
            rng.choice("FM"),
            skewed_int(32),
        )
        return tuple(map(maybe_null, values))

    def make_change(change_id: int) -> tuple:
        operation = rng.choice("IUUD")
        return (
            change_id,
            make_timestamp(),
            operation,
            skewed_int(3 * size),
            *(() if operation == "D" else make_grade()),
        )

    def make_document() -> str:
        return json.dumps(
            {
                "id_etudiant": f"S{skewed_int(2 * size)}",
                "nom": maybe_null(f"N{skewed_int(9)}"),
            }
        )

    student_attrs = [make_student_attrs() for _ in range(3)]
    return {
        "note": [(i, *make_grade()) for i in range(2 * size)],
        "etudiant": [
            ("S0", "N", "P", None, "F", 0),
            *((f"S{i}", *make_student_attrs()) for i in range(1, size)),
        ],
        "classe": [
            (i, f"L{skewed_int(3)}", maybe_null(f"T{skewed_int(4)}")) for i in range(30)
        ],
        "matiere": [(i, f"M{i}", maybe_null(i % 5)) for i in range(12)],
        "professeur": [(i, "N", "P") for i in range(size // 2)],
        "enseigner": [
            (maybe_null(rng.randrange(size // 2)), maybe_null(skewed_int(14)))
            for _ in range(size)
        ],
        "concerner": [
            (maybe_null(skewed_int(14)), maybe_null(skewed_int(32))) for _ in range(60)
        ],
        "note_journal": [make_change(i) for i in range(size)],
        "etudiant_journal": [
            (
                i,
                make_timestamp(),
                f"S{skewed_int(2 * size)}",
                *rng.choice(student_attrs),
            )
            for i in range(size)
        ],
        "etudiant_json": [(i, make_document()) for i in range(size)],
        "note_texte": [(i, skewed_int(size), *make_grade()) for i in range(size)],
    }
