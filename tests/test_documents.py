"""Check JSON encoding and decoding against Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest

from gradehouse.jobs.publishing import document_upsert
from gradehouse.operators.documents import parse_documents
from gradehouse.operators.staging import create_small_df
from gradehouse.plans.feeds import (
    document_field_profile,
    documents_to_rows,
    rows_to_documents,
)
from tests.comparing import assert_rows_equal, run_sql
from tests.schools import write_school


def generate_corrupted_json():
    rng = random.Random(4)
    valid_json = '{"a": "x\\n\\u00e9", "b": [1, {"a": null}], "c": -1.5e3, "a": "last", "d": true}'
    payloads = {valid_json[:end] for end in range(len(valid_json) + 1)}
    suffixes = "]", "}", ",", " ", ",{}", "{}", "] x", ',{"_end_of_text":"0"}]'
    payloads |= {valid_json + suffix for suffix in suffixes}
    payloads |= {"[]", f"[{valid_json}]", "null", "1", "\ufeff{}"}
    payloads |= {'{"a": NaN}', "{'a': 1}", "{a: 1}", '{"a": 01}'}
    for _ in range(4000):
        offset = rng.randrange(len(valid_json))
        noise = "".join(rng.choices('{}[],:"\\ \n0e-.a', k=rng.randrange(3)))
        payloads.add(
            valid_json[:offset] + noise + valid_json[offset + rng.randrange(4) :]
        )
    return sorted(payloads)


def parse_json_object(payload):
    try:
        value = json.loads(payload, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("fields", ["a string, b string", None], ids=["struct", "map"])
def test_parses_only_well_formed_objects(spark, fields):
    payloads = [
        *generate_corrupted_json(),
        *(payload.replace("-1.5e3", "7") for payload in generate_corrupted_json()),
    ]
    df = create_small_df(spark, zip(payloads, payloads), "text string, copy string")
    for payload, document in parse_documents(df, "copy", fields).collect():
        expected = parse_json_object(payload)
        assert (document is None) == (expected is None), payload
        if expected and fields and isinstance(expected.get("a"), str):
            assert document.a == expected["a"], payload
        if expected and not fields:
            assert set(document) == set(expected), payload


def test_preserves_numeric_literals_and_handles_deep_nesting_and_long_keys(
    spark, tmp_path
):
    nested_array = "[" * 5000 + "]" * 5000
    long_key = "n" * 60_000
    values = [
        "12345678.5",
        "0.0001",
        "0.12345678901234567890123",
        "1e400",
        "-0",
        "9" * 2000,
        nested_array,
    ]
    payloads = [
        f'{{"id_etudiant": "S{i}", "nom": {value}}}' for i, value in enumerate(values)
    ]
    payloads += [
        '{"id_etudiant": "T", "nom": [ 1.50, {"\\u00e9" : "a b\\n"} ], "sexe": null}'
    ]
    payloads += [f'{{"id_etudiant": "U", "{long_key}": null}}', '{"id_etudiant": 2.50}']
    source_dir = write_school(tmp_path, etudiant_json=list(enumerate(payloads)))

    students = [(f"S{i}", value) for i, value in enumerate(values)]
    students += [("T", '[1.50,{"é":"a b\\n"}]'), ("U", None)]
    decoded_df = documents_to_rows(spark, source_dir, strict=True).select(
        "id_etudiant", "nom"
    )
    assert_rows_equal(decoded_df, [*students, ("2.50", None)])
    assert_rows_equal(
        document_upsert(spark, source_dir).select("id_etudiant", "nom"), students
    )
    assert_rows_equal(
        document_field_profile(spark, source_dir).select(
            "field", "present", "null_count"
        ),
        [("id_etudiant", 10, 0), ("nom", 8, 0), ("sexe", 1, 1), (long_key, 1, 1)],
    )


def test_rows_round_trip_through_json(spark, odd_school):
    sql = "SELECT id_etudiant, nom, prenom, date_naissance::TEXT date_naissance, sexe FROM etudiant"
    students = run_sql(odd_school, sql).to_pylist()
    expected = {row["id_etudiant"]: list(row.items()) for row in students}
    documents = rows_to_documents(spark, odd_school).collect()
    assert {
        key: list(json.loads(payload).items()) for key, payload in documents
    } == expected


def test_strict_decoding_raises_on_invalid_document(spark, odd_school):
    with pytest.raises(Exception, match="is not a JSON object"):
        documents_to_rows(spark, odd_school, strict=True).select("id_envoi").count()


def test_strict_decoding_accepts_valid_documents(spark, tmp_path):
    source_dir = write_school(
        tmp_path, etudiant_json=[(1, '{"nom": "N", "date_naissance": "soon"}')]
    )
    decoded_df = documents_to_rows(spark, source_dir, strict=True)
    assert_rows_equal(decoded_df, [(1, True, None, "N", None, None, None)])
