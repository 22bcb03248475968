import json

from lapsewatch.operators.requests import MEMBER_FIELDS, SCORE_FIELDS, validate_requests
from tests.odd_tables import VALID_MEMBER_REQUEST, make_request_payload
from tests.support import table


def validate_payloads(spark, payloads, fields=SCORE_FIELDS):
    requests_df = table(spark, "payload string", [(payload,) for payload in payloads])
    return {
        row.payload: row for row in validate_requests(requests_df, fields).collect()
    }


def with_members(text):
    """Return a valid payload with the raw JSON members in `text` appended."""
    return f"{make_request_payload()[:-1]}, {text}}}"


def test_rejects_payloads_that_are_not_a_single_valid_json_object(spark):
    # Synthetic payloads that are intentionally malformed.
    body = make_request_payload()
    payloads = [
        None,
        "",
        "null",
        "5",
        '"text"',
        f"[{body}]",
        body[:-1],
        body.replace('"', "'"),
    ]
    payloads += [
        body + suffix for suffix in (" x", body, f",{body}", "]", ',{"_end":"1"}]', "}")
    ]
    payloads += map(
        with_members, ["", '"age": NaN', '"age": 030', '"x": tru', '"x": "\n"']
    )
    assert {row.errors for row in validate_payloads(spark, payloads).values()} == {
        "payload"
    }


def test_errors_list_all_invalid_fields_in_order(spark):
    invalid_values = [
        1.5,
        0,
        "",
        " 1",
        "1,0",
        "+1",
        "0x1",
        "1d",
        "NaN",
        True,
        [1],
        {"v": 1},
        2**63,
    ]
    cases = {
        "{}": "age,tenure_days,recency,frequency,monetary,avg_ticket_size",
        make_request_payload(
            gender=1, age=86, pct_unresolved=1.01
        ): "age,pct_unresolved,gender",
        make_request_payload(age=None, AGE=30): "age",
        make_request_payload(
            city=["Oak"], avg_satisfaction="n/a"
        ): "avg_satisfaction,city",
        with_members('"age": null'): "age",
        with_members('"monetary": 1e999'): "monetary",
        with_members('"recency": 1e-30'): "recency",
        with_members('"recency": "1e999999999"'): "recency",
        with_members('"city": {"a": 1, "a": 2}'): "city",
        **{
            make_request_payload(frequency=value): "frequency"
            for value in invalid_values
        },
    }
    results = validate_payloads(spark, cases)
    assert {payload: row.errors for payload, row in results.items()} == cases
    assert all(set(row[2:]) == {None} for row in results.values())


def test_casts_valid_values_and_applies_defaults(spark):
    cases = {
        make_request_payload(): {
            "avg_satisfaction": 3.0,
            "city": "Unknown",
            "subscription_plan": "Free",
        },
        make_request_payload(age="16", frequency=3.0, extra={"age": 1}): {
            "age": 16,
            "frequency": 3,
        },
        make_request_payload(recency=2**63 - 1, monetary="1e2"): {
            "recency": 2**63 - 1,
            "monetary": 100.0,
        },
        make_request_payload(city="", gender=' é\n"', subscription_plan=None): {
            "city": "",
            "gender": ' é\n"',
        },
        make_request_payload(city="null", gender="5"): {"city": "null", "gender": "5"},
        with_members('"age": 8.5e1, "city": 5, "city": null'): {
            "age": 85,
            "city": "Unknown",
        },
        f" \n{make_request_payload(pct_unresolved=1)}\n": {
            "pct_unresolved": 1.0,
            "num_support_tickets": 0,
        },
    }
    for payload, row in validate_payloads(spark, cases).items():
        assert row.errors is None
        assert {name: row[name] for name in cases[payload]} == cases[payload]


def test_validates_integers_without_precision_loss(spark):
    cases = {
        "9007199254740993.0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "9223372036854775808.0": None,
        "34.00000000000000000001": None,
        '"34.00000000000000000001"': None,
        "3400e-2": 34,
        "3401e-2": None,
        "-0.0e-5": 0,
    }
    expected = {
        with_members(f'"recency" : {literal}'): value
        for literal, value in cases.items()
    }
    embedded_json = make_request_payload(city='"age": 1.5,')
    malformed = with_members('"recency": 01.0')
    results = validate_payloads(spark, [*expected, embedded_json, malformed])
    assert {body: results[body].recency for body in expected} == expected
    assert {results[body].errors for body in expected} == {None, "recency"}
    assert (results[embedded_json].city, results[malformed].errors) == (
        '"age": 1.5,',
        "payload",
    )


def test_member_requests_have_no_range_checks_or_defaults(spark):
    cases = {
        json.dumps({**VALID_MEMBER_REQUEST, "age": -4, "gender_M": 7}): None,
        json.dumps(
            {**VALID_MEMBER_REQUEST, "gender_M": None, "gender_m": 1}
        ): "gender_M",
    }
    assert {
        body: row.errors
        for body, row in validate_payloads(spark, cases, MEMBER_FIELDS).items()
    } == cases
