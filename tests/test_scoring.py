"""Tests for request validation and scoring. The malformed request bodies are synthetic."""

import json
from dataclasses import replace

import pytest
from pytest import approx

from plumbline.models.linear import (
    LinearModel,
    load_model,
    models_to_frame,
    score_with_models,
)
from plumbline.operators.scoring import IS_ACCEPTED, IS_REJECTED, build_responses
from plumbline.operators.validation import validate_requests
from plumbline.plans import inputs, serving
from plumbline.schema import FEATURES
from plumbline.sources.store import Store
from plumbline.sources.tables import create_local_df
from tests.awkward_data import LIVE_MODEL
from tests.support import (
    index_by_key,
    make_model_input_df,
    get_physical_plan,
    get_reference_pandas_df,
    to_sorted_tuples,
)

MODEL = LinearModel(**LIVE_MODEL)
FEATURES_AT_THRESHOLD = [32, 7, 0, 0, 0, 0.5, 1, 2, 1]


def body(values=FEATURES_AT_THRESHOLD, **raw):
    """Build a JSON request body, inserting `raw` field values verbatim."""
    fields = {**dict(zip(FEATURES, map(json.dumps, values))), **raw}
    return "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"


def make_requests_df(spark, bodies):
    return create_local_df(spark, enumerate(bodies), "request_id bigint, body string")


def get_validation_results(spark, bodies):
    validated_df = validate_requests(make_requests_df(spark, bodies)).select(
        "request_id", "bad_fields", "age"
    )
    return [row[1:] for row in to_sorted_tuples(validated_df)]


def test_accepts_numbers_booleans_and_plain_decimal_strings(spark):
    ages = {
        "30.0": 30,
        "3e1": 30,
        '"31"': 31,
        '"-2.00"': -2,
        "true": 1,
        "false": 0,
        "-0.0": 0,
    }
    ages.update({"3000000000": 3e9, "1" + "0" * 60: 1e60, '"\\u0033"': 3})
    bodies = [body(age=text) for text in ages]
    assert get_validation_results(spark, bodies) == [("", age) for age in ages.values()]


def test_rejects_invalid_field_values(spark):
    ages = [
        "3.7",
        "-0.5",
        '"3.7"',
        "null",
        "[1]",
        '{"v": 1}',
        '{"v": 1, "v": 2}',
        "1e999",
    ]
    ages += [
        '""',
        '"abc"',
        '" 3"',
        '"3\\n"',
        '"1e2"',
        '"true"',
        '"NaN"',
        '"3d"',
        '"0x1"',
        '"٣"',
    ]
    assert {
        bad_fields
        for bad_fields, _ in get_validation_results(
            spark, [body(age=text) for text in ages]
        )
    } == {"age"}
    non_finite_bodies = [
        body(prior_crime_density=text) for text in ("1e999", "-1e999", '"Infinity"')
    ]
    assert {
        bad_fields for bad_fields, _ in get_validation_results(spark, non_finite_bodies)
    } == {"prior_crime_density"}


def test_body_must_be_single_valid_json_object(spark):
    valid = body()
    malformed = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
    ]
    malformed += [
        valid + suffix
        for suffix in (" x", "]", ",", valid, f",{valid}", ',{"__end__": "0"}]')
    ]
    malformed += [
        valid[:-1] + ",}",
        "/* note */" + valid,
        f"null,{valid}",
        "\ufeff" + valid,
    ]
    malformed += [
        body(age=text) for text in ("NaN", "Infinity", "01", "+1", ".5", "1.")
    ]
    malformed += [body(note=text) for text in ('"a\tb"', '"\\q"', "[1,", "NaN")]
    assert [
        bad_fields for bad_fields, _ in get_validation_results(spark, malformed)
    ] == ["body"] * len(malformed)


def test_ignores_unknown_fields_and_uses_last_value_for_duplicate_keys(spark):
    bodies = [
        f"\n {body(Age='1', note=json.dumps('x' * 100_000), __end__='[1]')}\r\n",
        body(meta='{"age": 1, "age": 2}'),
        body(age="[]")[:-1] + ', "age": 32}',
        body()[:-1] + ', "age": null}',
        "{}",
    ]
    assert get_validation_results(spark, bodies) == [
        *[("", 32)] * 3,
        ("age", None),
        (",".join(FEATURES), None),
    ]


def test_body_is_parsed_once_when_filtered(spark, small_dir):
    assert (
        get_physical_plan(inputs.load_valid_requests(spark, small_dir)).count(
            "from_json(ArrayType"
        )
        == 1
    )


def test_responses_match_known_values(spark):
    feature_vectors = [
        FEATURES_AT_THRESHOLD,
        [32, 7, 0, 0, 0, 0.4996, 1, 2, 1],
        [19, 4, 1, 0, 1, 4.0, 1, 1, 0],
        [64, 0, 0, 0, 0, 0.0, 0, 1, 0],
    ]
    responses_df = build_responses(
        make_requests_df(spark, [*map(body, feature_vectors), "{"]), MODEL
    )
    assert [row[1:] for row in to_sorted_tuples(responses_df)] == [
        (0.5, 1, "High Risk", "", None, "accepted"),
        (0.5, 0, "Low Risk", "", None, "accepted"),
        (0.7372, 1, "High Risk", "", None, "accepted"),
        (0.0675, 0, "Low Risk", "", None, "accepted"),
        (None, None, None, "body", "{", "rejected"),
    ]


def test_extreme_values_score_zero_or_one(spark):
    small_scale_model = replace(MODEL, scales=(0.001,) * 9)
    bodies = [
        body(age="1e308"),
        body(priors_count14="1e308"),
        body(age="1.5e308", priors_count14="1e308"),
        body(age="1e308", priors_count14="1.5e308"),
    ]
    responses_df = build_responses(make_requests_df(spark, bodies), small_scale_model)
    assert [row[1] for row in to_sorted_tuples(responses_df)] == [0, 1, 0, 1]


def test_rejected_records_are_quarantined_with_reasons(spark, awkward_dir, tmp_path):
    for job in (serving.validate_types, serving.batch_score, serving.assess_records):
        job(spark, awkward_dir, str(tmp_path))
    store = Store(spark, tmp_path)
    reference_queries = {
        "requests": "validate_types",
        "answers": "validate_types",
        "forms": "validate_domain",
    }
    for table_name, query_name in reference_queries.items():
        expected = get_reference_pandas_df(query_name, awkward_dir).query(
            "not is_valid"
        )
        expected = expected.drop(columns="is_valid")
        rejected_df = (
            store.table(table_name).read().where(IS_REJECTED).select(*expected.columns)
        )
        assert to_sorted_tuples(rejected_df) == sorted(
            expected.itertuples(index=False, name=None)
        )

    stored_df = store.table("requests").read()
    bodies_by_id = dict(inputs.load_requests(spark, awkward_dir).collect())
    assert all(
        row.body == bodies_by_id[row.request_id]
        for row in stored_df.where(IS_REJECTED).collect()
    )
    first_request = index_by_key(stored_df.where(IS_ACCEPTED), "request_id")[0]
    assert [first_request[name] for name in FEATURES] == FEATURES_AT_THRESHOLD


def test_models_are_loaded_by_run_id(spark):
    models_df = models_to_frame(
        spark, {"one": MODEL, "other": replace(MODEL, intercept=1.0)}
    )
    assert load_model(models_df, "one") == MODEL
    with pytest.raises(LookupError):
        load_model(models_df, "neither")


def test_recentring_model_preserves_scores(spark):
    models = {"own": MODEL, "moved": MODEL.centred_on(range(9))}
    original, recentred = score_with_models(
        make_model_input_df(spark, [(1, 0, "a", 40)]), models
    ).collect()
    assert original.margin == approx(recentred.margin)
