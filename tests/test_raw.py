"""Tests for raw JSON ingestion, compared with the standard library's parser. Malformed bodies are synthetic."""

from __future__ import annotations

import json
import re
from uuid import UUID

import pytest

from reelfold.jobs import raw, streams
from reelfold.plans.genres import GENRES
from reelfold.plans.persons import PERSONS
from reelfold.plans.raw import RawLoader, validate_lines
from reelfold.sources.tables import SCHEMAS, open_source
from tests.catalogues import MARK, NEW, OLD, film, genre
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)

ROLES = {"actor", "writer", "director"}
DEFAULTS = {"age_limit": 18, "films": []}


def require(condition: object) -> None:
    if not condition:
        raise ValueError


def to_id(value):
    require(isinstance(value, str))
    hex_digits = re.sub(r"^\{(.*)\}\Z", r"\1", value.removeprefix("urn:uuid:")).replace(
        "-", ""
    )
    require(re.fullmatch("[0-9a-fA-F]{32}", hex_digits))
    return str(UUID(hex_digits))


def to_text(value):
    require(type(value) in (str, int))
    return str(value)


def to_role(value):
    require(isinstance(value, str))
    return value


def to_rating(value):
    require(
        type(value) in (int, float)
        or (isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value))
    )
    return float(value)


def to_int(value):
    require(re.fullmatch("-?[0-9]+", to_text(value)) and -(2**31) <= int(value) < 2**31)
    return int(value)


def optional(converter):
    return lambda value: None if value is None else converter(value)


PEOPLE = [{"id": to_id, "full_name": to_text}]
SCALAR_CONVERTERS = {
    "id": to_id,
    "imdb_rating": to_rating,
    "age_limit": optional(to_int),
    "title": to_text,
    "description": optional(to_text),
}
ENTITY_SCHEMAS = {
    "movies": SCALAR_CONVERTERS
    | {
        "genres": [{"id": to_id, "name": to_text}],
        "actors": PEOPLE,
        "writers": PEOPLE,
        "directors": PEOPLE,
    }
    | {
        "actors_names": [to_text],
        "writers_names": [to_text],
        "directors_names": [optional(to_text)],
    },
    "persons": {
        "id": to_id,
        "full_name": to_text,
        "films": [
            {"uuid": to_id, "title": to_text, "role": to_role, "imdb_rating": to_rating}
        ],
    },
    "genres": {"id": to_id, "name": to_text, "description": optional(to_text)},
}


def convert(schema, value):
    if callable(schema):
        return schema(value)
    require(type(value) is type(schema))
    if isinstance(schema, list):
        return [convert(schema[0], item) for item in value]
    return {
        name: convert(field_schema, value.get(name, DEFAULTS.get(name)))
        for name, field_schema in schema.items()
    }


def undeclared(schema, value, prefix=""):
    if isinstance(schema, list) and isinstance(value, list):
        for index, item in enumerate(value):
            yield from undeclared(schema[0], item, f"{prefix}{index}.")
    elif isinstance(schema, dict) and isinstance(value, dict):
        for name, child in value.items():
            yield from (
                undeclared(schema[name], child, f"{prefix}{name}.")
                if name in schema
                else [prefix + name]
            )


def classify_raw_lines(data_dir: str, entity: str | None = None) -> list[dict]:
    """Return each distinct line with its ``parsed`` body, converted ``document``, ``extra`` paths and ``outcome``."""
    lines = {
        line["line_id"]: line
        for line in read_table(data_dir, "raw_documents")
        if entity in (None, line["entity"])
    }
    for line in lines.values():
        line |= {"parsed": None, "document": None, "extra": [], "outcome": "unreadable"}
        try:
            parsed = json.loads(
                line["body"] or "", parse_constant=lambda _: require(False)
            )
            require(isinstance(parsed, dict) and line["entity"] in ENTITY_SCHEMAS)
            line |= {
                "parsed": parsed,
                "extra": list(undeclared(ENTITY_SCHEMAS[line["entity"]], parsed)),
                "outcome": "rejected",
            }
            line["document"] = convert(ENTITY_SCHEMAS[line["entity"]], parsed)
        except ValueError:
            continue
        has_unknown_role = any(
            item["role"] not in ROLES for item in line["document"].get("films", [])
        )
        line["outcome"] = "refused" if line["extra"] or has_unknown_role else "accepted"
    return list(lines.values())


def test_coerces_scalar_fields_independently(spark, data_dir):
    expected = []
    for line in classify_raw_lines(data_dir, "movies"):
        row = dict.fromkeys(SCALAR_CONVERTERS) | {
            "line_id": line["line_id"],
            "errors": ["body"] * (line["parsed"] is None),
        }
        for name in sorted(SCALAR_CONVERTERS) if line["parsed"] is not None else []:
            try:
                row |= convert({name: SCALAR_CONVERTERS[name]}, line["parsed"])
            except ValueError:
                row["errors"].append(name)
        expected.append(row)
    assert_same_rows(collect_dicts(raw.coerce_raw_movies(spark, data_dir)), expected)


def test_detects_undeclared_fields_at_any_depth(spark, data_dir):
    lines = classify_raw_lines(data_dir)
    expected = [
        {"line_id": line["line_id"], "path": path, "entity": line["entity"]}
        for line in lines
        for path in line["extra"]
    ]
    assert_same_rows(collect_dicts(raw.strict_field_check(spark, data_dir)), expected)


def test_loads_latest_valid_record_per_movie(spark, data_dir):
    lines = sorted(
        classify_raw_lines(data_dir, "movies"),
        key=lambda line: (line["received_at"], line["line_id"]),
    )
    valid_movies = [
        line["document"] | {"line_id": line["line_id"]}
        for line in lines
        if line["outcome"] == "accepted"
    ]
    assert_same_rows(
        collect_dicts(raw.raw_movies_load(spark, data_dir)),
        {movie["id"]: movie for movie in valid_movies}.values(),
    )


def test_regroups_films_by_role_preserving_order(spark, data_dir):
    expected = {}
    for line in classify_raw_lines(data_dir, "persons"):
        for item in (line["document"] or {}).get("films", []):
            empty_group = {
                **line["document"],
                "line_id": line["line_id"],
                "role": item["role"],
                "films": [],
            }
            role_films = expected.setdefault(
                (line["line_id"], item["role"]), empty_group
            )["films"]
            role_films.append(
                {
                    "id": item["uuid"],
                    "title": item["title"],
                    "imdb_rating": item["imdb_rating"],
                }
            )
    assert_same_rows(
        collect_dicts(raw.regroup_raw_filmographies(spark, data_dir)), expected.values()
    )


def test_stream_emits_exactly_one_outcome_per_line(spark, data_dir, tmp_path):
    lines = classify_raw_lines(data_dir)
    expected = [
        {name: line[name] for name in ("line_id", "entity", "outcome")}
        | {"id": (line["document"] or {}).get("id")}
        for line in lines
    ]
    assert_same_rows(
        collect_dicts(streams.raw_documents_stream(spark, data_dir, str(tmp_path))),
        expected,
    )

    quarantined = collect_by_key(
        RawLoader(spark, str(tmp_path)).quarantine.read(), "line_id"
    )
    invalid_bodies = {
        line["line_id"]: line["body"] for line in lines if line["outcome"] != "accepted"
    }
    assert {
        line_id: row["body"] for line_id, row in quarantined.items()
    } == invalid_bodies
    assert all(row["errors"] or row["undeclared"] for row in quarantined.values())


def test_distinguishes_json_numbers_from_numeric_strings(spark, tmp_path):
    cases = {
        '"title": 18': "18",
        '"title": "18.0"': "18.0",
        '"title": 18.0': None,
        '"title": 1e2': None,
        '"title": "{\\"en\\": 1}"': '{"en": 1}',
        '"title": {"en": 1}': None,
        '"title": "null"': "null",
        '"title": true': None,
        '"Title": "x"': None,
        '"\\u0074itle": "\\ud83d\\ude00\\\\"': "😀\\",
        '"title": "first", "title": "=last"': "=last",
        '"title": ' + json.dumps("\n" * 200_000): "\n" * 200_000,
    }
    lines = [
        (n, "movies", f'{{"id": "{film(1)}", "imdb_rating": 1, {case}}}', OLD)
        for n, case in enumerate(cases)
    ]
    converted = collect_by_key(
        raw.coerce_raw_movies(spark, write_tables(tmp_path, {"raw_documents": lines})),
        "line_id",
    )
    assert [converted[n]["title"] for n in range(len(cases))] == list(cases.values())


def test_validation_matches_strict_parser_on_single_character_mutations(
    spark, tmp_path
):
    body = json.dumps(
        {
            "id": film(1),
            "x": [1.5, {"y": None}],
            "full_name": 'Ё "\\',
            "films": [{"role": True}],
        }
    )
    mutations = [
        (pos, delete_count, char)
        for pos in range(len(body))
        for delete_count in (0, 1)
        for char in ["", *'"\\{}[],:0e-. \nx']
    ]
    lines = [
        (n, "persons", body[:pos] + char + body[pos + delete_count :], OLD)
        for n, (pos, delete_count, char) in enumerate(mutations)
    ]
    source_dir = write_tables(tmp_path, {"raw_documents": lines})
    validated_df = validate_lines(
        open_source(spark, source_dir)["raw_documents"], PERSONS
    )
    actual = {
        row.body: (row.outcome, sorted(row.undeclared))
        for row in validated_df.collect()
    }
    assert actual == {
        line["body"]: (line["outcome"], sorted(line["extra"]))
        for line in classify_raw_lines(source_dir)
    }


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_stale_or_invalid_record_does_not_overwrite_latest_valid_record(
    spark, tmp_path, order
):
    versions = [("Old", OLD), ("Good", MARK), (None, NEW)]
    lines = [
        (n, "genres", json.dumps({"id": genre(1), "name": name}), received_at)
        for n, (name, received_at) in enumerate(versions)
    ]
    loader = RawLoader(spark, str(tmp_path), [GENRES])
    for index in order:
        loader.load(spark.createDataFrame([lines[index]], SCHEMAS["raw_documents"]))
    assert collect_sorted_tuples(
        loader.documents(GENRES).read().select("name", "line_id")
    ) == [("Good", 1)]
    outcomes_df = loader.outcomes.read().select("line_id", "outcome")
    assert collect_sorted_tuples(outcomes_df) == [
        (0, "accepted"),
        (1, "accepted"),
        (2, "rejected"),
    ]
